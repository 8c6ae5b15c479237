"""A prefix trie over conversations: which openings they share, and what sharing them saves.

Every distinct sequence of first turns is a node.  The work is cut so that neither a very long
conversation nor a very common opening ends up in one task:

1. Turns are numbered, hashed with their number, and packed into blocks of up to BLOCK turns.  A node's key is
   the XOR of the hashes on its way, so a block knows the node it starts from without its predecessors.
2. Equal blocks are counted once.  Sorted by their turns and dealt out by range, each range is a shard of blocks
   with common prefixes.  A task packs a shard into a double-array trie over dense turn ids and walks it.
3. Upper nodes that several shards share are merged by key.
4. A node is named by its smallest member.  The nodes that one conversation names form a path, and every path
   hangs from one of a smaller conversation.  Subtree totals are summed over this tree of paths by
   doubling the distance that each round spans, then along each path from its end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bridgeledger.functions.scans import running_sum
from bridgeledger.llm.digests import joined_sha256
from bridgeledger.llm.storage import stored

#: Turns of a conversation in one block, at most.
BLOCK = 64
#: Turn numbers, or depths, that are put in order in one task.
STRETCH = 4096
#: Ranges of conversation ids that are joined to one text before they are hashed.
IDS = 4096
NODES = "key long, key2 long, parent long, parent2 long, depth long, bytes long, conv_id long, n_convs long"


def positions(conversations: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """(conv_id, at, role, text): the turns numbered from 1 in each conversation, whatever numbers they had.

    A null turn comes first, turns of one number are ordered by role and text, and null roles and texts
    become empty.  Rows without a conv_id are left out.  Long conversations are numbered in stretches."""
    rows = conversations.where(F.col(conv_id).isNotNull()).select(
        F.col(conv_id).cast("long").alias("conv_id"), F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"),
        F.coalesce(text, F.lit("")).alias("text"), F.coalesce(F.floor(F.col(turn) / STRETCH), F.lit(-1 << 62)).alias("stretch"))
    within = Window.partitionBy("conv_id", "stretch").orderBy(F.asc_nulls_first("turn"), "role", "text")
    before = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (rows.groupBy("conv_id", "stretch").agg(F.count("*").alias("n"))
               .select("conv_id", "stretch", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier")))
    return (rows.withColumn("at", F.row_number().over(within)).join(earlier, ["conv_id", "stretch"])
            .select("conv_id", (F.col("at") + F.col("earlier")).alias("at"), "role", "text"))


class DoubleArray:
    """A trie in two arrays: the child of state s by code c is slot BASE[s] + c, if CHECK of that slot is s."""

    def __init__(self, size: int):
        self.base = np.zeros(size + 1, np.int64)
        self.check = np.full(size + 1, -1, np.int64)
        self.check[0] = 0  # the root
        self.lowest = 1  # every slot below is taken

    def reserve(self, end: int) -> None:
        more = end - len(self.check)
        if more > 0:
            more = max(more, len(self.check))
            self.base = np.concatenate([self.base, np.zeros(more, np.int64)])
            self.check = np.concatenate([self.check, np.full(more, -1, np.int64)])

    def free(self, n: int) -> np.ndarray:
        """The first ``n`` free slots."""
        self.reserve(self.lowest + n)
        found = self.lowest + np.flatnonzero(self.check[self.lowest:] < 0)
        if len(found) < n:
            self.reserve(len(self.check) + n)
            found = self.lowest + np.flatnonzero(self.check[self.lowest:] < 0)
        self.lowest = int(found[0]) if n else self.lowest
        return found[:n]

    def add(self, state: np.ndarray, code: np.ndarray) -> None:
        """Add the children of some states, given as distinct pairs in the order of states and codes."""
        starts = np.flatnonzero(np.r_[True, state[1:] != state[:-1]])
        ends = np.r_[starts[1:], len(state)]
        for a, b in zip(starts[ends - starts > 1].tolist(), ends[ends - starts > 1].tolist(), strict=True):
            steps = code[a:b] - code[a]
            first = self.free(64)
            self.reserve(int(first[-1] + steps[-1]) + 1)
            fits = (self.check[first[:, None] + steps[None, :64]] < 0).all(1)
            slot = next((s for s in first[fits].tolist() if (self.check[s + steps] < 0).all()), None)
            if slot is None:
                slot = int(np.flatnonzero(self.check >= 0)[-1]) + 1
                self.reserve(slot + int(steps[-1]) + 1)
            self.base[state[a]] = slot - code[a]
            self.check[slot + steps] = state[a]
        single = starts[ends - starts == 1]
        slots = self.free(len(single))
        self.base[state[single]] = slots - code[single]
        self.check[slots] = state[single]

    def step(self, state: np.ndarray, code: np.ndarray) -> np.ndarray:
        """The children of ``state`` by ``code``, which must exist."""
        slot = self.base[state] + code
        if (self.check[slot] != state).any():
            raise ValueError("a turn is missing from the trie")
        return slot


def shard_nodes(blocks: pa.RecordBatch) -> pa.RecordBatch:
    """The nodes below the starting nodes of some blocks, with how many conversations pass and the smallest of them."""
    turns = blocks["turns"]
    sizes = np.diff(turns.offsets.to_numpy())
    flat = turns.flatten()
    key, key2, size = (flat.field(i).to_numpy() for i in (1, 2, 3))
    start, start2, depth, conv, n = (blocks[c].to_numpy() for c in ("start", "start2", "depth", "conv_id", "n_convs"))
    # Codes count turns by first appearance: the blocks are sorted, so siblings mostly get neighbouring codes.
    # The nodes where blocks start are the root's children.
    pairs = np.stack([np.concatenate([start, key]), np.concatenate([start2, key2])], 1)
    _, first, code = np.unique(pairs, axis=0, return_index=True, return_inverse=True)
    code = np.argsort(np.argsort(first))[code.reshape(-1)]
    opening, code = code[:len(start)], code[len(start):]
    offset = np.cumsum(sizes) - sizes

    trie = DoubleArray(len(code) + len(start))

    def descend(state: np.ndarray, code: np.ndarray) -> np.ndarray:
        trie.add(*np.unique(np.stack([state, code], 1), axis=0).T)
        return trie.step(state, code)

    state = descend(np.zeros(len(start), np.int64), opening)
    here, here2, active, level, found = start.copy(), start2.copy(), np.arange(len(start)), 0, []
    while True:
        on = sizes[active] > level
        active, state, here, here2 = active[on], state[on], here[on], here2[on]
        if not len(active):
            break
        at = offset[active] + level
        state, above, above2 = descend(state, code[at]), here, here2
        here, here2, level = here ^ key[at], here2 ^ key2[at], level + 1
        slots, one, which = np.unique(state, return_index=True, return_inverse=True)
        least, count = np.full(len(slots), np.iinfo(np.int64).max), np.zeros(len(slots), np.int64)
        np.minimum.at(least, which, conv[active])
        np.add.at(count, which, n[active])
        found.append([here[one], here2[one], above[one], above2[one], depth[active[one]] + level, size[at[one]], least, count])
    columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 8
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], [c.split()[0] for c in NODES.split(", ")])


def nodes(turns: DataFrame) -> DataFrame:
    """One row per node below the root, by key, from (conv_id, at, key, key2, bytes) per turn."""
    blocks = (turns.groupBy("conv_id", F.floor((F.col("at") - 1) / BLOCK).alias("block"))
              .agg(F.sort_array(F.collect_list(F.struct("at", "key", "key2", "bytes"))).alias("turns"),
                   F.bit_xor("key").alias("own"), F.bit_xor("key2").alias("own2")))
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    begun = blocks.select("conv_id", (F.col("block") * BLOCK).alias("depth"), "turns", "own", "own2",
                          *[F.coalesce(F.bit_xor(f"own{i}").over(before), F.lit(0)).alias(f"start{i}") for i in ("", "2")])
    distinct = (begun.groupBy("depth", "start", "start2", "own", "own2")
                .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("turns").alias("turns")).drop("own", "own2"))
    order = ["start", "start2", "turns"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield shard_nodes(batch)

    found = distinct.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(run, NODES)
    return found.groupBy("key", "key2").agg(
        F.min("parent").alias("parent"), F.min("parent2").alias("parent2"), F.min("depth").alias("depth"),
        F.min("bytes").alias("bytes"), F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"))


def member_hashes(ends: DataFrame) -> DataFrame:
    """(key, key2, ends_sha256): a hash over the ids of the conversations that end at each node.

    Ids are first joined in ranges, next to each other; then one digest reads the ranges of a node in order."""
    ranges = (ends.groupBy("key", "key2", F.floor(F.col("conv_id") / IDS).alias("part"))
              .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))

    return joined_sha256(ranges, ["key", "key2"], "part", "ids", ",", "ends_sha256")


def path_totals(paths: DataFrame) -> DataFrame:
    """(conv_id, leaves, saved): totals of each path with all paths below it.

    ``paths`` holds conv_id, up (the path that it hangs from, or null), leaves and saved.  After k rounds a total spans
    2^k - 1 paths downwards, and ``up`` points 2^k upwards, so the rounds grow with the logarithm of the nesting."""
    while not paths.where("up is not null").isEmpty():
        below = (paths.where("up is not null").groupBy(F.col("up").alias("conv_id"))
                 .agg(F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved")))
        higher = paths.select(F.col("conv_id").alias("up"), F.col("up").alias("higher"))
        paths = stored(paths.join(below, "conv_id", "left").join(higher, "up", "left").select(
            "conv_id", F.col("higher").alias("up"), (F.col("leaves") + F.coalesce("more_leaves", F.lit(0))).alias("leaves"),
            (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved")), "paths")
    return paths.drop("up")


def build(conversations: DataFrame, ids: DataFrame | None = None, conv_id: str = "conv_id", turn: str = "turn",
          role: str = "role", text: str = "text") -> DataFrame:
    """One row per node of the trie over ``conversations`` (a row per turn), the textless root included.

    conv_id is the smallest member of the node, which with depth names it; parent_conv_id does so for its parent and is null for
    the root.  n_convs counts members, n_children the nodes right below, n_leaves the childless nodes of the
    subtree.  saved_tokens adds up, over the subtree, the UTF-8 bytes of each node's last text times its members but
    one: what a cache of prefixes need not read again.  ends_sha256 hashes the ids of members without further turns.

    ``ids`` may list conversations (conv_id) that have no turns; they are members of the root.  No conversations, no root.
    Turns are ordered as by :func:`positions`, which also says what nulls mean.  Repeated rows are repeated turns."""
    turns = stored(positions(conversations, conv_id, turn, role, text).select(
        "conv_id", "at", F.xxhash64("at", "role", "text").alias("key"), F.xxhash64("text", "role", "at").alias("key2"),
        F.octet_length("text").cast("long").alias("bytes")), "turns")
    ends = turns.groupBy("conv_id").agg(F.bit_xor("key").alias("key"), F.bit_xor("key2").alias("key2"))
    if ids is not None:
        without = ids.select(F.col("conv_id").cast("long")).where("conv_id is not null").distinct().join(ends, "conv_id", "left_anti")
        ends = ends.unionByName(without.select("conv_id", F.lit(0).cast("long").alias("key"), F.lit(0).cast("long").alias("key2")))
    ends = stored(ends, "ends")
    none = F.lit(None).cast("long")
    root = ends.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        F.lit(0).cast("long").alias("key"), F.lit(0).cast("long").alias("key2"), none.alias("parent"), none.alias("parent2"),
        F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("bytes"), "conv_id", "n_convs")
    found = stored(nodes(turns).unionByName(root), "nodes")

    parents = found.select(F.col("key").alias("parent"), F.col("key2").alias("parent2"), F.col("conv_id").alias("parent_conv_id"))
    children = (found.where("parent is not null").groupBy(F.col("parent").alias("key"), F.col("parent2").alias("key2"))
                .agg(F.count("*").alias("n_children")))
    found = stored(
        found.join(children, ["key", "key2"], "left").join(member_hashes(ends), ["key", "key2"], "left")
        .join(parents, ["parent", "parent2"], "left").select(
            "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
            F.col("n_children").isNull().cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"),
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")), "named-nodes")

    paths = stored(found.groupBy("conv_id").agg(
        F.min_by("parent_conv_id", "depth").alias("up"), F.min("depth").alias("top"), F.sum("leaves").alias("leaves"),
        F.sum("saved").alias("saved")), "paths")
    hanging = (paths.select("conv_id", "up", "top").where("up is not null").join(path_totals(paths.drop("top")), "conv_id")
               .groupBy(F.col("up").alias("conv_id"), (F.col("top") - 1).alias("depth"))
               .agg(F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved")))
    with_hanging = (found.join(hanging, ["conv_id", "depth"], "left")
                    .withColumn("leaves", F.col("leaves") + F.coalesce("more_leaves", F.lit(0)))
                    .withColumn("saved", F.col("saved") + F.coalesce("more_saved", F.lit(0)))
                    .withColumn("height", -F.col("depth")).withColumn("stretch", F.floor(F.col("height") / STRETCH)))
    for value, total in (("leaves", "n_leaves"), ("saved", "saved_tokens")):
        with_hanging = running_sum(with_hanging, ["conv_id"], "stretch", ["height"], value, total)
    return with_hanging.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
                               F.col("n_leaves").cast("long"), F.col("saved_tokens").cast("long"), "ends_sha256")
