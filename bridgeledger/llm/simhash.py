"""Near-duplicate documents by SimHash fingerprints and a Gray-order hierarchical index.

A fingerprint has one bit for each bit position of 64-bit shingle hashes: 1 where over half of the
document's shingles have it set.  Documents are linked when at most ``max_bits`` bits differ, and
groups are the connected components of those links.

Finding the links without comparing all pairs:

1. Equal fingerprints are reduced to one row with their smallest document id, so exact copies cost
   nothing further on.
2. The 64 bits are cut into eight blocks.  Two fingerprints at two bits or fewer agree on at least six
   blocks, so each fingerprint is filed under all 28 choices of six blocks.  A file's members differ in
   16 bits only, hence it never holds more than 65,536 fingerprints, however large a group of near copies is.
3. Within a batch of files, the members are sorted by Gray rank, which brings fingerprints with common
   bits together.  Runs of members form the leaves of a hierarchy whose upper nodes keep the bit pattern
   that all their members share.  A search goes down from the root and drops a node, with everything
   below it, once the differences from its shared pattern exceed the limit.
4. Each file reports its members' local groups as links to one member, and the links of all files are
   joined into components by :mod:`bridgeledger.llm.components`.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bridgeledger.llm.components import components
from bridgeledger.llm.storage import stored
from bridgeledger.llm.tokens import pieces, words

SHINGLE_WORDS = 3
MAX_BITS = 2
BLOCK_BITS = 8
FAN_OUT = 8


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text: XXH64 (seed 42) of its space-joined shingles, repeats included.

    A text with fewer words than a shingle is one shingle; a text without words has fingerprint 0."""
    ones, n, tail = np.zeros(64, np.int64), 0, []
    for piece in pieces(text or b""):
        found = tail + words(piece)
        shingles = list(map(b" ".join, zip(*(found[i:] for i in range(shingle_words)), strict=False)))
        if shingles:
            hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), np.uint64, len(shingles))
            for start in range(0, len(hashes), 4096):
                ones += np.unpackbits(hashes[start:start + 4096].view(np.uint8).reshape(-1, 8), axis=1).sum(0, np.int64)
            n += len(shingles)
        tail = found[-(shingle_words - 1):] if shingle_words > 1 else []
    if not n:
        if not tail:
            return 0
        return xxhash.xxh64_intdigest(b" ".join(tail), 42)
    return int(np.packbits(2 * ones > n).view(np.uint64)[0])


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint as a long) for every row."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = np.array([fingerprint(t, shingle_words) for t in batch["text"]], np.uint64).view(np.int64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fingerprint": found})

    kind = docs.schema[doc_id].dataType.simpleString()
    return (docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text"))
            .mapInPandas(run, f"doc_id {kind}, fingerprint long"))


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the reflected Gray sequence: the xor of all its right shifts."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def linked_pairs(files: np.ndarray, codes: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (i, j), i < j, of members of the same file at ``max_bits`` or fewer differing bits.

    ``files`` is ascending, and ``codes`` are in Gray order within each file."""
    # Each node keeps the pattern and mask of the bits that its members share, and its range of files.
    levels = [(codes, np.full(len(codes), ~np.uint64(0)), files, files)]
    while len(levels[-1][0]) > 1:
        pattern, mask, low, high = levels[-1]
        at = np.arange(0, len(pattern), FAN_OUT)
        ones = np.bitwise_and.reduceat(pattern | ~mask, at)
        zeros = np.bitwise_and.reduceat(~pattern | ~mask, at)
        same = np.bitwise_and.reduceat(mask, at) & (ones | zeros)
        levels.append((ones & same, same, low[at], high[np.minimum(at + FAN_OUT, len(pattern)) - 1]))
    query, node = np.arange(len(codes)), np.zeros(len(codes), np.int64)
    for pattern, mask, low, high in reversed(levels):
        if len(pattern) > 1:
            query = np.repeat(query, FAN_OUT)
            node = (node[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
            inside = node < len(pattern)
            query, node = query[inside], node[inside]
        near = (low[node] <= files[query]) & (files[query] <= high[node])
        query, node = query[near], node[near]
        near = np.bitwise_count((codes[query] ^ pattern[node]) & mask[node]) <= max_bits
        query, node = query[near], node[near]
    later = query < node
    return query[later], node[later]


def local_roots(n: int, left: np.ndarray, right: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each of ``n`` members the smallest id in its component under the pairs (left, right)."""
    root = ids.copy()
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        if (new == root).all():
            return root
        root = new


def links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(a, b): links between representatives that connect all fingerprints at ``max_bits`` or fewer bits.

    ``distinct`` has one row per fingerprint: fingerprint and rep, a long that stands for it."""
    blocks = 64 // BLOCK_BITS
    masks = [sum(((1 << BLOCK_BITS) - 1) << (BLOCK_BITS * b) for b in kept)
             for kept in combinations(range(blocks), blocks - max_bits)]
    signed = [m - (1 << 64) if m >= 1 << 63 else m for m in masks]
    filed = (distinct.select("fingerprint", "rep", F.posexplode(F.array(*[
        F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")) for m in signed])).alias("choice", "shared"))
        .groupBy("choice", "shared").agg(F.collect_list(F.struct("fingerprint", "rep")).alias("members"))
        .where(F.size("members") > 1)
        .select(F.col("members.fingerprint").alias("codes"), F.col("members.rep").alias("reps")))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            files = np.repeat(np.arange(len(batch)), batch["codes"].map(len))
            codes = np.concatenate(batch["codes"].to_list()).astype(np.int64).view(np.uint64)
            reps = np.concatenate(batch["reps"].to_list()).astype(np.int64)
            order = np.lexsort((gray_rank(codes), files))
            files, codes, reps = files[order], codes[order], reps[order]
            left, right = linked_pairs(files, codes, max_bits)
            root = local_roots(len(reps), left, right, reps)
            moved = root != reps
            yield pd.DataFrame({"a": reps[moved], "b": root[moved]}).drop_duplicates()

    return filed.mapInPandas(run, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    fingerprint is 16 lower-case hex digits; component_id the smallest document id that can be reached
    over links, the document's own included.  A null or empty text has fingerprint 0 and is linked like any
    other.  Rows that share an id keep a row each.  Rows without an id are returned with their fingerprint;
    they link no other rows, and take the component of equal fingerprints, or null.  Ids are whole numbers."""
    prints = stored(fingerprints(docs, doc_id, text, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").cast("long").alias("rep"))
                      .where(F.col("rep").isNotNull()), "distinct-fingerprints")
    groups = components(links(distinct, max_bits))
    labels = (distinct.join(groups, distinct["rep"] == groups["node"], "left")
              .select("fingerprint", F.coalesce("component", "rep").alias("component_id")))
    return (prints.join(labels, "fingerprint", "left")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))


def keep_one(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **limits) -> DataFrame:
    """``docs`` with one document of each group, the one with the smallest id, in its own columns.

    Rows without an id stay; of rows that share a kept id, all stay."""
    later = (near_duplicates(docs, doc_id, text, **limits)
             .where(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias("later_copy")).distinct())
    return docs.join(later, docs[doc_id] == later["later_copy"], "left_anti")
