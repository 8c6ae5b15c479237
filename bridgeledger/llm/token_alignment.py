"""Alignment of two tokenizers: which tokens of one cover the same bytes as which tokens of the other.

Both tokenizers read the text with a space before it: one is a byte-level BPE, the other a SentencePiece model.
Wherever a token of each ends at the same byte, a group of aligned tokens closes.

Neither tokenizer looks across a single blank between two other characters, so a group always closes there.
That makes alignments of text fragments a monoid.  A fragment cut at any place has an open prefix up to
its first such blank, closed groups, and an open suffix after its last one.  Composing two fragments joins
the suffix of the left with the prefix of the right, which closes them, and adds up the rest.  Very long
documents are cut into fragments by length, composed by aggregation, and their parts are aligned in many tasks.
The same property lets a task align each distinct word once and add words up.

Every pair of tokens that overlaps is a link.  A first pass counts the documents in which each pair is linked.  A
second one adds these counts up for each document.  The table of pairs is bounded by the two
vocabularies, not by the texts; it is broadcast in slices of a fixed size, and sums over slices add up.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bridgeledger.llm.digests import joined_sha256
from bridgeledger.llm.storage import stored
from bridgeledger.llm.tokens import cells, slices

#: Characters of a fragment; longer documents are cut.
FRAGMENT = 32_000
#: Bytes of text that a task reads at a time.
CHUNK_BYTES = 4 << 20
#: Words whose alignment a worker remembers.
REMEMBERED = 300_000
#: Token pairs that are broadcast at a time: 16 bytes each in every worker.
SLICE = 6_000_000
#: Bits of a token id; a pair is one integer of twice as many.
ID_BITS = 18
CUT = re.compile(r"(?<=\S) (?=\S)")
#: What splits a text before byte-level BPE merges within the parts.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
COUNTS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


def byte_alphabet() -> dict[str, int]:
    """The characters that stand for bytes in a byte-level vocabulary: printable ones for themselves, then from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def byte_level(model: bytes) -> tuple[Callable[[str], list[int]], list[bytes]]:
    """The encoder of a byte-level BPE in JSON, and the bytes of each id."""
    import tiktoken

    loaded = json.loads(model)["model"]
    alphabet = byte_alphabet()
    special = {t["id"] for t in json.loads(model)["added_tokens"]}
    tokens = {i: bytes(alphabet[c] for c in t) for t, i in loaded["vocab"].items() if i not in special}
    merged = [loaded["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in loaded["merges"]]
    if merged != sorted(merged):
        raise ValueError("the ids of merged tokens must follow the order of the merges")
    encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks={t: i for i, t in tokens.items()}, special_tokens={})
    return encoding.encode_ordinary, [tokens.get(i, b"") for i in range(max(tokens) + 1)]


def piece_level(model: bytes) -> tuple[Callable[[list[str]], list[list[int]]], list[bytes]]:
    """The encoder of a SentencePiece model, and the bytes of each id."""
    import sentencepiece

    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    names = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())]
    if any("▁" in name.lstrip("▁") for name in names):
        raise ValueError("pieces must not reach across a blank")
    output = [bytes([int(n[1:-1], 16)]) if pieces.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
    return lambda texts: pieces.encode(texts, num_threads=1), output


def joined(texts: pa.Array, offsets: np.ndarray, separator: str) -> pa.Array:
    """One text for each two neighbouring offsets: the texts between them."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), texts), separator)


class Words:
    """Alignments of single words, each worked out when it is first met."""

    def __init__(self, byte_model: bytes, piece_model: bytes, pairs: np.ndarray | None = None, counts: np.ndarray | None = None,
                 best: np.ndarray | None = None):
        (self.encode_a, self.bytes_a), (self.encode_b, self.bytes_b) = byte_level(byte_model), piece_level(piece_model)
        self.length_a, self.length_b = (np.fromiter(map(len, t), np.int64, len(t)) for t in (self.bytes_a, self.bytes_b))
        self.pairs, self.counts, self.best = pairs, counts, best
        self.forget()

    def forget(self) -> None:
        self.index: defaultdict[str, int] = defaultdict()
        self.index.default_factory = self.index.__len__
        self.groups = pa.array([], pa.string())  # only where pair counts are given
        self.sums = np.zeros((0, len(COUNTS)), np.int64)
        self.whole = np.zeros(0, bool)
        self.links = np.zeros(0, np.int64)

    def whole_words(self, texts: list[bytes], found_a: list[list[int]], found_b: list[list[int]]) -> np.ndarray:
        """For which texts both tokenizers give all bytes back."""
        alike = True
        for found, output in ((found_a, self.bytes_a), (found_b, self.bytes_b)):
            given = [b"".join(map(output.__getitem__, ids)) for ids in found]
            alike = alike and given == texts
            if not alike:
                texts = [t if t == g else None for t, g in zip(texts, given, strict=True)]
        return np.ones(len(texts), bool) if alike else np.array([t is not None for t in texts])

    def learn(self, words: list[str]) -> None:
        """Align new words, each with a blank before it."""
        spaced = [" " + w for w in words]
        found_a, found_b = list(map(self.encode_a, spaced)), self.encode_b(words)
        whole = self.whole_words([t.encode("utf-8", "replace") for t in spaced], found_a, found_b)
        for i in np.flatnonzero(~whole).tolist():
            found_a[i] = found_b[i] = []
        n_a, n_b = (np.fromiter(map(len, f), np.int64, len(f)) for f in (found_a, found_b))
        a, b = (np.fromiter(chain.from_iterable(f), np.int64, n.sum()) for f, n in ((found_a, n_a), (found_b, n_b)))
        end_a, end_b = np.cumsum(self.length_a[a]), np.cumsum(self.length_b[b])
        start_a, start_b = end_a - self.length_a[a], end_b - self.length_b[b]
        # A group closes where both end; words end there too.
        last_a, last_b = np.flatnonzero(np.isin(end_a, end_b, True)) + 1, np.flatnonzero(np.isin(end_b, end_a, True)) + 1
        closed = np.searchsorted(last_a, np.r_[0, np.cumsum(n_a)], side="right")
        if self.pairs is not None:
            sides = [joined(pa.array(ids).cast(pa.string()), np.r_[0, last], ",") for ids, last in ((a, last_a), (b, last_b))]
            self.groups = pa.concat_arrays([self.groups, joined(pc.binary_join_element_wise(*sides, "|"), closed, ";")])
        # The tokens of b that overlap a token of a lie side by side.
        first = np.searchsorted(end_b, start_a, side="right")
        overlaps = np.searchsorted(start_b, end_a, side="left") - first
        links = np.repeat(a, overlaps) << ID_BITS | b[cells(overlaps, first)]
        word = np.repeat(np.repeat(np.arange(len(words)), n_a), overlaps)
        n_links = np.bincount(word, minlength=len(words))
        total = best = np.zeros(len(words), np.int64)
        if self.pairs is not None and len(self.pairs):
            at = np.minimum(np.searchsorted(self.pairs, links), len(self.pairs) - 1)
            known = self.pairs[at] == links
            total = np.bincount(word, self.counts[at] * known, len(words)).astype(np.int64)
            best = np.bincount(word, self.best[at] & known, len(words)).astype(np.int64)
        self.sums = np.concatenate([self.sums, np.stack([n_a, n_b, np.diff(closed), n_links, best, total], 1)])
        self.whole = np.concatenate([self.whole, whole])
        self.links = np.concatenate([self.links, links])

    def read(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """(words, text): the words of all texts by number, and the text that each is in."""
        if len(self.index) > REMEMBERED:
            self.forget()
        known = len(self.index)
        cut = [CUT.split(t) if t else [] for t in texts]
        sizes = np.fromiter(map(len, cut), np.int64, len(cut))
        words = np.fromiter(map(self.index.__getitem__, chain.from_iterable(cut)), np.int64, sizes.sum())
        self.learn(list(islice(self.index, known, None)))
        return words, np.repeat(np.arange(len(texts)), sizes)


@lru_cache(maxsize=1)
def kept(run: str) -> dict[str, Words]:
    """What a worker keeps from one task of a run to the next."""
    return {}


def remembered(run: str, make: Callable[[], Words]) -> Words:
    if not kept(run):
        kept(run)["words"] = make()
    return kept(run)["words"]


def linked_pairs(texts: DataFrame, make: Callable[[], Words]) -> DataFrame:
    """(doc, pair, n): per chunk of texts, in how many each pair is linked.

    Rows of ``texts`` (doc, text) with a doc are parts of it and stay apart; a pair of -1 says that the doc has no tokens."""
    run_id = uuid.uuid4().hex

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = remembered(run_id, make)
        for batch in slices(batches, CHUNK_BYTES):
            found, text = words.read(batch["text"].to_pylist())
            bad = np.zeros(len(batch), bool)
            bad[text[~words.whole[found]]] = True
            once = np.unique(text[~bad[text]] << 32 | found[~bad[text]])
            found, text = once & 0xFFFFFFFF, once >> 32
            n_links = words.sums[:, 3]
            linked = np.repeat(text, n_links[found]) << 2 * ID_BITS | words.links[cells(n_links[found], (np.cumsum(n_links) - n_links)[found])]
            linked = np.unique(linked)
            text, pair = linked >> 2 * ID_BITS, linked & (1 << 2 * ID_BITS) - 1
            doc = pc.fill_null(batch["doc"], -1).to_numpy()
            apart = doc[text] >= 0
            pairs, n = np.unique(pair[~apart], return_counts=True)
            marks = doc[bad & (doc >= 0)]
            docs = np.concatenate([np.full(len(pairs), -1), doc[text[apart]], marks])
            yield pa.RecordBatch.from_arrays([
                pa.array(docs, mask=docs < 0), pa.array(np.concatenate([pairs, pair[apart], np.full(len(marks), -1)])),
                pa.array(np.concatenate([n, np.ones(len(docs) - len(pairs), np.int64)]))], ["doc", "pair", "n"])

    return texts.select("doc", "text").mapInArrow(run, "doc long, pair long, n long")


def aligned(texts: DataFrame, make: Callable[[], Words]) -> DataFrame:
    """``texts`` (doc_id, doc, part, ...) with their counts instead of the text, whole (false if a tokenizer loses bytes),
    and groups: their hash, or for parts of a doc the groups themselves."""
    run_id, kept_columns = uuid.uuid4().hex, [c for c in texts.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = remembered(run_id, make)
        for batch in slices(batches, CHUNK_BYTES):
            found, text = words.read(batch["text"].to_pylist())
            whole = np.ones(len(batch), bool)
            whole[text[~words.whole[found]]] = False
            ends = np.r_[0, np.cumsum(np.bincount(text, minlength=len(batch)))]
            groups = [t if t and g else "" for t, g in zip(joined(words.groups.take(pa.array(found)), ends, ";").to_pylist(), whole.tolist(), strict=True)]
            groups = [hashlib.sha256(t.encode()).hexdigest() if t and d is None else t for t, d in zip(groups, batch["doc"].to_pylist(), strict=True)]
            sums = [np.bincount(text, words.sums[found, i], len(batch)).astype(np.int64) * whole for i in range(len(COUNTS))]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept_columns), *map(pa.array, sums), pa.array(whole), pa.array(groups, pa.string())],
                                             [*kept_columns, *COUNTS, "whole", "groups"])

    schema = [f"{c} {texts.schema[c].dataType.simpleString()}" for c in kept_columns]
    return texts.mapInArrow(run, ", ".join([*schema, *(f"{c} long" for c in COUNTS), "whole boolean", "groups string"]))


def fragments(docs: DataFrame) -> DataFrame:
    """(doc_id, doc, part, text): long documents in parts that both tokenizers read like the whole.

    Each document is cut by length.  A fragment gives its open prefix, what is closed, and its open suffix; a suffix is
    composed with all that follows it up to the next prefix, which may span fragments without any blank."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, doc_id, text in zip(batch["doc"], batch["doc_id"], batch["text"], strict=True):
                text, rows = text.as_py(), []
                for no, at in enumerate(range(0, len(text), FRAGMENT)):
                    piece = text[at:at + FRAGMENT]
                    first = last = CUT.search(piece)
                    for last in CUT.finditer(piece):
                        pass
                    rows.append((no, piece[:first.start()], piece[first.end():last.start()] if first.end() < last.start() else None, piece[last.end():], 1)
                                if first else (no, piece, None, None, 0))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([doc.as_py()] * len(rows)), pa.array([doc_id.as_py()] * len(rows), doc_id.type),
                     *(pa.array(c, t) for c, t in zip(zip(*rows, strict=True), [pa.int64(), *[pa.string()] * 3, pa.int64()], strict=True))],
                    ["doc", "doc_id", "no", "prefix", "closed", "suffix", "cuts"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    cut = (docs.withColumn("doc", F.monotonically_increasing_id())
           .mapInArrow(run, f"doc long, doc_id {kind}, no long, prefix string, closed string, suffix string, cuts long"))
    seen = F.sum("cuts").over(Window.partitionBy("doc").orderBy("no"))
    ordered = stored(cut, "fragments").withColumn("seen", seen)
    # Open ends between the same two cuts belong together; they come after the closed part of the cut before them.
    part = [F.struct((2 * F.col("seen") - F.col("cuts") * 2).alias("part"), F.col("prefix").alias("text")),
            F.struct((2 * F.col("seen") - 1).alias("part"), F.col("closed").alias("text")),
            F.struct((2 * F.col("seen")).alias("part"), F.col("suffix").alias("text"))]
    return (ordered.select("doc", "doc_id", "no", F.posexplode(F.array(*part)).alias("place", "found")).where("found.text is not null")
            .groupBy("doc", "found.part").agg(F.first("doc_id").alias("doc_id"), F.array_join(F.transform(
                F.sort_array(F.collect_list(F.struct("no", "place", "found.text"))), lambda x: x["text"]), "").alias("text")))


def pair_counts(texts: DataFrame, make: Callable[[], Words]) -> DataFrame:
    """(pair, docs, best): in how many documents each pair is linked, and whether that is the most for its first token."""
    found = stored(linked_pairs(texts, make).groupBy("doc", "pair").agg(F.sum("n").alias("n")), "pairs")
    parts = found.where("doc is not null")
    good = parts.join(parts.where("pair < 0").select("doc"), "doc", "left_anti").select("pair", F.lit(1).cast("long").alias("n"))
    counts = found.where("doc is null").select("pair", "n").unionByName(good).groupBy("pair").agg(F.sum("n").alias("docs"))
    counts = stored(counts.withColumn("a", F.shiftright("pair", ID_BITS)), "pair-counts")
    return stored(counts.join(counts.groupBy("a").agg(F.max("docs").alias("most")), "a")
                  .select("a", "pair", "docs", (F.col("docs") == F.col("most")).alias("best")), "pair-counts")


def align(docs: DataFrame, byte_model: str, piece_model: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, n_a and n_b (tokens), n_groups, n_links, n_best, count_sum, groups_sha256.

    ``byte_model`` is the JSON file of a byte-level BPE without normaliser, ``piece_model`` a SentencePiece file; they
    are read where this is called.  Special tokens inside a text are plain text.  A pair's count is the number of rows in
    which it is linked: n_best counts links whose count no other pair of the same first token exceeds, and count_sum adds
    the counts of all links up.  The hash covers ``a1,a2|b1;a3|b2,b3``, the ids of each group in order.

    A null or empty text, and one of which a tokenizer loses bytes, has zeros and an empty hash and counts for no pair."""
    spark: SparkSession = docs.sparkSession
    files = []
    for name in (byte_model, piece_model):
        with open(name, "rb") as file:
            files.append(spark.sparkContext.broadcast(file.read()))

    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    is_long = F.coalesce(F.length("text"), F.lit(0)) > FRAGMENT
    parts = stored(fragments(docs.where(is_long)), "parts")
    none = F.lit(None).cast("long")
    texts = docs.where(~is_long).select("doc_id", none.alias("doc"), none.alias("part"), "text").unionByName(parts)

    counts = pair_counts(texts, lambda: Words(files[0].value, files[1].value))
    n_slices = max(1, -(-counts.count() // SLICE))
    if n_slices > 1:  # the slices' rows meet again by number
        texts = stored(texts.withColumn("row", F.monotonically_increasing_id()), "texts")
    done = None
    for i in range(n_slices):
        table = counts.where(F.col("a") % n_slices == i).toArrow()
        order = np.argsort(table["pair"].to_numpy())
        known = spark.sparkContext.broadcast([table[c].to_numpy()[order] for c in ("pair", "docs", "best")])
        found = aligned(texts, lambda known=known: Words(files[0].value, files[1].value, *known.value))
        done = found if done is None else done.unionByName(found)
    if n_slices > 1:
        done = done.groupBy("row").agg(*[(F.sum if c in ("n_best", "count_sum") else F.first)(c).alias(c) for c in done.columns if c != "row"])

    groups = F.when(F.col("whole"), F.col("groups")).otherwise("").alias("groups_sha256")
    if parts.isEmpty():
        return done.select("doc_id", *COUNTS, groups)
    done = stored(done, "aligned")
    long = done.where("doc is not null")
    hashes = joined_sha256(long, ["doc"], "part", "groups", ";", "groups")
    composed = (long.groupBy("doc").agg(F.first("doc_id").alias("doc_id"), F.min("whole").alias("whole"), *[F.sum(c).alias(c) for c in COUNTS])
                .join(hashes, "doc"))
    return done.where("doc is null").select("doc_id", *COUNTS, groups).unionByName(composed.select(
        "doc_id", *[F.when(F.col("whole"), F.col(c)).otherwise(0).alias(c) for c in COUNTS], groups))
