"""Benchmark decontamination by latent semantic search, with a check of the words.

Items and passages are weighted by TF-IDF, with frequencies counted over all documents, and projected on the leading
singular vectors of the items' matrix.  A randomised SVD finds these: a random projection is multiplied by the matrix
and its transpose a few times, each time as one distributed pass over the items, and the small remainder is decomposed.

In that space every passage is compared with every item of a block, as one matrix product per batch.  A passage is a
candidate for an item if its likeness is at least a fixed part of what the item's own exact copy would reach.  So an
item of which few dimensions are left, or that fills a small part of a passage, has a lower cut than others.  Dimensions
grow with the items of a block.

The longest common subsequence of words then decides: an item is found in a candidate if most of its words follow in
order, or if fewer do, as in a paraphrase, and the passage also holds the item's answer.

An index of each item's rarest words finds the same passages without any loss, but slower; ``exact`` chooses it.

The items are sent to every task in blocks of bounded size; each block is one pass over the documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import chain, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from bridgeledger.llm.tokens import pieces, slices

#: Latent dimensions of a block: so many, and one more for every ITEMS_PER_DIMENSION items.
DIMENSIONS, ITEMS_PER_DIMENSION = 64, 8
#: Items of a block, at most (in expectation).
BLOCK_ITEMS = 2_000
#: Part of the likeness of an item's exact copy that makes a passage a candidate.
MIN_LIKENESS = 0.4
#: Bytes of text that a task compares at a time, and windows per matrix product.
CHUNK_BYTES, PRODUCT_ROWS = 2 << 20, 4096
#: Windows are so many steps of so many words long, and start at every step.
STEP, STEPS = 16, 3
#: Words of a document that are looked up at a time; bounds the memory of a task.
LOOKUP_WORDS = 1 << 16
#: Share of an item's words that must follow in order: alone, and together with its answer.
MIN_SHARE, MIN_PARAPHRASE_SHARE = 0.75, 0.5
PLAIN = bytes(i + 32 if 65 <= i <= 90 else i if i >= 128 or 97 <= i <= 122 or 48 <= i <= 57 else 32 for i in range(256))


def plain_words(text: bytes | None) -> list[bytes]:
    """Lower-case words without ASCII punctuation."""
    return [w for piece in pieces(text or b"") for w in piece.translate(PLAIN).split()]


def common_words(item: list[bytes], passage: list[bytes]) -> int:
    """Length of the longest common subsequence, with one bit per word of ``item``."""
    places: dict[bytes, int] = {}
    for i, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << i
    full = state = (1 << len(item)) - 1
    for word in passage:
        hit = state & places.get(word, 0)
        state = (state + hit | state - hit) & full
    return len(item) - state.bit_count()


class RareWords:
    """The rarest words of each item, by word, and how many of them a passage with ``min_share`` of the item has."""

    def __init__(self, items: list[np.ndarray], idf: np.ndarray, min_share: float):
        self.sizes = np.array([len(ids) for ids in items])
        self.reach = STEP * STEPS + 2 * self.sizes
        self.least = np.ones(len(items), np.int64)
        words, owners = [], []
        for i, ids in enumerate(items):
            may_lack = len(ids) - max(1, math.ceil(min_share * len(ids) - 1e-9))
            kinds, times = np.unique(ids, return_counts=True)
            order = np.argsort(-idf[kinds], kind="stable")
            held = np.cumsum(times[order])
            used = np.searchsorted(held, min(len(ids), may_lack + 1 + len(ids) // 4)) + 1
            self.least[i] = held[used - 1] - may_lack
            words.append(kinds[order[:used]])
            owners.append(np.full(used, i))
        word = np.concatenate(words)
        self.items = np.concatenate(owners)[np.argsort(word, kind="stable")]
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(word, minlength=len(idf)))])

    def passages(self, ids: np.ndarray) -> set[tuple[int, int]]:
        """(item, start of a window) of all passages of a text that can hold ``min_share`` of an item."""
        found = set()
        for start in range(0, len(ids), LOOKUP_WORDS):
            part = ids[start:start + LOOKUP_WORDS + int(self.reach.max())]
            times = self.starts[part + 1] - self.starts[part]
            at = np.flatnonzero(times)
            times = times[at]
            within = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            width = len(part) + int(self.reach.max())
            keys = np.sort(self.items[np.repeat(self.starts[part[at]], times) + within] * width + np.repeat(at, times))
            item = keys // width
            enough = np.searchsorted(keys, keys + self.reach[item]) - np.arange(len(keys)) >= self.least[item]
            for i, place in zip(item[enough].tolist(), (keys[enough] % width + start).tolist(), strict=True):
                size = int(self.sizes[i])
                first = max(0, (place - STEP * STEPS - size) // STEP + 1)
                found.update((i, STEP * k) for k in range(first, min(place + size, len(ids) - 1) // STEP + 1))
        return found


def like_passages(ids: np.ndarray, sizes: np.ndarray, weighted: np.ndarray, targets: np.ndarray) -> set[tuple[int, int, int]]:
    """(text, item, start of a window) for all windows of some texts that are like an item.

    ``ids`` are the words of all texts, ``sizes`` their lengths; ``targets`` are scaled so that a candidate reaches 1."""
    steps = -(-sizes // STEP)
    text_of = np.repeat(np.arange(len(sizes)), steps)
    first = np.cumsum(steps) - steps
    within = np.arange(len(ids)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    step = np.repeat(first, sizes) + within // STEP
    known = ids < len(weighted) - 1
    ids, step = ids[known], step[known]
    sums = np.zeros((len(text_of) + STEPS, weighted.shape[1]), np.float32)
    if len(step):
        edges = np.flatnonzero(np.r_[True, step[1:] != step[:-1]])
        sums[step[edges]] = np.add.reduceat(weighted[ids], edges)
    windows = sums[:len(text_of)].copy()
    text_after = np.r_[text_of, np.full(STEPS, -1)]
    for ahead in range(1, STEPS):
        windows += sums[ahead:len(text_of) + ahead] * (text_after[ahead:len(text_of) + ahead] == text_of)[:, None]
    found = set()
    for start in range(0, len(windows), PRODUCT_ROWS):
        window, item = np.nonzero(windows[start:start + PRODUCT_ROWS] @ targets >= 1)
        window += start
        found.update(zip(text_of[window].tolist(), item.tolist(), ((window - first[text_of[window]]) * STEP).tolist(), strict=True))
    return found


class Vocabulary:
    """Words of the items with their inverse document frequencies; other words count as the rarest."""

    def __init__(self, words: list[bytes]):
        self.index = dict(zip(words, range(len(words)), strict=True))
        self.idf = np.ones(len(words) + 1, np.float32)

    def ids(self, words: list[bytes]) -> np.ndarray:
        other = len(self.index)
        get = self.index.get
        return np.fromiter(map(get, words, repeat(other)), np.int64, len(words))


def frequencies(texts: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Inverse frequency of each word of all ``texts``, per step of STEP words."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n, total = np.zeros(len(vocabulary.index) + 1, np.int64), 0
        for batch in batches:
            for text in batch["text"]:
                ids = vocabulary.ids(plain_words(text))
                n += np.bincount(ids, minlength=len(n))
                total += len(ids) // STEP + 1
        n[-1] = total
        yield pd.DataFrame({"word": np.flatnonzero(n), "n": n[n > 0]})

    # One row per word of the items' block.
    found = texts.mapInPandas(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toPandas()
    n = np.zeros(len(vocabulary.index) + 1)
    n[found["word"].to_numpy(np.int64)] = found["n"]
    total = max(n[-1], 1)
    n[-1] = 0
    return np.log((total + 1) / (np.minimum(n, total) + 1) + 1e-3).astype(np.float32)


def singular_vectors(items: DataFrame, vocabulary: Vocabulary, dimensions: int, rounds: int = 3) -> np.ndarray:
    """Leading right singular vectors of the items' TF-IDF matrix, as (words, dimensions)."""
    size = len(vocabulary.index) + 1
    width = min(dimensions + 8, size)
    basis = np.linalg.qr(np.random.default_rng(0).standard_normal((size, width)))[0]

    def multiply(basis: np.ndarray) -> np.ndarray:
        """The matrix's transpose times the matrix times ``basis``, summed over the tasks' rows."""
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                total = np.zeros((size, width))
                for text in batch["text"]:
                    ids, times = np.unique(vocabulary.ids(plain_words(text)), return_counts=True)
                    row = times * vocabulary.idf[ids]
                    row = row / max(np.linalg.norm(row), 1e-9)
                    total[ids] += np.outer(row, row @ basis[ids])
                used = np.flatnonzero(np.abs(total).sum(1))
                yield pd.DataFrame(total[used], columns=names).assign(word=used)

        names = [f"d{i}" for i in range(width)]
        found = (items.mapInPandas(run, ", ".join(f"{x} double" for x in names) + ", word long")
                 .groupBy("word").agg(*[F.sum(x).alias(x) for x in names]).toPandas())
        product = np.zeros((size, width))
        product[found["word"].to_numpy(np.int64)] = found[names]
        return product

    for _ in range(rounds):
        basis = np.linalg.qr(multiply(basis))[0]
    values, rotation = np.linalg.eigh(basis.T @ multiply(basis))
    return (basis @ rotation[:, np.argsort(-values)[:dimensions]]).astype(np.float32)


def telling_answer(answer: list[bytes], text: list[bytes], idf: np.ndarray) -> list[bytes]:
    """``answer``, or the rarest quarter of the item's words in order if it is the whole item or lacks the
    rarest third."""
    order = np.argsort(-idf, kind="stable")
    if answer == text or answer and {text[i] for i in order[:-(-len(text) // 3)]}.isdisjoint(answer):
        return [text[i] for i in np.sort(order[:-(-len(text) // 4)])]
    return answer


def search_block(docs: DataFrame, items: DataFrame, guess_answers: bool, min_share: float, min_paraphrase_share: float,
                 exact: bool) -> DataFrame:
    """(doc_id, item_id, cosine, share, answered) for one block of items."""
    spark = docs.sparkSession
    rows = items.toPandas()
    texts = [plain_words(t) for t in rows["text"]]
    answers = [plain_words(t) for t in rows["answer"]]
    vocabulary = Vocabulary(sorted({w for words in texts for w in words}))
    vocabulary.idf = frequencies(docs, vocabulary)
    vectors = singular_vectors(items, vocabulary, DIMENSIONS + len(rows) // ITEMS_PER_DIMENSION)
    weighted = vocabulary.idf[:, None] * vectors
    ids = [vocabulary.ids(words) for words in texts]
    latent = np.stack([weighted[i].sum(0) for i in ids])
    length = np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)
    covered = np.array([[min(1, STEP * STEPS / len(i))] for i in ids])  # of a long item a window holds a part
    targets = np.ascontiguousarray((latent / length ** 2 / covered / MIN_LIKENESS).T, np.float32)
    latent /= length
    if guess_answers:
        answers = [telling_answer(a, t, vocabulary.idf[i]) for a, t, i in zip(answers, texts, ids, strict=True)]
    names = rows["item_id"].to_list()
    kinds_of = [frozenset(words) for words in texts]
    rare = RareWords(ids, vocabulary.idf, min_paraphrase_share) if exact else None
    shared = spark.sparkContext.broadcast((vocabulary, weighted, latent, targets, rare, texts, kinds_of, answers, names))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, weighted, latent, targets, rare, texts, kinds_of, answers, names = shared.value
        for batch in slices(batches, CHUNK_BYTES):
            read = [plain_words(text) for text in batch["text"].to_pylist()]
            sizes = np.fromiter(map(len, read), np.int64, len(read))
            ids = vocabulary.ids(list(chain.from_iterable(read)))
            starts = np.cumsum(sizes) - sizes
            if rare:
                places = {(doc, *p) for doc, (a, n) in enumerate(zip(starts.tolist(), sizes.tolist(), strict=True)) for p in rare.passages(ids[a:a + n])}
            else:
                places = like_passages(ids, sizes, weighted, targets)
            best: dict[tuple[int, int], tuple] = {}
            for doc, item, at in places:
                wanted = texts[item]
                passage = read[doc][max(0, at - len(wanted)):at + STEP * STEPS + len(wanted)]
                # Each word that the passage lacks is missing once or more.
                lacks = len(kinds_of[item]) - len(kinds_of[item].intersection(passage))
                if len(wanted) - lacks < min_paraphrase_share * len(wanted):
                    continue
                share = common_words(wanted, passage) / len(wanted)
                if share < min_paraphrase_share:
                    continue
                answered = bool(answers[item]) and common_words(answers[item], passage) == len(answers[item])
                if share >= min_share or answered:
                    window = ids[starts[doc] + at:starts[doc] + min(at + STEP * STEPS, sizes[doc])]
                    known = weighted[window[window < len(vocabulary.index)]].sum(0)
                    cosine = float(known @ latent[item] / max(np.linalg.norm(vocabulary.idf[window]), 1e-9))
                    best[doc, item] = max(best.get((doc, item), (0,)), (share, answered, cosine))
            docs_found = [doc for doc, _ in best]
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"].take(pa.array(docs_found, pa.int64())), pa.array([names[i] for _, i in best], id_type),
                pa.array([b[2] for b in best.values()], pa.float64()), pa.array([b[0] for b in best.values()], pa.float64()),
                pa.array([b[1] for b in best.values()], pa.bool_())], ["doc_id", "item_id", "cosine", "share", "answered"])

    id_type = to_arrow_type(items.schema["item_id"].dataType)
    kinds = [frame.schema[c].dataType.simpleString() for frame, c in ((docs, "doc_id"), (items, "item_id"))]
    return docs.mapInArrow(run, f"doc_id {kinds[0]}, item_id {kinds[1]}, cosine double, share double, answered boolean")


def find(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
         item_text: str = "text", answer: str | None = None, min_share: float = MIN_SHARE,
         min_paraphrase_share: float = MIN_PARAPHRASE_SHARE, exact: bool = False) -> DataFrame:
    """Benchmark items found in ``docs``: one row (doc_id, item_id, cosine, share, answered) per pair.

    share is the part of the item's words that follow in the passage in order; answered whether the passage holds
    the item's answer, all its words in order.  Without an ``answer`` column the item's last sentence stands for it,
    or its rarest words where that sentence is the whole item or has common words only.
    Null or empty texts match nothing; rows that share an id are searched separately."""
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text"))
    end = F.regexp_extract(F.col(item_text), r"([^.!?\n]+)[.!?\s]*$", 1) if answer is None else F.col(answer)
    items = (benchmark.select(F.col(item_id).alias("item_id"), F.col(item_text).cast("binary").alias("text"),
                              end.cast("binary").alias("answer"))
             .where(F.col(item_text).rlike(r"[\p{L}\p{N}]")))
    blocks = -(-items.count() // BLOCK_ITEMS)
    if not blocks:
        return rows.select("doc_id", items_id(items), F.lit(0.0).alias("cosine"), F.lit(0.0).alias("share"),
                           F.lit(False).alias("answered")).where(F.lit(False))
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    parts = [items.where(block == i) for i in range(blocks)]
    return reduce(DataFrame.unionByName, [
        search_block(rows, part, answer is None, min_share, min_paraphrase_share, exact) for part in parts if not part.isEmpty()])


def items_id(items: DataFrame):
    """A null of the items' id type."""
    return F.lit(None).cast(items.schema["item_id"].dataType).alias("item_id")


def remove(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", **limits) -> DataFrame:
    """``docs`` without those that hold a benchmark item, in its own columns.  Rows without an id stay."""
    found = find(docs, benchmark, doc_id, text, **limits).select(F.col("doc_id").alias("contaminated")).distinct()
    return docs.join(found, docs[doc_id] == found["contaminated"], "left_anti")
