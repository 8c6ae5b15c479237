"""Language identification by prediction by partial matching.

Each language has context trees over the bytes of its words: the bytes before a byte, back to the start
of the word, to a depth of four.  A byte is predicted from its longest context that occurred in training;
if it never followed there, the code escapes to the next shorter context.  With n bytes seen in a context, of
t kinds, a byte seen c times costs c / (n + t) and an escape t / (n + t).  Statistics are frozen after
training, so a text's code length is the sum over its words, and the shortest code names the language.

The models are fitted on a bounded sample of labelled texts for each language; every text is scored whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bridgeledger.llm.tokens import bags, contexts

DEPTH = 4
#: Distinct labelled texts that the model of a language is fitted on, at most (in expectation).
TEXTS_PER_LANGUAGE = 400
UNDETERMINED = "und"


class Trees:
    """Frozen statistics of one language: sorted (context, byte) and context keys by depth with their counts."""

    def __init__(self, words: list[bytes], counts: np.ndarray):
        keys, owners = contexts(words)
        self.levels = []
        for depth in range(DEPTH + 1):
            pairs, where = np.unique(keys & ((1 << 8 * (depth + 1)) - 1), return_inverse=True)
            n = np.bincount(where, counts[owners])
            parents, first, kinds = np.unique(pairs >> 8, return_index=True, return_counts=True) if depth else (
                np.zeros(1, np.int64), np.zeros(1, np.int64), np.array([len(pairs)]))
            order = np.argsort(pairs >> 8, kind="stable")
            total = np.add.reduceat(n[order], np.concatenate([[0], np.cumsum(kinds)[:-1]]))
            self.levels.append((pairs, n, parents, total, kinds))

    def bits(self, keys: np.ndarray) -> np.ndarray:
        """Code length of each byte after its context."""
        cost, open_ = np.zeros(len(keys)), np.arange(len(keys))
        for depth in range(DEPTH, -1, -1):
            pairs, n, parents, total, kinds = self.levels[depth]
            key = keys[open_] & ((1 << 8 * (depth + 1)) - 1)
            at = np.minimum(np.searchsorted(parents, key >> 8), len(parents) - 1)
            seen = parents[at] == key >> 8
            here = np.minimum(np.searchsorted(pairs, key), len(pairs) - 1)
            found = seen & (pairs[here] == key)
            size = total[at] + kinds[at]
            cost[open_] -= np.where(found, np.log2(n[here] / size), np.where(seen, np.log2(kinds[at] / size), 0))
            open_ = open_[~found]
        cost[open_] += 8  # a byte that the language never used
        return cost


def fit(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> dict[str, Trees]:
    """Trees per language from (text as binary, lang), sampled by a hash of the text to the given bound.

    Copies count once, so a language of few distinct texts is learned from all of them."""
    labelled = labelled.where("text is not null and lang is not null")
    sizes = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count_distinct(F.xxhash64("text")).alias("n")).collect()}
    if not sizes:
        return {}
    part = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, texts_per_language / n))])
    chance = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / F.lit(1 << 20)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                for words, found in bags(texts):
                    n = np.zeros(len(words), np.int64)
                    for ids, counts in found:
                        n[ids] += counts
                    yield pd.DataFrame({"lang": lang, "word": words, "n": n})

    counted = (labelled.where(chance < part[F.col("lang")]).dropDuplicates(["lang", "text"]).mapInPandas(count, "lang string, word binary, n long")
               .groupBy("lang", "word").agg(F.sum("n").alias("n")).toPandas())
    return {lang: Trees(rows["word"].to_list(), rows["n"].to_numpy()) for lang, rows in counted.groupby("lang")}


def identify(docs: DataFrame, learn: Column, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
             texts_per_language: int = TEXTS_PER_LANGUAGE) -> DataFrame:
    """(doc_id, held_out, lang_pred, score) for every row of ``docs``.

    ``learn`` marks the rows whose text and language may be learned from; held_out is its opposite.  lang_pred
    is the language with the shortest code, the first by name among equals, or ``und`` for a null text, one
    without a letter, or where nothing could be learned.  score is that language's share of probability among
    all languages, by code length per byte over 32 bytes at most, so that it does not saturate; 0 for ``und``."""
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(learn, F.lit(False)).alias("learn"),
                       F.col(text).cast("binary").alias("text"), F.col(lang).alias("lang"))
    trees = fit(rows.where("learn").select("text", "lang"), texts_per_language)
    languages = sorted(trees)
    models = docs.sparkSession.sparkContext.broadcast([trees[x] for x in languages])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lettered = np.array([t is not None and any(map(str.isalpha, t.decode("utf-8", "replace")))
                                 for t in batch["text"]], bool)
            costs = []
            for words, found in bags(batch["text"]) if languages else ():
                keys, owners = contexts(words)
                keys, where = np.unique(keys, return_inverse=True)
                bits = np.stack([np.bincount(owners, m.bits(keys)[where], len(words)) for m in models.value], 1)
                size = np.bincount(owners, minlength=len(words))
                costs += [(counts @ bits[ids]) / max(1, counts @ size[ids]) * min(32, counts @ size[ids])
                          for ids, counts in found]
            cost = np.array(costs).reshape(len(batch), -1)
            if languages:
                share = np.exp2(cost.min(1, keepdims=True) - cost)
                named = np.array(languages, object)[cost.argmin(1)]
                score = 1 / share.sum(1)
            else:
                named, score, lettered = UNDETERMINED, 0.0, np.zeros(len(batch), bool)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "held_out": batch["held_out"],
                                "lang_pred": np.where(lettered, named, UNDETERMINED), "score": np.where(lettered, score, 0.0)})

    kind = rows.schema["doc_id"].dataType.simpleString()
    return (rows.select("doc_id", (~F.col("learn")).alias("held_out"), "text")
            .mapInPandas(run, f"doc_id {kind}, held_out boolean, lang_pred string, score double"))
