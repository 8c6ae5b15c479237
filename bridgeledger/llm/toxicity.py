"""Toxicity by multiple-instance learning: document labels train a scorer of sentences.

A document is a bag of sentences.  Each sentence has a probability from the weights of its distinct
words, and a document is toxic if at least one of its sentences is (noisy-or: one minus the product
of the sentences' complements).  The weights are fitted through that combination, so labels of whole
documents are enough, and the fitted scorer then names the offending sentences.

The fit sees a bounded sample of labelled documents, chosen by a hash of their text; every text is
scored whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bridgeledger.llm.tokens import pieces

#: Labelled documents that the weights are fitted on, at most (in expectation).
FIT_DOCUMENTS = 10_000
#: A word gets a weight only if so many sampled documents have it.
MIN_DOCUMENTS = 5
#: Bytes of a word that count as its stem.
STEM = 6
STEPS = 150
#: Missing a toxic document costs so many false alarms.
TOXIC_COST = 3
#: Sentences less likely toxic than this count as clean beside a worse one; thousands of them would add up to an alarm.
FAINT = 0.05
ENDS = b".!?\n\r"
#: Lower-cases A-Z, ends a sentence at its marks and turns other ASCII punctuation into spaces.
PLAIN = bytes(10 if i in ENDS else i + 32 if 65 <= i <= 90 else i if i >= 128 or 97 <= i <= 122 or 48 <= i <= 57 or i == 39
              else 32 for i in range(256))


def sentences(text: bytes | None) -> list[list[bytes]]:
    """The words of each sentence that has any."""
    return [words for piece in pieces(text or b"") for part in piece.translate(PLAIN).split(b"\n") if (words := part.split())]


def features(words: list[bytes]) -> set[bytes]:
    """The distinct words of a sentence and, marked by a star, the stems that their endings share."""
    return {*words, *(w[:STEM] + b"*" for w in words if len(w) >= STEM)}


def fit_weights(texts: list[bytes], toxic: np.ndarray) -> dict[bytes, float]:
    """Weight of each word and stem, and under the empty word the bias of a sentence."""
    documents: dict[bytes, int] = {}
    bags = [[features(words) for words in sentences(text)] for text in texts]
    for bag in bags:
        for word in set().union(*bag):
            documents[word] = documents.get(word, 0) + 1
    words = [w for w, n in documents.items() if n >= MIN_DOCUMENTS]
    index = dict(zip(words, range(len(words)), strict=True))
    ids, sentence, owner = [], [], []
    for i, bag in enumerate(bags):
        for part in bag:
            known = [index[w] for w in part if w in index]
            ids += known
            sentence += [len(owner)] * len(known)
            owner.append(i)
    ids, sentence, owner = (np.array(x, np.int64) for x in (ids, sentence, owner))
    rate = min(max(toxic.mean() if len(toxic) else 0.5, 1e-3), 1 - 1e-3)
    weight, bias = np.zeros(len(words)), np.log(rate / max(1.0, len(owner) / max(1, len(texts))))
    first, second = np.zeros(len(words) + 1), np.zeros(len(words) + 1)
    for step in range(1, STEPS + 1):  # gradient descent with Adam's step sizes
        p = 1 / (1 + np.exp(-np.clip(bias + np.bincount(sentence, weight[ids], len(owner)), -30, 30)))
        clean = np.exp(np.bincount(owner, np.log1p(-np.minimum(p, 1 - 1e-9)), len(texts)))
        pull = np.where(toxic > 0, -TOXIC_COST * clean / np.maximum(1 - clean, 1e-6), 1.0)[owner] * p
        slope = np.append(np.bincount(ids, pull[sentence], len(words)) + 0.3 * weight, pull.sum())
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        move = 0.3 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        weight, bias = weight - move[:-1], bias - move[-1]
    return dict(zip(words, weight.tolist(), strict=True)) | {b"": float(bias)}


def noisy_or(p: np.ndarray) -> float:
    """Probability that any sentence is toxic: of the worst one and all that aren't faint."""
    telling = np.minimum(p[p >= min(FAINT, p.max())], 1 - 1e-12)
    return float(-np.expm1(np.log1p(-telling).sum()))


class Weights(dict):
    """Weight of any word with its stem, kept once it has been looked up."""

    LARGEST = 500_000

    def __init__(self, fitted: dict[bytes, float]):
        super().__init__()
        self.fitted = fitted

    def __missing__(self, word: bytes) -> float:
        if len(self) > self.LARGEST:
            self.clear()
        self[word] = weight = sum(self.fitted.get(x, 0.0) for x in features([word]))
        return weight

    def logit(self, words: list[bytes]) -> float:
        """Log odds that a sentence is toxic.  Words that share a stem count it once."""
        total = sum(map(self.__getitem__, distinct := set(words)))
        if total > 0 and len(stems := [w[:STEM] for w in distinct if len(w) >= STEM]) > len(set(stems)):
            total = sum(self.fitted.get(x, 0.0) for x in features(words))
        return total + self.fitted.get(b"", -30.0)


def fit(labelled: DataFrame, fit_documents: int = FIT_DOCUMENTS) -> dict[bytes, float]:
    """Weights from (text as binary, toxic), sampled to the given bound; rows with a null are not used."""
    labelled = labelled.where("text is not null and toxic is not null")
    n = labelled.count()
    sample = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < F.lit(int(min(1.0, fit_documents / max(1, n)) * (1 << 20))))

    def train(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("text")
        weights = fit_weights(rows["text"].to_list(), rows["toxic"].to_numpy(float))
        return pd.DataFrame({"word": list(weights), "weight": list(weights.values())})

    fitted = sample.groupBy(F.lit("sample")).applyInPandas(train, "word binary, weight double").toPandas()
    return {bytes(w): x for w, x in zip(fitted["word"], fitted["weight"], strict=True)}


def score(docs: DataFrame, labels: DataFrame, learn: Column, doc_id: str = "doc_id", text: str = "text",
          toxic: str = "toxic", fit_documents: int = FIT_DOCUMENTS) -> DataFrame:
    """Toxicity of every row of ``docs``: doc_id, held_out, score, predicted, worst_sentence, worst_score.

    ``labels`` has the id and 0 or 1 of some documents; only those whose row in ``docs`` has ``learn`` are
    learned from, and held_out is its opposite.  score is the noisy-or of the sentences (see ``noisy_or``), 0 for a text
    without words.  predicted is 1 from 0.5 on.  worst_sentence is the position (from 0) of the sentence with the
    highest score, null without sentences.  Without any usable label every score is 0."""
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(learn, F.lit(False)).alias("learn"),
                       F.col(text).cast("binary").alias("text"))
    known = labels.where(F.col(toxic).isNotNull()).groupBy(F.col(doc_id).alias("labelled")).agg(F.max(toxic).alias("toxic"))
    fitted = fit(rows.where("learn").join(known, F.col("doc_id") == F.col("labelled")).select("text", "toxic"), fit_documents)
    # Only words that occur in the bounded sample have a weight.
    model = docs.sparkSession.sparkContext.broadcast(fitted)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights = Weights(model.value)
        for batch in batches:
            out = []
            for text in batch["text"]:
                logits = np.array([weights.logit(words) for words in sentences(text)])
                if not len(logits):
                    out.append((0.0, None, None))
                    continue
                p = 1 / (1 + np.exp(-np.clip(logits, -30, 30)))
                worst = int(p.argmax())
                out.append((noisy_or(p), worst, float(p[worst])))
            score = np.array([x[0] for x in out])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "held_out": batch["held_out"], "score": score,
                                "predicted": (score >= 0.5).astype(np.int32), "worst_sentence": pd.array([x[1] for x in out], "Int32"),
                                "worst_score": pd.array([x[2] for x in out], "Float64")})

    kind = rows.schema["doc_id"].dataType.simpleString()
    return (rows.select("doc_id", (~F.col("learn")).alias("held_out"), "text")
            .mapInPandas(run, f"doc_id {kind}, held_out boolean, score double, predicted int, worst_sentence int, worst_score double"))
