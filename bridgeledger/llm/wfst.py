"""SentencePiece encoding and decoding as a weighted finite-state transducer.

The transducer is composed of three parts.  The normaliser maps text to the alphabet of the pieces: the model's
character map rewrites the longest source that it knows at each place, and blanks become the word mark, with one more at the start.  The piece lexicon maps spans of characters to piece ids.
Byte fallback maps a character that no piece covers to the ids of its UTF-8 bytes.  Encoding composes them
with a text and takes the shortest path in the tropical semiring: weights add along a path, the least wins.

In a unigram model the weight of a piece is its negative log probability.  A byte-pair model ranks merges
instead, so there the weight of an arc depends on the arc before it: it is infinite if the merges would not
leave the two pieces side by side, and zero otherwise.  One finite path remains, the one that merging gives.
Ids therefore equal those of the library that made the model, for both kinds.

Where no piece has a word mark after another character, paths cannot cross from one word into the
next.  Then each word is composed by itself, and its path is kept for its next occurrence.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bridgeledger.llm.tokens import cells, slices

MARK = "▁"
#: Paths, and pairs of pieces, that a worker remembers.
REMEMBERED = 300_000
#: Bytes of text that a task encodes at a time.
CHUNK_BYTES = 4 << 20
UNIGRAM, BYTE_PAIR = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, BYTE = 1, 2, 3, 4, 6
INFINITE = float("inf")


class CharacterMap:
    """The normaliser's rewriting transducer: at each place the longest source that matches gives its target."""

    def __init__(self, rules: list[tuple[str, str]]):
        self.rules = dict(rules)
        self.longest = max(map(len, self.rules))
        first = np.unique([ord(source[0]) for source in self.rules])
        runs = np.split(first, np.flatnonzero(np.diff(first) > 1) + 1)
        self.start = re.compile("[" + "".join(f"\\U{r[0]:08x}-\\U{r[-1]:08x}" for r in runs) + "]")

    def __call__(self, text: str) -> str:
        found, at = [], 0
        for match in self.start.finditer(text):
            start = match.start()
            for end in range(start + self.longest, start, -1) if start >= at else ():
                target = self.rules.get(text[start:end])
                if target is not None:
                    found += text[at:start], target
                    at = min(end, len(text))
                    break
        return "".join(found) + text[at:]


class Transducer:
    """A compiled SentencePiece model."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceNormalizer, sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        normal = proto.normalizer_spec
        if not normal.escape_whitespaces or proto.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("only models that mark the starts of words can be compiled")
        if proto.trainer_spec.model_type not in (UNIGRAM, BYTE_PAIR) or any(p.type == USER_DEFINED for p in proto.pieces):
            raise ValueError("only unigram and byte-pair models without user-defined pieces can be compiled")
        self.merges = proto.trainer_spec.model_type == BYTE_PAIR
        self.rewrite = CharacterMap(SentencePieceNormalizer(model_proto=model).decompile()) if normal.precompiled_charsmap else None
        self.prefix, self.squeeze = normal.add_dummy_prefix, normal.remove_extra_whitespaces
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == NORMAL}
        self.score = {p.piece: p.score for p in proto.pieces if p.type == NORMAL}
        self.unknown = next(i for i, p in enumerate(proto.pieces) if p.type == UNKNOWN)
        self.bytes = [i for i, p in enumerate(proto.pieces) if p.type == BYTE]
        output = [bytes([int(p.piece[1:-1], 16)]) if p.type == BYTE else b"" if p.type == CONTROL else
                       " ⁇ ".encode() if p.type == UNKNOWN else p.piece.replace(MARK, " ").encode() for p in proto.pieces]
        self.output = pa.array(output, pa.binary())
        # States of the lexicon read backwards: every ending of a piece, and whether it is a piece itself.
        self.endings = {p[i:]: False for p in self.ids for i in range(len(p))} | dict.fromkeys(self.ids, True)
        self.fallback = 10 - min(self.score.values(), default=0)  # dearer than any piece
        crossing = any(MARK in p.lstrip(MARK) for p in self.ids)
        self.unit = re.compile(r"(?s).+" if crossing else f"{MARK}*[^{MARK}]+|{MARK}+")
        self.forget()
        self.pairs: dict[tuple[str, str], bool] = {}
        self.latest: tuple[str, list[float], list[str]] = "", [0.0], [""]

    def forget(self) -> None:
        self.index: defaultdict[str, int] = defaultdict()  # units by number, and their paths one after the other
        self.index.default_factory = self.index.__len__
        self.path_ids, self.path_sizes = np.zeros(0, np.int32), np.zeros(0, np.int64)

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether merging the characters of two neighbouring pieces ends with these two pieces."""
        parts = [*left, *right]
        while len(parts) > 1:
            best, at = max((self.score.get(a + b, -INFINITE), -i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
            if best == -INFINITE:
                break
            parts[-at:2 - at] = [parts[-at] + parts[1 - at]]
        return parts == [left, right]

    def side_by_side(self, left: str, right: str) -> bool:
        """Whether the arc for ``right`` after the arc for ``left`` has a finite weight in a byte-pair model."""
        apart = self.pairs.get((left, right))
        if apart is None:
            if len(self.pairs) >= REMEMBERED:
                self.pairs.clear()
            apart = self.pairs[left, right] = not left or self.stay_apart(left, right)
        return apart

    def path(self, text: str) -> list[int]:
        """Ids along the shortest path through the composition with ``text``.

        A state depends only on the characters before it, so those of the latest text's common start are kept."""
        before, total, last = self.latest
        shared = next((i for i, (a, b) in enumerate(zip(before, text, strict=False)) if a != b), min(len(before), len(text)))
        total, last = total[:shared + 1], last[:shared + 1]
        self.latest = text, total, last
        endings, pairs = self.endings, self.pairs
        for end in range(shared + 1, len(text) + 1):
            start = end - 1
            piece, whole = text[start:end], True  # any single character can fall back to bytes
            if self.merges:  # at most one arc into a state ends a finite path
                while whole is not None:
                    if whole:
                        apart = pairs.get((last[start], piece))
                        if apart or apart is None and self.side_by_side(last[start], piece):
                            break
                    start -= 1
                    piece = text[start:end]
                    whole = endings.get(piece)
                last.append(piece)
                continue
            least, best = INFINITE, piece
            while whole is not None:
                if whole and total[start] - self.score.get(piece, -self.fallback) < least:
                    least, best = total[start] - self.score.get(piece, -self.fallback), piece
                start -= 1
                if start < 0:
                    break
                piece = text[start:end]
                whole = endings.get(piece)
            total.append(least)
            last.append(best)
        found, end = [], len(text)
        while end:
            piece = last[end]
            if piece in self.ids:
                found.append(self.ids[piece])
            else:
                found += [self.bytes[b] for b in reversed(piece.encode())] if self.bytes else [self.unknown]
            end -= len(piece)
        return found[::-1]

    def units(self, text: str) -> list[str]:
        """The normalised text, cut where no path crosses."""
        if self.rewrite:
            text = self.rewrite(text)
        if self.squeeze:
            text = re.sub(" +", " ", text.strip(" "))
        return self.unit.findall((MARK if self.prefix else "") + text.replace(" ", MARK)) if text else []

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Ids of each text; new units are composed in order, next to those that start alike."""
        if len(self.index) >= REMEMBERED:
            self.forget()
        known = len(self.index)
        cut = [self.units(t) if t else [] for t in texts.to_pylist()]
        units = np.fromiter(map(len, cut), np.int64, len(cut))
        found = np.fromiter(map(self.index.__getitem__, chain.from_iterable(cut)), np.int64, units.sum())
        new = list(islice(self.index, known, None))
        paths: list[list[int]] = [[]] * len(new)
        for i in sorted(range(len(new)), key=new.__getitem__):
            paths[i] = self.path(new[i])
        sizes = np.fromiter(map(len, paths), np.int64, len(paths))
        self.path_ids = np.concatenate([self.path_ids, np.fromiter(chain.from_iterable(paths), np.int32, sizes.sum())])
        self.path_sizes = np.concatenate([self.path_sizes, sizes])
        sizes = self.path_sizes[found]
        ids = self.path_ids[cells(sizes, (np.cumsum(self.path_sizes) - self.path_sizes)[found])]
        ends = np.r_[0, np.cumsum(sizes)][np.r_[0, np.cumsum(units)]]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32(), mask=np.r_[texts.is_null().to_numpy(False), False]), pa.array(ids))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list of ids; bytes that are no UTF-8 become replacement characters."""
        ends = np.r_[0, np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False))]
        pieces = pa.ListArray.from_arrays(pa.array(ends, pa.int32(), mask=np.r_[ids.is_null().to_numpy(False), False]), self.output.take(ids.flatten()))
        texts = pc.binary_join(pieces, b"")
        try:
            texts = texts.cast(pa.string())
        except pa.ArrowInvalid:
            texts = pa.array([None if t is None else t.decode("utf-8", "replace") for t in texts.to_pylist()], pa.string())
        return pc.if_else(pc.starts_with(texts, " "), pc.utf8_slice_codeunits(texts, 1), texts) if self.prefix else texts


@lru_cache(maxsize=1)
def compiled(model: bytes) -> Transducer:
    """The transducer of a model, kept with its remembered paths while a worker runs task after task."""
    return Transducer(model)


def mapped(rows: DataFrame, model_file: str, step: Callable[[Transducer, pa.RecordBatch], dict[str, pa.Array]], schema: str) -> DataFrame:
    """``rows`` passed batch by batch to ``step`` with the compiled model, which is read where this is called."""
    with open(model_file, "rb") as file:
        model = rows.sparkSession.sparkContext.broadcast(file.read())
    texts = "text" in rows.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = compiled(model.value)
        for batch in slices(batches, CHUNK_BYTES) if texts else batches:
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], **step(transducer, batch)})

    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {schema}")


def encode(docs: DataFrame, model_file: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, token_ids) for every row of ``docs`` under the SentencePiece model in ``model_file``.

    A null text has null token_ids, an empty one an empty array."""
    return mapped(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), model_file,
                  lambda transducer, batch: {"token_ids": transducer.encode(batch["text"])}, "token_ids array<int>")


def decode(tokens: DataFrame, model_file: str, doc_id: str = "doc_id", token_ids: str = "token_ids") -> DataFrame:
    """(doc_id, token_ids, text) for every row of ``tokens``; null ids give a null text."""
    return mapped(tokens.select(F.col(doc_id).alias("doc_id"), F.col(token_ids).alias("token_ids")), model_file,
                  lambda transducer, batch: {"token_ids": batch["token_ids"], "text": transducer.decode(batch["token_ids"])},
                  "token_ids array<int>, text string")


def round_trip(docs: DataFrame, model_file: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, token_ids, text): the ids of every row of ``docs`` and the text decoded from them, in one pass.

    Where the model's normaliser changes characters, the text shows what the model sees.  Null texts stay null."""
    def step(transducer: Transducer, batch: pa.RecordBatch) -> dict[str, pa.Array]:
        ids = transducer.encode(batch["text"])
        return {"token_ids": ids, "text": transducer.decode(ids)}

    return mapped(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), model_file, step,
                  "token_ids array<int>, text string")
