"""Splitting texts into words and byte contexts inside a task, for the operators that run on Arrow batches."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are tokenised at a time; bounds the memory of a task.
CHUNK_BYTES = 4 << 20


def pieces(text: bytes, size: int = CHUNK_BYTES) -> Iterator[bytes]:
    """``text`` cut before white space into pieces of about ``size`` bytes."""
    start = 0
    while len(text) - start > size:
        end = min((at for at in (text.find(b" ", start + size), text.find(b"\n", start + size)) if at >= 0), default=len(text))
        yield text[start:end]
        start = end
    yield text[start:]


def words(text: bytes) -> list[bytes]:
    """Words of a UTF-8 text with A-Z in lower case; only ASCII white space separates them."""
    return text.lower().split()


def bags(texts: Iterable[bytes | None], size: int = CHUNK_BYTES) -> Iterator[tuple[list[bytes], list[tuple[np.ndarray, np.ndarray]]]]:
    """Texts as word counts, in chunks of about ``size`` bytes.

    Yields (distinct words of the chunk, one (word indices, their counts) pair per text), in order.
    A long text is read piece by piece, so memory follows its distinct words, not its length."""
    index: defaultdict[bytes, int] = defaultdict()
    index.default_factory = index.__len__
    found, held = [], 0
    for text in texts:
        ids = counts = np.zeros(0, np.int64)
        for piece in pieces(text or b""):
            new = words(piece)
            more, times = np.unique(np.fromiter(map(index.__getitem__, new), np.int64, len(new)), return_counts=True)
            if len(ids):
                ids, where = np.unique(np.concatenate([ids, more]), return_inverse=True)
                times = np.bincount(where, np.concatenate([counts, times])).astype(np.int64)
                ids, counts = ids, times
            else:
                ids, counts = more, times
        found.append((ids, counts))
        held += len(text or b"")
        if held >= size:
            yield list(index), found
            index.clear()
            found, held = [], 0
    if found:
        yield list(index), found


def contexts(distinct: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of the given words with the four bytes before it, as one integer, and its word's index.

    A word ends with a space, which is coded like any other byte, and bytes before its start count
    as spaces, so a word's contexts depend on the word alone.  In the integer, bits 0-7 hold the
    coded byte, 8-15 the byte before it, and so on back to bits 32-39."""
    joined = np.frombuffer(b"    " + b" ".join(distinct) + b" ", np.uint8).astype(np.int64)
    key, before = joined[4:].copy(), joined[3:-1]
    key |= before << 8
    for back in (2, 3, 4):
        before = np.where(before == 32, 32, joined[4 - back:-back])
        key |= before << (8 * back)
    sizes = np.fromiter(map(len, distinct), np.int64, len(distinct)) + 1
    return key, np.repeat(np.arange(len(distinct)), sizes)


def cells(sizes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Indices starts[i] .. starts[i] + sizes[i] - 1 for every i, one after the other."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


def slices(batches: Iterable[pa.RecordBatch], size: int, text: str = "text") -> Iterator[pa.RecordBatch]:
    """The rows of all batches, in pieces of about ``size`` bytes of text."""
    for batch in batches:
        part = np.cumsum(pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False).astype(np.int64)) // size
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(batch)]
        yield from (batch.slice(a, b - a) for a, b in zip(edges, edges[1:], strict=False) if b > a)
