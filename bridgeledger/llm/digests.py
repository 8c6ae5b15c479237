"""SHA-256 over texts that are too long to be joined in one row."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def joined_sha256(parts: DataFrame, keys: list[str], order: str, text: str, separator: str, name: str) -> DataFrame:
    """(keys, name): the lower-case hex digest of each key's texts, joined by ``separator`` in the given order.

    A task reads its keys in order and holds one digest at a time, so no key's texts are gathered."""
    between = separator.encode()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, digest, schema = None, None, None

        def rows(done: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*done, strict=True)) or [()] * len(schema)
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

        for batch in batches:
            schema = schema or pa.schema([*(batch.schema.field(k) for k in keys), pa.field(name, pa.string())])
            done = []
            for *new, part in zip(*(batch[k].to_pylist() for k in keys), batch[text], strict=True):
                if new == key:
                    digest.update(between)
                else:
                    if key is not None:
                        done.append((*key, digest.hexdigest()))
                    key, digest = new, hashlib.sha256()
                digest.update(part.as_py().encode())
            yield rows(done)
        if key is not None:
            yield rows([(*key, digest.hexdigest())])

    schema = ", ".join(f"{k} {parts.schema[k].dataType.simpleString()}" for k in keys)
    return (parts.select(*keys, order, text).repartition(*keys).sortWithinPartitions(*keys, order)
            .mapInArrow(run, f"{schema}, {name} string"))
