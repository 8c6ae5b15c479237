"""Web pages as WARC archives, and archives as a table of payload chunks.

Writing: each task streams its pages into one archive, one gzip member per record.  Pages with equal
payloads are stored once: the others become revisit records that refer to it.  Reading: a record's payload comes
back as rows of (record, chunk number), each with the digest of the payload up to its end.  Neither side
holds more of a payload than one chunk beside the column value that a page came in.

An archive's name is new for every attempt of a task, and only archives of finished tasks are listed, so a lost
executor leaves at most an unlisted file behind.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bridgeledger.llm.storage import new_folder, stored

#: Payloads below this size are always stored in full.
MIN_REVISIT_BYTES = 1000
CHUNK_BYTES = 1 << 20
ZLIB_GZIP = 31


def with_originals(pages: DataFrame, page_id: str, url: str, html: str, min_bytes: int) -> DataFrame:
    """(page_id, url, payload, sha1, original): original is the page that a page with the same payload refers to."""
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    rows = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("url"), payload.alias("payload"),
                        F.sha1(payload).alias("sha1"))
    shared = (rows.where(F.octet_length("payload") >= min_bytes).groupBy("sha1")
              .agg(F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n"))
    return (rows.join(shared, "sha1", "left")
            .withColumn("original", F.when(F.col("page_id") != F.col("original"), F.col("original"))))


def record(page: dict) -> Iterator[bytes]:
    """The bytes of a page's record, payload chunk by chunk."""
    payload, revisit = page["payload"], page["original"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", "WARC-Date: 1970-01-01T00:00:00Z",
            f"WARC-Record-ID: <urn:uuid:{uuid.uuid4()}>",
            "Content-Type: application/http; msgtype=response",
            "WARC-Payload-Digest: sha1:" + base64.b32encode(bytes.fromhex(page["sha1"])).decode()]
    if page["url"]:
        head.append("WARC-Target-URI: " + "".join(c for c in page["url"] if c.isprintable()))
    if page["page_id"] is not None:
        head.append(f"Page-ID: {page['page_id']}")
    if revisit:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"Refers-To-Page-ID: {page['original']}"]
    head.append(f"Content-Length: {len(http) + (0 if revisit else len(payload))}")
    yield "\r\n".join(head).encode() + b"\r\n\r\n" + http
    if not revisit:
        view = memoryview(payload)
        for start in range(0, len(payload), CHUNK_BYTES):
            yield view[start:start + CHUNK_BYTES]
    yield b"\r\n\r\n"


def write(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html",
          min_revisit_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Write one record per row of ``pages`` to new archives in ``folder`` and return their paths, (archive, records).

    Of pages with equal payloads of ``min_revisit_bytes`` or more, the one with the largest id is the response.
    A null payload counts as empty; a page without an id or address has none in its record."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base)
        name, records = f"{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(f"{base}/{name}", compression=None) as out:
            for batch in batches:
                for i in range(len(batch)):
                    member = zlib.compressobj(4, wbits=ZLIB_GZIP)
                    for part in record({c: batch[c][i].as_py() for c in batch.schema.names}):
                        out.write(member.compress(part))
                    out.write(member.flush())
                    records += 1
        yield pa.RecordBatch.from_pydict({"archive": [f"{folder}/{name}"], "records": [records]})

    return stored(with_originals(pages, page_id, url, html, min_revisit_bytes)
                  .mapInArrow(run, "archive string, records long").where("records > 0"), "archives")


def chunks(stream, archive: str) -> Iterator[dict]:
    """The chunk rows of one archive, read from start to end."""
    number = 0
    while line := stream.readline():
        if not line.strip():
            continue
        head = {}
        while (line := stream.readline().strip()):
            key, _, value = line.partition(b":")
            head[key.lower()] = value.strip().decode()
        left, declared = int(head[b"content-length"]), 0
        while left and (line := stream.readline()):
            left -= len(line)
            if not line.strip():
                break
            if line.lower().startswith(b"content-length:"):
                declared = int(line.partition(b":")[2])
        page, origin = (int(head[k]) if k in head else None for k in (b"page-id", b"refers-to-page-id"))
        row = {"archive": archive, "record": number, "page_id": page, "record_type": head[b"warc-type"], "refers_to": origin,
               "payload_bytes": declared}
        if row["record_type"] == "revisit":
            digest = base64.b32decode(head[b"warc-payload-digest"].partition(":")[2]).hex()
            yield row | {"chunk": 0, "data": None, "digest": digest}
        else:
            so_far, chunk = hashlib.sha1(), 0
            while left or not chunk:
                data = stream.read(min(left, CHUNK_BYTES))
                if left and not data:
                    raise EOFError(f"{archive} ends inside record {number}")
                left -= len(data)
                so_far.update(data)
                yield row | {"chunk": chunk, "data": data, "digest": so_far.hexdigest()}
                chunk += 1
        number += 1


def read(archives: DataFrame) -> DataFrame:
    """The payload chunks of the listed archives, one row per record and chunk.

    Returns archive, record (its number in the archive), page_id, record_type, refers_to, payload_bytes (of the full
    payload, as the record declares it), chunk (from 0), data and digest (SHA-1 of the payload up to the end of this
    chunk, so the last one is the payload's).  A revisit has one row without data and the payload's digest."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive in batch["archive"]:
                store, path = fs.FileSystem.from_uri(archive)
                with store.open_input_stream(path, compression=None, buffer_size=CHUNK_BYTES) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    rows, held = [], 0
                    for row in chunks(stream, archive):
                        rows.append(row)
                        held += len(row["data"] or b"") + 200
                        if held > 4 * CHUNK_BYTES:
                            yield frame(rows)
                            rows, held = [], 0
                    yield frame(rows)

    def frame(rows: list[dict]) -> pd.DataFrame:
        table = pd.DataFrame(rows, columns=columns)
        return table.astype({"page_id": "Int64", "refers_to": "Int64"})

    columns = ["archive", "record", "page_id", "record_type", "refers_to", "payload_bytes", "chunk", "data", "digest"]
    return (archives.select("archive").repartition(max(1, archives.count()), "archive")
            .mapInPandas(run, "archive string, record long, page_id long, record_type string, refers_to long, "
                              "payload_bytes long, chunk long, data binary, digest string"))


def round_trip(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Archive ``pages`` in the session's shared folder, read the archives back and describe every record.

    Returns page_id, payload_bytes, payload_digest, record_type and refers_to, one row per page."""
    folder = new_folder(pages.sparkSession, "warc")
    found = read(write(pages, folder, page_id, url, html))
    return (found.groupBy("archive", "record").agg(
        F.first("page_id").alias("page_id"), F.sum(F.octet_length("data")).alias("stored"),
        F.first("payload_bytes").alias("declared"), F.max_by("digest", "chunk").alias("payload_digest"),
        F.first("record_type").alias("record_type"), F.first("refers_to").alias("refers_to"))
        .select("page_id", F.coalesce("stored", "declared").cast("long").alias("payload_bytes"), "payload_digest",
                "record_type", "refers_to"))
