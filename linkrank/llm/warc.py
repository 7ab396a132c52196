"""WARC archives with an index, and reads of selected records by byte range.

The index holds each record's file, offset, length, URL and payload digest. A reader sorts the
index rows it needs by place and fetches neighbouring records with one read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.shared import open_store, stored

#: An archive file ends with the record that reaches this size.
FILE_BYTES = 256 << 20
#: Records this close together are fetched by one read, up to READ_BYTES at once.
GAP_BYTES = 64 << 10
READ_BYTES = 8 << 20

INDEX = "page_id long, url string, path string, offset long, length long, digest string"
_INDEX = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("path", pa.string()),
                    ("offset", pa.int64()), ("length", pa.int64()), ("digest", pa.string())])
_RECORDS = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                      ("refers_to", pa.int64()), ("payload_digest", pa.string()),
                      ("payload_bytes", pa.int64()), ("payload", pa.binary())])
_PAGE = "urn:page:"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(page_id: int | None, url: str | None, payload: bytes, digest: str,
                 first: int | None, date: str) -> bytes:
    """One compressed record: a response, or a revisit of page ``first`` without the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if first is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if first is None else 'revisit'}",
            f"WARC-Record-ID: <{_PAGE}{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
            f"WARC-Target-URI: {quote(url or '', safe='%/:=&?~#+!$,;@()*[]|' + chr(39))}",
            f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
            f"Content-Length: {len(block)}"]
    if first is not None:
        head[2:2] = ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                     f"WARC-Refers-To: <{_PAGE}{first}>"]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 1, mtime=0)


def parse_record(data: bytes) -> dict:
    """Fields of a record as written; ``payload`` is null for a revisit."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page = lambda name: fields.get(name, "").removeprefix(f"<{_PAGE}").removesuffix(">")
    kind = fields["WARC-Type"]
    return {
        "page_id": int(page("WARC-Record-ID")) if page("WARC-Record-ID") else None,
        "record_type": kind,
        "refers_to": int(page("WARC-Refers-To")) if kind == "revisit" else None,
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]),
        "payload": payload if kind == "response" else None,
    }


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write one record per page (``page_id``, ``url``, ``html``) and return the index.

    Of pages with equal payloads, the one with the smallest ``page_id`` is a response and the others
    are revisits of it. A null page is an empty payload. Rows that repeat that smallest id are
    responses too, as are all rows of a payload without any id. A null URL is written as empty.
    Tasks write files of their own name, and only those in the index count.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        html.alias("html"), F.sha1(html.cast("binary")).alias("same"))
    firsts = rows.groupBy("same").agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
    firsts = firsts.where("copies > 1").select("same", "first")
    joined = rows.join(firsts, "same", "left").select(
        "page_id", "url", "html",
        F.when(F.col("page_id").isNull() | (F.col("page_id") > F.col("first")), F.col("first")).alias("first"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = open_store(folder)
        store.create_dir(base)
        out, path = None, ""
        try:
            for batch in batches:
                index = []
                for page_id, url, text, first in zip(*(c.to_pylist() for c in batch.columns)):
                    if out is None or out.tell() >= FILE_BYTES:
                        if out:
                            out.close()
                        path = f"{base}/pages-{uuid.uuid4().hex}.warc.gz"
                        out = store.open_output_stream(path, compression=None)
                    payload = text.encode("utf-8", "replace")
                    digest = payload_digest(payload)
                    record = record_bytes(page_id, url, payload, digest, first, date)
                    index.append((page_id, url, path, out.tell(), len(record), digest))
                    out.write(record)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(zip(*index) if index else [()] * 6, _INDEX)], schema=_INDEX)
        finally:
            if out:
                out.close()

    return stored(joined.mapInArrow(write, INDEX), "warc-index")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records of the given index rows, with their payloads, read in order of place."""
    spans = index.select("url", "path", "offset", "length", F.floor(F.col("offset") / FILE_BYTES * 16).alias("span"))
    placed = spans.repartition("path", "span").sortWithinPartitions("path", "offset")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = open_store(folder)

        def fetch(run: list[dict]) -> pa.RecordBatch:
            start, stop = run[0]["offset"], run[-1]["offset"] + run[-1]["length"]
            with store.open_input_file(run[0]["path"]) as source:
                data = source.read_at(stop - start, start)
            return pa.RecordBatch.from_pylist(
                [{"url": r["url"], **parse_record(data[r["offset"] - start:r["offset"] - start + r["length"]])}
                 for r in run], _RECORDS)

        run: list[dict] = []
        for batch in batches:
            for row in batch.to_pylist():
                if run and (row["path"] != run[0]["path"]
                            or row["offset"] - run[-1]["offset"] - run[-1]["length"] > GAP_BYTES
                            or row["offset"] + row["length"] - run[0]["offset"] > READ_BYTES):
                    yield fetch(run)
                    run = []
                run.append(row)
        if run:
            yield fetch(run)

    return placed.mapInArrow(read, "page_id long, url string, record_type string, refers_to long, "
                                   "payload_digest string, payload_bytes long, payload binary")
