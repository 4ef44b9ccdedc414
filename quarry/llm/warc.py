"""Web pages as WARC archives: one gzip member a record, written and read in sequence.

Pages with equal payloads are stored once; the others become revisit records
that refer to the one with the smallest id. Tasks write archives of bounded size
into the shared folder, and only archives listed by a finished task are read, so
what a lost executor leaves behind does no harm.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry import session
from quarry.llm.shared import new_file, open_folder
from quarry.sources.tables import read_table

ARCHIVE_BYTES = 64 << 20
RECORD_FIELDS = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A compressed response record, or a revisit record without the payload if ``refers_to`` is given.

    Both keep the payload's length in their HTTP header. Pages without an id have
    no number in theirs; line breaks in a URL are left out. ``date`` is the time of capture in UTC.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Block-Digest: sha1:{digest(block)}",
        f"WARC-Payload-Digest: sha1:{digest(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        head.append(f"WARC-Target-URI: {''.join(url.splitlines())}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 4, mtime=0)


def members(stream, chunk: int = 1 << 20) -> Iterator[bytes]:
    """The gzip members of a stream, each decompressed as it is read."""
    data = stream.read(chunk)
    while data:
        member, parts = zlib.decompressobj(31), []
        while not member.eof:
            if not data:
                raise ValueError("the archive ends inside a record")
            parts.append(member.decompress(data))
            data = member.unused_data or stream.read(chunk)
        yield b"".join(parts)


def read_record(data: bytes) -> tuple[dict, bytes]:
    """Header fields and payload of one record, after checks of its length and digests."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    size = int(fields["Content-Length"])
    block = rest[:size]
    if rest[size:] != b"\r\n\r\n" or fields["WARC-Block-Digest"] != f"sha1:{digest(block)}":
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    http, _, payload = block.partition(b"\r\n\r\n")
    fields["Payload-Length"] = http.rpartition(b"Content-Length: ")[2].decode()
    if fields["WARC-Type"] == "response" and fields["WARC-Payload-Digest"] != f"sha1:{digest(payload)}":
        raise ValueError(f"damaged payload {fields['WARC-Record-ID']}")
    return fields, payload


def write_archives(pages: DataFrame, page_id: Column, url: Column, html: Column, folder: str, revisit_from: int = 0) -> DataFrame:
    """Write all pages and return the finished archives (``path``, ``records``).

    Equal payloads of at least ``revisit_from`` bytes are stored once. A null page is
    an empty one. Where rows share the smallest id, each is a response. All records are
    dated with the time of this call.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(page_id.alias("page_id"), url.alias("url"), F.coalesce(html, F.lit("")).alias("html"))
    rows = rows.withColumn("sha", F.unhex(F.sha1(F.encode("html", "UTF-8"))))
    first = rows.where(F.octet_length("html") >= revisit_from).groupBy("sha").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
    first = first.where("n > 1").select(F.col("sha").alias("known"), "first")
    rows = rows.join(first, F.col("sha") == F.col("known"), "left")
    rows = rows.select("page_id", "url", "html", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to"))

    def write(batches):
        import pyarrow as pa

        system, path = open_folder(folder)
        name = out = None
        done = records = 0
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                for row in zip(*(c.to_pylist() for c in batch.slice(at, 256).columns)):
                    if out is None:
                        name = new_file(path, ".warc.gz")
                        out, done, records = system.open_output_stream(name, compression=None), 0, 0
                    data = record(row[0], row[1], row[2].encode(), row[3], date)
                    out.write(data)
                    done, records = done + len(data), records + 1
                    if done >= ARCHIVE_BYTES:
                        out.close()
                        out = None
                        yield pa.RecordBatch.from_pydict({"path": [name], "records": [records]})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [name], "records": [records]})

    return rows.mapInArrow(write, "path string, records long").checkpoint()


def read_archives(archives: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """A row for each record of the archives, with its ``payload`` (null for revisits) if asked for."""

    def read(batches):
        import pyarrow as pa

        system, _ = open_folder(folder)
        number = lambda urn: int(urn[10:-1]) if urn and urn != "<urn:page:>" else None
        schema = pa.schema({"page_id": pa.int64(), "url": pa.string(), "payload_bytes": pa.int64(), "payload_digest": pa.string(), "record_type": pa.string(), "refers_to": pa.int64()} | ({"payload": pa.binary()} if payloads else {}))
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            rows, size = [], 0
            with system.open_input_stream(path, compression=None) as stream:
                for data in members(stream):
                    fields, payload = read_record(data)
                    row = [number(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), int(fields["Payload-Length"]), fields["WARC-Payload-Digest"][5:], fields["WARC-Type"], number(fields.get("WARC-Refers-To"))]
                    rows.append(row + [payload if fields["WARC-Type"] == "response" else None] * payloads)
                    size += len(payload) * payloads
                    if len(rows) >= 5000 or size >= 16 << 20:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                        rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return archives.select("path").mapInArrow(read, RECORD_FIELDS + ", payload binary" * payloads)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to archives and return what a reader finds in them."""
    pages = read_table(spark, tables_dir, "pages", ["page_id", "url", "html"])
    folder = session.scratch_path(spark, "warc")
    archives = write_archives(pages, F.col("page_id"), F.col("url"), F.col("html"), folder)
    return read_archives(archives, folder, payloads=False)
