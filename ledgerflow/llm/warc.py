"""Web archives: one gzip member per record, written and read by Spark tasks.

Pages with equal payloads are stored once; the others are revisit records that
refer to the stored one."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from itertools import batched
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm import files
from ledgerflow.llm.storage import stored
from ledgerflow.session import new_work_dir

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "urn:page:"
END = b"\r\n\r\n"
CHUNK = 1 << 16
#: Tasks that share the pages of one payload.
SPREAD = 64


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _header(first: str, fields: dict[str, object]) -> bytes:
    lines = [first, *(f"{name}: {value}" for name, value in fields.items() if value is not None)]
    return "\r\n".join(lines).encode() + END


def page_record(page_id: int | None, url: str | None, payload: bytes | None, refers_to: int | None, revisit: bool, date: str,
                told: tuple[int, str] | None = None) -> bytes:
    """One compressed record.  A revisit keeps the HTTP header, which tells the
    length, and leaves the payload out; its length and digest (``told``) do."""
    length, name = told or (len(payload), digest(payload))
    http = _header("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": length})
    block = http if revisit else http + payload
    head = _header("WARC/1.1", {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{RECORD_ID}{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "") or None,
        "WARC-Payload-Digest": f"sha1:{name}",
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "WARC-Refers-To": f"<{RECORD_ID}{refers_to}>" if revisit and refers_to is not None else None,
        "WARC-Profile": PROFILE if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    })
    deflate = zlib.compressobj(6, zlib.DEFLATED, 31)
    return deflate.compress(head + block + END) + deflate.flush()


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (lower-case names) and block of each record in turn.

    Raises if an archive ends inside a record, or if a record's length or
    block digest does not fit."""
    pending = b""
    while pending or (pending := stream.read(CHUNK)):
        inflate, data = zlib.decompressobj(31), bytearray()
        while not inflate.eof:
            if not (pending := pending or stream.read(CHUNK)):
                raise EOFError("the archive ends inside a record")
            data += inflate.decompress(pending)
            pending = inflate.unused_data
        head, _, rest = bytes(data).partition(END)
        fields = {name.lower(): value for name, _, value in (line.partition(": ") for line in head.decode().split("\r\n")[1:])}
        length = int(fields["content-length"])
        block = rest[:length]
        if len(block) != length or rest[length:] != END:
            raise ValueError(f"{fields['warc-record-id']}: the content length is wrong")
        if fields["warc-block-digest"] != f"sha1:{digest(block)}":
            raise ValueError(f"{fields['warc-record-id']}: the block digest is wrong")
        yield fields, block


def write_archives(pages: DataFrame, date: str = "2000-01-01T00:00:00Z", archive_bytes: int = 1 << 30) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) to archives of about
    ``archive_bytes`` and return their names (``folder``, ``file``).

    Of equal payloads, the page with the largest id is stored and the others
    refer to it; a null ``html`` is an empty payload, null ids come last.  If a
    page is repeated as a whole, one of the rows is stored.  A task that runs
    again writes files of its own; only those of the finished tasks are named.

    Only stored pages are moved with their payload.  The others are told by
    their digest, and those of one payload are shared among tasks."""
    folder = new_work_dir(pages.sparkSession, "archives")
    payload = F.coalesce("html", F.lit(""))
    page = F.struct("page_id", "url")
    pages = pages.select("page_id", "url", payload.alias("html"), F.sha1(payload).alias("digest"))
    responses = pages.groupBy("digest").agg(F.max(F.struct("page_id", "url", "html")).alias("p")).select(
        "p.*", F.lit(None).cast("long").alias("length"), "digest", F.lit(None).cast("long").alias("stored_id"), F.lit(1).cast("long").alias("times"))

    slim = stored(pages.groupBy("digest", "page_id", "url").agg(
        F.count("*").alias("rows"), F.max(F.octet_length("html")).cast("long").alias("length")), "archives")
    slim = slim.withColumn("part", F.pmod(F.xxhash64("page_id", "url"), F.lit(SPREAD)))
    largest = slim.groupBy("digest", "part").agg(F.max(page).alias("largest"))
    largest = largest.withColumn("largest", F.max("largest").over(Window.partitionBy("digest")))
    times = F.col("rows") - page.eqNullSafe(F.col("largest")).cast("long")
    revisits = slim.join(largest, ["digest", "part"]).select(
        "page_id", "url", F.lit(None).cast("string").alias("html"), "length", "digest",
        F.col("largest.page_id").alias("stored_id"), times.alias("times")).where("times > 0")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, names, size = None, [], 0
        for batch in batches:
            for row in (row for row in batch.to_pylist() for _ in range(row["times"])):
                if out is None or size >= archive_bytes:
                    if out:
                        out.close()
                    names.append(f"pages-{uuid.uuid4().hex}.warc.gz")
                    out, size = files.create(folder, names[-1]), 0
                if revisit := row["html"] is None:
                    payload, told = None, (row["length"], base64.b32encode(bytes.fromhex(row["digest"])).decode())
                else:
                    payload, told = row["html"].encode("utf-8", "surrogatepass"), None
                record = page_record(row["page_id"], row["url"], payload, row["stored_id"], revisit, date, told)
                out.write(record)
                size += len(record)
        if out:
            out.close()
        yield pa.RecordBatch.from_pydict({"folder": pa.array([folder] * len(names), pa.string()),
                                          "file": pa.array(names, pa.string())})

    return stored(responses.union(revisits).mapInArrow(write, "folder string, file string"), "archives")


def read_archives(archives: DataFrame) -> DataFrame:
    """One row per record of the named files: ``page_id``, ``url``,
    ``record_type``, ``refers_to``, ``payload_bytes`` and ``payload_digest``
    of the full payload, and ``payload`` (null for revisits).

    Raises if the payload of a response doesn't fit its digest."""

    def page(value: str | None) -> int | None:
        number = (value or "").strip("<>").removeprefix(RECORD_ID)
        return int(number) if number else None

    def pages(folder: str, name: str) -> Iterator[dict]:
        with files.read(folder, name) as stream:
            for fields, block in read_records(stream):
                http, _, payload = block.partition(END)
                told = fields["warc-payload-digest"].removeprefix("sha1:")
                response = fields["warc-type"] == "response"
                if response and digest(payload) != told:
                    raise ValueError(f"{fields['warc-record-id']}: the payload digest is wrong")
                yield {
                    "page_id": page(fields["warc-record-id"]),
                    "url": fields.get("warc-target-uri"),
                    "record_type": fields["warc-type"],
                    "refers_to": page(fields.get("warc-refers-to")),
                    "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]),
                    "payload_digest": told,
                    "payload": payload if response else None,
                }

    schema = pa.schema({"page_id": pa.int64(), "url": pa.string(), "record_type": pa.string(), "refers_to": pa.int64(),
                        "payload_bytes": pa.int64(), "payload_digest": pa.string(), "payload": pa.binary()})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.to_pylist():
                for rows in batched(pages(archive["folder"], archive["file"]), 256):
                    yield pa.RecordBatch.from_pylist(list(rows), schema)

    columns = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
               "payload_digest string, payload binary")
    return archives.repartition(max(1, archives.count())).mapInArrow(read, columns)
