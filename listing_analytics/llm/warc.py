"""Web archives (WARC 1.1): writing pages as records and reading archives in splits.

Every record is a gzip member of its own. Payloads that recur are stored once:
of the pages with one payload, the one with the largest page_id is a response and
the others are revisit records that refer to it.

Reading is splittable. A task gets a byte range of an archive, looks for the
gzip magic, accepts a place only if the member there decodes to a record header,
and owns the records that start inside its range, reading the last one to its
end. Archives are opened through Arrow's file systems by their full path.

Defined results: a null html is an empty payload. Pages without a page_id are
always responses and come back without one. Rows that repeat a page become equal
records. An empty table gives an empty result.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_analytics.llm.storage import read, stored
from listing_analytics.session import new_work_dir

#: Shorter payloads are always stored: a revisit record would hardly be smaller.
MIN_REVISIT_BYTES = 1000
SPLIT_BYTES = 32 << 20
READ_BYTES = 1 << 20
#: Records go on to Spark once they hold this much payload.
BATCH_BYTES = 8 << 20
GZIP_MAGIC = b"\x1f\x8b\x08"
RECORD = "page_id long, record_type string, refers_to long, url string, payload binary, payload_bytes long, payload_digest string"

ARROW_RECORD = pa.schema(
    [(x.split()[0], {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[x.split()[1]]) for x in RECORD.split(", ")]
)


def plan_records(pages: DataFrame, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """``pages`` with payload, its SHA-1, and the page that a revisit refers to."""
    records = pages.select(
        F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    ).withColumn("digest", F.sha1("payload"))
    copies = (
        records.where((F.octet_length("payload") >= min_revisit_bytes) & F.col("page_id").isNotNull())
        .groupBy("digest")
        .agg(F.max("page_id").alias("response_id"), F.min("page_id").alias("least"))
        .where("least < response_id")
        .select("digest", "response_id")
    )
    refers_to = F.when(F.col("page_id") < F.col("response_id"), F.col("response_id"))
    return records.join(copies, "digest", "left").select("page_id", "url", "payload", "digest", refers_to.alias("refers_to"))


def _record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(record_id: str) -> int | None:
    return int(x) if (x := record_id.removeprefix("<urn:page:").removesuffix(">")) else None


def encode_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One gzip member. A revisit keeps the HTTP header and leaves out the body."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"\s", "%20", url or ""),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        fields["WARC-Refers-To"] = _record_id(refers_to)
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    pack = zlib.compressobj(1, zlib.DEFLATED, 31)
    return pack.compress(head.encode()) + pack.compress(block) + pack.compress(b"\r\n\r\n") + pack.flush()


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write planned records below ``folder``, an archive per task; returns path and length.

    Each attempt of a task writes a file of its own, and only the files of
    attempts that ended are listed, so a lost executor leaves no half archive
    in the result.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = pyarrow.fs.FileSystem.from_uri(folder)
        files.create_dir(root)
        name, length = f"{uuid.uuid4().hex}.warc.gz", 0
        with files.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                for page_id, url, payload, digest, refers_to in zip(*batch.columns, strict=True):
                    fields = (x.as_py() for x in (page_id, url, payload, digest, refers_to))
                    length += out.write(encode_record(*fields, date))
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "length": [length]})

    columns = records.select("page_id", "url", "payload", "digest", "refers_to")
    return stored(columns.mapInArrow(write, "path string, length long"), "archive-list")


def _members(source, start: int, end: int) -> Iterator[bytes]:
    """The decoded records whose gzip members start in [start, end) of ``source``."""
    source.seek(start)
    held, at = source.read(READ_BYTES), start  # held: the bytes from place ``at`` on
    while held and at < end:
        found = held.find(GZIP_MAGIC)
        if found != 0:
            # Go to the next candidate; two last bytes may begin one.
            skip = found if found > 0 else max(1, len(held) - 2)
            held, at = held[skip:], at + skip
            if len(held) < len(GZIP_MAGIC):
                held += source.read(READ_BYTES)
            continue
        unpack, record, fed = zlib.decompressobj(31), [], 0
        try:
            data = held
            while True:
                part = unpack.decompress(data)
                fed += len(data)
                record.append(part)
                if sum(map(len, record[:5])) >= 5 and not b"".join(record[:5]).startswith(b"WARC/"):
                    raise zlib.error("not a record")
                if unpack.eof:
                    break
                data = source.read(READ_BYTES)
                if not data:
                    raise zlib.error("the archive ends inside a member")
                held += data
        except zlib.error:
            held, at = held[1:], at + 1
            continue
        yield b"".join(record)
        used = fed - len(unpack.unused_data)
        held, at = unpack.unused_data or source.read(READ_BYTES), at + used


def decode_record(record: bytes) -> dict:
    """The columns of RECORD, but for the payload's digest where it has one."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
    http, _, body = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    return {
        "page_id": _page_id(fields["WARC-Record-ID"]),
        "record_type": fields["WARC-Type"],
        "refers_to": _page_id(fields.get("WARC-Refers-To", "")),
        "url": fields["WARC-Target-URI"],
        "payload": None if revisit else body,
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
    }


def read_archives(archives: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """The records of the archives listed by path and length, read by a task for each split.

    ``archives`` is a small stored table: it names files, not records.
    """
    splits = archives.where("length > 0").select(
        "path", F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))).alias("start")
    )
    # Left to itself, Spark would see a small table and give all splits to one task.
    spread = splits.repartition(max(1, splits.count()))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist(), strict=True):
                files, name = pyarrow.fs.FileSystem.from_uri(path)
                with files.open_input_file(name) as source:
                    for member in _members(source, start, start + split_bytes):
                        rows.append(decode_record(member))
                        size += len(member)
                        if size >= BATCH_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, ARROW_RECORD)
                            rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, ARROW_RECORD)

    return spread.mapInArrow(scan, RECORD)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page of the folder as it comes back from the archives written of them."""
    archives = write_archives(plan_records(read(spark, folder, "pages")), new_work_dir(spark, "archives"))
    return read_archives(archives).select(
        "page_id",
        "payload_bytes",
        F.coalesce(F.sha1("payload"), "payload_digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )
