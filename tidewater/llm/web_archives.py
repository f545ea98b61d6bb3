"""Web archives (WARC) on shared storage, written and read through an index.

Each task writes archive files of its own, one compressed member per record,
and returns an index row per record: file, offset, length, address and payload
digest.  A file left behind by a lost task is simply not in the index.  Reading
starts from the index: the chosen records are sorted by file and offset, and
near ones are fetched in one read.

Pages with equal payloads are stored once; the others become revisit records
that refer to the stored one.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.storage import stored
from tidewater.operators.joins import broadcast_if_small
from tidewater.session import work_dir

MAX_FILE_BYTES = 1 << 30
TASK_BYTES = 16 << 20
MAX_GAP_BYTES = 64 << 10
MAX_READ_BYTES = 8 << 20
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_URN = "urn:x-page:"
_INDEX = "page_id long, url string, payload_digest string, record_type string, refers_to long, file string, offset long, length long"
_RECORDS = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"


def storage_address(path: str) -> str:
    """A Hadoop path as Arrow names it: ``file:/x`` and ``s3a://`` are Hadoop's own."""
    return re.sub(r"^s3[an]://", "s3://", re.sub(r"^file:/+", "/", path))


def _storage(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path and the path within it."""
    return fs.FileSystem.from_uri(storage_address(path))


def _arrow_schema(ddl: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (column.split() for column in ddl.split(", "))])


def _batch(rows: list[tuple], ddl: str) -> pa.RecordBatch:
    schema = _arrow_schema(ddl)
    columns = list(zip(*rows, strict=True)) or [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as archives give it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> tuple[bytes, str, str]:
    """One compressed archive record, its address and its payload digest.

    A revisit (``refers_to`` given) holds the HTTP headers only.  Characters that
    would end a header line are percent-encoded; a page without an address is
    filed under its record id.
    """
    record_id = f"{_RECORD_URN}{'' if page_id is None else page_id}"
    url = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url) if url else record_id
    digest = payload_digest(payload)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if refers_to is not None else http + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{record_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {url}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(body)}",
    ]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <{_RECORD_URN}{refers_to}>", f"WARC-Profile: {_PROFILE}"]
    head = "\r\n".join(lines).encode() + b"\r\n\r\n"
    return gzip.compress(head + body + b"\r\n\r\n", 5, mtime=0), url, digest


def decode_record(member: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """Archive headers, HTTP headers and payload of one compressed record."""
    head, _, rest = gzip.decompress(member).partition(b"\r\n\r\n")

    def fields(block: bytes) -> dict[str, str]:
        return dict(line.split(": ", 1) for line in block.decode().split("\r\n")[1:])

    archive = fields(head)
    http, _, payload = rest[: int(archive["Content-Length"])].partition(b"\r\n\r\n")
    return archive, fields(http), payload


def write_archives(
    pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", min_revisit_bytes: int = 0
) -> DataFrame:
    """Archive every page under ``folder`` and return the index, itself stored there.

    Of pages whose equal payloads have at least ``min_revisit_bytes`` bytes, the
    one with the largest id is stored and the others refer to it.  Rows that
    repeat the stored page are stored again.  A null payload is an empty one.
    """
    spark = pages.sparkSession
    rows = pages.select(
        F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), F.coalesce(F.col(html_col), F.lit("")).cast("binary").alias("payload")
    )
    digest = F.sha1("payload")
    repeated = (
        rows.where(F.length("payload") >= min_revisit_bytes)
        .groupBy(digest.alias("digest"))
        .agg(F.max("page_id").alias("stored_id"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select("digest", "stored_id")
    )
    planned = rows.join(broadcast_if_small(stored(repeated, "payloads")), digest == F.col("digest"), "left").select(
        "page_id", "url", "payload", F.when(F.col("stored_id") != F.col("page_id"), F.col("stored_id")).alias("refers_to")
    )
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, file, offset = None, "", 0
        try:
            for batch in batches:
                index: list[tuple] = []
                for page_id, url, payload, refers_to in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                    if out is None or offset >= MAX_FILE_BYTES:
                        if out is not None:
                            out.close()
                        file, offset = f"{folder}/records/{uuid.uuid4().hex}.warc.gz", 0
                        system, path = _storage(file)
                        system.create_dir(path.rpartition("/")[0])
                        out = system.open_output_stream(path, compression=None)
                    member, address, sha1 = encode_record(page_id, url, payload, refers_to, date)
                    out.write(member)
                    kind = "response" if refers_to is None else "revisit"
                    index.append((page_id, address, sha1, kind, refers_to, file, offset, len(member)))
                    offset += len(member)
                yield _batch(index, _INDEX)
        finally:
            if out is not None:
                out.close()

    planned.mapInArrow(write, _INDEX).write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


def read_archives(index: DataFrame) -> DataFrame:
    """The records that ``index`` (or a selection of its rows) points to.

    Columns: ``page_id``, ``url``, ``record_type``, ``refers_to``,
    ``payload_digest``, ``payload_bytes`` and ``payload``.  A revisit gives the
    digest and size of the payload it stands for, and a null payload.
    """

    def page(urn: str | None) -> int | None:
        number = (urn or "").strip("<>").removeprefix(_RECORD_URN)
        return int(number) if number else None

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = list(zip(*[batch.column(c).to_pylist() for c in ("file", "offset", "length")], strict=True))
            while wanted:
                file, start, length = wanted[0]
                end, n = start + length, 1
                while n < len(wanted) and wanted[n][0] == file:
                    _, offset, length = wanted[n]
                    if offset - end > MAX_GAP_BYTES or offset + length - start > MAX_READ_BYTES:
                        break
                    end, n = max(end, offset + length), n + 1
                system, path = _storage(file)
                with system.open_input_file(path) as source:
                    block = source.read_at(end - start, start)
                rows = []
                for _, offset, length in wanted[:n]:
                    head, http, payload = decode_record(block[offset - start : offset - start + length])
                    whole = head["WARC-Type"] == "response"
                    rows.append(
                        (
                            page(head["WARC-Record-ID"]),
                            head["WARC-Target-URI"],
                            head["WARC-Type"],
                            page(head.get("WARC-Refers-To")),
                            payload_digest(payload) if whole else head["WARC-Payload-Digest"].removeprefix("sha1:"),
                            len(payload) if whole else int(http["Content-Length"]),
                            payload if whole else None,
                        )
                    )
                yield _batch(rows, _RECORDS)
                wanted = wanted[n:]

    # Index rows are tiny next to what they point to, so tasks are counted by the bytes they will read.
    tasks = 1 + (index.agg(F.sum("length")).first()[0] or 0) // TASK_BYTES
    places = index.select("file", "offset", "length").repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset")
    return places.mapInArrow(fetch, _RECORDS)


def archive_folder(pages: DataFrame) -> str:
    """A fresh folder for archives on the session's shared storage."""
    return work_dir(pages.sparkSession, "archives")
