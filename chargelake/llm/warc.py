"""Write web pages to WARC archives, and read archives sequentially with one task per file.

Tasks access the archives through Arrow file systems, so the folder may be on a shared mount, HDFS, S3, GCS or
Azure. Both reads and writes are streamed, so archives can be of any size.
"""

import hashlib
import posixpath
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    length,
    sha2,
    struct,
    substring_index,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from chargelake.llm.batches import BYTES_PER_SLICE, byte_lengths, runs
from chargelake.llm.expressions import null_to_empty
from chargelake.llm.warc_records import (
    Record,
    compress_record,
    read_records,
    sha1_base32,
)
from chargelake.operators.joins import broadcast_if_small
from chargelake.runtime import materialize_to_scratch
from chargelake.storage.folders import Folder

_WARC_SUFFIX = ".warc.gz"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_BYTES_PER_ROW = 512

_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "page_id": pa.string(),
        "refers_to_record": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new folder, with one archive per task.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest id becomes a
    response record and the others become revisit records. The output is staged and only published once complete,
    and a retried task overwrites its own archive.

    Null html becomes an empty payload and a null URL becomes ``about:blank``. A page without an id is never the
    target of a revisit. Duplicate rows produce duplicate records, and empty input produces a folder with no
    archives. Other columns are ignored.
    """
    target = Folder.at(pages.sparkSession, folder)
    if target.exists():
        raise FileExistsError(folder)
    staging = target.parent / f"_writing-{uuid.uuid4().hex}"
    staging.create()
    uri = staging.uri()
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    pages = pages.select(
        col("page_id").cast("long"),
        "url",
        null_to_empty("html").cast("binary").alias("payload"),
    )
    pages = pages.withColumn("content", unhex(sha2("payload", 256)))
    originals = (
        pages.where(isnotnull("page_id") & (length("payload") >= min_revisit_bytes))
        .groupBy("content")
        .agg(
            F.min(struct("page_id", "url")).alias("original"),
            F.max("page_id").alias("last_id"),
        )
        .where("original.page_id < last_id")
        .drop("last_id")
    )
    pages_with_original = pages.join(broadcast_if_small(originals), "content", "left")
    archives = pages_with_original.mapInArrow(
        lambda batches: _write_archive(batches, uri, date), "file string"
    )
    archives.write.format("noop").save(mode="append")
    staging.move_to(target)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI, which is not percent-encoded, to an Arrow file system and path."""
    return FileSystem.from_uri(quote(uri, safe="/:@"))


def _write_archive(
    batches: Iterator[pa.RecordBatch], folder_uri: str, date: str
) -> Iterator[pa.RecordBatch]:
    slices = (
        batch[span]
        for batch in batches
        for span in runs(byte_lengths(batch["payload"]), BYTES_PER_SLICE)
    )
    if (first_slice := next(slices, None)) is None:
        return
    task_context, (filesystem, folder) = TaskContext.get(), _resolve_filesystem(
        folder_uri
    )
    temp_path = posixpath.join(folder, f"_attempt-{task_context.taskAttemptId()}")
    filename = f"part-{task_context.partitionId():05}{_WARC_SUFFIX}"
    with filesystem.open_output_stream(temp_path, compression=None) as archive:
        for pages in chain([first_slice], slices):
            archive.write(
                b"".join(_build_page_record(page, date) for page in pages.to_pylist())
            )
    filesystem.move(temp_path, posixpath.join(folder, filename))
    yield pa.record_batch({"file": [filename]})


def _build_target_uri(page: dict) -> str:
    return quote(page["url"] or "about:blank", safe=_URI_SAFE_CHARS)


def _build_record_id(page: dict, content_hash: bytes, date: str) -> str:
    name = f"{page['page_id']} {page['url']} {date}".encode() + content_hash
    return f"<urn:uuid:{uuid.UUID(bytes=hashlib.sha1(name).digest()[:16], version=5)}>"


def _build_page_record(page: dict, date: str) -> bytes:
    payload = page["payload"]
    original = page["original"]
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _build_record_id(page, page["content"], date),
        "WARC-Date": date,
        "WARC-Target-URI": _build_target_uri(page),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if original is None or original["page_id"] == page["page_id"]:
        return compress_record(headers, _HTTP_HEADER_TEMPLATE % len(payload) + payload)
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _build_record_id(original, page["content"], date),
        "WARC-Refers-To-Target-URI": _build_target_uri(original),
        "WARC-Refers-To-Date": date,
    }
    return compress_record(
        headers | revisit_headers, _HTTP_HEADER_TEMPLATE % len(payload)
    )


def read_archives(
    spark: SparkSession, folder: str, with_payload: bool = True
) -> DataFrame:
    """Read every ``.warc.gz`` file under a folder into one row per record, verifying digests.

    Records that fail verification and corrupt byte ranges become rows with an ``error``, and reading continues
    after them. If ``with_payload`` is false, payloads are still verified and measured but are returned as null.
    """
    files = spark.read.load(
        folder,
        "binaryFile",
        pathGlobFilter=f"*{_WARC_SUFFIX}",
        recursiveFileLookup=True,
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, n_bytes = [], 0
        for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
            filesystem, path = _resolve_filesystem(uri)
            with filesystem.open_input_file(path) as archive:
                for record in read_records(archive):
                    rows.append(_record_to_row(uri, record, with_payload))
                    n_bytes += _BYTES_PER_ROW + len(rows[-1]["payload"] or b"")
                    if n_bytes >= BYTES_PER_SLICE:
                        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                        rows, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    return files.select("path").mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def _record_to_row(file_uri: str, record: Record, with_payload: bool) -> dict:
    headers = record.headers
    return {
        "file": file_uri,
        "offset": record.offset,
        "record_id": headers.get("warc-record-id"),
        "record_type": headers.get("warc-type"),
        "url": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "page_id": headers.get("warc-page-id"),
        "refers_to_record": headers.get("warc-refers-to"),
        "payload_digest": headers.get("warc-payload-digest"),
        "payload_bytes": None if record.payload is None else len(record.payload),
        "payload": record.payload if with_payload else None,
        "error": record.error,
    }


def build_page_index(records: DataFrame) -> DataFrame:
    """Index response, revisit and error records with their full payload size and unprefixed digest.

    A revisit gets its size from the response it references, and that response's ``page_id`` as ``refers_to``. If
    the response is missing from ``records``, the revisit is flagged with an ``error``.
    """
    records = records.where(
        "record_type IN ('response', 'revisit') OR error IS NOT NULL"
    ).drop("payload")
    records = materialize_to_scratch(
        records.withColumn("page_id", col("page_id").try_cast("long"))
    )
    responses = records.where("record_type = 'response'").selectExpr(
        "record_id AS refers_to_record",
        "page_id AS refers_to",
        "payload_bytes AS full_bytes",
    )
    revisits = records.where("record_type <=> 'revisit'").join(
        responses.distinct(), "refers_to_record", "left"
    )
    resolved_revisits = revisits.withColumns(
        {
            "payload_bytes": col("full_bytes"),
            "error": coalesce(
                "error", when(isnull("full_bytes"), "the revisited response is missing")
            ),
        }
    )
    return (
        records.where("NOT record_type <=> 'revisit'")
        .unionByName(resolved_revisits, allowMissingColumns=True)
        .withColumn("payload_digest", substring_index("payload_digest", ":", -1))
        .select(
            "page_id",
            "payload_bytes",
            "payload_digest",
            "record_type",
            "refers_to",
            "url",
            "error",
        )
    )
