"""Write WARC archives, recompress them for random access, and read records through an index.

An archive compressed as a single gzip stream is not splittable, so one task must read it
sequentially. Normalising stores each record as a separate gzip member and writes the offsets to a
sidecar index, so tasks can read any records in parallel. The result is still a valid ``.warc.gz``.

Tasks stream files through ``pyarrow.fs``, so folders can be any path or URL it supports. Files are
renamed into place only once complete, and a retried task rewrites them from scratch.
"""

import hashlib
import io
import json
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from gzip import BadGzipFile
from itertools import chain, count, groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, sha2, when
from pyspark.sql.pandas.types import from_arrow_schema

from shelfmark.bounded import measure
from shelfmark.llm import warc_format
from shelfmark.llm.warc_format import MalformedArchiveError
from shelfmark.operators.joins import lookup_join
from shelfmark.sources.files import hadoop_path, list_names
from shelfmark.workspace import materialize

ARCHIVE_BYTES = 2**30
INDEX_SUFFIX = ".index.jsonl"
_BATCH_BYTES = 4 * 2**20
_URI_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"
# The standard WARC profile for revisits detected by an identical payload digest.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_INDEX_SCHEMA = (
    "archive string, offset bigint, length bigint, record_type string, record_id string, "
    "url string, payload_digest string"
)
_FILES_SCHEMA = pa.schema({"path": pa.string(), "records": pa.int64()})
_RECORDS_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    archive_bytes: int = ARCHIVE_BYTES,
    level: int = 1,
) -> DataFrame:
    """Write one WARC record per ``(page_id, url, html)`` row to single-stream gzip archives.

    Returns the ``path`` and ``records`` count of each archive. Archives roll over at
    ``archive_bytes`` of uncompressed data. The payload is the full HTML in UTF-8, with null
    treated as empty. Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the
    page with the highest id becomes a response record, and the rest become revisit records that
    reference it and store no payload.

    Null ids sort lowest, and rows tied for the highest id are all written as responses. A null URL
    is written as ``about:blank``, and characters not allowed in a URI are percent-encoded. Other
    columns are ignored. Empty input writes no archives. Raises ``FileExistsError`` if ``folder``
    is not empty.
    """
    if list_names(pages.sparkSession, folder):
        raise FileExistsError(f"{folder} is not empty")
    folder = _ensure_folder(pages.sparkSession, folder)
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (_format_page_record(page, warc_date) for page in _iter_rows(batches))
        for file_index, first_record in zip(count(), records):
            path = f"{folder}/pages-{TaskContext.get().partitionId():05d}-{file_index:05d}.warc.gz"
            compressor = warc_format.new_gzip_compressor(level)
            num_bytes = 0
            num_records = 0
            with _atomic_write(path) as archive:
                for record in chain([first_record], records):
                    archive.write(compressor.compress(record))
                    num_bytes, num_records = num_bytes + len(record), num_records + 1
                    if num_bytes >= archive_bytes:
                        break
                archive.write(compressor.flush())
            yield pa.RecordBatch.from_pylist(
                [{"path": path, "records": num_records}], _FILES_SCHEMA
            )

    # Sort within partitions so that a retried task writes identical files.
    captures = _with_revisits(pages, min_revisit_bytes)
    captures = captures.sortWithinPartitions("page_id", "content", "url")
    return materialize(
        captures.mapInArrow(write_partition, from_arrow_schema(_FILES_SCHEMA))
    )


def normalise_archives(archives: DataFrame, folder: str, level: int = 3) -> DataFrame:
    """Recompress the gzipped archive at each ``path`` with one member per record, and index it.

    Returns the ``path`` and ``records`` count of each new archive. Each gets a JSON Lines sidecar
    index with the offset, length, type, id, URL and digest of every record. Accepts WARC files
    from any source. Null and duplicate paths are skipped, and a corrupt archive fails the job
    with an error that includes its path.
    """
    spark = archives.sparkSession
    folder = _ensure_folder(spark, folder)

    def normalise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for archive in _iter_rows(batches):
            yield pa.RecordBatch.from_pylist(
                [_normalise_archive(archive["path"], folder, level)], _FILES_SCHEMA
            )

    paths = measure(archives.select("path").dropna().distinct())
    partitioned_df = paths.table.repartitionByRange(max(paths.rows, 1), "path")
    return materialize(
        partitioned_df.mapInArrow(normalise_partition, from_arrow_schema(_FILES_SCHEMA))
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read all sidecar indexes in a folder of normalised archives into one DataFrame."""
    reader = spark.read.schema(_INDEX_SCHEMA)
    return reader.json(folder, pathGlobFilter=f"*{INDEX_SUFFIX}", mode="FAILFAST")


def read_records(index: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """Read and decompress only the records listed in ``index``. Filter it to read a subset.

    ``payload_bytes`` and ``payload_digest`` describe the full payload. For revisits they come from
    the headers. For other records they are computed, and a digest mismatch fails the job.
    """
    filesystem, path = hadoop_path(index.sparkSession, folder)
    folder = filesystem.makeQualified(path).toString()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, batch_bytes = [], 0
        for name, entries in groupby(_iter_rows(batches), itemgetter("archive")):
            with _open(f"{folder}/{name}") as archive:
                for entry in entries:
                    record = _parse_record(
                        archive.read_at(entry["length"], entry["offset"])
                    )
                    batch_bytes += entry["length"] + len(record["payload"])
                    records.append(
                        record if with_payload else record | {"payload": None}
                    )
                    if batch_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(records, _RECORDS_SCHEMA)
                        records, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, _RECORDS_SCHEMA)

    sorted_index = index.select("archive", "offset", "length").sortWithinPartitions(
        "archive", "offset"
    )
    return sorted_index.mapInArrow(read_partition, from_arrow_schema(_RECORDS_SCHEMA))


def _with_revisits(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Mark duplicate payloads as revisits by setting ``refers_to`` to the response's page id.

    Aggregates on digests rather than payloads, and joins only duplicates back to the pages.
    """
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    captures = pages.select(
        col("page_id").cast("bigint"),
        col("url").cast("string"),
        payload.alias("payload"),
        sha2(payload, 256).alias("content"),
    )
    duplicate_digests = measure(
        captures.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("response_id"), F.count("*").alias("pages"))
        .where(col("pages") > 1)
    )
    refers_to = when(~col("page_id").eqNullSafe(col("response_id")), col("response_id"))
    joined_df = lookup_join(captures, duplicate_digests.for_join(), ["content"])
    return joined_df.select(*captures.columns, refers_to.alias("refers_to"))


def _format_page_record(page: dict, warc_date: str) -> bytes:
    def make_record_id(page_id: int | None) -> str:
        name = f"page:{page_id}:{page['content']}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    payload = page["payload"]
    is_revisit = page["refers_to"] is not None
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = warc_format.format_header("HTTP/1.1 200 OK", http_fields) + (
        b"" if is_revisit else payload
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", _URI_PUNCTUATION),
        "WARC-Payload-Digest": f"sha1:{warc_format.payload_digest(payload)}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = make_record_id(page["refers_to"])
        fields["Refers-To-Page-ID"] = page["refers_to"]
    return (
        warc_format.format_header("WARC/1.1", fields)
        + block
        + warc_format.END_OF_RECORD
    )


def _normalise_archive(source_path: str, folder: str, level: int) -> dict:
    # Hash the source path to avoid collisions between same-named archives in different folders.
    stem = (
        source_path.rpartition("/")[2]
        .removesuffix(".gz")
        .removesuffix(".warc")
        .lstrip("._")
    )
    name = f"{stem}-{hashlib.sha256(source_path.encode()).hexdigest()[:12]}.warc.gz"
    num_records = 0
    try:
        # The index is committed last, so it never references a missing archive.
        with (
            _atomic_write(f"{folder}/{name}{INDEX_SUFFIX}") as index,
            _atomic_write(f"{folder}/{name}") as target,
            _open(source_path) as source,
        ):
            for offset, length, fields in warc_format.split_members(
                source, target, level
            ):
                entry = {
                    "archive": name,
                    "offset": offset,
                    "length": length,
                    "record_type": fields.get("warc-type"),
                    "record_id": fields.get("warc-record-id"),
                    "url": fields.get("warc-target-uri"),
                    "payload_digest": fields.get("warc-payload-digest"),
                }
                index.write(f"{json.dumps(entry)}\n".encode())
                num_records += 1
    except (MalformedArchiveError, BadGzipFile, EOFError, zlib.error) as error:
        raise MalformedArchiveError(
            f"{source_path}, after {num_records} records: {error}"
        ) from error
    return {"path": f"{folder}/{name}", "records": num_records}


def _parse_record(member: bytes) -> dict:
    def parse_int(text: str | None) -> int | None:
        return None if text is None else int(text)

    fields, http_fields, payload = warc_format.read_member(member)
    algorithm, _, header_digest = fields.get("warc-payload-digest", "").partition(":")
    if fields.get("warc-type") == "revisit":
        payload_bytes = parse_int(http_fields.get("content-length"))
        digest = header_digest or None
    else:
        payload_bytes = len(payload)
        digest = warc_format.payload_digest(payload)
        if (
            algorithm == "sha1"
            and len(header_digest) == len(digest)
            and header_digest.upper() != digest
        ):
            raise MalformedArchiveError(
                f"{fields.get('warc-record-id')} has a wrong digest"
            )
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "page_id": parse_int(fields.get("page-id")),
        "url": fields.get("warc-target-uri"),
        "refers_to": parse_int(fields.get("refers-to-page-id")),
        "refers_to_record": fields.get("warc-refers-to"),
        "payload_bytes": payload_bytes,
        "payload_digest": digest,
        "payload": payload,
    }


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            yield from batch.slice(start, 256).to_pylist()


def _ensure_folder(spark: SparkSession, folder: str) -> str:
    """Create the folder and return a fully qualified URL that resolves on every executor."""
    filesystem, path = hadoop_path(spark, folder)
    filesystem.mkdirs(path)
    return filesystem.makeQualified(path).toString()


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    is_url = ":/" in location
    return FileSystem.from_uri(quote(location, "/:@") if is_url else location)


def _open(location: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(location)
    return filesystem.open_input_file(path)


@contextmanager
def _atomic_write(location: str) -> Iterator[BinaryIO]:
    """Write to a hidden temporary file unique to this attempt, and rename it on success."""
    filesystem, path = _resolve_filesystem(location)
    temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}.unfinished"
    stream = filesystem.open_output_stream(temp_path, None, 16 * io.DEFAULT_BUFFER_SIZE)
    with stream:
        yield stream
    filesystem.move(temp_path, path)
