"""Small-file I/O and directory listings on any file system that Spark is configured for."""

import json
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Prefixes of the entries that Spark's writers and commit protocols create in an output directory.
_OUTPUT_PREFIXES = ("part-", "_SUCCESS", "_temporary", ".spark-staging-")


class CorruptFileError(OSError):
    """Raised when a file is corrupt, for example after a crash during a write."""


def hadoop_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path or URL."""
    path = spark._jvm.org.apache.hadoop.fs.Path(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    filesystem, path = hadoop_path(spark, location)
    return filesystem.exists(path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    filesystem, path = hadoop_path(spark, folder)
    if not filesystem.exists(path):
        return []
    return sorted(status.getPath().getName() for status in filesystem.listStatus(path))


def folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under ``folder``."""
    filesystem, path = hadoop_path(spark, folder)
    return filesystem.getContentSummary(path).getLength()


def find_files(spark: SparkSession, folder: str, suffix: str) -> list[str]:
    """Recursively list the files under ``folder`` that end in ``suffix``, sorted by path."""
    filesystem, path = hadoop_path(spark, folder)
    matching_paths = []
    for status in filesystem.listStatus(path):
        location = status.getPath().toString()
        if status.isDirectory():
            matching_paths += find_files(spark, location, suffix)
        elif location.endswith(suffix):
            matching_paths.append(location)
    return sorted(matching_paths)


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file, stripping the byte order mark if present."""
    return read_bytes(spark, location).decode("utf-8-sig")


def read_bytes(spark: SparkSession, location: str) -> bytes:
    """Read an entire file as bytes. The file must fit in memory."""
    filesystem, path = hadoop_path(spark, location)
    stream = filesystem.open(path)
    try:
        return bytes(stream.readAllBytes())
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() == "ChecksumException":
            raise CorruptFileError(f"{location} does not match its checksum") from error
        raise
    finally:
        stream.close()


def read_first_line(spark: SparkSession, location: str, max_bytes: int = 4096) -> str:
    """Return the first line of a text file, reading at most ``max_bytes`` bytes."""
    filesystem, path = hadoop_path(spark, location)
    stream = filesystem.open(path)
    try:
        head = bytes(stream.readNBytes(max_bytes))
    finally:
        stream.close()
    return head.partition(b"\n")[0].decode("utf-8-sig", "replace").rstrip("\r")


def write_file(spark: SparkSession, location: str, content: bytes | str = b"") -> None:
    """Write a small file, creating parent directories as needed."""
    filesystem, path = hadoop_path(spark, location)
    stream = filesystem.create(path)
    try:
        stream.write(content.encode() if isinstance(content, str) else content)
    finally:
        stream.close()


def write_json(spark: SparkSession, location: str, value: Any) -> None:
    """Write a small value as JSON."""
    write_file(spark, location, json.dumps(value))


def require_safe_overwrite(
    spark: SparkSession, location: str, partition_by: str | None = None
) -> None:
    """Raise ``FileExistsError`` if ``location`` contains anything other than Spark output.

    Spark's overwrite mode replaces everything at a path, so a typo could delete unrelated data.
    """
    allowed_prefixes = (
        (*_OUTPUT_PREFIXES, f"{partition_by}=") if partition_by else _OUTPUT_PREFIXES
    )
    unexpected = [
        name
        for name in list_names(spark, location)
        if not name.startswith(allowed_prefixes)
    ]
    if unexpected:
        raise FileExistsError(
            f"{location} is not an earlier output: it holds {unexpected[0]!r}"
        )
