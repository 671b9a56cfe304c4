"""File system utilities for any location accessible through the session's Hadoop configuration."""

import posixpath
import sys
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Maps Arrow S3 option names to Hadoop S3A config key suffixes.
_S3_SETTINGS = {
    "access_key": "access.key",
    "secret_key": "secret.key",
    "session_token": "session.token",
    "endpoint_override": "endpoint",
    "region": "endpoint.region",
}


def join(location: str, *parts: str) -> str:
    """Append path segments to ``location``."""
    return "/".join([str(location).rstrip("/"), *parts])


def hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Check whether a file or folder exists at ``location``."""
    filesystem, path = hadoop_path(spark, location)
    return filesystem.exists(path)


def glob_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted, distinct base names of the paths that match a glob pattern."""
    filesystem, path = hadoop_path(spark, pattern)
    return sorted(
        {status.getPath().getName() for status in filesystem.globStatus(path) or ()}
    )


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Check whether any path matches a glob pattern."""
    filesystem, path = hadoop_path(spark, pattern)
    return bool(filesystem.globStatus(path))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names directly inside ``folder``, or an empty list if it does not exist."""
    filesystem, path = hadoop_path(spark, folder)
    if not filesystem.exists(path):
        return []
    return sorted(status.getPath().getName() for status in filesystem.listStatus(path))


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty marker file if it does not already exist."""
    filesystem, path = hadoop_path(spark, location)
    filesystem.createNewFile(path)


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small file, raising an error if it already exists."""
    filesystem, path = hadoop_path(spark, location)
    stream = filesystem.create(path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


@dataclass(frozen=True)
class TaskFolder:
    """A folder that Python tasks can open through Arrow, with the session's S3 settings."""

    uri: str
    s3_options: dict[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> "TaskFolder":
        """Create a ``TaskFolder``, resolving ``location`` the same way Spark does."""
        url = urlsplit(str(location))
        if url.scheme not in ("s3", "s3a"):
            filesystem, path = hadoop_path(spark, location)
            return cls(filesystem.makeQualified(path).toUri().toASCIIString())
        hadoop_conf = spark._jsc.hadoopConfiguration()
        options = {
            option: value
            for prefix in ("fs.s3a", f"fs.s3a.bucket.{url.netloc}")
            for option, key in _S3_SETTINGS.items()
            if (value := hadoop_conf.get(f"{prefix}.{key}"))
        }
        return cls(url._replace(scheme="s3").geturl(), options)

    @property
    def is_object_store(self) -> bool:
        """Whether this is an object store, where writes are atomic and need no parent folder."""
        return urlsplit(self.uri).scheme in ("s3", "gs")

    def open(self) -> tuple[arrow_fs.FileSystem, str]:
        """Return the Arrow file system and the folder's path within it."""
        if self.s3_options:
            return arrow_fs.S3FileSystem(**self.s3_options), unquote(
                self.uri.removeprefix("s3://")
            )
        return arrow_fs.FileSystem.from_uri(self.uri)


def write_texts(files_df: DataFrame, folder: str) -> int:
    """Write each ``file_text`` as UTF-8 to its ``file_path`` under ``folder``; return the count.

    Spark's own writers choose the file names and append a newline to every value, so the tasks
    write through Arrow. Each file is published atomically and task retries are idempotent, so a
    lost executor leaves no partial files visible.
    """
    filesystem, path = hadoop_path(files_df.sparkSession, folder)
    filesystem.mkdirs(path)
    destination = TaskFolder.at(files_df.sparkSession, folder)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target_fs, root = destination.open()
        is_object_store = destination.is_object_store
        created_dirs = {root}
        for batch in batches:
            for file_path, text in zip(
                batch["file_path"].to_pylist(), batch["file_text"]
            ):
                if file_path.startswith("/") or ".." in file_path.split("/"):
                    raise ValueError(f"{file_path!r} would lie outside {root}")
                target_path = posixpath.join(root, file_path)
                parent_dir = posixpath.dirname(target_path)
                if not is_object_store and parent_dir not in created_dirs:
                    target_fs.create_dir(parent_dir)
                    created_dirs.add(parent_dir)
                write_path = (
                    target_path
                    if is_object_store
                    else posixpath.join(parent_dir, f".{uuid.uuid4().hex}")
                )
                with target_fs.open_output_stream(
                    write_path, compression=None
                ) as stream:
                    stream.write(text.as_buffer())
                if not is_object_store:
                    target_fs.move(write_path, target_path)
            yield pa.record_batch({"files": pa.array([batch.num_rows], pa.int64())})

    counts_df = files_df.select("file_path", "file_text").mapInArrow(
        write_batches, "files long"
    )
    return counts_df.agg(F.sum("files")).first()[0] or 0


# Pickle ``TaskFolder`` by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
