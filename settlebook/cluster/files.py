"""Directory and marker file helpers for any Hadoop-compatible file system configured in Spark."""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

SUPERSEDED = "_superseded"
_STAGED = "_staged"


def locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing file rather than a directory."""
    fs, hadoop_path = locate(spark, path)
    return fs.isFile(hadoop_path)


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def count_parquet_rows(spark: SparkSession, uri: str) -> int:
    """Read the row count from a Parquet file's footer."""
    parquet = spark._jvm.org.apache.parquet.hadoop
    hadoop_conf = spark._jsc.hadoopConfiguration()
    footer = parquet.ParquetFileReader.readFooter(
        hadoop_conf, locate(spark, unquote(uri))[1]
    )
    row_groups = footer.getBlocks()
    return sum(row_groups.get(i).getRowCount() for i in range(row_groups.size()))


def touch(spark: SparkSession, path: str) -> None:
    """Create a marker file. It is empty, so readers can never see a partial write."""
    fs, hadoop_path = locate(spark, path)
    fs.createNewFile(hadoop_path)


def prepare_output_path(spark: SparkSession, folder: str, name: str) -> str:
    """Archive any existing output at ``folder/name`` and return the path, ready for writing.

    The previous version moves to ``folder/_superseded/<time>``, which readers skip. This keeps an
    audit trail of reported figures and prevents data loss if the wrong output directory is given.
    """
    path = f"{folder}/{name}"
    fs, hadoop_path = locate(spark, path)
    if fs.exists(hadoop_path):
        version = (
            f"{time.strftime('%Y%m%dT%H%M%SZ', time.gmtime())}-{uuid.uuid4().hex[:8]}"
        )
        _, archive_path = locate(spark, f"{folder}/{SUPERSEDED}/{version}/{name}")
        fs.mkdirs(archive_path.getParent())
        if not fs.rename(hadoop_path, archive_path):
            raise OSError(f"cannot set aside the earlier {path}")
    return path


@contextmanager
def replacing(spark: SparkSession, folder: str, name: str) -> Iterator[str]:
    """Yield a staging path that is renamed to ``folder/name`` only if the block succeeds.

    Any previous version stays in place until then, so it survives a failed write and can be read
    as an input.
    """
    staging_path = f"{folder}/{_STAGED}/{uuid.uuid4().hex}"
    yield staging_path
    fs, hadoop_path = locate(spark, staging_path)
    if not fs.rename(
        hadoop_path, locate(spark, prepare_output_path(spark, folder, name))[1]
    ):
        raise OSError(f"cannot move {staging_path} to {folder}/{name}")
