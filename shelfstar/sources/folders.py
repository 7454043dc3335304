"""Folder utilities and versioned output for any Hadoop-compatible file system.

Output is never overwritten in place. Each replacement is written to the next numbered folder and
becomes visible once Spark writes its success marker, so an interrupted write leaves the previous
version current. Old versions are retained until their owner deletes them.
"""

from __future__ import annotations

from collections.abc import Sequence
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession

_SUCCESS_MARKER = "_SUCCESS"
_SUCCESS_MARKER_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# Spark pads part file numbers to five digits; longer numbers would not sort correctly by name.
_MAX_ORDERED_PARTITIONS = 100_000


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_entry_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the file and folder names in ``folder``, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    # A table may be a single file, and some file systems raise an error for paths under a file.
    if not (
        file_system.isDirectory(hadoop_path.getParent())
        and file_system.exists(hadoop_path)
    ):
        return []
    return [entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)]


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files in ``folder`` and its subfolders."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


def touch(spark: SparkSession, path: str) -> None:
    """Atomically create an empty file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)


def get_or_create_folder_label(
    spark: SparkSession, folder: str, label: str | None = None
) -> str:
    """Return the marker file name in ``folder``, creating it as ``label`` or a UUID if absent."""
    if not list_entry_names(spark, folder):
        touch(spark, f"{folder}/{label or uuid4().hex}")
    return min(list_entry_names(spark, folder))


def latest_version_path(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the latest committed version in ``folder``, if any."""
    paths = (
        _version_path(folder, number)
        for number in reversed(_list_version_numbers(spark, folder))
    )
    return next(
        (path for path in paths if path_exists(spark, f"{path}/{_SUCCESS_MARKER}")),
        None,
    )


def next_version_path(spark: SparkSession, folder: str) -> str:
    """Return the path for the version after the highest one in ``folder``, committed or not."""
    return _version_path(
        folder, max(_list_version_numbers(spark, folder), default=0) + 1
    )


def write_version(df: DataFrame, folder: str) -> str:
    """Write ``df`` as the next version in ``folder`` and return its path."""
    path = next_version_path(df.sparkSession, folder)
    df.write.option(_SUCCESS_MARKER_KEY, True).parquet(path)
    return path


def write_sorted(
    df: DataFrame,
    order_by: Sequence[Column],
    columns: Sequence[str],
    version_path: str,
    file_format: str = "parquet",
) -> None:
    """Write ``columns`` to a path from ``next_version_path``; file names sort by ``order_by``."""
    conf = df.sparkSession.conf
    num_partitions = conf.get(_INITIAL_PARTITIONS_KEY, None) or conf.get(
        "spark.sql.shuffle.partitions"
    )
    if int(num_partitions) > _MAX_ORDERED_PARTITIONS:
        sorted_df = df.repartitionByRange(
            _MAX_ORDERED_PARTITIONS, *order_by
        ).sortWithinPartitions(*order_by)
    else:
        sorted_df = df.orderBy(*order_by)
    writer = (
        sorted_df.select(*columns)
        .write.format(file_format)
        .option(_SUCCESS_MARKER_KEY, True)
    )
    writer.mode("append").save(version_path)


def _version_path(folder: str, number: int) -> str:
    return f"{folder}/v{number:06d}"


def _list_version_numbers(spark: SparkSession, folder: str) -> list[int]:
    names = list_entry_names(spark, folder)
    return sorted(
        int(name[1:]) for name in names if name[0] == "v" and name[1:].isdecimal()
    )
