"""Intermediate tables in the cluster's shared folder, ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from shelfstar.session import is_local
from shelfstar.sources.folders import resolve_hadoop_path

_PROCESS_FOLDER = f"shelfstar-{uuid4().hex}"
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_settings_lock = Lock()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and return a DataFrame that reads it back.

    The table survives executor loss, supports column pruning, and gives Spark accurate size
    statistics, so it is broadcast only if it is below the broadcast threshold. Upstream shuffle
    files are cleaned up, so a pipeline needs only enough disk for its largest step.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "rows")
    with _enable_shuffle_cleanup(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_bucketed(batches: Sequence[DataFrame], *keys: str) -> DataFrame:
    """Like ``materialize``, but bucket the table so grouping by ``keys`` needs no shuffle.

    Batches are written sequentially, so only one batch's shuffle files are on disk at a time.
    Bucketing requires a named table, so one is registered in the session catalog until the scan
    is resolved.
    """
    spark = batches[0].sparkSession
    name = f"shelfstar_{uuid4().hex}"
    path = new_scratch_path(spark, "rows")
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    batches[0].limit(0).write.bucketBy(num_buckets, *keys).saveAsTable(
        name, "parquet", path=path
    )
    try:
        for batch_df in batches:
            with _enable_shuffle_cleanup(spark):
                batch_df.write.insertInto(name)
        return spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after writes, unless explicitly configured."""
    with _settings_lock:
        if was_unset := spark.conf.get(_SHUFFLE_CLEANUP_KEY, None) is None:
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(_SHUFFLE_CLEANUP_KEY)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path, cleaned up with the current scratch scope or else on process exit."""
    return f"{_scope.get() or _get_process_folder(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Create a temporary folder and delete it when the block exits."""
    folder = new_scratch_path(spark, prefix)
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete any scratch tables created in the block when it exits."""
    with scratch_folder(spark, "scope") as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


def _get_process_folder(spark: SparkSession) -> str:
    folder = f"{_get_checkpoint_dir(spark).rstrip('/')}/{_PROCESS_FOLDER}"
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
    return folder


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfstar-"))
    return sc.getCheckpointDir()
