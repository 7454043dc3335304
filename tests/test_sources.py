"""Tests for stores, table versioning and scratch space, focusing on interrupted writes."""

from contextlib import suppress
from pathlib import Path
from urllib.parse import urlparse

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import lit, raise_error

from shelfstar.model import BOOK_CATEGORY, CATEGORY
from shelfstar.operators.inserts import insert_if_absent
from shelfstar.session import run_concurrently
from shelfstar.sources import ParquetStore, scratch, create_working_copy
from shelfstar.sources.jdbc import embedded_database
from tests.support.tables import read_rows, collect_rows, write_rows, write_tables


@pytest.fixture
def store(spark, tmp_path):
    return ParquetStore(spark, write_tables(tmp_path, {CATEGORY: [(1, "Travel", "t")]}))


def categories(spark, *rows):
    return spark.createDataFrame(rows, CATEGORY.schema)


def get_input_folder(df):
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_inserts_first_row_per_new_key_with_id_above_max_in_use(spark, store, tmp_path):
    write_tables(tmp_path, {BOOK_CATEGORY: [(1, 40)]})
    incoming_df = spark.createDataFrame(
        [
            ("Travel", "other", 0),
            ("Poetry", "late", 3),
            ("Poetry", None, 2),
            ("Zoo", "z", 1),
        ],
        "name string, url string, turn int",
    )
    assert insert_if_absent(store, CATEGORY, incoming_df, ["turn"]) == 2
    assert insert_if_absent(store, CATEGORY, incoming_df, ["turn"]) == 0
    assert sorted(collect_rows(store.read(CATEGORY))) == [
        (1, "Travel", "t"),
        (41, "Zoo", "z"),
        (42, "Poetry", None),
    ]


def test_append_does_not_commit_files_left_by_killed_writer(spark, store):
    stale_task_dir = Path(
        store.path(CATEGORY), "_temporary", "0", "task_1_0001_m_000000"
    )
    write_rows(stale_task_dir, CATEGORY, [])
    write_rows(stale_task_dir, CATEGORY, [(2, "Poetry", "p")])
    store.append(CATEGORY, categories(spark, (2, "Poetry", "p")))
    assert sorted(collect_rows(store.read(CATEGORY), "name")) == [
        ("Poetry",),
        ("Travel",),
    ]


def test_failed_replace_keeps_previous_version_current(spark, store, tmp_path):
    with pytest.raises(SparkRuntimeException):
        store.replace(
            CATEGORY, store.read(CATEGORY).withColumn("url", raise_error("stop"))
        )
    write_rows(
        tmp_path / "category.versions" / "v000007",
        CATEGORY,
        [(9, "Half written", None)],
    )
    assert collect_rows(store.read(CATEGORY)) == [(1, "Travel", "t")]

    store.replace(CATEGORY, store.read(CATEGORY).withColumn("url", lit("new")))
    store.append(CATEGORY, categories(spark, (2, "Poetry", "p")))
    assert sorted(collect_rows(store.read(CATEGORY))) == [
        (1, "Travel", "new"),
        (2, "Poetry", "p"),
    ]
    assert read_rows(store.root, CATEGORY) == [
        {"category_id": 1, "name": "Travel", "url": "t"}
    ]


def test_working_copy_does_not_modify_source(spark, store, tmp_path):
    files_before = sorted(tmp_path.rglob("*"))
    working_copy = create_working_copy(spark, store.root, CATEGORY)
    working_copy.append(CATEGORY, categories(spark, (2, "Poetry", "p")))
    flagged_df = working_copy.read_marked(CATEGORY, "is_new")
    assert sorted(collect_rows(flagged_df, "category_id", "is_new")) == [
        (1, False),
        (2, True),
    ]

    working_copy.replace(CATEGORY, categories(spark, (3, "Maps", "m")))
    assert collect_rows(working_copy.read(CATEGORY)) == [(3, "Maps", "m")]
    assert sorted(tmp_path.rglob("*")) == files_before


def test_scratch_scope_cleans_up_only_its_own_tables_on_error(spark):
    outer_df = scratch.materialize(spark.range(3))
    with suppress(ZeroDivisionError), scratch.scratch_scope(spark):
        (inner_dir,) = run_concurrently(
            spark, lambda: get_input_folder(scratch.materialize(spark.range(3)))
        )
        assert inner_dir.exists()
        raise ZeroDivisionError
    assert not inner_dir.exists()
    assert outer_df.count() == 3


def test_scratch_tables_are_written_under_checkpoint_dir(spark):
    table_dir = get_input_folder(scratch.materialize(spark.range(1)))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert table_dir.is_relative_to(urlparse(checkpoint_dir).path)


def test_local_session_defaults_to_temp_checkpoint_dir(spark, monkeypatch, tmp_path):
    checkpoint_dirs = [None]
    monkeypatch.setattr(spark.sparkContext, "setCheckpointDir", checkpoint_dirs.append)
    monkeypatch.setattr(
        spark.sparkContext, "getCheckpointDir", lambda: checkpoint_dirs[-1]
    )
    monkeypatch.setattr(spark.conf, "get", lambda name, default: default)
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    paths = [Path(scratch.new_scratch_path(spark, "rows")) for _ in range(2)]
    assert paths[0].parent == paths[1].parent and paths[0].is_relative_to(tmp_path)


def test_cluster_session_requires_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda name, default: default)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(spark, "rows")


def test_jdbc_append_retry_does_not_duplicate_committed_rows(spark):
    rows = [(1, "Travel", None), (2, "Poetry", ""), (3, "Maps", "m")]
    with embedded_database(spark) as database:
        database.create(CATEGORY)
        database.append(CATEGORY, categories(spark, rows[0]))
        database.append(CATEGORY, categories(spark, *rows))
        assert sorted(collect_rows(database.read(CATEGORY))) == rows


def test_jdbc_append_raises_on_primary_key_conflict(spark):
    with embedded_database(spark) as database:
        database.create(CATEGORY)
        database.append(CATEGORY, categories(spark, (1, "Travel", None)))
        with pytest.raises(Py4JJavaError, match="duplicate key"):
            database.append(CATEGORY, categories(spark, (1, "Poetry", None)))
