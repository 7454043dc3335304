"""Effects of load jobs on stored tables after reruns, interruptions and input changes."""

import pytest

from shelfstar.model import (
    BOOK,
    BOOK_CATEGORY,
    DIM_BOOK,
    DIM_CATEGORY,
    FACT_BOOK,
    RAW_PRODUCTS,
    STORE_TABLES,
)
from shelfstar.plans.loads.records import load_records, merge_latest_books
from shelfstar.plans.loads.repairs import remove_repeated_facts, synchronize_star
from shelfstar.plans.quality.warehouse import reconcile_store_star
from shelfstar.plans.records.cleaning import REJECTED_RECORDS, clean_products
from shelfstar.sources import ParquetStore
from shelfstar.sources.jdbc import embedded_database
from tests.support import awkward
from tests.support.samples import attributes
from tests.support.tables import collect_rows, write_tables


@pytest.fixture
def filled(spark, tmp_path):
    """Return an isolated store populated with all edge-case tables."""
    return ParquetStore(spark, write_tables(tmp_path, awkward.TABLES))


@pytest.mark.parametrize(
    "job",
    [
        pytest.param(
            lambda store: load_records(store.read(RAW_PRODUCTS), store), id="records"
        ),
        pytest.param(
            lambda store: merge_latest_books(store.read(RAW_PRODUCTS), store),
            id="merge",
        ),
        pytest.param(remove_repeated_facts, id="repair"),
        pytest.param(lambda store: synchronize_star(store, store), id="sync"),
    ],
)
def test_job_is_idempotent_and_deletes_no_files(filled, tmp_path, job):
    files_before = set(tmp_path.rglob("*"))
    job(filled)
    files_after = set(tmp_path.rglob("*"))
    job(filled)
    assert files_before < files_after == set(tmp_path.rglob("*"))


def test_rejected_records_retain_raw_values(filled):
    load_records(filled.read(RAW_PRODUCTS), filled)
    rejected_df = filled.read(REJECTED_RECORDS).filter("record_id = 29")
    assert collect_rows(rejected_df, "attrs", "reason") == [
        (attributes("u9", price="."), "bad_price")
    ]


def test_cleaning_either_returns_or_quarantines_each_record(spark, filled, tmp_path):
    quarantine = ParquetStore(spark, str(tmp_path / "quarantine"))
    valid = collect_rows(
        clean_products(spark, filled.root, quarantine.root), "record_id"
    )
    invalid = collect_rows(quarantine.read(REJECTED_RECORDS), "record_id")
    assert sorted(valid + invalid) == sorted(
        set(collect_rows(filled.read(RAW_PRODUCTS), "record_id"))
    )


def test_star_sync_preserves_surrogate_keys_and_reconciles(spark, filled):
    original_keys = set(collect_rows(filled.read(DIM_BOOK), "book_key", "book_id"))
    synchronize_star(filled, filled)

    assert original_keys < set(
        collect_rows(filled.read(DIM_BOOK), "book_key", "book_id")
    )
    assert (3, 21, 10) in collect_rows(
        filled.read(FACT_BOOK), "fact_id", *FACT_BOOK.key
    )
    orphaned_link_issue = (5, awkward.LARGE_ID + 5, "missing_in_star", 0)
    assert collect_rows(reconcile_store_star(spark, filled.root)) == [
        orphaned_link_issue
    ]


def test_jdbc_and_parquet_loads_produce_same_rows(spark, filled, tmp_path):
    parquet_store = ParquetStore(spark, str(tmp_path / "folders"))
    with embedded_database(spark) as database:
        for store in (parquet_store, database):
            load_records(filled.read(RAW_PRODUCTS), store)
        for table in (*STORE_TABLES, REJECTED_RECORDS):
            database_rows, parquet_rows = (
                collect_rows(store.read(table).orderBy(*table.key))
                for store in (database, parquet_store)
            )
            assert database_rows == parquet_rows


def test_facts_for_book_with_two_surrogate_keys_reconcile_as_one_pair(spark, tmp_path):
    tables = {
        BOOK: [(1, "u1")],
        BOOK_CATEGORY: [(1, 2)],
        DIM_BOOK: [(10, 1), (11, 1)],
        DIM_CATEGORY: [(20, 2)],
        FACT_BOOK: [(1, 10, 20, "1.00"), (2, 11, 20)],
    }
    issues_df = reconcile_store_star(spark, write_tables(tmp_path, tables))
    assert collect_rows(issues_df) == [(1, 2, "repeated", 2)]
