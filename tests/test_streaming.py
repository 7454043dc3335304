"""Streaming results match batch results, even when a restart reprocesses a micro-batch."""

from collections import Counter
from contextlib import nullcontext
from dataclasses import dataclass, field

import pytest
from pyspark.errors import StreamingQueryException

from shelfstar.model import (
    BOOK_CATEGORY,
    PAGE_FETCHES,
    RAW_PRODUCTS,
)
from shelfstar.plans.records.cleaning import REJECTED_RECORDS
from shelfstar.sources import ParquetStore
from shelfstar.sql_forms import build_sql_form
from shelfstar.streaming import crawls, records, sinks
from shelfstar.streaming.feeds import Feed, replay
from tests.support import awkward
from tests.support.plain_archive import get_reference_archive
from tests.support.samples import at, attributes, make_record
from tests.support.tables import (
    assert_same_rows,
    collect_rows,
    run_sql,
    write_rows,
    write_tables,
)


@dataclass(frozen=True)
class FailingFeed(Feed):
    """Feed that fails once, after writing the second micro-batch but before committing it."""

    seen: list = field(default_factory=list)

    def start(self, stream_df, write_batch):
        def write_and_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            self.seen.append(batch_id)
            if self.seen == [0, 1]:
                raise OSError("planned failure")

        return super().start(stream_df, write_and_fail)


@pytest.fixture
def store(spark, tmp_path):
    return ParquetStore(spark, write_tables(tmp_path / "store", awkward.TABLES))


@pytest.fixture
def run_with_a_stop(tmp_path):
    """Run a job over three micro-batches, reprocessing the second after a failure and restart."""

    def run(table, start_query, batches=None):
        for batch in batches or [awkward.TABLES[table][i::3] for i in range(3)]:
            write_rows(tmp_path / "feed", table, batch)
        feed = FailingFeed(
            str(tmp_path / "feed"), str(tmp_path / "checkpoint"), files_per_batch=1
        )
        with pytest.raises(StreamingQueryException, match="planned failure"):
            start_query(feed).awaitTermination()
        start_query(feed).awaitTermination()
        assert feed.seen == [0, 1, 1, 2]

    return run


def expected_rows(store, query_name):
    return run_sql(store.root, build_sql_form(query_name))


def test_book_load_recovers_after_restart(store, run_with_a_stop):
    run_with_a_stop(RAW_PRODUCTS, lambda feed: records.start_book_load(feed, store))
    assert_same_rows(
        store.read(records.EARLIEST_BOOKS),
        expected_rows(store, "first_sighting_per_upc"),
    )
    rejected_df = store.read(REJECTED_RECORDS).select("record_id", "reason")
    assert_same_rows(rejected_df, expected_rows(store, "product_rejects"))


@pytest.mark.parametrize("compact_from", [1, 2, 8])
def test_offer_tracking_recovers_after_restart(
    store, run_with_a_stop, monkeypatch, compact_from
):
    monkeypatch.setattr(sinks, "COMPACT_FROM_BATCHES", compact_from)
    run_with_a_stop(
        RAW_PRODUCTS, lambda feed: records.start_offer_tracking(feed, store)
    )
    assert_same_rows(
        store.read(records.CURRENT_OFFERS),
        expected_rows(store, "stream_current_offers"),
    )


def test_book_load_keeps_one_state_row_per_book(store, tmp_path):
    feed = Feed(store.path(RAW_PRODUCTS), str(tmp_path / "checkpoint"))
    query = records.start_book_load(feed, store)
    query.awaitTermination()
    (state,) = query.lastProgress.stateOperators
    assert state.numRowsTotal == store.read(records.EARLIEST_BOOKS).count()


def test_fetch_monitoring_recovers_after_restart(store, run_with_a_stop):
    run_with_a_stop(PAGE_FETCHES, lambda feed: crawls.start_fetch_watch(feed, store))
    hourly_df = store.read(crawls.HOURLY_FETCHES)
    assert_same_rows(hourly_df, expected_rows(store, "stream_fetch_health"))


def test_product_extraction_recovers_after_restart(store, run_with_a_stop):
    run_with_a_stop(
        PAGE_FETCHES, lambda feed: crawls.start_product_extraction(feed, store)
    )
    pages = [
        page for page in get_reference_archive(store.root).answers if page["attrs"]
    ]
    assert_same_rows(
        store.read(crawls.FETCHED_PRODUCTS), [p for p in pages if not p["reason"]]
    )
    assert_same_rows(
        store.read(crawls.REJECTED_FETCHES), [p for p in pages if p["reason"]]
    )


def test_running_stream_merges_late_record_without_overwriting_newer_price(
    spark, tmp_path
):
    store = ParquetStore(spark, str(tmp_path / "offers"))
    newer_record = make_record(1, attributes("u1", "£9"), seen_at=at(90))
    late_record = make_record(2, attributes("u1", "£4"), seen_at=at(1))
    write_rows(tmp_path / "feed", RAW_PRODUCTS, [newer_record])
    original_conf = spark.conf.getAll
    feed = Feed(
        str(tmp_path / "feed"),
        str(tmp_path / "checkpoint"),
        interval="100 milliseconds",
    )
    query = records.start_offer_tracking(feed, store)
    try:
        query.processAllAvailable()
        write_rows(tmp_path / "outbox", RAW_PRODUCTS, [late_record, newer_record])
        next((tmp_path / "outbox").iterdir()).rename(tmp_path / "feed" / "late.parquet")
        # The first call may return based on a directory listing started before the file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()

    offers_df = store.read(records.CURRENT_OFFERS)
    assert collect_rows(offers_df, "total_price", "lowest_price", "sightings") == [
        ("9.00", "4.00", 2)
    ]
    assert list((tmp_path / "checkpoint").rglob("*.changelog"))
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize(("files", "atomic"), [(1, False), (7, False), (7, True)])
def test_replay_delivers_each_row_exactly_once_across_batches(
    spark, tmp_path, files, atomic
):
    links = [(book, 1) for book in range(70)]
    for i in range(files):
        location = write_tables(tmp_path, {BOOK_CATEGORY: links[i:-1:files]})
    store = ParquetStore(spark, location)
    with store.transaction() if atomic else nullcontext(store) as target:
        target.append(
            BOOK_CATEGORY, spark.createDataFrame(links[-1:], BOOK_CATEGORY.schema)
        )
    batches = []

    def start_query(feed):
        stream_df = feed.read(spark, BOOK_CATEGORY)
        return feed.start(
            stream_df, lambda batch_df, _: batches.append(collect_rows(batch_df))
        )

    replay(spark, location, BOOK_CATEGORY, start_query)
    assert len(batches) >= 3
    assert sorted(link for batch in batches for link in batch) == links


def test_replayed_extraction(spark, location):
    valid_pages = [
        page
        for page in get_reference_archive(location).answers
        if page["reason"] is None
    ]
    assert_same_rows(crawls.stream_extract_products(spark, location), valid_pages)


def test_replayed_ingest(spark, location):
    loadable_pages = get_reference_archive(location).loadable()
    pairs = {(page["upc"], page["category_name"]) for page in loadable_pages}
    upc_counts = Counter(upc for upc, _ in pairs)
    category_counts = Counter(name for _, name in pairs)
    offers = {
        (
            page["upc"],
            page["title"],
            str(page["price_no_tax"] + page["tax"]),
            page["stock"],
        )
        for page in loadable_pages
    }

    rows = collect_rows(crawls.stream_ingest_crawls(spark, location))
    assert sorted(row[:4] for row in rows) == sorted(
        (upc, name, category_counts[name], upc_counts[upc]) for upc, name in pairs
    )
    books = {(row[0], *row[4:]) for row in rows}
    assert books <= offers and len(books) == len(upc_counts)
