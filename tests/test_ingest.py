"""Test ingestion against a row-by-row reference implementation."""

from itertools import takewhile
from shelfstar.plans.loads import strict
from shelfstar.sources import ParquetStore
from tests.support.plain_archive import get_reference_archive
from tests.support.tables import assert_same_rows


def get_unloadable_products(location):
    return [
        {
            **step,
            "book_url": step["url"],
            "fetch_id": step["page"] and step["page"]["fetch_id"],
        }
        for step in get_reference_archive(location).steps_of("product")
        if step["reason"]
    ]


def get_steps_before_first_error(location):
    """Yield each crawl, its valid product steps before the first error, and that error or None."""
    archive = get_reference_archive(location)
    for crawl in archive.crawls:
        steps = [
            step for step in archive.steps if step["crawl_id"] == crawl["crawl_id"]
        ]
        valid_steps = list(takewhile(lambda step: step["reason"] is None, steps))
        loaded = [
            step["page"] | step for step in valid_steps if step["kind"] == "product"
        ]
        yield crawl, loaded, next(iter(steps[len(valid_steps) :]), None)


def test_edge_case_archive_covers_all_reject_reasons(awkward_tables):
    assert (
        len({step["reason"] for step in get_unloadable_products(awkward_tables)}) == 9
    )


def test_strict_ingest_reports_where_each_crawl_stopped(spark, location):
    expected = [
        {
            **crawl,
            "stop_reason": error and ("bad_product" if error["page"] else "no_page"),
            "stop_url": error and error["url"],
            "sightings_loaded": len(loaded),
            "books_loaded": len({step["upc"] for step in loaded}),
            "links_loaded": len(
                {(step["upc"], step["category_name"]) for step in loaded}
            ),
        }
        for crawl, loaded, error in get_steps_before_first_error(location)
    ]
    assert_same_rows(strict.ingest_stop_on_error(spark, location), expected)


def test_strict_ingest_writes_only_rows_before_first_error(
    spark, awkward_tables, tmp_path
):
    store = ParquetStore(spark, str(tmp_path))
    strict.ingest_strictly(ParquetStore(spark, awkward_tables), store)

    steps = [
        step
        for _, loaded, _ in get_steps_before_first_error(awkward_tables)
        for step in loaded
    ]
    for table in (strict.CRAWL_BOOKS, strict.CRAWL_LINKS):
        first_step_by_key = {
            tuple(step[name] for name in table.key): step for step in reversed(steps)
        }
        assert_same_rows(store.read(table), first_step_by_key.values())
