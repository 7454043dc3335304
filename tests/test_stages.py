"""End-to-end pipeline tests using the Python API and the CLI."""

import pytest

from shelfstar.cli import main
from shelfstar.model import BOOK, CRAWLS, FACT_BOOK
from shelfstar.plans.loads.strict import CRAWL_OUTCOMES
from shelfstar.plans.quality.warehouse import reconcile_store_star
from shelfstar.sources import ParquetStore
from tests.support import awkward
from tests.support.tables import assert_same_rows, read_rows


def command(*args, **locations):
    main([*args, *(f"--{name}={path}" for name, path in locations.items())])


def test_full_run_after_individual_stages_only_adds_identical_report(
    spark, awkward_tables, tmp_path
):
    store, star, report = (
        tmp_path / name for name in ("data/store", "data/star", "report")
    )
    command("run", "--stage=ingest", archive=awkward_tables, store=store)
    command("run", "--stage=star", store=store, star=star)
    command("run", "--stage=report", star=star, report=report)
    files_before = sorted(store.parent.rglob("*"))

    command("run", archive=awkward_tables, store=store, star=star, report=report)
    assert sorted(store.parent.rglob("*")) == files_before
    first_report, second_report = (
        b"".join(part.read_bytes() for part in sorted(version.glob("part-*")))
        for version in report.iterdir()
    )
    assert first_report == second_report != b""


def test_since_option_ingests_only_recent_crawls(spark, awkward_tables, tmp_path):
    command(
        "run",
        "--stage=ingest",
        "--since=2024-04-20",
        archive=awkward_tables,
        store=tmp_path,
    )
    books = read_rows(tmp_path, BOOK)
    assert [(book["upc"], book["price_no_tax"]) for book in books] == [("new-3", 7)]


def test_report_on_invalid_star_requires_skip_checks(
    spark, awkward_tables, tmp_path, capsys
):
    with pytest.raises(SystemExit, match="1"):
        command("run", "--stage=report", star=awkward_tables, report=tmp_path)
    assert "2 rows of fact_book break rule book_reference" in capsys.readouterr().err
    assert not list(tmp_path.iterdir())

    command(
        "run", "--stage=report", "--skip-checks", star=awkward_tables, report=tmp_path
    )
    assert (tmp_path / "v000001" / "_SUCCESS").exists()


def test_maintenance_commands(spark, awkward_tables, tmp_path):
    store = tmp_path / "store"
    star = tmp_path / "star"
    star_copy = tmp_path / "copy"
    command("setup", store=store, star=star)
    command("load-records", records=awkward_tables, store=store)
    command("run", "--stage=star", store=store, star=star)
    facts = read_rows(star, FACT_BOOK)
    command("refresh-books", records=awkward_tables, store=store)
    command("run", "--stage=star", "--append-facts", store=store, star=star)
    assert len(read_rows(star, FACT_BOOK)) == 2 * len(facts)

    command("repair-facts", star=star)
    command("copy", source=star, target=star_copy)
    command("export", star=star_copy, output=tmp_path / "prices")
    assert_same_rows(ParquetStore(spark, str(star_copy)).read(FACT_BOOK), facts)
    assert not ParquetStore(spark, str(star_copy)).exists(BOOK)
    assert spark.read.parquet(str(tmp_path / "prices" / "v000001")).count() == len(
        facts
    )

    command("sync-star", store=store, star=star)
    assert not reconcile_store_star(spark, str(store), str(star_copy)).isEmpty()
    assert reconcile_store_star(spark, str(store), str(star)).isEmpty()


def test_atomic_loads_accumulate_and_survive_table_rewrite(
    spark, awkward_tables, tmp_path
):
    star = ParquetStore(spark, str(tmp_path))
    counts = []
    for options in ([], ["--append-facts"]):
        command(
            "run",
            "--stage=star",
            "--atomic",
            *options,
            store=awkward_tables,
            star=tmp_path,
        )
        counts.append(star.read(FACT_BOOK).count())
    command("repair-facts", star=tmp_path)
    assert [*counts, star.read(FACT_BOOK).count()] == [8, 16, 8]


def test_strict_ingest_command(spark, awkward_tables, tmp_path):
    command("strict-ingest", archive=awkward_tables, output=tmp_path)
    assert len(read_rows(tmp_path, CRAWL_OUTCOMES)) == len(awkward.TABLES[CRAWLS])
