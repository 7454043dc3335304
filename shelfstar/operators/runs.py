"""Collapse an ordered history into runs of equal values (gaps and islands)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lag, lead, row_number, struct

from shelfstar.operators.joins import look_up, find_oversized_groups
from shelfstar.operators.numbering import number_rows, with_offset_row
from shelfstar.sources.scratch import materialize

MAX_WINDOW_GROUP_ROWS = 20_000


def collapse_runs(
    rows: DataFrame,
    group: Sequence[str],
    order_by: Sequence[str],
    values: Sequence[str],
    small_group_rows: int = MAX_WINDOW_GROUP_ROWS,
) -> DataFrame:
    """Return one row per maximal run of consecutive rows with equal ``values`` within a group.

    Groups of up to ``small_group_rows`` rows use window functions. Larger groups use distributed
    row numbering and self-joins. Both strategies produce the same result.

    Returns:
        The ``group`` columns, which must not be null; the 1-based run number, ``run``; the
        ``values`` struct; the ``order_by`` structs ``start`` and ``next_start``, the latter null
        for the last run; and the run's ``length``.
    """
    group = list(group)
    history = materialize(
        rows.select(
            *group, struct(*order_by).alias("start"), struct(*values).alias("values")
        )
    )
    hot_keys = find_oversized_groups(history, group, small_group_rows)
    if hot_keys is None:
        runs = _runs_by_window(history, group)
    else:
        small_group_runs = _runs_by_window(
            history.join(hot_keys, group, "left_anti"), group
        )
        large_group_runs = _runs_by_joins(
            history.join(hot_keys, group, "left_semi"), group
        )
        runs = small_group_runs.unionByName(large_group_runs)
    length = coalesce("later.position", "end") - col("position")
    next_start = col("later.start").alias("next_start")
    return runs.select(
        *group, "run", "values", "start", next_start, length.alias("length")
    )


def _runs_by_window(history: DataFrame, group: list[str]) -> DataFrame:
    """Return each run's first row with its ``position``, next run (``later``) and group ``end``."""
    window = Window.partitionBy(*group).orderBy("start")
    numbered = history.withColumns(
        {
            "position": row_number().over(window),
            "earlier": lag(struct("values")).over(window),
            "end": count("*").over(Window.partitionBy(*group)) + 1,
        }
    )
    next_run = lead(struct("start", "position")).over(window)
    return _filter_run_starts(numbered).withColumns(
        {"run": row_number().over(window), "later": next_run}
    )


def _runs_by_joins(history: DataFrame, group: list[str]) -> DataFrame:
    """Return the same columns as ``_runs_by_window`` without moving a group to one partition."""
    numbered = number_rows(history, [*group, "start"], "position")
    starts = _filter_run_starts(
        with_offset_row(numbered, "position", group, -1, ["values"], "earlier")
    )
    runs = number_rows(starts, ["position"], "run")
    first_runs = runs.groupBy(*group).agg(F.min("run").alias("first_run"))
    group_ends = numbered.groupBy(*group).agg((F.max("position") + 1).alias("end"))
    with_next_run = with_offset_row(
        runs, "run", group, 1, ["start", "position"], "later"
    )
    return (
        look_up(with_next_run, first_runs.join(group_ends, group), group)
        .withColumn("run", col("run") - col("first_run") + 1)
        .drop("first_run")
    )


def _filter_run_starts(rows: DataFrame) -> DataFrame:
    return rows.filter("earlier.values IS DISTINCT FROM values").drop("earlier")
