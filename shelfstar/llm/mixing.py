"""Mix sources to target weights by Pareto order sampling (Rosén, 1997).

A source with a sampling rate of 2.4 contributes two whole copies of every document. The remaining
0.4 is sampled without replacement: each document's inclusion probability is proportional to its
priority and capped at 1, which guarantees selection. Documents are ranked by the odds of a uniform
random number divided by the odds of that probability, and selected in ascending rank order up to a
fixed quota. If the next document exceeds the remaining quota, later ones that fit backfill it.

Only document sizes are sorted, in partitions that can split a large source. The texts are joined to
the result, which has one row of cut-offs per source.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    rint,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from shelfstar.llm.columns import pack_other_columns, row_key, word_count
from shelfstar.operators.joins import look_up
from shelfstar.operators.numbering import number_rows, with_running_total
from shelfstar.sources.scratch import materialize

# Priorities are quantised to this many levels per doubling to bound the level count per source.
_LEVELS_PER_DOUBLING = 16
_RANDOM_BITS = 52


@dataclass(frozen=True)
class MixingConfig:
    """Budget and sampling parameters for source mixing.

    Attributes:
        budget: The target word count of the mix, as a multiple of the corpus word count.
        max_copies: The maximum number of copies of a document.
        priority: A document's sampling weight, as an expression of its word count and any of its
            columns. The default mildly favours longer documents. Documents without a positive
            priority get only their whole copies.
        fixed: The unit of each source's sample quota. With ``words``, a source misses its target
            by at most half a document. With ``documents``, the sample size is the sum of the
            inclusion probabilities and the target is met in expectation.
        seed: The random seed for sampling.
    """

    budget: float = 1.0
    max_copies: int = 3
    priority: Callable[[Column], Column] = sqrt
    fixed: Literal["words", "documents"] = "words"
    seed: int = 0


def assign_cyclic_weights(
    docs: DataFrame, weights: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Assign ``weights`` to sources round-robin, in code point order with nulls last."""
    source = col(source_column)
    sources = docs.select(
        source.alias("name"), source.isNull().alias("unnamed")
    ).distinct()
    weight_index = ((col("place") - 1) % len(weights)).cast("int")
    return number_rows(sources, ["unnamed", "name"], "place").select(
        col("name").alias(source_column),
        get(lit(list(weights)), weight_index).alias("weight"),
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    config: MixingConfig = MixingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Compute each document's copy count so that every source gets its weighted share of words.

    ``weights`` has the source column and a ``weight``. Missing sources have weight 0, and null is
    treated as a regular source. Targets are capped at ``max_copies`` times the source size, and the
    excess is redistributed by weight. Null texts and texts with no words are never selected. The
    random draw depends only on a row's id, its text and the seed, so reruns are deterministic.
    Duplicate rows are counted separately and treated identically.

    Returns:
        Every row with ``size``, ``source_size`` and ``target`` in words; ``chance``, the
        probability of one copy beyond the whole copies; ``copies``; and ``taken``, the total
        words across those copies.
    """
    added_columns = ["size", "source_size", "target", "chance", "copies", "taken"]
    size = word_count(col(text_column))
    row_hash = xxhash64(lit(config.seed), row_key(col(id_column), col(text_column)))
    rows = docs.select(
        pack_other_columns(docs, *added_columns).alias("row"),
        struct(col(source_column).alias("name")).alias("source"),
        size.alias("size"),
        config.priority(size).cast("double").alias("priority"),
        (
            (shiftrightunsigned(row_hash, 64 - _RANDOM_BITS) + 0.5) / 2**_RANDOM_BITS
        ).alias("draw"),
    ).withColumn("priority", _quantise_priority(col("priority")))

    sizes = materialize(rows.drop("row"))
    levels = materialize(
        sizes.groupBy("source", "priority").agg(F.sum("size").alias("words"))
    )
    by_source = weights.groupBy(
        struct(col(source_column).alias("name")).alias("source")
    )
    targets = _compute_source_targets(
        levels, by_source.agg(F.sum("weight").alias("weight")), config
    )
    sampling_params = materialize(_with_scale(targets, levels))
    sampling_plans = materialize(
        sampling_params.join(
            _compute_rank_cutoffs(sizes, sampling_params, config), "source", "left"
        )
    )

    extra_copy = expr("if(rank <= cut_off OR rank <= filled_to AND size <= room, 1, 0)")
    copies = when(col("size") > 0, col("whole_copies") + extra_copy).otherwise(0)
    return (
        _with_pareto_rank(rows.join(sampling_plans, "source"))
        .withColumns({"copies": copies, "taken": copies * col("size")})
        .select("row.*", *added_columns)
    )


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Explode the output of ``mix_sources`` to one row per copy, with a 0-based ``copy`` index."""
    selected = mixed.filter("copies > 0")
    return selected.withColumn("copy", explode(sequence(lit(0), col("copies") - 1)))


def _quantise_priority(priority: Column) -> Column:
    """Round a priority to the nearest log-scale level, or return null if it is not positive."""
    return F.pow(2, rint(log2(priority) * _LEVELS_PER_DOUBLING) / _LEVELS_PER_DOUBLING)


def _compute_source_targets(
    levels: DataFrame, weights: DataFrame, config: MixingConfig
) -> DataFrame:
    """Compute each source's size, its ``target`` and how many ``whole_copies`` fit in the target."""
    source_sizes = levels.groupBy("source").agg(F.sum("words").alias("source_size"))
    sources = materialize(source_sizes.join(weights, "source", "left"))
    weight = greatest(col("weight").cast("double"), lit(0.0))
    cap = col("source_size") * config.max_copies
    words_per_weight, prev_capped_words = 0.0, None
    while True:
        is_capped = weight * words_per_weight >= cap
        corpus_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if not uncapped_weight or (capped_words or 0) == prev_capped_words:
            break
        prev_capped_words = capped_words or 0
        words_per_weight = max(
            words_per_weight,
            (config.budget * corpus_words - prev_capped_words) / uncapped_weight,
        )
    target = least(weight * words_per_weight, cap.cast("double"))
    whole_copies = coalesce(floor(try_divide(target, col("source_size"))), lit(0))
    return sources.select(
        "source",
        "source_size",
        target.alias("target"),
        whole_copies.alias("whole_copies"),
    )


def _with_scale(targets: DataFrame, levels: DataFrame) -> DataFrame:
    """Add the ``scale`` from priorities to inclusion probabilities that meets the remaining target.

    Each priority level yields a candidate scale by assuming that all higher levels have probability
    1 and the others supply the remainder. Incorrect candidates underestimate, so take the maximum.
    """
    by_priority_desc = Window.partitionBy("source").orderBy(desc("priority"))
    current_and_lower = by_priority_desc.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    higher_priority_words = F.sum("words").over(by_priority_desc) - col("words")
    weighted_words = F.sum(col("words") * col("priority")).over(current_and_lower)
    remaining_target = col("target") - col("whole_copies") * col("source_size")
    eligible = levels.filter("priority > 0 AND words > 0").join(targets, "source")
    candidates = eligible.select(
        "source",
        ((remaining_target - higher_priority_words) / weighted_words).alias("scale"),
    )
    scales = candidates.groupBy("source").agg(F.max("scale").alias("scale"))
    return targets.join(scales, "source", "left")


def _with_pareto_rank(df: DataFrame) -> DataFrame:
    """Add the inclusion probability ``chance`` and Pareto ``rank`` (0 at probability 1, null at 0)."""
    scaled_priority = coalesce(col("scale") * col("priority"), lit(0.0))
    probability, draw = col("chance"), col("draw")
    rank = when(
        probability > 0, (draw / (1 - draw)) * ((1 - probability) / probability)
    )
    return df.withColumn("chance", least(scaled_priority, lit(1.0))).withColumn(
        "rank", rank
    )


def _compute_rank_cutoffs(
    sizes: DataFrame, sampling_params: DataFrame, config: MixingConfig
) -> DataFrame:
    """Compute each source's rank cut-off, remaining quota (``room``) and backfill rank cut-off."""
    unit = {"words": col("size"), "documents": lit(1)}[config.fixed]
    ranked = _with_pareto_rank(
        sizes.filter("size > 0").join(sampling_params, "source")
    ).filter("rank IS NOT NULL")
    units = ranked.select("source", "rank", "chance", unit.alias("unit"))
    quota = F.round(F.sum(col("chance") * col("unit"))).alias("quota")
    running_totals = with_running_total(
        units.drop("chance"), "source", ["rank"], "unit"
    )
    remaining_quota = col("quota") - col("running_total")
    cutoffs = materialize(
        look_up(running_totals, units.groupBy("source").agg(quota), "source")
        .groupBy("source")
        .agg(
            F.max(when(remaining_quota >= 0, col("rank"))).alias("cut_off"),
            F.min(
                when(remaining_quota >= 0, remaining_quota).otherwise(col("quota"))
            ).alias("room"),
        )
    )
    backfill_candidates = units.join(cutoffs, "source").filter(
        "rank > ifnull(cut_off, -1) AND unit <= room"
    )
    backfill_totals = with_running_total(
        backfill_candidates, "source", ["rank"], "unit"
    )
    backfill_by_source = backfill_totals.filter(
        "running_total - unit / 2 <= room"
    ).groupBy("source")
    return cutoffs.join(
        backfill_by_source.agg(F.max("rank").alias("filled_to")), "source", "left"
    )
