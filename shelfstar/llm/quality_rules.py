"""Evaluate quality rules once and record the results in a ledger of failure bitmasks.

Only ``build_ledger`` reads the text. Policies and ablations use each document's bitmask, so
testing a new policy on the whole corpus only requires scanning a bigint column.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_count,
    bit_or,
    bitwise_not,
    col,
    count,
    expr,
    inline,
    lit,
    raise_error,
    struct,
    when,
)

from shelfstar.llm.batches import apply_text_udf, split_words
from shelfstar.llm.measurements import MEASUREMENTS, compute_measurements

_MASK_BITS = 63


@dataclass(frozen=True)
class QualityRule:
    """A text quality check. Stored ledgers rely on each ``bit`` never changing its meaning.

    Attributes:
        bit: The rule's position in the bitmask, from 0 to 62.
        name: The name shown in reports.
        fails_when: A SQL predicate over the ``MEASUREMENTS`` that is true when the check fails.
    """

    bit: int
    name: str
    fails_when: str


TOO_SHORT = QualityRule(0, "too_short", "n_words < 10")
REPEATED_PHRASES = QualityRule(
    1, "repeated_phrases", "100 * n_repeat_words > 20 * n_words"
)
MANY_SYMBOLS = QualityRule(2, "many_symbols", "100 * n_symbols > 25 * n_words")
FEW_LETTERS = QualityRule(3, "few_letters", "100 * n_lettered_words < 70 * n_words")
EXCESSIVE_UPPERCASE = QualityRule(4, "shouting", "100 * n_upper_words > 40 * n_words")
REPEATED_LINES = QualityRule(5, "repeated_lines", "100 * n_dup_lines > 30 * n_lines")
ODD_WORD_LENGTH = QualityRule(
    6, "odd_word_length", "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"
)
DOMINANT_WORD = QualityRule(7, "dominant_word", "100 * top_word_count > 30 * n_words")
TOO_LONG = QualityRule(8, "too_long", "n_words > 100000")
RULES = (
    TOO_SHORT,
    REPEATED_PHRASES,
    MANY_SYMBOLS,
    FEW_LETTERS,
    EXCESSIVE_UPPERCASE,
    REPEATED_LINES,
    ODD_WORD_LENGTH,
    DOMINANT_WORD,
    TOO_LONG,
)


def build_rule_mask(*rules: QualityRule) -> int:
    """Return a bitmask with only the given rules' bits set."""
    return sum({1 << rule.bit for rule in rules})


@dataclass(frozen=True)
class QualityPolicy:
    """Defines which rule failures reject a document. Any change requires a new ``version``.

    Attributes:
        version: The policy version recorded in the output.
        fatal: Bitmask of rules that must all pass.
        warnings: Bitmask of rules whose failures count as warnings.
        tolerated: Maximum number of warnings allowed.
    """

    version: int
    fatal: int
    warnings: int = 0
    tolerated: int = 0

    def keeps(self, failure_mask: Column) -> Column:
        """Return whether a document with this failure bitmask passes the policy."""
        within_warning_limit = (
            bit_count(failure_mask.bitwiseAND(self.warnings)) <= self.tolerated
        )
        return (failure_mask.bitwiseAND(self.fatal) == 0) & within_warning_limit


BASE_POLICY = QualityPolicy(
    version=1, fatal=build_rule_mask(TOO_SHORT, REPEATED_PHRASES)
)
CURRENT_POLICY = QualityPolicy(
    version=2,
    fatal=BASE_POLICY.fatal
    | build_rule_mask(MANY_SYMBOLS, FEW_LETTERS, EXCESSIVE_UPPERCASE),
    warnings=build_rule_mask(REPEATED_LINES, ODD_WORD_LENGTH, DOMINANT_WORD, TOO_LONG),
    tolerated=1,
)


def build_ledger(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Compute measurements and evaluate all rules without a shuffle. Persist the result for reuse.

    Rows are evaluated independently, regardless of id. All measurements are 0 for null text.

    Returns:
        One row per input row: its id, the ``MEASUREMENTS``, and the ``checked_rules`` and
        ``failed_rules`` bitmasks.
    """
    bits = [rule.bit for rule in rules]
    if len(set(bits)) < len(bits) or not set(bits) <= set(range(_MASK_BITS)):
        raise ValueError(
            f"Each rule needs a bit of its own below {_MASK_BITS}, not {bits}."
        )
    schema = ", ".join(f"{name} long" for name in MEASUREMENTS)
    measurements = apply_text_udf(
        lambda texts: compute_measurements(texts, split_words(texts)),
        schema,
        col(text_column),
    )
    flags = (
        when(expr(rule.fails_when), build_rule_mask(rule)).otherwise(0)
        for rule in rules
    )
    failure_mask = reduce(
        lambda mask, flag: mask.bitwiseOR(flag), flags, lit(0).cast("long")
    )
    masks = {
        "checked_rules": lit(build_rule_mask(*rules)).cast("long"),
        "failed_rules": failure_mask,
    }
    return docs.select(id_column, inline(array(measurements))).withColumns(masks)


def apply_policy(
    ledger: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Add ``kept`` and ``policy_version``. The query fails if the policy uses an unchecked rule."""
    policy_columns = {
        "kept": policy.keeps(_validated_failure_mask(policy)),
        "policy_version": lit(policy.version),
    }
    return ledger.withColumns(policy_columns)


def _validated_failure_mask(policy: QualityPolicy) -> Column:
    required_mask = policy.fatal | policy.warnings
    missing_rules_error = raise_error(
        f"The ledger lacks rules that policy {policy.version} uses."
    )
    has_required_rules = col("checked_rules").bitwiseAND(required_mask) == required_mask
    return when(has_required_rules, col("failed_rules")).otherwise(missing_rules_error)


def ablate_rules(
    ledger: DataFrame,
    policy: QualityPolicy = CURRENT_POLICY,
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """Measure the effect of disabling each rule, aggregating the ledger once by bitmask.

    Returns:
        One row per ``rule``, or none if the ledger is empty: the number of documents that fail it
        (``failing``); the additional documents and words ``policy`` would keep without it
        (``regained``, ``regained_words``); and bitmasks of the other rules failed by all or by any
        of its failing documents (``always_with``, ``ever_with``; null if no document fails it).
    """
    counts_by_mask = ledger.groupBy(
        _validated_failure_mask(policy).alias("failed")
    ).agg(count("*").alias("documents"), F.sum("n_words").alias("words"))
    rule_structs = (
        struct(
            lit(rule.name).alias("rule"),
            lit(build_rule_mask(rule)).cast("long").alias("mask"),
        )
        for rule in rules
    )
    failure_mask = col("failed")
    fails_rule = failure_mask.bitwiseAND(col("mask")) != 0
    other_failures = failure_mask.bitwiseAND(bitwise_not("mask"))
    is_regained = policy.keeps(other_failures) & ~policy.keeps(failure_mask)

    def sum_if(condition: Column, column_name: str) -> Column:
        return F.sum(when(condition, col(column_name)).otherwise(0))

    return (
        counts_by_mask.select("*", inline(array(*rule_structs)))
        .groupBy("rule")
        .agg(
            sum_if(fails_rule, "documents").alias("failing"),
            sum_if(is_regained, "documents").alias("regained"),
            sum_if(is_regained, "words").alias("regained_words"),
            bit_and(when(fails_rule, other_failures)).alias("always_with"),
            bit_or(when(fails_rule, other_failures)).alias("ever_with"),
        )
    )
