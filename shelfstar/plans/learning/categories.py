"""Predict a book's category from the words in its title and description.

The model is a sparse naive Bayes classifier: a word has weights only for the categories it is
strongly associated with. The weights are stored as a table and applied with a join, so neither
the vocabulary nor the categories have to fit on one machine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    log,
    min_by,
    struct,
)

from shelfstar.functions.text import distinct_words
from shelfstar.model import BOOK, BOOK_CATEGORY, CATEGORY
from shelfstar.operators.joins import look_up
from shelfstar.plans.learning.holdout import is_training_row
from shelfstar.sources import open_store
from shelfstar.sources.scratch import materialize

# Lift threshold: a word is weighted by how far its count in a category exceeds this multiple of
# the count expected from the category's size.
TYPICAL_LIFT = 2
# Pseudocount added to the lift's numerator and denominator to dampen rare words and categories.
SMOOTHING = 1


def train_naive_bayes(labelled_books: DataFrame, label_counts: DataFrame) -> DataFrame:
    """Return the log weight (``vote``) per word and category, and the category's log ``prior``.

    A weight measures how much more likely the word makes the category. Priors are relative to the
    most frequent category, so a total score above 0 beats that category's prior-only score.
    """
    word_category_counts = materialize(
        _explode_words(labelled_books).groupBy("word", "category_id").count()
    )
    word_counts = word_category_counts.groupBy("word").agg(
        F.sum("count").alias("word_uses")
    )
    count_in_category = col("count")
    word_count = col("word_uses")
    label_count = col("labels")
    category_share = label_count / label_counts.agg(F.sum("labels")).scalar()
    lift = (count_in_category + SMOOTHING) / (
        TYPICAL_LIFT * category_share * word_count + SMOOTHING
    )
    prior = label_count / label_counts.agg(F.max("labels")).scalar()
    return (
        look_up(word_category_counts, word_counts, "word")
        .join(label_counts, "category_id")
        .filter(lift > 1)
        .select(
            "word",
            "category_id",
            _fixed_point_log(lift).alias("vote"),
            _fixed_point_log(prior).alias("prior"),
        )
    )


def suggest_categories(spark: SparkSession, location: str) -> DataFrame:
    """Predict a category for each uncategorized book and each ``held_out`` book.

    Falls back to the most frequent category when no category has a positive score.
    """
    store = open_store(spark, location)
    books = store.read(BOOK).select("book_id", "title", "description")
    labels = store.read(BOOK_CATEGORY).join(
        store.read(CATEGORY), "category_id", "left_semi"
    )
    training = books.filter(is_training_row()).join(labels, "book_id")
    label_counts = materialize(
        training.groupBy("category_id").agg(count("*").alias("labels"))
    )
    weights = materialize(train_naive_bayes(training, label_counts))

    labelled = labels.select("book_id", lit(True).alias("held_out")).distinct()
    to_predict = materialize(
        books.join(labelled, "book_id", "left")
        .fillna({"held_out": False})
        .filter(~(col("held_out") & is_training_row()))
    )
    predictions = (
        _explode_words(to_predict)
        .join(weights, "word")
        .groupBy("book_id", "category_id")
        .agg((F.sum("vote") + F.max("prior")).alias("total"))
        .filter("total > 0")
        .groupBy("book_id")
        .agg(_top_category("total"))
    )
    most_frequent_category = label_counts.agg(_top_category("labels")).scalar()
    return to_predict.join(predictions, "book_id", "left").select(
        "book_id",
        "held_out",
        coalesce("category_id", most_frequent_category).alias("category_id"),
    )


def _explode_words(books: DataFrame) -> DataFrame:
    return books.select(
        "*", explode(distinct_words("title", "description")).alias("word")
    )


def _fixed_point_log(ratio: Column) -> Column:
    """Return the logarithm in integer millionths, so sums are independent of summation order."""
    return (log(ratio) * 1_000_000).cast("bigint")


def _top_category(score_column: str) -> Column:
    """Select the category with the highest ``score_column``, breaking ties by lowest id."""
    return min_by("category_id", struct(-col(score_column), "category_id")).alias(
        "category_id"
    )
