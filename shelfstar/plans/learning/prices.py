"""Estimate a book's price from its words and categories, by robust regression on the log price.

Words and categories are feature-hashed, so there is no vocabulary to store or prune.
Huber weights limit the influence of outlier prices inflated 100x by a misparsed decimal comma.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_repeat,
    avg,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    greatest,
    lit,
    log,
    stddev_pop,
    when,
)

from shelfstar.functions.text import distinct_words
from shelfstar.model import BOOK, BOOK_CATEGORY
from shelfstar.plans.learning.holdout import is_training_row
from shelfstar.sources import open_store
from shelfstar.sources.scratch import materialize

# Approximate hash buckets per distinct term, to keep collisions rare; capped at 2**22 in total.
WEIGHTS_PER_TERM = 16
MAX_WEIGHT_BITS = 22
# The ridge penalty, as the number of pseudo-observations per term in which it has no price effect.
PRIOR_BOOK_COUNT = 20
# Categories are more predictive of price than words, so their term frequency is scaled up.
CATEGORY_FEATURE_SCALE = 4
# Huber threshold per fit: rows whose previous log-price residual exceeds it are downweighted.
TOLERANCES = (1.0, 0.25)
ITERATIONS = 25


def estimate_missing_prices(spark: SparkSession, location: str) -> DataFrame:
    """Estimate a price for each book whose price is null or 0, and for each ``held_out`` book."""
    store = open_store(spark, location)
    categories = (
        store.read(BOOK_CATEGORY)
        .groupBy("book_id")
        .agg(collect_set(concat(lit("#"), "category_id")).alias("categories"))
    )
    category_terms = flatten(
        array_repeat(coalesce("categories", array()), CATEGORY_FEATURE_SCALE)
    )
    has_price = coalesce(col("price_no_tax") > 0, lit(False))
    books = store.read(BOOK).join(categories, "book_id", "left")
    model_input = books.select(
        "book_id",
        has_price.alias("priced"),
        when(has_price & is_training_row(), log("price_no_tax")).alias("label"),
        concat(distinct_words("title", "description"), category_terms).alias("terms"),
    )
    return _predict_log_prices(materialize(model_input)).selectExpr(
        "book_id", "priced AS held_out", "exp(prediction) AS estimated_price"
    )


def _predict_log_prices(books: DataFrame) -> DataFrame:
    """Train on the books that have a ``label`` and return the rest with a ``prediction``."""
    training = books.filter("label IS NOT NULL")
    to_predict = books.filter("label IS NULL")
    count, mean, stddev = training.agg(
        F.count("*"), avg("label"), stddev_pop("label")
    ).first()
    if not stddev:
        return to_predict.withColumn("prediction", lit(mean).cast("double"))
    (num_terms,) = (
        training.select(explode("terms")).agg(approx_count_distinct("col")).first()
    )
    num_features = 1 << min(
        (num_terms * WEIGHTS_PER_TERM // 2).bit_length(), MAX_WEIGHT_BITS
    )
    hashing_tf = HashingTF(
        numFeatures=num_features, inputCol="terms", outputCol="features"
    )
    predictions = hashing_tf.transform(training).withColumn("prediction", lit(mean))
    for threshold in TOLERANCES:
        clamped_residual = greatest(
            F.abs(col("label") - col("prediction")), lit(threshold)
        )
        weighted = predictions.select(
            "features", "label", (threshold / clamped_residual).alias("weight")
        )
        model = LinearRegression(
            solver="l-bfgs",
            weightCol="weight",
            regParam=PRIOR_BOOK_COUNT * stddev / count,
            standardization=False,
            maxIter=ITERATIONS,
        ).fit(weighted)
        predictions = model.transform(weighted)
    return model.transform(hashing_tf.transform(to_predict))
