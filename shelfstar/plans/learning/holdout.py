"""Split books into training and holdout sets.

Each model also predicts for held-out books, whose labels it did not see in training, so every run
can be evaluated before its predictions are used.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col

HOLD_OUT_EVERY = 5


def is_training_row() -> Column:
    """Return a predicate that selects training books; the rest are held out for evaluation."""
    return col("book_id") % HOLD_OUT_EVERY != 0
