"""Keep-first deduplication with an explicit total order.

Spark rows have no order, so "first" is always stated as columns.  The
``row_number() == 1`` form lets Spark plan a ``WindowGroupLimit`` on both
sides of the exchange, so repeated keys are cut before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, key, order) -> DataFrame:
    """One row per ``key``: the first by ``order`` (columns or names)."""
    key = [F.col(k) if isinstance(k, str) else k for k in key]
    order = [F.col(o) if isinstance(o, str) else o for o in order]
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def first_per_unit_url(listings: DataFrame) -> DataFrame:
    """First listing per unit and exact job URL by page offset and card position."""
    return keep_first(listings, ["country", "category", "keyword", "job_url"], ["start", "card_pos"])
