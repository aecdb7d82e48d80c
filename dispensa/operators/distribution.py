"""Distributions and reach: per-category quantiles and distinct selling outlets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def daily_units_quantiles(fact: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Per category: row count and the 50th, 90th and 99th percentile of daily units.

    percentile_approx keeps a mergeable sketch per category, built map-side and
    merged after the shuffle; each answer is a value of the data whose rank is within
    n / accuracy of the exact rank.
    """
    q = F.percentile_approx("units", list(quantiles), accuracy)
    return fact.groupBy("atc_code").agg(F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("_q")).select(
        "atc_code",
        "n",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def distinct_selling_outlets(fact: DataFrame) -> DataFrame:
    """Outlets with units > 0 per category and month (first day).

    The count is exact: facts are first reduced to distinct (code, month, outlet)
    triples, a partial aggregation that shrinks daily rows about thirtyfold before
    the shuffle, then counted.  That is what a distinct count costs anyway, and it
    gives exact answers for small and large counts alike.
    """
    selling = fact.where(F.col("units") > 0).select(
        "atc_code", F.trunc("date", "month").alias("month"), "outlet_id"
    )
    return (
        selling.distinct()
        .groupBy("atc_code", "month")
        .agg(F.count(F.lit(1)).cast("bigint").alias("outlets"))
    )
