"""The core analyses over the long fact: rankings, shares, trends and growth.

Conventions shared by every function here:

* the fact has columns outlet_id, date, atc_code, units, year, month;
* the category dimension has atc_code, drug_name, drug_group and is tiny and fixed
  in size (one row per category code), so it is broadcast, and only after the fact
  has been aggregated down to one row per code;
* arithmetic runs on unrounded sums and rounding happens once, in the last
  projection, half away from zero;
* a window without PARTITION BY only ever runs over an aggregate whose row count is
  bounded by the number of codes or months, never over fact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dispensa.functions.dates import month_label, month_start
from dispensa.functions.numeric import change_percent, percent, ratio, round_half_up

# --------------------------------------------------------------------------- totals


def category_totals(fact: DataFrame) -> DataFrame:
    """Unrounded units per category code, whether the dimension knows the code or not."""
    return fact.groupBy("atc_code").agg(F.sum("units").alias("units"))


def monthly_totals(fact: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Unrounded units per calendar month (its first day), optionally per extra keys."""
    return fact.groupBy(*by, month_start(F.col("date")).alias("month")).agg(F.sum("units").alias("units"))


def category_year_totals(fact: DataFrame, through_month: int = 10, by: tuple[str, ...] = ()) -> DataFrame:
    """Units per code and year over months 1..through_month, the comparable part of each year."""
    return (
        fact.where(F.col("month") <= through_month)
        .groupBy(*by, "atc_code", "year")
        .agg(F.sum("units").alias("units"))
    )


# ------------------------------------------------------------------------- rankings


def _name_codes(totals: DataFrame, dim: DataFrame, how: str = "inner") -> DataFrame:
    """Attach drug_name and drug_group to per-code aggregates."""
    return totals.join(F.broadcast(dim.select("atc_code", "drug_name", "drug_group")), "atc_code", how)


def category_ranking(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Unrounded ranking: atc_code, drug_name, drug_group, units, pct, sales_rank.

    The share's denominator is every fact unit, including codes the dimension does
    not know, so it is taken before the inner join; the rank is taken after it.
    """
    totals = category_totals(fact).withColumn(
        "pct", percent(F.col("units"), F.sum("units").over(Window.partitionBy()))
    )
    named = _name_codes(totals, dim)
    return named.withColumn("sales_rank", F.rank().over(Window.orderBy(F.desc("units"))))


def top_categories(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """All categories by volume with share of all units and rank (ties share a rank).

    Rows come largest first; the rank window already gathered these few rows into
    one partition, so the ordering is a local sort.
    """
    return (
        category_ranking(fact, dim)
        .orderBy(F.desc("units"), F.asc("drug_name"))
        .select(
            "drug_name",
            "drug_group",
            round_half_up(F.col("units"), 1).alias("total_units"),
            round_half_up(F.col("pct"), 2).alias("pct_of_total"),
            F.col("sales_rank").cast("int").alias("sales_rank"),
        )
    )


def concentration(fact: DataFrame, dim: DataFrame, threshold: float = 10.0) -> DataFrame:
    """Leader's share, its multiple of the runner-up, and how many codes sit under `threshold` %."""
    ranked = category_ranking(fact, dim)
    order = Window.orderBy(F.desc("units"), F.asc("drug_name"))
    ordered = ranked.withColumns(
        {"_pos": F.row_number().over(order), "_next": F.lead("units").over(order)}
    )
    leader = F.col("_pos") == 1
    return ordered.agg(
        F.max(F.when(leader, F.col("drug_name"))).alias("leader"),
        F.max(F.when(leader, F.col("pct"))).alias("leader_pct"),
        F.max(F.when(leader, ratio(F.col("units"), F.col("_next")))).alias("leader_multiple"),
        F.count_if(F.col("pct") < threshold).cast("bigint").alias("n_under"),
    )


# --------------------------------------------------------------------------- trends


def period_change(df: DataFrame, order: str, by: tuple[str, ...] = ()) -> DataFrame:
    """Add prev, change and pct from the previous existing row in `order`, per `by`."""
    window = Window.partitionBy(*by).orderBy(order)
    prev = F.lag("units").over(window)
    return df.withColumn("prev", prev).withColumns(
        {
            "change": F.col("units") - F.col("prev"),
            "pct": change_percent(F.col("units"), F.col("prev")),
        }
    )


def monthly_change(fact: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Unrounded month-over-month change: by..., month (date), units, prev, change, pct."""
    return period_change(monthly_totals(fact, by), "month", by)


def rounded_trend(df: DataFrame, by: tuple[str, ...] = (), extra: tuple[str, ...] = ()) -> DataFrame:
    """The trend columns rounded once, with the month as its 'yyyy-MM' key."""
    return df.select(
        *by,
        month_label(F.col("month")).alias("month"),
        round_half_up(F.col("units"), 1).alias("units"),
        round_half_up(F.col("prev"), 1).alias("prev_month"),
        round_half_up(F.col("change"), 1).alias("change"),
        round_half_up(F.col("pct"), 1).alias("pct_change"),
        *extra,
    )


def monthly_trend(fact: DataFrame) -> DataFrame:
    """Units per 'yyyy-MM' with the change from the previous reported month, in month order."""
    return rounded_trend(monthly_change(fact)).orderBy("month")


def last_months(fact: DataFrame, n: int = 12) -> DataFrame:
    """The n latest rows of monthly_trend, computed on the full history, with its row count."""
    change = monthly_change(fact)
    latest = Window.orderBy(F.desc("month"))
    every = Window.partitionBy()
    tagged = change.withColumns(
        {"_pos": F.row_number().over(latest), "total_months": F.count(F.lit(1)).over(every)}
    )
    kept = tagged.where(F.col("_pos") <= n).withColumn("total_months", F.col("total_months").cast("bigint"))
    return rounded_trend(kept, extra=("total_months",)).orderBy("month")


def moving_average_unrounded(fact: DataFrame, window: int = 3) -> DataFrame:
    """month (date), units and the mean of this and the previous window-1 reported months."""
    trailing = Window.orderBy("month").rowsBetween(-(window - 1), 0)
    return monthly_totals(fact).withColumn("moving_avg", F.avg("units").over(trailing))


def moving_average(fact: DataFrame, window: int = 3) -> DataFrame:
    """Trailing three-row mean of monthly totals and each month's distance from it."""
    avg = moving_average_unrounded(fact, window)
    return avg.select(
        month_label(F.col("month")).alias("month"),
        round_half_up(F.col("units"), 1).alias("units"),
        round_half_up(F.col("moving_avg"), 1).alias("moving_avg_3m"),
        round_half_up(F.col("units") - F.col("moving_avg"), 1).alias("vs_trend"),
    ).orderBy("month")


# --------------------------------------------------------------------------- growth


def yoy_unrounded(
    fact: DataFrame, dim: DataFrame, through_month: int = 10, by: tuple[str, ...] = ()
) -> DataFrame:
    """Year-to-date growth per code (and `by`): by..., drug_name, year, ytd, prev_ytd, yoy_pct.

    Only codes with a dimension row count.  The prior is the code's previous year
    that has a row, however many years lie between; a code's first year has no row.
    """
    return yoy_from_totals(category_year_totals(fact, through_month, by), dim, by)


def yoy_from_totals(totals: DataFrame, dim: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Growth rows from per (by..., atc_code, year) unrounded `units` totals."""
    named = totals.join(F.broadcast(dim.select("atc_code", "drug_name")), "atc_code")
    window = Window.partitionBy(*by, "atc_code").orderBy("year")
    with_prev = named.withColumn("prev", F.lag("units").over(window))
    return with_prev.where(F.col("prev").isNotNull()).select(
        *by,
        "drug_name",
        F.col("year").cast("int").alias("year"),
        F.col("units").alias("ytd"),
        F.col("prev").alias("prev_ytd"),
        change_percent(F.col("units"), F.col("prev")).alias("yoy_pct"),
    )


def yoy_growth(fact: DataFrame, dim: DataFrame, through_month: int = 10) -> DataFrame:
    """January-to-October growth per category against its previous year with data,
    ordered by category name and year."""
    return rounded_yoy(yoy_unrounded(fact, dim, through_month)).orderBy("drug_name", "year")


def rounded_yoy(df: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """The growth columns rounded once."""
    return df.select(
        *by,
        "drug_name",
        "year",
        round_half_up(F.col("ytd"), 1).alias("ytd_units"),
        round_half_up(F.col("prev_ytd"), 1).alias("prev_ytd_units"),
        round_half_up(F.col("yoy_pct"), 1).alias("yoy_pct"),
    )


def decline_breadth(fact: DataFrame, dim: DataFrame, through_month: int = 10) -> DataFrame:
    """Per year: categories that declined, and categories that could be compared."""
    return (
        yoy_unrounded(fact, dim, through_month)
        .groupBy("year")
        .agg(
            F.count_if(F.col("yoy_pct") < 0).cast("bigint").alias("n_down"),
            F.count("yoy_pct").cast("bigint").alias("n_categories"),
        )
    )


def decline_streaks(fact: DataFrame, dim: DataFrame, through_month: int = 10) -> DataFrame:
    """Per category: years compared, years down, the closing run of declines, worst and best.

    Walking back from the newest year, a running count of years that are not a
    decline stays 0 exactly over the closing streak.
    """
    yoy = yoy_unrounded(fact, dim, through_month)
    newest_first = Window.partitionBy("drug_name").orderBy(F.desc("year")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    not_down = F.when(F.col("yoy_pct") < 0, 0).otherwise(1)
    walked = yoy.withColumn("_breaks", F.sum(not_down).over(newest_first))
    return walked.groupBy("drug_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_years"),
        F.count_if(F.col("yoy_pct") < 0).cast("bigint").alias("n_down"),
        F.count_if(F.col("_breaks") == 0).cast("int").alias("closing_streak"),
        F.min("yoy_pct").alias("min_pct"),
        F.max("yoy_pct").alias("max_pct"),
    )


def returns_by_category(fact: DataFrame) -> DataFrame:
    """Returns apart from sales, per category and month.

    Negative daily values are returns.  returned_units is their size (positive),
    return_days the outlet-days with a return, sold_units the positive units, and
    return_rate returned / sold (NULL without sales).
    """
    units = F.col("units")
    per_month = fact.groupBy("atc_code", month_start(F.col("date")).alias("month")).agg(
        F.sum(F.when(units < 0, -units).otherwise(F.lit(0.0))).alias("returned_units"),
        F.count_if(units < 0).cast("bigint").alias("return_days"),
        F.sum(F.when(units > 0, units).otherwise(F.lit(0.0))).alias("sold_units"),
    )
    return per_month.withColumn("return_rate", F.try_divide(F.col("returned_units"), F.col("sold_units")))
