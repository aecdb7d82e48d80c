"""Per-outlet views: rankings, trends and growth inside each outlet, chains, regions.

Per-outlet windows partition by outlet_id over rows already aggregated to at most
one per (outlet, code) or (outlet, month), so a window partition is bounded by the
number of codes or months, however many outlets there are.  The outlet register
grows with the data, so it is joined by key and left to the planner (adaptive
execution broadcasts it only when its measured size is under the threshold).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dispensa.functions.numeric import percent, ratio, round_half_up, row_total
from dispensa.operators import analytics
from dispensa.schema import MEASURES
from dispensa.session import materialize


def outlet_top_categories(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Categories ranked within each outlet, with their share of that outlet's units."""
    per_code = fact.groupBy("outlet_id", "atc_code").agg(F.sum("units").alias("units"))
    outlet = Window.partitionBy("outlet_id")
    shared = per_code.withColumn("pct", percent(F.col("units"), F.sum("units").over(outlet)))
    named = shared.join(F.broadcast(dim.select("atc_code", "drug_name")), "atc_code")
    ranked = named.withColumn(
        "outlet_rank", F.rank().over(Window.partitionBy("outlet_id").orderBy(F.desc("units")))
    )
    return ranked.select(
        "outlet_id",
        "drug_name",
        round_half_up(F.col("units"), 1).alias("total_units"),
        round_half_up(F.col("pct"), 2).alias("pct_of_outlet"),
        F.col("outlet_rank").cast("int"),
    )


def outlet_monthly_trend(fact: DataFrame) -> DataFrame:
    """Month-over-month change of each outlet's units, against its previous reported month."""
    change = analytics.monthly_change(fact, by=("outlet_id",))
    return analytics.rounded_trend(change, by=("outlet_id",))


def outlet_yoy_growth(fact: DataFrame, dim: DataFrame, through_month: int = 10) -> DataFrame:
    """January-to-October growth per outlet and category against its previous year with data."""
    yoy = analytics.yoy_unrounded(fact, dim, through_month, by=("outlet_id",))
    return analytics.rounded_yoy(yoy, by=("outlet_id",))


def _register(outlets: DataFrame, *cols: str) -> DataFrame:
    """One row per registered outlet with the requested columns and a registered flag."""
    return outlets.select("outlet_id", *cols).dropDuplicates(["outlet_id"]).withColumn(
        "_registered", F.lit(True)
    )


def chain_monthly_totals(fact: DataFrame, outlets: DataFrame) -> DataFrame:
    """Units and selling outlets per chain and month; independents and unknown outlets apart.

    Facts are summed per (outlet, month) before the register join, so the join sees
    one row per outlet-month and the outlet count is a plain count.
    """
    per_outlet = fact.groupBy("outlet_id", F.trunc("date", "month").alias("month")).agg(
        F.sum("units").alias("units")
    )
    tagged = per_outlet.join(_register(outlets, "chain_code"), "outlet_id", "left")
    return tagged.groupBy(_chain_label().alias("chain"), "month").agg(
        F.sum("units").alias("units"), F.count(F.lit(1)).cast("bigint").alias("outlets")
    )


def _chain_label() -> Column:
    return (
        F.when(F.col("_registered").isNull(), F.lit("unregistered"))
        .when(F.col("chain_code").isNull(), F.lit("independent"))
        .otherwise(F.col("chain_code"))
    )


def chain_yoy_growth(fact: DataFrame, outlets: DataFrame, dim: DataFrame, through_month: int = 10) -> DataFrame:
    """January-to-October growth per chain and category against the chain's previous year.

    Facts are summed per (outlet, code, year, month) before the register join, so
    the join sees monthly rows; independents and unregistered outlets are their own
    groups, as in chain_monthly_totals.
    """
    monthly = fact.groupBy("outlet_id", "atc_code", "year", "month").agg(F.sum("units").alias("units"))
    tagged = monthly.join(_register(outlets, "chain_code"), "outlet_id", "left").withColumn("chain", _chain_label())
    yoy = analytics.yoy_unrounded(tagged, dim, through_month, by=("chain",))
    return analytics.rounded_yoy(yoy, by=("chain",))


def region_group_share(fact: DataFrame, outlets: DataFrame, dim: DataFrame) -> DataFrame:
    """Each category group's share of its region's units, region names trimmed and lower-cased."""
    per_code = fact.groupBy("outlet_id", "atc_code").agg(F.sum("units").alias("units"))
    tagged = per_code.join(_register(outlets, "region"), "outlet_id", "left").join(
        F.broadcast(dim.select("atc_code", "drug_group")), "atc_code", "left"
    )
    region = (
        F.when(F.col("_registered").isNull(), F.lit("unregistered"))
        .when(F.col("region").isNull(), F.lit("unknown"))
        .otherwise(F.lower(F.trim(F.col("region"))))
    )
    per_group = tagged.groupBy(region.alias("region"), "drug_group").agg(F.sum("units").alias("units"))
    region_total = F.sum("units").over(Window.partitionBy("region"))
    return per_group.withColumn("share", F.try_divide(F.col("units"), region_total))


def top_outlets(fact: DataFrame, outlets: DataFrame, n: int = 20) -> DataFrame:
    """The outlets ranked 1..n by units (ties share a rank, so there may be more than n).

    A distributed top-n (each task keeps its n best, then merges) finds the n-th
    value; outlets tied with it are added by an equality join, and only this short
    list is ranked, so no single task ever sees every outlet.
    """
    per_outlet = materialize(fact.groupBy("outlet_id").agg(F.sum("units").alias("units")))
    best = per_outlet.orderBy(F.desc("units"), F.asc("outlet_id")).limit(n)
    cutoff = best.agg(F.min("units").alias("units"))
    tied = per_outlet.join(F.broadcast(cutoff), "units", "left_semi")
    shortlist = best.unionByName(tied).dropDuplicates(["outlet_id"])
    ranked = shortlist.withColumn("outlet_rank", F.rank().over(Window.orderBy(F.desc("units"))))
    register = outlets.select("outlet_id", "outlet_code", "outlet_name").dropDuplicates(["outlet_id"])
    return (
        ranked.where(F.col("outlet_rank") <= n)
        .join(register, "outlet_id", "left")
        .select("outlet_id", F.col("outlet_rank").cast("int"), "units", "outlet_code", "outlet_name")
    )


def outlet_activity_summary(daily: DataFrame, outlets: DataFrame, measures=MEASURES) -> DataFrame:
    """Per outlet: reporting window, days reported and missed, units, and register status."""
    per_outlet = daily.groupBy("outlet_id").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("days_reported"),
        F.sum(row_total(measures)).alias("total_units"),
    )
    joined = per_outlet.join(_register(outlets, "chain_code"), "outlet_id", "left")
    span = F.datediff("last_date", "first_date") + 1
    return joined.select(
        "outlet_id",
        "first_date",
        "last_date",
        F.col("days_reported").cast("bigint"),
        (span - F.col("days_reported")).cast("bigint").alias("days_missing"),
        "total_units",
        F.col("_registered").isNotNull().alias("registered"),
        "chain_code",
    )


def outlet_coverage_gaps(daily: DataFrame) -> DataFrame:
    """Maximal runs of unreported days strictly between an outlet's first and last day.

    Each reported day is compared with the outlet's previous reported day; a jump
    of more than one day is a gap.  One row per outlet-day, so a window partition
    holds at most the days of the covered span.
    """
    days = daily.select("outlet_id", "date").distinct()
    prev = F.lag("date").over(Window.partitionBy("outlet_id").orderBy("date"))
    stepped = days.withColumn("_prev", prev)
    gaps = stepped.where(F.datediff("date", "_prev") > 1)
    return gaps.select(
        "outlet_id",
        F.date_add("_prev", 1).alias("gap_start"),
        F.date_sub("date", 1).alias("gap_end"),
        (F.datediff("date", "_prev") - 1).cast("int").alias("days"),
    )


def _seasonal_index(monthly: DataFrame, by: tuple[str, ...]) -> DataFrame:
    """Per `by` and month of year: mean monthly total over the mean of those means."""
    per_month = monthly.groupBy(*by, "month").agg(F.avg("units").alias("_avg"))
    level = F.avg("_avg").over(Window.partitionBy(*by))
    return per_month.withColumn("index", F.try_divide(F.col("_avg"), level)).drop("_avg")


def outlet_seasonality(fact: DataFrame) -> DataFrame:
    """Each outlet's month-of-year profile against the whole network's.

    An index is a month's mean monthly total over the mean of the twelve (or fewer)
    monthly means, so 1.2 means 20% above the outlet's usual month.  deviation is
    the outlet's index minus the network's for the same month.  Windows run per
    outlet over at most twelve rows.
    """
    monthly = fact.groupBy("outlet_id", "year", "month").agg(F.sum("units").alias("units"))
    network_monthly = monthly.groupBy("year", "month").agg(F.sum("units").alias("units"))
    outlet_idx = _seasonal_index(monthly, ("outlet_id",)).withColumnRenamed("index", "outlet_index")
    network_idx = _seasonal_index(network_monthly, ()).withColumnRenamed("index", "network_index")
    return outlet_idx.join(F.broadcast(network_idx), "month").select(
        "outlet_id",
        F.col("month").cast("int"),
        "outlet_index",
        "network_index",
        (F.col("outlet_index") - F.col("network_index")).alias("deviation"),
    )


def returns_rate(fact: DataFrame) -> DataFrame:
    """Per outlet and code: sold and returned units, their ratio, and that ratio against the category's.

    A negative daily value is a return.  `category_rate` is the ratio of all outlets' units
    together; a rate is NULL where nothing was sold.  The categories are summed from the
    outlets' totals, which are saved so that the fact is read once.
    """
    units = F.col("units")
    per_outlet = materialize(
        fact.groupBy("outlet_id", "atc_code").agg(
            F.sum(F.when(units > 0, units).otherwise(0.0)).alias("sold_units"),
            F.sum(F.when(units < 0, -units).otherwise(0.0)).alias("returned_units"),
            F.count_if(units < 0).alias("return_days"),
        )
    )
    per_category = per_outlet.groupBy("atc_code").agg(ratio(F.sum("returned_units"), F.sum("sold_units")).alias("category_rate"))
    rated = per_outlet.withColumn("return_rate", ratio(F.col("returned_units"), F.col("sold_units")))
    rated = rated.join(per_category, "atc_code").withColumn("times_category", ratio(F.col("return_rate"), F.col("category_rate")))
    columns = "outlet_id", "atc_code", "sold_units", "returned_units", "return_days", "return_rate", "category_rate", "times_category"
    return rated.select(*columns)
