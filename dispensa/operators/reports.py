"""Report-ready tables: chart datasets and calendar profiles.

Chart datasets are the rows a chart plots, in the order it plots them, with the
labels and axis limits it needs; drawing is left to the consumer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dispensa.functions.dates import month_full_name, weekday_name, weekday_number
from dispensa.functions.numeric import percent, ratio, row_total, round_half_up
from dispensa.operators import analytics, reshape
from dispensa.schema import MEASURES
from dispensa.session import materialize


def _every():
    """A window over all rows; used only on aggregates bounded by codes, months or weekdays."""
    return Window.partitionBy()


def category_bar_data(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """top_categories in ascending volume with a printed label and the axis maximum.

    The label reads like '63,005   (49.4%)'; format_number rounds half to even on the
    stored value, as a printed chart label does.
    """
    top = analytics.top_categories(fact, dim)
    label = F.concat(
        F.format_number("total_units", 0),
        F.lit("   ("),
        F.format_number("pct_of_total", 1),
        F.lit("%)"),
    )
    return top.select(
        "drug_name",
        "total_units",
        "pct_of_total",
        label.alias("label"),
        F.max("total_units").over(_every()).alias("max_units"),
    ).orderBy("total_units")


def trend_line_data(fact: DataFrame, window: int = 3, drop_partial: bool = True) -> DataFrame:
    """moving_average without a partial last month, months as dates, last point marked.

    The last month is partial when the latest fact date falls before its last day.
    Monthly totals carry their latest date, so one pass over the fact answers both.
    """
    monthly = fact.groupBy(F.trunc("date", "month").alias("month")).agg(
        F.sum("units").alias("units"), F.max("date").alias("_seen")
    )
    trailing = Window.orderBy("month").rowsBetween(-(window - 1), 0)
    latest = F.max("_seen").over(_every())
    avg = monthly.withColumns({"_avg": F.avg("units").over(trailing), "_latest": latest})
    if drop_partial:
        partial = (F.col("month") == F.trunc("_latest", "month")) & (F.col("_latest") < F.last_day("_latest"))
        avg = avg.where(~partial)
    return avg.select(
        "month",
        round_half_up(F.col("units"), 1).alias("units"),
        round_half_up(F.col("_avg"), 1).alias("moving_avg_3m"),
        (F.col("month") == F.max("month").over(_every())).alias("is_last"),
        F.max(round_half_up(F.col("units"), 1)).over(_every()).alias("max_units"),
    )


def yoy_heatmap_data(fact: DataFrame, dim: DataFrame, years: list[int], through_month: int = 10) -> DataFrame:
    """yoy_growth as a category x year grid in sales-rank order; values are not clipped.

    Every ranked category has a row, so one sold in a single year shows all NULLs.
    The fact is read once, into per (code, year, in-year-to-date) totals that feed
    both the ranking and the growth; those totals are checkpointed to the cluster's
    checkpoint folder, so the report does not re-run the cleaning per branch.
    """
    # The shared totals are a few rows per code and year; checkpointing them runs the
    # fact pipeline once and both branches read the saved rows.
    per = materialize(
        fact.groupBy("atc_code", "year", (F.col("month") <= through_month).alias("_ytd"))
        .agg(F.sum("units").alias("units"))
    )
    ytd = per.where("_ytd").groupBy("atc_code", "year").agg(F.sum("units").alias("units"))
    yoy = analytics.rounded_yoy(analytics.yoy_from_totals(ytd, dim))
    grid = reshape.spread(yoy, "drug_name", "year", "yoy_pct", years)
    ranking = analytics.top_categories(per, dim).select("drug_name", "sales_rank")
    return (
        ranking.join(grid, "drug_name", "left")
        .select("drug_name", "sales_rank", *[F.col(str(y)) for y in years])
        .orderBy("sales_rank", "drug_name")
    )


def category_year_grid(fact: DataFrame, years: list[int], through_month: int = 10) -> DataFrame:
    """January-to-October totals per code spread into one column per year."""
    totals = analytics.category_year_totals(fact, through_month)
    return reshape.spread(totals, "atc_code", "year", "units", years)


def weekday_profile(fact: DataFrame) -> DataFrame:
    """Units per weekday, as a percent of the peak day and as lift over the quietest day."""
    per_day = fact.groupBy("date").agg(F.sum("units").alias("units"))
    per_weekday = per_day.groupBy(
        weekday_number(F.col("date")).alias("weekday"), weekday_name(F.col("date")).alias("weekday_name")
    ).agg(F.sum("units").alias("units"))
    peak = F.max("units").over(_every())
    trough = F.min("units").over(_every())
    return per_weekday.select(
        F.col("weekday").cast("int"),
        "weekday_name",
        "units",
        percent(F.col("units"), peak).alias("pct_of_peak"),
        percent(F.col("units") - trough, trough).alias("pct_above_trough"),
    )


def seasonality_profile(fact: DataFrame) -> DataFrame:
    """Mean monthly total per month of the year, ranked, with lift over the lowest month."""
    monthly = fact.groupBy("year", "month").agg(F.sum("units").alias("units"))
    per_month = monthly.groupBy("month").agg(F.avg("units").alias("avg_units"))
    trough = F.min("avg_units").over(_every())
    return per_month.select(
        F.col("month").cast("int"),
        "avg_units",
        F.rank().over(Window.orderBy(F.desc("avg_units"))).cast("int").alias("season_rank"),
        percent(F.col("avg_units") - trough, trough).alias("pct_above_trough"),
    )


def month_name_order(fact: DataFrame) -> DataFrame:
    """Units per month name with its number, so names sort in calendar order."""
    per_month = fact.groupBy("month").agg(F.sum("units").alias("units"))
    return per_month.select(
        F.col("month").cast("int").alias("month_number"),
        month_full_name(F.col("month")).alias("month_name"),
        "units",
    ).orderBy("month_number")


def weekday_hour_profile(hourly: DataFrame, measures=MEASURES) -> DataFrame:
    """Units by weekday and hour of day from cleaned hourly rows, and units per outlet-hour."""
    return (
        hourly.groupBy(
            weekday_number(F.col("date")).cast("int").alias("weekday"),
            F.hour("date").cast("int").alias("hour"),
        )
        .agg(F.sum(row_total(measures)).alias("units"), F.count(F.lit(1)).alias("outlet_hours"))
        .withColumn("units_per_outlet_hour", ratio(F.col("units"), F.col("outlet_hours")))
    )


def hourly_category_peak(hourly: DataFrame, measures=MEASURES) -> DataFrame:
    """Per category, the hour of day with the most units (earliest on ties) and its share.

    Hours are summed wide first (at most 24 rows), and only then melted, so the
    hourly rows are never multiplied by the number of categories.
    """
    by_hour = hourly.groupBy(F.hour("date").cast("int").alias("hour")).agg(
        *[F.sum(m).alias(m) for m in measures]
    )
    long = by_hour.unpivot(["hour"], list(measures), "atc_code", "units")
    best = Window.partitionBy("atc_code").orderBy(F.desc("units"), F.asc("hour"))
    ranked = long.withColumns(
        {"_pos": F.row_number().over(best), "_total": F.sum("units").over(Window.partitionBy("atc_code"))}
    )
    return ranked.where(F.col("_pos") == 1).select(
        "atc_code",
        F.col("hour").alias("peak_hour"),
        F.col("units").alias("peak_units"),
        ratio(F.col("units"), F.col("_total")).alias("peak_share"),
    )


def category_weekday_profile(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Units per category and weekday, and each weekday's share of the category's units.

    Shows which categories carry the weekend peak.  Facts are summed per (code,
    date) first, then per weekday; only codes the lookup knows get a row.
    """
    per_day = fact.groupBy("atc_code", "date").agg(F.sum("units").alias("units"))
    per_weekday = per_day.groupBy("atc_code", weekday_number(F.col("date")).cast("int").alias("weekday")).agg(
        F.sum("units").alias("units")
    )
    named = per_weekday.join(F.broadcast(dim.select("atc_code", "drug_name")), "atc_code")
    week = F.sum("units").over(Window.partitionBy("atc_code"))
    return named.select("drug_name", "weekday", "units", ratio(F.col("units"), week).alias("share_of_week"))
