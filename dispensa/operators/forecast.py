"""Monthly demand forecast per category.

Seasonal naive with trend: next months are forecast as the same calendar month one
year earlier, scaled by the category's growth over the last twelve complete months
against the twelve before.  Where a category lacks that month or a year of prior
history, the mean of its last three complete months with sales data is used instead.  A partial
last month (data ending before its last day) is left out of the history.

All steps run on per-category monthly totals, a table bounded by categories x months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dispensa.functions.numeric import ratio
from dispensa.session import materialize


def monthly_category_history(fact: DataFrame, as_of=None) -> DataFrame:
    """Per code and complete month: units and the month's age (0 = last complete month).

    `as_of` (a date) cuts the history at that month instead, for backtests.
    """
    monthly = fact.groupBy("atc_code", F.trunc("date", "month").alias("month")).agg(
        F.sum("units").alias("units"), F.max("date").alias("_seen")
    )
    latest = F.max("_seen").over(Window.partitionBy())
    cut = F.when(latest < F.last_day(latest), F.add_months(F.trunc(latest, "month"), -1)).otherwise(
        F.trunc(latest, "month")
    )
    if as_of is not None:
        cut = F.trunc(F.lit(as_of).cast("date"), "month")
    history = monthly.withColumn("cutoff", cut).where(F.col("month") <= F.col("cutoff"))
    return history.withColumn("age", F.months_between("cutoff", "month").cast("int")).drop("_seen")


def monthly_demand_forecast(fact: DataFrame, horizon: int = 3, season: int = 12, as_of=None) -> DataFrame:
    """atc_code, month (first day), forecast_units and the method used, for `horizon` months.

    With `as_of`, the history ends at that month, so the forecast can be scored
    against months that were held out.  Growth is that of the last `season` months on the
    `season` before, and needs every month of both; it applies once for each year ahead.
    """
    newest_first = Window.partitionBy("atc_code").orderBy("age")
    history = materialize(monthly_category_history(fact, as_of).withColumn("_nth", F.row_number().over(newest_first)))
    stats = history.groupBy("atc_code").agg(
        F.first("cutoff").alias("cutoff"),
        F.sum(F.when(F.col("age") < season, F.col("units"))).alias("_last"),
        F.sum(F.when((F.col("age") >= season) & (F.col("age") < 2 * season), F.col("units"))).alias("_prior"),
        F.count_if(F.col("age") < season).alias("_n_last"),
        F.count_if((F.col("age") >= season) & (F.col("age") < 2 * season)).alias("_n_prior"),
        F.avg(F.when(F.col("_nth") <= 3, F.col("units"))).alias("recent_mean"),
    )
    stats = stats.withColumn(
        "growth", F.when((F.col("_n_last") == season) & (F.col("_n_prior") == season), ratio(F.col("_last"), F.col("_prior")))
    )
    steps = stats.select(
        "atc_code", "cutoff", "growth", "recent_mean", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step")
    )
    bases = history.select(
        "atc_code", (F.lit(season) - F.col("age")).alias("_month"), F.col("units").alias("base")
    ).where(F.col("_month").between(1, season))
    steps = steps.withColumn("_month", (F.col("step") - 1) % season + 1)
    joined = steps.join(bases, ["atc_code", "_month"], "left")
    seasonal = F.col("base") * F.pow("growth", F.ceil(F.col("step") / season))
    return joined.select(
        "atc_code",
        F.add_months("cutoff", F.col("step")).alias("month"),
        F.coalesce(seasonal, F.col("recent_mean")).alias("forecast_units"),
        F.when(seasonal.isNotNull(), F.lit("seasonal_trend")).otherwise(F.lit("recent_mean")).alias("method"),
    )


def backtest(fact: DataFrame, months: int = 6) -> DataFrame:
    """The forecast of the latest complete `months`, made from what came before them, beside their sales.

    `last_year_units` is the same month a year earlier, and `beats_last_year` tells whether
    the forecast came strictly closer.  Every category has a row for each month.  The fact is
    read once, for its monthly totals.
    """
    totals = fact.groupBy("atc_code", F.trunc("date", "month").alias("month")).agg(F.sum("units").alias("units"), F.max("date").alias("seen"))
    totals = materialize(totals)
    last = F.trunc(F.add_months(F.date_add(F.max("seen"), 1), -1), "month")
    before, last = totals.agg(F.add_months(last, -months), last).first()
    past = totals.select("atc_code", F.col("month").alias("date"), "units")
    forecast = monthly_demand_forecast(past, months, as_of=before).select("atc_code", "month", "forecast_units")

    held = F.sequence(F.add_months(F.lit(before).cast("date"), 1), F.lit(last).cast("date"), F.expr("INTERVAL 1 MONTH"))
    rows = totals.select("atc_code").distinct().select("atc_code", F.explode(held).alias("month"))
    actual = totals.select("atc_code", "month", F.col("units").alias("actual_units"))
    year_before = totals.select("atc_code", F.add_months("month", 12).alias("month"), F.col("units").alias("last_year_units"))
    for part in (actual, year_before, forecast):
        rows = rows.join(part, ["atc_code", "month"], "left")
    rows = rows.fillna(0.0, ["actual_units"])
    off = F.abs(F.col("forecast_units") - F.col("actual_units"))
    return rows.select(
        "atc_code", "month", "actual_units", "last_year_units", "forecast_units",
        (off < F.abs(F.col("last_year_units") - F.col("actual_units"))).alias("beats_last_year"),
    )
