"""Reorder levels: the stock that covers a week's demand, per outlet, category and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dispensa.schema import MEASURES

WEEK = 7


def seasonal_reorder_levels(daily: DataFrame, coverage: float = 0.95, measures=MEASURES) -> DataFrame:
    """Per outlet, category and month of year: weeks seen, their mean demand and the reorder level.

    A week is any seven days in a row that the outlet reported; it belongs to the month of
    its last day.  The level is the smallest weekly demand that at least `coverage` of the
    weeks don't exceed.  `daily` is the cleaned wide table, one row per outlet and day.

    One shuffle by outlet serves the weeks and their summary: an outlet's weeks of one month
    are at most 31 a year, so they are sorted in place.
    """
    days = Window.partitionBy("outlet_id").orderBy("date")
    week = days.rowsBetween(1 - WEEK, 0)
    complete = F.lag("date", WEEK - 1).over(days) == F.date_sub("date", WEEK - 1)
    weeks = daily.select("outlet_id", "date", complete.alias("complete"), *(F.sum(m).over(week).alias(m) for m in measures)).where("complete")
    by_month = weeks.groupBy("outlet_id", F.month("date").alias("month")).agg(
        F.count("*").alias("weeks"), *(F.sort_array(F.collect_list(m)).alias(m) for m in measures)
    )
    # Rounding keeps a share such as 0.95 of 20 from ending just above 19.
    place = F.ceil(F.round(F.col("weeks") * coverage, 6)).cast("int")
    levels = F.array(*(
        F.struct(
            F.lit(m).alias("atc_code"),
            (F.aggregate(m, F.lit(0.0), lambda total, units: total + units) / F.col("weeks")).alias("mean_week_units"),
            F.element_at(m, F.greatest(place, F.lit(1))).alias("reorder_level"),
        )
        for m in measures
    ))
    return by_month.select("outlet_id", "month", "weeks", F.inline(levels)).select(
        "outlet_id", "atc_code", "month", "weeks", "mean_week_units", "reorder_level"
    )
