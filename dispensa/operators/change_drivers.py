"""What drives a category's yearly change: demand of the same outlet days, or other outlet days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dispensa.functions.numeric import percent
from dispensa.schema import MEASURES


def yoy_change_drivers(daily: DataFrame, through_month: int = 10, measures=MEASURES) -> DataFrame:
    """Split each category's change over months 1 to `through_month` from one year to the next.

    An outlet's day is matched if the outlet also reported that month and day of the other
    year.  Matched days give `same_units` and `prev_same_units`; the year's other days are
    gained, those of the year before are lost, or pending while the latest year hasn't
    reached them yet.  `daily` is the cleaned wide table, one row per outlet and day.

    Days are summed over all outlets first; everything after that runs on a table of days.
    """
    years = Window.partitionBy("outlet_id", F.month("date"), F.dayofmonth("date")).orderBy("date")
    marked = daily.select(
        "date",
        *measures,
        F.coalesce(F.year(F.lag("date").over(years)) == F.year("date") - 1, F.lit(False)).alias("had"),
        F.coalesce(F.year(F.lead("date").over(years)) == F.year("date") + 1, F.lit(False)).alias("has_next"),
    )
    days = marked.groupBy("date", "had", "has_next").agg(*(F.sum(m).alias(m) for m in measures))
    days = days.withColumn("latest", F.max("date").over(Window.partitionBy())).where(F.month("date") <= through_month)
    year, day = F.year("date"), F.date_format("date", "MMdd")
    pending = (year + 1 == F.year("latest")) & (day > F.date_format("latest", "MMdd"))
    as_current = F.when(F.col("had"), "same").otherwise("gained")
    as_previous = F.when(F.col("has_next"), "prev_same").when(pending, "pending").otherwise("lost")
    parts = F.array(
        F.struct(year.alias("year"), as_current.alias("part"), F.lit(True).alias("current")),
        F.struct((year + 1).alias("year"), as_previous.alias("part"), F.lit(False).alias("current")),
    )
    melted = days.select(*measures, F.inline(parts)).unpivot(["year", "part", "current"], list(measures), "atc_code", "units")
    split = melted.groupBy("atc_code", "year").agg(
        *(F.coalesce(F.sum(F.when(F.col("part") == part, F.col("units"))), F.lit(0.0)).alias(f"{part}_units")
          for part in ("same", "prev_same", "gained", "lost", "pending")),
        F.bool_or("current").alias("_current"),
        F.bool_or(~F.col("current")).alias("_previous"),
    )
    change = percent(F.col("same_units") - F.col("prev_same_units"), F.col("prev_same_units"))
    return split.where("_current AND _previous").select(
        "atc_code", "year", "same_units", "prev_same_units", "gained_units", "lost_units", "pending_units", change.alias("same_pct")
    )
