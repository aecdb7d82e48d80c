"""Days on which an outlet sold nothing of a category that it usually sells."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dispensa.operators.cleaning import filled
from dispensa.schema import MEASURES


def suspected_stockouts(lines: DataFrame, min_days: int = 2, min_units: float = 5.0, measures=MEASURES) -> DataFrame:
    """Runs of days without a sale, with the units that the outlet usually sells in as many days.

    `lines` has one row per outlet and day with its measures as sent.  Days without a row neither
    count nor end a run; returns end it.  `missing_days` counts the run's null and NaN cells,
    which point to the sender rather than the shelf.  Runs are left out that are shorter than
    `min_days`, that cost fewer than `min_units`, or outside which the outlet has no figures.
    """
    # Days are counted while an outlet's day is still one row: a window over single cells would sort ten times as many.
    in_order = Window.partitionBy("outlet_id").orderBy("date")
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # Every day with units starts a new stretch, which ends before the next such day.
    cells = {m: F.struct(F.col(m).alias("sent"), F.count_if(filled(m) != 0).over(in_order).alias("stretch"), F.sum(filled(m)).over(whole).alias("units")) for m in measures}
    days = lines.select("outlet_id", "date", F.count("*").over(whole).alias("facts"), *(cell.alias(m) for m, cell in cells.items()))
    empty = days.unpivot(["outlet_id", "date", "facts"], list(measures), "atc_code", "cell").where(filled("cell.sent") == 0)
    runs = empty.groupBy("outlet_id", "atc_code", "cell.stretch").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count("*").cast("int").alias("days"),
        F.count_if(F.col("cell.sent").isNull() | F.isnan("cell.sent")).cast("int").alias("missing_days"),
        F.max("facts").alias("facts"), F.max("cell.units").alias("units"),
    )
    usual = F.try_divide("units", F.col("facts") - F.col("days"))
    runs = runs.withColumn("expected_units", F.col("days") * usual)
    found = runs.where((F.col("days") >= min_days) & (F.col("expected_units") >= min_units))
    return found.select("outlet_id", "atc_code", "first_date", "last_date", "days", "missing_days", "expected_units")
