"""Corrected figures: a second view of the feed in which later files replace earlier ones.

Cleaning keeps the first line received per outlet and day, so published figures never
change.  Some files are sent again with other values.  Here the latest file that holds an
outlet's day wins instead, and within it the line that comes first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dispensa.operators import cleaning
from dispensa.schema import GRAINS, MEASURES

#: Smaller differences are binary noise.
NOISE = 0.001


def latest_lines(raw: DataFrame, files: DataFrame, grain: str = "daily", measures=MEASURES) -> DataFrame:
    """The line that counts per (outlet_id, date) when corrections do: outlet_id, date, measures, source_file, first.

    `first` holds the measures of the line that cleaning keeps, so both views come from one
    reading.  Files without an arrival time are older than all others; ties go to the greatest name.
    """
    lines = cleaning.ordered_lines(raw, files, GRAINS[grain], measures)
    # Either line is the first of its key in its file, so repeats within a file go first.
    in_file = Window.partitionBy(*cleaning.LINE_KEY, "source_file").orderBy("line_no")
    lines = lines.withColumn("_n", F.row_number().over(in_file)).where("_n = 1")
    key = Window.partitionBy(*cleaning.LINE_KEY)
    latest = key.orderBy(F.col("received_at").desc_nulls_last(), F.col("source_file").desc())
    both = lines.select(
        "outlet_id", F.col("period").alias("date"), *measures, "source_file",
        F.first(F.struct(*measures)).over(key.orderBy(*cleaning.file_order())).alias("first"),
        F.row_number().over(latest).alias("_latest"),
    )
    return both.where("_latest = 1").drop("_latest")


def changed_figures(corrected: DataFrame, measures=MEASURES, noise: float = NOISE) -> DataFrame:
    """One row per outlet, day and category whose units differ between the first and the latest line.

    Lines are compared before they are melted, so only changed figures become rows.
    """
    figures = F.array(*(
        F.struct(F.lit(m).alias("atc_code"), F.col(f"first.{m}").alias("first_units"), F.col(m).alias("corrected_units"))
        for m in measures
    ))
    changed = F.filter(figures, lambda f: F.abs(f["first_units"] - f["corrected_units"]) > noise)
    return corrected.select("outlet_id", "date", F.inline(changed), F.col("source_file").alias("corrected_by")).select(
        "outlet_id", "date", "atc_code", "first_units", "corrected_units", "corrected_by"
    )
