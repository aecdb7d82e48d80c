"""Reshaping: the wide-to-long melt, grain roll-ups and the year pivot."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispensa.functions.dates import month_end, week_ending_sunday
from dispensa.schema import MEASURES


def wide_to_long(daily: DataFrame, measures=MEASURES) -> DataFrame:
    """Melt a cleaned daily table into the long fact.

    One row per (outlet_id, date, measure): atc_code is the measure's name, units its
    value (zeros kept), plus year and month of the date.  `unpivot` is a narrow
    Expand, so the melt costs no shuffle and fuses with whatever aggregates it next.
    """
    return (
        daily.select("outlet_id", "date", *measures)
        .unpivot(["outlet_id", "date"], list(measures), "atc_code", "units")
        .select(
            "outlet_id",
            "date",
            "atc_code",
            F.col("units").cast("double").alias("units"),
            F.year("date").alias("year"),
            F.month("date").alias("month"),
        )
    )


def rollup(df: DataFrame, label: Column, measures=MEASURES, key: str = "outlet_id") -> DataFrame:
    """Sum each measure per (key, label); the label becomes `date`."""
    return (
        df.groupBy(F.col(key), label.alias("date"))
        .agg(*[F.sum(m).alias(m) for m in measures])
    )


def hourly_to_daily(hourly: DataFrame, measures=MEASURES) -> DataFrame:
    """Cleaned hourly rows summed per outlet and calendar day."""
    return rollup(hourly, F.to_date("date"), measures)


def daily_to_weekly(daily: DataFrame, measures=MEASURES) -> DataFrame:
    """Cleaned daily rows summed per outlet and Monday-to-Sunday week, labelled by its Sunday."""
    return rollup(daily, week_ending_sunday(F.col("date")), measures)


def daily_to_monthly(daily: DataFrame, measures=MEASURES) -> DataFrame:
    """Cleaned daily rows summed per outlet and calendar month, labelled by its last day."""
    return rollup(daily, month_end(F.col("date")), measures)


def spread(df: DataFrame, row_key: str, column_key: str, value: str, values: list) -> DataFrame:
    """Spread `column_key` into one column per entry of `values`, without summing.

    Every (row, column) cell must come from at most one input row; a repeated cell
    fails the query instead of being summed.  The column list is passed in, so the
    pivot needs no extra job to discover it; a value outside it fails the query too.
    """
    if not values:
        return df.select(row_key).distinct()
    cell = F.when(
        F.count(F.lit(1)) > 1,
        F.raise_error(F.lit(f"spread: repeated ({row_key}, {column_key}) cell")),
    ).otherwise(F.max(value))
    missing = F.raise_error(F.concat(F.lit(f"spread: no column for {column_key} "), F.coalesce(F.col(column_key).cast("string"), F.lit("NULL"))))
    known = F.when(F.col(column_key).isin(values), F.col(column_key)).otherwise(missing.cast(df.schema[column_key].dataType))
    out = df.withColumn(column_key, known).groupBy(row_key).pivot(column_key, values).agg(cell.cast("double"))
    return out.select(row_key, *[F.col(str(v)) for v in values])
