"""Cleaning of plain CSV exports into one table per grain; malformed lines are set aside with their text."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispensa.functions.dates import parse_period
from dispensa.operators.cleaning import dealt_by_month, first_lines
from dispensa.plans.publish import run_together, write_parquet
from dispensa.schema import GRAIN_ORDER, GRAINS, MEASURES
from dispensa.sources.plain import plain_lines

#: What senders write where nothing was sold, in any case.
MISSING = ("", "na", "nan", "null")
NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"


def units_of(measure: str) -> Column:
    """A text field as units: 0 if missing, null if it is no number with a decimal point."""
    text = F.trim(F.col(measure))
    return F.when(F.lower(text).isin(*MISSING), 0.0).when(text.rlike(NUMBER), text.try_cast("double"))


def judged_lines(lines: DataFrame, grain: str, measures: tuple[str, ...] = MEASURES) -> DataFrame:
    """A grain's lines with period and units, and in `fault` why a line can't be used (null if it can)."""
    read = lines.withColumns({"period": parse_period(F.col("datum"), GRAINS[grain]), **{m: units_of(m) for m in measures}})
    unread = reduce(lambda a, b: a | b, (F.col(m).isNull() for m in measures))
    fault = F.when(F.col("too_long"), "too many fields").when(F.col("period").isNull(), "no date").when(unread, "no number")
    return read.withColumn("fault", fault)


def publish_plain_files(files: DataFrame, root: str, measures: tuple[str, ...] = MEASURES) -> DataFrame:
    """Write a cleaned table per grain, `sales_<grain>`, and all malformed lines; return the cleaned rows.

    The first good line per outlet and period counts, by arrival of its file, file name and
    place in the file.
    """
    lines = write_parquet(plain_lines(files, measures), f"{root}/lines", ("grain",))
    judged = {grain: judged_lines(lines.where(F.col("grain") == grain), grain, measures) for grain in GRAIN_ORDER}

    def clean(grain: str) -> DataFrame:
        kept = first_lines(dealt_by_month(judged[grain].where("fault IS NULL"))).select("outlet_id", F.col("period").alias("date"), *measures)
        return write_parquet(kept, f"{root}/{GRAINS[grain].cleaned_table}")

    faulty = [judged[grain].where("fault IS NOT NULL").select("grain", "source_file", "line_no", "outlet_id", "line", "fault") for grain in GRAIN_ORDER]
    tasks = {grain: (lambda grain=grain: clean(grain)) for grain in GRAIN_ORDER}
    tasks["quarantine"] = lambda: write_parquet(reduce(DataFrame.union, faulty), f"{root}/quarantine")
    tables = run_together(tasks)
    cleaned = (tables[grain].select(F.lit(grain).alias("grain"), "outlet_id", F.col("date").cast("timestamp_ntz").alias("date"), *measures) for grain in GRAIN_ORDER)
    return reduce(DataFrame.union, cleaned)
