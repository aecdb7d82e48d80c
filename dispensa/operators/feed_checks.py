"""Checks of raw exports before they are published: columns, rows and missing cells.

Cleaning reads a missing cell as 0, so a sender that stops filling a column would look like
one that stopped selling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispensa.schema import GRAINS, MEASURES, raw_types


def check_columns(raw: DataFrame, grain: str, measures=MEASURES) -> None:
    """Raise ValueError if a raw table lacks an expected column or has it in another type."""
    found = dict(raw.dtypes)
    wrong = [f"{name} {found.get(name, 'missing')}, not {kind}" for name, kind in raw_types(GRAINS[grain], measures).items() if found.get(name) != kind]
    if wrong:
        raise ValueError(f"{GRAINS[grain].raw_table}: {'; '.join(wrong)}")


def missing_rates(raw: DataFrame, grain: str, limit: float = 0.05, measures=MEASURES) -> DataFrame:
    """Per sender and measure: lines, cells missing (null or NaN), their share, and whether it is within `limit`.

    Fails at once if the table's columns are wrong or it has no rows.
    """
    check_columns(raw, grain, measures)
    if raw.isEmpty():
        raise ValueError(f"{GRAINS[grain].raw_table} has no rows")
    per_sender = raw.groupBy("sender").agg(
        F.count("*").alias("lines"), *(F.count_if(F.col(m).isNull() | F.isnan(m)).alias(m) for m in measures)
    )
    rate = F.col("missing") / F.col("lines")
    return per_sender.unpivot(["sender", "lines"], list(measures), "atc_code", "missing").select(
        F.lit(grain).alias("grain"), "sender", "atc_code", "lines", "missing", rate.alias("missing_rate"), (rate <= limit).alias("passed")
    )
