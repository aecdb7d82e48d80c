"""Small hand-built inputs for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from dispensa.schema import MEASURES

FACT = StructType([
    StructField("outlet_id", LongType()),
    StructField("date", DateType()),
    StructField("atc_code", StringType()),
    StructField("units", DoubleType()),
    StructField("year", IntegerType()),
    StructField("month", IntegerType()),
])

DIM = StructType([
    StructField("atc_code", StringType()),
    StructField("drug_name", StringType()),
    StructField("drug_group", StringType()),
])

FILES = StructType([
    StructField("source_file", StringType()),
    StructField("outlet_id", LongType()),
    StructField("grain", StringType()),
    StructField("date_format", StringType()),
    StructField("received_at", TimestampNTZType()),
])

OUTLETS = StructType([
    StructField("outlet_id", LongType()),
    StructField("outlet_code", StringType()),
    StructField("outlet_name", StringType()),
    StructField("chain_code", StringType()),
    StructField("region", StringType()),
    StructField("opened_on", DateType()),
    StructField("closed_on", DateType()),
])


def raw_schema(grain: str) -> StructType:
    fields = [
        StructField("source_file", StringType()),
        StructField("line_no", IntegerType()),
        StructField("sender", StringType()),
        StructField("outlet_id", LongType()),
        StructField("datum", StringType()),
        *[StructField(m, DoubleType()) for m in MEASURES],
    ]
    if grain in ("hourly", "daily"):
        fields += [
            StructField("sent_year", IntegerType()),
            StructField("sent_month", IntegerType()),
            StructField("sent_hour", IntegerType()),
            StructField("weekday_name", StringType()),
        ]
    return StructType(fields)


def fact(spark: SparkSession, rows) -> DataFrame:
    """rows of (outlet_id, 'yyyy-mm-dd', code, units)."""
    out = []
    for outlet, day, code, units in rows:
        d = dt.date.fromisoformat(day)
        out.append((outlet, d, code, float(units), d.year, d.month))
    return spark.createDataFrame(out, FACT)


def dim(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, DIM)


def raw_lines(spark: SparkSession, grain: str, rows) -> DataFrame:
    """rows of (source_file, line_no, outlet_id, datum, {measure: value}, extra tuple)."""
    out = []
    for source_file, line_no, outlet, datum, values, *extra in rows:
        measures = [values.get(m, 0.0) for m in MEASURES]
        tail = list(extra[0]) if extra else ([2014, 1, 250, "Friday"] if grain in ("hourly", "daily") else [])
        out.append((source_file, line_no, "S1", outlet, datum, *measures, *tail))
    return spark.createDataFrame(out, raw_schema(grain))


def files(spark: SparkSession, rows) -> DataFrame:
    """rows of (source_file, outlet_id, grain, date_format, received 'yyyy-mm-dd HH:MM' or None)."""
    out = [
        (f, o, g, fmt, None if r is None else dt.datetime.fromisoformat(r)) for f, o, g, fmt, r in rows
    ]
    return spark.createDataFrame(out, FILES)


BOOL = BooleanType()
