"""Read landed export CSV files into raw lines.

Each export is a headed CSV: `datum`, the measure columns and, for hourly and daily
files, `Year`, `Month`, `Hour` and `Weekday Name`.  Reading keeps every value as text
first, so junk such as `NA` in a measure becomes NULL instead of failing the read,
then casts.  A line's provenance is its file path and its 1-based line number in
that file, header excluded.  Spark may read one file in several splits; a line's
number is its position inside its split plus the lines of the file's earlier
splits.  Both are computed per split (bounded by the split size), so no task ever
gathers a whole file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from dispensa.schema import GRAINS, MEASURES, raw_types
from dispensa.sources.csv import read_csv

# Text that exporters write for a missing number.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "nan", "null", "NULL")

# Raw column names of the exports and the names the raw-lines table uses.
EXTRA_COLUMNS = {"Year": "sent_year", "Month": "sent_month", "Hour": "sent_hour", "Weekday Name": "weekday_name"}


def _text_schema(grain: str, measures) -> StructType:
    names = ["datum", *measures]
    if GRAINS[grain].keeps_weekday:
        names += list(EXTRA_COLUMNS)
    return StructType([StructField(n, StringType()) for n in names])


def _relative(file_path, anchor: str):
    """The part of a file URI from `anchor` on; the whole path when it has no anchor."""
    at = F.instr(file_path, anchor)
    return F.when(at > 0, file_path.substr(at, F.length(file_path))).otherwise(file_path)


def _number(column: str, cast: str):
    text = F.trim(F.col(column))
    return F.when(text.isin(*MISSING_TOKENS), F.lit(None)).otherwise(text).try_cast(cast)


def export_csv_reader(reader, grain: str, measures=MEASURES):
    """A batch or stream reader set up for the exports: text columns, header binding."""
    return (
        reader.schema(_text_schema(grain, measures))
        .option("header", "true")
        .option("enforceSchema", "false")
        .option("mode", "PERMISSIVE")
    )


def with_file_position(df: DataFrame, anchor: str = "landing/") -> DataFrame:
    """Keep each line's file (from `anchor` on) and split start, read from the file metadata."""
    return df.select(
        "*",
        _relative(F.col("_metadata.file_path"), anchor).alias("source_file"),
        F.col("_metadata.file_block_start").alias("_block"),
    )


def to_raw_lines(
    df: DataFrame,
    grain: str,
    sender: str | None = None,
    manifest: DataFrame | None = None,
    measures=MEASURES,
) -> DataFrame:
    """Raw lines from export text rows carrying their file and split start."""
    df = df.withColumn("_pos", F.monotonically_increasing_id())
    in_split = Window.partitionBy("source_file", "_block").orderBy("_pos")
    df = df.withColumn("_in_split", F.row_number().over(in_split))
    splits = df.groupBy("source_file", "_block").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy("source_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "source_file", "_block", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset")
    )
    df = df.join(offsets, ["source_file", "_block"])
    if manifest is not None:
        owners = manifest.groupBy("source_file").agg(F.first("outlet_id", ignorenulls=True).alias("_owner"))
        df = df.join(owners, "source_file", "left")
    else:
        df = df.withColumn("_owner", F.lit(None).cast("bigint"))
    cols = [
        "source_file",
        (F.col("_offset") + F.col("_in_split")).cast("int").alias("line_no"),
        F.lit(sender).cast("string").alias("sender"),
        F.col("_owner").cast("bigint").alias("outlet_id"),
        F.col("datum"),
        *[_number(m, "double").alias(m) for m in measures],
    ]
    if GRAINS[grain].keeps_weekday:
        cols += [
            _number("Year", "int").alias("sent_year"),
            _number("Month", "int").alias("sent_month"),
            _number("Hour", "int").alias("sent_hour"),
            F.col("Weekday Name").alias("weekday_name"),
        ]
    return df.select(*cols)


def read_export_csv(
    spark: SparkSession,
    path: str,
    grain: str,
    sender: str | None = None,
    manifest: DataFrame | None = None,
    anchor: str = "landing/",
    measures=MEASURES,
) -> DataFrame:
    """Raw lines of every export CSV under `path`: source_file, line_no, sender, outlet_id, datum, measures...

    Columns bind by header name.  `source_file` is the file's path from `anchor` on
    (e.g. `landing/daily/2019/03/PH000-12345_d201903.csv`), the form the landing
    manifest uses.  The outlet is not in the file body: with a `manifest`, each line
    takes its file's outlet_id from it (NULL for unlisted files).  `sender` labels
    the feed the files came from.
    """
    text = with_file_position(export_csv_reader(spark.read, grain, measures).csv(path), anchor)
    return to_raw_lines(text, grain, sender, manifest, measures)


def read_collected_csv(spark: SparkSession, path: str, grain: str, measures=MEASURES) -> DataFrame:
    """Raw lines from headed CSV that names each line's file, number and outlet.

    Such files come from a collector that joins many small exports into larger ones, so lines
    may lie in any order.  Their columns are source_file, line_no, outlet_id, datum, the
    measures and, for hourly and daily lines, Year, Month, Hour and Weekday Name.  A file
    without one of them fails the read.
    """
    sent_as = {raw: sent for sent, raw in EXTRA_COLUMNS.items()}
    types = {name: kind for name, kind in raw_types(GRAINS[grain], measures).items() if name != "sender"}
    schema = ", ".join(f"`{sent_as.get(name, name)}` {kind}" for name, kind in types.items())
    lines = read_csv(spark, path, StructType.fromDDL(schema))
    return lines.withColumnsRenamed(EXTRA_COLUMNS)
