"""Headed CSV in and out.

Writing keeps spaces and empty strings as they are, so a table read back with its
schema equals the table written.  Row counts are observed during the write itself,
so no second pass over the data is needed to report them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

_CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "escape": '"',
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "dateFormat": "yyyy-MM-dd",
}
# NULL is written as nothing and an empty string as a quoted "".  Spark's reader maps
# both to NULL when its emptyValue equals its nullValue, so quoted empties are read as
# a NUL-character marker first and turned back into empty strings after the scan.
_EMPTY_MARK = "\u0000"
_WRITE_OPTIONS = {**_CSV_OPTIONS, "emptyValue": '""'}
# Quoted text may hold line breaks, so a file is read by one task; writers keep files small.
_READ_OPTIONS = {**_CSV_OPTIONS, "emptyValue": _EMPTY_MARK, "multiLine": "true"}


#: Rows of a part at most, about 70 MB of export lines, however many a writing task holds.
ROWS_PER_FILE = 500_000


def write_csv(df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> int:
    """Overwrite `path` with `df` as a folder of headed CSV parts; return rows written."""
    seen = Observation()
    observed = df.observe(seen, F.count(F.lit(1)).alias("rows"))
    observed.write.mode("overwrite").options(**_WRITE_OPTIONS, maxRecordsPerFile=rows_per_file).csv(path)
    return int(seen.get["rows"])


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read headed CSV written by `write_csv` back with an explicit schema.

    Columns bind by header name, and a malformed value fails the read.
    """
    df = (
        spark.read.schema(schema)
        .options(**_READ_OPTIONS)
        .option("enforceSchema", "false")
        .option("mode", "FAILFAST")
        .csv(path)
    )
    restored = {
        f.name: F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name))
        for f in schema.fields
        if isinstance(f.dataType, StringType)
    }
    return df.withColumns(restored) if restored else df
