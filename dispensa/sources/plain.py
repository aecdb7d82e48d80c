"""Read plain CSV exports, which hold only periods and units, into lines.

Senders write such files differently: columns in any order, quoted fields, any kind of line
end, a byte-order mark.  A file's columns are known from its first line only, so each file is
split on its own; it covers one outlet's month or year and stays small.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispensa.schema import MEASURES

_FILE = "grain string, outlet_id bigint, received_at timestamp_ntz, source_file string"


def split_lines(body: str, columns: tuple[str, ...], name: str) -> Iterator[tuple]:
    """(place, text, too_long, *fields of `columns`) for each line of a headed CSV text.

    Blank lines are left out, and fields that a line lacks at its end are empty.  `too_long`
    tells that a line has more fields than the first one.  A text without one of the columns
    raises an error with the file's `name`.
    """
    read: list[str] = []

    def texts():
        for text in io.StringIO(body.removeprefix("﻿"), newline=""):
            read.append(text)
            yield text

    places, width, place = None, 0, 0
    for fields in csv.reader(texts()):
        text = "".join(read).strip("\r\n")
        read.clear()
        if not text.strip():
            continue
        if places is None:
            names = [field.strip() for field in fields]
            if missing := [column for column in columns if column not in names]:
                raise ValueError(f"{name} has no column {', '.join(missing)}")
            places, width = [names.index(column) for column in columns], len(names)
            continue
        place += 1
        yield place, text, len(fields) > width, *(fields[k] if k < len(fields) else "" for k in places)
    if places is None:
        raise ValueError(f"{name} has no line that names its columns")


def plain_lines(files: DataFrame, measures: tuple[str, ...] = MEASURES) -> DataFrame:
    """The lines of plain exports as text fields, with their file, outlet, grain and arrival time.

    `files` has a row per file: file_path, outlet_id, grain, received_at and body, its text.
    """
    columns = ("datum", *measures)
    source = files.select("grain", "outlet_id", "received_at", F.col("file_path").alias("source_file"), "body")
    schema = f"{_FILE}, line_no int, line string, too_long boolean, " + ", ".join(f"`{column}` string" for column in columns)
    names = [part.strip().split(" ")[0].strip("`") for part in schema.split(",")]

    def split(batches):
        csv.field_size_limit(2**31 - 1)
        for batch in batches:
            for k in range(batch.num_rows):
                rows = list(split_lines(batch.column(4)[k].as_py(), columns, batch.column(3)[k].as_py()))
                if rows:
                    of_file = [pa.repeat(batch.column(c)[k], len(rows)) for c in range(4)]
                    place, *texts = zip(*rows)
                    yield pa.RecordBatch.from_arrays([*of_file, pa.array(place, pa.int32()), *map(pa.array, texts)], names=names)

    return source.mapInArrow(split, schema)


def landed_plain_files(spark: SparkSession, path: str, manifest: DataFrame, anchor: str = "plain/") -> DataFrame:
    """The CSV files below `path` as rows of file_path, outlet_id, grain, received_at and body.

    A file's path counts from `anchor` on, as in the manifest's `source_file`.  A file that the
    manifest lacks has no known outlet and is left out.
    """
    texts = spark.read.text(path, wholetext=True, recursiveFileLookup=True).select("value", F.col("_metadata.file_path").alias("uri"))
    place = F.greatest(F.instr("uri", anchor), F.lit(1))
    texts = texts.select(F.col("uri").substr(place, F.length("uri")).alias("file_path"), F.col("value").alias("body"))
    listed = manifest.select(F.col("source_file").alias("file_path"), "outlet_id", "grain", "received_at").dropDuplicates(["file_path"])
    return texts.join(listed, "file_path")
