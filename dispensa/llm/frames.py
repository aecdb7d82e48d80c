"""Small helpers for moving rows between Spark and Python tasks."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

from dispensa.session import output_folder


def unused_name(frame: DataFrame, wanted: str) -> str:
    """A column name that `frame` doesn't have yet, as close to `wanted` as possible."""
    taken = {c.lower() for c in frame.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def stored(frame: DataFrame) -> DataFrame:
    """The rows of `frame`, written to the shared folder and read again.

    For large intermediate tables: they are compressed, and a lost executor costs no work
    done before.  The table stays under the cluster's checkpoint folder until that is cleared.
    """
    spark = frame.sparkSession
    path = output_folder(spark, "corpus", uuid.uuid4().hex)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def rows_of(batch: pa.RecordBatch) -> Iterator[tuple]:
    """The rows of an Arrow batch as tuples of Python values."""
    return zip(*(column.to_pylist() for column in batch.columns))


def sorted_groups(batches: Iterable[pa.RecordBatch], n_keys: int) -> Iterator[tuple[tuple, Iterator[tuple]]]:
    """Groups of rows that agree in their first `n_keys` columns.

    The rows must arrive sorted by those columns; a group may span several batches.
    """
    rows = (row for batch in batches for row in rows_of(batch))
    return groupby(rows, key=itemgetter(slice(0, n_keys)))


def batches_of(rows: Iterable[Sequence], schema: pa.Schema, size: int = 5000) -> Iterator[pa.RecordBatch]:
    """Arrow batches of at most `size` rows each."""
    block: list[Sequence] = []
    for row in rows:
        block.append(row)
        if len(block) == size:
            yield _batch(block, schema)
            block = []
    if block:
        yield _batch(block, schema)


def _batch(rows: list[Sequence], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(values, field.type) for values, field in zip(zip(*rows), schema)], schema=schema)
