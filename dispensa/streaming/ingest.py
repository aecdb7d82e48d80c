"""Clean export lines continuously as files land, with restarts.

A file stream over the landing folder feeds `foreachBatch`.  Each micro-batch:

1. joins its lines to the manifest for their file's arrival time;
2. writes its unreadable lines to `quarantine/batch_id=N`;
3. keeps the first line in file order per (outlet_id, period) within the batch, drops
   keys any other batch already holds, and writes the rest to `table/batch_id=N`;
4. hands those newly inserted rows to the registered followers (running totals).

Every write replaces the folder of its own batch id, and Structured Streaming
replays a batch with the same id and the same files after a failure, so a replay
rewrites identical output: no row is lost or doubled across stops and restarts.
Files are read in landing order, which is arrival order, so the first batch that
holds a key also holds its first line in file order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from dispensa.operators import cleaning, reshape
from dispensa.plans.incremental import held_keys, read_or_none
from dispensa.schema import GRAINS, MEASURES, cleaned_columns
from dispensa.sources import landing

Follower = Callable[[DataFrame, int], None]


class StreamingCleaner:
    """Cleans one grain's landing stream into a table of first lines per key."""

    def __init__(
        self,
        spark: SparkSession,
        grain: str,
        manifest: Callable[[], DataFrame],
        root: str,
        measures=MEASURES,
        followers: list[Follower] | None = None,
    ):
        self.spark = spark
        self.grain = GRAINS[grain]
        self.manifest = manifest
        self.root = root.rstrip("/")
        self.measures = tuple(measures)
        self.followers = list(followers or [])
        self.csv_sender: str | None = None

    @property
    def table_path(self) -> str:
        return f"{self.root}/table"

    @property
    def checkpoint_path(self) -> str:
        return f"{self.root}/checkpoint"

    def table(self) -> DataFrame | None:
        df = read_or_none(self.spark, self.table_path)
        if df is None:
            return None
        df = df.withColumns({"year": F.col("year").cast("int"), "month": F.col("month").cast("int")})
        return df.select(*cleaned_columns(self.grain, self.measures))

    def _process(self, lines: DataFrame, batch_id: int) -> None:
        files = self.manifest()
        if self.csv_sender is not None:
            lines = landing.to_raw_lines(lines, self.grain.name, self.csv_sender or None, files, self.measures)
        cleaning.quarantine(lines, self.grain).write.mode("overwrite").parquet(
            f"{self.root}/quarantine/batch_id={batch_id}"
        )
        cleaned = cleaning.clean_exports(lines, files, self.grain, self.measures).cache()
        fresh = cleaned
        held = read_or_none(self.spark, self.table_path)
        if held is not None:
            others = held.where(F.col("batch_id") != batch_id)
            keys = held_keys(others, cleaned, ["outlet_id", "date"], ("year", "month"))
            fresh = cleaned.join(keys, ["outlet_id", "date"], "left_anti")
        path = f"{self.table_path}/batch_id={batch_id}"
        fresh.hint("rebalance", "year", "month").write.mode("overwrite").partitionBy("year", "month").parquet(path)
        cleaned.unpersist()
        # A batch that adds no row leaves no file to infer a schema from.
        inserted = self.spark.read.schema(fresh.schema).parquet(path)
        for follow in self.followers:
            follow(inserted, batch_id)

    def start(
        self,
        landing_path: str,
        schema: StructType | None = None,
        max_files_per_trigger: int | None = None,
        available_now: bool = True,
        csv_sender: str | None = None,
    ) -> StreamingQuery:
        """Start the stream; with `available_now` it stops once every landed file is processed.

        The landing holds Parquet files of raw lines (with `schema`) or, when
        `csv_sender` is given (use "" for no sender label), the exports' headed CSV
        files, whose lines are numbered per file inside each micro-batch; a file is
        always read whole by one micro-batch.
        """
        self.csv_sender = csv_sender
        if csv_sender is not None:
            reader = landing.export_csv_reader(self.spark.readStream, self.grain.name, self.measures)
        else:
            reader = self.spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        if csv_sender is not None:
            stream = landing.with_file_position(reader.csv(landing_path))
        else:
            stream = reader.parquet(landing_path)
        writer = stream.writeStream.foreachBatch(self._process).option("checkpointLocation", self.checkpoint_path)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
        return writer.start()


class DailyTotals:
    """Per-outlet daily sums of newly inserted hourly rows, kept as per-batch deltas.

    Each hourly row is inserted exactly once, so summing the deltas gives the daily
    roll-up of every cleaned row, and a day that receives a late hour simply gets
    one more delta.
    """

    def __init__(self, spark: SparkSession, root: str, measures=MEASURES):
        self.spark = spark
        self.path = f"{root.rstrip('/')}/daily_deltas"
        self.measures = tuple(measures)

    def __call__(self, inserted: DataFrame, batch_id: int) -> None:
        reshape.hourly_to_daily(inserted, self.measures).write.mode("overwrite").parquet(
            f"{self.path}/batch_id={batch_id}"
        )

    def current(self) -> DataFrame | None:
        deltas = read_or_none(self.spark, self.path)
        if deltas is None:
            return None
        return reshape.rollup(deltas, F.col("date"), self.measures)


class CategoryTotals:
    """Running units and cleaned-row counts per category, kept as per-batch deltas."""

    def __init__(self, spark: SparkSession, root: str, measures=MEASURES):
        self.spark = spark
        self.path = f"{root.rstrip('/')}/category_deltas"
        self.measures = tuple(measures)

    def __call__(self, inserted: DataFrame, batch_id: int) -> None:
        sums = inserted.agg(F.count(F.lit(1)).alias("days"), *[F.sum(m).alias(m) for m in self.measures])
        long = sums.unpivot(["days"], list(self.measures), "atc_code", "units")
        long.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")

    def current(self) -> DataFrame | None:
        deltas = read_or_none(self.spark, self.path)
        if deltas is None:
            return None
        return deltas.groupBy("atc_code").agg(
            F.coalesce(F.sum("units"), F.lit(0.0)).alias("units"), F.sum("days").cast("bigint").alias("days")
        )
