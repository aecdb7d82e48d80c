"""Weekly and monthly tables kept current as daily files arrive.

A run rolls up only the periods that its new lines touch and stores them in folders of its
own.  The list of changes, written last, names the run that holds each period's latest rows,
so nothing is overwritten and a run that stops midway is simply repeated.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dispensa.functions.dates import month_end, week_ending_sunday
from dispensa.functions.numeric import row_total
from dispensa.operators import reshape
from dispensa.plans.incremental import DailyIngest, landed_files, read_or_none
from dispensa.session import materialize

CHANGES = "run_year int, grain string, period_end date, new_days long, units double"
LABELS = {"weekly": week_ending_sunday, "monthly": month_end}


def _days_of(period_end: Column, grain: str) -> Column:
    """The first day of a period that ends on `period_end`."""
    return F.date_sub(period_end, 6) if grain == "weekly" else F.trunc(period_end, "month")


class RollupIngest(DailyIngest):
    """Daily lines taken run by run, with the weekly and monthly sums per outlet."""

    def take_year(self, raw: DataFrame, files: DataFrame, landed: DataFrame) -> bool:
        """Take the new files of the earliest year in which any came in, those without an arrival time last; False if none is new."""
        pending = self.log.pending(landed).withColumn("run_year", F.year("received_at"))
        first = pending.select("run_year").distinct().orderBy(F.col("run_year").asc_nulls_last()).first()
        if first is None:
            return False
        self.take(raw, files, pending.where(F.col("run_year").eqNullSafe(F.lit(first["run_year"]))))
        return True

    def catch_up(self, raw: DataFrame, files: DataFrame) -> None:
        """Take all new files, a run per year; they are listed once."""
        landed = landed_files(raw, files).cache()
        while self.take_year(raw, files, landed):
            pass
        landed.unpersist()

    def after_write(self, batch_id: int) -> None:
        """Roll up the periods in which this batch has days, from the days of all batches."""
        fresh = read_or_none(self.spark, f"{self.table_path}/batch_id={batch_id}")
        if fresh is None:
            return
        days = read_or_none(self.spark, self.table_path)
        changes = []
        for grain, label in LABELS.items():
            touched = materialize(fresh.groupBy(label(F.col("date")).alias("period_end")).agg(F.count("*").alias("new_days")))
            # The days lie in folders by year and month; only those of touched periods are opened.
            months = touched.select(F.explode(F.array(_days_of(F.col("period_end"), grain), "period_end")).alias("day"))
            months = months.select(F.year("day").alias("year"), F.month("day").alias("month")).distinct().collect()
            near = reduce(lambda a, b: a | b, ((F.col("year") == y) & (F.col("month") == m) for y, m in months), F.lit(False))
            labelled = days.where(near).withColumn("period_end", label(F.col("date")))
            ended = labelled.join(F.broadcast(touched), "period_end", "left_semi")
            path = f"{self.root}/{grain}/batch_id={batch_id}"
            reshape.rollup(ended, F.col("period_end"), self.measures).write.mode("overwrite").parquet(path)
            totals = self.spark.read.parquet(path).groupBy(F.col("date").alias("period_end")).agg(F.sum(row_total(self.measures)).alias("units"))
            changes.append(touched.join(totals, "period_end").select(F.lit(grain).alias("grain"), "period_end", "new_days", "units"))
        reduce(DataFrame.union, changes).coalesce(1).write.mode("overwrite").parquet(f"{self.root}/changes/batch_id={batch_id}")

    def _changes(self) -> DataFrame | None:
        changes = read_or_none(self.spark, f"{self.root}/changes")
        return None if changes is None else self.log.committed(changes)

    def rollup(self, grain: str) -> DataFrame | None:
        """The weekly or monthly table for all files taken so far; None before the first."""
        changes = self._changes()
        if changes is None:
            return None
        latest = changes.where(F.col("grain") == grain).groupBy(F.col("period_end").alias("date")).agg(F.max("batch_id").alias("batch_id"))
        rows = self.spark.read.parquet(f"{self.root}/{grain}")
        # One row per period: bounded by the length of the history.
        return rows.join(F.broadcast(latest), ["date", "batch_id"], "left_semi").select("outlet_id", "date", *self.measures)

    def history(self) -> DataFrame:
        """Every run's changed periods: the outlet days gained and all units of the period after the run."""
        changes = self._changes()
        if changes is None:
            return self.spark.createDataFrame([], CHANGES)
        runs = self.log.ledger().select("batch_id", "run_year").distinct()
        return changes.join(runs, "batch_id").select("run_year", "grain", "period_end", "new_days", "units")


def refresh_rollups(spark: SparkSession, root: str, raw: DataFrame, files: DataFrame) -> DataFrame:
    """Bring the tables in `root` up to date; list what all runs so far changed."""
    ingest = RollupIngest(spark, root)
    ingest.catch_up(raw, files)
    return ingest.history()
