"""Scheduled refreshes: every run adds the files that came in since the last one to the published tables.

Runs share nothing but the folder they publish in.  Each grain keeps a ledger of the files
it took; a run that stopped midway is repeated for the grains that had not finished.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dispensa.plans.incremental import DailyIngest, landed_files, lines_laid_out, read_or_none
from dispensa.plans.publish import SUMMARY, run_together, units_by_day, write_fact_and_summary
from dispensa.schema import FACT_COLUMNS, GRAIN_ORDER, GRAINS
from dispensa.sources.tables import Feed

HISTORY = "run_year int, grain string, files long, lines long, quarantined long, inserted long, table_rows long"


class _DailyWithFact(DailyIngest):
    """Daily lines whose new rows also go to the long fact and its summary, before their files count as taken."""

    def after_write(self, batch_id: int) -> None:
        rows = read_or_none(self.spark, f"{self.table_path}/batch_id={batch_id}")
        if rows is not None:
            write_fact_and_summary(rows, *(f"{self.root}/{name}/batch_id={batch_id}" for name in ("sales_long", SUMMARY)))

    def _facts(self, name: str) -> DataFrame | None:
        rows = read_or_none(self.spark, f"{self.root}/{name}")
        return None if rows is None else self.log.committed(rows)

    def fact(self) -> DataFrame | None:
        rows = self._facts("sales_long")
        return None if rows is None else rows.select(*FACT_COLUMNS)

    def units_by_day(self) -> DataFrame | None:
        """The fact's summary: every run adds its own units, whatever the size of the fact."""
        rows = self._facts(SUMMARY)
        return None if rows is None else units_by_day(rows)


class PublishedFeed:
    """The cleaned tables of all grains and the long fact, kept up to date in one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.daily = _DailyWithFact(spark, f"{root}/daily")
        self.grains = {g: self.daily if g == "daily" else DailyIngest(spark, f"{root}/{g}", g) for g in GRAIN_ORDER}

    def refresh(self, feed: Feed, landed: dict[str, DataFrame] | None = None, backlog: dict[str, DataFrame] | None = None) -> bool:
        """Add the new files of the earliest year in which any came in; False if there are none.

        Files without an arrival time come last, in a run of their own.  Keys that are
        published already keep their values.  `landed` lists each grain's files, if the caller
        has them already; `backlog` holds their lines with the `run_year` in which they came in.
        """
        pending = {}
        for grain, ingest in self.grains.items():
            files = landed_files(feed.raw(grain), feed.export_files) if landed is None else landed[grain]
            pending[grain] = ingest.log.pending(files).select(F.year("received_at").alias("run_year"), "source_file", "lines").cache()
        years = reduce(DataFrame.union, (files.select("run_year") for files in pending.values())).distinct()
        first = years.orderBy(F.col("run_year").asc_nulls_last()).first()
        if first is not None:
            now = F.col("run_year").eqNullSafe(F.lit(first["run_year"]))
            lines = {g: feed.raw(g) if backlog is None else backlog[g].where(now).drop("run_year") for g in GRAIN_ORDER}
            run_together({g: lambda g=g: self.grains[g].take(lines[g], feed.export_files, pending[g].where(now)) for g in GRAIN_ORDER})
        for files in pending.values():
            files.unpersist()
        return first is not None

    def catch_up(self, feed: Feed) -> None:
        """Refresh until no file is new, a run per year; the files are listed once.

        If files of several years wait, their lines are first laid out by year in `backlog`, so
        that each run reads its own only.  That copy stays until an operator deletes it.
        """
        landed = {g: landed_files(feed.raw(g), feed.export_files).cache() for g in GRAIN_ORDER}
        waiting = {g: self.grains[g].log.pending(landed[g]).withColumn("run_year", F.year("received_at")) for g in GRAIN_ORDER}
        backlog = None
        if reduce(DataFrame.union, (files.select("run_year") for files in waiting.values())).distinct().count() > 1:
            target = f"{self.root}/backlog/{uuid.uuid4().hex}"
            backlog = run_together({g: lambda g=g: lines_laid_out(feed.raw(g), waiting[g], "run_year", f"{target}/{g}") for g in GRAIN_ORDER})
        while self.refresh(feed, landed, backlog):
            pass
        for files in landed.values():
            files.unpersist()

    def tables(self) -> dict[str, DataFrame]:
        """The published tables by name; a table that has no rows yet is left out."""
        found = {GRAINS[g].cleaned_table: ingest.table() for g, ingest in self.grains.items()} | {"sales_long": self.daily.fact(), SUMMARY: self.daily.units_by_day()}
        return {name: table for name, table in found.items() if table is not None}

    def history(self) -> DataFrame:
        """What each run added, a row per run and grain: files, raw lines, unreadable lines, new keys and rows published since."""
        runs = [self._runs(grain) for grain in GRAIN_ORDER]
        runs = [run for run in runs if run is not None]
        if not runs:
            return self.spark.createDataFrame([], HISTORY)
        so_far = Window.partitionBy("grain").orderBy("batch_id")
        added = reduce(DataFrame.unionByName, runs).withColumn("table_rows", F.sum("inserted").over(so_far))
        return added.select("run_year", "grain", "files", "lines", "quarantined", "inserted", "table_rows")

    def _runs(self, grain: str) -> DataFrame | None:
        ingest = self.grains[grain]
        ledger = ingest.log.ledger()
        if ledger is None:
            return None
        runs = ledger.groupBy("batch_id", "run_year").agg(F.count("*").alias("files"), F.sum("lines").alias("lines"))
        for name, path in (("quarantined", f"{ingest.root}/quarantine"), ("inserted", ingest.table_path)):
            rows = read_or_none(self.spark, path)
            if rows is None:
                runs = runs.withColumn(name, F.lit(0).cast("long"))
            else:
                runs = runs.join(rows.groupBy("batch_id").agg(F.count("*").alias(name)), "batch_id", "left").fillna(0, [name])
        return runs.withColumn("grain", F.lit(grain))
