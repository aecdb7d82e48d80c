"""Publishing: write cleaned grains, the long fact and the lookup, then serve queries on them.

Every writer returns what it wrote, read back from storage, so later steps start from the
written table (cutting the lineage back to the raw lines) and survive the loss of the
executors that computed it.  Published tables are kept in versions, so tables that someone
reads are never overwritten.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from dispensa.operators import analytics, cleaning, corrections, reports, reshape, star
from dispensa.plans.versions import KEPT, Publication, cleaned_table
from dispensa.schema import GRAIN_ORDER, GRAINS, MEASURES, cleaned_columns
from dispensa.sources.csv import read_csv, write_csv
from dispensa.sources.landing import read_collected_csv
from dispensa.sources.tables import Feed

WRITE_COUNTS = StructType([StructField("table_name", StringType()), StructField("rows", LongType())])
REPORT_COUNTS = ("rows_in", "rows_quarantined", "cells_filled", "dupe_rows", "dupe_dates", "rows_out")
REPORT = "grain string, " + ", ".join(f"{name} bigint" for name in REPORT_COUNTS)


def write_parquet(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Overwrite `path` with `df` and return the table read back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_fact(fact: DataFrame, path: str) -> DataFrame:
    """Write the long fact partitioned by year, with each file covering a short span of days.

    Tasks take ranges of date, code and outlet, so a busy day is split and a filter by date
    opens few files.  Within a file rows lie by code, so a filter by code skips the pages of
    other codes.
    """
    ranged = fact.repartitionByRange("date", "atc_code", "outlet_id")
    return write_parquet(ranged.sortWithinPartitions("year", "atc_code", "date", "outlet_id"), path, ("year",)).select(*fact.columns)


def run_together(tasks: dict[str, Callable[[], DataFrame]]) -> dict[str, DataFrame]:
    """Run independent writes as concurrent Spark jobs and return their results by name.

    Spark schedules jobs submitted from several threads side by side, so a write
    whose scan cannot fill the cluster leaves room for the others.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(tasks))) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: future.result() for name, future in futures.items()}


def counts_frame(spark: SparkSession, counts: list[tuple[str, int]]) -> DataFrame:
    """A small (table_name, rows) result from what a writer reported."""
    return spark.createDataFrame(counts, WRITE_COUNTS)


def clean_and_write(feed: Feed, grain: str, root: str) -> DataFrame:
    """Clean one grain in a single pass over its raw lines; return the cleaned table.

    The pass writes the cleaned rows and, apart from them, the lines that it set aside
    (`versions.set_aside` reads them), and counts the cleaning report on the way.
    """
    seen, path = Observation(), f"{root}/{GRAINS[grain].cleaned_table}"
    lines = cleaning.sorted_lines(feed.raw(grain), feed.export_files, grain).observe(seen, *cleaning.report_figures())
    rows = cleaning.with_date_parts(lines.withColumnRenamed("period", "date")).withColumn(KEPT, F.col("date").isNotNull())
    stored = rows.select(*cleaned_columns(GRAINS[grain]), "source_file", "line_no", "datum", KEPT)
    stored.sortWithinPartitions(KEPT, "outlet_id", "date").write.mode("overwrite").partitionBy(KEPT).parquet(path)
    report = feed.spark.createDataFrame([(grain, *(seen.get[name] for name in REPORT_COUNTS))], REPORT)
    report.write.mode("overwrite").parquet(f"{root}/cleaning_report_{grain}")
    return cleaned_table(feed.spark, path, grain)


def build_sales_long(daily: DataFrame, root: str) -> DataFrame:
    """Melt cleaned daily rows into the long fact and put it, with its summary, in force as the published one."""
    publication = Publication(daily.sparkSession, root)
    folder = publication.new_folder()
    target = f"{publication.root}/{folder}"
    tables = write_fact_and_summary(daily, f"{target}/sales_long", f"{target}/{SUMMARY}")
    publication.commit(folder, tables)
    return tables["sales_long"]


def write_fact_and_summary(daily: DataFrame, fact_path: str, summary_path: str) -> dict[str, DataFrame]:
    """Write the long fact of cleaned daily rows and its units by day."""
    fact = write_fact(reshape.wide_to_long(daily), fact_path)
    return {"sales_long": fact, SUMMARY: write_parquet(units_by_day(fact), summary_path)}


def publish_category_dimension(dim: DataFrame, root: str) -> DataFrame:
    """Check the lookup's codes, then put it in force as the published dimension table."""
    publication = Publication(dim.sparkSession, root)
    folder = publication.new_folder()
    table = write_parquet(star.checked_dimension(dim), f"{publication.root}/{folder}/dim_drug")
    publication.commit(folder, {"dim_drug": table})
    return table


PUBLISHED = ("sales_hourly", "sales_daily", "sales_weekly", "sales_monthly", "sales_long", "dim_drug")

#: Units per day and category, from which the named analyses are answered.
SUMMARY = "units_by_day"


def units_by_day(fact: DataFrame) -> DataFrame:
    """The fact summed over all outlets: date, atc_code, units, year and month."""
    return fact.groupBy("date", "atc_code", "year", "month").agg(F.sum("units").alias("units")).select("date", "atc_code", "units", "year", "month")


def publish_tables(feed: Feed, root: str) -> DataFrame:
    """Publish a new version of the six tables and register each as a temporary view.

    The version comes into force once all tables are written.  Returns one row per table with
    its row count.
    """
    publication = Publication(feed.spark, root)
    folder = publication.new_folder()
    target = f"{publication.root}/{folder}"
    tasks = {GRAINS[g].cleaned_table: (lambda g=g: clean_and_write(feed, g, target)) for g in GRAIN_ORDER}
    tasks["dim_drug"] = lambda: write_parquet(star.checked_dimension(feed.categories), f"{target}/dim_drug")
    tables = run_together(tasks)
    tables |= write_fact_and_summary(tables["sales_daily"], f"{target}/sales_long", f"{target}/{SUMMARY}")
    version = publication.commit(folder, tables)
    for name in PUBLISHED:
        tables[name].createOrReplaceTempView(name)
    return publication.log(version).where(F.col("table_name").isin(*PUBLISHED)).select("table_name", F.col("row_count").alias("rows"))


def read_published(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The tables of the latest complete version in `root`."""
    tables = Publication(spark, root).tables()
    if not tables:
        raise FileNotFoundError(f"no published tables in {root}")
    return tables


def grain_totals(tables: dict[str, DataFrame], measures=MEASURES) -> DataFrame:
    """Rows, first and last day and units of every published grain, a row per measure."""
    parts = []
    for grain in GRAIN_ORDER:
        day = F.to_date("date")
        totals = tables[GRAINS[grain].cleaned_table].agg(
            F.count("*").alias("cleaned_rows"), F.min(day).alias("first_date"), F.max(day).alias("last_date"), *(F.sum(m).alias(m) for m in measures)
        )
        spans = ["cleaned_rows", "first_date", "last_date"]
        melted = totals.unpivot(spans, list(measures), "atc_code", "units")
        parts.append(melted.select(F.lit(grain).alias("grain"), "atc_code", *spans, "units"))
    return reduce(DataFrame.unionByName, parts)


def publish_landed_csv(landing: str, files: DataFrame, categories: DataFrame, root: str) -> DataFrame:
    """Publish all tables from the CSV exports in `landing`, a folder per grain, and total what they hold."""
    spark = files.sparkSession
    frames = {GRAINS[g].raw_table: read_collected_csv(spark, f"{landing}/{g}", g) for g in GRAIN_ORDER}
    publish_tables(Feed(spark, frames={**frames, "export_files": files, "atc_categories": categories}), root)
    return grain_totals(read_published(spark, root))


def publish_corrected_fact(raw: DataFrame, files: DataFrame, root: str) -> DataFrame:
    """Write `sales_long_corrected`, in which later files replace earlier figures; return what they change.

    The published `sales_long` stays as it is.
    """
    corrected = write_parquet(corrections.latest_lines(raw, files), f"{root}/corrected_days")
    write_fact(reshape.wide_to_long(corrected), f"{root}/sales_long_corrected")
    return corrections.changed_figures(corrected)


def table_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, columns and date range of each published table, as noted when it was written."""
    log = Publication(spark, root).log().where(F.col("table_name").isin(*PUBLISHED))
    return log.select("table_name", "row_count", "column_count", "first_date", "last_date")


def csv_export_cleaned(feed: Feed, root: str) -> DataFrame:
    """Write cleaned grains, the long fact and the lookup as headed CSV; report rows written."""
    counts = []
    daily = None
    for grain in GRAIN_ORDER:
        cleaned, path = cleaning.clean_exports(feed.raw(grain), feed.export_files, grain), f"{root}/{GRAINS[grain].cleaned_table}"
        counts.append((GRAINS[grain].cleaned_table, write_csv(cleaned, path)))
        if grain == "daily":
            daily = read_csv(feed.spark, path, cleaned.schema)
    counts.append(("sales_long", write_csv(reshape.wide_to_long(daily), f"{root}/sales_long")))
    counts.append(("drug_categories", write_csv(star.checked_dimension(feed.categories), f"{root}/drug_categories")))
    return counts_frame(feed.spark, counts)


def star_schema_export(fact: DataFrame, dim: DataFrame, root: str, calendar: DataFrame | None = None) -> DataFrame:
    """Write the dashboard's fact, category and calendar extracts as headed CSV.

    Without a `calendar` of the fact's years, its bounds are read from the fact once more.
    """
    spark = fact.sparkSession
    counts = [
        ("fact_sales", write_csv(star.fact_extract(fact), f"{root}/fact_sales")),
        ("dim_drug", write_csv(star.dimension_extract(dim), f"{root}/dim_drug")),
        ("dim_date", write_csv(star.date_dimension(fact) if calendar is None else calendar, f"{root}/dim_date")),
    ]
    return counts_frame(spark, counts)


# Analyses served by name, for text and chart consumers.  All of them sum units over outlets,
# so the fact's summary by day answers them as well as the fact itself.
NAMED_QUERIES: dict[str, Callable[[DataFrame, DataFrame], DataFrame]] = {
    "top_categories": analytics.top_categories,
    "monthly_trend": lambda units, dim: analytics.monthly_trend(units),
    "yoy_growth": analytics.yoy_growth,
    "moving_average": lambda units, dim: analytics.moving_average(units),
    "category_bar_data": reports.category_bar_data,
    "trend_line_data": lambda units, dim: reports.trend_line_data(units),
    "yoy_heatmap_data": lambda units, dim: reports.yoy_heatmap_data(units, dim, _years_after_first(units)),
}


def _years_after_first(fact: DataFrame) -> list[int]:
    """The years that can have a year before."""
    first, last = fact.agg(F.min("year"), F.max("year")).first()
    return [] if first is None else list(range(first + 1, last + 1))


def ask(spark: SparkSession, root: str, question: str) -> DataFrame:
    """Answer a named analysis, or any SQL text over the table names, from published tables.

    Only the tables under `root` are read, so a session that knows nothing but this folder
    can ask.  They become temporary views of the session.
    """
    tables = read_published(spark, root)
    if question in NAMED_QUERIES:
        return run_named_query(summarised(tables), question)
    for name, table in tables.items():
        table.createOrReplaceTempView(name)
    return spark.sql(question)


def run_named_query(tables: dict[str, DataFrame], name: str) -> DataFrame:
    """Run one named analysis over the `sales_long` and `dim_drug` of `tables`."""
    try:
        build = NAMED_QUERIES[name]
    except KeyError:
        raise KeyError(f"unknown query {name!r}; known: {sorted(NAMED_QUERIES)}") from None
    return build(tables["sales_long"], tables["dim_drug"])


def summarised(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The tables with the fact's summary in its place, for named analyses."""
    return {**tables, "sales_long": tables[SUMMARY]}
