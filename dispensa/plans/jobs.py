"""Jobs over a folder of feed tables, one per report.

Each job takes a SparkSession and the folder holding the feed's Parquet tables
(`raw_*`, `export_files`, `outlets`, `atc_categories`) and returns a lazy DataFrame.
Cleaning, melting and the analysis form one plan, so Catalyst prunes every column
the report does not need right at the Parquet scan.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispensa.operators import (
    analytics,
    change_drivers,
    checks,
    cleaning,
    distribution,
    feed_checks,
    forecast,
    measures,
    monthly_models,
    outlets,
    reorder,
    reports,
    reshape,
    star,
    stockouts,
)
from dispensa.plans import incremental, plain_ingest, publish, refresh, rollups
from dispensa.schema import GRAIN_ORDER, GRAINS, MEASURES
from dispensa.session import output_folder
from dispensa.sources.plain import landed_plain_files
from dispensa.sources.tables import Feed


def feed(spark: SparkSession, folder: str) -> Feed:
    return Feed(spark, folder)


def cleaned(spark: SparkSession, folder: str, grain: str) -> DataFrame:
    f = feed(spark, folder)
    return cleaning.clean_exports(f.raw(grain), f.export_files, grain)


def fact(spark: SparkSession, folder: str) -> DataFrame:
    """The long fact, melted from the cleaned daily grain."""
    return reshape.wide_to_long(cleaned(spark, folder, "daily"))


def dimension(spark: SparkSession, folder: str) -> DataFrame:
    return feed(spark, folder).categories.select("atc_code", "drug_name", "drug_group")


# ------------------------------------------------------------------- core analyses


def top_categories(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.top_categories(fact(spark, folder), dimension(spark, folder))


def category_totals(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.category_totals(fact(spark, folder))


def monthly_totals(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.monthly_totals(fact(spark, folder))


def category_year_totals(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.category_year_totals(fact(spark, folder))


def monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.monthly_trend(fact(spark, folder))


def last_12_months(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.last_months(fact(spark, folder), 12)


def moving_average(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.moving_average(fact(spark, folder))


def yoy_growth(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.yoy_growth(fact(spark, folder), dimension(spark, folder))


def concentration(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.concentration(fact(spark, folder), dimension(spark, folder))


def decline_breadth(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.decline_breadth(fact(spark, folder), dimension(spark, folder))


def decline_streaks(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.decline_streaks(fact(spark, folder), dimension(spark, folder))


def _fact_year_span(spark: SparkSession, folder: str) -> tuple[int | None, int | None]:
    """First and last calendar year of the long fact.

    The fact holds every readable daily line's period, so the span comes from the
    period text alone: one column scanned and parsed, no dedup or melt.
    """
    raw = feed(spark, folder).raw("daily")
    years = cleaning.parse_lines(raw.select("datum"), GRAINS["daily"]).select(F.year("period").alias("y"))
    return tuple(years.agg(F.min("y"), F.max("y")).first())


#: The years that the grids have columns for; a figure of any other year fails the query.
GRID_YEARS = tuple(range(2016, 2022))


# ------------------------------------------------------------------ chart datasets


def category_bar_data(spark: SparkSession, folder: str) -> DataFrame:
    return reports.category_bar_data(fact(spark, folder), dimension(spark, folder))


def trend_line_data(spark: SparkSession, folder: str) -> DataFrame:
    return reports.trend_line_data(fact(spark, folder))


def yoy_heatmap_data(spark: SparkSession, folder: str, years: Sequence[int] = GRID_YEARS) -> DataFrame:
    return reports.yoy_heatmap_data(fact(spark, folder), dimension(spark, folder), list(years[1:]))


def category_year_grid(spark: SparkSession, folder: str, years: Sequence[int] = GRID_YEARS) -> DataFrame:
    return reports.category_year_grid(fact(spark, folder), list(years))


def weekday_profile(spark: SparkSession, folder: str) -> DataFrame:
    return reports.weekday_profile(fact(spark, folder))


def seasonality_profile(spark: SparkSession, folder: str) -> DataFrame:
    return reports.seasonality_profile(fact(spark, folder))


def month_name_order(spark: SparkSession, folder: str) -> DataFrame:
    return reports.month_name_order(fact(spark, folder))


def weekday_hour_profile(spark: SparkSession, folder: str) -> DataFrame:
    return reports.weekday_hour_profile(cleaned(spark, folder, "hourly"))


def hourly_category_peak(spark: SparkSession, folder: str) -> DataFrame:
    return reports.hourly_category_peak(cleaned(spark, folder, "hourly"))


# ------------------------------------------------------------------------ roll-ups


def rollup_hourly_to_daily(spark: SparkSession, folder: str) -> DataFrame:
    return reshape.hourly_to_daily(cleaned(spark, folder, "hourly"))


def rollup_daily_to_weekly(spark: SparkSession, folder: str) -> DataFrame:
    return reshape.daily_to_weekly(cleaned(spark, folder, "daily"))


def rollup_daily_to_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return reshape.daily_to_monthly(cleaned(spark, folder, "daily"))


# ------------------------------------------------------------------------ cleaning


def _clean_job(spark: SparkSession, folder: str, grain: str) -> DataFrame:
    root = _run_folder(spark, "cleaned")
    return publish.clean_and_write(feed(spark, folder), grain, root)


def clean_hourly_exports(spark: SparkSession, folder: str) -> DataFrame:
    return _clean_job(spark, folder, "hourly")


def clean_daily_exports(spark: SparkSession, folder: str) -> DataFrame:
    return _clean_job(spark, folder, "daily")


def clean_weekly_exports(spark: SparkSession, folder: str) -> DataFrame:
    return _clean_job(spark, folder, "weekly")


def clean_monthly_exports(spark: SparkSession, folder: str) -> DataFrame:
    return _clean_job(spark, folder, "monthly")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def cleaning_report(spark: SparkSession, folder: str) -> DataFrame:
    f = feed(spark, folder)
    return _union([cleaning.cleaning_report(f.raw(g), f.export_files, g) for g in GRAIN_ORDER])


def quarantine_bad_dates(spark: SparkSession, folder: str) -> DataFrame:
    f = feed(spark, folder)
    lines = _union([cleaning.quarantine(f.raw(g), GRAINS[g]) for g in GRAIN_ORDER])
    return publish.write_parquet(lines, _run_folder(spark, "quarantine"))


def conflicting_versions_report(spark: SparkSession, folder: str) -> DataFrame:
    f = feed(spark, folder)
    return _union([cleaning.conflicting_versions(f.raw(g), f.export_files, g) for g in GRAIN_ORDER])


def build_sales_long(spark: SparkSession, folder: str) -> DataFrame:
    return publish.build_sales_long(cleaned(spark, folder, "daily"), output_folder(spark, "published"))


def publish_category_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return publish.publish_category_dimension(feed(spark, folder).categories, output_folder(spark, "published"))


# -------------------------------------------------------------------- star schema


def fact_extract(spark: SparkSession, folder: str) -> DataFrame:
    return star.fact_extract(fact(spark, folder))


def dimension_extract(spark: SparkSession, folder: str) -> DataFrame:
    return star.dimension_extract(dimension(spark, folder))


def date_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return _calendar(spark, folder)


def _calendar(spark: SparkSession, folder: str) -> DataFrame:
    """The fact's calendar, with its year span read from the period text alone."""
    return star.calendar_for_years(spark, *_fact_year_span(spark, folder))


def star_join(spark: SparkSession, folder: str) -> DataFrame:
    return star.star_join(fact(spark, folder), _calendar(spark, folder), dimension(spark, folder))


def slice_star(spark: SparkSession, folder: str) -> DataFrame:
    return star.slice_star(
        fact(spark, folder), dimension(spark, folder), years=(2019, 2020), groups=("Heart and circulation", "Respiratory")
    )


def star_schema_export(spark: SparkSession, folder: str) -> DataFrame:
    return publish.star_schema_export(fact(spark, folder), dimension(spark, folder), output_folder(spark, "extract"), _calendar(spark, folder))


# ----------------------------------------------------------------------- measures


def measure_total_units(spark: SparkSession, folder: str) -> DataFrame:
    return measures.total_units(fact(spark, folder), dimension(spark, folder), by=("year", "drug_group"))


def measure_share(spark: SparkSession, folder: str) -> DataFrame:
    return measures.share_of_period(fact(spark, folder), dimension(spark, folder), groups=("Heart and circulation",))


def measure_prior_year(spark: SparkSession, folder: str) -> DataFrame:
    return measures.prior_year_units(fact(spark, folder), years=(2020,))


def measure_yoy(spark: SparkSession, folder: str) -> DataFrame:
    return measures.year_over_year(fact(spark, folder), dimension(spark, folder))


def measure_moving_avg(spark: SparkSession, folder: str) -> DataFrame:
    return measures.moving_avg_calendar(fact(spark, folder))


def overview_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return measures.overview_kpis(fact(spark, folder), dimension(spark, folder))


# -------------------------------------------------------------------------- outlets


def outlet_top_categories(spark: SparkSession, folder: str) -> DataFrame:
    return outlets.outlet_top_categories(fact(spark, folder), dimension(spark, folder))


def outlet_monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    return outlets.outlet_monthly_trend(fact(spark, folder))


def outlet_yoy_growth(spark: SparkSession, folder: str) -> DataFrame:
    return outlets.outlet_yoy_growth(fact(spark, folder), dimension(spark, folder))


def chain_monthly_totals(spark: SparkSession, folder: str) -> DataFrame:
    return outlets.chain_monthly_totals(fact(spark, folder), feed(spark, folder).outlets)


def region_group_share(spark: SparkSession, folder: str) -> DataFrame:
    return outlets.region_group_share(fact(spark, folder), feed(spark, folder).outlets, dimension(spark, folder))


def top_outlets(spark: SparkSession, folder: str) -> DataFrame:
    return outlets.top_outlets(fact(spark, folder), feed(spark, folder).outlets, 20)


def outlet_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    return outlets.outlet_activity_summary(cleaned(spark, folder, "daily"), feed(spark, folder).outlets)


def outlet_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return outlets.outlet_coverage_gaps(cleaned(spark, folder, "daily"))


# --------------------------------------------------------------------------- checks


def _raws(f: Feed) -> dict[str, DataFrame]:
    return {g: f.raw(g) for g in GRAIN_ORDER}


def weekly_export_check(spark: SparkSession, folder: str) -> DataFrame:
    return checks.weekly_export_check(cleaned(spark, folder, "weekly"), cleaned(spark, folder, "daily"))


def monthly_export_check(spark: SparkSession, folder: str) -> DataFrame:
    return checks.monthly_export_check(cleaned(spark, folder, "monthly"), cleaned(spark, folder, "daily"))


def hourly_daily_check(spark: SparkSession, folder: str) -> DataFrame:
    return checks.hourly_daily_check(cleaned(spark, folder, "daily"), cleaned(spark, folder, "hourly"))


def file_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    f = feed(spark, folder)
    return checks.file_reconciliation(f.export_files, _raws(f))


def late_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    f = feed(spark, folder)
    return checks.late_rows(cleaning.clean_with_provenance(f.raw("daily"), f.export_files, "daily"))


def sender_monthly_lines(spark: SparkSession, folder: str) -> DataFrame:
    f = feed(spark, folder)
    return checks.sender_monthly_lines(f.export_files, _raws(f))


# --------------------------------------------------------------------- distribution


def daily_units_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return distribution.daily_units_quantiles(fact(spark, folder))


def distinct_selling_outlets(spark: SparkSession, folder: str) -> DataFrame:
    return distribution.distinct_selling_outlets(fact(spark, folder))


# ------------------------------------------------------------------------ publishing


def publish_tables(spark: SparkSession, folder: str) -> DataFrame:
    return publish.publish_tables(feed(spark, folder), output_folder(spark, "published"))


def _published(spark: SparkSession, folder: str, published: str | None) -> str:
    """Where tables lie: `published` by an earlier job, or published now from the feed in `folder`."""
    if published is None:
        published = _run_folder(spark, "published")
        publish.publish_tables(feed(spark, folder), published)
    return published


def table_profile(spark: SparkSession, folder: str, published: str | None = None) -> DataFrame:
    """Rows, columns and dates of the tables in `published`, or of those published now."""
    return publish.table_profile(spark, _published(spark, folder, published))


def run_named_query(spark: SparkSession, folder: str, name: str = "top_categories", published: str | None = None) -> DataFrame:
    """One analysis by name over the tables in `published`, or over those published now."""
    tables = publish.read_published(spark, _published(spark, folder, published))
    return publish.run_named_query(publish.summarised(tables), name)


def compare_published_versions(spark: SparkSession, folder: str, before: str = "2020-01-01") -> DataFrame:
    """Publish the files received `before` a day, then all of them, and list what the second version adds.

    Files without an arrival time count only the second time.  Both versions stay readable.
    """
    whole, root = feed(spark, folder), _run_folder(spark, "published")
    early = whole.export_files.where(F.col("received_at") < F.lit(before).cast("timestamp_ntz")).select("source_file")
    frames = {GRAINS[g].raw_table: whole.raw(g).join(early, "source_file", "left_semi") for g in GRAIN_ORDER}
    publish.publish_tables(Feed(spark, folder, frames), root)
    publish.publish_tables(whole, root)
    publication = publish.Publication(spark, root)
    latest = publication.latest()
    return checks.added_facts(*(publication.tables(version)["sales_long"] for version in (latest - 1, latest)))


def csv_export_cleaned(spark: SparkSession, folder: str) -> DataFrame:
    return publish.csv_export_cleaned(feed(spark, folder), output_folder(spark, "csv"))


# ------------------------------------------------------------------------ incremental


def _run_folder(spark: SparkSession, kind: str) -> str:
    return output_folder(spark, kind, uuid.uuid4().hex)


def incremental_daily_ingest(spark: SparkSession, folder: str, batches: int = 4, state: str | None = None) -> DataFrame:
    """Ingest the daily files in about `batches` arrival batches, stopping once and resuming.

    The first run stops after two batches; a fresh ingest object over the same state
    then resumes from the ledger and takes the rest.  With the `state` folder of an earlier
    call only files that came since are taken.
    """
    f = feed(spark, folder)
    raw, files = f.raw("daily"), f.export_files
    root = state or _run_folder(spark, "incremental")
    n_files = incremental.landed_files(raw, files).count()
    per_batch = max(1, -(-n_files // batches))
    incremental.DailyIngest(spark, root).run(raw, files, per_batch, max_batches=2)
    resumed = incremental.DailyIngest(spark, root)
    resumed.run(raw, files, per_batch)
    table = resumed.table()
    return cleaning.clean_exports(raw, files, "daily") if table is None else table  # no lines, no files


def merge_exports_into_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Build the fact from the first files in arrival order, merge the rest in two batches,
    then merge the last batch's files again, which inserts nothing."""
    f = feed(spark, folder)
    raw, files = f.raw("daily"), f.export_files
    root = _run_folder(spark, "merge")
    n_files = incremental.landed_files(raw, files).count()
    merge = incremental.FactMerge(spark, root)
    merge.merge_batch(raw, files, max(1, (n_files * 2) // 5))
    per_batch = max(1, -(-(n_files - (n_files * 2) // 5) // 2))
    merge.merge(raw, files, per_batch)
    ledger = merge.log.ledger()
    if ledger is None:  # no lines, no files
        return reshape.wide_to_long(cleaning.clean_exports(raw, files, "daily"))
    last = ledger.agg(F.max("batch_id")).first()[0]
    merge.merge_batch(raw, files, per_batch, only_files=ledger.where(F.col("batch_id") == last))
    return merge.fact()


def scheduled_refresh(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Bring the tables published in `state` up to date, a run per year in which files came in; list what all runs added.

    Without `state` the tables start anew in a folder of their own.
    """
    state = state or _run_folder(spark, "refreshed")
    refresh.PublishedFeed(spark, state).catch_up(feed(spark, folder))
    return refresh.PublishedFeed(spark, state).history()


def monthly_demand_forecast(spark: SparkSession, folder: str, horizon: int = 3) -> DataFrame:
    return forecast.monthly_demand_forecast(fact(spark, folder), horizon)


def yoy_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Year-over-year change per category, a row per year and a column per category name."""
    dim = dimension(spark, folder)
    names = sorted({r["drug_name"] for r in dim.select("drug_name").distinct().collect()})
    return measures.yoy_matrix(fact(spark, folder), dim, None, names)


def returns_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.returns_by_category(fact(spark, folder))


def chain_yoy_growth(spark: SparkSession, folder: str) -> DataFrame:
    return outlets.chain_yoy_growth(fact(spark, folder), feed(spark, folder).outlets, dimension(spark, folder))


def outlet_seasonality(spark: SparkSession, folder: str) -> DataFrame:
    return outlets.outlet_seasonality(fact(spark, folder))


def category_weekday_profile(spark: SparkSession, folder: str) -> DataFrame:
    return reports.category_weekday_profile(fact(spark, folder), dimension(spark, folder))


def outlet_returns_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Returned against sold units per outlet and category, beside the category's usual rate."""
    return outlets.returns_rate(fact(spark, folder))


#: How many outlets sold each category in each year, and how much.
REACH_BY_YEAR = """
SELECT d.drug_name, s.year, COUNT(DISTINCT s.outlet_id) AS outlets, SUM(s.units) AS units
FROM sales_long s JOIN dim_drug d ON d.atc_code = s.atc_code
WHERE s.units > 0 GROUP BY d.drug_name, s.year
"""


def query_published_tables(spark: SparkSession, folder: str, question: str = REACH_BY_YEAR, published: str | None = None) -> DataFrame:
    """Answer SQL text or a named analysis from the tables in `published`, or from those published now."""
    return publish.ask(spark, _published(spark, folder, published), question)


def publish_landed_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Publish all tables from the CSV exports in `landing/<grain>` of the folder, beside its manifest and lookup."""
    f = feed(spark, folder)
    return publish.publish_landed_csv(f"{folder}/landing", f.export_files, f.categories, _run_folder(spark, "published"))


def publish_corrected_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a second fact that follows corrected resends, and list every figure that they change."""
    f = feed(spark, folder)
    return publish.publish_corrected_fact(f.raw("daily"), f.export_files, _run_folder(spark, "corrected"))


def refresh_checks(spark: SparkSession, folder: str, limit: float = 0.05) -> DataFrame:
    """Share of missing cells per grain, sender and measure, to be checked before publishing."""
    f = feed(spark, folder)
    return reduce(DataFrame.unionByName, (feed_checks.missing_rates(f.raw(grain), grain, limit) for grain in GRAIN_ORDER))


def seasonal_reorder_levels(spark: SparkSession, folder: str, coverage: float = 0.95) -> DataFrame:
    """Stock that covers a week's demand, per outlet, category and month of year."""
    return reorder.seasonal_reorder_levels(cleaned(spark, folder, "daily"), coverage)


def yoy_change_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Each category's yearly change, split into demand of the same outlet days and other outlet days."""
    return change_drivers.yoy_change_drivers(cleaned(spark, folder, "daily"))


def forecast_backtest(spark: SparkSession, folder: str, months: int = 6) -> DataFrame:
    """The forecast of the latest known months, made without them, beside their sales."""
    return forecast.backtest(fact(spark, folder), months)


def ingest_plain_files(spark: SparkSession, folder: str, landing: str | None = None) -> DataFrame:
    """Clean plain CSV exports of all grains: from the `landing` folder, or from the table of files that the feed holds."""
    f = feed(spark, folder)
    files = f.table("plain_files") if landing is None else landed_plain_files(spark, landing, f.export_files)
    return plain_ingest.publish_plain_files(files, _run_folder(spark, "plain"))


def refresh_rollups(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Bring the weekly and monthly tables in `state` up to date, a run per year in which files came in; list all changes.

    Without `state` the tables start anew in a folder of their own.
    """
    f = feed(spark, folder)
    return rollups.refresh_rollups(spark, state or _run_folder(spark, "rollups"), f.raw("daily"), f.export_files)


def season_trend_split(spark: SparkSession, folder: str) -> DataFrame:
    """Each category's monthly units as trend, season and rest."""
    return monthly_models.season_trend_split(fact(spark, folder))


def decline_onsets(spark: SparkSession, folder: str) -> DataFrame:
    """Months from which each category grows or shrinks at a new yearly rate."""
    return monthly_models.decline_onsets(fact(spark, folder))


def late_month_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Final units expected while a month's files still arrive, replayed for past months."""
    f = feed(spark, folder)
    days = cleaning.clean_with_provenance(f.raw("daily"), f.export_files, "daily")
    facts = days.select("date", "received_at", *MEASURES).unpivot(["date", "received_at"], list(MEASURES), "atc_code", "units")
    return monthly_models.late_month_estimates(facts)


def suspected_stockouts(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which an outlet sold nothing of a category that it usually sells, and the units that this cost."""
    f = feed(spark, folder)
    return stockouts.suspected_stockouts(cleaning.kept_lines(f.raw("daily"), f.export_files, "daily"))
