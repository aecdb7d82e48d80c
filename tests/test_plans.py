"""Plan checks: the physical plans are the ones meant for a large cluster."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dispensa.operators import cleaning
from dispensa.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udfs_and_no_full_scans(spark, sf001):
    for name in ("top_categories", "monthly_trend", "yoy_growth", "clean_hourly_exports", "weekday_hour_profile",
                 "hourly_daily_check", "outlet_top_categories", "overview_kpis", "sender_monthly_lines"):
        df = getattr(jobs, name)(spark, sf001) if not name.startswith("clean_") else jobs.cleaned(spark, sf001, "hourly")
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(jobs.top_categories(spark, sf001))
    assert "sent_year" not in plan and "weekday_name" not in plan and "sender" not in plan


def test_dimension_joins_totals_and_not_the_fact(spark, sf001):
    plan = _plan(jobs.top_categories(spark, sf001))
    places = [plan.index(part) for part in ("BroadcastHashJoin [atc_code", "HashAggregate(keys=[atc_code", "Expand")]
    assert places == sorted(places)


def test_dedup_limits_each_key_before_the_shuffle(spark, sf001):
    plan = _plan(jobs.cleaned(spark, sf001, "daily"))
    assert "WindowGroupLimit" in plan


def test_stockouts_window_days_and_not_cells(spark, sf0001):
    plan = _plan(jobs.suspected_stockouts(spark, sf0001))
    assert plan.index("Expand") < plan.index("Window [")  # plans print from the result down


@pytest.mark.parametrize("name", ["cleaning_report", "conflicting_versions_report"])
def test_versions_are_counted_without_their_values(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    grouped = [line for line in plan.splitlines() if "Aggregate(key" in line and "[outlet_id" in line]
    assert grouped and not any("A02BC" in line.split("functions=")[0] for line in grouped)


def test_cleaning_in_one_pass_sends_each_line_once(spark, sf0001):
    feed = jobs.feed(spark, sf0001)
    plan = _plan(cleaning.sorted_lines(feed.raw("daily"), feed.export_files, "daily"))
    assert plan.count("Exchange hashpartitioning(outlet_id") == 1


def _reading_tasks(df) -> list[str]:
    """The steps of the tasks that read raw lines and deal them by outlet."""
    plan = _plan(df)
    assert "Exchange hashpartitioning(outlet_id" in plan
    return plan[plan.rindex("Exchange hashpartitioning(outlet_id"):].splitlines()[1:]


@pytest.mark.parametrize("name", ["hourly_category_peak", "hourly_daily_check", "rollup_hourly_to_daily", "weekday_hour_profile", "cleaning_report"])
def test_tasks_that_read_lines_do_not_hold_them(spark, sf0001, name):
    steps = _reading_tasks(getattr(jobs, name)(spark, sf0001))
    assert not any(held in step for step in steps for held in ("Sort [", "WindowGroupLimit", "Aggregate(keys=[outlet_id", "Aggregate(key=[outlet_id"))


def test_one_pass_cleaning_holds_no_lines_where_it_reads_them(spark, sf0001):
    feed = jobs.feed(spark, sf0001)
    steps = _reading_tasks(cleaning.sorted_lines(feed.raw("hourly"), feed.export_files, "hourly"))
    assert not any(held in step for step in steps for held in ("Sort [", "Aggregate(keys=[outlet_id", "Aggregate(key=[outlet_id"))


@pytest.mark.parametrize("name", ["hourly_daily_check", "rollup_hourly_to_daily", "weekday_hour_profile", "cleaning_report"])
def test_more_files_are_compared_by_more_tasks(spark, sf0001, monkeypatch, name):
    files = jobs.feed(spark, sf0001).export_files.where("grain = 'hourly'").count()
    monkeypatch.setattr(cleaning, "FILES_PER_TASK", 1)
    assert files > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert f", {files}), REPARTITION_BY_NUM" in _plan(getattr(jobs, name)(spark, sf0001))


WRITERS = {
    "clean_hourly_exports", "clean_daily_exports", "clean_weekly_exports", "clean_monthly_exports",
    "publish_tables", "publish_category_dimension", "build_sales_long", "csv_export_cleaned",
    "star_schema_export", "incremental_daily_ingest", "merge_exports_into_fact", "quarantine_bad_dates",
    "table_profile", "run_named_query", "query_published_tables", "scheduled_refresh",
    "publish_landed_exports", "publish_corrected_fact", "compare_published_versions",
    "ingest_plain_files", "refresh_rollups",
}


def test_no_cross_joins_or_python_rows_in_any_analysis(spark, sf0001):
    from dispensa.__main__ import job_names

    for name in job_names():
        if name in WRITERS:
            continue
        plan = _plan(getattr(jobs, name)(spark, sf0001))
        for banned in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
            assert banned not in plan, (name, banned)


@pytest.fixture
def long_manifest(spark, monkeypatch):
    """As if the manifest were too long to be sent to every task."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    monkeypatch.setattr(cleaning, "FILES_SENT_WHOLE", 0, raising=False)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


@pytest.mark.parametrize("clean", [cleaning.clean_exports, cleaning.sorted_lines, cleaning.kept_lines])
def test_lines_move_once_even_if_the_manifest_is_long(spark, sf0001, long_manifest, clean):
    feed = jobs.feed(spark, sf0001)
    steps = _plan(clean(feed.raw("hourly"), feed.export_files, "hourly")).splitlines()
    assert sum("Exchange" in step and "A02BC" in below for step, below in zip(steps, steps[1:])) == 1


@pytest.mark.parametrize("grain", ["daily", "monthly"])
def test_a_long_manifest_changes_no_row(spark, sf0001, monkeypatch, grain):
    feed = jobs.feed(spark, sf0001)
    # Made-up lines without an outlet, in files that arrived in the opposite order of their names.
    names = [r[0] for r in feed.export_files.where(f"grain = '{grain}'").orderBy(F.desc("received_at")).select("source_file").take(2)]
    nameless = feed.raw(grain).where(F.col("source_file").isin(names)).withColumns({"outlet_id": F.lit(None).cast("long"), "datum": F.lit("2019-03-07" if grain == "monthly" else "3/7/2019")})
    raw = feed.raw(grain).unionByName(nameless)

    def results():
        frames = [f(raw, feed.export_files, grain) for f in (cleaning.clean_with_provenance, cleaning.sorted_lines, cleaning.conflicting_versions, cleaning.kept_lines)]
        return [sorted(map(repr, frame.collect())) for frame in frames]

    short = results()
    monkeypatch.setattr(cleaning, "FILES_SENT_WHOLE", 0)
    assert results() == short and len(short[0]) > 1
