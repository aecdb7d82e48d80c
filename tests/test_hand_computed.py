"""Reports and exports on a small made-up feed, against values worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from dispensa.operators import analytics, cleaning, outlets, reports, reshape
from dispensa.plans import publish
from dispensa.schema import GRAIN_ORDER, GRAINS
from dispensa.sources.csv import read_csv
from dispensa.sources.tables import Feed
from tests import builders as b

DAY = dt.date.fromisoformat
MONDAY, SATURDAY, SUNDAY = 1, 6, 7
DIM = [("A02BC", "Antacids", "Gut"), ("A10BA", "Antidiabetics", "Blood")]


def _rows(table):
    return {tuple(r) for r in table.collect()}


@pytest.fixture
def feed(spark):
    """6 January 2014 is a Monday."""
    lines = {
        "hourly": [
            ("h.csv", 1, 1, "1/6/2014 8:00", {"A02BC": 2.0, "A10BA": 1.0}), ("h.csv", 2, 1, "1/6/2014 9:00", {"A02BC": 3.0, "A10BA": 1.0}),
            ("h.csv", 3, 2, "1/6/2014 9:00", {"A02BC": 5.0}), ("h.csv", 4, 1, "1/12/2014 9:00", {"A02BC": -1.0}), ("h.csv", 5, 1, "1/12/2014 25:00", {"A02BC": 99.0}),
        ],
        "daily": [("d.csv", 1, 1, "1/6/2014", {"A02BC": 5.0}), ("late.csv", 1, 1, "1/7/2014", {"A02BC": 4.0}), ("late.csv", 2, 1, "1/6/2014", {"A02BC": 9.0}), ("none.csv", 1, 1, "1/8/2014", {})],
        "weekly": [("w.csv", 1, 1, "1/12/2014", {"A02BC": 9.0})],
        "monthly": [("m.csv", 1, 1, "2014-01-31", {"A02BC": 9.0})],
    }
    listed = [("h.csv", 1, "hourly", "M/d/yyyy H:mm", "2014-02-01 10:00"), ("d.csv", 1, "daily", "M/d/yyyy", "2014-02-10 10:00"), ("late.csv", 1, "daily", "M/d/yyyy", "2014-02-12 10:00")]
    frames = {GRAINS[g].raw_table: b.raw_lines(spark, g, lines[g]) for g in GRAIN_ORDER}
    return Feed(spark, frames={**frames, "export_files": b.files(spark, listed), "atc_categories": b.dim(spark, DIM)})


def test_hours_by_weekday_by_category_and_by_day(feed):
    hourly = cleaning.clean_exports(feed.raw("hourly"), feed.export_files, "hourly")
    profile = {(r["weekday"], r["hour"]): (r["units"], r["outlet_hours"], r["units_per_outlet_hour"]) for r in reports.weekday_hour_profile(hourly).collect()}
    assert profile == {(MONDAY, 8): (3, 1, 3), (MONDAY, 9): (9, 2, 4.5), (SUNDAY, 9): (-1, 1, -1)}
    peaks = {r["atc_code"]: tuple(r)[1:] for r in reports.hourly_category_peak(hourly).collect()}
    assert peaks["A02BC"] == (9, 7, pytest.approx(7 / 9)) and peaks["A10BA"] == (8, 1, 0.5)
    days = {(r["outlet_id"], r["date"]): (r["A02BC"], r["A10BA"]) for r in reshape.hourly_to_daily(hourly).collect()}
    assert days == {(1, DAY("2014-01-06")): (5, 2), (2, DAY("2014-01-06")): (5, 0), (1, DAY("2014-01-12")): (-1, 0)}


def test_growth_per_outlet_and_chain_skips_missing_years_and_late_months(spark):
    rows = [
        (1, "2016-03-01", "A02BC", 10), (1, "2018-03-01", "A02BC", 15), (1, "2018-11-01", "A02BC", 900),
        (2, "2016-10-31", "A02BC", 30), (2, "2018-01-01", "A02BC", 15), (3, "2018-01-01", "A02BC", 4), (3, "2016-01-01", "X", 4), (3, "2017-01-01", "X", 4),
    ]
    fact, dim = b.fact(spark, rows), b.dim(spark, DIM)
    assert _rows(outlets.outlet_yoy_growth(fact, dim)) == {(1, "Antacids", 2018, 15, 10, 50), (2, "Antacids", 2018, 15, 30, -50)}
    opened = DAY("2010-01-01")
    register = spark.createDataFrame([(1, "O1", "One", "C", "N", opened, None), (2, "O2", "Two", "C", "N", opened, None)], b.OUTLETS)
    assert _rows(outlets.chain_yoy_growth(fact, register, dim)) == {("C", "Antacids", 2018, 30, 40, -25)}


def test_returns_and_weekdays_per_category(spark):
    fact = b.fact(spark, [(1, "2014-01-06", "A02BC", 6), (2, "2014-01-13", "A02BC", 3), (1, "2014-01-12", "A02BC", -1), (1, "2014-02-01", "A10BA", -2), (1, "2014-01-06", "X", 5)])
    january, february = DAY("2014-01-01"), DAY("2014-02-01")
    assert _rows(analytics.returns_by_category(fact)) == {("A02BC", january, 1, 1, 9, 1 / 9), ("A10BA", february, 2, 1, 0, None), ("X", january, 0, 0, 5, 0)}
    shares = {tuple(r)[:3]: r["share_of_week"] for r in reports.category_weekday_profile(fact, b.dim(spark, DIM)).collect()}
    assert shares == {("Antacids", MONDAY, 9): 9 / 8, ("Antacids", SUNDAY, -1): -1 / 8, ("Antidiabetics", SATURDAY, -2): 1}


def test_published_tables_are_profiled_and_exported(spark, feed, scratch):
    publish.publish_tables(feed, f"{scratch}/tables")
    tables = publish.read_published(spark, f"{scratch}/tables")
    profile = {r["table_name"]: tuple(r)[1:] for r in publish.table_profile(spark, f"{scratch}/tables").collect()}
    assert profile["sales_hourly"] == (4, 18, DAY("2014-01-06"), DAY("2014-01-12"))
    assert profile["sales_daily"] == (3, 17, DAY("2014-01-06"), DAY("2014-01-08"))
    assert profile["sales_long"] == (30, 6, DAY("2014-01-06"), DAY("2014-01-08")) and profile["dim_drug"] == (2, 3, None, None)

    counts = _rows(publish.csv_export_cleaned(feed, f"{scratch}/csv"))
    assert counts == {("sales_hourly", 4), ("sales_daily", 3), ("sales_weekly", 1), ("sales_monthly", 1), ("sales_long", 30), ("drug_categories", 2)}
    assert _rows(read_csv(spark, f"{scratch}/csv/sales_daily", tables["sales_daily"].schema)) == _rows(tables["sales_daily"])
