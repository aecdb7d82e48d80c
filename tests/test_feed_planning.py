"""Corrections, reorder levels, change drivers, feed checks, the backtest and CSV round trips on small hand-built feeds."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest

from dispensa.operators import change_drivers, corrections, feed_checks, forecast, reorder
from dispensa.plans import publish
from dispensa.schema import GRAIN_ORDER, GRAINS
from dispensa.sources.csv import read_csv, write_csv
from dispensa.sources.landing import EXTRA_COLUMNS, read_collected_csv
from tests import builders as b

CODES = ("A02BC", "A10BA")


def _daily(spark, rows):
    return spark.createDataFrame([(o, dt.date.fromisoformat(d), float(x), float(y)) for o, d, x, y in rows], "outlet_id long, date date, A02BC double, A10BA double")


def test_the_latest_file_corrects_and_its_first_line_counts(spark, scratch):
    raw = b.raw_lines(spark, "daily", [
        ("a.csv", 1, 1, "1/6/2014", {"A02BC": 1.0}),
        ("a_resend.csv", 1, 1, "1/6/2014", {"A02BC": 2.0, "A10BA": None}),
        ("a_resend.csv", 2, 1, "1/6/2014", {"A02BC": 3.0}),
        ("unlisted.csv", 1, 1, "1/6/2014", {"A02BC": 9.0}),
        ("a.csv", 2, 1, "1/7/2014", {"A02BC": 5.0}),
        ("a_resend.csv", 3, 1, "1/7/2014", {"A02BC": 5.0000001}),
        ("unlisted.csv", 2, 1, "1/8/2014", {"A02BC": 4.0}),
    ])
    files = b.files(spark, [("a.csv", 1, "daily", "M/d/yyyy", "2014-02-01 10:00"), ("a_resend.csv", 1, "daily", "M/d/yyyy", "2014-03-01 10:00")])
    published = publish.write_parquet(spark.range(3), f"{scratch}/sales_long")
    changes = publish.publish_corrected_fact(raw, files, scratch).collect()
    assert [tuple(r) for r in changes] == [(1, dt.date(2014, 1, 6), "A02BC", 1.0, 2.0, "a_resend.csv")]
    assert published.count() == 3
    assert spark.read.parquet(f"{scratch}/sales_long_corrected").count() == 3 * 10
    assert corrections.latest_lines(raw.limit(0), files).count() == 0


def test_reorder_level_covers_nineteen_weeks_of_twenty(spark):
    # Days 1 to 26 give 20 weeks that end in the month; the gap after them gives none.
    rows = [(1, f"2019-03-{d:02}", d, -1) for d in range(1, 27)] + [(1, f"2019-03-{d}", 99, 0) for d in (28, 29, 30)]
    out = {r["atc_code"]: r for r in reorder.seasonal_reorder_levels(_daily(spark, rows), measures=CODES).collect()}
    demands = sorted(sum(range(d - 6, d + 1)) for d in range(7, 27))
    assert (out["A02BC"]["month"], out["A02BC"]["weeks"], out["A02BC"]["reorder_level"]) == (3, 20, demands[18])
    assert out["A02BC"]["mean_week_units"] == pytest.approx(sum(demands) / 20)
    assert out["A10BA"]["reorder_level"] == -7


def test_yearly_change_splits_into_same_and_other_days(spark):
    rows = [
        (1, "2018-03-01", 10, 0), (1, "2019-03-01", 14, 0),  # reported in both years
        (1, "2018-04-01", 5, 0),                            # lost
        (2, "2019-03-01", 7, 0),                            # gained
        (2, "2018-09-01", 3, 0),                            # not reached yet: the feed ends in August
        (1, "2019-08-01", 1, 0), (1, "2018-12-01", 50, 0),  # gained; after the compared months
    ]
    out = [tuple(r) for r in change_drivers.yoy_change_drivers(_daily(spark, rows), measures=("A02BC",)).collect()]
    assert out == [("A02BC", 2019, 14.0, 10.0, 8.0, 5.0, 3.0, 40.0)]


def test_missing_cells_are_counted_and_wrong_tables_fail(spark):
    raw = b.raw_lines(spark, "weekly", [("w.csv", 1, 1, "1/12/2014", {"A02BC": None}), ("w.csv", 2, 1, "junk", {"A02BC": float("nan")}), ("w.csv", 3, 1, "1/26/2014", {"A02BC": -1.0})])
    out = {r["atc_code"]: r for r in feed_checks.missing_rates(raw, "weekly").collect()}
    assert (out["A02BC"]["lines"], out["A02BC"]["missing"], out["A02BC"]["passed"]) == (3, 2, False)
    assert len(out) == 10 and out["D07AC"]["missing_rate"] == 0 and out["D07AC"]["passed"]
    for wrong in (raw.drop("datum"), raw.withColumn("A02BC", raw["A02BC"].cast("string")), raw.limit(0)):
        with pytest.raises(ValueError, match="raw_weekly"):
            feed_checks.missing_rates(wrong, "weekly")


def test_backtest_sees_nothing_of_the_held_out_months(spark):
    # Made-up: A sells 100 a month with a gap, then 300; B stopped long ago.  The last month is partial.
    months = [(2017 + i // 12, i % 12 + 1) for i in range(31)]
    rows = [(1, f"{y}-{m:02}-28", "A", 100 if i < 24 else 300) for i, (y, m) in enumerate(months) if i not in (20, 21, 22)]
    rows += [(1, "2017-02-01", "B", 8)]
    out = {(r["atc_code"], r["month"]): r for r in forecast.backtest(b.fact(spark, rows)).collect()}
    assert {m for _, m in out} == {dt.date(2019, m, 1) for m in range(1, 7)} and len(out) == 12
    first, lost = out["A", dt.date(2019, 1, 1)], out["B", dt.date(2019, 2, 1)]
    assert (first["actual_units"], first["last_year_units"], first["forecast_units"], first["beats_last_year"]) == (300, 100, 100, False)
    assert (lost["actual_units"], lost["last_year_units"], lost["forecast_units"], lost["beats_last_year"]) == (0, None, 8, None)
    assert forecast.backtest(b.fact(spark, [])).count() == 0


@pytest.mark.parametrize("grain", GRAIN_ORDER)
def test_collected_csv_keeps_every_value(spark, scratch, grain):
    # Deliberately awkward texts and numbers, made up for the test.
    odd = ["", " ", " 1/6/2014 ", 'a "quoted", text', "two\nlines", "cr\r\nlf", "cr\ronly", "back\\slash\\", "'", '"', "null", "NaN", "#"]
    extra = [[2014, 1, None, text] for text in [None, *odd[1:]]] if GRAINS[grain].keeps_weekday else [[]] * len(odd)
    raw = b.raw_lines(spark, grain, [(f"f,{i}.csv", i, i, text, {"A02BC": 0.1 + 0.2, "A10BA": None, "C07AB": float("nan"), "D07AC": 1e-300}, tail) for i, (text, tail) in enumerate(zip(odd, extra))])
    lines = raw.drop("sender")
    write_csv(lines.withColumnsRenamed({new: old for old, new in EXTRA_COLUMNS.items()}), f"{scratch}/{grain}")
    back = read_collected_csv(spark, f"{scratch}/{grain}", grain)
    assert back.columns == lines.columns
    assert sorted(map(repr, back.collect())) == sorted(map(repr, lines.collect()))
    write_csv(lines.drop("D07AC"), f"{scratch}/short")
    with pytest.raises(Exception, match="(?i)header"):
        read_collected_csv(spark, f"{scratch}/short", grain).collect()


def test_csv_parts_stay_small(spark, scratch):
    days = spark.range(0, 10, 1, 1)
    assert write_csv(days, f"{scratch}/days", rows_per_file=4) == 10
    assert len(list(Path(f"{scratch}/days").glob("part-*"))) == 3
    assert read_csv(spark, f"{scratch}/days", days.schema).exceptAll(days).count() == 0
