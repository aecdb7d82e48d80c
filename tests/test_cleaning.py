"""Cleaning on hand-built export lines: parsing, fill, first-in-file-order, the report."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from dispensa.functions.dates import parse_pattern
from dispensa.operators import cleaning
from dispensa.schema import GRAINS
from tests import builders as b

NAN = float("nan")


def _daily_case(spark):
    # Made-up export lines: repeats, a correction, a resend, a late file, bad dates, holes.
    lines = b.raw_lines(spark, "daily", [
        ("d/a.csv", 1, 7, "1/3/2014", {"A02BC": 2.0, "A10BA": None}, (2014, 1, 276, "Friday")),
        ("d/a.csv", 2, 7, "1/2/2014", {"A02BC": 1.0, "A10BA": 5.0}, (2014, 1, 248, "Thursday")),
        ("d/a.csv", 3, 7, "1/3/2014", {"A02BC": 2.0, "A10BA": 0.0}, (2014, 1, 999, "Friday")),
        ("d/a.csv", 4, 7, "1/2/2014", {"A02BC": 9.0, "A10BA": 9.0}, (2014, 1, 248, "Thursday")),
        ("d/a.csv", 5, 7, "1/12/2014", {"A02BC": None, "A10BA": NAN}, (1999, 7, 276, "Sunday")),
        ("d/a.csv", 6, 7, "2/30/2014", {"A02BC": 4.0}, (2014, 2, 1, "Sunday")),
        ("d/a.csv", 7, 7, "", {"A02BC": 4.0}, (2014, 2, 1, None)),
        # an earlier-arriving file wins even though its name sorts later
        ("d/z.csv", 1, 7, "01/05/2014", {"A02BC": 3.0}, (2014, 1, 1, "Sunday")),
        ("d/b.csv", 1, 7, "1/5/2014", {"A02BC": 8.0}, (2014, 1, 1, "Sunday")),
        # an unlisted file comes after every listed one
        ("d/0.csv", 1, 7, "1/6/2014", {"A02BC": 6.0}, (2014, 1, 1, "Monday")),
        ("d/b.csv", 2, 7, "1/6/2014", {"A02BC": 5.0}, (2014, 1, 1, "Monday")),
        # another outlet, negative value kept
        ("d/b.csv", 3, 8, "1/6/2014", {"A02BC": -1.0}, (2014, 1, 1, "Monday")),
    ])
    files = b.files(spark, [
        ("d/a.csv", 7, "daily", "M/d/yyyy", "2014-02-01 10:00"),
        ("d/z.csv", 7, "daily", "M/d/yyyy", "2014-02-02 10:00"),
        ("d/b.csv", 7, "daily", "M/d/yyyy", "2014-02-03 10:00"),
    ])
    return lines, files


def test_parse_patterns(spark):
    rows = [
        ("M/d/yyyy", "3/7/2019", dt.date(2019, 3, 7)),
        ("M/d/yyyy", "03/07/2019", dt.date(2019, 3, 7)),
        ("M/d/yyyy", "2/30/2018", None),
        ("M/d/yyyy", "13/45/2019", None),
        ("M/d/yyyy", "", None),
        ("M/d/yyyy", "n/a", None),
        ("M/d/yyyy", "#VALUE!", None),
        ("M/d/yyyy", "003/7/2019", None),
        ("M/d/yyyy", " 3/7/2019", None),
        ("M/d/yyyy", "2/29/2020", dt.date(2020, 2, 29)),
        ("yyyy-MM-dd", "2019-3-31", dt.date(2019, 3, 31)),
        ("yyyy-MM-dd", "2019-02-29", None),
        ("M/d/yyyy H:mm", "03/07/2019 09:00", dt.datetime(2019, 3, 7, 9, 0)),
        ("M/d/yyyy H:mm", "3/7/2019 24:00", None),
        ("M/d/yyyy H:mm", "3/7/2019", None),
    ]
    df = spark.createDataFrame([(p, t) for p, t, _ in rows], "p string, t string")
    for pattern, text, expected in rows:
        got = df.where((F.col("p") == pattern) & (F.col("t") == text)).select(
            parse_pattern(F.col("t"), pattern).alias("v")
        ).first()["v"]
        assert got == expected, (pattern, text, got)


def test_clean_keeps_first_line_in_file_order(spark):
    lines, files = _daily_case(spark)
    out = {
        (r["outlet_id"], r["date"]): r
        for r in cleaning.clean_exports(lines, files, "daily").collect()
    }
    assert set(out) == {
        (7, dt.date(2014, 1, 2)), (7, dt.date(2014, 1, 3)), (7, dt.date(2014, 1, 12)),
        (7, dt.date(2014, 1, 5)), (7, dt.date(2014, 1, 6)), (8, dt.date(2014, 1, 6)),
    }
    assert (out[(7, dt.date(2014, 1, 2))]["A02BC"], out[(7, dt.date(2014, 1, 2))]["A10BA"]) == (1.0, 5.0)
    assert (out[(7, dt.date(2014, 1, 3))]["A02BC"], out[(7, dt.date(2014, 1, 3))]["A10BA"]) == (2.0, 0.0)
    assert (out[(7, dt.date(2014, 1, 12))]["A02BC"], out[(7, dt.date(2014, 1, 12))]["A10BA"]) == (0.0, 0.0)
    assert out[(7, dt.date(2014, 1, 5))]["A02BC"] == 3.0
    assert out[(7, dt.date(2014, 1, 6))]["A02BC"] == 5.0
    assert out[(8, dt.date(2014, 1, 6))]["A02BC"] == -1.0
    row = out[(7, dt.date(2014, 1, 12))]
    assert (row["year"], row["month"], row["month_name"], row["quarter"], row["weekday"]) == (
        2014, 1, "Jan", 1, "Sunday"
    )


def test_cleaning_report_counts_and_law(spark):
    lines, files = _daily_case(spark)
    r = cleaning.cleaning_report(lines, files, "daily").first().asDict()
    assert r["rows_in"] == 12
    assert r["rows_quarantined"] == 2
    assert r["cells_filled"] == 3
    # 1/3 lines 1 and 3 differ only in the dropped sent_hour and NULL-vs-0: one duplicate row.
    assert r["dupe_rows"] == 1
    # 1/2 (two versions), 1/5 (two files), 1/6 outlet 7 (two files): three duplicate dates.
    assert r["dupe_dates"] == 3
    assert r["rows_out"] == 6
    assert r["rows_in"] == r["rows_out"] + r["rows_quarantined"] + r["dupe_rows"] + r["dupe_dates"]


def test_quarantine_and_conflicts(spark):
    lines, files = _daily_case(spark)
    bad = {(r["source_file"], r["line_no"]) for r in cleaning.quarantine(lines, GRAINS["daily"]).collect()}
    assert bad == {("d/a.csv", 6), ("d/a.csv", 7)}
    conflicts = {
        (r["outlet_id"], r["period"]): r for r in cleaning.conflicting_versions(lines, files, "daily").collect()
    }
    key = (7, dt.datetime(2014, 1, 5))
    assert conflicts[key]["kept_file"] == "d/z.csv" and conflicts[key]["kept_line"] == 1
    assert conflicts[(7, dt.datetime(2014, 1, 2))]["n_versions"] == 2
    assert (7, dt.datetime(2014, 1, 3)) not in conflicts


def test_hourly_clean_keeps_hour_column(spark):
    lines = b.raw_lines(spark, "hourly", [
        ("h/a.csv", 1, 1, "3/7/2019 9:00", {"A02BC": 1.0}, (2019, 3, 9, "Thursday")),
        ("h/a.csv", 2, 1, "03/07/2019 09:00", {"A02BC": 7.0}, (2019, 3, 9, "Thursday")),
        ("h/a.csv", 3, 1, "3/7/2019 10:00", {"A02BC": NAN}, (2019, 3, None, None)),
    ])
    files = b.files(spark, [("h/a.csv", 1, "hourly", "M/d/yyyy H:mm", None)])
    rows = sorted(cleaning.clean_exports(lines, files, "hourly").collect(), key=lambda r: r["date"])
    assert [(r["date"].hour, r["A02BC"], r["Hour"], r["weekday"]) for r in rows] == [
        (9, 1.0, 9, "Thursday"), (10, 0.0, None, None)
    ]
    assert not math.isnan(rows[1]["A02BC"])
