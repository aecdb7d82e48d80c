"""Plain CSV exports: every way of writing them, malformed lines, and which line counts."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest

from dispensa.plans import jobs
from dispensa.plans.plain_ingest import publish_plain_files
from dispensa.schema import MEASURES
from dispensa.sources.plain import split_lines
from tests import builders as b

FILES = "file_path string, outlet_id bigint, grain string, received_at timestamp_ntz, body string"
HEAD = "datum," + ",".join(MEASURES)
JAN, FEB = dt.datetime(2019, 1, 5), dt.datetime(2019, 2, 5)


def _line(day: str, *units) -> str:
    return ",".join([day, *map(str, units), *["0"] * (len(MEASURES) - len(units))])


def test_good_lines_are_cleaned_and_others_set_aside(spark, scratch):
    # Files made up for the test, with faults that senders make.
    turned = "\r\n".join(["﻿" + ",".join(['"Weekday Name"', *reversed(MEASURES), "datum"]), "", ",".join(['"Monday"', *["1"] * 9, '"7.5"', '"1/7/2019"']), "  "])
    broken = "\n".join([HEAD, _line("1/8/2019", "1,5"), _line("2/30/2019", 1), _line("1/9/2019", "#REF!"), "1/10/2019,4", _line("1/11/2019", "NA", "nan", "", "NULL", -2), _line("1/11/2019", 9)])
    files = [
        ("plain/b.csv", 1, "daily", FEB, turned), ("plain/a.csv", 1, "daily", None, f"{HEAD}\n{_line('01/07/2019', 99)}"),
        ("plain/c.csv", 2, "daily", JAN, broken), ("plain/h.csv", 2, "hourly", JAN, f"{HEAD}\r{_line('1/7/2019 14:00', '1e1')}\r{_line('1/7/2019', 1)}"),
        ("plain/m.csv", 2, "monthly", JAN, f"{HEAD}\n{_line('2019-01-31', '.5', '3.', '+4')}"), ("plain/w.csv", 2, "weekly", JAN, HEAD),
    ]
    got = {(r["grain"], r["outlet_id"], r["date"]): [r[m] for m in MEASURES[:5]] for r in publish_plain_files(spark.createDataFrame(files, FILES), scratch).collect()}
    assert got == {
        ("daily", 1, dt.datetime(2019, 1, 7)): [7.5, 1, 1, 1, 1], ("daily", 2, dt.datetime(2019, 1, 10)): [4, 0, 0, 0, 0],
        ("daily", 2, dt.datetime(2019, 1, 11)): [0, 0, 0, 0, -2], ("hourly", 2, dt.datetime(2019, 1, 7, 14)): [10, 0, 0, 0, 0],
        ("monthly", 2, dt.datetime(2019, 1, 31)): [0.5, 3, 4, 0, 0],
    }
    aside = {(r["source_file"], r["line_no"]): (r["fault"], r["line"]) for r in spark.read.parquet(f"{scratch}/quarantine").collect()}
    assert {place: fault for place, (fault, _) in aside.items()} == {
        ("plain/c.csv", 1): "too many fields", ("plain/c.csv", 2): "no date", ("plain/c.csv", 3): "no number", ("plain/h.csv", 2): "no date",
    }
    assert aside["plain/c.csv", 1][1] == _line("1/8/2019", "1,5")
    assert spark.read.parquet(f"{scratch}/sales_weekly").count() == 0


def test_files_without_a_needed_column_fail():
    for body in ("", "\n \n", HEAD.replace("datum", "date"), HEAD.removesuffix(",D07AC")):
        with pytest.raises(ValueError, match="x.csv"):
            list(split_lines(body, ("datum", *MEASURES), "x.csv"))


def test_quoted_line_breaks_stay_in_their_line():
    (row,) = split_lines('a,b\n"x\ny",2\n', ("b", "a"), "x.csv")
    assert row == (1, '"x\ny",2', False, "2", "x\ny")


def test_files_of_a_landing_folder_equal_the_table(spark, sf0001, scratch):
    table = spark.read.parquet(f"{sf0001}/plain_files.parquet")
    rows = table.collect()
    for r in rows:
        path = Path(scratch, "landing", r["file_path"])
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(r["body"], newline="")
    b.files(spark, [(r["file_path"], r["outlet_id"], r["grain"], "", r["received_at"] and str(r["received_at"])) for r in rows]).write.parquet(f"{scratch}/export_files.parquet")
    want, got = jobs.ingest_plain_files(spark, sf0001), jobs.ingest_plain_files(spark, scratch, landing=f"{scratch}/landing")
    assert want.count() == got.count() > 0 and want.exceptAll(got).isEmpty()
