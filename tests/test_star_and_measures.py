"""Calendar, star join, slicers and dashboard measures on hand-built facts."""

from __future__ import annotations

import datetime as dt

import pytest

from dispensa.operators import measures, reshape
from tests import builders as b

DIM = [("A", "Alpha", "G1"), ("B", "Beta", "G2")]


def test_share_ignores_the_group_slicer(spark):
    fact = b.fact(spark, [(1, "2014-03-05", "A", 30), (1, "2014-03-05", "B", 70)])
    rows = measures.share_of_period(fact, b.dim(spark, DIM), groups=("G1",)).collect()
    assert [(r["drug_name"], r["share"]) for r in rows] == [("Alpha", pytest.approx(0.3))]


def test_total_units_and_overview(spark):
    fact = b.fact(spark, [(1, "2014-05-05", "A", 10), (1, "2015-05-05", "X", 5), (2, "2015-06-05", "B", 1)])
    dim = b.dim(spark, DIM + [("H", "Eta", "G3")])
    totals = {(r["year"], r["drug_group"]): r["units"] for r in measures.total_units(fact, dim).collect()}
    assert totals == {(2014, "G1"): 10.0, (2015, None): 5.0, (2015, "G2"): 1.0}
    k = measures.overview_kpis(fact, dim).first()
    assert (k["total_units"], k["n_categories"], k["fact_rows"], k["n_years"]) == (16.0, 3, 3, 2)
    assert k["first_date"] == dt.date(2014, 5, 5) and k["last_date"] == dt.date(2015, 6, 5)
    assert k["top_share"] == pytest.approx(10 / 16)
    empty = measures.overview_kpis(b.fact(spark, []), dim).first()
    assert empty["total_units"] is None and empty["fact_rows"] == 0 and empty["n_years"] == 0


def test_week_and_month_labels(spark):
    from pyspark.sql import functions as F

    daily = b.fact(spark, [(1, "2014-01-05", "A", 1), (1, "2014-01-06", "A", 2)]).select(
        "outlet_id", "date", F.col("units").alias("A02BC")
    )
    weeks = sorted((r["date"], r["A02BC"]) for r in reshape.daily_to_weekly(daily, ("A02BC",)).collect())
    assert weeks == [(dt.date(2014, 1, 5), 1.0), (dt.date(2014, 1, 12), 2.0)]
    months = [(r["date"], r["A02BC"]) for r in reshape.daily_to_monthly(daily, ("A02BC",)).collect()]
    assert months == [(dt.date(2014, 1, 31), 3.0)]


def test_total_units_under_slicers(spark):
    fact = b.fact(spark, [(1, "2014-05-05", "A", 10), (1, "2015-05-05", "A", 5), (1, "2015-05-05", "B", 1),
                          (1, "2015-06-05", "X", 7)])
    got = {r["drug_group"]: r["units"] for r in measures.total_units(fact, b.dim(spark, DIM), ("drug_group",),
                                                                      years=(2015,), groups=("G1",)).collect()}
    assert got == {"G1": 5.0}
