"""Per-outlet views and feed checks on hand-built inputs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dispensa.operators import distribution, outlets
from tests import builders as b

DIM = [("A", "Alpha", "G1"), ("B", "Beta", "G2")]


def _register(spark):
    return spark.createDataFrame(
        [(1, "PH1", "One", "CH01", "Capital ", dt.date(2010, 1, 1), None),
         (2, "PH2", "Two", None, "capital", dt.date(2010, 1, 1), None),
         (3, "PH3", "Three", "CH01", None, dt.date(2010, 1, 1), None)],
        b.OUTLETS,
    )


def test_chain_and_region_groups(spark):
    fact = b.fact(spark, [(1, "2014-05-05", "A", 10), (2, "2014-05-06", "B", 5), (3, "2014-05-06", "X", 1),
                          (9, "2014-05-07", "A", 4), (1, "2014-05-07", "B", 1)])
    chains = {r["chain"]: (r["units"], r["outlets"]) for r in outlets.chain_monthly_totals(fact, _register(spark)).collect()}
    assert chains == {"CH01": (12.0, 2), "independent": (5.0, 1), "unregistered": (4.0, 1)}
    regions = {(r["region"], r["drug_group"]): r["share"]
               for r in outlets.region_group_share(fact, _register(spark), b.dim(spark, DIM)).collect()}
    assert regions[("capital", "G1")] == pytest.approx(10 / 16)
    assert regions[("unknown", None)] == 1.0 and regions[("unregistered", "G1")] == 1.0


def test_top_outlets_keep_ties(spark):
    rows = [(i, "2014-05-05", "A", 100 - i) for i in range(1, 25)] + [(30, "2014-05-05", "A", 80)]
    out = outlets.top_outlets(b.fact(spark, rows), _register(spark), n=20)
    got = sorted((r["outlet_rank"], r["outlet_id"]) for r in out.collect())
    assert len(got) == 21 and got[-1][0] == 20 and got[-2][0] == 20
    assert dict((r["outlet_id"], r["outlet_code"]) for r in out.collect())[1] == "PH1"


def test_outlet_ranking_and_trend(spark):
    fact = b.fact(spark, [(1, "2014-05-05", "A", 10), (1, "2014-05-05", "B", 10), (1, "2014-05-05", "X", 20),
                          (2, "2014-05-05", "A", 3), (2, "2014-07-05", "A", 6)])
    ranks = {(r["outlet_id"], r["drug_name"]): r for r in outlets.outlet_top_categories(fact, b.dim(spark, DIM)).collect()}
    assert ranks[(1, "Alpha")]["outlet_rank"] == 1 and ranks[(1, "Beta")]["outlet_rank"] == 1
    assert ranks[(1, "Alpha")]["pct_of_outlet"] == 25.0
    trend = {(r["outlet_id"], r["month"]): r for r in outlets.outlet_monthly_trend(fact).collect()}
    assert trend[(2, "2014-07")]["prev_month"] == 3.0 and trend[(2, "2014-07")]["pct_change"] == 100.0
    assert trend[(1, "2014-05")]["prev_month"] is None


def test_gaps_and_activity(spark):
    daily = b.fact(spark, [(1, "2014-05-01", "A", 1), (1, "2014-05-02", "A", 1), (1, "2014-05-06", "A", 1),
                           (1, "2014-05-08", "A", 1), (7, "2014-05-08", "A", 2)]).select(
        "outlet_id", "date", F.col("units").alias("A02BC")
    )
    gaps = sorted((r["outlet_id"], r["gap_start"], r["gap_end"], r["days"]) for r in outlets.outlet_coverage_gaps(daily).collect())
    assert gaps == [(1, dt.date(2014, 5, 3), dt.date(2014, 5, 5), 3), (1, dt.date(2014, 5, 7), dt.date(2014, 5, 7), 1)]
    act = {r["outlet_id"]: r for r in outlets.outlet_activity_summary(daily, _register(spark), ("A02BC",)).collect()}
    assert (act[1]["days_reported"], act[1]["days_missing"], act[1]["registered"], act[1]["chain_code"]) == (4, 4, True, "CH01")
    assert act[7]["registered"] is False and act[7]["total_units"] == 2.0


def test_quantiles_are_within_one_percent_of_exact_rank(spark):
    values = [float((i * 37) % 1000) - 100 for i in range(5000)]
    fact = b.fact(spark, [(1, "2014-05-05", "A", v) for v in values])
    r = distribution.daily_units_quantiles(fact).first()
    ordered = sorted(values)
    n = len(values)
    for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
        exact_rank = -(-int(q * n * 1000) // 1000)
        ranks = [i + 1 for i, v in enumerate(ordered) if v == got]
        assert any(abs(k - exact_rank) <= 0.01 * n for k in ranks), (q, got)
    assert r["n"] == n


def test_distinct_selling_outlets_count_only_sales(spark):
    fact = b.fact(spark, [(1, "2014-05-05", "A", 1), (1, "2014-05-06", "A", 2), (2, "2014-05-06", "A", 0),
                          (3, "2014-05-07", "A", -1), (4, "2014-06-07", "A", 5)])
    got = {(r["atc_code"], r["month"]): r["outlets"] for r in distribution.distinct_selling_outlets(fact).collect()}
    assert got == {("A", dt.date(2014, 5, 1)): 1, ("A", dt.date(2014, 6, 1)): 1}


def test_outlet_seasonality_index(spark):
    fact = b.fact(spark, [(1, "2014-01-05", "A", 30), (1, "2014-02-05", "A", 10),
                          (2, "2014-01-05", "A", 10), (2, "2014-02-05", "A", 10)])
    got = {(r["outlet_id"], r["month"]): r for r in outlets.outlet_seasonality(fact).collect()}
    assert got[(1, 1)]["outlet_index"] == pytest.approx(1.5) and got[(2, 1)]["outlet_index"] == pytest.approx(1.0)
    assert got[(1, 1)]["network_index"] == pytest.approx(40 / 30)
    assert got[(2, 2)]["deviation"] == pytest.approx(1.0 - 20 / 30)
