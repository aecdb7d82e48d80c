"""Analyses on small hand-built facts: ties, orphans, gaps, zeros, rounding, empties."""

from __future__ import annotations

import datetime as dt

import pytest

from dispensa.operators import analytics, reports
from tests import builders as b

DIM = [("A", "Alpha", "G1"), ("B", "Beta", "G2"), ("C", "Gamma", "G2")]


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_rank_ties_share_a_rank_and_skip(spark):
    fact = b.fact(spark, [(1, "2014-01-02", "A", 10), (1, "2014-01-02", "B", 10), (1, "2014-01-02", "C", 5)])
    out = analytics.top_categories(fact, b.dim(spark, DIM))
    assert _rows(out, "drug_name", "sales_rank") == [("Alpha", 1), ("Beta", 1), ("Gamma", 3)]


def test_share_counts_codes_without_a_dimension_row(spark):
    fact = b.fact(spark, [(1, "2014-01-02", "A", 30), (1, "2014-01-02", "B", 10), (1, "2014-01-02", "X", 60)])
    out = analytics.top_categories(fact, b.dim(spark, DIM))
    assert _rows(out, "drug_name", "pct_of_total", "sales_rank") == [("Alpha", 30.0, 1), ("Beta", 10.0, 2)]
    totals = dict(_rows(analytics.category_totals(fact), "atc_code", "units"))
    assert totals == {"A": 30.0, "B": 10.0, "X": 60.0}


def test_trend_steps_over_missing_months(spark):
    fact = b.fact(spark, [(1, "2014-01-05", "A", 10), (1, "2014-02-05", "A", 20), (1, "2014-04-05", "A", 60)])
    trend = {r["month"]: r for r in analytics.monthly_trend(fact).collect()}
    assert trend["2014-04"]["prev_month"] == 20.0
    assert trend["2014-04"]["pct_change"] == 200.0
    assert trend["2014-01"]["prev_month"] is None and trend["2014-01"]["change"] is None
    avg = {r["month"]: r for r in analytics.moving_average(fact).collect()}
    assert avg["2014-04"]["moving_avg_3m"] == 30.0 and avg["2014-01"]["moving_avg_3m"] == 10.0
    from dispensa.operators import measures

    cal = {(r["year"], r["month"]): r["mov_avg_3m"] for r in measures.moving_avg_calendar(fact).collect()}
    assert cal[(2014, 4)] == 40.0 and cal[(2014, 3)] == 15.0 and len(cal) == 4


def test_rounding_happens_once_at_the_end(spark):
    fact = b.fact(spark, [(1, "2014-01-05", "A", 1.04), (1, "2014-02-05", "A", 1.16)])
    trend = {r["month"]: r for r in analytics.monthly_trend(fact).collect()}
    assert trend["2014-01"]["units"] == 1.0 and trend["2014-02"]["units"] == 1.2
    assert trend["2014-02"]["change"] == 0.1


def test_yoy_zero_prior_and_missing_year(spark):
    fact = b.fact(spark, [
        (1, "2014-03-01", "A", 0), (1, "2015-03-01", "A", 5),
        (1, "2014-03-01", "B", 10), (1, "2016-03-01", "B", 15),
        (1, "2016-11-01", "B", 99),
    ])
    yoy = {(r["drug_name"], r["year"]): r for r in analytics.yoy_growth(fact, b.dim(spark, DIM)).collect()}
    assert yoy[("Alpha", 2015)]["yoy_pct"] is None and yoy[("Alpha", 2015)]["prev_ytd_units"] == 0.0
    assert yoy[("Beta", 2016)]["yoy_pct"] == 50.0
    assert ("Alpha", 2014) not in yoy and ("Beta", 2014) not in yoy


def test_decline_streaks_and_breadth(spark):
    rows = []
    for year, a, bb in [(2014, 10, 10), (2015, 12, 9), (2016, 11, 8), (2017, 10, 9), (2018, 9, 10)]:
        rows += [(1, f"{year}-05-01", "A", a), (1, f"{year}-05-01", "B", bb)]
    fact = b.fact(spark, rows)
    streaks = {r["drug_name"]: r for r in analytics.decline_streaks(fact, b.dim(spark, DIM)).collect()}
    assert (streaks["Alpha"]["n_years"], streaks["Alpha"]["n_down"], streaks["Alpha"]["closing_streak"]) == (4, 3, 3)
    assert (streaks["Beta"]["n_down"], streaks["Beta"]["closing_streak"]) == (2, 0)
    breadth = {r["year"]: (r["n_down"], r["n_categories"]) for r in analytics.decline_breadth(fact, b.dim(spark, DIM)).collect()}
    assert breadth[2015] == (1, 2) and breadth[2018] == (1, 2)


def test_concentration(spark):
    fact = b.fact(spark, [(1, "2014-01-02", "A", 60), (1, "2014-01-02", "B", 30), (1, "2014-01-02", "C", 5),
                          (1, "2014-01-02", "X", 5)])
    r = analytics.concentration(fact, b.dim(spark, DIM)).first()
    assert r["leader"] == "Alpha" and r["leader_pct"] == pytest.approx(60.0)
    assert r["leader_multiple"] == pytest.approx(2.0) and r["n_under"] == 1


def test_last_months_keep_their_previous_month(spark):
    rows = [(1, f"{2014 + (m - 1) // 12}-{(m - 1) % 12 + 1:02d}-01", "A", m) for m in range(1, 16)]
    out = analytics.last_months(b.fact(spark, rows), 12)
    got = sorted((r["month"], r["prev_month"], r["total_months"]) for r in out.collect())
    assert len(got) == 12 and got[0] == ("2014-04", 3.0, 15)


def test_chart_data(spark):
    fact = b.fact(spark, [(1, "2014-01-02", "A", 63005.4), (1, "2014-01-02", "B", 1249.96),
                          (1, "2015-03-02", "C", 7), (1, "2015-01-02", "A", 1)])
    bars = {r["drug_name"]: r for r in reports.category_bar_data(fact, b.dim(spark, DIM)).collect()}
    assert bars["Alpha"]["label"].startswith("63,006   (")
    assert bars["Beta"]["max_units"] == bars["Alpha"]["total_units"]
    grid = {r["drug_name"]: r for r in reports.yoy_heatmap_data(fact, b.dim(spark, DIM), [2015]).collect()}
    assert grid["Gamma"]["2015"] is None and grid["Beta"]["2015"] is None
    assert grid["Alpha"]["sales_rank"] == 1


def test_trend_line_drops_partial_last_month(spark):
    fact = b.fact(spark, [(1, "2014-01-05", "A", 1), (1, "2014-02-28", "A", 2), (1, "2014-03-30", "A", 3)])
    rows = sorted(reports.trend_line_data(fact).collect(), key=lambda r: r["month"])
    assert [r["month"] for r in rows] == [dt.date(2014, 1, 1), dt.date(2014, 2, 1)]
    assert [r["is_last"] for r in rows] == [False, True] and rows[0]["max_units"] == 2.0
    full = b.fact(spark, [(1, "2014-01-05", "A", 1), (1, "2014-02-28", "A", 2)])
    assert reports.trend_line_data(full).count() == 2


def test_profiles(spark):
    fact = b.fact(spark, [(1, "2014-01-06", "A", 10), (1, "2014-01-07", "A", 20), (1, "2015-01-06", "A", 30),
                          (1, "2014-07-01", "A", 5)])
    week = {r["weekday"]: r for r in reports.weekday_profile(fact).collect()}
    assert week[1]["weekday_name"] == "Monday" and week[2]["weekday_name"] == "Tuesday"
    assert week[2]["pct_of_peak"] == 100.0 and week[1]["pct_of_peak"] == pytest.approx(100.0 * 10 / 55)
    assert week[2]["pct_above_trough"] == pytest.approx(100.0 * (55 - 10) / 10)
    season = {r["month"]: r for r in reports.seasonality_profile(fact).collect()}
    assert season[1]["avg_units"] == 30.0 and season[1]["season_rank"] == 1
    assert season[1]["pct_above_trough"] == pytest.approx(500.0)
    names = [(r["month_number"], r["month_name"]) for r in reports.month_name_order(fact).collect()]
    assert names == [(1, "January"), (7, "July")]


def test_spread_refuses_to_sum_repeated_cells(spark):
    from dispensa.operators import reshape

    df = spark.createDataFrame([("A", 2014, 1.0), ("A", 2015, 2.0), ("B", 2014, 3.0)], "k string, y int, v double")
    grid = {r["k"]: (r["2014"], r["2015"]) for r in reshape.spread(df, "k", "y", "v", [2014, 2015]).collect()}
    assert grid == {"A": (1.0, 2.0), "B": (3.0, None)}
    repeated = df.union(spark.createDataFrame([("A", 2014, 5.0)], df.schema))
    with pytest.raises(Exception):
        reshape.spread(repeated, "k", "y", "v", [2014, 2015]).collect()
    assert reshape.spread(df, "k", "y", "v", []).count() == 2
