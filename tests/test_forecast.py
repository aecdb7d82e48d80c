"""The monthly forecast against a hand computation and against held-out months."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dispensa.operators import forecast
from dispensa.plans import jobs
from tests import builders as b


def _month(y, m):
    return dt.date(y + (m - 1) // 12, (m - 1) % 12 + 1, 1)


def _month_end(y, m):
    first = _month(y, m + 1)
    return first - dt.timedelta(days=1)


def test_seasonal_trend_formula(spark):
    # Two years of made-up history for A (growing), a short history for B.
    rows = []
    for i in range(24):
        d = _month_end(2014, 1 + i)
        rows.append((1, d.isoformat(), "A", 100 + i + (50 if d.month == 12 else 0)))
    for i in range(5):
        rows.append((1, _month_end(2015, 8 + i).isoformat(), "B", 10 * (i + 1)))
    out = {(r["atc_code"], r["month"]): r for r in forecast.monthly_demand_forecast(b.fact(spark, rows), 3).collect()}
    last12 = sum(100 + i + (50 if _month(2014, 1 + i).month == 12 else 0) for i in range(12, 24))
    prior12 = sum(100 + i + (50 if _month(2014, 1 + i).month == 12 else 0) for i in range(0, 12))
    growth = last12 / prior12
    for k in range(1, 4):
        base = 100 + (12 + k - 1) + (50 if k == 12 else 0)
        row = out[("A", _month(2016, k))]
        assert row["method"] == "seasonal_trend"
        assert row["forecast_units"] == pytest.approx(base * growth)
    assert out[("B", _month(2016, 1))]["method"] == "recent_mean"
    assert out[("B", _month(2016, 1))]["forecast_units"] == pytest.approx((30 + 40 + 50) / 3)
    assert len(out) == 6


def test_backtest_beats_last_value_on_held_out_months(spark):
    # Held-out months of the sf0.1 feed: forecast from history cut at each quarter,
    # score against the actual months, and compare with repeating the last month.
    from tests.conftest import data_root

    fact = jobs.fact(spark, str(data_root() / "sf0.1")).cache()
    actual = fact.groupBy("atc_code", F.trunc("date", "month").alias("month")).agg(F.sum("units").alias("actual"))
    actual = actual.cache()
    ours, naive = [], []
    for cut in [dt.date(2019, 6, 1), dt.date(2019, 9, 1), dt.date(2019, 12, 1), dt.date(2020, 3, 1),
                dt.date(2020, 6, 1), dt.date(2020, 9, 1), dt.date(2020, 12, 1)]:
        predicted = forecast.monthly_demand_forecast(fact, 3, as_of=cut)
        last = actual.where(F.col("month") == F.lit(cut)).select("atc_code", F.col("actual").alias("last"))
        scored = predicted.join(actual, ["atc_code", "month"]).join(last, "atc_code").where(F.col("actual") > 0)
        for r in scored.collect():
            ours.append(abs(r["forecast_units"] - r["actual"]) / r["actual"])
            naive.append(abs(r["last"] - r["actual"]) / r["actual"])
    fact.unpersist()
    actual.unpersist()
    assert len(ours) >= 150
    assert sum(ours) / len(ours) < sum(naive) / len(naive)


def test_a_gap_in_the_history_is_no_growth(spark):
    # Made-up: a flat 100 a month for three years, with eight months of the middle year missing.
    rows = [(1, _month_end(2014, 1 + i).isoformat(), "A", 100) for i in range(36) if not 14 <= i < 22]
    out = forecast.monthly_demand_forecast(b.fact(spark, rows), 3).collect()
    assert {(r["forecast_units"], r["method"]) for r in out} == {(100.0, "recent_mean")}


def test_later_years_repeat_the_season(spark):
    # Made-up: 100 times the month's number in the first year, twice that in the second.
    rows = [(1, _month_end(2014, 1 + i).isoformat(), "A", 100 * (i % 12 + 1) * (1 + i // 12)) for i in range(24)]
    out = {r["month"]: r for r in forecast.monthly_demand_forecast(b.fact(spark, rows), 14).collect()}
    assert len(out) == 14 and {r["method"] for r in out.values()} == {"seasonal_trend"}
    assert out[_month(2016, 2)]["forecast_units"] == pytest.approx(800)
    assert out[_month(2017, 2)]["forecast_units"] == pytest.approx(1600)
