"""Trend and season, growth stretches and late months against known answers and plain versions."""

from __future__ import annotations

import datetime as dt
import math
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from dispensa.operators import monthly_models as m
from dispensa.plans import jobs
from tests import builders as b

FACTORS = np.array([1.4, 1.3, 1.1, 1.0, 0.9, 0.6, 0.5, 0.6, 0.9, 1.1, 1.2, 1.4])


def _month(k: int) -> dt.date:
    return dt.date(2016 + k // 12, k % 12 + 1, 1)


@pytest.mark.parametrize("n, growth", [(36, 0.1), (45, -0.1), (68, 0.07)])
def test_known_season_and_growth_are_found(spark, n, growth):
    level = 500 * (1 + growth) ** (np.arange(n) / 12)
    rows = [(1, str(_month(k)), "A", level[k] * FACTORS[k % 12]) for k in range(n)]
    # The last month has only begun and takes no part; B has too few years.
    rows += [(1, str(_month(n)), "A", 1.0)] + [(1, str(_month(k)), "B", 5.0) for k in range(18)]
    got = m.season_trend_split(b.fact(spark, rows)).orderBy("month").collect()
    a = [r for r in got if r["atc_code"] == "A"]
    assert [r["month"] for r in a] == [_month(k) for k in range(n)]
    for k, r in enumerate(a):
        assert r["trend_units"] == pytest.approx(level[k], rel=0.02) and r["season_factor"] == pytest.approx(FACTORS[k % 12], rel=0.02)
        assert r["rest_units"] == pytest.approx(r["units"] - r["trend_units"] * r["season_factor"])
    short = [r for r in got if r["atc_code"] == "B"]
    assert len(short) == 18 and all(r["trend_units"] is r["season_factor"] is r["rest_units"] is None for r in short)


def plain_stretches(changes) -> list[int]:
    """All ways to cut, tried one by one."""
    n = len(changes)
    if n < 12:
        return [0]
    price = 3 * np.mean(np.diff(changes) ** 2) / 2 * math.log(n)
    ways = []
    for k in range(n // 6):
        for cuts in combinations(range(6, n - 5), k):
            edges = [0, *cuts, n]
            if all(e - s >= 6 for s, e in zip(edges, edges[1:])):
                cost = sum(((changes[s:e] - changes[s:e].mean()) ** 2).sum() + price for s, e in zip(edges, edges[1:]))
                ways.append((round(cost, 9), k, [0, *cuts]))
    return min(ways)[2]


def test_stretches_equal_the_best_of_all_cuts():
    rng = np.random.default_rng(2)
    for n in (1, 2, 11, 12, 13, 19, 24, 30):
        for steps in (np.zeros(n), np.repeat([4.0, -9.0, 2.0], 10)[:n], rng.choice([0.0, 5.0], n)):
            changes = steps + rng.normal(0, rng.choice([0, 1, 3]), n)
            assert m.steady_stretches(changes) == plain_stretches(changes)


def test_a_planted_decline_is_found_in_its_month(spark):
    # Units grow by 5 % a year until June 2018 and shrink by 10 % a year from then on.
    level, rows = {}, []
    for k in range(66):
        level[k] = 100.0 if k < 12 else level[k - 12] * (1.05 if k < 30 else 0.9)
        rows += [(1, str(_month(k)), "A", level[k] - 1), (2, str(_month(k)), "A", level[k] + 1)]
    got = m.decline_onsets(b.fact(spark, rows + [(1, "2016-01-01", "B", 0.0), (1, "2017-01-01", "B", 3.0)])).orderBy("start_month").collect()
    assert [(r["atc_code"], r["start_month"], r["end_month"], r["months"], r["declining"]) for r in got] == [
        ("A", dt.date(2017, 1, 1), dt.date(2018, 6, 1), 18, False), ("A", dt.date(2018, 7, 1), dt.date(2021, 6, 1), 36, True),
    ]
    assert [r["mean_change_pct"] for r in got] == pytest.approx([5, -10])


DATED = "atc_code string, date date, units double, received_at timestamp_ntz"


def _dated(late_outlets, months=8):
    """Ten units a day from each of five outlets; files of late ones come a week after the month's cut-off."""
    for outlet in range(5):
        for k in range(months):
            received = dt.datetime.combine(_month(k + 1), dt.time()) + dt.timedelta(days=10 if outlet in late_outlets else 2)
            days = (_month(k + 1) - _month(k)).days
            yield from (("A", _month(k) + dt.timedelta(days=d), 10.0, received) for d in range(days))


def test_steadily_late_outlets_are_expected(spark):
    got = m.late_month_estimates(spark.createDataFrame(list(_dated({1, 3})), DATED)).orderBy("month").collect()
    assert len(got) == 8 and all(r["known_units"] == pytest.approx(r["final_units"] * 0.6) for r in got)
    assert all(abs(r["error_pct"]) < 1 for r in got[2:])


def test_what_comes_after_a_cut_off_changes_no_estimate(spark):
    rows = list(_dated({2}))
    cut = dt.datetime(2016, 6, 4)  # of May
    later = [(code, day, units * 7 if received >= cut else units, received) for code, day, units, received in rows]
    later += [("A", dt.date(2016, 1, 1), 1e6, cut), ("A", dt.date(2016, 5, 31), 1e6, None), ("B", dt.date(2016, 5, 3), 5.0, None)]
    was, now = ({(r["atc_code"], r["month"]): r for r in m.late_month_estimates(spark.createDataFrame(x, DATED)).collect()} for x in (rows, later))
    for k in range(5):
        assert was["A", _month(k)]["estimate_units"] == pytest.approx(now["A", _month(k)]["estimate_units"])
    assert was["A", _month(6)]["estimate_units"] != now["A", _month(6)]["estimate_units"]
    assert now["B", _month(4)]["estimate_units"] is None and now["B", _month(4)]["known_units"] == 0


def test_a_month_of_which_nothing_has_come_is_like_those_before(spark):
    rows = [r for r in _dated(set()) if r[1].month != 6]
    rows.append(("A", dt.date(2016, 6, 1), 3.0, dt.datetime(2016, 9, 1)))
    june = m.late_month_estimates(spark.createDataFrame(rows, DATED)).where("month = '2016-06-01'").first()
    assert june["known_units"] == 0 and june["final_units"] == 3 and june["estimate_units"] == pytest.approx(50 * (31 + 30 + 31) / 3)


def test_late_months_sum_to_the_fact(spark, sf0001):
    got = {(r["atc_code"], r["month"]): r["final_units"] for r in jobs.late_month_estimates(spark, sf0001).collect()}
    want = jobs.fact(spark, sf0001).groupBy("atc_code", F.trunc("date", "month").alias("month")).agg(F.sum("units").alias("units")).collect()
    assert got == {(r["atc_code"], r["month"]): pytest.approx(r["units"]) for r in want}
