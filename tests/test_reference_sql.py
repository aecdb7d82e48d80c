"""Every query with a reference SQL file agrees with it on the sf0.01 feed tables."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pytest

from dispensa.operators.reference_sql import oracle_queries
from dispensa.plans import jobs
from tests.compare import assert_same_rows
from tests.conftest import data_root

TABLES = ("raw_hourly", "raw_daily", "raw_weekly", "raw_monthly", "export_files", "outlets", "atc_categories")

# Columns rounded to 1 or 2 places: a value one step off at an exact half-way point is accepted.
ONE = 0.1
TWO = 0.01
ROUNDED = {
    "top_categories": {"total_units": ONE, "pct_of_total": TWO},
    "monthly_trend": {"units": ONE, "prev_month": ONE, "change": ONE, "pct_change": ONE},
    "last_12_months": {"units": ONE, "prev_month": ONE, "change": ONE, "pct_change": ONE},
    "outlet_monthly_trend": {"units": ONE, "prev_month": ONE, "change": ONE, "pct_change": ONE},
    "moving_average": {"units": ONE, "moving_avg_3m": ONE, "vs_trend": ONE},
    "yoy_growth": {"ytd_units": ONE, "prev_ytd_units": ONE, "yoy_pct": ONE},
    "outlet_yoy_growth": {"ytd_units": ONE, "prev_ytd_units": ONE, "yoy_pct": ONE},
    "chain_yoy_growth": {"ytd_units": ONE, "prev_ytd_units": ONE, "yoy_pct": ONE},
    "outlet_top_categories": {"total_units": ONE, "pct_of_outlet": TWO},
    "category_bar_data": {"total_units": ONE, "pct_of_total": TWO, "max_units": ONE},
    "trend_line_data": {"units": ONE, "moving_avg_3m": ONE, "max_units": ONE},
    "yoy_heatmap_data": {"2017": ONE, "2018": ONE, "2019": ONE, "2020": ONE, "2021": ONE},
}


def _duck(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{Path(folder) / (t + '.parquet')}')")
    return con


@pytest.fixture(scope="module")
def duck(sf001):
    con = _duck(sf001)
    yield con
    con.close()


@pytest.fixture(scope="module")
def odd_duck():
    folder = str(data_root() / "odd")
    con = _duck(folder)
    yield folder, con
    con.close()


@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_query_matches_reference_sql(spark, sf001, duck, name):
    expected = duck.execute(oracle_queries()[name]).fetchdf()
    actual = getattr(jobs, name)(spark, sf001).toPandas()
    assert_same_rows(actual, expected, ROUNDED.get(name))


@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_query_matches_reference_sql_on_odd_tables(spark, odd_duck, name):
    folder, con = odd_duck
    expected = con.execute(oracle_queries()[name]).fetchdf()
    actual = getattr(jobs, name)(spark, folder).toPandas()
    assert_same_rows(actual, expected, ROUNDED.get(name))
