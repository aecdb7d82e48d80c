"""Year columns, strict period text, return rates and questions to published tables, on made-up rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dispensa.functions.dates import parse_pattern
from dispensa.operators import outlets, reports
from dispensa.plans import jobs, publish
from tests import builders as b


def test_grid_has_a_column_for_every_given_year_and_refuses_others(spark):
    fact = b.fact(spark, [(1, "2016-02-01", "A", 5), (1, "2017-02-01", "A", 7)])
    row = reports.category_year_grid(fact, list(jobs.GRID_YEARS)).collect()[0].asDict()
    assert row == {"atc_code": "A", "2016": 5.0, "2017": 7.0, "2018": None, "2019": None, "2020": None, "2021": None}
    with pytest.raises(Exception, match="no column for year 2017"):
        reports.category_year_grid(fact, [2016]).collect()


def test_a_period_may_not_end_in_a_newline(spark):
    texts = spark.createDataFrame([("3/7/2019\n",), ("3/7/2019",)], "t string")
    assert [r[0] is None for r in texts.select(parse_pattern(F.col("t"), "M/d/yyyy")).collect()] == [True, False]


def test_return_rates_compare_with_the_category(spark):
    rows = [(1, "2019-01-01", "A", 10), (1, "2019-01-02", "A", -2), (2, "2019-01-01", "A", 30), (3, "2019-01-01", "A", -2), (1, "2019-01-01", "B", 0)]
    got = {(r["outlet_id"], r["atc_code"]): tuple(r)[2:] for r in outlets.returns_rate(b.fact(spark, rows)).collect()}
    assert got[1, "A"] == pytest.approx((10, 2, 1, 0.2, 0.1, 2.0)) and got[2, "A"] == pytest.approx((30, 0, 0, 0, 0.1, 0))
    assert got[3, "A"] == (0, 2, 1, None, 0.1, None) and got[1, "B"] == (0, 0, 0, None, None, None)


def test_published_tables_answer_names_and_sql(spark, sf0001, scratch):
    publish.publish_tables(jobs.feed(spark, sf0001), scratch)
    session = spark.newSession()
    for name in publish.NAMED_QUERIES:
        assert publish.ask(session, scratch, name).count() > 0, name
    assert publish.ask(session, scratch, "SELECT COUNT(*) FROM dim_drug").first()[0] == 10
    with pytest.raises(Exception, match="TABLE_OR_VIEW_NOT_FOUND"):
        publish.ask(session, scratch, "SELECT * FROM unknown_table")
