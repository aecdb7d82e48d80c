"""Writers and stateful jobs: exact round trips, checked lookups, batch-size independence."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dispensa.operators import reshape
from dispensa.plans import publish
from dispensa.sources.csv import read_csv, write_csv
from dispensa.sources.tables import Feed
from tests import builders as b


def _same(a, c):
    assert a.count() == c.count()
    assert a.exceptAll(c).count() == 0 and c.exceptAll(a).count() == 0


def test_csv_round_trip_keeps_spaces_empties_and_nulls(spark, scratch):
    # Made-up rows with padded, empty and missing text and a zone-less timestamp.
    rows = [(1, " padded ", "", None, 14.200000000000001), (2, "a,b \"q\"", "x", "y", -0.0)]
    df = spark.createDataFrame(rows, "k bigint, s string, e string, n string, v double")
    df = df.withColumn("t", F.to_timestamp_ntz(F.lit("2019-03-07 14:00:00")))
    assert write_csv(df, f"{scratch}/t") == 2
    back = read_csv(spark, f"{scratch}/t", StructType(df.schema.fields))
    _same(back, df)


def test_fact_write_is_partitioned_by_year_and_exact(spark, scratch):
    fact = b.fact(spark, [(1, "2014-05-05", "A", 1), (1, "2015-05-05", "B", 2), (2, "2015-05-05", "A", 0)])
    back = publish.write_fact(fact, f"{scratch}/fact")
    _same(back.select(*fact.columns), fact)
    plan = back.where(F.col("year") == 2015)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "year" in plan


def test_named_queries_over_published_tables_match_the_jobs(spark, sf0001, scratch):
    from dispensa.plans import jobs

    publish.publish_tables(Feed(spark, sf0001), f"{scratch}/pub")
    tables = publish.read_published(spark, f"{scratch}/pub")
    for name in publish.NAMED_QUERIES:
        _same(publish.run_named_query(tables, name), getattr(jobs, name)(spark, sf0001))
    with pytest.raises(KeyError):
        publish.run_named_query(tables, "no_such_query")
