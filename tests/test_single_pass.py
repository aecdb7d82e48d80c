"""One pass over a grain's raw lines writes what separate cleaning, quarantine and report plans give."""

from __future__ import annotations

import pytest

from dispensa.operators import cleaning
from dispensa.schema import GRAINS
from dispensa.sources.tables import Feed


def _same(got, want):
    assert got.columns == want.columns and [f.dataType for f in got.schema] == [f.dataType for f in want.schema]
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_each_raw_line_is_read_once(spark, sf0001):
    feed = Feed(spark, sf0001)
    plan = cleaning.sorted_lines(feed.raw("hourly"), feed.export_files, "hourly")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("sent_hour#") and plan.count("Relation [source_file#") == 2  # the raw lines and the manifest
