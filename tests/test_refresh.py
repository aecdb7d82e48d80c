"""Scheduled refreshes: separate runs end with the tables that one full build gives."""

from __future__ import annotations

import pytest

from dispensa.operators import cleaning, reshape
from dispensa.plans import refresh
from dispensa.schema import GRAINS
from dispensa.sources.tables import Feed
from tests import builders as b

LISTED = [("a.csv", 1, "daily", "M/d/yyyy", "2014-02-01 10:00"), ("b.csv", 1, "daily", "M/d/yyyy", "2015-02-01 10:00"), ("w.csv", 1, "weekly", "M/d/yyyy", "2015-03-01 10:00")]


def _feed(spark, daily) -> Feed:
    weekly = [("w.csv", 1, 1, "not a date", {})]
    frames = {GRAINS[g].raw_table: b.raw_lines(spark, g, {"daily": daily, "weekly": weekly}.get(g, [])) for g in GRAINS}
    return Feed(spark, frames={**frames, "export_files": b.files(spark, LISTED)})


def _rows(table):
    return sorted(map(repr, table.collect()))


def test_runs_add_new_keys_only_and_are_listed(spark, scratch, monkeypatch):
    daily = [
        ("a.csv", 1, 1, "1/6/2014", {"A02BC": 1.0}), ("a.csv", 2, 1, "oops", {}),
        ("b.csv", 1, 1, "1/6/2014", {"A02BC": 7.0}), ("b.csv", 2, 1, "1/7/2014", {"A02BC": 2.0}),
    ]
    feed = _feed(spark, daily)
    assert refresh.PublishedFeed(spark, scratch).history().count() == 0
    assert refresh.PublishedFeed(spark, scratch).refresh(feed)

    # The second run stops after writing its rows, before their files count as taken.
    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched, pytest.raises(RuntimeError, match="stopped"):
        patched.setattr(refresh._DailyWithFact, "after_write", stop)
        refresh.PublishedFeed(spark, scratch).refresh(feed)
    assert refresh.PublishedFeed(spark, scratch).tables()["sales_daily"].count() == 1
    while refresh.PublishedFeed(spark, scratch).refresh(feed):
        pass

    expected = cleaning.clean_exports(feed.raw("daily"), feed.export_files, "daily")
    tables = refresh.PublishedFeed(spark, scratch).tables()
    assert _rows(tables["sales_daily"]) == _rows(expected)
    assert _rows(tables["sales_long"]) == _rows(reshape.wide_to_long(expected))
    history = {tuple(r) for r in refresh.PublishedFeed(spark, scratch).history().collect()}
    assert history == {(2014, "daily", 1, 2, 1, 1, 1), (2015, "daily", 1, 2, 0, 1, 2), (2015, "weekly", 1, 1, 1, 0, 0)}

    more = _feed(spark, [*daily, ("unlisted.csv", 1, 1, "1/8/2014", {"A02BC": 3.0}), ("unlisted.csv", 2, 1, "1/7/2014", {})])
    assert refresh.PublishedFeed(spark, scratch).refresh(more) and not refresh.PublishedFeed(spark, scratch).refresh(more)
    added = {tuple(r) for r in refresh.PublishedFeed(spark, scratch).history().collect()} - history
    assert added == {(None, "daily", 1, 2, 0, 1, 3)}
