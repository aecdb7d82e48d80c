"""The command line runs a job by name."""

from __future__ import annotations

import pytest

from dispensa.__main__ import job_names, job_options, main
from dispensa.plans import jobs


def test_cli_lists_jobs_and_runs_one(spark, sf0001, scratch):
    names = job_names()
    assert "top_categories" in names and "cleaned" not in names and len(names) >= 70
    assert main(["top_categories", sf0001, "--out", f"{scratch}/top"]) == 0
    assert spark.read.parquet(f"{scratch}/top").count() > 0


def test_options_take_the_type_of_their_default():
    assert job_options(jobs.monthly_demand_forecast, ["horizon=5"]) == {"horizon": 5}
    assert job_options(jobs.query_published_tables, ["question=SELECT 1 = 1"]) == {"question": "SELECT 1 = 1"}
    with pytest.raises(ValueError, match="horizons"):
        job_options(jobs.monthly_demand_forecast, ["horizons=5"])
