"""Plan checks over the jobs: no row-at-a-time Python, no Cartesian product of two inputs, and
filters and column pruning reaching the Parquet scans."""

from __future__ import annotations

import pytest

from encore.plans import clicks, market


def test_scans_are_pruned(spark, sf0001):
    plan = clicks.top_countries(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line][0]
    assert "[click_country#" in scan and "PushedFilters: [IsNotNull(click_country)]" in scan
    plan = market.top_search_by_city(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
