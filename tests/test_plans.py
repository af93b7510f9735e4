"""Plan shape: Python runs only in the extractor, filters and column
pruning reach the scans, and keep-first dedups cut rows before shuffling."""

import os

import pytest

from jobtide.plans import details, listings, merge, progress

from helpers import data_root


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.01")


@pytest.mark.parametrize("job,python_stages", [
    (listings.listing_extract, 1),
    (listings.dedup_within_unit, 1),
    (details.detail_extract, 1),
    (merge.shard_merge, 0),
    (progress.cursor_state, 0),
])
def test_python_only_in_extraction(spark, folder, job, python_stages):
    plan = plan_of(job(spark, folder))
    assert plan.count("MapInArrow") == python_stages
    for slow in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert slow not in plan


def test_scan_pushes_filters_and_prunes(spark, folder):
    plan = plan_of(listings.listing_extract(spark, folder))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,200), IsNotNull(html)" in scan
    unit_plan = plan_of(listings.unit_id(spark, folder))
    unit_scan = [line for line in unit_plan.splitlines() if "FileScan parquet" in line][0]
    assert "html" not in unit_scan.split("ReadSchema:")[1]


def test_keep_first_limits_before_the_exchange(spark, folder):
    plan = plan_of(listings.dedup_within_unit(spark, folder))
    assert plan.count("WindowGroupLimit") >= 2
