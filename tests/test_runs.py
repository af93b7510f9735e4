"""Whole collect and merge runs: outputs, and re-running a run."""

import os
from jobtide.plans import progress, runs
from jobtide.session import scratch_path

from helpers import data_root


def test_collect_run_is_repeatable(spark):
    folder = os.path.join(data_root(), "sf0.01")
    out = scratch_path(spark, "t-collect")
    first = runs.run_collect(spark, folder, out, run_id=1)
    again = runs.run_collect(spark, folder, out, run_id=1)
    assert first == again
    back = spark.read.option("ignoreNullFields", "false").json(f"{out}/shards/jsonl")
    assert back.count() == progress.search_capture_ingest(spark, folder).count() == first["listings"]
    cursors = spark.read.parquet(f"{out}/cursor_log")
    assert cursors.count() == first["units"]
    shards = {r.shard for r in back.select("shard").distinct().collect()}
    csv = spark.read.option("header", "true").csv(f"{out}/shards/csv")
    assert {r.shard for r in csv.select("shard").distinct().collect()} == shards


def test_run_over_chosen_units(spark):
    folder = os.path.join(data_root(), "sf0.01")
    ingested = progress.search_capture_ingest(spark, folder)
    unit = ingested.select("country", "category", "keyword").orderBy("country", "category", "keyword").limit(1)
    out = scratch_path(spark, "t-units")
    done = runs.run_collect(spark, folder, out, run_id=1, units=unit)
    assert done["units"] == 1
    assert done["listings"] == ingested.join(unit, ["country", "category", "keyword"], "left_semi").count()
