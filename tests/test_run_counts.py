"""The run report agrees with the jobs it counts."""

import os

from pyspark.sql import functions as F

from jobtide.plans import analytics, merge, progress

from helpers import data_root


def test_counts_agree(spark):
    folder = os.path.join(data_root(), "sf0.01")
    got = {(r.metric, r.subject): r.value for r in analytics.run_counts(spark, folder).collect()}
    caps = spark.read.parquet(os.path.join(folder, "search_captures.parquet"))
    assert got[("units_total", None)] == caps.select("country", "category", "keyword").distinct().count()
    assert got[("unique_merged", None)] == merge.shard_merge(spark, folder).count()
    ingest = progress.search_capture_ingest(spark, folder)
    saved = {k[1]: v for k, v in got.items() if k[0] == "rows_saved"}
    assert sum(saved.values()) == ingest.count()
    health = {r.file_name: r.bad for r in merge.skip_bad_files(spark, folder).collect()}
    loaded = {k[1]: v for k, v in got.items() if k[0] == "rows_loaded"}
    assert set(loaded) == set(health)
    scan = merge.shard_scan(spark, folder).groupBy("file_name").count().collect()
    per_file = {r.file_name: r["count"] for r in scan}
    for name, bad in health.items():
        assert loaded[name] == (0 if bad else per_file[name])
    assert all(v > 0 for v in saved.values())
    assert ingest.filter(F.col("next_start").isNull()).count() == 0
