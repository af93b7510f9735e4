"""Rows are dropped by their place in the files, and the others are never moved."""

import re

import pytest
from pyspark.sql import functions as F

from jobtide import schemas
from jobtide.operators import pages, placefilter
from jobtide.session import scratch_path

from helpers import at


@pytest.mark.parametrize("block_bytes", [1 << 20, 1500])
def test_dropped_rows(spark, block_bytes):
    path = scratch_path(spark, "t-places")
    spark.range(0, 120_000, 1, 3).withColumn("body", F.concat(F.lit("made up "), "id")).write.parquet(path)
    scan = spark.read.parquet(path)
    gone = placefilter.with_place(scan).filter("id % 7 = 0 or id = 119999").select("_file", "_row")
    kept = placefilter.without_places(scan, gone, block_bytes)
    assert kept.columns == ["id", "body"]
    assert sorted(row.id for row in kept.select("id").collect()) == [i for i in range(119_999) if i % 7]
    assert placefilter.without_places(scan, gone.limit(0), block_bytes).count() == 120_000


def test_page_bodies_stay_where_they_are(spark):
    path = scratch_path(spark, "t-superseded")
    rows = [(i, "d", "Borduria", "Core", "Dev", i % 5, 200 if i % 11 else 500, f"<p>made up {i}</p>", at(1 + i % 3))
            for i in range(400)]
    spark.createDataFrame(rows, schemas.SEARCH_CAPTURES).write.parquet(path)
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        chosen = pages.earliest_usable(spark.read.schema(schemas.SEARCH_CAPTURES).parquet(path))
        plan = chosen._jdf.queryExecution().executedPlan().toString()
        # The only data sent around is the table of bitmaps.
        assert not re.search("(?<!Broadcast)Exchange ", plan) and "BroadcastExchange" in plan
        found = {row.start: row.capture_id for row in chosen.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    want = {}
    for row in sorted(rows, key=lambda row: (row[8], row[0])):
        if row[6] == 200:
            want.setdefault(row[5], row[0])
    assert found == want and chosen.count() == 5
