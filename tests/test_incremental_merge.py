"""Listing files merged batch by batch against a plain sort; all listings are made up for the test."""

import json

from pyspark.sql import functions as F

from jobtide.session import scratch_path
from jobtide.streaming.merge import IncrementalMerge

LINES = "file_name string, line_no bigint, line string"


def lines_of(name, listings):
    return [
        (name, i, json.dumps({"country": country, "category": "c", "keyword": "k", "job_title": title, "job_url": url}))
        for i, (country, title, url) in enumerate(listings)
    ]


def test_batches_rewrite_only_the_runs_they_fall_into(spark):
    first = [(["de", "fr", None][i % 3], f"t{i % 7}", f"u{i:02d}") for i in range(30)]
    batches = [
        lines_of("jobs.jsonl", first),
        lines_of("shards/a.jsonl", [("fr", "t3", "u99"), ("de", "other title", "u00")]),
        lines_of("shards/b.jsonl", [(None, None, "a0"), ("zz", "t", "z9"), ("zz", "t", None), ("aa", "t", None)]),
        lines_of("shards/c.jsonl", [("fr", "t3", "u99")]),
    ]
    job = IncrementalMerge(spark, scratch_path(spark, "t-runs"), run_rows=4)
    held = {}
    for number, lines in enumerate(batches):
        # The third batch is delivered twice, as after a stop in the middle of it.
        for _ in range(2 if number == 2 else 1):
            job.process(spark.createDataFrame(lines, LINES), number)
        for *_, line in lines:
            row = json.loads(line)
            held.setdefault(row["job_url"], tuple(row.values()))
        want = sorted(held.values(), key=lambda row: [(value is not None, value or "") for value in row])
        got = job.result().orderBy("rank").select("rank", "country", "category", "keyword", "job_title", "job_url").collect()
        assert [tuple(row) for row in got] == [(i, *row) for i, row in enumerate(want, 1)]
    written = spark.read.parquet(f"{job.root}/rows").groupBy("batch_id").agg(F.count("*")).collect()
    assert dict(map(tuple, written))[1] <= 5
    assert 3 not in dict(map(tuple, written))


def test_published_urls_are_compared_by_shuffling(spark, monkeypatch, capsys):
    job = IncrementalMerge(spark, scratch_path(spark, "t-known"))
    job.process(spark.createDataFrame(lines_of("jobs.jsonl", [("de", "t", "u0"), ("fr", "t", "u1")]), LINES), 0)
    monkeypatch.setattr(job, "_insert", lambda new, runs, batch_id: new.explain())
    job.process(spark.createDataFrame(lines_of("shards/a.jsonl", [("de", "t", "u0"), ("de", "t", "u2")]), LINES), 1)
    joins = [line for line in capsys.readouterr().out.splitlines() if "LeftAnti" in line]
    assert len(joins) == 1 and "SortMergeJoin" in joins[0]
