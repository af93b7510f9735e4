"""File sinks and the merge on listing rows written for the test."""

import pytest
from pyspark.sql import functions as F

from jobtide import schemas
from jobtide.operators import merge as mg

# Made-up listings with the awkward values a sink must keep.
ROWS = [
    ("Borduria", "Core", "Dev", "Dev, \"senior\"", "Ünal & Søn", "line\nbreak", (1, 2, "EUR"),
     "https://jobs.test/1?a=1&b=2", None, None),
    (None, None, None, "  padded  ", "", "x", None, "https://jobs.test/2", "2026-04-01", "Ω text"),
]


@pytest.fixture()
def listings(spark):
    return spark.createDataFrame(ROWS, schemas.LISTING)


def lines_table(spark, files_and_lines):
    rows = [(name, i + 1, line) for name, lines in files_and_lines for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, schemas.SHARD_LINES)


def line(url, title="T", country=None):
    c = "null" if country is None else f'"{country}"'
    u = "null" if url is None else f'"{url}"'
    return (f'{{"country":{c},"category":null,"keyword":null,"job_title":"{title}","company_name":"C",'
            f'"location":"L","salary":null,"job_url":{u},"posted_date":null,"description":null}}')


def test_merge_keeps_first_and_skips_bad_files(spark):
    lines = lines_table(spark, [
        ("jobs.jsonl", [line("u1", "canon")]),
        ("shards/jobs.b.jsonl", [line("u1", "shard-b"), line("u2", "b"), line(None, "nb")]),
        ("shards/jobs.a.jsonl", [line("u2", "a"), line(None, "na")]),
        ("shards/jobs.c.jsonl", [line("u3", "c"), '{"job_url": "u4", "job_ti']),
    ])
    health = {r.file_name: r.bad for r in mg.file_health(lines).collect()}
    assert health["shards/jobs.c.jsonl"] and not health["jobs.jsonl"]
    merged = {r.job_url: r.job_title for r in mg.merge(lines).collect()}
    assert merged == {"u1": "canon", "u2": "a", None: "na"}
    ranks = sorted(r.rank for r in mg.merge(lines).collect())
    assert ranks == [1, 2, 3]


def test_merge_fails_on_bad_canonical(spark):
    lines = lines_table(spark, [("jobs.jsonl", ["[1, 2]"]), ("shards/jobs.a.jsonl", [line("u1")])])
    with pytest.raises(ValueError):
        mg.merge(lines).collect()


def test_merging_the_output_again_changes_nothing(spark):
    lines = lines_table(spark, [
        ("jobs.jsonl", [line("u1", "x")]),
        ("shards/jobs.a.jsonl", [line("u2", "y"), line("u1", "z")]),
    ])
    once = mg.merge(lines)
    as_lines = once.orderBy("rank").select(F.to_json(F.struct(*schemas.LISTING_COLUMNS)).alias("line")).collect()
    again = mg.merge(lines_table(spark, [("jobs.jsonl", [r.line for r in as_lines])]))
    ranked = [sorted(tuple(r) for r in df.select("rank", "job_url", "job_title").collect()) for df in (once, again)]
    assert ranked[0] == ranked[1]


def test_only_single_objects_count(spark):
    lines = {'{"a":1}': True, ' {"a":{"b":[1]}} ': True, '{"a":1,"a":2}': True, '{"a":1} xyz': False,
             '{"a":1}{"b":2}': False, '{"a":1},': False, '{"a":1},{"b":2}': False, "[1]": False, "": False, '{"a"': False}
    rows = spark.createDataFrame([(line,) for line in lines], "line string")
    got = {r.line: r.ok for r in rows.select("line", mg.is_json_object(F.col("line")).alias("ok")).collect()}
    assert got == lines
