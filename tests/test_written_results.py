"""Reports on captures, cursors and listing files, with their results written out.

All rows are made up for the tests: two searches, one of them captured by
devices whose ids differ only in characters that shard names do not keep, and
four listing files, one of which is broken on purpose.
"""

import datetime as dt

import pytest

from jobtide import schemas
from jobtide.plans import analytics, listings, merge, progress, sinks, units
from jobtide.session import scratch_path

from helpers import at, card

DEV, OPS = ("Borduria", "Core", "Dev"), ("Borduria", "Core", "Ops")
DEV_ID, OPS_ID = "|".join(DEV), "|".join(OPS)
ONE = card("Engineer", "Acme", "Oslo", None, "https://jobs.test/1", None)
TWO = card("Clerk", "Beta", "Bergen", None, "https://jobs.test/2", None)
DAY = dt.date(2026, 4, 9)

TABLES = {
    "search_captures": [
        (1, "dev 1", *DEV, 0, 200, ONE, at(3)),
        (1, "dev 1", *DEV, 0, 200, ONE, at(3)),  # delivered twice
        (2, "dev_1", *DEV, 0, 200, TWO, at(2)),
        (3, "dev/2", *DEV, 1, 500, None, at(5)),
        (4, "dev/2", *DEV, 1, 200, "", at(4)),
        (5, "dev/2", *OPS, 2, 200, ONE, at(6)),
        (6, "dev/2", *OPS, 2, 200, ONE, at(7)),
        (7, "dev/2", *OPS, 5, 200, ONE, at(1)),
    ],
    "detail_captures": [(1, "u", 200, "a", at(5)), (1, "u", 200, None, at(5)), (2, "u", 200, "a", at(5))],
    "cursor_events": [
        (0, "dev_1", DEV_ID, "set", 4, at(1)),
        (1, "dev_1", OPS_ID, "set", 9, at(1)),
        (2, "dev 1", DEV_ID, "set", 0, at(1)),
        (3, "dev/2", OPS_ID, "set", 3, at(1)),
        (4, "dev/2", OPS_ID, "set", 5, at(1)),
        (5, "dev 2", OPS_ID, "reset", None, at(1)),
        (6, "dev/2", OPS_ID, "set", 3, at(1)),
    ],
    "job_taxonomy": [(0, "Core", None, [("Dev", []), ("Ops", None)])],
    "country_list": [("Borduria", 0, None), ("Syldavia", 1, 0)],
    "shard_lines": [
        ("jobs.jsonl", 1, '{"job_url": "a", "job_title": "X"}'),
        ("jobs.jsonl", 2, '{"job_url": null}'),
        ("shards/a", 1, '{"job_url": "a"}'),
        ("shards/a", 2, '{"job_url": "b", "description": "d", "salary": {"min_amount": 1}}'),
        ("shards/a", 3, '{"job_url": "b"}'),
        ("shards/b", 1, '{"job_url": "only here"}'),
        ("shards/b", 2, "{"),
        ("shards/c", 1, '{"job_url": "b"}'),
        ("shards/c", 2, '{"job_url": "c"}'),
        ("shards/c", 3, "{}"),
    ],
}

EXPECTED = [
    (listings.capture_quarantine, None, [
        (1, "repeat"), (1, "superseded"), (3, "failed"), (4, "empty"), (6, "superseded")]),
    (listings.captured_pages_scan, ["capture_id"], [(2,), (5,), (7,)]),
    (units.uncaptured_units, None, [(1, "Syldavia|Core|Dev"), (3, "Syldavia|Core|Ops")]),
    (analytics.capture_status_summary, None, [
        ("dev_1", DAY, 200, 3, 0), ("dev_2", DAY, 200, 4, 1), ("dev_2", DAY, 500, 1, 1)]),
    (analytics.multi_shard_units, None, [(DEV_ID, ["dev_1", "dev_2"])]),
    (analytics.shard_name_collisions, None, [("dev_1", ["dev 1", "dev_1"]), ("dev_2", ["dev 2", "dev/2"])]),
    (analytics.exact_repeat_rows, None, [("detail_captures", 1, 2, True), ("search_captures", 1, 2, False)]),
    (analytics.recapture_conflicts, None, [(*DEV, 0, 2, 2, 2)]),
    (analytics.capture_lateness, ["capture_id", "lateness_seconds"], [(2, 3600), (4, 3600), (7, 6 * 3600)]),
    (progress.cursor_latest, None, [
        ("dev_1", DEV_ID, 4, 1), ("dev_1", OPS_ID, 9, 1), ("dev 1", DEV_ID, 0, 1), ("dev/2", OPS_ID, 3, 3)]),
    (progress.cursor_reset, None, [("dev_2", OPS_ID, 3)]),
    (progress.cursor_resume, None, [(*DEV, 0, 0), (*OPS, 5, 3)]),
    (merge.shard_union, None, [
        ("jobs.jsonl", 0, 2, 2, 1, 2), ("shards/a", 1, 3, 2, 0, 2), ("shards/c", 3, 3, 3, 1, 3)]),
    (merge.merge_delta, None, [("b", "shards/a", 2), ("c", "shards/c", 2)]),
    (sinks.shard_write, None, [("dev 1", "dev_1", 2), ("dev_1", "dev_1", 1), ("dev/2", "dev_2", 5)]),
]


@pytest.fixture(scope="module")
def folder(spark):
    root = scratch_path(spark, "t-written")
    for name, rows in TABLES.items():
        spark.createDataFrame(rows, schemas.TABLES[name]).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("job,columns,rows", EXPECTED, ids=[job.__name__ for job, _, _ in EXPECTED])
def test_result(spark, folder, job, columns, rows):
    found = job(spark, folder)
    found = found.select(*columns) if columns else found
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, rows))


def test_every_listing_is_in_its_shard(spark, folder):
    out = scratch_path(spark, "t-shards")
    sinks.shard_write(spark, folder, out)
    want = [("dev_1", "https://jobs.test/2"), ("dev_2", "https://jobs.test/1"), ("dev_2", "https://jobs.test/1")]
    for back in (spark.read.json(f"{out}/jsonl"), spark.read.option("header", "true").csv(f"{out}/csv")):
        assert sorted(map(tuple, back.select("shard", "job_url").collect())) == want


def test_one_search_is_reset(spark, folder):
    left = progress.cursor_reset(spark, folder, "dev_1", OPS_ID)
    assert sorted(map(tuple, left.collect())) == [("dev_1", DEV_ID, 0), ("dev_2", OPS_ID, 3)]
