"""Streams that begin with nothing to store go on when good rows arrive; all rows are made up for the test."""

from jobtide import schemas
from jobtide.session import scratch_path
from jobtide.streaming.captures import CaptureStreamJob
from jobtide.streaming.details import LateDetailUpdate
from jobtide.streaming.merge import IncrementalMerge

from helpers import at, card

UNIT = ("Borduria", "Core", "Dev")
GOOD = card("Engineer", "Acme", "Oslo", "$10 - $20", "https://jobs.test/1", None)


def test_captures_without_a_listing_first(spark):
    job = CaptureStreamJob(spark, scratch_path(spark, "t-first"), views=("ingest", "pay"))
    assert job.ingest_result().collect() == [] == job.pay_result().collect()
    batches = [
        [(1, "d", *UNIT, 0, 500, None, at(1))],
        [(2, "d", *UNIT, 7, 200, "<p>no cards</p>", at(1))],
        [(3, "d", *UNIT, 0, 200, GOOD, at(2))],
    ]
    for number, rows in enumerate(batches):
        assert job.ingest_result().collect() == [] == job.pay_result().collect()
        job.process(spark.createDataFrame(rows, schemas.SEARCH_CAPTURES), number)
    assert [(row.job_url, row.next_start) for row in job.ingest_result().collect()] == [("https://jobs.test/1", 1)]
    assert [row.listings for row in job.pay_result().collect()] == [1]


def test_bad_file_first(spark):
    job = IncrementalMerge(spark, scratch_path(spark, "t-first-file"))
    assert job.result().collect() == []
    for number, lines in enumerate([[("shards/a", 1, "{")], [("shards/b", 1, '{"job_url": "u"}')]]):
        job.process(spark.createDataFrame(lines, schemas.SHARD_LINES), number)
    assert [(row.rank, row.job_url, row.file_name) for row in job.result().collect()] == [(1, "u", "shards/b")]


def test_failed_details_first(spark):
    job = LateDetailUpdate(spark, scratch_path(spark, "t-first-detail"))
    listing = [(1, 0, "https://jobs.test/1", None, None)]
    job.write_listings(spark.createDataFrame(
        listing, "capture_id bigint, card_pos int, job_url string, description string, "
                 "salary struct<min_amount:bigint,max_amount:bigint,currency:string>"))
    page = '<div class="show-more-less-html__markup">Build</div>'
    for number, (status, html) in enumerate([(500, None), (200, page)]):
        job.process(spark.createDataFrame([(number, "https://jobs.test/1", status, html, at(2))], schemas.DETAIL_CAPTURES), number)
        assert [row.description for row in job.result().collect()] == ["Build" if number else None]
