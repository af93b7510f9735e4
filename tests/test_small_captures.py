"""Jobs over a handful of captured pages, with their results written out.

All pages, companies and pay in this file are made up for the test.  One
search has pages at offsets 0 and 1, a failed page at offset 3, where its
chain ends, and a page at offset 9 that the chain never reaches.
"""

import datetime as dt

import pytest

from jobtide import schemas
from jobtide.plans import analytics, details, listings, progress
from jobtide.session import scratch_path
from jobtide.streaming.captures import CaptureStreamJob

from helpers import at, card

UNIT = ("Borduria", "Core", "Dev")
ONE, TWO, THREE = "https://jobs.test/1?x=1", "https://jobs.test/2", "https://jobs.test/3#top"


ENGINEER = card("Data Engineer", "Acme", "Oslo", "$10 - $20", ONE, "2026-04-01")
PAGES = [
    (1, "dev1", *UNIT, 0, 200, ENGINEER + card(None, "Acme", "Oslo", None, TWO, None), at(1)),
    (2, "dev1", *UNIT, 1, 200, card("Data Engineer", "Acme", "Oslo", "$10 - $30", ONE, "2026-04-01")
     + card("data  engineer", "ACME", "Oslo", None, TWO, "2026-04-08"), at(2)),
    (3, "dev1", *UNIT, 3, 500, None, at(3)),
    (4, "dev1", *UNIT, 9, 200, card("Clerk", "Beta", "Bergen", "€5 - €7", THREE, None), at(4)),
]
DETAIL = """<script type="application/ld+json">{"@type": "JobPosting", "title": "Data Engineer",
"datePosted": "2026-04-01", "hiringOrganization": {"name": "Acme"}, "employmentType": "FULL_TIME",
"jobLocation": {"address": {"addressLocality": "Oslo"}}}</script>
<span class="job-details-salary-estimate__total-salary">$11 - $22</span>
<div class="show-more-less-html__markup">Build things</div>
<li class="description__job-criteria-item"><h3 class="description__job-criteria-subheader">Level</h3>
<span class="description__job-criteria-text">Senior</span></li>"""
TABLES = {
    "search_captures": PAGES,
    "detail_captures": [(1, ONE, 200, DETAIL, at(5)), (2, TWO, 500, None, at(5))],
    "cursor_events": [(0, "dev1", "|".join(UNIT), "set", 3, at(1)), (1, "dev2", "|".join(UNIT), "set", 2, at(2)),
                      (2, "dev3", "|".join(UNIT), "set", 0, at(3))],
    "job_taxonomy": [(0, "Core", None, [("Data Engineer", []), ("Office Assistant", ["clerk"])])],
}

EXPECTED = [
    (listings.listing_required_filter, ["capture_id", "card_pos", "job_url"],
     [(1, 0, ONE), (2, 0, ONE), (2, 1, TWO), (4, 0, THREE)]),
    (listings.listing_quarantine, None, [(1, 1, "no_title")]),
    (listings.posting_dedup, None, [
        ("https://jobs.test/1", ONE, 1, 0, 1, 1), ("https://jobs.test/2", TWO, 2, 1, 1, 1),
        ("https://jobs.test/3", THREE, 4, 0, 1, 1)]),
    (listings.posting_lifetime, ["posting_key", "sightings", "units"], [
        ("https://jobs.test/1", 2, 1), ("https://jobs.test/2", 1, 1), ("https://jobs.test/3", 1, 1)]),
    (listings.listing_revisions, None, [(*UNIT, ONE, 2, ["salary"])]),
    (details.detail_salary_parse, None, [(ONE, "$11 - $22", (11, 22, "USD"))]),
    (details.jsonld_extract, None, [(ONE, "Data Engineer", "2026-04-01", "Acme", "Oslo", "FULL_TIME")]),
    (details.job_criteria_extract, None, [(ONE, "Level", "Senior")]),
    (details.detail_fetch_queue, None, [(TWO, 1), (THREE, 0)]),
    (progress.chain_gaps, None, [(*UNIT, 9, "failed")]),
    (progress.cursor_chain_check, None, [
        ("dev1", "|".join(UNIT), 3, 3, "ok"), ("dev2", "|".join(UNIT), 2, 3, "off_chain"),
        ("dev3", "|".join(UNIT), 0, 3, "ok")]),
    (progress.unit_yield, ["captures", "failed_captures", "pages", "valid_cards", "unique_urls", "stop_reason"],
     [(4, 1, 2, 3, 2, "failed")]),
    (analytics.salary_stats, None, [("Borduria", "USD", 1, 11, 22, 11.0, 22.0)]),
    (analytics.salary_median_approx, None, [("USD", 1, 22)]),
    (analytics.distinct_companies_approx, None, [("Borduria", 2, 2)]),
    (analytics.top_companies, None, [
        ("Borduria", 1, "ACME", 1), ("Borduria", 2, "Acme", 1), ("Borduria", 3, "Beta", 1)]),
    (analytics.postings_by_week, None, [
        ("Borduria", dt.date(2026, 3, 30), 1), ("Borduria", dt.date(2026, 4, 6), 1), ("Borduria", None, 1)]),
    (analytics.repost_detection, None, [("data engineer", "acme", "oslo", 2, "https://jobs.test/1")]),
    (analytics.title_to_job_match, None, [
        ("Data Engineer", "Core", "Data Engineer", "name"), ("data  engineer", "Core", "Data Engineer", "name"),
        ("Clerk", "Core", "Office Assistant", "alias")]),
]


@pytest.fixture(scope="module")
def folder(spark):
    root = scratch_path(spark, "t-small")
    for name, rows in TABLES.items():
        spark.createDataFrame(rows, schemas.TABLES[name]).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("job,columns,rows", EXPECTED, ids=[job.__name__ for job, _, _ in EXPECTED])
def test_result(spark, folder, job, columns, rows):
    found = job(spark, folder)
    found = found.select(*columns) if columns else found
    assert sorted(map(repr, map(tuple, found.toLocalIterator()))) == sorted(map(repr, map(as_row, rows)))


def as_row(values):
    from pyspark.sql import Row

    salary = Row("min_amount", "max_amount", "currency")
    return tuple(salary(*v) if isinstance(v, tuple) else v for v in values)


def test_late_capture_replaces_the_listings_of_the_one_used(spark):
    later = (2, "dev1", *UNIT, 0, 200, ENGINEER, at(2))
    earliest = (9, "dev1", *UNIT, 0, 200, card("Clerk", "Beta", "Bergen", None, THREE, None), at(1))
    job = CaptureStreamJob(spark, scratch_path(spark, "t-late"), views=("ingest", "pay"))
    batches = [spark.createDataFrame([row], schemas.SEARCH_CAPTURES) for row in (later, earliest)]
    job.process(batches[0], 0)
    assert [(r.job_url, r.next_start) for r in job.ingest_result().collect()] == [(ONE, 1)]
    assert [tuple(r) for r in job.pay_result().collect()] == [("USD", 1, 10, 20)]
    for _ in range(2):  # the second time as after a stop, with the same batch id
        job.process(batches[1], 1)
    assert [(r.job_url, r.next_start) for r in job.ingest_result().collect()] == [(THREE, 1)]
    assert job.pay_result().collect() == []


def test_stored_rows_do_not_grow_with_the_number_of_batches(spark):
    job = CaptureStreamJob(spark, scratch_path(spark, "t-many"), views=("ingest", "pay"), buckets=2)
    other = ("Syldavia", "Core", "Dev")
    stored = []
    for number in range(5):
        # Earlier and earlier captures of one page; the other search is touched once.
        rows = [(90 - number, "dev1", *UNIT, 0, 200, ENGINEER, at(9 - number))]
        rows += [(99, "dev1", *other, 0, 200, ENGINEER, at(9))] if number == 0 else []
        batch = spark.createDataFrame(rows, schemas.SEARCH_CAPTURES)
        for _ in range(1 + (number == 3)):  # one batch runs twice, as after a stop
            job.process(batch, number)
        stored.append({name: job.stored(name).count() for name in ("cards", "requests", "listings", "cursors", "pay")})
        assert [(r.country, r.next_start) for r in job.ingest_result().orderBy("country").collect()] == [
            ("Borduria", 1), ("Syldavia", 1)]
        assert [tuple(r) for r in job.pay_result().collect()] == [("USD", 2, 10, 20)]
    assert all(count <= 4 for count in stored[-1].values()) and stored[-1] == stored[-2]
    assert {r.capture_id for r in job.current("cards").collect()} == {86, 99}
