"""Jobs over postings, runs and the merged dataset, with their results written out.

All pages, companies, pay and requests in this file are made up for the test.
"""

import datetime as dt
import json
import random
import statistics

import pytest

from jobtide import schemas
from jobtide.operators import details
from jobtide.plans import descriptions, market, postings
from jobtide.session import scratch_path

from helpers import at, card

CORE, SIDE = ("Borduria", "Core", "Dev"), ("Borduria", "Side", "Clerk")
ONE, TWO, THREE = "https://jobs.test/1?x=1", "https://jobs.test/2", "https://jobs.test/3"


def page(number, unit, start, body, hour, device="dev1"):
    return (number, device, *unit, start, 200, body, at(hour))


def detail(number, url, text, level, pay=None):
    salary = f'<span class="job-details-salary-estimate__total-salary">{pay}</span>' if pay else ""
    return (number, url, 200, f'{salary}<div class="show-more-less-html__markup">{text}</div>'
            f'<li class="description__job-criteria-item"><h3 class="description__job-criteria-subheader">'
            f'Seniority level</h3><span class="description__job-criteria-text">{level}</span></li>', at(20))


def line(url, title, company, **more):
    return json.dumps({"job_url": url, "job_title": title, "company_name": company, "location": "Oslo", **more})


FIRST = card("Engineer", "Acme", "Oslo", "$10/hr - $20/hr", ONE, "2026-04-01")
PAGES = [
    page(1, CORE, 0, FIRST, 1), page(1, CORE, 0, FIRST, 1),
    page(2, CORE, 1, card("Clerk", "Beta", "Oslo", "$100 - $300", TWO, None), 2),
    page(3, SIDE, 0, card("Clerk II", "Beta", "Oslo", "$100 - $300", TWO, None), 3),
    page(4, SIDE, 1, card("Engineer", "Acme", "Oslo", "$10/hr - $20/hr", ONE, "2026-04-01")
         + card("Cook", "Gamma", "Oslo", None, THREE, None), 4),
    # A later capture of the first page, which only the history uses.
    page(5, CORE, 0, card("Senior Engineer", "Acme", "Oslo", None, ONE + "&y", None), 5),
    page(6, CORE, 0, FIRST, 5),
]
TABLES = {
    "search_captures": PAGES,
    "detail_captures": [detail(1, ONE, "Build things, build", "Senior"), detail(2, TWO, "File THINGS", "Senior", "€5 - €9"),
                        detail(3, "https://jobs.test/unknown", "Never found", "Senior")],
    "cursor_events": [(7, "b", "|".join(CORE), "set", 1, at(1))],
    "job_taxonomy": [(0, "Core", None, [("Dev", [])]), (1, "Side", None, [("Clerk", [])])],
    "country_list": [("Borduria", 0, 0)],
    "shard_lines": [
        ("jobs.jsonl", 1, line(TWO, "Old clerk", "Beta", country="Borduria", category="Core")),
        ("jobs.jsonl", 2, line(None, "Nameless", "Acme")),
        # One object, although a key occurs twice.
        ("shards/jobs.a.jsonl", 1, '{"job_url": "u", "job_url": "https://jobs.test/9?q", "company_name": "Acme", "description": "x"}'),
        ("shards/jobs.dev1.jsonl", 1, line(ONE, "Never used", "Acme")), ("shards/jobs.dev1.jsonl", 2, "{} {}"),
    ],
    "run_requests": [
        (1, "b", None, None, None, "core", False, False, at(1)), (2, "b", 1, 1, None, None, False, False, at(2)),
        (3, "b", None, None, None, "Core", False, False, at(3)), (4, "b", None, None, None, "side", False, True, at(4)),
        (5, "b", None, None, "borduria, Borduria", "Core", False, False, at(5)),
        (6, None, 1, 1, None, None, False, False, at(5)), (7, "", None, None, "Atlantis", None, False, True, at(6)),
        (8, "", None, None, None, "core", False, False, at(7)),
    ],
}


@pytest.fixture(scope="module")
def folder(spark):
    root = scratch_path(spark, "t-postings")
    for name, rows in TABLES.items():
        spark.createDataFrame(rows, schemas.TABLES[name]).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root


def rows(df, *columns):
    return sorted((tuple(row) for row in (df.select(*columns) if columns else df).collect()), key=repr)


def test_history_counts_a_returning_state_anew(spark, folder):
    found = postings.posting_history(spark, folder)
    key = "https://jobs.test/1"
    hour = {i: at(i).replace(tzinfo=None) for i in range(9)}
    assert rows(found.filter(f"posting_key = '{key}'"), "version", "job_title", "sightings", "valid_from", "valid_to") == [
        (1, "Engineer", 2, hour[1], hour[5]), (2, "Senior Engineer", 1, hour[5], hour[5]), (3, "Engineer", 1, hour[5], None)]
    assert rows(found.filter(f"posting_key = '{TWO}'"), "version", "job_title", "sightings") == [
        (1, "Clerk", 1), (2, "Clerk II", 1)]
    assert found.count() == 6


def test_yearly_pay_by_seniority(spark, folder):
    found = rows(postings.pay_by_seniority(spark, folder))
    assert found == [
        ("Core", "Senior", "EUR", 1, 7.0), ("Core", "Senior", "USD", 1, 31200.0),
        ("Side", "Senior", "EUR", 1, 7.0), ("Side", "Senior", "USD", 1, 31200.0)]


def test_exact_medians(spark):
    rng = random.Random(4)
    groups = {name: [rng.randint(0, 9) / 2 for _ in range(size)] for name, size in [("a", 1), ("b", 2), ("c", 31), ("d", 64)]}
    table = spark.createDataFrame([(name, x) for name, xs in groups.items() for x in xs], "name string, x double")
    assert rows(postings.exact_medians(table, ["name"], "x")) == [
        (name, len(xs), statistics.median(xs)) for name, xs in sorted(groups.items())]


def test_words_by_category(spark, folder):
    assert rows(descriptions.description_terms(spark, folder)) == [
        (category, word, n, n / 2, 1.0)
        for category in ("Core", "Side") for word, n in [("build", 1), ("file", 1), ("things", 2)]]


def test_merged_dataset_and_report(spark, folder):
    published = market.collect_and_merge(spark, folder, root := scratch_path(spark, "t-market"))
    # The core search resumes at its cursor, so the engineer comes from the other one.
    want = [(1, None, "https://jobs.test/9?q"), (2, "Nameless", None), (3, "Old clerk", TWO), (4, "Cook", THREE),
            (5, "Engineer", ONE)]
    assert rows(published, "rank", "job_title", "job_url") == want
    assert rows(market.collect_and_merge(spark, folder, root), "rank", "job_title", "job_url") == want
    assert rows(market.market_report(spark, folder)) == sorted([
        ("all", None, None, 4, 3, 1 / 4, 2 / 4),
        ("country", None, None, 1, 1, 0.0, 1.0), ("country", "Borduria", None, 3, 3, 1 / 3, 1 / 3),
        ("category", None, None, 1, 1, 0.0, 1.0), ("category", None, "Core", 1, 1, 0.0, 0.0),
        ("category", None, "Side", 2, 2, 1 / 2, 1 / 2),
        ("country_category", None, None, 1, 1, 0.0, 1.0), ("country_category", "Borduria", "Core", 1, 1, 0.0, 0.0),
        ("country_category", "Borduria", "Side", 2, 2, 1 / 2, 1 / 2)], key=repr)


def walk(folder_rows):
    """The runs one by one: what each request collects, as (run, shard, unit, start, next_start)."""
    chains = {CORE: {0: 1, 1: 1}, SIDE: {0: 1, 1: 2}}
    covers = {1: [CORE], 2: [CORE, SIDE], 3: [CORE], 4: [SIDE], 5: [CORE], 6: [CORE, SIDE], 8: [CORE]}
    state, out = {("b", CORE): 1}, []
    for run_id, device_id, device, _, _, _, _, reset, _ in folder_rows:
        if run_id not in covers:
            continue
        shard = device_id or (f"dev{device}" if device else "local")
        if reset:
            state = {key: at for key, at in state.items() if key[0] != shard}
        for unit in covers[run_id]:
            at_, seen = state.get((shard, unit), 0), []
            while at_ in chains[unit]:
                seen.append(at_)
                at_ += chains[unit][at_]
            state[shard, unit] = at_
            out += [(run_id, shard, *unit, start, at_) for start in seen]
    return sorted(out, key=repr)


def test_details_of_other_urls_are_not_read(spark, folder):
    captures = spark.createDataFrame(TABLES["detail_captures"], schemas.DETAIL_CAPTURES)
    listed = spark.createDataFrame([(ONE,), (TWO,), (None,)], "job_url string")
    assert rows(details.of_listings(captures, listed), "job_url") == [(ONE,), (TWO,)]
