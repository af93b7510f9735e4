"""Page choice, chains and the ingest result against plain-Python walks.

The card table comes from the Spark extractor (tested on its own in
test_markup); everything after it is recomputed here row by row.
"""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from jobtide.operators.ingest import ListingPipeline
from jobtide.plans import listings, progress
from jobtide.sources.tables import Catalog

from helpers import data_root

UNIT = ["country", "category", "keyword"]


# The shard that each worker name of the tables writes to.
SHARDS = {"Lab PC #0": "Lab_PC__0", "Lab_PC__0": "Lab_PC__0", "dev1": "dev1", "nœud-0": "nœud-0"}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


@pytest.fixture(scope="module")
def captures(folder):
    return pd.read_parquet(os.path.join(folder, "search_captures.parquet"))


def usable(df):
    return df[(df.status == 200) & df.html.notna() & (df.html != "")]


def test_page_choice(spark, folder, captures):
    got = listings.captured_pages_scan(spark, folder).select("country", "category", "keyword", "start",
                                                             "capture_id").toPandas()
    u = usable(captures).sort_values(["fetched_at", "capture_id"])
    want = u.groupby(UNIT + ["start"], as_index=False).first()[UNIT + ["start", "capture_id"]]
    merged = got.merge(want, on=UNIT + ["start"], how="outer", suffixes=("_got", "_want"))
    assert len(got) == len(want)
    assert (merged.capture_id_got == merged.capture_id_want).all()


def walk(nodes, has_row, has_usable, root):
    """Follow a unit's chain from ``root``: (pages, cards, final, reason, starts)."""
    cur, pages, cards, starts = root, 0, 0, []
    while nodes.get(cur, 0) > 0:
        starts.append(cur)
        pages += 1
        cards += nodes[cur]
        cur = cur + nodes[cur]
    if cur not in has_row:
        reason = "missing"
    elif not has_usable.get(cur, False):
        reason = "failed"
    else:
        reason = "no_cards"
    return pages, cards, cur, reason, starts


def brute_chains(spark, folder, captures, roots):
    p = ListingPipeline(Catalog(spark, folder).search_captures)
    nodes = p.nodes.toPandas()
    out = {}
    for unit, grp in captures.groupby(UNIT):
        n = nodes[(nodes.country == unit[0]) & (nodes.category == unit[1]) & (nodes.keyword == unit[2])]
        node_map = dict(zip(n.start, n.n))
        has_row = set(grp.start)
        has_usable = {s: True for s in usable(grp).start}
        out[unit] = walk(node_map, has_row, has_usable, roots.get(unit, 0))
    return out


def test_page_chain(spark, folder, captures):
    want = brute_chains(spark, folder, captures, {})
    p = ListingPipeline(Catalog(spark, folder).search_captures)
    members, summary = p.chain(p.zero_roots)
    got = {tuple(r[c] for c in UNIT): (r.pages, r.valid_cards, r.final_start, r.stop_reason)
           for r in summary.collect()}
    assert got == {k: v[:4] for k, v in want.items()}
    got_members = sorted(tuple(r) for r in members.select(*UNIT, "start").collect())
    want_members = sorted(k + (s,) for k, v in want.items() for s in v[4])
    assert got_members == want_members


def cursor_roots(folder):
    ev = pd.read_parquet(os.path.join(folder, "cursor_events.parquet")).sort_values("event_id")
    state = {}
    for e in ev.itertuples():
        shard = SHARDS[e.device_id]
        if e.kind == "set" and e.unit_id is not None:
            state[(shard, e.unit_id)] = (e.next_start, e.event_id)
        elif e.kind == "reset" and e.unit_id is not None:
            state.pop((shard, e.unit_id), None)
        elif e.kind == "reset":
            for key in [k for k in state if k[0] == shard]:
                del state[key]
    best = {}
    for (shard, uid), (nxt, eid) in state.items():
        if uid not in best or eid > best[uid][1]:
            best[uid] = (nxt, eid)
    return {uid: v[0] for uid, v in best.items()}


def test_ingest(spark, folder, captures):
    roots_by_id = cursor_roots(folder)
    units = captures[UNIT].drop_duplicates()
    roots = {tuple(u): roots_by_id.get("|".join(u), 0) for u in units.itertuples(index=False)}
    chains = brute_chains(spark, folder, captures, roots)
    prov = ListingPipeline(Catalog(spark, folder).search_captures).listings.toPandas()
    on_chain = {(k, s) for k, v in chains.items() for s in v[4]}
    prov["_k"] = list(zip(prov.country, prov.category, prov.keyword))
    keep = prov[[((k, s) in on_chain) for k, s in zip(prov._k, prov.start)]]
    first = keep.sort_values(["start", "card_pos"]).groupby(UNIT + ["job_url"], as_index=False).first()
    got = progress.search_capture_ingest(spark, folder).toPandas()
    assert len(got) == len(first)
    got_keys = set(zip(got.country, got.category, got.keyword, got.job_url, got.start, got.card_pos))
    want_keys = set(zip(first.country, first.category, first.keyword, first.job_url, first.start,
                        first.card_pos))
    assert got_keys == want_keys
    finals = {k: v[2] for k, v in chains.items()}
    for r in got.itertuples():
        assert r.next_start == finals[(r.country, r.category, r.keyword)]
        assert r.shard == SHARDS[first.set_index(UNIT + ["job_url"]).loc[
            (r.country, r.category, r.keyword, r.job_url)].device_id]


def test_enrich_adds_no_rows_and_prefers_details(spark, folder):
    from jobtide.plans import details

    got = details.detail_enrich(spark, folder)
    base = listings.provenance_tag(spark, folder)
    assert got.count() == base.count()
    det = details.detail_extract(spark, folder).toPandas().set_index("job_url")
    card = base.select("capture_id", "card_pos", "salary").toPandas().set_index(["capture_id", "card_pos"])
    for r in got.toPandas().itertuples():
        d = det.loc[r.job_url] if r.job_url in det.index else None
        if d is not None and isinstance(d.description, str) and d.description != "":
            assert r.description == d.description
        else:
            assert r.description is None
        card_salary = card.loc[(r.capture_id, r.card_pos)].salary
        expect = d.salary if d is not None and d.salary is not None else card_salary
        assert (None if r.salary is None else tuple(r.salary)) == (None if expect is None else tuple(expect))
