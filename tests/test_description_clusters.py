"""Description clusters against all pairs, and a text on very many URLs; all texts are made up for the test."""

import random

from pyspark.sql import functions as F

from jobtide.plans import descriptions
from jobtide.session import materialize
from test_near_duplicates import shingles


def test_clusters_hold_like_texts_and_links(spark):
    rng = random.Random(21)
    vocabulary = [f"w{i}" for i in range(300)]
    docs = []
    for base in range(12):
        words = [rng.choice(vocabulary) for _ in range(rng.randint(30, 90))]
        for copy in range(rng.randint(1, 9)):
            edited = list(words)
            for _ in range(copy):
                edited[rng.randrange(len(edited))] = rng.choice(vocabulary)
            docs.append((f"https://jobs.test/{base}-{copy}", " ".join(edited)))
    docs += [("https://jobs.test/same", docs[0][1].upper().replace(" ", ", ")), ("https://jobs.test/short", "one two three four")]
    found = {row.job_url: row for row in descriptions.cluster_descriptions(
        spark.createDataFrame(docs, "job_url string, description string")).collect()}
    sets = {url: shingles(text) for url, text in docs if shingles(text)}
    assert set(found) == set(sets)
    assert found["https://jobs.test/same"].cluster == found[docs[0][0]].cluster
    alike = {(a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b]) for a in sets for b in sets if a < b}
    near = [pair for pair, share in alike.items() if share >= 0.9]
    assert sum(found[a].cluster == found[b].cluster for a, b in near) >= 0.9 * len(near) > 0
    # Every cluster hangs together by pairs of similarity 0.7 or more.
    reach = {url: url for url in sets}
    for _ in sets:
        for (a, b), share in alike.items():
            if share >= 0.7:
                reach[a] = reach[b] = min(reach[a], reach[b])
    members = {}
    for url, row in found.items():
        members.setdefault(row.cluster, []).append(url)
    for cluster, urls in members.items():
        assert cluster == min(urls) and {found[url].cluster_size for url in urls} == {len(urls)}
        assert len({reach[url] for url in urls}) == 1


def test_one_text_on_many_urls_gives_one_row_each(spark):
    url = F.concat(F.lit("https://jobs.test/"), F.col("id").cast("string"))
    docs = spark.range(100_000).select(url.alias("job_url"), F.lit("one two three four five six").alias("description"))
    found = descriptions.cluster_descriptions(docs)
    assert [tuple(row) for row in found.groupBy("cluster", "cluster_size").count().collect()] == [
        ("https://jobs.test/0", 100_000, 100_000)]


def test_texts_are_stored_as_words(spark, monkeypatch):
    stored = {}

    def spy(df, name):
        stored[name] = df.columns
        return materialize(df, name)

    monkeypatch.setattr(descriptions, "materialize", spy)
    docs = [(f"https://jobs.test/{i}", "One two, three four five six") for i in range(3)]
    found = descriptions.cluster_descriptions(spark.createDataFrame(docs, "job_url string, description string"))
    assert {row.cluster_size for row in found.collect()} == {3}
    assert stored["texts"] == ["text_id", "text"] and not any("shingles" in columns for columns in stored.values())
