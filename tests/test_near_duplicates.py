"""MinHash banding against an all-pairs check on descriptions made up for the test."""

import random
import re

from jobtide.plans import similarity


def shingles(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return {" ".join(words[i:i + 3]) for i in range(len(words) - 2)} if len(words) >= 5 else None


def test_pairs_match_all_pairs_check(spark):
    rng = random.Random(11)
    vocab = [f"w{i}" for i in range(400)] + ["équipe", "Café", "プロダクト"]
    docs = []
    for base in range(30):
        words = [rng.choice(vocab) for _ in range(rng.randint(40, 120))]
        docs.append((f"https://jobs.test/{base}-0", " ".join(words)))
        for copy in range(1, rng.randint(1, 4)):
            edited = list(words)
            for _ in range(rng.randint(0, 3)):
                edited[rng.randrange(len(edited))] = rng.choice(vocab)
            docs.append((f"https://jobs.test/{base}-{copy}", " ".join(edited)))
    docs.append(("https://jobs.test/short", "too short text"))
    sets = {u: shingles(t) for u, t in docs if shingles(t)}
    truth = {}
    urls = sorted(sets)
    for i, a in enumerate(urls):
        for b in urls[i + 1:]:
            j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
            truth[(a, b)] = j

    df = spark.createDataFrame(docs, "job_url string, description string")
    got = {(r.url_a, r.url_b): r.similarity
           for r in similarity.near_duplicate_pairs(similarity.shingle_sets(df)).collect()}
    assert all(truth[p] >= 0.8 and abs(truth[p] - s) < 1e-9 for p, s in got.items())
    high = [p for p, j in truth.items() if j >= 0.9]
    assert high and sum(p in got for p in high) >= 0.9 * len(high)
