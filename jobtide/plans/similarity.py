"""Jobs that relate listings to each other: near-duplicate descriptions,
overlapping searches, and a title classifier.

All three avoid forming all pairs of a large group.  Near duplicates are
found by MinHash banding, so only descriptions that agree on a whole band
meet; overlapping units are linked to one representative per posting (a
star, not a clique) and joined into components by label contraction with
pointer jumping; the classifier is Spark ML over hashed title words.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.functions import vector_to_array
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.functions.text import normal_form, posting_key, unit_id
from jobtide.operators import details, pages
from jobtide.plans.analytics import match_titles, taxonomy_names
from jobtide.session import materialize
from jobtide.sources.tables import Catalog

UNIT = pages.UNIT

# MinHash banding: BANDS bands of ROWS hashes each.  A pair with Jaccard
# similarity s shares a band with probability 1 - (1 - s**ROWS)**BANDS:
# 0.998 at s = 0.9, 0.96 at s = 0.8 and 0.32 at s = 0.5.
BANDS = 6
ROWS = 4
SHINGLE_WORDS = 3
MIN_WORDS = 5


def word_lists(docs: DataFrame, text_col: str = "description") -> DataFrame:
    """``job_url, words``: the lower-cased words (runs of letters or digits) of texts of at least five."""
    words = F.regexp_extract_all(F.lower(F.col(text_col)), F.lit(r"[\p{L}\p{N}]+"), 0)
    return docs.select("job_url", words.alias("words")).filter(F.size("words") >= MIN_WORDS)


def shingles_of(words: Column) -> Column:
    """The distinct runs of three words in a list of at least as many."""
    idx = F.sequence(F.lit(0), F.size(words) - SHINGLE_WORDS)
    return F.array_distinct(
        F.transform(idx, lambda i: F.concat_ws(" ", *[F.get(words, i + k) for k in range(SHINGLE_WORDS)]))
    )


def shingle_sets(docs: DataFrame, text_col: str = "description") -> DataFrame:
    """``job_url, shingles``: distinct runs of three words, for texts of at least five words."""
    return word_lists(docs, text_col).select("job_url", shingles_of(F.col("words")).alias("shingles"))


def minhash_bands(texts: DataFrame) -> DataFrame:
    """``text_id, band_key``: one row per band of each text's MinHash signature."""
    seeds = F.array(*[F.lit(s) for s in range(BANDS * ROWS)])
    sig = F.transform(seeds, lambda s: F.array_min(F.transform("shingles", lambda x: F.xxhash64(x, s))))
    # Shingles named only once would be worked out anew for every seed.
    with_sig = texts.select("text_id", F.when(F.size("shingles") > 0, sig).alias("_sig"))
    bands = F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)),
        lambda b: F.xxhash64(b, F.slice("_sig", b * ROWS + 1, ROWS)),
    )
    return with_sig.select("text_id", F.explode(bands).alias("band_key"))


def similar_texts(texts: DataFrame, threshold: float) -> DataFrame:
    """Pairs ``text_a < text_b`` whose exact shingle Jaccard is at least ``threshold``."""
    bands = minhash_bands(texts)
    a, b = bands.alias("a"), bands.alias("b")
    cands = (
        a.join(b, F.col("a.band_key") == F.col("b.band_key"))
        .filter(F.col("a.text_id") < F.col("b.text_id"))
        .select(F.col("a.text_id").alias("text_a"), F.col("b.text_id").alias("text_b"))
        .distinct()
    )
    sa = texts.select(F.col("text_id").alias("text_a"), F.col("shingles").alias("_sa"))
    sb = texts.select(F.col("text_id").alias("text_b"), F.col("shingles").alias("_sb"))
    inter = F.size(F.array_intersect("_sa", "_sb"))
    union = F.size(F.array_union("_sa", "_sb"))
    return (
        cands.join(sa, "text_a").join(sb, "text_b")
        .select("text_a", "text_b", (inter / union).alias("similarity"))
        .filter(F.col("similarity") >= threshold)
    )


def near_duplicate_pairs(sets: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Pairs ``url_a < url_b`` whose exact shingle Jaccard is at least ``threshold``.

    Each distinct shingle set is compared once, however many URLs carry it;
    URLs come in only when the result is written out.
    """
    text_id = F.sha2(F.array_join(F.array_sort("shingles"), "|"), 256)
    named = sets.select("job_url", text_id.alias("text_id"), "shingles")
    texts = materialize(named.groupBy("text_id").agg(F.first("shingles").alias("shingles")), "texts")
    equal = texts.select(F.col("text_id").alias("text_a"), F.col("text_id").alias("text_b"),
                         F.lit(1.0).alias("similarity"))
    one = named.select(F.col("text_id").alias("text_a"), F.col("job_url").alias("_a"))
    other = named.select(F.col("text_id").alias("text_b"), F.col("job_url").alias("_b"))
    return (
        similar_texts(texts, threshold).unionByName(equal)
        .join(one, "text_a").join(other, "text_b")
        .filter((F.col("text_a") != F.col("text_b")) | (F.col("_a") < F.col("_b")))
        .select(F.least("_a", "_b").alias("url_a"), F.greatest("_a", "_b").alias("url_b"), "similarity")
    )


def description_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of job URLs whose detail descriptions are nearly the same."""
    chosen = details.chosen_details(Catalog(spark, data_dir).detail_captures)
    docs = chosen.filter(F.col("description").isNotNull()).select("job_url", "description")
    return near_duplicate_pairs(materialize(shingle_sets(docs), "shingles"))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``node, component``: the smallest node id reachable from each node.

    Label contraction: every round maps the edges onto the current labels,
    hooks each label to its smallest neighbouring label (only to smaller
    ones, so the hooks form a forest), jumps pointers until every label
    points at its root, and relabels.  Edges between merged labels vanish,
    so the edge set shrinks every round and about log2(n) rounds suffice;
    no node's neighbourhood is ever collected.
    """
    labels = materialize(nodes.select("node", F.col("node").alias("label")), "cc-labels")
    und = edges.select("src", "dst").unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    )
    links = materialize(und.filter(F.col("src") != F.col("dst")).distinct(), "cc-links")
    while True:
        of_src = labels.select(F.col("node").alias("src"), F.col("label").alias("a"))
        of_dst = labels.select(F.col("node").alias("dst"), F.col("label").alias("b"))
        links = materialize(
            links.join(of_src, "src").join(of_dst, "dst")
            .filter(F.col("a") != F.col("b"))
            .select(F.col("a").alias("src"), F.col("b").alias("dst"))
            .distinct(),
            "cc-links",
        )
        if links.isEmpty():
            break
        parent = materialize(
            links.groupBy(F.col("src").alias("a")).agg(F.min("dst").alias("p"))
            .filter(F.col("p") < F.col("a")),
            "cc-parent",
        )
        while True:
            up = parent.select(F.col("a").alias("p"), F.col("p").alias("pp"))
            jumped = materialize(
                parent.join(up, "p", "left").select(
                    "a", F.coalesce("pp", "p").alias("p"), F.col("pp").isNotNull().alias("_moved")
                ),
                "cc-parent",
            )
            moved = not jumped.filter("_moved").isEmpty()
            parent = jumped.drop("_moved")
            if not moved:
                break
        roots = parent.select(F.col("a").alias("label"), F.col("p").alias("_root"))
        labels = materialize(
            labels.join(roots, "label", "left").select(
                "node", F.coalesce("_root", "label").alias("label")
            ),
            "cc-labels",
        )
    return labels.withColumnRenamed("label", "component")


def unit_overlap_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units grouped into components of searches that share postings."""
    listings = pages.provenance_listings(Catalog(spark, data_dir).search_captures)
    keyed = listings.select(
        unit_id(*[F.col(c) for c in UNIT]).alias("unit_id"),
        posting_key(F.col("job_url")).alias("posting_key"),
    ).distinct().checkpoint()
    nodes = keyed.select(F.col("unit_id").alias("node")).distinct()
    # Star edges: every unit of a posting links to the posting's smallest unit.
    hub = keyed.groupBy("posting_key").agg(F.min("unit_id").alias("_hub"))
    edges = keyed.join(hub, "posting_key").filter(F.col("unit_id") != F.col("_hub")).select(
        F.col("_hub").alias("src"), F.col("unit_id").alias("dst")
    )
    comps = connected_components(nodes, edges)
    sizes = comps.groupBy("component").agg(F.count("*").alias("component_size"))
    return comps.join(sizes, "component").select(
        F.col("node").alias("unit_id"), "component", "component_size"
    )


def title_training_set(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Distinct titles split into (labelled by a taxonomy match, unmatched).

    A title that matches jobs of several categories is labelled with the
    category matched by name if there is one, else the smallest category.
    """
    cat = Catalog(spark, data_dir)
    # Training passes over the titles several times; extract the pages once.
    titles = pages.provenance_listings(cat.search_captures).select("job_title").distinct().checkpoint()
    matched = match_titles(titles, cat.job_taxonomy)
    labels = matched.groupBy("job_title").agg(
        F.min_by("category", F.struct(F.when(F.col("via") == "name", 0).otherwise(1), F.col("category")))
        .alias("category")
    )
    unmatched = titles.join(labels, "job_title", "left_anti")
    return labels.checkpoint(), unmatched


def training_rows(spark: SparkSession, data_dir: str, labelled: DataFrame) -> DataFrame:
    """Matched titles plus the taxonomy's own job names and aliases, each
    with its category: the vocabulary a title is matched by."""
    names = taxonomy_names(Catalog(spark, data_dir).job_taxonomy).select(
        F.col("norm").alias("job_title"), "category"
    )
    return labelled.unionByName(names)


def title_model(train: DataFrame):
    """Spark ML pipeline: title words, hashed term counts, multinomial naive Bayes."""
    stages = [
        StringIndexer(inputCol="category", outputCol="label", handleInvalid="keep"),
        RegexTokenizer(inputCol="job_title", outputCol="_words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
        HashingTF(inputCol="_words", outputCol="features", numFeatures=1 << 16),
        NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial", smoothing=1.0),
    ]
    return Pipeline(stages=stages).fit(train)


def predict_categories(model, titles: DataFrame) -> DataFrame:
    labels = model.stages[0].labels
    to_name = IndexToString(inputCol="prediction", outputCol="category", labels=labels)
    scored = to_name.transform(model.transform(titles))
    return scored.select(
        "job_title", "category",
        F.array_max(vector_to_array(F.col("probability"))).alias("confidence"),
    )


def title_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted category of every title that matches no taxonomy name or alias,
    from a classifier trained on the titles that do match (and on the names
    and aliases themselves)."""
    labelled, unmatched = title_training_set(spark, data_dir)
    model = title_model(training_rows(spark, data_dir, labelled))
    return predict_categories(model, unmatched)


def title_match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category, the shares of its titles that reach one of its jobs by name, by alias or by the model only."""
    cat = Catalog(spark, data_dir)
    titles = materialize(
        pages.provenance_listings(cat.search_captures).select("category", "job_title").distinct(), "category-titles"
    )
    matched = materialize(match_titles(titles.select("job_title").distinct(), cat.job_taxonomy), "matched-titles")
    own = matched.groupBy("category", "job_title").agg(F.max("via").alias("via"))  # 'name' comes after 'alias'
    labelled, unmatched = title_training_set(spark, data_dir)
    placed = predict_categories(title_model(training_rows(spark, data_dir, labelled)), unmatched)
    placed = placed.select("category", "job_title", F.lit("model").alias("_placed"))
    reached = titles.join(own, ["category", "job_title"], "left").join(placed, ["category", "job_title"], "left")
    how = F.coalesce("via", "_placed", F.lit("none"))
    share = {"by_name": "name", "by_alias": "alias", "by_model": "model", "unreached": "none"}
    return reached.groupBy("category").agg(
        F.count("*").alias("titles"), *[F.avg((how == kind).cast("double")).alias(name) for name, kind in share.items()]
    )


def implied_categories(spark: SparkSession, data_dir: str, titles: DataFrame) -> DataFrame:
    """``job_title, category`` for titles that contain, as whole words, the
    names or aliases of jobs of exactly one category.

    Runs of title words, as long as the longest name, are joined by equality with the
    normal forms of names and aliases; no title is compared with every name.
    """
    names = taxonomy_names(Catalog(spark, data_dir).job_taxonomy).select("norm", "category").distinct()
    longest = names.agg(F.coalesce(F.max(F.size(F.split("norm", " "))), F.lit(1))).first()[0]
    words = F.split(normal_form(F.col("job_title")), " ")
    runs = titles.select("job_title", words.alias("_w")).select(
        "job_title",
        F.explode(F.flatten(F.transform(
            F.sequence(F.lit(1), F.lit(longest)),
            lambda k: F.transform(
                F.when(F.size("_w") >= k, F.sequence(F.lit(0), F.size("_w") - k))
                .otherwise(F.array().cast("array<int>")),
                lambda i: F.array_join(F.slice("_w", i + 1, k), " "),
            ),
        ))).alias("norm"),
    ).distinct()
    hits = runs.join(names, "norm").select("job_title", "category").distinct()
    return hits.groupBy("job_title").agg(
        F.count("*").alias("_n"), F.min("category").alias("category")
    ).filter(F.col("_n") == 1).drop("_n")


def title_model_agreement(spark: SparkSession, data_dir: str) -> tuple[float, int]:
    """Share of unmatched titles whose predicted category is the one implied by
    the job names they contain, and how many such titles there are.  The
    classifier never sees these titles or their implied labels."""
    labelled, unmatched = title_training_set(spark, data_dir)
    model = title_model(training_rows(spark, data_dir, labelled))
    implied = implied_categories(spark, data_dir, unmatched)
    scored = predict_categories(model, implied.select("job_title")).alias("p").join(
        implied.alias("t"), "job_title"
    )
    row = scored.agg(
        F.avg((F.col("p.category") == F.col("t.category")).cast("double")), F.count("*")
    ).first()
    return (float(row[0]) if row[0] is not None else 0.0), int(row[1])
