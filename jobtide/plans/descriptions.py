"""Jobs over the texts of job descriptions: groups of like texts, and telling words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.operators import details, pages
from jobtide.plans.similarity import connected_components, minhash_bands, shingles_of, word_lists
from jobtide.session import materialize
from jobtide.sources.tables import Catalog

# Two texts at similarity 0.9 differ from a third by at most 0.1 more than each
# other, so linking from 0.7 on keeps them together whatever text they are compared with.
LINK = 0.7


def representative_links(texts: DataFrame, least: float = LINK) -> DataFrame:
    """``src, dst``: links of like texts, at most one per text and MinHash band.

    In every band the smallest text stands for all that are like it.  Those that
    are not elect another one among themselves, until each has been compared
    with a text it is like or stands for itself.  A band of any size so gives
    rows in proportion to its texts, never their pairs.

    ``texts`` has ``text_id`` and ``text``, its words joined by spaces.  Shingles
    repeat every word three times, so texts travel as words and are cut into
    shingles where they are compared.
    """
    words = texts.select("text_id", F.split("text", " ").alias("words"))
    sets = words.select("text_id", shingles_of(F.col("words")).alias("shingles"))
    left, links = materialize(minhash_bands(sets).distinct(), "bands"), None
    while True:
        heads = left.groupBy("band_key").agg(F.min("text_id").alias("head"), F.count("*").alias("_n"))
        heads = materialize(heads.filter("_n > 1").select("band_key", "head"), "heads")
        asked = left.join(heads, "band_key").filter("text_id <> head")
        mine = texts.select("text_id", F.col("text").alias("_my_text"))
        theirs = texts.select(F.col("text_id").alias("head"), F.col("text").alias("_their_text"))
        alike = F.size(F.array_intersect("_mine", "_theirs")) / F.size(F.array_union("_mine", "_theirs"))
        pairs = materialize(
            asked.select("text_id", "head").distinct().join(mine, "text_id").join(theirs, "head")
            .select("text_id", "head", F.split("_my_text", " ").alias("_my_words"), F.split("_their_text", " ").alias("_their_words"))
            .select("text_id", "head", shingles_of(F.col("_my_words")).alias("_mine"), shingles_of(F.col("_their_words")).alias("_theirs"))
            .select("text_id", "head", (alike >= least).alias("alike")),
            "compared",
        )
        found = pairs.filter("alike").select(F.col("text_id").alias("src"), F.col("head").alias("dst"))
        links = found if links is None else links.unionByName(found)
        left = materialize(asked.join(pairs.filter("not alike"), ["text_id", "head"]).select("text_id", "band_key"), "bands")
        if left.isEmpty():
            return links


def cluster_descriptions(docs: DataFrame) -> DataFrame:
    """``job_url, cluster, cluster_size`` of every description of five words or more.

    URLs with the same words share a text, which is compared once.
    """
    # As bytes, a digest takes half the room of its hexadecimal form and has the same order.
    text_id = F.unhex(F.sha2(F.array_join(F.array_sort(shingles_of(F.col("words"))), "|"), 256))
    named = materialize(
        word_lists(docs).select("job_url", text_id.alias("text_id"), F.array_join("words", " ").alias("text")), "named-texts"
    )
    texts = materialize(named.groupBy("text_id").agg(F.first("text").alias("text")), "texts")
    groups = connected_components(texts.select(F.col("text_id").alias("node")), representative_links(texts))
    urls = named.select("job_url", F.col("text_id").alias("node")).join(groups, "node")
    sizes = urls.groupBy("component").agg(F.min("job_url").alias("cluster"), F.count("*").alias("cluster_size"))
    return urls.join(sizes, "component").select("job_url", "cluster", "cluster_size")


def description_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job URLs grouped by nearly equal descriptions, one row per URL and no pairs."""
    chosen = details.chosen_details(Catalog(spark, data_dir).detail_captures)
    return cluster_descriptions(chosen.filter(F.col("description").isNotNull()).select("job_url", "description"))


def telling_words(described: DataFrame) -> DataFrame:
    """``category, word, descriptions, share, lift`` from ``description`` and its ``categories``.

    Words are counted per set of categories, which is then spread over its
    members: a description in many categories is still read once.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("description"), F.lit(r"[\p{L}\p{N}]+"), 0))
    everything = described.count()
    totals = described.select(F.explode("categories").alias("category")).groupBy("category").agg(F.count("*").alias("_total"))
    counts = materialize(
        described.select("categories", F.explode(words).alias("word")).groupBy("word", "categories").agg(F.count("*").alias("_n")),
        "word-counts",
    )
    overall = counts.groupBy("word").agg(F.sum("_n").alias("_everywhere"))
    return (
        counts.select("word", "_n", F.explode("categories").alias("category"))
        .groupBy("category", "word").agg(F.sum("_n").alias("descriptions"))
        .join(totals, "category").join(overall, "word")
        .withColumn("share", F.col("descriptions") / F.col("_total"))
        .select("category", "word", "descriptions", "share",
                (F.col("share") / (F.col("_everywhere") / everything)).alias("lift"))
    )


def description_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each word occurs in a category's descriptions, and how much more than in all."""
    cat = Catalog(spark, data_dir)
    found = pages.provenance_listings(cat.search_captures).select("job_url", "category").distinct()
    categories = found.groupBy("job_url").agg(F.array_sort(F.collect_set("category")).alias("categories"))
    chosen = details.chosen_details(cat.detail_captures).filter(F.col("description") != "")
    return telling_words(materialize(
        chosen.select("job_url", "description").join(categories, "job_url").select("description", "categories"), "described"
    ))
