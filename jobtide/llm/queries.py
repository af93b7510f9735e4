"""Corpus jobs over a folder of tables: each takes ``(spark, data_dir)``.

``data_dir`` holds ``documents`` (doc_id, text, lang, source), ``benchmark``
(item_id, text) and ``embeddings`` (vec_id, embedding, label).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.llm import (collocations, copies, decontaminate, language, licenses, maxent, mixing, negatives, passages,
                         sharding, simhash, tokens, vectors)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(key: str, parts: int) -> Column:
    """True for the share of keys that no model learns from."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % parts == 2, F.lit(False))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which ones."""
    docs = table(spark, data_dir, "documents")
    found = decontaminate.find_passages(docs, table(spark, data_dir, "benchmark"))
    covered = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["last"] - s["first"] + 1)
    return found.select(
        "row.doc_id", "n_words", covered.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"), "spans",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of each document and the group of near duplicates it belongs to."""
    found = simhash.near_duplicate_groups(table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each document, by a model that has seen three quarters of them."""
    docs = table(spark, data_dir, "documents")
    model = language.fit(docs.filter(~held_out("doc_id", 4)))
    return language.predict(docs, model).select("row.doc_id", "lang_pred", "score").withColumn(
        "held_out", held_out("doc_id", 4)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of half as much again takes from each document."""
    rows, _ = mixing.mix(table(spark, data_dir, "documents"), weights=[5, 2, 1], share=1.5)
    return rows.select(F.col("key").alias("doc_id"), "size", "source_size", "target", "taken", "source", "copies")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of equal bytes, cut along a Hilbert curve over source, language and size."""
    found = sharding.assign_shards(table(spark, data_dir, "documents"), shards=8)
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"), "curve")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each document, and whether they exceed a context of 4096.

    The vocabulary file is looked up in the folder that ``TOKENIZER_DIR`` names.
    """
    vocabulary = tokens.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    found = tokens.add_token_counts(table(spark, data_dir, "documents"), vocabulary)
    return found.select("row.doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 4096).alias("over_limit"))


def near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and group of every embedding; the smallest id of a group is kept."""
    found = vectors.near_vectors(table(spark, data_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """License statements of each document and how sure they are.

    The score grows with the words of the longest statement found.
    """
    phrases = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
    found = licenses.find_licenses(table(spark, data_dir, "documents"), phrases)
    places = F.transform("places", lambda at: at["first"])
    named = F.transform("places", lambda at: at["label"])
    detected = F.transform("hits", lambda hit: hit["label"])
    longest = F.coalesce(F.array_max(F.transform("hits", lambda hit: hit["last"] - hit["first"] + 1)), F.lit(0))

    def joined(labels):
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return found.select(
        "doc_id", "n_words", F.size("places").cast("bigint").alias("n_base"),
        F.array_min(places).cast("bigint").alias("first_word"), F.array_max(places).cast("bigint").alias("last_word"),
        joined(named).alias("base_labels"), joined(F.concat(named, detected)).alias("labels"),
        (longest / (longest + 1)).cast("double").alias("score"), "hits",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a model that has seen six sevenths of them."""
    docs = table(spark, data_dir, "documents")
    found = maxent.score(docs, docs.filter(~held_out("doc_id", 7)))
    return found.select("row.doc_id", held_out("row.doc_id", 7).alias("held_out"), "n_tokens", "n_known",
                        "train_tokens", "base_score", "score")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that a document shares with an earlier one."""
    return passages.shared_passages(table(spark, data_dir, "documents")).withColumnRenamed("source", "source_doc_id")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document that stays of each set of equal texts, for every document."""
    docs = table(spark, data_dir, "documents")
    digest = F.sha2(copies.one_spaced(docs["text"]), 256)
    return copies.find_copies(docs, carry={"text_sha256": digest})


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every hundredth embedding, the most similar rows of other labels that stay well below its positives.

    Every seventh row has its label moved on by one, so that labels and
    neighbourhoods disagree as they do in mined data.
    """
    rows = table(spark, data_dir, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    found = negatives.mine(rows.withColumn("label", moved), F.col("vec_id") % 100 == 0)
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def collocations_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words stand together most above chance."""
    return collocations.best_phrases(table(spark, data_dir, "documents"))
