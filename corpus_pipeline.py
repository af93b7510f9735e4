"""The corpus pipeline: from raw documents to shards ready for training.

Every stage takes ``(spark, docs, data_dir)`` and works on all rows that its
predecessor kept.  ``run`` applies them in order to the ``documents`` table of
``data_dir`` and writes each stage's result to the shared scratch folder, so a
lost executor costs no more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobtide.llm import decontaminate, language, mixing, sharding, simhash
from jobtide.session import materialize


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language the labelled ones teach; texts without letters go."""
    return language.without_unknown(docs, language.fit(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of near copies."""
    return simhash.one_per_group(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that repeat no ten words in a row of a benchmark item."""
    return decontaminate.without_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Half as many words again, shared among the sources by weight, each document at most twice."""
    return mixing.mixed(docs, weights=[5, 2, 1], share=1.5)


def cut_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Eight shards of equal bytes, each narrow in source, language and text size."""
    return sharding.sharded(docs, shards=8)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("mixing", mix_sources),
    ("sharding", cut_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
    return docs
