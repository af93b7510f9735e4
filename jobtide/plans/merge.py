"""Jobs over listing files: scanning, checking, merging and publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobtide import schemas
from jobtide.operators import merge as mg
from jobtide.session import scratch_path
from jobtide.sources import files
from jobtide.sources.tables import Catalog


def _lines(spark, data_dir) -> DataFrame:
    return Catalog(spark, data_dir).shard_lines


def skip_bad_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listing file: lines, lines that are not a JSON object, and bad."""
    return mg.file_health(_lines(spark, data_dir))


def shard_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of every readable file as listing fields, with precedence."""
    return mg.scan_shards(_lines(spark, data_dir))


def shard_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each readable file adds to the union, with null counts."""
    lines = _lines(spark, data_dir)
    return mg.union_profile(mg.scan_shards(lines), mg.file_health(lines), mg.source_ranks(lines))


def dedup_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first whole row per job URL over all sources in precedence order."""
    first = mg.first_per_url(mg.scan_shards(_lines(spark, data_dir)))
    return first.select("job_url", "file_name", "line_no", "job_title", "salary", "description")


def canonical_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged listings ranked in canonical order."""
    ranked = mg.canonical_order(mg.first_per_url(mg.scan_shards(_lines(spark, data_dir))))
    return ranked.select("rank", "job_url", "country", "category", "keyword", "job_title")


def shard_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged canonical listing dataset with its rank."""
    return mg.merge(_lines(spark, data_dir)).select("rank", *schemas.LISTING_COLUMNS)


def merge_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard rows whose job URL the canonical file lacks, first per URL."""
    return mg.delta(mg.scan_shards(_lines(spark, data_dir))).select("job_url", "file_name", "line_no")


def canonical_write(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Publish the merge as a new version in both formats and read it back."""
    root = root or scratch_path(spark, "canonical")
    merged = mg.merge(_lines(spark, data_dir))
    files.publish_version(spark, merged, root)
    return files.read_published(spark, root).select("rank", "job_url", "job_title", "salary")
