"""Jobs over the taxonomy, the country list and run requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.operators import units
from jobtide.operators.pages import UNIT
from jobtide.sources.tables import Catalog


def taxonomy_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories with their job and alias counts, read with the declared schema."""
    return units.taxonomy_profile(Catalog(spark, data_dir).job_taxonomy)


def taxonomy_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (category, job) in taxonomy order."""
    return units.flatten_taxonomy(Catalog(spark, data_dir).job_taxonomy).select(
        "category_pos", "job_pos", "job_ordinal", "category", "keyword"
    )


def unit_matrix(spark: SparkSession, data_dir: str, full: bool = False) -> DataFrame:
    """Numbered search units of the default (or full) matrix."""
    cat = Catalog(spark, data_dir)
    return units.unit_matrix(cat.job_taxonomy, cat.country_list, full)


def unit_slice(spark: SparkSession, data_dir: str, of: int = 4) -> DataFrame:
    """Each unit of the default matrix with its slice for ``of`` workers."""
    if of < 1:
        raise ValueError("the number of slices must be at least 1")
    m = unit_matrix(spark, data_dir)
    return m.select("unit_idx", "unit_id", units.slice_of(F.col("unit_idx"), of).alias("slice"))


def unit_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units of every filter request that pass its include lists."""
    cat = Catalog(spark, data_dir)
    return units.filter_requests(cat.run_requests, cat.job_taxonomy, cat.country_list).select(
        "run_id", "unit_idx", "country", "category", "keyword"
    )


def country_normalize(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Requested country names mapped to their stored spelling."""
    cat = Catalog(spark, data_dir)
    out = units.normalize_countries(units.spec_entries(cat.run_requests), cat.country_list)
    if strict:
        bad = out.filter("rejected").limit(1).collect()
        if bad:
            raise ValueError(f"unknown country name: {bad[0]['name']!r}")
    return out


def country_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ordered countries each run request covers."""
    cat = Catalog(spark, data_dir)
    return units.country_sets(cat.run_requests, cat.country_list)


def run_request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Owned units per accepted request; rejected requests with a reason."""
    cat = Catalog(spark, data_dir)
    return units.plan_requests(cat.run_requests, cat.job_taxonomy, cat.country_list)


def uncaptured_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units of the full matrix with no capture row at all."""
    cat = Catalog(spark, data_dir)
    matrix = units.unit_matrix(cat.job_taxonomy, cat.country_list, full=True)
    captured = cat.search_captures.select(*UNIT).distinct()
    return matrix.join(captured, UNIT, "left_anti").select("unit_idx", "unit_id")
