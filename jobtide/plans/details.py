"""Jobs over captured detail pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.functions.salary import parse_salary
from jobtide.operators import details, pages
from jobtide.operators.dedup import first_per_unit_url
from jobtide.operators.extract import required_present
from jobtide.sources.tables import Catalog


def detail_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Description and parsed salary per detail URL; failed-only URLs get nulls."""
    caps = Catalog(spark, data_dir).detail_captures
    chosen = details.chosen_details(caps)
    return details.detail_listing(chosen, caps).select("job_url", "capture_id", "description", "salary")


def detail_salary_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary text of chosen detail pages that carry the salary element, parsed."""
    chosen = details.chosen_details(Catalog(spark, data_dir).detail_captures)
    return chosen.filter(F.col("salary_text").isNotNull()).select(
        "job_url", "salary_text", parse_salary(F.col("salary_text")).alias("salary")
    )


def detail_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid cards completed from their detail page, one row per card."""
    cat = Catalog(spark, data_dir)
    listings = pages.provenance_listings(cat.search_captures)
    detail = details.detail_listing(details.chosen_details(cat.detail_captures))
    return details.enrich(listings, detail).select(
        "capture_id", "card_pos", "job_url", "description", "salary", "detail_found"
    )


def jsonld_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The embedded JSON-LD job posting record of chosen detail pages."""
    chosen = details.chosen_details(Catalog(spark, data_dir).detail_captures)
    return details.jsonld_postings(chosen)


def job_criteria_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Criterion and value pairs of chosen detail pages."""
    chosen = details.chosen_details(Catalog(spark, data_dir).detail_captures)
    return details.criteria_pairs(chosen)


def detail_fetch_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """URLs of new listings with no usable detail capture, with failed attempts."""
    cat = Catalog(spark, data_dir)
    listings = pages.provenance_listings(cat.search_captures)
    urls = first_per_unit_url(listings).select("job_url").distinct()
    caps = cat.detail_captures.select("capture_id", "job_url", pages.is_usable().alias("_usable"))
    per_url = caps.dropDuplicates(["capture_id"]).groupBy("job_url").agg(
        F.max("_usable").alias("_ok"),
        F.count_if(~F.col("_usable")).alias("attempts"),
    )
    return (
        urls.join(per_url, "job_url", "left")
        .filter(F.col("_ok").isNull() | ~F.col("_ok"))
        .select("job_url", F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"))
    )
