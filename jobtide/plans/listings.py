"""Jobs over captured search pages.  Each takes ``(spark, data_dir)``, where
``data_dir`` holds one Parquet dataset per capture table, and returns a
DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobtide.functions.salary import parse_salary
from jobtide.functions.text import posting_key, unit_id as unit_id_of
from jobtide.operators import pages
from jobtide.operators.dedup import first_per_unit_url
from jobtide.operators.extract import drop_reason, required_present
from jobtide.operators.ingest import ListingPipeline
from jobtide.sources.tables import Catalog

UNIT = pages.UNIT
CARD_COLUMNS = ["capture_id", "card_pos", "job_title", "company_name", "location",
                "salary_text", "job_url", "posted_date"]


def pipeline(spark: SparkSession, data_dir: str, with_details=False, with_cursors=False) -> ListingPipeline:
    cat = Catalog(spark, data_dir)
    return ListingPipeline(
        cat.search_captures,
        cat.detail_captures if with_details else None,
        cat.cursor_events if with_cursors else None,
    )


def captured_pages_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earliest usable capture of every search request, whole."""
    return pages.earliest_usable(Catalog(spark, data_dir).search_captures).select(
        "capture_id", "device_id", "country", "category", "keyword", "start", "html", "fetched_at"
    )


def listing_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every card of every chosen page, as raw strings, in document order."""
    return pages.listing_cards(Catalog(spark, data_dir).search_captures).select(*CARD_COLUMNS)


def listing_required_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards with a title, a company, a location and a link URL."""
    cards = pages.listing_cards(Catalog(spark, data_dir).search_captures)
    return required_present(cards).select(*CARD_COLUMNS)


def provenance_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid cards stamped with their unit, with the parsed salary."""
    return pages.provenance_listings(Catalog(spark, data_dir).search_captures).select(
        "capture_id", "card_pos", "start", *UNIT, "job_title", "company_name", "location",
        "salary", "job_url", "posted_date", "description",
    )


def salary_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct card salary text with its parsed range."""
    cards = pages.listing_cards(Catalog(spark, data_dir).search_captures)
    texts = cards.select("salary_text").filter(F.col("salary_text").isNotNull()).distinct()
    return texts.select("salary_text", parse_salary(F.col("salary_text")).alias("salary"))


def listing_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every card the extraction drops, with the first missing part."""
    cards = pages.listing_cards(Catalog(spark, data_dir).search_captures)
    return drop_reason(cards).filter(F.col("reason").isNotNull()).select("capture_id", "card_pos", "reason")


def capture_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unusable capture row with why: repeat, failed, empty or superseded."""
    return pages.quarantined(Catalog(spark, data_dir).search_captures)


def dedup_within_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """First listing per unit and exact URL by (start, card_pos)."""
    listings = pages.provenance_listings(Catalog(spark, data_dir).search_captures)
    return first_per_unit_url(listings).select(
        *UNIT, "job_url", "capture_id", "start", "card_pos", "job_title", "company_name",
        "location", "salary", "posted_date",
    )


def posting_survivors(listings: DataFrame) -> DataFrame:
    """First listing per posting key by fetch time, capture and position, with
    how many raw URLs and units carry the key."""
    first = F.min_by(F.struct(*listings.columns), F.struct("fetched_at", "capture_id", "card_pos"))
    return (
        listings.groupBy(posting_key(F.col("job_url")).alias("posting_key"))
        .agg(
            first.alias("_first"),
            F.count_distinct("job_url").alias("n_urls"),
            F.count_distinct(*UNIT).alias("n_units"),
        )
        .select("posting_key", "_first.*", "n_urls", "n_units")
    )


def posting_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per posting identity (the URL without query or fragment)."""
    listings = pages.provenance_listings(Catalog(spark, data_dir).search_captures)
    return posting_survivors(listings).select(
        "posting_key", "job_url", "capture_id", "card_pos", "n_urls", "n_units"
    )


def posting_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last sighting of each posting, with sightings and units."""
    listings = pages.provenance_listings(Catalog(spark, data_dir).search_captures)
    return listings.withColumn("posting_key", posting_key(F.col("job_url"))).groupBy("posting_key").agg(
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.count("*").alias("sightings"),
        F.count_distinct(*UNIT).alias("units"),
    )


def listing_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings seen more than once in a unit whose fields changed."""
    listings = pages.provenance_listings(Catalog(spark, data_dir).search_captures)
    key = UNIT + ["job_url"]
    fields = ["job_title", "company_name", "location", "salary", "posted_date"]
    w = Window.partitionBy(*key).orderBy("start", "card_pos")
    firsts = listings.select(
        *key, *fields,
        *[F.first(f).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias(f"_f_{f}")
          for f in fields],
    )
    diff = firsts.select(
        *key,
        *[(~F.col(f).eqNullSafe(F.col(f"_f_{f}"))).alias(f"_d_{f}") for f in fields],
    )
    agg = diff.groupBy(*key).agg(
        F.count("*").alias("sightings"),
        *[F.max(f"_d_{f}").alias(f"_d_{f}") for f in fields],
    )
    changed = F.filter(
        F.array(*[F.when(F.col(f"_d_{f}"), F.lit(f)) for f in fields]), lambda x: x.isNotNull()
    )
    return (
        agg.filter(F.col("sightings") >= 2)
        .select(*key, "sightings", changed.alias("changed"))
        .filter(F.size("changed") > 0)
    )


def unit_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display and cursor key of every captured unit."""
    units = Catalog(spark, data_dir).search_captures.select(*UNIT).distinct()
    return units.select(*UNIT, unit_id_of(*[F.col(c) for c in UNIT]).alias("unit_id"))


def page_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each captured unit's contiguous run of pages from offset 0."""
    p = pipeline(spark, data_dir)
    _members, summary = p.chain(p.zero_roots)
    return summary
