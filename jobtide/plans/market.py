"""The published dataset of all listings, and what it says about the job market."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide import schemas
from jobtide.functions.text import posting_key
from jobtide.operators import merge as mg
from jobtide.operators.ingest import ListingPipeline
from jobtide.plans import runs
from jobtide.session import scratch_path
from jobtide.sources import files
from jobtide.sources.tables import Catalog

# What grouping_id() says of each level over (country, category).
LEVELS = {0: "country_category", 1: "country", 2: "category", 3: "all"}


def collect_and_merge(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Collect listings from the captures, merge them after the listing files and publish the result.

    Shards go to ``root``/collected and versions to ``root``/published; a
    later call with the same ``root`` starts from the last published version.
    """
    root = root or scratch_path(spark, "market")
    runs.run_collect(spark, data_dir, f"{root}/collected", run_id=1)
    runs.run_merge(spark, data_dir, f"{root}/published", collected_dir=f"{root}/collected")
    return files.read_published(spark, f"{root}/published").select("rank", *schemas.LISTING_COLUMNS)


def merged_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of ``collect_and_merge`` without their rank, and without writing them."""
    cat = Catalog(spark, data_dir)
    collected = ListingPipeline(cat.search_captures, cat.detail_captures, cat.cursor_events).ingest()
    scanned = mg.scan_shards(cat.shard_lines, fail_on_bad_canonical=True)
    return mg.first_per_url(scanned, collected.drop("next_start")).select(*schemas.LISTING_COLUMNS)


def market_statistics(listings: DataFrame) -> DataFrame:
    """Postings, companies and shares of paid and described postings, by country and category with totals.

    One pass gives all levels.  A posting or company found in several groups
    counts in each of them and once in their total.
    """
    key = posting_key(F.col("job_url"))
    facts = listings.select(
        "country", "category", "company_name", key.alias("posting"),
        F.when(F.col("salary").isNotNull(), key).alias("paid"),
        F.when(F.col("description") != "", key).alias("described"),
    )
    columns = [F.col("country"), F.col("category")]
    grouped = facts.groupingSets([columns, columns[:1], columns[1:], []], *columns).agg(
        F.grouping_id().alias("_level"),
        F.count_distinct("posting").alias("postings"), F.count_distinct("company_name").alias("companies"),
        F.count_distinct("paid").alias("_paid"), F.count_distinct("described").alias("_described"),
    )
    names = F.create_map(*[F.lit(x) for pair in LEVELS.items() for x in pair])
    return grouped.select(
        names[F.col("_level").cast("int")].alias("level"), "country", "category", "postings", "companies",
        *[F.try_divide(F.col(f"_{part}"), F.col("postings")).alias(f"{part}_share") for part in ("paid", "described")],
    )


def market_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of the merged listings by country and category, with totals."""
    return market_statistics(merged_listings(spark, data_dir))
