"""Detail pages: choice of capture, description, salary, JSON-LD and criteria."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.functions.salary import parse_salary
from jobtide.operators import keyfilter
from jobtide.operators.dedup import keep_first
from jobtide.operators.extract import DetailSelectors, extract_details
from jobtide.operators.merge import single_object
from jobtide.operators.pages import is_usable
from jobtide.session import materialize


def of_listings(captures: DataFrame, listings: DataFrame) -> DataFrame:
    """Detail captures that may belong to a ``job_url`` of ``listings``; the others need no parsing.

    The URLs become a bitmap of bounded size, so page bodies are not moved.  A
    few captures of other URLs pass by chance and find no listing to join.
    """
    urls = materialize(keyfilter.bitmap(listings, F.col("job_url")), "listed-urls")
    return keyfilter.flag_possible(captures, urls, "_listed", F.col("job_url")).filter("_listed").drop("_listed")


def chosen_details(details: DataFrame, selectors: DetailSelectors = DetailSelectors()) -> DataFrame:
    """Extracted fields of the chosen capture of every detail URL.

    Pages are extracted where they lie, and the choice is made on narrow columns
    (no body).  Returns ``job_url, capture_id`` plus the raw fields of
    ``schemas.DETAILS``.
    """
    narrow = details.filter(is_usable()).select("capture_id", "job_url", "fetched_at")
    choice = keep_first(narrow, ["job_url"], ["fetched_at", "capture_id"])
    extracted = extract_details(details.filter(is_usable()), selectors).dropDuplicates(["capture_id"])
    return choice.select("job_url", "capture_id").join(extracted, "capture_id")


def detail_listing(chosen: DataFrame, all_urls: DataFrame | None = None) -> DataFrame:
    """Description and parsed salary per job URL; URLs with only failed pages
    (from ``all_urls``) get two nulls."""
    out = chosen.select(
        "job_url", "capture_id", "description",
        parse_salary(F.col("salary_text")).alias("salary"),
    )
    if all_urls is None:
        return out
    return all_urls.select("job_url").distinct().join(out, "job_url", "left")


def enrich(listings: DataFrame, detail: DataFrame) -> DataFrame:
    """Listings completed from their detail page, with no row added.

    A non-empty detail description replaces the card's; a parsed detail
    salary replaces the card's salary as a whole struct.  ``detail`` has at
    most one row per ``job_url``.
    """
    d = detail.select(
        "job_url",
        F.col("description").alias("_d_desc"),
        F.col("salary").alias("_d_salary"),
        F.lit(True).alias("_d_found"),
    )
    return (
        listings.join(d, "job_url", "left")
        .withColumn(
            "description",
            F.coalesce(F.nullif(F.col("_d_desc"), F.lit("")), F.col("description")),
        )
        .withColumn("salary", F.coalesce(F.col("_d_salary"), F.col("salary")))
        .withColumn("detail_found", F.coalesce(F.col("_d_found"), F.lit(False)))
        .drop("_d_desc", "_d_salary", "_d_found")
    )


def jsonld_postings(chosen: DataFrame) -> DataFrame:
    """The first embedded JSON-LD ``JobPosting`` record per URL, as typed strings.

    Bodies are parsed with ``try_parse_json`` into variants; a field counts
    only when it is a JSON string.
    """
    bodies = chosen.select("job_url", F.posexplode("ld_json").alias("_pos", "_body"))
    parsed = bodies.withColumn("_v", single_object(F.col("_body"))).filter(F.col("_v").isNotNull())

    def string_at(path: str):
        item = F.try_variant_get(F.col("_v"), path, "variant")
        return F.when(
            F.schema_of_variant(item) == F.lit("STRING"),
            F.try_variant_get(F.col("_v"), path, "string"),
        )

    postings = parsed.filter(string_at("$['@type']") == F.lit("JobPosting"))
    first = keep_first(postings, ["job_url"], ["_pos"])
    return first.select(
        "job_url",
        string_at("$.title").alias("title"),
        string_at("$.datePosted").alias("date_posted"),
        string_at("$.hiringOrganization.name").alias("company"),
        string_at("$.jobLocation.address.addressLocality").alias("locality"),
        string_at("$.employmentType").alias("employment_type"),
    )


def criteria_pairs(chosen: DataFrame) -> DataFrame:
    """Criterion name and value pairs per URL; the first item of a name wins."""
    items = chosen.select("job_url", F.posexplode("criteria").alias("_pos", "_c")).select(
        "job_url", "_pos", "_c.criterion", "_c.value"
    ).filter(F.col("criterion").isNotNull() & F.col("value").isNotNull())
    return keep_first(items, ["job_url", "criterion"], ["_pos"]).select("job_url", "criterion", "value")
