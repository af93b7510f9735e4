"""Choosing one usable capture per search request and turning it into cards.

A request is ``(country, category, keyword, start)``.  A capture is usable
when its status is 200 and its body is neither null nor empty; per request
the usable capture with the earliest ``fetched_at`` counts (ties to the
smaller ``capture_id``).  Rows with the same ``capture_id`` are delivered
copies of one capture.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobtide.functions.salary import parse_salary
from jobtide.functions.text import shard_name
from jobtide.operators import placefilter
from jobtide.operators.extract import CardSelectors, extract_cards, required_present

UNIT = ["country", "category", "keyword"]
REQUEST = UNIT + ["start"]
PAGE_COLUMNS = ["device_id", "country", "category", "keyword", "start", "fetched_at"]


def is_usable(status: str = "status", html: str = "html") -> Column:
    body = F.col(html)
    return (F.col(status) == 200) & body.isNotNull() & (body != F.lit(""))


def earliest_usable(captures: DataFrame) -> DataFrame:
    """One row per request with a usable capture: the earliest one, whole.

    ``captures`` is a Parquet scan.  The superseded rows are found on narrow
    columns and taken out by their place in the files, so no page body is moved.
    """
    order = Window.partitionBy(*REQUEST).orderBy("fetched_at", "capture_id", "_file", "_row")
    narrow = placefilter.with_place(captures).filter(is_usable()).select(*REQUEST, "fetched_at", "capture_id", "_file", "_row")
    later = narrow.withColumn("_rn", F.row_number().over(order)).filter(F.col("_rn") > 1)
    return placefilter.without_places(captures, later).filter(is_usable())


def quarantined(captures: DataFrame) -> DataFrame:
    """``capture_id, reason`` of every unusable capture row: repeat, failed, empty or superseded."""
    body = F.col("html")
    caps = captures.select(
        "capture_id", *REQUEST, "status", "fetched_at",
        is_usable().alias("_usable"), (body.isNull() | (body == "")).alias("_empty"),
    )
    # Delivered copies share capture_id; the first copy is judged normally.
    copy_no = F.row_number().over(Window.partitionBy("capture_id").orderBy(F.lit(0)))
    first_usable = F.min(F.when(F.col("_usable"), F.struct("fetched_at", "capture_id"))).over(
        Window.partitionBy(*REQUEST)
    )
    judged = caps.select("*", copy_no.alias("_copy"), first_usable.alias("_first"))
    reason = (
        F.when(F.col("_copy") > 1, "repeat")
        .when(F.col("status") != 200, "failed")
        .when(F.col("_empty"), "empty")
        .when(F.struct("fetched_at", "capture_id") != F.col("_first"), "superseded")
    )
    return judged.select("capture_id", reason.alias("reason")).filter(F.col("reason").isNotNull())


def page_cards(captures: DataFrame, selectors: CardSelectors = CardSelectors()) -> DataFrame:
    """Cards of every usable capture, plus one marker row (null ``card_pos``)
    for a usable page without cards, each carrying its page's columns.

    ``_copy`` tells delivered copies of one capture apart; it is derived
    from the scan position, so a recomputed partition gets the same values.
    """
    pages = captures.filter(is_usable()).withColumn("_copy", F.monotonically_increasing_id())
    return extract_cards(pages, selectors, carry=tuple(PAGE_COLUMNS) + ("_copy",), mark_empty=True)


def choose_cards(cards: DataFrame, tie=("_copy",)) -> DataFrame:
    """Keep the cards of the earliest capture of every request (ties to the
    smaller ``capture_id``, then to one delivered copy)."""
    pick = F.struct("fetched_at", "capture_id", *tie)
    first = F.min(pick).over(Window.partitionBy(*REQUEST))
    return (
        cards.withColumn("_first", first)
        .filter(F.col("_first") == pick)
        .drop("_first", *tie)
    )


def chosen_page_cards(captures: DataFrame, selectors: CardSelectors = CardSelectors()) -> DataFrame:
    """Cards of the chosen capture of every request, with marker rows.

    Cards are extracted from every usable capture where it lies, and the
    choice is made afterwards on the much narrower card rows, so the page
    bodies are never shuffled.
    """
    return choose_cards(page_cards(captures, selectors))


def listing_cards(captures: DataFrame, selectors: CardSelectors = CardSelectors()) -> DataFrame:
    """Cards of chosen pages, marker rows removed."""
    return chosen_page_cards(captures, selectors).filter(F.col("card_pos").isNotNull())


def tag_provenance(valid_cards: DataFrame) -> DataFrame:
    """Valid cards as listings: the page's unit, the parsed salary, no description."""
    return valid_cards.select(
        "capture_id", "card_pos", "start", *UNIT,
        "job_title", "company_name", "location",
        parse_salary(F.col("salary_text")).alias("salary"),
        "job_url", "posted_date",
        F.lit(None).cast("string").alias("description"),
        "device_id", "fetched_at",
    )


def provenance_listings(captures: DataFrame, selectors: CardSelectors = CardSelectors()) -> DataFrame:
    """Every valid card of every chosen page, tagged with its unit."""
    return tag_provenance(required_present(listing_cards(captures, selectors)))


def page_valid_counts(chosen_cards: DataFrame) -> DataFrame:
    """Per request with a chosen page: its capture and its number of valid cards."""
    valid = (
        F.col("card_pos").isNotNull() & F.col("job_title").isNotNull()
        & F.col("company_name").isNotNull() & F.col("location").isNotNull()
        & F.col("job_url").isNotNull()
    )
    return chosen_cards.groupBy(*REQUEST).agg(
        F.first("capture_id").alias("capture_id"),
        F.first("device_id").alias("device_id"),
        F.first("fetched_at").alias("fetched_at"),
        F.count_if(valid).alias("n"),
    )


def request_status(requests: DataFrame, nodes: DataFrame) -> DataFrame:
    """Per request with any capture row: whether it has a chosen, so usable, page."""
    chosen = nodes.select(*REQUEST, F.lit(True).alias("_chosen"))
    return requests.join(chosen.hint("merge"), REQUEST, "left").select(
        *REQUEST, F.coalesce("_chosen", F.lit(False)).alias("has_usable")
    )


def with_shard(df: DataFrame, device_col: str = "device_id") -> DataFrame:
    return df.withColumn("shard", shard_name(F.col(device_col)))
