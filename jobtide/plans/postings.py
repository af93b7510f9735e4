"""Jobs over postings: how they changed, and what they pay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobtide.functions.salary import parse_salary
from jobtide.functions.text import posting_key
from jobtide.operators import details, pages
from jobtide.operators.extract import required_present
from jobtide.plans.analytics import annual_pay
from jobtide.session import materialize
from jobtide.sources.tables import Catalog

STATE = ["job_title", "company_name", "location", "salary", "posted_date"]


def versions(sightings: DataFrame) -> DataFrame:
    """Runs of equal successive sightings of each posting, numbered, with the time each was valid from and to.

    ``sightings`` has ``posting_key``, the columns of ``STATE``, ``fetched_at``,
    ``capture_id`` and ``card_pos``.
    """
    order = Window.partitionBy("posting_key").orderBy("fetched_at", "capture_id", "card_pos")
    state = F.struct(*STATE)
    changed = F.when(state.eqNullSafe(F.lag(state).over(order)), 0).otherwise(1)
    numbered = sightings.withColumn("_new", changed).withColumn("version", F.sum("_new").over(order).cast("int"))
    # The first sighting of a run has all that the version says, save how long it lasted.
    firsts = numbered.groupBy("posting_key", "version").agg(
        F.min_by(F.struct(*STATE, "fetched_at"), F.struct("fetched_at", "capture_id", "card_pos")).alias("_first"),
        F.count("*").alias("sightings"),
    ).select("posting_key", "version", "_first.*", "sightings")
    until = F.lead("fetched_at").over(Window.partitionBy("posting_key").orderBy("version"))
    return firsts.withColumn("valid_to", until).select(
        "posting_key", "version", *STATE, F.col("fetched_at").alias("valid_from"), "valid_to", "sightings"
    )


def posting_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every posting over all usable captures, also those no other job uses."""
    cards = pages.page_cards(Catalog(spark, data_dir).search_captures)
    # Delivered copies of a capture show the same cards.
    seen = required_present(cards.filter("card_pos is not null")).dropDuplicates(["capture_id", "card_pos"])
    return versions(seen.select(
        posting_key(F.col("job_url")).alias("posting_key"), "job_title", "company_name", "location",
        parse_salary(F.col("salary_text")).alias("salary"), "posted_date", "fetched_at", "capture_id", "card_pos",
    ))


def exact_medians(rows: DataFrame, group: list[str], value: str) -> DataFrame:
    """``group``, ``n`` and the exact ``median`` of ``value``, the mean of both middle values for even ``n``.

    Equal values are counted first, so a group is read as a sorted list of its
    distinct values and never held in memory.
    """
    counts = rows.groupBy(*group, value).agg(F.count("*").alias("_n"))
    whole = Window.partitionBy(*group)
    upto = F.sum("_n").over(whole.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = counts.withColumn("_upto", upto).withColumn("n", F.sum("_n").over(whole))
    low, high = F.floor((F.col("n") + 1) / 2), F.floor(F.col("n") / 2) + 1
    before = F.col("_upto") - F.col("_n")

    def at(place):
        return F.max(F.when((before < place) & (place <= F.col("_upto")), F.col(value)))

    return placed.groupBy(*group, "n").agg(((at(low) + at(high)) / 2).alias("median"))


def yearly_pay(cards: DataFrame, chosen: DataFrame) -> DataFrame:
    """``job_url, currency, yearly``: the middle of the yearly pay range of each URL.

    The detail page's salary text counts if it states yearly amounts, else the
    earliest card's text that does.
    """
    pay = annual_pay(F.col("salary_text"))
    texts = chosen.select("job_url", pay.alias("pay"), F.lit(0).alias("turn"), F.lit(None).cast("timestamp").alias("fetched_at"),
                          "capture_id", F.lit(0).alias("card_pos"))
    texts = texts.unionByName(
        cards.select("job_url", pay.alias("pay"), F.lit(1).alias("turn"), "fetched_at", "capture_id", "card_pos")
    ).filter("pay.yearly_min is not null and pay.yearly_max is not null")
    first = texts.groupBy("job_url").agg(
        F.min_by("pay", F.struct("turn", "fetched_at", "capture_id", "card_pos")).alias("pay")
    )
    return first.select("job_url", "pay.currency", ((F.col("pay.yearly_min") + F.col("pay.yearly_max")) / 2).alias("yearly"))


def pay_by_seniority(spark: SparkSession, data_dir: str, criterion: str = "Seniority level") -> DataFrame:
    """Job URLs and their exact median yearly pay per category, seniority and currency."""
    cat = Catalog(spark, data_dir)
    cards = materialize(required_present(pages.listing_cards(cat.search_captures)), "cards")
    chosen = materialize(details.chosen_details(cat.detail_captures), "details")
    levels = details.criteria_pairs(chosen).filter(F.col("criterion") == criterion)
    paid = yearly_pay(cards, chosen).join(levels.select("job_url", F.col("value").alias("seniority")), "job_url")
    rows = cards.select("job_url", "category").distinct().join(paid, "job_url")
    return exact_medians(rows, ["category", "seniority", "currency"], "yearly").select(
        "category", "seniority", "currency", F.col("n").alias("job_urls"), F.col("median").alias("median_yearly")
    )
