"""The collect pipeline over captured pages: cards, chains, dedup, enrichment.

``ListingPipeline`` holds the intermediate tables of one capture folder so
that several results (listings, chains, cursors, counts) share one
extraction.  The card table is written once: page bodies are parsed a
single time however many results read the cards.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.functions.text import shard_name, unit_id
from jobtide.operators import cursors, details, pages
from jobtide.operators.dedup import first_per_unit_url
from jobtide.operators.extract import CardSelectors, DetailSelectors, required_present
from jobtide.session import materialize

UNIT = pages.UNIT

INGEST_COLUMNS = [
    "shard", "country", "category", "keyword", "job_title", "company_name", "location",
    "salary", "job_url", "posted_date", "description", "start", "card_pos", "next_start",
]


class ListingPipeline:
    """Derived tables of one set of capture tables."""

    def __init__(
        self,
        search_captures: DataFrame,
        detail_captures: DataFrame | None = None,
        cursor_events: DataFrame | None = None,
        card_selectors: CardSelectors = CardSelectors(),
        detail_selectors: DetailSelectors = DetailSelectors(),
    ):
        self.search_captures = search_captures
        self.detail_captures = detail_captures
        self.cursor_events = cursor_events
        self.card_selectors = card_selectors
        self.detail_selectors = detail_selectors

    # -- search pages --------------------------------------------------------
    @cached_property
    def chosen_cards(self) -> DataFrame:
        """Cards (and empty-page markers) of the chosen capture per request."""
        return materialize(pages.chosen_page_cards(self.search_captures, self.card_selectors), "cards")

    @cached_property
    def cards(self) -> DataFrame:
        return self.chosen_cards.filter(F.col("card_pos").isNotNull())

    @cached_property
    def valid_cards(self) -> DataFrame:
        return required_present(self.cards)

    @cached_property
    def listings(self) -> DataFrame:
        """Provenance-tagged valid cards (one per card)."""
        return pages.tag_provenance(self.valid_cards)

    @cached_property
    def nodes(self) -> DataFrame:
        return pages.page_valid_counts(self.chosen_cards)

    @cached_property
    def requests(self) -> DataFrame:
        """Every request with a capture row, usable or not."""
        return self.search_captures.select(*pages.REQUEST).distinct()

    @cached_property
    def request_status(self) -> DataFrame:
        return pages.request_status(self.requests, self.nodes)

    @cached_property
    def units(self) -> DataFrame:
        return self.requests.select(*UNIT).distinct()

    # -- chains --------------------------------------------------------------
    def chain(self, roots: DataFrame) -> tuple[DataFrame, DataFrame]:
        members = chain.chain_members(self.nodes, roots)
        summary = chain.chain_summary(members, roots, self.request_status)
        return members, summary

    @cached_property
    def zero_roots(self) -> DataFrame:
        return self.units.withColumn("root", F.lit(0).cast("bigint"))

    @cached_property
    def cursor_roots(self) -> DataFrame:
        """Each unit's resume offset: the cursor with the latest event over all
        shards for the unit's id, else 0."""
        if self.cursor_events is None:
            return self.zero_roots
        state = cursors.cursor_state(self.cursor_events)
        latest = state.groupBy("unit_id").agg(F.max_by("next_start", "last_event_id").alias("_cur"))
        with_id = self.units.withColumn("unit_id", unit_id(*[F.col(c) for c in UNIT]))
        return with_id.join(latest, "unit_id", "left").select(
            *UNIT, F.coalesce("_cur", F.lit(0)).cast("bigint").alias("root")
        )

    # -- details -------------------------------------------------------------
    @cached_property
    def chosen_details(self) -> DataFrame:
        """Details of listed URLs only; pages of other URLs are not parsed."""
        listed = details.of_listings(self.detail_captures, self.listings)
        return materialize(details.chosen_details(listed, self.detail_selectors), "details")

    @cached_property
    def detail(self) -> DataFrame:
        return details.detail_listing(self.chosen_details)

    # -- the ingest result ---------------------------------------------------
    def ingest(self) -> DataFrame:
        """Per unit, the first listing per URL over the chain from the unit's
        cursor, enriched from detail pages, with the unit's new cursor."""
        return self.chain_listings(*self.chain(self.cursor_roots))

    def chain_listings(self, members: DataFrame, summary: DataFrame) -> DataFrame:
        """``ingest`` for chains already followed."""
        on_chain = self.listings.join(members.select(*UNIT, "start"), UNIT + ["start"], "left_semi")
        survivors = first_per_unit_url(on_chain)
        enriched = details.enrich(survivors, self.detail) if self.detail_captures is not None else survivors
        return enriched.join(
            summary.select(*UNIT, F.col("final_start").alias("next_start")), UNIT
        ).select(
            shard_name(F.col("device_id")).alias("shard"),
            *[c for c in INGEST_COLUMNS if c != "shard"],
        )
