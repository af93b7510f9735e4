"""Search-page and detail-page extraction: HTML in, raw field strings out.

This is the one place where Python runs inside tasks.  Each operator
projects the pages down to the id and the body, hands Arrow batches to a
small extractor built on ``ElementIndex`` and emits raw strings; all parsing
of those strings (salary, JSON-LD, dates) happens afterwards in native
column expressions.  The operators add no shuffle: cards stay in the
partition of their page.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobtide import schemas
from jobtide.functions.markup import ElementIndex, first_attr, first_text
from jobtide.session import ship_package

SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class CardSelectors:
    """Tag and whole class token of each card field; defaults are the board's."""

    card: tuple = ("div", "job-search-card")
    title: tuple = ("h3", "base-search-card__title")
    company: tuple = ("h4", "base-search-card__subtitle")
    location: tuple = ("span", "job-search-card__location")
    salary: tuple = ("span", "job-search-card__salary-info")
    link: tuple = ("a", "base-card__full-link")
    date: tuple = ("time", "job-search-card__listdate")


@dataclass(frozen=True)
class DetailSelectors:
    description: tuple = ("div", "show-more-less-html__markup")
    salary: tuple = ("span", "job-details-salary-estimate__total-salary")
    criteria_item: tuple = ("li", "description__job-criteria-item")
    criteria_name: tuple = ("h3", "description__job-criteria-subheader")
    criteria_value: tuple = ("span", "description__job-criteria-text")
    ld_json_type: str = "application/ld+json"


def cards_of_page(html: str, sel: CardSelectors = CardSelectors()):
    """Yield one tuple of raw fields per card of a page, in document order."""
    dom = ElementIndex(html)
    for pos, card in enumerate(dom.find_all(*sel.card)):
        link = dom.find_first(*sel.link, card)
        yield (
            pos,
            first_text(dom, *sel.title, card),
            first_text(dom, *sel.company, card),
            first_text(dom, *sel.location, card),
            first_text(dom, *sel.salary, card),
            None if link is None else dom.attr(link, "href"),
            first_attr(dom, *sel.date, "datetime", card),
            link is not None,
        )


def details_of_page(html: str, sel: DetailSelectors = DetailSelectors()):
    """Raw description, salary text, JSON-LD bodies and criteria of a page."""
    dom = ElementIndex(html)
    root_desc = dom.find_all(*sel.description)
    description = dom.text(root_desc[0]) if root_desc else None
    salaries = dom.find_all(*sel.salary)
    salary_text = dom.text(salaries[0]) if salaries else None
    ld_json = [
        dom.raw_text(i) for i in dom.find_all("script")
        if (dom.attr(i, "type") or "").strip().lower() == sel.ld_json_type
    ]
    criteria = []
    for item in dom.find_all(*sel.criteria_item):
        criteria.append({
            "criterion": first_text(dom, *sel.criteria_name, item),
            "value": first_text(dom, *sel.criteria_value, item),
        })
    return description, salary_text, ld_json, criteria


def few_pages(batches, limit: int = SLICE_BYTES):
    """The rows of ``batches`` in slices with about ``limit`` bytes of page bodies, one page at least.

    Python objects made from a page take several times its size, so only those
    of one slice are held at a time, however large Spark's batches are.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("html")), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        first = 0
        while first < len(ends):
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(first, last - first)
            first = last


def _card_batches(batches, sel: CardSelectors, out_type, mark_empty: bool):
    out_schema = pa.schema([(f.name, _arrow_type(f.dataType)) for f in out_type.fields])
    card_names = [f.name for f in schemas.CARDS.fields][1:]
    carried = [f.name for f in out_type.fields][len(schemas.CARDS.fields):]
    for batch in few_pages(batches):
        cols = {f.name: [] for f in out_type.fields}
        ids = batch.column("capture_id").to_pylist()
        pages = batch.column("html").to_pylist()
        extra = {name: batch.column(name).to_pylist() for name in carried}
        for i, (cid, html) in enumerate(zip(ids, pages)):
            if not html:
                continue
            rows = list(cards_of_page(html, sel))
            if not rows and mark_empty:
                # One all-null row keeps a page without cards visible downstream.
                rows = [(None,) * len(card_names)]
            for row in rows:
                cols["capture_id"].append(cid)
                for name, value in zip(card_names, row):
                    cols[name].append(value)
                for name in carried:
                    cols[name].append(extra[name][i])
        yield pa.RecordBatch.from_pydict(cols, schema=out_schema)


def _detail_batches(batches, sel: DetailSelectors):
    out_schema = pa.schema([(f.name, _arrow_type(f.dataType)) for f in schemas.DETAILS.fields])
    for batch in few_pages(batches):
        cols = {f.name: [] for f in schemas.DETAILS.fields}
        ids = batch.column("capture_id").to_pylist()
        pages = batch.column("html").to_pylist()
        for cid, html in zip(ids, pages):
            if not html:
                continue
            description, salary_text, ld_json, criteria = details_of_page(html, sel)
            cols["capture_id"].append(cid)
            cols["description"].append(description)
            cols["salary_text"].append(salary_text)
            cols["ld_json"].append(ld_json)
            cols["criteria"].append(criteria)
        yield pa.RecordBatch.from_pydict(cols, schema=out_schema)


def spread(pages: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has task
    slots, so the Python extraction of a small input still uses every core.

    Large inputs already come in many file splits and are left as they are:
    the page bodies are then never shuffled before extraction.
    """
    if pages.isStreaming:
        return pages
    slots = pages.sparkSession.sparkContext.defaultParallelism
    if pages.rdd.getNumPartitions() < slots:
        return pages.repartition(slots)
    return pages


def _arrow_type(dtype):
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(dtype)


def extract_cards(
    pages: DataFrame,
    selectors: CardSelectors = CardSelectors(),
    carry: tuple = (),
    mark_empty: bool = False,
) -> DataFrame:
    """One row per card of each page, raw strings only (``schemas.CARDS``).

    ``pages`` needs ``capture_id`` and ``html``; a page with no card gives no
    row.  A missing element or attribute gives null; ``has_link`` tells a
    card with no link apart from a link with no ``href``.  Columns named in
    ``carry`` are copied from the page to each of its cards, so that no join
    back to the (wide) page table is needed.  With ``mark_empty`` a page
    with no card gives one row whose ``card_pos`` is null.
    """
    ship_package(pages.sparkSession)
    sel = selectors
    out_type = T.StructType(
        schemas.CARDS.fields + [pages.schema[name] for name in carry]
    )
    return spread(pages.select("capture_id", "html", *carry)).mapInArrow(
        lambda it: _card_batches(it, sel, out_type, mark_empty), out_type
    )


def _count_batches(batches, sel: CardSelectors, out_schema):
    for batch in few_pages(batches):
        ids = batch.column("capture_id").to_pylist()
        pages = batch.column("html").to_pylist()
        cards, valid = [], []
        for html in pages:
            rows = list(cards_of_page(html, sel)) if html else []
            cards.append(len(rows))
            valid.append(sum(1 for r in rows if None not in (r[1], r[2], r[3], r[5])))
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(cards, pa.int64()), pa.array(valid, pa.int64())]
            + [batch.column(name) for name in out_schema.names[3:]],
            schema=out_schema,
        )


def count_cards(pages: DataFrame, selectors: CardSelectors = CardSelectors(), carry: tuple = ()) -> DataFrame:
    """One row per page: ``capture_id, cards, valid_cards`` plus ``carry`` columns."""
    ship_package(pages.sparkSession)
    sel = selectors
    out_type = T.StructType(
        [T.StructField("capture_id", T.LongType()), T.StructField("cards", T.LongType()),
         T.StructField("valid_cards", T.LongType())]
        + [pages.schema[name] for name in carry]
    )
    arrow_schema = pa.schema([(f.name, _arrow_type(f.dataType)) for f in out_type.fields])
    return spread(pages.select("capture_id", "html", *carry)).mapInArrow(
        lambda it: _count_batches(it, sel, arrow_schema), out_type
    )


def extract_details(pages: DataFrame, selectors: DetailSelectors = DetailSelectors()) -> DataFrame:
    """One row per non-empty detail page with its raw fields (``schemas.DETAILS``)."""
    ship_package(pages.sparkSession)
    sel = selectors
    return spread(pages.select("capture_id", "html")).mapInArrow(
        lambda it: _detail_batches(it, sel), schemas.DETAILS
    )


def required_present(cards: DataFrame) -> DataFrame:
    """Cards with a title, a company, a location and a link URL; empty text passes."""
    return cards.filter(
        F.col("job_title").isNotNull() & F.col("company_name").isNotNull()
        & F.col("location").isNotNull() & F.col("job_url").isNotNull()
    )


def drop_reason(cards: DataFrame) -> DataFrame:
    """The first missing required part of each card, null for a valid card."""
    reason = (
        F.when(F.col("job_title").isNull(), "no_title")
        .when(F.col("company_name").isNull(), "no_company")
        .when(F.col("location").isNull(), "no_location")
        .when(~F.col("has_link"), "no_link")
        .when(F.col("job_url").isNull(), "no_href")
    )
    return cards.withColumn("reason", reason)
