"""Extraction from large batches of pages; the pages are made up for the test."""

import pyarrow as pa

from jobtide import schemas
from jobtide.operators.extract import SLICE_BYTES, CardSelectors, DetailSelectors, _card_batches, _detail_batches

from helpers import card


def batch_of(pages):
    return pa.RecordBatch.from_pydict({"capture_id": list(range(len(pages))), "html": pages})


def test_a_large_batch_of_search_pages_is_read_in_small_slices():
    page = card("Clerk", "Acme", "Oslo", None, "https://jobs.test/1", None) + " " * (SLICE_BYTES // 4)
    pages = [page, None, "", *[page] * 10, page * 5, page]
    found = list(_card_batches([batch_of(pages)], CardSelectors(), schemas.CARDS, False))
    assert max(len(set(part["capture_id"].to_pylist())) for part in found) <= 4
    ids = [i for part in found for i in part["capture_id"].to_pylist()]
    assert ids == [0, *range(3, 13), *[13] * 5, 14]


def test_a_large_batch_of_detail_pages_is_read_in_small_slices():
    pages = ['<div class="show-more-less-html__markup">Text</div>' + " " * SLICE_BYTES] * 3
    found = list(_detail_batches([batch_of(pages)], DetailSelectors()))
    assert [part["capture_id"].to_pylist() for part in found] == [[0], [1], [2]]
