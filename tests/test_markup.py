"""Card and detail extraction on markup written for the test."""

import time

from jobtide.functions.markup import ElementIndex, parse_attrs
from jobtide.operators.extract import cards_of_page, details_of_page

# Invented search-result markup: multi-line and shuffled class lists, single
# quotes, entities, a nested company link, an unclosed img, a commented-out
# card, a decoy placeholder and a card without a link.
PAGE = """
<ul>
<li><div class="base-card
      job-search-card relative" data-row="0">
  <a class='base-card__full-link' href="https://jobs.test/view/a-1?refId=x&amp;trackingId=y">x</a>
  <img src="logo.png">
  <h3 class="base-search-card__title">
     Data   Engineer &amp; Analyst
  </h3>
  <h4 class="base-search-card__subtitle"><a class="hidden-nested-link" href="/c">  Acme <b>Labs</b> </a></h4>
  <span class="job-search-card__location">Berlin, Germany</span>
  <!-- pay --><span class="job-search-card__salary-info"> $80,000 - $120,000 </span>
  <time class="job-search-card__listdate" datetime="2026-04-01">3 days ago</time>
</div></li>
<!-- <li><div class="job-search-card"><h3 class="base-search-card__title">Ghost</h3></div></li> -->
<li><div class="job-search-card-placeholder"><h3 class="base-search-card__title">Promoted</h3></div></li>
<li><div class='job-search-card'>
  <h3 class="base-search-card__title"></h3>
  <h4 class="base-search-card__subtitle">Beta</h4>
  <span class="job-search-card__location">Oslo</span>
  <time class="job-search-card__listdate">today</time>
</div></li>
<li><div class="job-search-card"><a class="base-card__full-link">no href</a>
  <h4 class="base-search-card__subtitle">Gamma</h4></div></li>
</ul>
<script>var s = '<div class="job-search-card"><h3 class="base-search-card__title">In script</h3></div>';</script>
"""


def test_cards_in_document_order():
    rows = list(cards_of_page(PAGE))
    assert [r[0] for r in rows] == [0, 1, 2]
    pos, title, company, location, salary, url, date, has_link = rows[0]
    assert title == "Data   Engineer & Analyst"
    assert company == "Acme Labs"
    assert location == "Berlin, Germany"
    assert salary == "$80,000 - $120,000"
    assert url == "https://jobs.test/view/a-1?refId=x&trackingId=y"
    assert date == "2026-04-01"
    assert has_link


def test_missing_parts_are_null_and_empty_text_is_kept():
    _, second, third = list(cards_of_page(PAGE))
    assert second[1] == ""  # present but empty title
    assert second[5] is None and second[7] is False  # no link at all
    assert second[6] is None  # time without datetime
    assert third[1] is None and third[7] is True and third[5] is None  # link without href


def test_page_without_cards():
    assert list(cards_of_page("<h3 class='base-search-card__title'>Lonely</h3>")) == []
    assert list(cards_of_page("")) == []


def test_unclosed_tags_close_with_parent():
    dom = ElementIndex("<div class='a'><p>one<p>two</div><span>after</span>")
    (div,) = dom.find_all("div", "a")
    assert dom.text(div) == "onetwo"
    assert dom.find_first("span", None, div) is None


# Invented detail page: description with nested markup, a script holding
# description-like markup in a string, JSON-LD and a criteria list.
DETAIL = """<html><head>
<script type="application/ld+json">{"@type": "JobPosting", "title": "Engineer", "datePosted": 5,
 "hiringOrganization": {"name": "Acme"}}</script>
<script>var s = '</p><div class="show-more-less-html__markup">fake</div>';</script>
</head><body>
<div class="show-more-less-html__markup clamp">
  <p>Build <strong>things</strong>.<br>Ship &amp; learn.</p><ul><li>One</li><li>Two</li></ul>
</div>
<ul><li class="description__job-criteria-item"><h3 class="description__job-criteria-subheader">Seniority level</h3>
<span class="description__job-criteria-text"> Entry </span></li>
<li class="description__job-criteria-item"><h3 class="description__job-criteria-subheader">Industries</h3></li></ul>
<span class="job-details-salary-estimate__total-salary"> $10 - $20 </span>
</body></html>"""


def test_detail_fields():
    description, salary, ld, criteria = details_of_page(DETAIL)
    assert description == "Build things.Ship & learn.OneTwo"
    assert salary == "$10 - $20"
    assert len(ld) == 1 and '"JobPosting"' in ld[0]
    assert criteria == [
        {"criterion": "Seniority level", "value": "Entry"},
        {"criterion": "Industries", "value": None},
    ]


def test_same_fields_as_the_stdlib_tokenizer():
    import os

    import pyarrow.parquet as pq

    import markup_reference
    from helpers import data_root
    from jobtide.operators import extract

    for folder in ("sf0.01", "odd"):
        base = os.path.join(data_root(), folder)
        search = [h for h in pq.read_table(os.path.join(base, "search_captures.parquet")).column("html").to_pylist() if h]
        detail = [h for h in pq.read_table(os.path.join(base, "detail_captures.parquet")).column("html").to_pylist() if h]
        fast = ([list(extract.cards_of_page(h)) for h in search], [extract.details_of_page(h) for h in detail])
        saved = extract.ElementIndex
        try:
            extract.ElementIndex = markup_reference.ElementIndex
            slow = ([list(extract.cards_of_page(h)) for h in search], [extract.details_of_page(h) for h in detail])
        finally:
            extract.ElementIndex = saved
        assert fast == slow


def tags_with_text(html):
    index = ElementIndex(html)
    return [(tag, parse_attrs(body), "".join(index.texts[a:b]))
            for tag, body, a, b in zip(index.tags, index.bodies, index.text_from, index.text_to)]


def test_awkward_but_valid_markup():
    """Invented fragments with the elements a browser finds in them."""
    assert tags_with_text("<div class='c' data-t=/a/><b>x</b></div>") == [
        ("div", {"class": "c", "data-t": "/a/"}, "x"), ("b", {}, "x")]
    assert tags_with_text("<p title=it's>one</p><p title=it's>two</p>") == [
        ("p", {"title": "it's"}, "one"), ("p", {"title": "it's"}, "two")]
    assert tags_with_text("<!-- a --!><i>x</i>") == [("i", {}, "x")]
    link = tags_with_text('<a href="?x=1&currentJobId=5&amp;y=2&copy">l</a>')[0][1]["href"]
    assert link == "?x=1&currentJobId=5&y=2©"


def test_unclosed_tags_take_linear_time():
    began = time.process_time()
    for part in ("<a ", "</a ", "<!a ", "<a b='"):
        ElementIndex(part * (1_000_000 // len(part)))
    assert time.process_time() - began < 10
