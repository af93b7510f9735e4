"""Lenient HTML element index used by the extraction operators.

Captured pages are HTML fragments, not well-formed XML: ``img`` is never
closed, class lists span lines, comments hide whole cards and scripts carry
markup inside strings.  ``ElementIndex`` tokenizes a page once with a few
regular expressions (the same tag, attribute and comment rules as the
standard library's ``html.parser``) and records, for every element in
document order, its tag, the range of text it covers and the range of its
descendants.  Attributes are parsed only for the elements a selector asks
about.  Field selectors ("first descendant with tag T and whole class token
C") are then cheap range scans.

Rules: tag and attribute names are lower-cased; an end tag closes the
nearest open element of its name and everything opened after it, and is
ignored when no such element is open; void elements and ``<x/>`` close at
once; comments, declarations and processing instructions carry no text;
``script`` and ``style`` hold raw text, which is not element text; text and
attribute values are entity-decoded.

This module is plain Python with no Spark dependency; the DataFrame
operators in ``jobtide.operators.extract`` call it inside ``mapInArrow``.
"""

from __future__ import annotations

import re
from html import unescape
from html.entities import html5

# Elements that never have content or an end tag in HTML.
VOID_TAGS = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)
# Elements whose content is raw text: no elements inside, and not element text.
RAW_TEXT_TAGS = frozenset(("script", "style"))

_TOKEN = re.compile(
    r"<!--.*?(?:--!?\s*>|\Z)"                                      # comment
    r"|</\s*([a-zA-Z][^\t\n\r\f />\x00]*)[^>]*(?:>|\Z)"           # end tag
    r"|<([a-zA-Z][^\t\n\r\f />\x00]*)"                            # start tag: name,
    r"""((?>[\s/]+|=?[^\s/>=]+(?>\s*=\s*(?>"[^"]*"|'[^']*'|[^\s"'>][^\s>]*)?)?|=)*+)(?:>|\Z)"""  # attributes
    r"|<![^>]*(?:>|\Z)|<\?[^>]*(?:>|\Z)",                         # declaration, instruction
    re.S,
)
_ATTR = re.compile(
    r"""((?<=['"\s/])[^\s/>][^\s/=>]*)(\s*=+\s*('[^']*'|"[^"]*"|(?!['"])[^>\s]*))?(?:\s|/(?!>))*"""
)
_REFERENCE = re.compile(r"&(?:#[0-9a-zA-Z]+;?|([a-zA-Z][a-zA-Z0-9]*)([;=]?))")
_UNQUOTED_END = re.compile(r"""=\s*[^\s"'][^\s"']*\Z""")
_RAW_END = {tag: re.compile(r"</\s*%s\s*>" % tag, re.I) for tag in RAW_TEXT_TAGS}


def attribute_text(value: str) -> str:
    """An attribute's value with its character references decoded.

    A name without a semicolon counts only if no letter, digit or ``=``
    follows, so that the query string ``?a=1&copy=2`` stays as it is.
    """
    def decoded(m):
        name, end = m.groups()
        if name is None:
            return unescape(m.group())
        return m.group() if end == "=" else html5.get(name + end, m.group())

    return _REFERENCE.sub(decoded, value) if "&" in value else value


def parse_attrs(body: str) -> dict:
    """Attributes of a start tag body; the first of a repeated name wins."""
    attrs: dict = {}
    text = " " + body
    k, n = 0, len(text)
    while k < n:
        m = _ATTR.match(text, k)
        if not m or m.end() == k:
            k += 1
            continue
        name = m.group(1).lower()
        value = m.group(3)
        if value is None:
            value = ""
        elif len(value) > 1 and value[0] in "'\"" and value[0] == value[-1]:
            value = value[1:-1]
        if name not in attrs:
            attrs[name] = attribute_text(value)
        k = m.end()
    return attrs


class ElementIndex:
    """Flat, document-ordered index of the elements of one page."""

    __slots__ = ("tags", "bodies", "text_from", "text_to", "last_desc", "raw", "texts", "_attrs", "_classes")

    def __init__(self, html: str):
        self.tags: list[str] = []
        self.bodies: list[str] = []
        self.text_from: list[int] = []
        self.text_to: list[int] = []
        self.last_desc: list[int] = []
        self.raw: dict[int, str] = {}
        self.texts: list[str] = []
        self._attrs: dict[int, dict] = {}
        self._classes: dict[int, frozenset] = {}
        opened: list[int] = []
        pos, n = 0, len(html)
        search = _TOKEN.search
        while pos < n:
            m = search(html, pos)
            if m is None:
                self._text(html[pos:])
                break
            if m.start() > pos:
                self._text(html[pos:m.start()])
            pos = m.end()
            end_tag, start_tag = m.group(1), m.group(2)
            if end_tag is not None:
                tag = end_tag.lower()
                for depth in range(len(opened) - 1, -1, -1):
                    if self.tags[opened[depth]] == tag:
                        while len(opened) > depth:
                            self._finish(opened.pop())
                        break
            elif start_tag is not None:
                tag = start_tag.lower()
                body = m.group(3)
                idx = len(self.tags)
                self.tags.append(tag)
                self.bodies.append(body)
                self.text_from.append(len(self.texts))
                self.text_to.append(-1)
                self.last_desc.append(idx)
                if tag in VOID_TAGS or (body.endswith("/") and not _UNQUOTED_END.search(body)):
                    self._finish(idx)
                elif tag in RAW_TEXT_TAGS:
                    close = _RAW_END[tag].search(html, pos)
                    stop = close.start() if close else n
                    self.raw[idx] = html[pos:stop]
                    self._finish(idx)
                    pos = close.end() if close else n
                else:
                    opened.append(idx)
        while opened:
            self._finish(opened.pop())

    def _text(self, s: str) -> None:
        self.texts.append(unescape(s) if "&" in s else s)

    def _finish(self, idx: int) -> None:
        self.text_to[idx] = len(self.texts)
        self.last_desc[idx] = len(self.tags) - 1

    # -- queries -------------------------------------------------------------
    def attrs(self, idx: int) -> dict:
        found = self._attrs.get(idx)
        if found is None:
            found = self._attrs[idx] = parse_attrs(self.bodies[idx])
        return found

    def classes(self, idx: int) -> frozenset:
        found = self._classes.get(idx)
        if found is None:
            found = self._classes[idx] = frozenset(self.attrs(idx).get("class", "").split())
        return found

    def find_all(self, tag: str, token: str | None = None, within: int | None = None):
        """Indexes of elements with ``tag`` (and whole class ``token``), in order."""
        lo, hi = (0, len(self.tags) - 1) if within is None else (within + 1, self.last_desc[within])
        tags = self.tags
        return [i for i in range(lo, hi + 1) if tags[i] == tag and (token is None or token in self.classes(i))]

    def find_first(self, tag: str, token: str | None, within: int):
        """First descendant of ``within`` matching ``tag`` and ``token``, or None."""
        tags = self.tags
        for i in range(within + 1, self.last_desc[within] + 1):
            if tags[i] == tag and (token is None or token in self.classes(i)):
                return i
        return None

    def text(self, idx: int) -> str:
        """All descendant text joined with no separator, stripped at both ends."""
        return "".join(self.texts[self.text_from[idx]:self.text_to[idx]]).strip()

    def attr(self, idx: int, name: str):
        return self.attrs(idx).get(name)

    def raw_text(self, idx: int) -> str:
        return self.raw.get(idx, "")


def first_text(dom: ElementIndex, tag: str, token: str, within: int):
    found = dom.find_first(tag, token, within)
    return None if found is None else dom.text(found)


def first_attr(dom: ElementIndex, tag: str, token: str, attr: str, within: int):
    found = dom.find_first(tag, token, within)
    return None if found is None else dom.attr(found, attr)
