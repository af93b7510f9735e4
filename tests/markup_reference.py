"""A second element index built on the standard library's HTML tokenizer.

The tests run both indexes over every captured page and require the same
extracted fields, so the faster regular-expression tokenizer in
``jobtide.functions.markup`` is checked against ``html.parser``.
"""

from __future__ import annotations

from html.parser import HTMLParser

# Elements that never have content or an end tag in HTML.
VOID_TAGS = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)
# Elements whose content is raw text: no elements inside, and not element text.
RAW_TEXT_TAGS = frozenset(("script", "style"))


class ElementIndex(HTMLParser):
    """Flat, document-ordered index of the elements of one page."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags: list[str] = []
        self.classes: list[frozenset] = []
        self.attrs: list[dict] = []
        self.text_from: list[int] = []
        self.text_to: list[int] = []
        self.last_desc: list[int] = []
        self.raw: dict[int, list[str]] = {}
        self.texts: list[str] = []
        self._open: list[int] = []
        self.feed(html)
        self.close()
        while self._open:
            self._finish(self._open.pop())

    # -- tokenizer callbacks -------------------------------------------------
    def handle_starttag(self, tag, attrs):
        self._start(tag, attrs)
        if tag in VOID_TAGS:
            self._finish(self._open.pop())

    def handle_startendtag(self, tag, attrs):
        self._start(tag, attrs)
        self._finish(self._open.pop())

    def handle_endtag(self, tag):
        for depth in range(len(self._open) - 1, -1, -1):
            if self.tags[self._open[depth]] == tag:
                while len(self._open) > depth:
                    self._finish(self._open.pop())
                return
        # An end tag with no open element of that name is ignored.

    def handle_data(self, data):
        if self._open and self.tags[self._open[-1]] in RAW_TEXT_TAGS:
            self.raw[self._open[-1]].append(data)
        else:
            self.texts.append(data)

    # Comments, declarations and processing instructions carry no text.

    def _start(self, tag, attrs):
        idx = len(self.tags)
        values = {}
        for name, value in attrs:
            if name not in values:
                values[name] = "" if value is None else value
        self.tags.append(tag)
        self.classes.append(frozenset(values.get("class", "").split()))
        self.attrs.append(values)
        self.text_from.append(len(self.texts))
        self.text_to.append(-1)
        self.last_desc.append(idx)
        if tag in RAW_TEXT_TAGS:
            self.raw[idx] = []
        self._open.append(idx)

    def _finish(self, idx):
        self.text_to[idx] = len(self.texts)
        self.last_desc[idx] = len(self.tags) - 1

    # -- queries -------------------------------------------------------------
    def find_all(self, tag: str, token: str | None = None, within: int | None = None):
        """Indexes of elements with ``tag`` (and whole class ``token``), in order."""
        lo, hi = (0, len(self.tags) - 1) if within is None else (within + 1, self.last_desc[within])
        tags, classes = self.tags, self.classes
        return [
            i for i in range(lo, hi + 1)
            if tags[i] == tag and (token is None or token in classes[i])
        ]

    def find_first(self, tag: str, token: str | None, within: int):
        """First descendant of ``within`` matching ``tag`` and ``token``, or None."""
        tags, classes = self.tags, self.classes
        for i in range(within + 1, self.last_desc[within] + 1):
            if tags[i] == tag and (token is None or token in classes[i]):
                return i
        return None

    def text(self, idx: int) -> str:
        """All descendant text joined with no separator, stripped at both ends."""
        return "".join(self.texts[self.text_from[idx]:self.text_to[idx]]).strip()

    def attr(self, idx: int, name: str):
        return self.attrs[idx].get(name)

    def raw_text(self, idx: int) -> str:
        return "".join(self.raw.get(idx, ()))
