"""Location and date of the job cards on a career page, from its tree of elements.

Career pages leave elements open.  The tree ends them where browsers do: at the next
cell, row or item of the same list or table, or with the element around them.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

from pyspark.sql import DataFrame

from hirestream.operators.career_pages import CARD_TAGS, CELL_HOLDERS, CODE_TAGS, SPACES, parse_cards

#: What the start of a cell, row or item ends: everything up to the holder around it.
HOLDERS = {"td": {"tr", "table"}, "th": {"tr", "table"}, "tr": CELL_HOLDERS | {"tbody", "thead"}, "li": {"ul", "ol"}}
VOID_TAGS = {"br", "img", "meta", "link", "input", "hr"}
LOCATION_CLASSES = {"job-loc", "location"}
CARDS_SCHEMA = ("page_id long, pos int, run_id string, page_no int, company string, title string, url string, "
                "location string, posted_at string")


class Element:
    def __init__(self, tag: str, attrs: dict[str, str], parent: Element | None):
        self.tag, self.attrs, self.parent = tag, attrs, parent
        self.content: list[Element | str] = []

    def inside(self) -> Iterator[Element]:
        """The elements within, in order."""
        todo = [x for x in reversed(self.content) if isinstance(x, Element)]
        while todo:
            element = todo.pop()
            yield element
            todo += [x for x in reversed(element.content) if isinstance(x, Element)]

    def text(self) -> str:
        parts, todo = [], [self]
        while todo:
            x = todo.pop()
            if isinstance(x, str):
                parts.append(x)
            elif x.tag not in CODE_TAGS:
                todo += reversed(x.content)
        return SPACES.sub(" ", "".join(parts)).strip()

    def around(self, tags: set[str]) -> Element | None:
        """The nearest enclosing element with one of the tags."""
        element = self.parent
        while element is not None and element.tag not in tags:
            element = element.parent
        return element


class PageTree(HTMLParser):
    """Builds the tree of a page; ``anchors`` are its links to postings, in order."""

    def __init__(self, html: str, marker: str):
        super().__init__(convert_charrefs=True)
        self.marker = marker
        self.open = self.root = Element("", {}, None)
        self.anchors: list[Element] = []
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in HOLDERS:
            holder = element = self.open
            while holder.parent is not None and holder.tag not in HOLDERS[tag]:
                holder = holder.parent
            if holder.parent is None:  # no list or table around: only an open sibling ends
                while element.parent is not None and element.tag != tag:
                    element = element.parent
                holder = element.parent or self.open
            self.open = holder
        element = Element(tag, {k: v or "" for k, v in attrs}, self.open)
        self.open.content.append(element)
        if tag == "a" and self.marker in element.attrs.get("href", ""):
            self.anchors.append(element)
        if tag not in VOID_TAGS:
            self.open = element

    def handle_endtag(self, tag: str) -> None:
        element = self.open
        while element is not None and element.tag != tag:
            element = element.parent
        if element is not None and element.parent is not None:
            self.open = element.parent

    def handle_data(self, data: str) -> None:
        self.open.content.append(data)


def _next_cell(cell: Element | None) -> Element | None:
    if cell is None or cell.parent is None:
        return None
    cells = [x for x in cell.parent.content if isinstance(x, Element) and x.tag in ("td", "th")]
    after = cells.index(cell) + 1
    return cells[after] if after < len(cells) else None


def _cell_of(element: Element) -> Element | None:
    return element if element.tag in ("td", "th") else element.around({"td", "th"})


def card_details(anchor: Element) -> tuple[str, str]:
    """(location, date text) of the card that holds a posting's link; '' where absent."""
    card = anchor.around(CARD_TAGS)
    if card is None:
        return "", ""
    inside = list(card.inside())
    place = next((x for x in inside if LOCATION_CLASSES & set(x.attrs.get("class", "").split())), None)
    place = place or _next_cell(_cell_of(anchor))
    time = next((x for x in inside if x.tag == "time"), None)
    if time is not None:
        date = time.text()
    elif "data-posted" in card.attrs:
        date = SPACES.sub(" ", card.attrs["data-posted"]).strip()
    else:
        cell = _next_cell(_cell_of(place)) if place is not None else None
        date = cell.text() if cell is not None else ""
    return place.text() if place is not None else "", date


def page_cards(pages: DataFrame, marker: str = "/jobs/") -> DataFrame:
    """One row per job card of each stored page, with location and date text.  A page that
    is broken or cut off gives the cards it holds."""
    import pandas as pd

    def run(batches):
        for batch in batches:
            rows = []
            for page in batch.itertuples(index=False):
                found = PageTree(page.html or "", marker).anchors
                for (pos, title, url, _, _), anchor in zip(parse_cards(page.html, page.url, marker), found, strict=True):
                    rows.append((page.page_id, pos, page.run_id, page.page_no, page.company, title, url,
                                 *card_details(anchor)))
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in CARDS_SCHEMA.split(", ")])

    return pages.select("page_id", "run_id", "page_no", "company", "url", "html").mapInPandas(run, CARDS_SCHEMA)
