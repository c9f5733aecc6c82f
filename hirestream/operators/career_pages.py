"""Job cards out of stored career-page HTML.

Pages are parsed where they are stored: ``mapInPandas`` runs the standard
library's tolerant HTML parser on each partition's pages, Arrow batch by batch.
Markup rules (unclosed anchors, cut-off pages, script content) need a real
tokenizer, which regular expressions over the whole page cannot give.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser
from urllib.parse import urljoin

from pyspark.sql import DataFrame

CARDS_SCHEMA = ("page_id bigint, pos int, run_id string, company string, title string, url string, "
                "location string, posted_at string")

# Elements whose end closes an unclosed anchor inside them, elements whose start
# implicitly ends the cell or item holding one, and elements that hold such items.
BLOCK_ENDS = {"td", "th", "li", "tr", "h1", "h2", "h3", "h4", "h5", "h6", "div", "p", "ul", "ol",
              "table", "tbody", "section", "article", "body", "html", "dd", "dt"}
CELL_STARTS = {"td", "th", "tr", "li"}
CELL_HOLDERS = {"ul", "ol", "table"}
CARD_TAGS = {"li", "tr", "div"}
# Elements whose content is code, not text.
CODE_TAGS = {"script", "style"}
SPACES = re.compile(r"\s+")


def _clean(text: str) -> str:
    return SPACES.sub(" ", text).strip()


class _CardParser(HTMLParser):
    def __init__(self, page_url: str, marker: str):
        super().__init__(convert_charrefs=True)
        self.page_url = page_url
        self.marker = marker
        self.cards: list[dict] = []
        self.stack: list[tuple[str, dict]] = []
        self.anchor: dict | None = None
        self.anchor_depth = 0  # elements open around the anchor
        self.card: dict | None = None

    # Anchors ---------------------------------------------------------------------
    def _end_anchor(self) -> None:
        if self.anchor is not None:
            self.anchor["title"] = _clean("".join(self.anchor.pop("parts")))
            self.anchor = None

    def _start_card(self, attrs: dict) -> dict:
        card = {"pos": len(self.cards), "url": "", "title": "", "parts": [], "after": [],
                "loc": None, "time": None, "posted": attrs.get("data-posted"), "depth": None}
        return card

    def handle_starttag(self, tag, attrs):
        a = {k: (v if v is not None else "") for k, v in attrs}
        if tag in CELL_STARTS and not any(t in CELL_HOLDERS for t, _ in self.stack[self.anchor_depth:]):
            self._end_anchor()
        if tag == "a":
            self._end_anchor()
            href = a.get("href", "")
            if self.marker in href:
                holder = next((attrs_ for t, attrs_ in reversed(self.stack) if t in CARD_TAGS), {})
                card = self._start_card(holder)
                card["url"] = urljoin(self.page_url, href) if self.page_url else href
                card["depth"] = self._card_depth()
                self.cards.append(card)
                self.anchor = card
                self.anchor_depth = len(self.stack)
                self.card = card
        elif self.card is not None and self.anchor is None:
            cls = a.get("class", "")
            if "loc" in cls:
                self.card["loc"] = []
            if tag == "time":
                self.card["time"] = []
        if tag not in {"br", "img", "meta", "link", "input", "hr", "a"}:
            self.stack.append((tag, a))

    def _card_depth(self) -> int | None:
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] in CARD_TAGS:
                return i
        return None

    def handle_endtag(self, tag):
        if tag == "a":
            self._end_anchor()
            return
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] == tag:
                if tag in BLOCK_ENDS and i < self.anchor_depth:  # not one opened inside the anchor
                    self._end_anchor()
                if self.card is not None and self.card["depth"] is not None and i <= self.card["depth"]:
                    self.card = None
                del self.stack[i:]
                break

    def handle_data(self, data):
        if self.stack and self.stack[-1][0] in CODE_TAGS:
            return
        if self.anchor is not None:
            self.anchor["parts"].append(data)
            return
        if self.card is not None:
            if isinstance(self.card["loc"], list) and self.card["time"] is None:
                self.card["loc"].append(data)
            elif isinstance(self.card["time"], list):
                self.card["time"].append(data)
            if data.strip():
                self.card["after"].append(_clean(data))

    def close(self):
        super().close()
        self._end_anchor()


def parse_cards(html: str, page_url: str, marker: str = "/jobs/") -> list[tuple]:
    """(pos, title, url, location, posted_at) of every job anchor of one page."""
    parser = _CardParser(page_url or "", marker)
    parser.feed(html or "")
    parser.close()
    out = []
    for c in parser.cards:
        after = c["after"]
        loc = _clean("".join(c["loc"])) if isinstance(c["loc"], list) else (after[0] if after else None)
        if c["posted"] is not None:
            posted = c["posted"]
        elif isinstance(c["time"], list):
            posted = _clean("".join(c["time"]))
        else:
            posted = after[1] if len(after) > 1 else None
        out.append((c["pos"], c["title"], c["url"], loc or None, posted or None))
    return out


def extract_postings(pages: DataFrame, marker: str = "/jobs/") -> DataFrame:
    """One row per job anchor (href containing ``marker``) of each stored page."""
    import pandas as pd

    def run(batches):
        cols = ["page_id", "pos", "run_id", "company", "title", "url", "location", "posted_at"]
        for b in batches:
            rows = []
            for page_id, run_id, company, url, html in zip(b["page_id"], b["run_id"], b["company"],
                                                           b["url"], b["html"]):
                for pos, title, link, loc, posted in parse_cards(html, url, marker):
                    rows.append((page_id, pos, run_id, company, title, link, loc, posted))
            yield pd.DataFrame(rows, columns=cols).astype({"page_id": "int64", "pos": "int32"})

    return pages.select("page_id", "run_id", "company", "url", "html").mapInPandas(run, CARDS_SCHEMA)
