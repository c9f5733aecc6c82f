"""Personal data in texts: fixed patterns, and what a trained tagger finds beyond them.

The patterns define e-mail addresses, IP addresses, payment cards and phone numbers.  A
character tagger (a bidirectional LSTM with CRF transitions), trained on the patterns'
spans in a bounded sample of the corpus and on spelled-out copies of them, reads every
text in overlapping windows and adds spans that look alike but miss a pattern, such as
an address with a space in it or with "(at)" and "(dot)".
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirestream.llm.span_tagger import LANES, MOST_LANES, SpanTagger, char_codes, padded

KINDS = ("email", "ip", "card", "phone")
#: Characters of a window to train on, and between the starts of two; the same for reading.
WINDOW, STRIDE = 80, 40
READ, READ_STRIDE = 640, 600
#: Sampled documents, the longest of them, and windows for training.
SAMPLE_DOCS, LONGEST_SAMPLE, SAMPLE_WINDOWS = 1500, 20_000, 9000
SHORTEST_SPAN = 7

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# No digit stands before a match: the pattern takes whole runs of digits.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
HINT = re.compile(r"[0-9@]")

Span = tuple[str, int, int]


def _digits(text: str) -> list[int]:
    return [ord(x) - 48 for x in text if "0" <= x <= "9"]


def luhn(digits: list[int]) -> bool:
    """Whether the last digit is the right check digit."""
    doubled = [x if i % 2 == 0 else (2 * x - 9 if x > 4 else 2 * x) for i, x in enumerate(reversed(digits))]
    return sum(doubled) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Found from each "@", so that texts are read once."""
    free = 0
    while (at := text.find("@", free)) >= 0:
        start = free + len(text[free:at].rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1


def pattern_spans(text: str) -> list[Span]:
    """The spans of all four kinds, by kind and start; ends are exclusive."""
    if not HINT.search(text):
        return []
    spans = [("email", *span) for span in emails(text)]
    spans += [("ip", *m.span()) for m in IP.finditer(text)
              if all(len(x.lstrip("0")) < 4 and int(x[-3:]) < 256 for x in m[0].split("."))]
    spans += [("card", *m.span()) for m in CARD.finditer(text)
              if 13 <= len(digits := _digits(m[0])) <= 19 and luhn(digits)]
    spans += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return spans


def spelled_out(text: str, spans: list[Span], random: np.random.Generator) -> tuple[str, list[Span]]:
    """The text with its spans written in a way that no pattern takes, and their places."""
    out, places, done, size = [], [], 0, 0
    for kind, a, b in sorted(spans, key=lambda span: span[1]):
        if a < done:
            continue
        at, dot = ((" (at) ", " (dot) "), (" at ", " dot "), (" @ ", " . "))[random.integers(3)]
        own = text[a:b]
        own = own.replace(".", dot).replace("@", at) if kind in ("email", "ip") else own.replace("-", " - ").replace(" ", "  ")
        start = size + a - done
        out += [text[done:a], own]
        places.append((kind, start, start + len(own)))
        done, size = b, start + len(own)
    return "".join([*out, text[done:]]), places


def tagged_spans(texts: list[str], tagger: SpanTagger) -> list[list[Span]]:
    """What the tagger finds in each text.  Each character takes its tag from the window
    in whose middle it lies (the first window counts from its start); spans are read off
    the joined tags, so they may run on over any number of windows."""
    codes, edge = [char_codes(text) for text in texts], (READ - READ_STRIDE) // 2
    windows = [(i, start, own[start:start + READ]) for i, own in enumerate(codes)
               for start in range(0, len(own), READ_STRIDE) if not start or start + edge < len(own)]
    windows.sort(key=lambda window: len(window[2]))
    found: list[dict[int, int]] = [{} for _ in texts]
    for first in range(0, len(windows), LANES * MOST_LANES):
        part = windows[first:first + LANES * MOST_LANES]
        # Padding at every end, so that no window's tags depend on the others' lengths.
        tags = tagger.tag(padded([own for _, _, own in part], len(part[-1][2]) + 1))
        for row, at in zip(*np.nonzero(tags), strict=True):
            i, start, _ = part[row]
            if (at >= edge or not start) and at < READ - edge:
                found[i][start + int(at)] = int(tags[row, at])
    spans = []
    for text, tags in zip(texts, found, strict=True):
        own, last = [], -2
        for at in sorted(x for x in tags if x < len(text)):
            if at == last + 1 and own[-1][0] == KINDS[tags[at] - 1]:
                own[-1] = (*own[-1][:2], at + 1)
            else:
                own.append((KINDS[tags[at] - 1], at, at + 1))
            last = at
        spans.append(own)
    return spans


def all_spans(texts: list[str], tagger: SpanTagger | None) -> list[tuple[list[Span], list[Span]]]:
    """Each text's pattern spans, and all spans: the tagger's are added where they touch
    no pattern's and are long enough."""
    different = list(dict.fromkeys(texts))
    tagged = tagged_spans(different, tagger) if tagger else [[] for _ in different]
    found = {}
    for text, more in zip(different, tagged, strict=True):
        own = pattern_spans(text)
        taken = sorted((a, b) for _, a, b in own)
        starts = np.array([a for a, _ in taken])
        new = []
        for kind, a, b in more:
            before = int(np.searchsorted(starts, b)) - 1
            apart = before < 0 or taken[before][1] <= a
            if apart and b - a >= SHORTEST_SPAN:
                new.append((kind, a, b))
        found[text] = own, sorted(own + new, key=lambda span: (KINDS.index(span[0]), span[1]))
    return [found[text] for text in texts]


def sampled_texts(docs: DataFrame, sample: int, kind: Column | None = None) -> list[str]:
    """At most ``sample`` different texts, picked by their hash; so many with the condition
    ``kind`` and so many without it, if it is given."""
    texts = docs.filter("text is not null").select("text", (F.lit(True) if kind is None else kind).alias("kind"),
                                                   F.xxhash64("text").alias("key"))
    different = {row.kind: row.n for row in texts.groupBy("kind").agg(F.approx_count_distinct("key").alias("n")).collect()}
    share = {own: max(1, different.get(own, 0) // (8 * sample)) for own in (True, False)}
    first = Window.partitionBy("kind").orderBy("key")
    return [row.text for row in texts.filter(F.length("text") <= LONGEST_SAMPLE)
            .filter(F.pmod("key", F.when(F.col("kind"), share[True]).otherwise(share[False])) == 0)
            .dropDuplicates(["kind", "key"]).withColumn("place", F.row_number().over(first))
            .filter(F.col("place") <= sample).select("text").toLocalIterator()]


def trained_tagger(docs: DataFrame, sample: int = SAMPLE_DOCS) -> SpanTagger | None:
    """A tagger trained on the pattern spans, as they are and spelled out, of at most
    ``sample`` different texts with a digit or "@", and on as many without; None if they
    hold no span."""
    random = np.random.default_rng(1)
    texts = []
    for text in sampled_texts(docs, sample, F.col("text").rlike("[0-9@]")):
        spans = pattern_spans(text)
        texts += [(text, spans), spelled_out(text, spans, random)] if spans else [(text, spans)]
    codes, tags = [], []
    for text, spans in texts:
        of_text = np.zeros(len(text) + WINDOW, np.int64)
        for kind, a, b in reversed(spans):
            of_text[a:b] = KINDS.index(kind) + 1
        for start in range(0, len(text), STRIDE):
            # Most text is like any other, so a part of it will do.
            if of_text[start:start + WINDOW].any() or random.random() < 0.1:
                codes.append(char_codes(text[start:start + WINDOW]))
                tags.append(of_text[start:start + WINDOW])
    if not any(x.any() for x in tags):
        return None
    tagger = SpanTagger(len(KINDS) + 1)
    chosen = random.permutation(len(codes))[:SAMPLE_WINDOWS]
    tagger.fit(padded([codes[i] for i in chosen], WINDOW), np.stack([tags[i] for i in chosen]), steps=600)
    return tagger


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def personal_data(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_email, n_ip, n_card, n_phone (pattern
    spans), base_sha256 (of those, listed as kind:start:end), spans (all, listed alike)
    and n_added (those of the tagger).  Places count code points; null texts are empty.
    """
    tagger = trained_tagger(docs)
    shipped = docs.sparkSession.sparkContext.broadcast(tagger)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                found = all_spans([text or "" for text in part["text"].to_pylist()], shipped.value)
                counts = [pa.array([sum(x[0] == kind for x in base) for base, _ in found], pa.int64()) for kind in KINDS]
                digests = [hashlib.sha256(_listed(base).encode()).hexdigest() for base, _ in found]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], *counts, pa.array(digests, pa.string()),
                     pa.array([_listed(spans) for _, spans in found], pa.string()),
                     pa.array([len(spans) - len(base) for base, spans in found], pa.int64())],
                    ["doc_id", *(f"n_{kind}" for kind in KINDS), "base_sha256", "spans", "n_added"])

    doc_kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {doc_kind}, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, "
             "spans string, n_added long")
