"""Column expressions shared by the operators.

Everything here builds native Spark expressions, so it runs inside whole-stage
code generation and never round-trips rows through Python.  All time handling is
arithmetic on epoch milliseconds, so results do not depend on the session time
zone.
"""

from __future__ import annotations

import datetime
import re
from typing import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MS = 86_400_000
HOUR_MS = 3_600_000
# The start of the year 1, before which ISO text with four-digit years cannot go.
FIRST_ISO_MS = -62_135_596_800_000

# White space as JavaScript's trim and \s see it: ASCII white space, Unicode
# space and line separators, and the byte-order mark.
WHITE_SPACE = r"[\s\p{Z}\x{FEFF}]"

# Accepted instant text: a date, optionally 'T' and HH:mm[:ss[.fraction]], then
# optionally 'Z' or a +hh:mm / -hh:mm offset.
ISO_INSTANT = (
    r"^(\d{4})-(\d{2})-(\d{2})"
    r"(?:T(\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?)?"
    r"(Z|[+-]\d{2}:\d{2})?\z"
)

ISO_MILLIS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_empty(c: str | Column) -> Column:
    """True when the value is null or ''."""
    c = col_of(c)
    return c.isNull() | (c == F.lit(""))


def is_present(c: str | Column) -> Column:
    """True when the value is neither null nor ''."""
    c = col_of(c)
    return c.isNotNull() & (c != F.lit(""))


def first_non_empty(*cols: str | Column) -> Column:
    """First value that is neither null nor ''; null when there is none."""
    return F.coalesce(*[F.nullif(col_of(c), F.lit("")) for c in cols])


def blank_as_empty(c: str | Column) -> Column:
    """Null becomes ''."""
    return F.coalesce(col_of(c), F.lit(""))


def strip_white_space(c: str | Column) -> Column:
    """Remove every white-space character (see WHITE_SPACE)."""
    return F.regexp_replace(blank_as_empty(c), WHITE_SPACE, "")


def trim_white_space(c: str | Column) -> Column:
    """Trim white space (see WHITE_SPACE) at both ends; null stays null."""
    return F.regexp_replace(col_of(c), f"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "")


def contains_any(c: str | Column, terms: Iterable[str]) -> Column:
    """Case-insensitive literal substring test of any term; null counts as ''.

    No trimming and no word boundaries: 'rag' matches 'Storage'.  False for no terms.
    All terms are one pattern, so a long list makes no larger plan than a short one.
    """
    terms = list(terms)
    if not terms:
        return F.lit(False)
    pattern = "|".join(re.sub(r"([!-/:-@\[-`{-~])", r"\\\1", t) for t in terms)
    return F.rlike(F.lower(blank_as_empty(c)), F.lower(F.lit(pattern)))


def contains_any_applying(c: str | Column, terms: Iterable[tuple[str, str | None]]) -> Column:
    """Like contains_any for (term, unless) pairs: a term does not apply when its
    unless text also occurs in the value."""
    terms = list(terms)
    hit = contains_any(c, [term for term, unless in terms if unless is None])
    for term, unless in terms:
        if unless is not None:
            hit = hit | (contains_any(c, [term]) & ~contains_any(c, [unless]))
    return hit


def stable_id(c: str | Column) -> Column:
    """First 12 lower-case hex digits of the SHA-1 of the UTF-8 text, as given."""
    return F.substring(F.sha1(col_of(c).cast("binary")), 1, 12)


def join_location(*parts: str | Column) -> Column:
    """Parts that are neither null nor '' joined by ', '; '' when none."""
    return F.concat_ws(", ", *[F.nullif(col_of(p), F.lit("")) for p in parts])


def _number_or_zero(text: Column) -> Column:
    return F.coalesce(F.nullif(text, F.lit("")).cast("long"), F.lit(0))


def instant_millis(c: str | Column) -> Column:
    """Parse ISO 8601 text to epoch milliseconds, or null.

    Zoneless text is UTC, a date alone is midnight UTC, fractions are truncated
    to milliseconds and offsets are applied.  Anything else gives null.
    """
    text = col_of(c)
    g = [F.regexp_extract(text, ISO_INSTANT, i) for i in range(1, 9)]
    year, month, day, hour, minute, second, frac, zone = g
    date = F.try_to_date(F.concat_ws("-", year, month, day), "yyyy-MM-dd")
    h, mi, s = _number_or_zero(hour), _number_or_zero(minute), _number_or_zero(second)
    ms = F.rpad(F.substring(frac, 1, 3), 3, "0")
    ms = F.when(frac == "", F.lit(0)).otherwise(ms.cast("long"))
    sign = F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    off = F.when(
        (zone == "") | (zone == "Z"), F.lit(0)
    ).otherwise(sign * (F.substring(zone, 2, 2).cast("long") * 60 + F.substring(zone, 5, 2).cast("long")))
    valid_time = (h <= 23) & (mi <= 59) & (s <= 59)
    zone_ok = (zone == "") | (zone == "Z") | (
        (F.substring(zone, 2, 2).cast("int") <= 23) & (F.substring(zone, 5, 2).cast("int") <= 59))
    epoch = (F.unix_date(date).cast("long") * DAY_MS + h * HOUR_MS + mi * 60_000 + s * 1000 + ms
             - off * 60_000)
    return F.when(text.rlike(ISO_INSTANT) & date.isNotNull() & valid_time & zone_ok, epoch)


def instant(c: str | Column) -> Column:
    """Parse ISO 8601 text to a timestamp at millisecond precision, or null."""
    return F.timestamp_millis(instant_millis(c))


def iso_from_millis(ms: str | Column) -> Column:
    """Epoch milliseconds as UTC text yyyy-MM-dd'T'HH:mm:ss.SSS'Z'."""
    wall = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    ntz = F.timestamp_add("MILLISECOND", col_of(ms), wall)
    return F.date_format(ntz, ISO_MILLIS_FORMAT)


def run_id_from_iso(iso: str | Column) -> Column:
    """A run id is the run clock's ISO text with ':' and '.' replaced by '-'."""
    return F.translate(col_of(iso), ":.", "--")


def utc_date_from_millis(ms: str | Column) -> Column:
    """UTC calendar date of an epoch-millisecond value."""
    return F.date_from_unix_date(F.floor(col_of(ms) / DAY_MS).cast("int"))


def utc_day_text(ms: str | Column) -> Column:
    """UTC yyyy-MM-dd of an epoch-millisecond value; null for null."""
    return utc_date_from_millis(ms).cast("string")


def age_days(ms: str | Column, as_of_ms: str | Column) -> Column:
    """Elapsed time in fractional days (not calendar days)."""
    return (col_of(as_of_ms) - col_of(ms)).cast("double") / F.lit(float(DAY_MS))


RELATIVE_DATE = r"(?i)^(?:posted )?(\d+)\+? days? ago$"


def resolve_relative_date(text: str | Column, clock_ms: str | Column) -> Column:
    """'3 days ago', 'Posted 30+ days ago' and 'today' as ISO text at the clock; other
    text unchanged, missing text as ''.  Days that lead before the year 1 have no ISO
    text and stay unchanged, too."""
    text, clock = col_of(text), col_of(clock_ms)
    p = trim_white_space(text)
    days = F.when(F.lower(p) == "today", F.lit(0)).when(
        p.rlike(RELATIVE_DATE), F.regexp_extract(p, RELATIVE_DATE, 1).try_cast("int")).cast("long")
    at = clock - days * F.lit(DAY_MS)
    return (F.when(is_empty(p), F.lit(""))
            .when(at >= F.lit(FIRST_ISO_MS), iso_from_millis(F.greatest(at, F.lit(FIRST_ISO_MS))))
            .otherwise(text))


def iso_text(ms: int) -> str:
    """Epoch milliseconds as UTC text yyyy-MM-dd'T'HH:mm:ss.SSS'Z' (driver side, for
    one scalar such as a run clock)."""
    t = datetime.datetime(1970, 1, 1) + datetime.timedelta(milliseconds=ms)
    return t.strftime("%Y-%m-%dT%H:%M:%S.") + f"{t.microsecond // 1000:03d}Z"


def sql_instant_millis(text: str) -> str:
    """DuckDB expression for instant_millis: epoch milliseconds of ISO 8601 text
    (date, optional 'T' time, optional 'Z' or offset), else NULL.  Used by the
    reference SQL that tests check the jobs against."""
    rx = ISO_INSTANT.replace("'", "''")

    def grp(i: int) -> str:
        return f"regexp_extract({text}, '{rx}', {i})"

    def num(i: int) -> str:
        return f"coalesce(try_cast(nullif({grp(i)}, '') AS BIGINT), 0)"

    zone = grp(8)
    day = f"try_strptime(substr({text}, 1, 10), '%Y-%m-%d')"
    millis = f"CASE WHEN {grp(7)} = '' THEN 0 ELSE CAST(rpad(substr({grp(7)}, 1, 3), 3, '0') AS BIGINT) END"
    offset = (f"CASE WHEN {zone} IN ('', 'Z') THEN 0 ELSE (CASE WHEN substr({zone}, 1, 1) = '-' THEN -1 ELSE 1 END)"
              f" * (CAST(substr({zone}, 2, 2) AS BIGINT) * 60 + CAST(substr({zone}, 5, 2) AS BIGINT)) END")
    zone_ok = (f"({zone} IN ('', 'Z') OR (CAST(substr({zone}, 2, 2) AS INT) <= 23"
               f" AND CAST(substr({zone}, 5, 2) AS INT) <= 59))")
    valid = (f"regexp_matches({text}, '{rx}') AND {day} IS NOT NULL AND {num(4)} <= 23 AND {num(5)} <= 59"
             f" AND {num(6)} <= 59 AND {zone_ok}")
    value = (f"epoch_ms({day}) + {num(4)} * 3600000 + {num(5)} * 60000 + {num(6)} * 1000 + {millis}"
             f" - ({offset}) * 60000")
    return f"(CASE WHEN {valid} THEN {value} END)"

