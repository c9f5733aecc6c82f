"""Compare a job's DataFrame with its reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ["watchlist", "payloads", "scraped_rows", "career_pages", "posting_history", "seen_ledger",
          "filter_terms", "scan_runs", "feed_responses"]


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, datetime.date):
        return ("date", v.isoformat())
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        return ("num", None if math.isnan(v) else round(v, 6))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", round(float(v), 6))
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    return ("v", v)


def bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def compare(df, sql: str, folder: str, limit: int = 5) -> tuple[bool, str]:
    """(equal, explanation) for the DataFrame's rows and the SQL's rows as bags."""
    con = connect(folder)
    want = con.execute(sql).fetchall()
    cols = [d[0] for d in con.description]
    got = [tuple(r) for r in df.collect()]
    if cols != df.columns:
        return False, f"columns differ: sql {cols} vs job {df.columns}"
    a, b = bag(got), bag(want)
    if a == b:
        return True, f"{len(got)} rows equal"
    extra, missing = a - b, b - a
    return False, (f"job {len(got)} rows, sql {len(want)} rows; only in job: {list(extra.items())[:limit]}; "
                   f"only in sql: {list(missing.items())[:limit]}")
