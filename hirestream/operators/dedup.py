"""First-wins and last-wins deduplication and per-group caps.

Deduplication is a hash aggregate picking the minimal or maximal struct whose
leading fields are the arrival sequence.  Unlike a ranking window it combines
map-side before the shuffle, so a hot key is reduced on every partition first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: list[str], seq: list[str], largest: bool) -> DataFrame:
    rest = [c for c in df.columns if c not in keys and c not in seq]
    packed = F.struct(*[F.col(c) for c in seq + rest]).alias("_row")
    agg = F.max(packed) if largest else F.min(packed)
    return df.groupBy(*keys).agg(agg.alias("_row")).select(
        *keys, *[F.col(f"_row.{c}").alias(c) for c in seq + rest])


def dedup_first(df: DataFrame, keys: list[str], seq: list[str]) -> DataFrame:
    """One row per key: the row with the smallest ``seq`` (compared in order)."""
    return _pick(df, keys, seq, largest=False)


def dedup_last(df: DataFrame, keys: list[str], seq: list[str]) -> DataFrame:
    """One row per key: the row with the greatest ``seq``."""
    return _pick(df, keys, seq, largest=True)


def cap_per_company(scraped: DataFrame, rows: int = 50, pages: int = 3) -> DataFrame:
    """At most ``rows`` scraped rows from the first ``pages`` pages per (run, company),
    ranked by (page_no, card_pos, scrape_id).

    The rank filter becomes a per-partition group limit before the shuffle, so a
    company with very many cards ships at most ``rows`` rows per input partition.
    """
    w = Window.partitionBy("run_id", "company").orderBy("page_no", "card_pos", "scrape_id")
    return (scraped.filter(F.col("company").isNotNull() & (F.col("page_no") <= pages))
            .withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= rows))
