"""How far the sources of each language differ in their use of words, and by which ones."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirestream.llm.packed_terms import count_terms
from hirestream.session import materialize

#: Terms of one language that are compared in one task.
BLOCK_TERMS = 20_000
#: Shares are counted in billionths; each count is raised by this much.
SCALE, SMOOTHING = 1_000_000_000, 5


def term_counts(docs: DataFrame) -> DataFrame:
    """lang, source, term, n (occurrences) and docs (documents that hold it)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            pairs = pa.StructArray.from_arrays([batch["lang"], batch["source"]], ["lang", "source"]).to_pylist()
            codes: dict[tuple[str, str], int] = {}
            group = np.array([codes.setdefault((p["lang"], p["source"]), len(codes)) for p in pairs])
            lang, source = (pa.array([key[i] for key in codes], pa.string()) for i in (0, 1))
            for found in count_terms(batch["text"], group):
                own = pa.array(found.group)
                yield pa.RecordBatch.from_arrays([lang.take(own), source.take(own), found.term, pa.array(found.n, pa.int64()),
                                                  pa.array(found.texts, pa.int64())], ["lang", "source", "term", "n", "docs"])

    return (docs.mapInArrow(run, "lang string, source string, term string, n long, docs long")
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def shares(counts: np.ndarray, total: int) -> np.ndarray:
    """1 + floor(SCALE * (count + SMOOTHING) / total), exactly."""
    if counts.max(initial=0) < 9_000_000_000:
        return 1 + SCALE * (counts + SMOOTHING) // total
    return np.array([1 + SCALE * (int(n) + SMOOTHING) // total for n in counts], np.int64)


def compare_block(top: int):
    """Compare all sources of a language over one block of its terms."""
    def run(terms: pa.Table, sources: pa.Table) -> pa.Table:
        if not sources.num_rows:
            return pa.table({c: pa.array([], k) for c, k in [("lang", pa.string()), ("source", pa.string()), (
                "part", pa.string()), ("item", pa.string()), ("value", pa.int64())]})
        sources = sources.sort_by("source")
        lang, names = sources["lang"][0].as_py(), sources["source"].to_pylist()
        raised = SMOOTHING * sources["terms"][0].as_py()
        terms = terms.sort_by("term")
        words = terms["term"].to_pylist()
        place = {name: i for i, name in enumerate(names)}
        counts = np.zeros((len(names), len(words)), np.int64)
        for i, held in enumerate(terms["held"].to_pylist()):
            for one in held:
                counts[place[one["source"]], i] = one["n"]
        totals = sources["n"].to_pylist()
        share = np.array([shares(own, n + raised) if len(words) else own for own, n in zip(counts, totals, strict=True)])
        whole = shares(terms["n"].to_numpy(), sources["lang_n"][0].as_py() + raised) if words else np.zeros(0, np.int64)
        source, part, item, value = [], [], [], []
        for i, name in enumerate(names):
            far = np.abs(share - share[i]).sum(1)
            above = np.where(counts[i] > 0, share[i] - whole, 0)
            best = np.argsort(-above, kind="stable")[:top]  # ties stay in the order of terms
            best = best[above[best] > 0]
            source += [name] * (len(names) - 1 + len(best))
            part += ["pair"] * (len(names) - 1) + ["term"] * len(best)
            item += [other for j, other in enumerate(names) if j != i] + [words[j] for j in best]
            value += [int(v) for j, v in enumerate(far) if j != i] + above[best].tolist()
        return pa.table({"lang": pa.array([lang] * len(source), pa.string()), "source": pa.array(source, pa.string()),
                         "part": pa.array(part, pa.string()), "item": pa.array(item, pa.string()),
                         "value": pa.array(value, pa.int64())})
    return run


def source_divergence(docs: DataFrame, least_docs: int = 30, top: int = 50) -> DataFrame:
    """For each lang and source of ``docs`` (text, lang, source; nulls are empty):

    * part 'pair': each other source of the lang (item) and how far the two differ, summed
      over the lang's terms in at least ``least_docs`` documents (0 without any);
    * part 'term': its ``top`` terms that it uses more than the lang as a whole, and by how
      much.

    Values are differences of shares in billionths, exact.  rank counts from 1 for each group
    and part, larger values first, ties by item.  Repeated rows count as often as they stand
    there; a table without rows gives none.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    counted = term_counts(docs)
    kept = materialize(counted.groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("n").alias("n"), F.collect_list(F.struct("source", "n")).alias("held"))
        .filter(F.col("docs") >= least_docs), "terms")
    of_lang = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("lang_n"))
    of_source = kept.select("lang", F.explode("held").alias("one")).groupBy("lang", "one.source").agg(F.sum("one.n").alias("n"))
    sources = materialize(docs.groupBy("lang", "source").count().drop("count")
                          .join(of_source, ["lang", "source"], "left").join(of_lang, "lang", "left")
                          .fillna(0, ["n", "terms", "lang_n"]).withColumn("blocks", 1 + F.floor(F.col("terms") / BLOCK_TERMS)),
                          "sources")
    blocks = sources.groupBy("lang").agg(F.max("blocks").alias("blocks"))
    dealt = (kept.select("lang", "term", "n", "held").join(blocks, "lang")
             .withColumn("block", F.pmod(F.xxhash64("term"), F.col("blocks"))).drop("blocks"))
    beside = sources.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).drop("blocks")
    found = (dealt.groupBy("lang", "block").cogroup(beside.groupBy("lang", "block"))
             .applyInArrow(compare_block(top), "lang string, source string, part string, item string, value long"))
    summed = found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.col("value").desc(), "item")
    return (summed.withColumn("rank", F.row_number().over(order)).filter((F.col("part") == "pair") | (F.col("rank") <= top))
            .select("lang", "source", "part", "item", "value", "rank"))


# The same in SQL (DuckDB, the table as a view under its name).
SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (SELECT row_number() OVER () AS id, coalesce(text, '') AS text, coalesce(lang, '') AS lang,
                     coalesce(source, '') AS source FROM documents),
words AS (
  SELECT id, lang, source, unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM docs),
kept AS (SELECT lang, term, count(*)::HUGEINT AS n FROM words GROUP BY lang, term HAVING count(DISTINCT id) >= 30),
groups AS (SELECT DISTINCT lang, source FROM docs),
held AS (
  SELECT g.lang, g.source, k.term, k.n AS lang_n,
         coalesce((SELECT c FROM (SELECT lang, source, term, count(*)::HUGEINT AS c FROM words GROUP BY ALL) w
                   WHERE w.lang = g.lang AND w.source = g.source AND w.term = k.term), 0) AS n
  FROM groups g JOIN kept k ON k.lang = g.lang),
shares AS (
  SELECT lang, source, term, n,
         1 + 1000000000 * (n + 5) // (sum(n) OVER (PARTITION BY lang, source) + 5 * count(*) OVER (PARTITION BY lang, source)) AS p,
         1 + 1000000000 * (lang_n + 5) // (sum(lang_n) OVER (PARTITION BY lang, source) + 5 * count(*) OVER (PARTITION BY lang, source)) AS q
  FROM held),
found AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item,
         coalesce((SELECT sum(abs(x.p - y.p)) FROM shares x JOIN shares y ON x.lang = y.lang AND x.term = y.term
                   WHERE x.lang = a.lang AND x.source = a.source AND y.source = b.source), 0) AS value
  FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
  UNION ALL
  SELECT lang, source, 'term', term, p - q FROM shares WHERE n > 0 AND p > q),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank FROM found)
SELECT lang, source, part, item, value::BIGINT AS value, rank::INT AS rank FROM ranked WHERE part = 'pair' OR rank <= 50
"""
