"""Which of many terms stand in which texts, without testing every pair.

Each term is looked up by one of its character grams, the one that the fewest texts hold.
A join on that gram gives the texts that may hold the term, and only those are searched.
So neither the number of terms nor that of texts has a limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM = 3


def _grams(text: str, size: int | Column) -> Column:
    """The distinct substrings of ``size`` characters; none of a shorter text."""
    size = F.lit(size) if isinstance(size, int) else size
    starts = F.filter(F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1))),
                      lambda i: i + size - 1 <= F.length(text))
    return F.array_distinct(F.transform(starts, lambda i: F.substring(F.col(text), i, size)))


def matching_terms(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """(text, term) for each distinct ``text`` and ``term`` that stands in it literally.

    Callers lower-case both for a search that ignores case.  Nulls match nothing; the
    empty term stands in every text.
    """
    texts = texts.select("text").filter("text is not null").distinct()
    terms = terms.select("term", F.least(F.length("term"), F.lit(GRAM)).alias("size")).filter("term is not null").distinct()
    sizes = sorted(row["size"] for row in terms.select("size").distinct().collect())
    found = texts.select("text", F.lit("").alias("term")) if 0 in sizes else None
    sizes = [n for n in sizes if n]
    if not sizes:
        return found if found is not None else texts.select("text", F.lit("").alias("term")).limit(0)

    in_texts = texts.select("text", F.explode(F.flatten(F.array(*[_grams("text", n) for n in sizes]))).alias("gram"))
    held = in_texts.groupBy("gram").agg(F.count("*").alias("texts"))
    in_terms = terms.filter("size > 0").select("term", F.explode(_grams("term", F.col("size"))).alias("gram"))
    # A gram that no text holds comes first, and then finds nothing.
    rarest = in_terms.join(held, "gram", "left").groupBy("term").agg(
        F.min(F.struct(F.coalesce("texts", F.lit(0)).alias("texts"), "gram")).alias("rarest"))
    hits = (in_texts.join(rarest.select("term", F.col("rarest.gram").alias("gram")), "gram")
            .filter(F.contains("text", "term")).select("text", "term"))
    return hits if found is None else hits.unionByName(found)
