"""What each term of a rule set does to the postings that it is applied to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirestream.operators.text_match import matching_terms


def _outcomes(hits: DataFrame, field: str) -> DataFrame:
    """Per text with a hit: how many include terms and applying exclude terms of the field
    it has, and the smallest term_id of each (the only one, where the count is 1)."""
    positive, negative = F.col("polarity") == "positive", (F.col("polarity") == "negative") & F.col("applies")
    return hits.filter(F.col("field") == field).groupBy("text").agg(
        F.count_if(positive).alias("n_in"), F.min(F.when(positive, F.col("term_id"))).alias("one_in"),
        F.count_if(negative).alias("n_out"), F.min(F.when(negative, F.col("term_id"))).alias("one_out"))


def _verdict(text: Column, includes: int, only_include: int | None, empty_passes: bool) -> tuple[Column, Column]:
    """Whether a text passes its field's terms, and the one term without which that would
    turn out the other way."""
    n_in = F.when(text == "", F.lit(0)).otherwise(F.coalesce("n_in", F.lit(0)))
    n_out = F.coalesce("n_out", F.lit(0))
    wanted = (n_in > 0) | F.lit(includes == 0)
    decides = F.when((n_out == 1) & wanted, F.col("one_out"))
    if includes == 1:  # without its only include term a field admits everything
        decides = decides.when((n_out == 0) & (n_in == 0), F.lit(only_include))
    elif includes > 1:
        decides = decides.when((n_out == 0) & (n_in == 1), F.col("one_in"))
    ok = (n_out == 0) & wanted
    if empty_passes:
        return ok | (text == ""), F.when(text != "", decides)
    return ok, decides


def term_impact(postings: DataFrame, terms: DataFrame) -> DataFrame:
    """One row per row of ``terms`` (term_id, field, polarity, term, unless_term): ``hits``,
    the postings whose title or location holds the term, and ``decisive``, those that the
    rules admit or reject because of this term alone.

    Postings count once for each row.  Each distinct text meets the terms once; a posting
    then has at most one deciding term per field, so nothing is tried out term by term.
    """
    def lowered(c: str) -> Column:
        return F.lower(F.coalesce(F.col(c), F.lit("")))

    rows = postings.groupBy(lowered("title").alias("title"), lowered("location").alias("location")).agg(
        F.count("*").alias("n"))
    texts = rows.select(F.explode(F.array("title", "location")).alias("text")).distinct()
    rules = terms.select("term_id", "field", "polarity", F.lower("term").alias("term"), F.lower("unless_term").alias("unless"))
    hits = matching_terms(texts, rules).join(rules, "term").withColumn(
        "applies", F.col("unless").isNull() | ~F.contains("text", "unless"))

    included = {row.field: row for row in terms.filter("polarity = 'positive'").groupBy("field").agg(
        F.count("*").alias("n"), F.min("term_id").alias("only")).collect()}
    counted = rows
    for field, empty_passes in [("title", False), ("location", True)]:
        own = included.get(field)
        found = _outcomes(hits, field).withColumnRenamed("text", field)
        ok, decides = _verdict(F.col(field), own.n if own else 0, own.only if own else None, empty_passes)
        counted = counted.join(found, field, "left").select(
            "*", ok.alias(f"{field}_ok"), decides.alias(f"{field}_decides")).drop("n_in", "one_in", "n_out", "one_out")
    deciding = F.array(F.when(F.col("location_ok"), F.col("title_decides")),
                       F.when(F.col("title_ok"), F.col("location_decides")))
    decisive = (counted.select("n", F.explode(deciding).alias("term_id")).filter("term_id is not null")
                .groupBy("term_id").agg(F.sum("n").alias("decisive")))

    held = rows.select("n", F.explode(F.create_map(F.lit("title"), "title", F.lit("location"), "location"))
                       .alias("field", "text")).groupBy("field", "text").agg(F.sum("n").alias("n"))
    seen = hits.join(held, ["field", "text"]).groupBy("term_id").agg(F.sum("n").alias("hits"))
    return (terms.select("term_id", "field", "polarity", "term").join(seen, "term_id", "left")
            .join(decisive, "term_id", "left")
            .select("term_id", "field", "polarity", "term", F.coalesce("hits", F.lit(0)).alias("hits"),
                    F.coalesce("decisive", F.lit(0)).alias("decisive")))
