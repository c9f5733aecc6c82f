"""Mixing sources to target weights.

Words are summed per source, each source gets a target and so a repetition rate, and
every document is taken floor(rate) times plus once more with a probability equal to
the rest, drawn from a hash of its id.  The draw of each source uses the seed, out of a
fixed range, whose total comes nearest to the target; reruns therefore agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirestream.session import materialize

WEIGHTS = (5.0, 2.0, 1.0)
MOST_REPEATS = 3.0
SEEDS = 64
SPACES = r"[\x20\x09-\x0D]+"


def text_size(text: Column) -> Column:
    """Words of a text between white space; null has none."""
    return F.coalesce(F.size(F.array_remove(F.split(text, SPACES), "")), F.lit(0)).cast("long")


def draw(doc_id: Column, seed: Column) -> Column:
    """A number from 0 (inclusive) to 1 that depends on the id and the seed alone."""
    return F.pmod(F.xxhash64(doc_id, seed), F.lit(1 << 52)) / F.lit(float(1 << 52))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   most: float = MOST_REPEATS) -> DataFrame:
    """Per source its source_size, target and rate.

    Sources ordered by name (null last) take the weights in turn and share all words.
    A target stops at ``most`` times its source's size; what it leaves goes to the
    others by weight.  With sources ordered by size per weight, those before some point
    are full and the rest share evenly, so one running sum finds the point.  The windows
    hold one row per source.
    """
    sums = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*map(F.lit, weights)), F.pmod(place, F.lit(len(weights))))
    weighed = (sums.withColumn("weight", weight).withColumn("full", most * F.col("source_size"))
               .withColumn("level", F.col("full") / F.col("weight")))
    rising = Window.orderBy("level", F.col("source").asc_nulls_last())
    before, onward = rising.rowsBetween(Window.unboundedPreceding, -1), rising.rowsBetween(0, Window.unboundedFollowing)
    share = ((F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum("full").over(before), F.lit(0.0)))
             / F.sum("weight").over(onward))
    first = F.when(F.col("share") <= F.col("level"), F.struct("nth", "share"))
    even = F.min(first).over(Window.partitionBy())["share"]
    target = F.least(F.col("full"), F.col("weight") * F.coalesce(F.col("even"), F.lit(0.0)))
    return (weighed.withColumn("share", share).withColumn("nth", F.row_number().over(rising)).withColumn("even", even)
            .select("source", "source_size", target.alias("target"))
            .withColumn("rate", F.when(F.col("source_size") > 0,
                                       F.least(F.lit(most), F.col("target") / F.col("source_size"))).otherwise(0.0)))


def repeats(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = MOST_REPEATS) -> DataFrame:
    """One row per row of ``docs``: doc_id, source, size, source_size, target, copies.

    Null texts have size 0.  A null source is a source of its own.  Rows that repeat an
    id are drawn alike.
    """
    sizes = materialize(docs.select("doc_id", "source", text_size(F.col("text")).alias("size")), "sizes")
    targets = source_targets(sizes, weights, most).withColumnRenamed("source", "of_source")
    rated = sizes.join(targets, F.col("source").eqNullSafe(F.col("of_source"))).drop("of_source")
    whole, part = F.floor("rate"), F.col("rate") - F.floor("rate")
    taken = [F.sum(F.when(draw(F.col("doc_id"), F.lit(i)) < part, F.col("size")).otherwise(0)).alias(f"s{i}")
             for i in range(SEEDS)]
    sums = rated.groupBy("source").agg(F.first("target").alias("goal"), F.sum(whole * F.col("size")).alias("sure"), *taken)
    misses = F.array(*[F.struct(F.abs(F.col("sure") + F.col(f"s{i}") - F.col("goal")).alias("miss"),
                                F.lit(i).alias("seed")) for i in range(SEEDS)])
    seeds = sums.select(F.col("source").alias("of_source"), F.array_min(misses)["seed"].alias("seed"))
    copies = whole + (draw(F.col("doc_id"), F.col("seed")) < part).cast("long")
    return (rated.join(seeds, F.col("source").eqNullSafe(F.col("of_source")))
            .select("doc_id", "source", "size", "source_size", "target", copies.alias("copies")))


def mix_report(docs: DataFrame) -> DataFrame:
    """What the mix takes of each document: doc_id, size, source_size, target (its
    source's) and taken (words, repeats counted)."""
    return repeats(docs).select("doc_id", "size", "source_size", "target",
                                (F.col("copies") * F.col("size")).alias("taken"))


def mixed(docs: DataFrame) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as the mix takes it, with the
    columns of ``docs``."""
    copies = repeats(docs).groupBy(F.col("doc_id").alias("id"), F.col("source").alias("of_source")).agg(
        F.max("copies").alias("copies"))
    rows = docs.select(F.struct("*").alias("row"))
    same = F.col("row.doc_id").eqNullSafe(F.col("id")) & F.col("row.source").eqNullSafe(F.col("of_source"))
    return (rows.join(copies.filter("copies > 0"), same)
            .select("row", F.explode(F.expr("sequence(1, copies)"))).select("row.*"))
