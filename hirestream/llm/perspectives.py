"""Chat formatting by perspective rotation.

A dialogue is rendered once for each participant: that speaker's turns become the
assistant's, everyone else is a named user, and the mask covers what the speaker said,
so a model learns every part of a multi-party conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: Turns of one rendered row; longer conversations continue in further parts.
TURNS_PER_PART = 256


def _plain(text: Column) -> Column:
    """Text without the strings that begin and end a turn; null is empty.  What could join
    to such a string once they are gone is broken up."""
    bare = F.regexp_replace(text, r"<\|im_(start|end)\|>", "")
    return F.coalesce(F.replace(bare, F.lit("<|"), F.lit("< |")), F.lit(""))


def _name(role: Column) -> Column:
    """A speaker's name on one line."""
    return F.trim(F.regexp_replace(_plain(role), r"[\x00-\x1F\x85\u2028\u2029]+", " "))


def rotate_perspectives(turns: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """One row per conversation, participant and part: conv_id, assistant, part,
    n_turns, text, mask (array of start and end, in characters of text, end exclusive).

    ``turns`` has conv_id, turn, role (the speaker) and text.  Turn numbers give the
    order, then speaker and text; equal rows all stay.  A part holds the turns of
    ``turns_per_part`` numbers, so a conversation of any length is never gathered as a
    whole; its parts, joined in order, are the dialogue.  The system's turns stay the
    system's, and it is no participant: a conversation in which only the system speaks
    gives no row.  A turn without a role is spoken by "unknown", one without a number
    comes first, one without text is empty, and turns without a conversation form one.
    """
    said = turns.select("conv_id", F.coalesce("turn", F.lit(-1)).cast("long").alias("turn"),
                        F.coalesce(F.nullif(_name(F.col("role")), F.lit("")), F.lit("unknown")).alias("speaker"),
                        _plain(F.col("text")).alias("said"))
    speakers = (said.filter("speaker <> 'system'").select("conv_id", "speaker").distinct()
                .withColumnsRenamed({"conv_id": "of_conv", "speaker": "assistant"}))
    parts = (said.groupBy("conv_id", F.floor(F.greatest("turn", F.lit(0)) / turns_per_part).alias("part"))
             .agg(F.array_sort(F.collect_list(F.struct("turn", "speaker", "said"))).alias("turns")))
    own = lambda turn: turn["speaker"] == F.col("assistant")
    head = lambda turn: F.concat(F.lit(START), F.when(own(turn), F.lit("assistant"))
                                 .when(turn["speaker"] == "system", F.lit("system"))
                                 .otherwise(F.concat(F.lit("user name="), turn["speaker"])), F.lit("\n"))
    rendered = F.transform("turns", lambda turn: F.struct(
        head(turn).alias("head"), F.concat(turn["said"], F.lit(END)).alias("body"), own(turn).alias("own")))
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("mask"))

    def extend(done: Column, turn: Column) -> Column:
        start = done["at"] + F.length(turn["head"])
        end = start + F.length(turn["body"])
        span = F.struct(start.alias("start"), end.alias("end"))
        return F.struct((end + 1).alias("at"), F.when(turn["own"], F.array_append(done["mask"], span))
                        .otherwise(done["mask"]).alias("mask"))

    return (parts.join(speakers, F.col("conv_id").eqNullSafe(F.col("of_conv")))
            .select("conv_id", "assistant", "part", rendered.alias("rendered"))
            .select("conv_id", "assistant", "part", F.size("rendered").alias("n_turns"),
                    F.array_join(F.transform("rendered", lambda turn: F.concat(turn["head"], turn["body"], F.lit("\n"))),
                                 "").alias("text"),
                    F.aggregate("rendered", empty, extend, lambda done: done["mask"]).alias("mask")))
