"""Keyword rules: include and exclude terms per field, compiled to Column predicates.

Rules live in a small table of terms (``filter_terms``).  A rule set is read once
on the driver, bounded by MAX_TERMS, and compiled into native expressions, so the
row-level work stays in Spark.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirestream.functions.columns import contains_any, contains_any_applying, strip_white_space

MAX_TERMS = 10_000


@dataclass(frozen=True)
class FieldRule:
    """Include terms and (term, unless) exclude pairs for one text field."""

    positive: tuple[str, ...] = ()
    negative: tuple[tuple[str, str | None], ...] = ()

    def hits_positive(self, c: str | Column) -> Column:
        return contains_any(c, self.positive)

    def hits_negative(self, c: str | Column) -> Column:
        return contains_any_applying(c, self.negative)

    def passes(self, c: str | Column) -> Column:
        """Exclusion wins; an empty include list admits everything."""
        ok = ~self.hits_negative(c)
        if self.positive:
            ok = ok & self.hits_positive(c)
        return ok


@dataclass(frozen=True)
class RuleSet:
    title: FieldRule = field(default_factory=FieldRule)
    location: FieldRule = field(default_factory=FieldRule)

    def with_title_negatives(self, extra: tuple[str, ...], drop_lower: frozenset[str] = frozenset()) -> "RuleSet":
        negs = tuple(self.title.negative) + tuple((t, None) for t in extra)
        negs = tuple(n for n in negs if n[0].lower() not in drop_lower)
        return RuleSet(FieldRule(self.title.positive, negs), self.location)


def load_terms(terms: DataFrame, rule_sets: tuple[str, ...]) -> list[tuple[str, str, str, str, str | None]]:
    """(rule_set, field, polarity, term, unless) rows of the given rule sets, in term_id order."""
    rows = (terms.filter(F.col("rule_set").isin(list(rule_sets)))
            .select("term_id", "rule_set", "field", "polarity", "term", "unless_term")
            .orderBy("term_id").limit(MAX_TERMS + 1).collect())
    if len(rows) > MAX_TERMS:
        raise ValueError(f"more than {MAX_TERMS} filter terms; rules must stay small")
    return [(r.rule_set, r.field, r.polarity, r.term, r.unless_term) for r in rows]


def load_rule_set(terms: DataFrame, rule_set: str = "default") -> RuleSet:
    """The include and exclude terms of one rule set."""
    rows = load_terms(terms, (rule_set,))

    def pick(field_name: str) -> FieldRule:
        pos = tuple(t for _, f, p, t, _ in rows if f == field_name and p == "positive")
        neg = tuple((t, u) for _, f, p, t, u in rows if f == field_name and p == "negative")
        return FieldRule(pos, neg)

    return RuleSet(pick("title"), pick("location"))


def title_negatives_of(terms: DataFrame, rule_set: str) -> tuple[str, ...]:
    rows = load_terms(terms, (rule_set,))
    return tuple(t for _, f, p, t, _ in rows if f == "title" and p == "negative")


# The snapshot gate of the older generation never excludes this title term, even
# when the rules list it.
SNAPSHOT_GATE_KEEPS = frozenset({"engineer ii"})


def history_gate_rules(terms: DataFrame) -> RuleSet:
    """Rules of the history quality gate: defaults plus the 'clean_v8' title exclusions."""
    return load_rule_set(terms, "default").with_title_negatives(title_negatives_of(terms, "clean_v8"))


def snapshot_gate_rules(terms: DataFrame) -> RuleSet:
    """Rules of the older snapshot gate: defaults plus 'clean_v7' exclusions."""
    return load_rule_set(terms, "default").with_title_negatives(
        title_negatives_of(terms, "clean_v7"), SNAPSHOT_GATE_KEEPS)


def gate_reason(rules: RuleSet, title: str | Column, location: str | Column,
                location_miss_reason: str = "no_loc_match") -> Column:
    """First failing reason of the quality gate, or null when the row is kept.

    Order: no_location, loc_neg, no_loc_match, title_neg, no_title_pos.  The older
    snapshot gate reports a missing location match as 'loc_neg'.
    """
    reason = F.when(strip_white_space(location) == "", F.lit("no_location"))
    reason = reason.when(rules.location.hits_negative(location), F.lit("loc_neg"))
    if rules.location.positive:
        reason = reason.when(~rules.location.hits_positive(location), F.lit(location_miss_reason))
    reason = reason.when(rules.title.hits_negative(title), F.lit("title_neg"))
    if rules.title.positive:
        reason = reason.when(~rules.title.hits_positive(title), F.lit("no_title_pos"))
    return reason


def empty_title_passes_gate(rules: RuleSet) -> bool:
    """Whether the gate lets an empty title through (no include terms, no empty terms)."""
    neg_hit = any(t.lower() == "" for t, _ in rules.title.negative)
    pos_ok = not rules.title.positive or any(t.lower() == "" for t in rules.title.positive)
    return (not neg_hit) and pos_ok

