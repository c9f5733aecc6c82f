"""Term counts and source profiles, against SQL over the tables and plain Python."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from hirestream.llm import packed_terms, source_divergence

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.mark.parametrize("slice_bytes", [1 << 23, 40])
def test_terms_of_every_length_are_counted(monkeypatch, slice_bytes):
    monkeypatch.setattr(packed_terms, "SLICE_BYTES", slice_bytes)
    rnd = random.Random(1)
    pool = ["a", "Ab", "éclair", "abcdefgh", "abcdefghi", "abcdefghijklmnop", "abcdefghijklmnopq", "x" * 700, "x" * 701,
            "ÄÖÜäöüß" * 3, "数据", "don't", "a1b", "_"]
    texts = [" ".join(rnd.choices(pool, k=rnd.randrange(12))) for _ in range(60)] + [None, "", "..."]
    groups = np.array([rnd.randrange(3) for _ in texts])
    got = Counter(), Counter()
    for found in packed_terms.count_terms(pa.array(texts), groups):
        for group, term, n, docs in zip(found.group.tolist(), found.term.to_pylist(), found.n.tolist(),
                                        found.texts.tolist(), strict=True):
            got[0][group, term] += n
            got[1][group, term] += docs
    words = [re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (t or "").translate(LOWER)) for t in texts]
    assert got == (Counter((g, w) for g, own in zip(groups.tolist(), words, strict=True) for w in own),
                   Counter((g, w) for g, own in zip(groups.tolist(), words, strict=True) for w in set(own)))


def test_shares_stay_exact_for_huge_counts():
    counts = np.array([0, 7, 10**13 + 1])
    assert source_divergence.shares(counts, 3 * 10**13).tolist() == [1 + 10**9 * (n + 5) // (3 * 10**13) for n in counts.tolist()]


@pytest.mark.parametrize("name, block", [("sf0.001", 20_000), ("odd", 7), ("sf0.01", 500)])
def test_divergence_equals_sql(spark, folders, monkeypatch, name, block):
    monkeypatch.setattr(source_divergence, "BLOCK_TERMS", block)
    path = os.path.join(folders[name], "documents.parquet")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{path}'")
    want = Counter(con.execute(source_divergence.SOURCE_DIVERGENCE_SQL).fetchall())
    assert Counter(map(tuple, source_divergence.source_divergence(spark.read.parquet(path)).collect())) == want


def test_odd_tables(spark):
    schema = "doc_id long, text string, lang string, source string, term string, n string, docs int"
    assert source_divergence.source_divergence(spark.createDataFrame([], schema)).count() == 0
    rows = [(i, text, lang, source, "t", "n", 1) for i, (text, lang, source) in enumerate(
        [("One two", "en", "a"), (None, "en", None), ("", None, "a"), ("x" * 100_000, None, "b")])]
    got = {tuple(r) for r in source_divergence.source_divergence(spark.createDataFrame(rows, schema)).collect()}
    assert got == {("en", "a", "pair", "", 0, 1), ("en", "", "pair", "a", 0, 1), ("", "a", "pair", "b", 0, 1), ("", "b", "pair", "a", 0, 1)}
