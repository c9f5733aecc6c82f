"""Trained operators, vector search and token files, on small rows made up for these
tests."""

from __future__ import annotations

import os
import re
import zlib

import numpy as np
import pytest

from hirestream.llm import personal_data, token_files, toxicity, vector_search
from hirestream.llm.huffman import Code, code_lengths


def test_toxicity_of_held_out_and_misspelt_words(spark):
    # Made-up sentences; the insults are mild on purpose.
    random = np.random.default_rng(2)
    plain = [f"{a}{b}" for a in ("lo", "mi", "ta", "re", "su") for b in ("ran", "vel", "dor", "nim", "pek")]
    rows, labels = [], []
    for i in range(1200):
        text = random.choice(plain, random.integers(5, 150)).tolist()
        if i % 4 == 0:
            for at in range(0, len(text), 30):
                text[at] = str(random.choice(["idiot", "stupid", "moron"]))
        rows.append((i, " ".join(text)))
        labels.append((i, int(i % 4 == 0)))
    rows += [(5000, None), (5001, ""), (5002, "loran stuupid idiott mivel"), (5003, " ".join(plain * 200))]
    report = toxicity.toxicity_report(spark.createDataFrame(rows, "doc_id long, text string"),
                                      spark.createDataFrame(labels, "doc_id long, toxic int"))
    found = {row.doc_id: row for row in report.collect()}
    assert all(found[i].held_out == (zlib.crc32(str(i).encode()) % 5 == 0) for i, _ in rows)
    test = [i for i, _ in labels if found[i].held_out]
    assert np.mean([found[i].predicted == (i % 4 == 0) for i in test]) > 0.95
    assert found[5002].predicted == 1 and [found[i].predicted for i in (5000, 5001, 5003)] == [0, 0, 0]


def test_pattern_spans_equal_plain_regular_expressions():
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def valid(kind: str, text: str) -> bool:
        digits = [int(x) for x in re.sub(r"\D", "", text)]
        return {"email": lambda: True, "ip": lambda: all(int(x) < 256 for x in text.split(".")),
                "card": lambda: 13 <= len(digits) <= 19 and personal_data.luhn(digits),
                "phone": lambda: 9 <= len(digits) <= 15}[kind]()

    random = np.random.default_rng(3)
    parts = ["a", "b.c", "@", ".", "1", "12", "255", "300", " ", "-", "+", "(", ")", "é", "4111 1111 1111 1111", "x.org", "0"]
    for _ in range(5000):
        text = "".join(random.choice(parts, 14))
        want = [(kind, *m.span()) for kind, pattern in patterns.items() for m in re.finditer(pattern, text) if valid(kind, m[0])]
        assert personal_data.pattern_spans(text) == want


def test_tagger_learns_the_spans(spark):
    # Invented addresses and numbers.
    random = np.random.default_rng(4)

    def text(i: int) -> str:
        filler = " ".join(random.choice(["lorem", "ipsum", "dolor", "amet"], 12))
        return f"{filler} user{i}@mail{i % 7}.example.com {filler} 10.{i % 250}.3.{i % 90} {filler} +1 (456) 555-{1000 + i} end"

    docs = spark.createDataFrame([(i, text(i)) for i in range(300)] + [(900, None), (901, "")], "doc_id long, text string")
    tagger = personal_data.trained_tagger(docs)
    texts = [text(i) for i in range(2000, 2040)]
    right = total = 0
    for own, found in zip(texts, personal_data.tagged_spans(texts, tagger), strict=True):
        want = set(personal_data.pattern_spans(own))
        right, total = right + len(want & set(found)), total + len(want)
    assert right / total > 0.8
    rows = {row.doc_id: row for row in personal_data.personal_data(docs).collect()}
    assert (rows[5].n_email, rows[5].n_ip, rows[5].n_phone) == (1, 1, 1) and rows[900].spans == rows[901].spans == ""


def test_reading_equals_the_plain_network_and_search():
    from hirestream.llm.span_tagger import PADDING, SpanTagger, padded

    random = np.random.default_rng(7)
    for seed in range(6):
        tagger = SpanTagger(4, seed)
        tagger.weights["moves"] = random.normal(0, 1, (4, 4)).astype(np.float32)
        # From tags that hardly ever win to ones that often do.
        tagger.weights["offset"][0] = 4 - seed
        windows = [random.integers(0, PADDING, n).astype(np.uint8) for n in (1, 2, 30, 17, 5, *random.integers(1, 31, 200))]
        codes = padded(windows, 31)
        scores, moves = tagger.emissions(codes)[0], tagger.weights["moves"]
        found = tagger.tag(codes)
        for own, tags in zip(scores, found, strict=True):
            best = own[0]
            for step in own[1:]:
                best = (best[:, None] + moves).max(0) + step
            total = own[np.arange(31), tags].sum() + moves[tags[:-1], tags[1:]].sum()
            assert total == pytest.approx(best.max(), abs=1e-2)
        # Neither more padding nor other windows change a window's tags.
        assert np.array_equal(tagger.tag(padded(windows[:5], 40))[:, :31], found[:5])
        assert not found[codes == PADDING].any()


def test_spelled_out_addresses_are_found(spark):
    # Invented addresses.
    random = np.random.default_rng(6)

    def text(at: str, dot: str) -> tuple[str, str]:
        a, b, c = ("".join(random.choice(list("abcdefghijklmnoprstu"), 6)) for _ in range(3))
        filler = " ".join(random.choice(["lorem", "ipsum", "dolor", "amet"], 30))
        return f"{filler} {a}{at}{b}{dot}org {filler}", f"{a}{at}{b}{dot}org"

    tagger = personal_data.trained_tagger(spark.createDataFrame([(i, text("@", ".")[0]) for i in range(300)], "doc_id long, text string"))
    asked = [text(" (at) ", " (dot) ") for _ in range(40)]
    found = personal_data.all_spans([own for own, _ in asked], tagger)
    assert sum(any(own[a:b] == want for _, a, b in spans) for (own, want), (_, spans) in zip(asked, found, strict=True)) > 30


def test_tagger_sample_holds_no_copies(spark):
    # Made-up texts, each with many copies.
    docs = spark.range(4000).selectExpr("id as doc_id", "concat('text ', id % 40) as text")
    texts = personal_data.sampled_texts(docs, 20)
    assert len(texts) == len(set(texts)) == 20


def test_hub_takes_the_nearest_of_many_offers():
    from hirestream.llm import neighbour_graph
    points = np.eye(101, dtype=np.float32)
    points[0], points[100] = 0, points[100] / 10
    edges = np.full((101, neighbour_graph.EDGES), -1)
    edges[1:, 0] = 0
    neighbour_graph.offer_back(points, edges, np.arange(1, 101))
    assert 100 in edges[0]


def test_vector_search_recall_ties_and_odd_vectors(spark):
    random = np.random.default_rng(5)
    vectors = random.normal(size=(3000, 16)) * random.uniform(0.5, 2, (3000, 1))
    vectors[1000:1100] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(9000, None), (9001, []), (9002, [0.0] * 16), (9003, [None] * 16), (9004, [float("nan")] * 16), (9005, [1.0, 2.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    asked = table.filter("vec_id % 20 = 0 or vec_id > 3000")
    found: dict[int, list] = {}
    for row in vector_search.nearest(table, asked).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append(row.vec_id)
    assert set(found) == set(range(0, 3000, 20))
    hits = 0
    for query, own in found.items():
        score = np.einsum("ij,j->i", vectors, vectors[query])
        best = [int(i) for i in np.lexsort((np.arange(3000), -np.round(score, 9))) if i != query][:20]
        hits += len(set(best) & set(own))
        assert len(own) == len(set(own)) == 20
    assert hits / (20 * len(found)) > 0.9
    few = vector_search.nearest(table.filter("vec_id < 3"), table.filter("vec_id = 0")).collect()
    assert sorted(row.vec_id for row in few) == [1, 2]


@pytest.mark.parametrize("counts", [[5], [1, 1], [0, 3, 0, 9, 1], [2 ** i for i in range(40)], [1] * 70000])
def test_codes_are_complete_and_round_trip(counts):
    lengths = code_lengths(np.array(counts))
    assert lengths.max() <= max(16, np.ceil(np.log2(len(counts))))
    used = np.flatnonzero(lengths)
    assert np.array_equal(used, np.flatnonzero(counts))
    if len(used) > 1:
        assert np.sum(2.0 ** -lengths[used]) == 1
    code, random = Code(lengths), np.random.default_rng(6)
    arrays = [random.choice(used, n) for n in (0, 1, 255, 256, 257, 5000)]
    bits, marks = code.encode(np.concatenate(arrays), np.array([len(x) for x in arrays]))
    decoded = code.decode(bits, marks, np.array([len(x) for x in arrays]))
    assert np.array_equal(decoded, np.concatenate(arrays))


def test_token_files_round_trip(spark, tmp_path):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = ["Plain words, in lines.\nAnd more.", "", None, "two  gaps \n\n tab\t end ", "don't 12,5 été 日本 😀 Ωmega.",
             "word " * 3000, "x" * 3000, "word, word, word. aक Ωक, it's, end,. ,"]
    rows = [(40 - i, text) for i, text in enumerate(texts)] + [(40, texts[0])]
    folder = str(tmp_path / "tokens")
    token_files.write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), folder, path, 2)
    start = 0
    found = token_files.read_token_files(spark, folder).orderBy("start").collect()
    assert [row.doc_id for row in found] == sorted(i for i, _ in rows)
    text_of = dict(rows)
    for row in found:
        want = [*tokenizer.encode(text_of[row.doc_id] or "", add_special_tokens=False).ids, 2]
        assert (row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (start, len(want), want)
        start += len(want)


def test_workers_forget_words_when_a_task_ends(spark):
    import gc

    import pyarrow as pa

    from hirestream.llm.queries import tokenizer_path
    docs = spark.createDataFrame([(i, f"word{i}, and other words.") for i in range(40)], "doc_id long, text string")
    token_files.tokenized(docs, tokenizer_path(), 2).collect()

    def remembered(batches):
        for _ in batches:
            kept = [len(x) for x in gc.get_objects() if type(x).__name__ == "_Words"]
            yield pa.RecordBatch.from_pydict({"n": [sum(kept)]})
    assert {row.n for row in docs.mapInArrow(remembered, "n long").collect()} == {0}


@pytest.mark.parametrize("labels", [[], [(1, 1), (2, 1), (3, 1)], [(1, 0), (2, 0), (3, 0)]])
def test_without_both_classes_nothing_is_toxic(spark, labels):
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(["a b", "", None, "you fool", "a b"])],
                                 "doc_id long, text string, toxic string")
    rows = spark.createDataFrame(labels, "doc_id long, toxic int")
    assert toxicity.without_toxic(docs, rows).count() == 5
    assert {row.predicted for row in toxicity.toxicity_report(docs, rows).collect()} == {0}


def test_names_of_special_tokens_are_encoded_as_the_library_does():
    from tokenizers import Tokenizer

    from hirestream.llm.queries import tokenizer_path
    with open(tokenizer_path(), encoding="utf-8") as file:
        definition = file.read()
    library, encoder = Tokenizer.from_str(definition), token_files.TextEncoder(definition)
    names = [token.content for token in library.get_added_tokens_decoder().values()]
    assert names
    for name in names[:20]:
        for text in (f"a {name} b", name, f"x{name}{name}y\n", name[:-1] + " b"):
            assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
