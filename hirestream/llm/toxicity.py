"""Toxicity scores from subword embeddings averaged into a linear softmax.

A word's vector is the mean of the vectors of its character n-grams, so a misspelling
that never occurred in training still shares most of its vector with the word it stands
for.  A passage's vector is the mean over its words, and a linear softmax scores it; a
document is as toxic as its most toxic passage, whatever its length.  A word that a
passage repeats adds nothing, so droning texts stay harmless.  Embeddings and softmax are
trained together in numpy on a bounded sample of labelled documents.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NGRAMS = (3, 4, 5)
BUCKETS, DIMENSIONS = 1 << 17, 8
PASSAGE_WORDS = 64
#: The training sample: toxic and clean documents, and characters of each at most.
TOXIC_DOCS, CLEAN_DOCS, LONGEST_SAMPLE = 2000, 4000, 100_000
EPOCHS, BATCH_DOCS, RATE = 6, 50, 0.5
#: What each epoch takes off all embeddings, so that chance n-grams fade.
DECAY = 0.2
#: Documents scored at once hold about so many characters.
SLICE_CHARS = 100_000

#: Code points that can be inside words: letters, digits and all beyond ASCII.
LETTER = np.array([chr(i).isalnum() for i in range(128)])
LOWER = np.array([ord(chr(i).lower()) for i in range(128)], np.uint32)


class Bags(NamedTuple):
    """The n-grams of some texts, word by word and passage by passage."""

    buckets: np.ndarray
    word_starts: np.ndarray      # first n-gram of each word
    passage_starts: np.ndarray   # first word of each passage
    passage_text: np.ndarray     # text of each passage
    is_new: np.ndarray           # 0 for words that the passage had before, else 1


def subword_bags(texts: list[str]) -> Bags:
    """N-grams include the gap before and after a word.  A single punctuation mark
    between letters belongs to the word, as in "id!ot"."""
    chars = np.frombuffer(("\n" + "\n\n".join(texts) + "\n\n").encode("utf-32-le", "replace"), np.uint32)
    text_ends = np.cumsum([len(text) + 2 for text in texts])
    ascii_ = np.minimum(chars, 127)
    letter = (chars > 127) | LETTER[ascii_]
    mark = (chars > 32) & ~letter
    mark[1:-1] &= letter[:-2] & letter[2:]
    inside = letter | mark
    code = np.where(inside, np.where(chars > 127, chars, LOWER[ascii_]), 0).astype(np.uint64)
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    starts = np.flatnonzero(first)
    if not len(starts):
        return Bags(*[np.zeros(0, np.int64)] * 5)
    word_of = np.cumsum(first) - 1
    gaps = np.concatenate([[0], np.cumsum(~inside)])
    buckets, words = [], []
    rolled = code[:-1] * np.uint64(0x9E3779B97F4A7C15) + code[1:]
    for n in range(3, max(NGRAMS) + 1):
        rolled = rolled[:-1] * np.uint64(0x9E3779B97F4A7C15) + code[n - 1:]
        if n in NGRAMS:
            at = np.flatnonzero(gaps[n - 1:len(chars)] == gaps[1:len(chars) - n + 2])  # all but the ends are inside
            hashed = (rolled[at] ^ (rolled[at] >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            buckets.append((hashed >> np.uint64(47)).astype(np.int32))
            words.append(word_of[at + 1])
    order = np.argsort(np.concatenate(words), kind="stable")
    words = np.concatenate(words)[order]
    text_of = np.searchsorted(text_ends, starts, "right")
    first_word = np.searchsorted(text_of, text_of)  # of the word's own text
    nth = np.arange(len(starts)) - first_word
    passage_starts = np.flatnonzero(nth % PASSAGE_WORDS == 0)
    buckets, word_starts = np.concatenate(buckets)[order], np.searchsorted(words, np.arange(len(starts)))
    passage = np.cumsum(nth % PASSAGE_WORDS == 0).astype(np.uint64)
    same = np.add.reduceat(buckets.astype(np.uint64) ** 2, word_starts) * np.uint64(0x9E3779B97F4A7C15) + passage
    is_new = np.zeros(len(starts))
    is_new[np.unique(same, return_index=True)[1]] = 1
    return Bags(buckets, word_starts, passage_starts, text_of[passage_starts], is_new)


def _means(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, starts) / np.diff(np.append(starts, len(values)))


#: The most that the logit of a text without words can be: it is not toxic.
NO_EVIDENCE = -1.0


class Model(NamedTuple):
    """What scoring needs: each n-gram bucket's embedding times the difference of the two
    softmax columns, and the difference of their offsets."""

    pull: np.ndarray
    offset: float

    def passage_logits(self, bags: Bags) -> np.ndarray:
        words = _means(self.pull[bags.buckets], bags.word_starts) * bags.is_new
        return _means(words, bags.passage_starts) + self.offset

    def scores(self, texts: list[str]) -> np.ndarray:
        """The probability of each text's most toxic passage; without words, that of no
        evidence at all."""
        logits = np.full(len(texts), -np.inf)
        bags = subword_bags(texts)
        if len(bags.buckets):
            np.maximum.at(logits, bags.passage_text, self.passage_logits(bags))
        return 1 / (1 + np.exp(-np.clip(np.where(np.isinf(logits), min(self.offset, NO_EVIDENCE), logits), -30, 30)))


def train(texts: list[str], toxic: np.ndarray, seed: int = 7) -> Model:
    """Fit embeddings and softmax by gradient descent with a rate per parameter.  Without
    examples of both classes there is no evidence against any text."""
    if len(set(toxic.tolist())) < 2:
        return Model(np.zeros(BUCKETS, np.float32), NO_EVIDENCE)
    random = np.random.default_rng(seed)
    embedding = random.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    softmax, offset = random.normal(0, 0.5, (DIMENSIONS, 2)), np.zeros(2)
    sums = [np.full_like(x, 1e-8) for x in (embedding, softmax, offset)]
    for _ in range(EPOCHS):
        embedding *= 1 - DECAY
        order = random.permutation(len(texts))
        for batch in np.array_split(order, max(1, len(order) // BATCH_DOCS)):
            bags = subword_bags([texts[i] for i in batch])
            if not len(bags.buckets):
                continue
            logits = Model(embedding @ (softmax[:, 1] - softmax[:, 0]), offset[1] - offset[0]).passage_logits(bags)
            # The most toxic passage of each text stands for it.
            ranked = np.lexsort((-logits, bags.passage_text))
            best = ranked[np.unique(bags.passage_text[ranked], return_index=True)[1]]
            error = 1 / (1 + np.exp(-np.clip(logits[best], -30, 30))) - toxic[batch][bags.passage_text[best]]
            weight = np.zeros(len(logits))
            weight[best] = error / len(best)
            for starts, counted in ((bags.passage_starts, bags.is_new), (bags.word_starts, np.ones(len(bags.buckets)))):
                sizes = np.diff(np.append(starts, len(counted)))
                weight = np.repeat(weight / sizes, sizes) * counted
            pull = np.bincount(bags.buckets, weight, BUCKETS)
            sign = np.array([-1.0, 1.0])
            steps = (np.outer(pull, softmax @ sign), np.outer(embedding.T @ pull, sign), sign * error.mean())
            for value, total, step in zip((embedding, softmax, offset), sums, steps, strict=True):
                total += step**2
                value -= RATE * step / np.sqrt(total)
    return Model((embedding @ (softmax[:, 1] - softmax[:, 0])).astype(np.float32), float(offset[1] - offset[0]))


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, by a checksum of their id, that no model is trained on."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(5)) == 0, F.lit(False))


def trained_model(docs: DataFrame, labels: DataFrame, most: tuple[int, int] = (CLEAN_DOCS, TOXIC_DOCS)) -> Model:
    """A model from labelled documents that are not held out.  It sees at most so many
    clean and toxic documents, picked by a hash of their id; rows without text, label or
    id are left out.  Without examples of both classes it finds
    nothing toxic."""
    usable = labels.filter(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id")))
    picked = [usable.filter(F.col("toxic") == kind).select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"))
              .limit(most[kind]) for kind in (0, 1)]
    sample = (docs.select("doc_id", "text").filter(F.length("text").between(1, LONGEST_SAMPLE))
              .join(F.broadcast(picked[0].union(picked[1])), "doc_id").select("doc_id", "text", "toxic")
              .toPandas().sort_values(["doc_id", "text"]))
    return train(sample["text"].tolist(), sample["toxic"].to_numpy(float))


def toxicity(text: Column, model: Model) -> Column:
    """The toxicity of a text from 0 to 1; null counts as empty."""
    def run(texts: pd.Series) -> pd.Series:
        texts = texts.fillna("").tolist()
        cuts = np.unique(np.cumsum([0, *map(len, texts)]) // SLICE_CHARS, return_index=True)[1].tolist()
        parts = [model.scores(texts[a:b]) for a, b in zip(cuts, [*cuts[1:], len(texts)], strict=True) if b > a]
        return pd.Series(np.concatenate(parts) if parts else np.zeros(0))
    return F.pandas_udf(run, "double")(text)


def toxicity_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, held_out, score (0 to 1), predicted (1 from
    a score of 0.5)."""
    model = trained_model(docs, labels)
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                       toxicity(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that score 0.5 or more.  All columns stay."""
    score = toxicity(F.col("row.text"), trained_model(docs, labels))
    return docs.select(F.struct("*").alias("row")).filter(score < 0.5).select("row.*")
