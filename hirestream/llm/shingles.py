"""Hashed word shingles of many texts at once, in numpy on Arrow buffers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Words are runs of bytes other than space, tab, line ends and the like.
IS_WORD = np.ones(256, bool)
IS_WORD[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes hashed at once, so that intermediate arrays stay at some tens of megabytes.
SLICE_BYTES = 1 << 21


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


BYTE_HASH = mix(np.arange(1, 257, dtype=np.uint64))
BASE = np.uint64(0x9E3779B97F4A7C15)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string array and the n + 1 offsets of its texts; null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return whole[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts with about ``limit`` bytes, at least one text each."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, min(last, n)
        first = min(last, n)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word (A-Z lower-cased) and the n + 1 word offsets of the texts."""
    inside = IS_WORD[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    starts_text = offsets[:-1][offsets[:-1] < len(data)]
    first[starts_text] = inside[starts_text]  # words never run on into the next text
    letters, begins = data[inside], np.flatnonzero(first[inside])
    if not len(begins):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    lengths = np.diff(np.append(begins, len(letters)))
    powers = np.multiply.accumulate(np.full(int(lengths.max()), BASE))
    place = np.arange(len(letters)) - np.repeat(begins, lengths)
    hashes = mix(np.add.reduceat(BYTE_HASH[LOWER[letters]] * powers[place], begins))
    return hashes, np.searchsorted(np.flatnonzero(first), offsets)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Each text's distinct hashed shingles, sorted.  A text with fewer words than a
    shingle has its whole word sequence as one; without words it has none."""
    data, offsets = text_bytes(texts)
    for a, b in slices(offsets):
        part = data[offsets[a]:offsets[b]]
        hashes, bounds = word_hashes(part, offsets[a:b + 1] - offsets[a])
        runs = np.zeros(0, np.uint64)
        if len(hashes) >= words:
            runs = hashes[:len(hashes) - words + 1]
            for i in range(1, words):
                runs = mix(runs * BASE + hashes[i:len(hashes) - words + 1 + i])
        for start, end in zip(bounds[:-1], bounds[1:], strict=True):
            if end - start >= words:
                yield np.unique(runs[start:end - words + 1])
            elif end > start:
                whole = hashes[start:start + 1]
                for i in range(start + 1, end):
                    whole = mix(whole * BASE + hashes[i:i + 1])
                yield whole
            else:
                yield np.zeros(0, np.uint64)
