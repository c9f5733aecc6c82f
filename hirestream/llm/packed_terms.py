"""Counts of terms in many texts, by packing short terms into machine words.

A term of up to 8 or 16 bytes is one or two 64-bit numbers, sorted by radix and counted in
runs.  Longer terms are sorted as bytes, apart for each length class.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from hirestream.llm.shingles import LOWER, slices, text_bytes

#: Terms are runs of letters and of bytes beyond ASCII.
IS_TERM = np.zeros(256, bool)
IS_TERM[65:91] = IS_TERM[97:123] = IS_TERM[128:] = True

#: Bytes of text counted at once.
SLICE_BYTES = 1 << 23


class Counted(NamedTuple):
    group: np.ndarray  # of the texts, as given
    term: pa.Array
    n: np.ndarray  # occurrences
    texts: np.ndarray  # texts with the term


def radix_order(keys: list[np.ndarray]) -> np.ndarray:
    """The stable order of rows by unsigned keys, the least significant first."""
    order = np.arange(len(keys[0]))
    for key in keys:
        for shift in range(0, 8 * key.dtype.itemsize, 16):
            digit = (key >> key.dtype.type(shift)).astype(np.uint16)
            if digit.min() != digit.max():
                order = order[np.argsort(digit[order], kind="stable")]
    return order


def runs(keys: list[np.ndarray], text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(a row of each run, its length, its different texts) for rows with equal keys.  Rows
    come in the order of their texts."""
    order = radix_order(keys)
    changed = np.ones(len(order), bool)
    changed[1:] = np.any([key[order[1:]] != key[order[:-1]] for key in keys], axis=0)
    other_text = changed.copy()
    other_text[1:] |= text[order[1:]] != text[order[:-1]]
    starts = np.flatnonzero(changed)
    return order[starts], np.diff(np.append(starts, len(order))), np.add.reduceat(other_text.astype(np.int64), starts)


def _pack(letters: np.ndarray, begins: np.ndarray, lengths: np.ndarray, first: int) -> np.ndarray:
    """Bytes ``first`` to ``first`` + 7 of each term as one number, zeros after its end."""
    key = np.zeros(len(begins), np.uint64)
    for i in range(8):
        byte = letters[np.minimum(begins + first + i, len(letters) - 1)].astype(np.uint64)
        key |= np.where(lengths > first + i, byte, np.uint64(0)) << np.uint64(56 - 8 * i)
    return key


def _unpack(keys: list[np.ndarray]) -> pa.Array:
    """The terms that were packed into one or two numbers each."""
    table = np.concatenate([key.astype(">u8").view(np.uint8).reshape(-1, 8) for key in keys], 1)
    used = table != 0
    offsets = np.concatenate([[0], np.cumsum(used.sum(1))]).astype(np.int32)
    return pa.Array.from_buffers(pa.string(), len(table), [None, pa.py_buffer(offsets), pa.py_buffer(table[used])])


def count_terms(texts: pa.Array, groups: np.ndarray) -> Iterator[Counted]:
    """Each group's terms with their counts, A-Z lower-cased.  A term may come again in a
    later part; the sums over all parts are its counts."""
    data, offsets = text_bytes(texts)
    for a, b in slices(offsets, SLICE_BYTES):
        part, bounds = data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
        inside = IS_TERM[part]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        starts = bounds[:-1][bounds[:-1] < len(part)]
        first[starts] = inside[starts]  # terms never run on into the next text
        letters, begins = LOWER[part[inside]], np.flatnonzero(first[inside])
        if not len(begins):
            continue
        lengths = np.diff(np.append(begins, len(letters)))
        text = np.searchsorted(bounds, np.flatnonzero(first), "right") - 1
        group = groups[a:b][text].astype(np.uint32)
        for low, high in ((0, 8), (8, 16)):
            own = np.flatnonzero((lengths > low) & (lengths <= high))
            if len(own):
                packed = [_pack(letters, begins[own], lengths[own], i) for i in range(0, high, 8)]
                row, n, in_texts = runs([*reversed(packed), group[own]], text[own])
                yield Counted(group[own[row]], _unpack([key[row] for key in packed]), n, in_texts)
        size_class = np.frexp((lengths - 1).astype(float))[1]
        for size in np.unique(size_class[lengths > 16]):
            own = np.flatnonzero((size_class == size) & (lengths > 16))
            terms = np.empty(len(own), object)
            terms[:] = [letters[i:i + n].tobytes() for i, n in zip(begins[own], lengths[own], strict=True)]
            different, place = np.unique(terms, return_inverse=True)
            row, n, in_texts = runs([place.astype(np.uint32), group[own]], text[own])
            yield Counted(group[own[row]], pa.array(different[place[row]], pa.binary()).cast(pa.string()), n, in_texts)
