"""Anchors: sparse positions in a text that equal passages choose alike.

Every run of ``PASSAGE`` bytes is anchored at its smallest hashed gram.  Equal runs have
their anchor at the same place, so looking at one position in about ninety finds all of
them.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from hirestream.llm.shingles import mix

PASSAGE, GRAM = 200, 24
BASE = 0x9E3779B97F4A7C15
#: Bits of an anchor's place; texts are read in pieces shorter than that.
PLACE = 24
PIECE = 1 << 20
#: Passages of a block are told apart by how far before the anchor they start, in so many
#: stretches of REACH bytes.  All of one stretch share a core of PASSAGE - REACH bytes.
STRETCHES = 4
REACH = (PASSAGE - GRAM) // STRETCHES


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n + 1, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


UP, DOWN = _powers(BASE, PIECE + PASSAGE), _powers(pow(BASE, -1, 1 << 64), PIECE + PASSAGE)


def _sums(data: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * UP[:len(data)], out=sums[1:])
    return sums


def _hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the bytes from starts to ends, out of running sums."""
    return mix((sums[ends] - sums[starts]) * DOWN[starts])


def pieces_of(data: np.ndarray, lead: int, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A block's passages in pieces of up to ``width``, by how far before the anchor they
    start, so that equal passages are in pieces with equal cores.  Per piece: its first
    passage, how many it has, and the hashes of its core, the bytes that any passage of
    such a piece has, and of all its bytes."""
    count = len(data) - PASSAGE + 1
    piece = (lead - np.arange(count)) // width
    first = np.flatnonzero(np.concatenate([[True], piece[1:] != piece[:-1]]))
    counts = np.diff(np.append(first, count))
    sums, core = _sums(data), lead - piece[first] * width
    return (first, counts, _hashes(sums, core, core + PASSAGE - width + 1).view(np.int64),
            _hashes(sums, first, first + counts + PASSAGE - 1).view(np.int64))


class Blocks(NamedTuple):
    """Runs of passages with one anchor.  Passages start at first, first + 1, ..., count
    of them; anchor is the gram's hash, lead how far it is from first, and whole the hash
    of all bytes that the passages cover.  cores has 16 bits of the hash of each stretch's
    core, 0 where a stretch has no passage; blocks that share a passage share a core."""

    anchor: np.ndarray
    whole: np.ndarray
    first: np.ndarray
    count: np.ndarray
    lead: np.ndarray
    cores: np.ndarray


def _cores(sums: np.ndarray, anchor: np.ndarray, count: np.ndarray, lead: np.ndarray) -> np.ndarray:
    cores = np.zeros(len(anchor), np.uint64)
    for k in range(STRETCHES):
        held = np.flatnonzero((lead >= k * REACH) & (lead - count + 1 <= (k + 1) * REACH))
        start = anchor[held] - k * REACH
        short = _hashes(sums, start, start + PASSAGE - REACH) >> np.uint64(48)
        cores[held] |= np.maximum(short, np.uint64(1)) << np.uint64(16 * k)
    return cores.view(np.int64)


def text_blocks(data: np.ndarray) -> Blocks:
    """The blocks of one text, as bytes; a text shorter than a passage has none."""
    parts = [_piece(data[at:at + PIECE + PASSAGE - 1], at)
             for at in range(0, max(0, len(data) - PASSAGE + 1), PIECE)]
    return Blocks(*map(np.concatenate, zip(*parts, strict=True))) if parts else Blocks(*[np.zeros(0, np.int64)] * 6)


def _piece(data: np.ndarray, offset: int) -> Blocks:
    sums = _sums(data)
    at = np.arange(len(data) - GRAM + 1)
    grams = _hashes(sums, at, at + GRAM)
    width = PASSAGE - GRAM + 1
    placed = (grams >> np.uint64(PLACE) << np.uint64(PLACE)) | at.astype(np.uint64)
    # The smallest of each window: of the rest of its first stretch and the begin of its second.
    full = np.full(-(-len(placed) // width) * width, ~np.uint64(0))
    full[:len(placed)] = placed
    ahead = np.minimum.accumulate(full.reshape(-1, width), 1).ravel()
    behind = np.minimum.accumulate(full.reshape(-1, width)[:, ::-1], 1)[:, ::-1].ravel()
    starts = len(data) - PASSAGE + 1
    least = np.minimum(behind[:starts], ahead[width - 1:width - 1 + starts])
    place = (least & np.uint64((1 << PLACE) - 1)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
    count = np.diff(np.append(first, starts))
    return Blocks(grams[place[first]].view(np.int64), _hashes(sums, first, first + count + PASSAGE - 1).view(np.int64),
                  first + offset, count, place[first] - first, _cores(sums, place[first], count, place[first] - first))
