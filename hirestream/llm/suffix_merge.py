"""Repeated passages of a few strings, by merging Burrows-Wheeler transforms.

The strings are dealt into shards, and each shard's suffixes are sorted on their own.
The shards' transforms are then merged without sorting their suffixes together: an
interleave says which shard each place of the merged order belongs to, and is refined by
the symbols that precede the suffixes until it is right to the wanted depth.  Places
that the refinement never tells apart are suffixes with a common prefix of that depth.
"""

from __future__ import annotations

import numpy as np

SHARDS = 4
#: Bytes of a symbol.  The merge refines its interleave once for each symbol of the depth.
SYMBOL = 50


def _names(data: np.ndarray, after) -> tuple[np.ndarray, int]:
    """A dense number for the gram at each place, in the grams' order, and the longest
    gram length out of 8, 4 and 2 whose numbers fit 16 bits.  Strings are cyclic."""
    packed = data.astype(np.uint64)
    for length in (1, 2, 4):
        packed = (packed << np.uint64(8 * length)) | packed[after(length)]
    for length in (8, 4, 2):
        found, names = np.unique(packed >> np.uint64(64 - 8 * length), return_inverse=True)
        if len(found) <= 1 << 16:
            break
    return names, length


def _widen(names: np.ndarray, length: int, after) -> tuple[np.ndarray, int]:
    """Numbers of grams of SYMBOL bytes, in the grams' order, from those of shorter ones:
    two that overlap or meet make a longer one."""
    while length < SYMBOL:
        longer = min(2 * length, SYMBOL)
        pairs = (names.astype(np.uint32) << np.uint32(16)) | names[after(longer - length)].astype(np.uint32)
        names, length = np.unique(pairs, return_inverse=True)[1], longer
    return names, length


def _suffix_order(names: np.ndarray, following: dict[int, np.ndarray]) -> np.ndarray:
    """A shard's suffixes in order, by doubling the length of the prefixes compared."""
    rank = names.astype(np.int64)
    for after in following.values():
        pairs = (rank << 32) | rank[after]
        order = np.argsort(pairs)
        pairs = pairs[order]
        rank[order] = np.concatenate([[0], np.cumsum(pairs[1:] != pairs[:-1])])
    return order


def repeated_starts(strings: list[np.ndarray], counts: np.ndarray, depth: int) -> list[np.ndarray]:
    """For each string, which of its first ``counts`` places begin ``depth`` bytes that
    also begin at such a place elsewhere.  Strings hold at least count + depth - 1 bytes."""
    sizes = np.array([len(x) for x in strings])
    data = np.concatenate(strings)
    ends = np.cumsum(sizes)
    size, place = np.repeat(sizes, sizes), np.arange(len(data)) - np.repeat(ends - sizes, sizes)
    left = size - place

    def after(distance: int) -> np.ndarray:
        """The place so far behind each one, around the end of its string."""
        return np.arange(len(data)) + np.where(left > distance, distance, distance - size)

    names, step = _names(data, after)
    if len(data) <= 1 << 16 and depth % SYMBOL == 0:  # so few places need no more than 16 bits a gram
        names, step = _widen(names, step, after)

    names, suffixes, transforms = names.astype(np.uint16), [], []
    following, bounds = {}, np.concatenate([[0], ends])[np.arange(SHARDS + 1) * len(strings) // SHARDS]
    known = step
    while known < depth:
        following[known] = after(known)
        known *= 2
    previous = np.arange(len(data)) - step + np.where(place < step, size, 0)
    for first, end in zip(bounds[:-1], bounds[1:], strict=True):
        if end > first:
            order = _suffix_order(names[first:end], {n: x[first:end] - first for n, x in following.items()}) + first
            suffixes.append(order)
            transforms.append(names[previous[order]])
    # Where a shard's order has each suffix with its preceding symbol put before it.
    longer, done = np.empty(len(data), np.int64), 0
    for transform in transforms:
        longer[done + np.argsort(transform, kind="stable")] = np.arange(done, done + len(transform))
        done += len(transform)
    suffixes, transform = np.concatenate(suffixes), np.concatenate(transforms)

    # The interleave gives each merged place its shard's place, group its class so far.
    interleave, group = np.arange(len(data)), np.zeros(len(data), np.int32)
    new = np.zeros(len(data), bool)
    for _ in range(depth // step):
        symbols = transform[interleave]
        order = np.argsort(symbols, kind="stable")
        interleave, placed, group = longer[interleave[order]], symbols[order], group[order]
        np.not_equal(placed[1:], placed[:-1], out=new[1:])
        new[1:] |= group[1:] != group[:-1]
        np.cumsum(new, out=group)
    merged = suffixes[interleave]
    starts = (place < np.repeat(counts, sizes))[merged]
    often = np.bincount(group, starts)[group] > 1
    repeated = np.zeros(len(data), bool)
    repeated[merged] = often & starts
    return [repeated[end - n:end - n + count] for end, n, count in zip(ends, sizes, counts, strict=True)]
