"""Canonical, length-limited Huffman codes for arrays of token ids, in numpy."""

from __future__ import annotations

import numpy as np

#: Bits of the longest code: decoding looks up this many bits at once.
LONGEST = 16
#: Ids between two checkpoints.  Each stretch decodes on its own, all of them at once.
STRETCH = 256


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """The best code length of each id with a count, none above ``longest``; 0 for ids
    without one (package-merge)."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.int64)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    longest = max(longest, int(np.ceil(np.log2(len(used)))))
    used = used[np.argsort(counts[used], kind="stable")]
    single = counts[used].astype(np.float64)
    merged, is_single = single, [np.ones(len(used), bool)]
    for _ in range(longest - 1):
        pairs = merged[:len(merged) // 2 * 2].reshape(-1, 2).sum(1)
        together = np.concatenate([single, pairs])
        order = np.argsort(together, kind="stable")
        merged = together[order]
        is_single.append(order < len(single))
    take = 2 * len(used) - 2
    for level in reversed(is_single):
        singles = int(level[:take].sum())
        lengths[used[:singles]] += 1
        take = 2 * (take - singles)
    return lengths


class Code:
    """Codes in the order of length and id, so that the lengths alone define them."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.uint8)
        self.longest = max(1, int(lengths.max(initial=0)))
        order = np.lexsort((np.arange(len(lengths)), lengths))
        order = order[lengths[order] > 0]
        room = np.left_shift(1, self.longest - lengths[order])
        begins = np.concatenate([[0], np.cumsum(room)[:-1]]).astype(np.int64) if len(order) else room
        self.codes = np.zeros(len(lengths), np.uint32)
        self.codes[order] = begins >> (self.longest - lengths[order])
        self.table = np.zeros(1 << self.longest, np.uint32)
        self.table[:int(room.sum())] = np.repeat(order, room)

    def encode(self, ids: np.ndarray, sizes: np.ndarray) -> tuple[list[bytes], list[bytes]]:
        """The bits of each of some arrays of ``sizes`` ids, given one after the other, and
        the bit offset of every ``STRETCH``-th id in each."""
        widths = self.lengths[ids].astype(np.int64)
        ends = np.cumsum(widths)
        stops = np.cumsum(sizes)
        before = np.concatenate([[0], ends])
        totals = before[stops] - before[stops - sizes]
        # Every array begins with a new word of 32 bits, so that no two share one.
        words = (totals + 31) // 32
        first_word = np.cumsum(words) - words
        starts = ends - widths + np.repeat(32 * first_word - before[stops - sizes], sizes)
        word = starts >> 5
        out = np.zeros(int(words.sum()) + 1, np.uint64)
        if len(ids):
            # A code lies in the word it starts in and the next one.
            placed = self.codes[ids].astype(np.uint64) << (64 - (starts & 31) - widths).astype(np.uint64)
            heads = np.flatnonzero(np.diff(word, prepend=-1))
            joined = np.bitwise_or.reduceat(placed, heads)
            at = word[heads]
            out[at] = joined >> np.uint64(32)
            out[at + 1] |= joined & np.uint64(0xFFFFFFFF)
        data = out.astype(">u4").tobytes()
        bits = [data[4 * a:4 * a + (n + 7) // 8] for a, n in zip(first_word.tolist(), totals.tolist(), strict=True)]
        marks = [(starts[a:b:STRETCH] - 32 * w).astype("<u4").tobytes()
                 for a, b, w in zip((stops - sizes).tolist(), stops.tolist(), first_word.tolist(), strict=True)]
        return bits, marks

    def decode(self, bits: list[bytes], marks: list[bytes], sizes: np.ndarray) -> np.ndarray:
        """All ids of some encoded arrays, one after the other.  Every stretch of every
        array advances by one id per step."""
        data = np.frombuffer(b"".join(bits) + bytes(8), np.uint8)
        stretches = np.array([len(x) // 4 for x in marks], np.int64)
        base = 8 * np.cumsum([0, *map(len, bits)])[:-1]
        at = np.frombuffer(b"".join(marks), "<u4").astype(np.int64) + np.repeat(base, stretches)
        nth = np.arange(len(at)) - np.repeat(np.cumsum(stretches) - stretches, stretches)
        left = np.minimum(np.repeat(sizes, stretches) - nth * STRETCH, STRETCH)
        place = np.cumsum(left) - left
        ids = np.zeros(int(left.sum()), np.uint32)
        order = np.argsort(-left, kind="stable")
        at, place, left = at[order], place[order], left[order]
        width = (self.longest + 14) // 8
        for step in range(int(left[0]) if len(left) else 0):
            live = int(np.searchsorted(-left, -step, "left"))
            at, place = at[:live], place[:live]
            byte = at >> 3
            window = np.zeros(live, np.int64)
            for i in range(width):
                window = (window << 8) | data[byte + i]
            window = (window >> (8 * width - self.longest - (at & 7))) & ((1 << self.longest) - 1)
            found = self.table[window]
            ids[place + step] = found
            at = at + self.lengths[found]
        return ids
