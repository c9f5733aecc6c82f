"""Range minima over an array by a sparse table, for many ranges at once."""

from __future__ import annotations

import numpy as np


class RangeMinimum:
    """``rows[k][i]`` is the minimum of the 2**k values from ``i`` on."""

    def __init__(self, values: np.ndarray):
        self.rows = [values]
        while 2 * (half := 1 << (len(self.rows) - 1)) <= len(values):
            last = self.rows[-1]
            self.rows.append(np.minimum(last[:-half], last[half:]))

    def least(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The minimum of each range, both ends included."""
        level = np.frexp((last - first + 1).astype(np.float64))[1] - 1
        out = np.empty(len(first), self.rows[0].dtype)
        for k in np.unique(level):
            own = level == k
            out[own] = np.minimum(self.rows[k][first[own]], self.rows[k][last[own] - (1 << k) + 1])
        return out

    def reach_right(self, start: np.ndarray, floor: np.ndarray) -> np.ndarray:
        """For each start the last place up to which all values after it are at least
        ``floor``: a binary search by ever shorter steps."""
        at = start.copy()
        for k in range(len(self.rows) - 1, -1, -1):
            row = self.rows[k]
            fits = at + 1 < len(row)
            fits[fits] = row[at[fits] + 1] >= floor[fits]
            at[fits] += 1 << k
        return at

    def reach_left(self, start: np.ndarray, floor: np.ndarray) -> np.ndarray:
        """For each start the first place from which all values after it, up to the start's
        own, are at least ``floor``."""
        at = start.copy()
        for k in range(len(self.rows) - 1, -1, -1):
            row, first = self.rows[k], at - (1 << k) + 1
            fits = first >= 1
            fits[fits] = row[first[fits]] >= floor[fits]
            at[fits] -= 1 << k
        return at
