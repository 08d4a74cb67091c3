"""Sorting suffixes by comparing hashes of their prefixes.

Two suffixes are compared by a binary search for the length of their common
prefix: equal hashes at a length mean equal bytes up to there.  A comparison thus
takes log(length) look-ups into one table of prefix hashes, however long the
common part is.  Many small groups are merge-sorted at once with numpy.
"""

from __future__ import annotations

import numpy as np

from lfsurvey.llm import textbytes


class Suffixes:
    """The suffixes of ``data`` that start at given places, compared on their first ``length`` bytes."""

    def __init__(self, data: np.ndarray, length: int):
        self.data, self.length = data, length
        self.prefix = textbytes.prefix_hash(data)
        self.inverse = textbytes.powers(textbytes.INVERSE, len(self.prefix))

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of equal leading bytes of suffixes ``a`` and ``b``, up to ``length``."""
        low, high = np.zeros(len(a), np.int64), np.full(len(a), self.length)
        from_a, from_b = self.prefix[a], self.prefix[b]
        for _ in range(int(self.length).bit_length()):
            middle = (low + high + 1) >> 1
            equal = (self.prefix[a + middle] - from_a) * self.inverse[a] \
                == (self.prefix[b + middle] - from_b) * self.inverse[b]
            low, high = np.where(equal, middle, low), np.where(equal, high, middle - 1)
        return low

    def less(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether suffix ``a`` comes before ``b``; equal suffixes don't."""
        at = self.common(a, b)
        inside = np.minimum(at, self.length - 1)
        return (at < self.length) & (self.data[a + inside] < self.data[b + inside])

    def sort(self, starts: np.ndarray, group: np.ndarray) -> np.ndarray:
        """Order of ``starts`` within each run of equal ``group`` numbers, by bottom-up merge sort."""
        order = np.arange(len(starts))
        first = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
        size = np.diff(np.concatenate([first, [len(group)]]))
        base, size = np.repeat(first, size), np.repeat(size, size)
        width = 1
        while np.any(open_ := size > width):
            at = np.flatnonzero(open_)
            own, begin, n = at - base[at], base[at], size[at]
            run = own // width
            other = np.minimum((run ^ 1) * width, n)
            low, high = other.copy(), np.minimum(other + width, n)
            mine, right = starts[order[at]], run % 2 == 1
            for _ in range(int(width).bit_length()):
                # how many of the other run come before this suffix; at a tie the left run does
                look = np.flatnonzero(low < high)
                middle = (low[look] + high[look]) >> 1
                theirs = starts[order[begin[look] + middle]]
                swap = right[look]
                before = self.less(np.where(swap, mine[look], theirs), np.where(swap, theirs, mine[look])) ^ swap
                low[look] = np.where(before, middle + 1, low[look])
                high[look] = np.where(before, high[look], middle)
            place = begin + (run // 2) * 2 * width + (own - run * width) + (low - other)
            merged = order.copy()
            merged[place] = order[at]
            order, width = merged, width * 2
        return order

    def repeated(self, starts: np.ndarray, group: np.ndarray) -> np.ndarray:
        """Whether the first ``length`` bytes at each start occur at another start of its group too.

        Neighbours in sorted order that hash alike are compared byte by byte.
        """
        out = np.zeros(len(starts), bool)
        if len(starts) < 2:
            return out
        order = self.sort(starts, group)
        a, b = starts[order[:-1]], starts[order[1:]]
        near = np.flatnonzero(group[order[:-1]] == group[order[1:]])
        near = near[self.common(a[near], b[near]) == self.length]
        windows = np.lib.stride_tricks.sliding_window_view(self.data, self.length)
        for part in np.array_split(near, len(near) // 20_000 + 1):
            same = part[(windows[a[part]] == windows[b[part]]).all(1)]
            out[order[same]] = out[order[same + 1]] = True
        return out
