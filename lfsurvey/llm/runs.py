"""Periodic runs in texts: stretches of words that repeat with a fixed period.

Every run holds a Lyndon root: a stretch of one period that is, under one of the
two orders of the words, the longest Lyndon word from where it starts.  Phase one
of Baier's suffix sorter groups suffixes by exactly that word, so sorting the
groups once per order gives all candidates, at most two per word.  Each is then
extended to both sides as far as words one period apart are equal, by a binary
search over hashes of word ranges; what is found is compared word by word.

Most words of most texts are in no run.  A run of n words with a period of at most
n / 2 repeats all of its short word sequences, so only stretches covered by
sequences that occur twice in their text are sorted at all.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lfsurvey.llm import textbytes

IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def lyndon_lengths(symbols: list[int]) -> list[int]:
    """Length of the longest Lyndon word from each place on, a text's end being smaller than any symbol.

    Groups of suffixes that share such a word are taken from the highest down.
    When a group is done, its suffixes leave the text, and each place now in front of
    one or more of them moves to a new group just above its own, its word
    longer by theirs.
    """
    n = len(symbols)
    order = {symbol: g for g, symbol in enumerate(sorted(set(symbols)))}
    group = [order[s] for s in symbols]
    members: list[list[int]] = [[] for _ in order]
    for place, g in enumerate(group):
        members[g].append(place)
    word = [1] * len(order)
    below, above = list(range(-1, len(order) - 1)), list(range(1, len(order) + 1))
    left, right = list(range(-1, n - 1)), list(range(1, n + 1))
    lengths = [0] * n
    g = len(order) - 1
    while g >= 0:
        followed: dict[int, int] = {}
        for place in members[g]:
            if group[place] == g:
                lengths[place] = word[g]
                before, after = left[place], right[place]
                if after < n:
                    left[after] = before
                if before >= 0:
                    right[before] = after
                    followed[before] = followed.get(before, 0) + 1
        moving: dict[tuple[int, int], list[int]] = {}
        for place, times in followed.items():
            moving.setdefault((times, group[place]), []).append(place)
        for times, old in sorted(moving, reverse=True):
            new = len(word)
            for place in moving[times, old]:
                group[place] = new
            members.append(moving[times, old])
            word.append(word[old] + times * word[g])
            below.append(old)
            above.append(above[old])
            below[above[old]] = new
            above[old] = new
        g = below[g]
    return lengths


def _longest(most: np.ndarray, agree) -> np.ndarray:
    """The greatest length up to ``most`` at which ``agree`` holds, given that it holds for all shorter ones."""
    low, high = np.zeros(len(most), np.int64), most.copy()
    for _ in range(int(most.max(initial=0)).bit_length()):
        middle = (low + high + 1) >> 1
        fits = agree(middle)
        low, high = np.where(fits, middle, low), np.where(fits, high, middle - 1)
    return low


def _runs(word: np.ndarray, begin: np.ndarray, end: np.ndarray, least: int) -> np.ndarray:
    """Start, end and period of every run of ``least`` words or more within the stretches of ``word``."""
    places, periods, first, last = [], [], [], []
    symbol = np.unique(word, return_inverse=True)[1]
    for low, high in zip(begin.tolist(), end.tolist()):
        own = symbol[low:high]
        for signed in (own.tolist(), (-own).tolist()):
            periods.append(np.array(lyndon_lengths(signed)))
            places.append(np.arange(low, high))
            first.append(np.full(high - low, low))
            last.append(np.full(high - low, high))
    if not places:
        return np.zeros((0, 3), np.int64)
    k, p, low, high = (np.concatenate(x) for x in (places, periods, first, last))
    powers = textbytes.powers(textbytes.INVERSE, len(word) + 1)
    total = np.concatenate([[np.uint64(0)], np.cumsum(word * textbytes.powers(textbytes.BASE, len(word)))])

    def equal(a, b, n):
        return (total[a + n] - total[a]) * powers[a] == (total[b + n] - total[b]) * powers[b]

    ahead = _longest(high - k - p, lambda n: equal(k, k + p, n))
    back = _longest(k - low, lambda n: equal(k - n, k + p - n, n))
    found = np.stack([k - back, k + p + ahead, p, k], 1)[(back + ahead >= p) & (back + ahead + p >= least)]
    found = found[np.unique(found[:, :3], axis=0, return_index=True)[1]]
    for run in found:
        start, stop, period, place = run.tolist()
        if not np.array_equal(symbol[start:stop - period], symbol[start + period:stop]):
            # equal hashes of different words: the nearest differences around the root end the run
            unlike = start + np.flatnonzero(symbol[start:stop - period] != symbol[start + period:stop])
            at = np.searchsorted(unlike, place)
            run[0] = unlike[at - 1] + 1 if at else start
            run[1] = unlike[at] + period if at < len(unlike) else stop
    length = found[:, 1] - found[:, 0]
    return np.unique(found[(length >= 2 * found[:, 2]) & (length >= least)][:, :3], axis=0)


def _stretches(word: np.ndarray, row: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of the stretches of ``least`` words or more that may hold a run."""
    size = -(-least // 2)
    n = max(len(word) - size + 1, 0)
    whole = np.flatnonzero(row[:n] == row[size - 1:]) if n else np.zeros(0, np.int64)
    gram = np.zeros(n, np.uint64)
    for k, factor in enumerate(textbytes.powers(textbytes.BASE, size)):
        gram += word[k:k + n] * factor
    key = textbytes.mix(gram[whole] + textbytes.mix(row[whole].astype(np.uint64)))
    order = np.argsort(key, kind="stable")
    twice = key[order[1:]] == key[order[:-1]]
    starts = whole[np.concatenate([order[1:][twice], order[:-1][twice]])]
    depth = np.bincount(starts, minlength=len(word) + 1) - np.bincount(starts + size, minlength=len(word) + 1)
    covered = np.cumsum(depth[:len(word)]) > 0
    edge = np.ones(len(word) + 1, bool)
    edge[1:-1] = (covered[1:] != covered[:-1]) | (row[1:] != row[:-1])
    edges = np.flatnonzero(edge)
    keep = covered[edges[:-1]] & (np.diff(edges) >= least) if len(word) else np.zeros(0, bool)
    return edges[:-1][keep], edges[1:][keep]


def _scan(data: np.ndarray, offsets: np.ndarray, least: int) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Number of words, runs, and text without repetitions, of each text of a slice."""
    solid, new_text = ~IS_SPACE[data], np.zeros(len(data) + 1, bool)
    new_text[offsets] = True
    joined = np.zeros(len(data) + 1, bool)
    joined[1:-1] = solid[1:] & solid[:-1] & ~new_text[1:-1]
    begin = np.flatnonzero(solid & ~joined[:-1])
    end = np.flatnonzero(solid & ~joined[1:]) + 1
    word = textbytes.mix(textbytes.range_hash(textbytes.prefix_hash(data), begin, end))
    at = np.searchsorted(begin, offsets)
    row = np.repeat(np.arange(len(at) - 1), np.diff(at))

    found = _runs(word, *_stretches(word, row, least), least)
    start, stop, period = found.T
    of = row[start]
    runs = pa.StructArray.from_arrays([pa.array(start - at[of]), pa.array(stop - start), pa.array(period)],
                                      ["start", "length", "period"])
    runs = pa.ListArray.from_arrays(np.searchsorted(of, np.arange(len(at))).astype(np.int32), runs)

    depth = np.bincount(start + period, minlength=len(word) + 1) - np.bincount(stop, minlength=len(word) + 1)
    kept = np.flatnonzero(np.cumsum(depth[:len(word)]) == 0)
    # each kept word but the last of its text keeps the white space behind it, as one space
    spaced = np.append(row[kept][1:] == row[kept][:-1], False)[:len(kept)]
    mark = np.bincount(begin[kept], minlength=len(data) + 1) - np.bincount(end[kept] + spaced, minlength=len(data) + 1)
    stays = np.cumsum(mark[:len(data)]) > 0
    text = np.where(solid, data, np.uint8(0x20))[stays]
    ends = np.concatenate([[0], np.cumsum(stays)])[offsets]
    collapsed = pa.LargeStringArray.from_buffers(len(at) - 1, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(text))
    return pa.array(np.diff(at)), runs, collapsed.cast(pa.string())


def collapse_runs(docs: DataFrame, least: int = 12) -> DataFrame:
    """``docs`` with ``words`` (their number), ``runs`` and ``collapsed`` added.

    A word is a stretch of characters other than space, tab and the line breaks of
    ASCII; words are numbered from 0.  A run is a stretch of at least ``least``
    words, at least twice its smallest period, that can't be extended with
    that period; runs come by start, then period.  ``collapsed`` is the text, its words
    joined by single spaces, without the words that any run holds after its
    first period.  A null text counts as empty and has no runs.  Columns of
    ``docs`` with the three names are replaced.
    """
    docs = docs.drop("words", "runs", "collapsed")

    def run(batches):
        for batch in batches:
            for first, data, offsets in textbytes.slices(batch):
                yield pa.RecordBatch.from_arrays([*batch.slice(first, len(offsets) - 1).columns, *_scan(data, offsets, least)],
                                                 [*batch.schema.names, "words", "runs", "collapsed"])

    schema = docs.withColumns({"words": F.lit(0).cast("long"), "runs": F.lit(None).cast(RUNS),
                               "collapsed": F.lit("")}).schema
    return docs.mapInArrow(run, schema)
