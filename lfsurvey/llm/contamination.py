"""Find benchmark passages in a corpus, with small edits allowed.

The q-gram lemma: if two strings of length n differ by at most k edits, they share
at least ``n + 1 - q - k*q`` of their q-grams, and the shared ones lie within k
diagonals of each other (a diagonal is the place in the text minus the place in the
passage).  So each task looks up the q-grams of its texts in the benchmark, counts
hits per passage in overlapping bands of diagonals, and aligns only where a band
reaches that number.  The alignment fills only the band, for all candidates at once.

Benchmark items are cut into overlapping passages of ``PASSAGE`` characters, one from every
``STEP``-th character, so a text that holds any ``PASSAGE + STEP - 1`` characters of an item
in a row is found too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lfsurvey.llm import textbytes

PASSAGE, STEP, SHORTEST = 100, 10, 40
Q, EDIT_SHARE = 12, 0.05
BAND = int(PASSAGE * EDIT_SHARE) + 1
FILTER_BITS = 22

# one code for each letter whatever its case, and one for all white space
FOLD = np.arange(256, dtype=np.uint32)
FOLD[ord("A"):ord("Z") + 1] += 32
FOLD[[9, 10, 11, 12, 13, 160]] = 32


def _characters(data: bytes) -> np.ndarray:
    codes = np.frombuffer(data.decode().encode("utf-32-le"), np.uint32)
    return np.where(codes < 256, FOLD[np.minimum(codes, 255)], codes)


def _grams(codes: np.ndarray) -> np.ndarray:
    """A hash of the Q characters from each place."""
    n = len(codes) - Q + 1
    if n < 1:
        return np.zeros(0, np.uint64)
    powers = textbytes.powers(textbytes.BASE, len(codes) + 1)
    prefix = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum((codes + np.uint32(1)) * powers[:-1], out=prefix[1:])
    gram = (prefix[Q:] - prefix[:-Q]) * textbytes.powers(textbytes.INVERSE, len(codes) + 1)[:n]
    return gram ^ (gram >> np.uint64(32))


@dataclass(frozen=True)
class PassageIndex:
    """Passages of a block of benchmark items, and where each of their q-grams stands in them."""

    item: np.ndarray      # item id of each passage
    codes: np.ndarray     # one row of character codes per passage, padded with 0
    length: np.ndarray
    grams: np.ndarray     # distinct q-grams, sorted
    starts: np.ndarray    # of each q-gram's entries in the next two
    passage: np.ndarray
    offset: np.ndarray
    known: np.ndarray     # bitmap of the low bits of all q-grams

    @staticmethod
    def build(items: list[tuple[int, list[str]]]) -> PassageIndex | None:
        rows = []
        for item, text in ((item, text) for item, texts in items for text in texts):
            codes = _characters(text.encode())
            if len(codes) >= SHORTEST:
                last = max(len(codes) - PASSAGE, 0)
                rows += [(item, codes[s:s + PASSAGE]) for s in sorted({*range(0, last, STEP), last})]
        if not rows:
            return None
        codes = np.zeros((len(rows), PASSAGE), np.uint32)
        for i, (_, c) in enumerate(rows):
            codes[i, :len(c)] = c
        length = np.array([len(c) for _, c in rows])
        gram = np.concatenate([_grams(c) for _, c in rows])
        passage = np.repeat(np.arange(len(rows)), length - Q + 1)
        offset = np.concatenate([np.arange(n - Q + 1) for n in length])
        order = np.argsort(gram, kind="stable")
        grams, starts = np.unique(gram[order], return_index=True)
        known = np.zeros(1 << FILTER_BITS, bool)
        known[(grams & np.uint64(len(known) - 1)).astype(np.int64)] = True
        return PassageIndex(np.array([i for i, _ in rows]), codes, length, grams, np.append(starts, len(gram)),
                            passage[order], offset[order], known)

    def candidates(self, codes: np.ndarray, row_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Passage and first diagonal of each band with enough shared q-grams."""
        gram = _grams(codes)
        at = np.flatnonzero(self.known[(gram & np.uint64(len(self.known) - 1)).astype(np.int64)])
        found = np.minimum(np.searchsorted(self.grams, gram[at]), len(self.grams) - 1)
        hit = self.grams[found] == gram[at]
        # a q-gram across the end of a text is none
        hit &= np.searchsorted(row_starts, at, "right") == np.searchsorted(row_starts, at + Q - 1, "right")
        at, found = at[hit], found[hit]
        n = self.starts[found + 1] - self.starts[found]
        entry = np.repeat(self.starts[found] - np.cumsum(n) + n, n) + np.arange(n.sum())
        passage = self.passage[entry]
        diagonal = np.repeat(at, n) - self.offset[entry] + PASSAGE
        cells = len(codes) // BAND + PASSAGE
        cell, count = np.unique(passage * cells + diagonal // BAND, return_counts=True)
        # two neighbouring cells hold every range of BAND diagonals
        both = np.unique(np.concatenate([cell, cell - 1]))
        total = sum(np.where(cell[i := np.minimum(np.searchsorted(cell, both + d), len(cell) - 1)] == both + d, count[i], 0)
                    for d in (0, 1)) if len(cell) else np.zeros(0, int)
        length = self.length[both // cells]
        least = length + 1 - Q - (length * EDIT_SHARE).astype(int) * Q
        keep = both[total >= np.maximum(least, 1)]
        return keep // cells, keep % cells * BAND - PASSAGE

    def align(self, codes: np.ndarray, passage: np.ndarray, diagonal: np.ndarray,
              low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Fewest edits between each passage and a stretch of text in its band, and where that ends.

        The stretch lies in ``[low, high)`` and may start and end anywhere there.
        """
        width = 4 * BAND
        step = np.arange(width)
        first = diagonal - BAND
        cost = np.zeros((len(passage), width), np.int32)
        best, end = np.full(len(passage), PASSAGE), np.zeros(len(passage), np.int64)
        for i in range(PASSAGE):
            place = first[:, None] + step + i
            there = (place >= low[:, None]) & (place < high[:, None])
            text = np.where(there, codes[np.clip(place, 0, len(codes) - 1)], 0)
            new = cost + (text != self.codes[passage, i][:, None])
            new[:, :-1] = np.minimum(new[:, :-1], cost[:, 1:] + 1)
            cost = np.minimum.accumulate(new - step, 1) + step
            done = self.length[passage] == i + 1
            best[done], end[done] = cost[done].min(1), (place[done, 0] + cost[done].argmin(1) + 1)
        return best, end


def _find(index: PassageIndex):
    def run(batches):
        for batch in batches:
            ids = batch.column("doc_id")
            for row0, data, offsets in textbytes.slices(batch):
                codes = _characters(data.tobytes())
                if len(codes) < Q:
                    continue
                lead = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                starts = lead[offsets]
                passage, diagonal = index.candidates(codes, starts[1:-1])
                if not len(passage):
                    continue
                # a band may touch two texts; the middle of the passage tells which is meant
                middle = np.clip(diagonal + BAND + index.length[passage] // 2, 0, len(codes) - 1)
                row = np.searchsorted(starts, middle, "right") - 1
                edits, end = index.align(codes, passage, diagonal, starts[row], starts[row + 1])
                good = np.flatnonzero(edits <= index.length[passage] * EDIT_SHARE)
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(row[good] + row0)), pa.array(index.item[passage[good]]),
                     pa.array(end[good] - starts[row[good]]), pa.array(edits[good].astype(np.int64))],
                    ["doc_id", "item_id", "end", "edits"])
    return run


def _blocks(items: DataFrame, characters: int) -> Iterator[list[tuple[int, list[str]]]]:
    """``items`` by id, in blocks whose texts have at most ``characters`` characters together; a longer item is a block of its own."""
    block, size = [], 0
    for item, texts in items.orderBy("item_id").toLocalIterator():
        length = sum(map(len, texts))
        if block and size + length > characters:
            yield block
            block, size = [], 0
        block.append((item, texts))
        size += length
    if block:
        yield block


def find_leaks(docs: DataFrame, benchmark: DataFrame, block: int = 500_000) -> DataFrame:
    """``doc_id``, ``item_id``, ``passages``, ``edits`` and ``last_end`` of every benchmark item found in a text.

    A passage is found where the text differs from it by at most ``EDIT_SHARE`` of its
    characters; case and the kind of white space don't count.  ``edits`` is the smallest
    number, ``last_end`` the end of the last passage found (code points).  Items shorter than ``SHORTEST``
    characters say too little to prove a leak and are ignored, as are null texts.
    The benchmark is held in blocks of ``block`` characters (about 100 MB when indexed), each of which
    passes over the texts once.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where(F.length("text") >= SHORTEST)
    items = benchmark.where("item_id is not null and text is not null") \
        .groupBy(F.col("item_id").cast("long").alias("item_id")).agg(F.collect_set("text").alias("texts"))
    schema = "doc_id long, item_id long, end long, edits long"
    hits = texts.sparkSession.createDataFrame([], schema)
    for items_together in _blocks(items, block):
        if index := PassageIndex.build(items_together):
            hits = hits.union(texts.mapInArrow(_find(index), schema))
    return hits.groupBy("doc_id", "item_id").agg(F.countDistinct("end").alias("passages"), F.min("edits").alias("edits"),
                                                 F.max("end").alias("last_end"))


def drop_leaking(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the texts that hold a benchmark passage; same columns."""
    leaks = find_leaks(docs, benchmark).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)
