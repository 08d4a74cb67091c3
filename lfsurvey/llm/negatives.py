"""Hard negatives: rows of other labels that score close below an anchor's positives.

An anchor's positives are the best rows of its own label.  Each positive asks for
the best rows of other labels whose score lies in a window below its own score.
These windows overlap, so they aren't searched one by one: their upper limits,
in descending order, split all scores into disjoint slots.  Every task keeps the
best few rows of each slot; a window's answer is the best of its own slot and
those below it, which is a suffix of the merged slots.

Anchors and rows meet in blocks of bounded size, one pair of blocks at a time, so
no task and no machine ever holds a whole label or the whole table.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lfsurvey.sinks import cut_lineage

ANCHORS_AT_ONCE = 4096
ROWS_AT_ONCE = 8192
SCORED_AT_ONCE = 1 << 21


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    flat = vectors.combine_chunks()
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


def _best(score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` highest finite scores of each row, ties to the smaller column."""
    k = min(k, score.shape[1])
    least = np.partition(score, -k, axis=1)[:, -k]
    row, column = np.nonzero((score >= least[:, None]) & (score > -np.inf))
    order = np.lexsort((column, -score[row, column], row))
    row, column = row[order], column[order]
    first = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[first], column[first]


def _scores(anchors: pa.Table, rows: pa.Table):
    """Runs of anchors: first anchor, their scores with all ``rows`` (in order of id), and which pairs share a label."""
    x, y = _matrix(anchors["vector"]), _matrix(rows["vector"]).T
    own, theirs = anchors["vec_id"].to_numpy(), rows["vec_id"].to_numpy()
    label, other = anchors["label"].to_numpy(), rows["label"].to_numpy()
    step = max(SCORED_AT_ONCE // len(theirs), 1)
    for low in range(0, len(own), step):
        part = slice(low, low + step)
        score = x[part] @ y
        score[own[part, None] == theirs] = -np.inf
        yield low, score, label[part, None] == other


def _positives(k: int):
    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        out = [(np.zeros(0, np.int64),) * 3]
        if len(anchors) and len(rows):
            rows = rows.sort_by("vec_id")
            for low, score, same in _scores(anchors, rows):
                score[~same] = -np.inf
                a, r = _best(score, k)
                out.append((anchors["vec_id"].to_numpy()[a + low], rows["vec_id"].to_numpy()[r], score[a, r].astype(np.int64)))
        return pa.table([np.concatenate(c) for c in zip(*out)], ["anchor_id", "positive_id", "score"])
    return run


def _negatives(k: int):
    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        out = [(np.zeros(0, np.int64),) * 4]
        if len(anchors) and len(rows):
            rows = rows.sort_by("vec_id")
            tops = anchors["tops"].combine_chunks()
            n = tops.value_lengths().to_numpy()
            # limit[:, s] and limit[:, s + 1] enclose slot s; rows below the lowest window are in no slot
            limit = np.repeat(anchors["least"].to_numpy().astype(float)[:, None] - 1, n.max() + 1, 1)
            limit[np.arange(n.max() + 1) < n[:, None]] = tops.flatten().to_numpy()
            for low, score, same in _scores(anchors, rows):
                score[same] = -np.inf
                here = limit[low:low + len(score)]
                for slot in range(n.max()):
                    inside = (score <= here[:, slot, None]) & (score > here[:, slot + 1, None])
                    some = np.flatnonzero(inside.any(1))
                    if len(some):
                        a, r = _best(np.where(inside[some], score[some], -np.inf), k)
                        out.append((anchors["vec_id"].to_numpy()[some[a] + low], np.full(len(a), slot),
                                    rows["vec_id"].to_numpy()[r], score[some[a], r].astype(np.int64)))
        return pa.table([np.concatenate(c) for c in zip(*out)], ["anchor_id", "slot", "negative_id", "score"])
    return run


def _meet(anchors: DataFrame, rows: DataFrame, sizes: tuple[int, int], by: list[str], search, schema: str) -> DataFrame:
    """``search`` applied to every block of ``anchors`` with every block of ``rows`` that agrees in ``by``."""
    blocks = [-(-n // most) or 1 for n, most in zip(sizes, (ANCHORS_AT_ONCE, ROWS_AT_ONCE))]

    def dealt(df: DataFrame, own: int) -> DataFrame:
        names = ["anchor_block", "row_block"]
        return df.withColumn(names[own], F.pmod(F.xxhash64("vec_id"), F.lit(blocks[own])).cast("int")) \
            .withColumn(names[1 - own], F.explode(F.sequence(F.lit(0), F.lit(blocks[1 - own] - 1)))) \
            .groupBy(*by, *names)

    return dealt(anchors, 0).cogroup(dealt(rows, 1)).applyInArrow(search, schema)


def _first(found: DataFrame, keys: list[str], partner: str, k: int) -> DataFrame:
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), partner))
    return found.withColumn("place", place).where(F.col("place") <= k)


def hard_negatives(table: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   low_percent: int = 50, high_percent: int = 95, scale: int = 256) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    ``table`` holds ``vec_id``, ``embedding`` and ``label``; other columns are
    ignored.  Components count as ``floor(scale * x)`` and a score is the inner
    product, an exact integer below 2**53.  The positives of an anchor are its
    ``positives`` best other rows of its label; each gets the ``negatives`` best
    rows of other labels that score from ``low_percent`` to ``high_percent`` per
    cent of it.  Ties go to the smaller ``vec_id``.  Rows with a null id or
    label, or whose vector is null or empty or holds a null or a number that
    isn't finite, take no part; of rows that repeat an id the one with the
    smallest label, then vector, counts.  Vectors of different lengths don't meet.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    rows = cut_lineage(
        table.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & finite)
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector"))).alias("row"),
             F.max(is_anchor).alias("asks"))
        .select("vec_id", "row.*", F.size("row.vector").alias("dims"), "asks"))
    anchors = rows.where("asks").drop("asks")
    rows = rows.select("vec_id", "label", "vector", "dims").toDF("vec_id", "label", "vector", "dims")
    sizes = (anchors.count(), rows.count())

    found = _meet(anchors, rows, sizes, ["dims", "label"], _positives(positives),
                  "anchor_id long, positive_id long, score long")
    # a window below a negative score is empty
    windows = _first(found, ["anchor_id"], "positive_id", positives).where("score >= 0") \
        .groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct(
            (F.col("place") - 1).alias("slot"), "positive_id", F.col("score").alias("positive_score")))).alias("asked"))
    windows = cut_lineage(windows)
    top = F.transform("asked", lambda p: F.floor(p.positive_score * high_percent / 100))
    least = F.ceil(F.element_at("asked", -1).positive_score * low_percent / 100)
    asking = anchors.join(windows.select(F.col("anchor_id").alias("vec_id"), top.alias("tops"), least.alias("least")), "vec_id")

    found = _meet(asking, rows, sizes, ["dims"], _negatives(negatives),
                  "anchor_id long, slot long, negative_id long, score long")
    slots = _first(found, ["anchor_id", "slot"], "negative_id", negatives).groupBy("anchor_id").agg(F.array_sort(
        F.collect_list(F.struct("slot", (-F.col("score")).alias("below"), "negative_id"))).alias("slots"))
    best = F.slice(F.filter("slots", lambda n: n.slot >= F.col("p.slot")), 1, negatives)
    reach = F.filter(best, lambda n: -n.below * 100 >= F.col("p.positive_score") * low_percent)
    return windows.join(slots, "anchor_id").select("anchor_id", "slots", F.explode("asked").alias("p")) \
        .select("anchor_id", "p", F.posexplode(reach).alias("place", "n")) \
        .select("anchor_id", "p.positive_id", (F.col("place") + 1).alias("rank"), "n.negative_id",
                "p.positive_score", (-F.col("n.below")).alias("negative_score"))
