"""Shards of nearly equal size by histogram sort.

Rows are ordered by a 64-bit key: a hash of the text, then a hash of the id, so
equal texts stand side by side and a large group of copies can still be split.
The shard boundaries ("splitters") are found before any row moves: each round
counts the exact bytes below a set of candidate keys, keeps the candidate
nearest to each target where it is near enough, and puts finer candidates
around the other targets.  The rows are then exchanged once, straight to the
range they belong to.
"""

from __future__ import annotations

import json
from bisect import bisect_right

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lfsurvey.sinks import cut_lineage

FIRST_BITS, NEXT_BITS, KEY_BITS = 12, 4, 64
TASK_BYTES = 1 << 28


def text_bytes(text: str = "text") -> Column:
    """UTF-8 bytes of a text plus 1, so that empty and null texts have a size too."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def row_key(text: str = "text", row_id: str = "doc_id") -> Column:
    """The sort key: 32 bits of a hash of the text, then 32 bits of a hash of the row's id."""
    high = F.xxhash64(F.coalesce(text, F.lit(""))).bitwiseAND(F.lit(-1 << 32))
    return high.bitwiseOR(F.shiftrightunsigned(F.xxhash64(row_id), 32))


def splitters(keyed: DataFrame, ranges: int, slack: float) -> list[int]:
    """Unsigned keys that cut ``keyed`` (``key``, ``bytes``) into ``ranges`` runs of equal bytes.

    A splitter is final when the bytes below it differ from its target by at
    most the share ``slack`` of all bytes, or when a single row lies around the
    target.  Each round brings at most 16 sums for every open target to the driver.
    """
    bits, found = FIRST_BITS, {}
    below, rows = {0: 0}, keyed  # exact bytes below each prefix that is being refined
    targets = None
    while targets is None or targets:
        sums = rows.groupBy(F.shiftrightunsigned("key", KEY_BITS - bits).alias("prefix")) \
            .agg(F.sum("bytes").alias("bytes"), F.count("*").alias("rows")).orderBy("prefix").collect()
        if targets is None:
            total = sum(r.bytes for r in sums)
            targets = {j: total * j // ranges for j in range(1, ranges)} if total else {}
        buckets, parent, low = [], None, 0
        for r in sums:
            above = r.prefix >> NEXT_BITS if bits > FIRST_BITS else 0
            parent, low = above, low if above == parent else below[above]
            buckets.append((low, low + r.bytes, r.prefix, r.rows))
            low += r.bytes
        starts, below, still = [b[0] for b in buckets], {}, {}
        for j, target in targets.items():
            low, high, prefix, n = buckets[bisect_right(starts, target) - 1]
            miss, edge = min((target - low, prefix), (abs(high - target), prefix + 1))
            if miss <= slack * total or n == 1 or bits + NEXT_BITS >= KEY_BITS:
                found[j] = edge << (KEY_BITS - bits)
            else:
                still[j], below[prefix] = target, low
        targets = still
        rows = keyed.where(F.shiftrightunsigned("key", KEY_BITS - bits).isin(sorted(below)))
        bits += NEXT_BITS
    return [found[j] for j in sorted(found)]


def _range_of(cuts: list[int]) -> Column:
    """Number of ``cuts`` at or below the row's key, by way of the cuts that share its first bits."""
    shift = KEY_BITS - FIRST_BITS
    signed = lambda k: k - (1 << 64) if k >= 1 << 63 else k
    groups: list[list[int]] = [[] for _ in range(1 << FIRST_BITS)]
    for k in cuts:
        groups[min(k >> shift, len(groups) - 1)].append(k)
    first, seen = [], 0
    for g in groups:
        first.append(seen)
        seen += len(g)
    leaf = F.shiftrightunsigned("key", shift).cast("int")
    # within a leaf all keys have the same sign bit, so signed comparison keeps their order
    near = F.get(F.from_json(F.lit(json.dumps([[signed(k) for k in g] for g in groups])), "array<array<bigint>>"), leaf)
    start = F.get(F.from_json(F.lit(json.dumps(first)), "array<int>"), leaf)
    return start + F.size(F.filter(near, lambda k: k <= F.col("key")))


def shard_rows(docs: DataFrame, shards: int = 16, tolerance: float = 0.01) -> DataFrame:
    """``docs`` with ``size``, ``shard`` (from 0) and ``slot`` (gapless from 0 within the shard).

    Shards hold equal bytes but for ``tolerance`` of a shard or one row; a null text counts as one byte.  Equal
    texts share a shard unless a boundary has to fall between them.  Each shard
    is written by as many tasks as keep a task near ``TASK_BYTES``.
    Columns of ``docs`` with the added names are replaced.
    """
    kept = [docs[c] for c in docs.columns if c not in ("size", "shard", "slot")]
    keyed = docs.select(F.struct(*kept).alias("row"), F.col("doc_id").alias("id"), row_key().alias("key"), text_bytes().alias("size"))
    narrow = cut_lineage(keyed.select("key", F.col("size").alias("bytes")))
    tasks = -(-(narrow.agg(F.sum("bytes")).first()[0] or 1) // (shards * TASK_BYTES))
    cuts = splitters(narrow, shards * tasks, tolerance / shards)
    piece = _range_of(cuts) if cuts else F.lit(0)
    moved = keyed.withColumn("piece", piece).repartitionById(shards * tasks, F.col("piece").cast("int")) \
        .sortWithinPartitions("piece", "key", "id").withColumn("place", F.monotonically_increasing_id())
    moved = cut_lineage(moved.drop("id", "key"))
    # rows of a piece are numbered in a row by their task, so its first number and the counts before it give slots
    pieces = moved.groupBy("piece").agg(F.min("place").alias("start"), F.count("*").alias("n")).collect()
    offset, before = {}, {}
    for p in sorted(pieces):
        shard = p.piece // tasks
        offset[p.piece] = before.get(shard, 0) - p.start
        before[shard] = before.get(shard, 0) + p.n
    shift = F.get(F.from_json(F.lit(json.dumps([offset.get(i, 0) for i in range(shards * tasks)])),
                              "array<bigint>"), F.col("piece"))
    return moved.select("row.*", "size", F.floor(F.col("piece") / tasks).cast("int").alias("shard"),
                        (F.col("place") + shift).alias("slot"))
