"""Remove byte strings that occur more than once anywhere in a corpus.

Every string of ``LENGTH`` bytes that starts at two places is removed at all of
them.  A full suffix array of the corpus isn't needed for that:

1. Each string of that length contains an *anchor*, its short substring with the
   smallest hash.  Equal strings have equal anchors, and neighbouring strings mostly
   share theirs, so there is about one anchor to 80 bytes.  Anchors are counted.
2. The surroundings of anchors that occur again go to one task per anchor, which
   sorts the suffixes that start there (``suffixes``) and finds the equal ones.
3. The places found are joined to the texts.

An anchor found in very many texts is dealt to several tasks.  Each reports, besides
its own finds, one string of every kind it saw; those are counted across tasks.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lfsurvey.llm import textbytes
from lfsurvey.llm.suffixes import Suffixes
from lfsurvey.sinks import cut_lineage

LENGTH = 200
ANCHOR = 40
PLACE_BITS = 31
FILTER_BITS = 26
GROUP_ROWS = 400
CHUNK_BYTES = 1 << 21


def anchors(data: np.ndarray, offsets: np.ndarray):
    """Runs of string starts that share an anchor: row, first and last start, anchor's place and hash."""
    n, width = len(data) - ANCHOR + 1, LENGTH - ANCHOR + 1
    if len(data) < LENGTH:
        return (np.zeros(0, np.int64),) * 4 + (np.zeros(0, np.uint64),)
    prefix = textbytes.prefix_hash(data)
    gram = textbytes.mix((prefix[ANCHOR:] - prefix[:-ANCHOR]) * textbytes.powers(textbytes.INVERSE, len(prefix))[:n])
    ranked = np.full(-(-n // width) * width, np.uint64(2 ** 64 - 1))
    ranked[:n] = (gram >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS)) | np.arange(n, dtype=np.uint64)
    blocks = ranked.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, 1).reshape(-1)
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].reshape(-1)
    starts = len(data) - LENGTH + 1
    place = (np.minimum(behind[:starts], ahead[width - 1:width - 1 + starts])
             & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
    # a string must end inside its row
    step = np.zeros(starts + 1, np.int64)
    lengths = np.diff(offsets)
    rows = np.flatnonzero(lengths >= LENGTH)
    np.add.at(step, offsets[rows], 1)
    np.add.at(step, offsets[rows + 1] - LENGTH + 1, -1)
    valid = np.cumsum(step[:-1]) > 0
    change = np.ones(starts, bool)
    change[1:] = (place[1:] != place[:-1]) | (valid[1:] != valid[:-1])
    change[offsets[rows]] = True
    first = np.flatnonzero(change)
    last = np.concatenate([first[1:], [starts]]) - 1
    keep = valid[first]
    first, last = first[keep], last[keep]
    return np.searchsorted(offsets, first, "right") - 1, first, last, place[first], gram[place[first]]


def _anchor_counts(batches):
    for batch in batches:
        for _, data, offsets in textbytes.slices(batch):
            key, n = np.unique(anchors(data, offsets)[4], return_counts=True)
            if len(key):
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(n)], ["key", "n"])


def _surroundings(repeated: np.ndarray, hot: np.ndarray, parts: np.ndarray):
    """Rows for the tasks that sort: the bytes of all strings that share a repeated anchor."""
    def run(batches):
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for row0, data, offsets in textbytes.slices(batch):
                row, first, last, place, key = anchors(data, offsets)
                bit = key & np.uint64((1 << FILTER_BITS) - 1)
                at = np.flatnonzero((repeated[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63))) & np.uint64(1))
                if not len(at):
                    continue
                row, first, last, place, key = (x[at] for x in (row, first, last, place, key))
                signed, doc = key.view(np.int64), ids[row + row0].astype(np.int64)
                split = np.ones(len(at), np.int64)
                if len(hot):
                    found = np.minimum(np.searchsorted(hot, signed), len(hot) - 1)
                    split = np.where(hot[found] == signed, parts[found], 1)
                begin = first - offsets[row]
                salt = (textbytes.mix(doc.view(np.uint64) + begin.astype(np.uint64)) >> np.uint64(8)).astype(np.int64) % split
                blob = data.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(signed), pa.array(salt), pa.array(split > 1), pa.array(doc), pa.array(begin),
                     pa.array(place - first), pa.array([blob[f:l + LENGTH] for f, l in zip(first.tolist(), last.tolist())],
                                                       pa.binary())],
                    ["key", "salt", "split", "doc_id", "begin", "anchor", "bytes"])
    return run


SURROUNDINGS = "key long, salt long, split boolean, doc_id long, begin long, anchor long, bytes binary"
FINDS = "doc_id long, begin long, finish long, kind binary"


def _chunks(batches):
    """Rows in runs of about CHUNK_BYTES, with whether each row's anchor also has rows in another run."""
    held, size = [], 0
    carried = None
    for batch in batches:
        for r in zip(*(batch.column(c).to_pylist() for c in batch.schema.names)):
            if size >= CHUNK_BYTES and (r[0] != held[-1][0] or size >= 4 * CHUNK_BYTES):
                cut = r[0] if r[0] == held[-1][0] else None
                yield held, {carried, cut}
                held, size, carried = [], 0, cut
            held.append(r)
            size += len(r[6])
    if held:
        yield held, {carried}


def _sorted_finds(rows: list[tuple], apart: np.ndarray, single: np.ndarray) -> list[tuple]:
    """Finds among ``rows`` of different surroundings, by sorting the suffixes at every string start.

    ``apart`` marks rows whose anchor has rows elsewhere too, ``single`` those not yet known to repeat.
    """
    data = np.frombuffer(b"".join(r[6] for r in rows), np.uint8)
    length = np.array([len(r[6]) for r in rows])
    count = length - LENGTH + 1
    row = np.repeat(np.arange(len(rows)), count)
    inside = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    starts = np.repeat(np.cumsum(length) - length, count) + inside
    keys = np.unique(np.array([r[:2] for r in rows]), axis=0, return_inverse=True)[1].reshape(-1)
    # equal strings have their anchor at the same distance
    group = keys[row] * LENGTH + np.array([r[5] for r in rows])[row] - inside
    order = np.argsort(group, kind="stable")
    again = np.zeros(len(row), bool)
    suffixes = Suffixes(data, LENGTH)
    again[order] = suffixes.repeated(starts[order], group[order])

    new = again & single[row]
    breaks = np.concatenate([[True], row[1:] != row[:-1]])
    first = np.flatnonzero(new & (breaks | ~np.concatenate([[False], new[:-1]])))
    last = np.flatnonzero(new & np.concatenate([breaks[1:] | ~new[1:], [True]]))
    out = [(rows[r][3], rows[r][4] + a, rows[r][4] + b + LENGTH, None)
           for r, a, b in zip(row[first].tolist(), inside[first].tolist(), inside[last].tolist())]

    told = np.flatnonzero(apart[row])
    if len(told):
        kind = textbytes.range_hash(suffixes.prefix, starts[told], starts[told] + LENGTH)
        told = told[np.unique(textbytes.mix(kind) + group[told].astype(np.uint64), return_index=True)[1]]
        out += [(rows[r][3], rows[r][4] + a, rows[r][4] + a + LENGTH,
                 hashlib.blake2b(data[s:s + LENGTH], digest_size=16).digest())
                for r, a, s in zip(row[told].tolist(), inside[told].tolist(), starts[told].tolist())]
    return out


def _find_repeats(batches):
    """Byte ranges that repeat (``kind`` null), and single strings to be counted across tasks."""
    for rows, cut in _chunks(batches):
        groups: dict = {}
        for r in rows:
            groups.setdefault(r[:2], {}).setdefault(r[5:], []).append(r)
        out, differ, apart, single = [], [], [], []
        for (key, _), kinds in groups.items():
            for same in kinds.values():
                if len(same) > 1:  # equal surroundings: every string in them repeats
                    out += [(r[3], r[4], r[4] + len(r[6]), None) for r in same]
                elsewhere = same[0][2] or key in cut
                if len(kinds) > 1 or elsewhere:
                    differ.append(same[0])
                    apart.append(elsewhere)
                    single.append(len(same) == 1)
        if differ:
            out += _sorted_finds(differ, np.array(apart), np.array(single))
        if out:
            types = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)],
                                             ["doc_id", "begin", "finish", "kind"])


def _cut_texts(batches):
    for batch in batches:
        kept, runs = [], []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
            data, merged = (text or "").encode(), []
            for begin, finish in sorted((s["begin"], s["finish"]) for s in spans or ()):
                if merged and begin <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], finish)
                else:
                    merged.append([begin, finish])
            edges = [0, *(e for run in merged for e in run), len(data)]
            kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
            runs.append([{"begin": a, "finish": b} for a, b in merged])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(kept, pa.binary()), pa.array(runs, SPANS_ARROW)],
            ["doc_id", "kept", "removed"])


SPANS_ARROW = pa.list_(pa.struct([("begin", pa.int64()), ("finish", pa.int64())]))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``kept`` (the remaining UTF-8 bytes) and ``removed`` (byte ranges) of every document.

    A byte goes if a string of ``LENGTH`` bytes around it also starts anywhere
    else, in the same text or another.  Null texts count as empty.  Ids must be
    unique and not null, except that whole rows may repeat: their texts then repeat too.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    counts = cut_lineage(texts.select("text").mapInArrow(_anchor_counts, "key long, n long")
                         .groupBy("key").agg(F.sum("n").alias("n")).where("n > 1"))
    mask = (1 << FILTER_BITS) - 1
    bits = counts.select(F.col("key").bitwiseAND(mask).alias("bit")) \
        .groupBy(F.shiftright("bit", 6).alias("word")) \
        .agg(F.expr("bit_or(shiftleft(1L, cast(bit & 63 as int)))").alias("bits")).toArrow()
    repeated = np.zeros(1 << FILTER_BITS - 6, np.uint64)
    repeated[bits.column("word").to_numpy()] = bits.column("bits").to_numpy().view(np.uint64)
    # at most 100,000 anchors can have more than that share of all anchors
    limit = max(GROUP_ROWS, (counts.agg(F.sum("n")).first()[0] or 0) // 100_000)
    often = counts.where(F.col("n") > limit).orderBy("key").toArrow()
    hot, parts = often.column("key").to_numpy(), -(-often.column("n").to_numpy() // limit)

    finds = cut_lineage(texts.mapInArrow(_surroundings(repeated, hot, parts), SURROUNDINGS)
                        .repartition("key", "salt").sortWithinPartitions("key", "salt")
                        .mapInArrow(_find_repeats, FINDS))
    told = finds.where("kind is not null")
    across = told.join(told.groupBy("kind").agg(F.count("*").alias("n")).where("n > 1"), "kind")
    spans = finds.where("kind is null").select("doc_id", "begin", "finish") \
        .union(across.select("doc_id", "begin", "finish")) \
        .groupBy("doc_id").agg(F.collect_set(F.struct("begin", "finish")).alias("spans"))
    return texts.join(spans, "doc_id", "left").select("doc_id", "text", "spans") \
        .mapInArrow(_cut_texts, "doc_id long, kept binary, removed array<struct<begin:bigint,finish:bigint>>")
