"""Near-duplicate texts by consistent weighted sampling over TF-IDF shingles.

A text is a weighted set of its runs of five words; a shingle weighs its count
times its inverse document frequency, so shared boilerplate counts little.
Frequencies count each group of copies once, so a text doesn't lose weight by
being copied often, and its edited copies stay as near to it as any others.
Improved consistent weighted sampling draws, for each of ``bands * rows`` hash
functions, one shingle such that two texts agree with a probability equal to
their weighted Jaccard similarity.  Texts that agree on a whole band are
candidates, and the similarity itself, computed from both texts, decides.

Groups of copies of any size stay cheap and complete:

* texts with the same shingles are one *representative* from the start;
* in each band bucket every member is first compared with one member only, then
  those left in other classes with the member that has most links;
* the links found so far form classes; only texts that met another class in some
  bucket go on, and those are joined on their rarest shingles.  Similar texts
  share most of their weight, so the first shingle they have in common, in any
  fixed order, comes early in both; a pair without such a shingle can't be
  linked.  With rare shingles first, thousands of loosely related texts have
  nothing early in common, and no link between different texts is lost.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lfsurvey.llm import textbytes
from lfsurvey.llm.components import classes
from lfsurvey.sinks import cut_lineage

SHINGLE_WORDS = 5
FREQUENCY_BUCKETS = 1 << 18
DRAWS = 1 << 14
PAIRS_AT_ONCE = 256
COPY_BANDS, COPY_ROWS = 4, 3
PARTS, FINE_PARTS = 64, 2048


@dataclass(frozen=True)
class ShingleWeights:
    """Inverse document frequency of shingles: ``idf[bucket]`` by the top bits of the shingle hash."""

    idf: np.ndarray

    def of(self, shingle: np.ndarray, count: np.ndarray) -> np.ndarray:
        return count * self.idf[(shingle >> np.uint64(46)).astype(np.int64)]


def _bags(data, offsets):
    """Row, hash and count of each distinct shingle of a run of texts."""
    shingle, row = textbytes.shingles(*textbytes.words(data, offsets), SHINGLE_WORDS)
    return textbytes.counted(row, shingle)


def _frequencies(batches):
    total = np.zeros(FREQUENCY_BUCKETS, np.int64)
    for batch in batches:
        for _, data, offsets in textbytes.slices(batch):
            row, shingle, _ = _bags(data, offsets)
            total += np.bincount((shingle >> np.uint64(46)).astype(np.int64), minlength=FREQUENCY_BUCKETS)
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "texts"])


def _bucket_frequencies(docs: DataFrame) -> DataFrame:
    """Number of texts per hash bucket of their shingles, at most ``FREQUENCY_BUCKETS`` rows."""
    return docs.select("text").mapInArrow(_frequencies, "bucket long, texts long") \
        .groupBy("bucket").agg(F.sum("texts").alias("texts"))


def _copy_keys(common: np.ndarray):
    """Per text with words: ``COPY_BANDS`` hashes, each of its least shingles in ``COPY_ROWS`` random orders, and its common buckets."""
    factors = textbytes.mix(np.arange(1, COPY_BANDS * COPY_ROWS + 1, dtype=np.uint64)) | np.uint64(1)

    def run(batches):
        for batch in batches:
            for start, data, offsets in textbytes.slices(batch):
                shingle, row = textbytes.shingles(*textbytes.words(data, offsets), SHINGLE_WORDS)
                if not len(row):
                    continue
                first = np.flatnonzero(np.concatenate([[True], row[1:] != row[:-1]]))
                least = np.stack([np.minimum.reduceat(shingle * f, first) for f in factors], 1)
                powers = textbytes.powers(textbytes.BASE, COPY_ROWS + 1)[1:]
                key = textbytes.mix((least.reshape(-1, COPY_BANDS, COPY_ROWS) * powers).sum(2, dtype=np.uint64)
                                    + np.arange(COPY_BANDS, dtype=np.uint64))
                bucket = (shingle >> np.uint64(46)).astype(np.int64)
                often = np.unique((row * FREQUENCY_BUCKETS + bucket)[common[bucket]])
                at = np.searchsorted(often, np.append(row[first], len(offsets)) * FREQUENCY_BUCKETS)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(row[first] + start)),
                     pa.ListArray.from_arrays(np.arange(0, key.size + 1, COPY_BANDS, dtype=np.int32), pa.array(key.reshape(-1).view(np.int64))),
                     pa.ListArray.from_arrays(at.astype(np.int32), pa.array((often % FREQUENCY_BUCKETS).astype(np.int32)))],
                    ["doc_id", "keys", "common"])
    return run


def _one_per_copy_group(keyed: DataFrame) -> DataFrame:
    """``doc_id`` of the texts that share no key with a text of a smaller id.

    Near copies share most of their shingles and so at least one key almost
    surely; texts with only some boilerplate in common rarely do.
    """
    return keyed.select("doc_id", F.explode("keys").alias("key")).groupBy("key").agg(F.min("doc_id").alias("doc_id")) \
        .groupBy("doc_id").agg(F.count("*").alias("n")).where(F.col("n") >= COPY_BANDS).select("doc_id")


def shingle_weights(docs: DataFrame, common_share: float = 0.01) -> ShingleWeights:
    """Weights from the document frequencies of the shingles, each group of copies counted as one text.

    Frequencies are counted by hash bucket.  A shingle in at most
    ``common_share`` of the texts gets the full weight.  The other buckets come to
    the driver, and their number is bounded by the mean number of shingles in a
    text divided by the share, whatever the corpus size.  They are counted
    from ids and bucket numbers; the texts stay where they are.
    """
    frequent = _bucket_frequencies(docs)
    n = docs.select("doc_id").count()
    common = np.zeros(FREQUENCY_BUCKETS, bool)
    common[[r.bucket for r in frequent.where(F.col("texts") > common_share * n).collect()]] = True
    keyed = cut_lineage(docs.select("doc_id", "text").mapInArrow(_copy_keys(common), "doc_id long, keys array<long>, common array<int>"))
    single = cut_lineage(_one_per_copy_group(keyed))
    n = max(single.count(), 1)
    least = 1 - np.log(max(common_share, 1 / n))
    idf = np.full(FREQUENCY_BUCKETS, least, np.float32)
    counted = keyed.where(F.size("common") > 0).join(single, "doc_id", "left_semi") \
        .select(F.explode("common").alias("bucket")).groupBy("bucket").agg(F.count("*").alias("texts"))
    for bucket, texts in counted.collect():
        idf[bucket] = min(1 + np.log(n / texts), least)
    return ShingleWeights(idf)


def _draw_tables(functions: int) -> np.ndarray:
    """Gamma, gamma and uniform draws of consistent weighted sampling, by function and shingle key."""
    rng = np.random.default_rng(5)
    shape = (functions, DRAWS)
    r, c, beta = rng.gamma(2, 1, shape), rng.gamma(2, 1, shape), rng.random(shape)
    return np.stack([r, 1 / r, np.log(c), beta], axis=2).astype(np.float32)


def _sample(row, shingle, weight, n_rows, functions, tables):
    """One consistent weighted sample (a hash of shingle and level) per row and function; 0 for rows without shingles."""
    out = np.zeros((n_rows, functions), np.uint64)
    if not len(row):
        return out
    first = np.flatnonzero(np.concatenate([[True], row[1:] != row[:-1]]))
    sizes = np.diff(np.concatenate([first, [len(row)]]))
    log_weight = np.log(weight).astype(np.float32)
    for k in range(functions):
        key = textbytes.mix(shingle + np.uint64(k * 0x9E3779B97F4A7C15 % (1 << 64)))
        r, inverse, log_c, beta = tables[k][(key >> np.uint64(50)).astype(np.int64)].T
        level = np.floor(log_weight * inverse + beta)
        rank = log_c - r * (level - beta + 1)
        # texts with equal ranks must choose alike: the key breaks ties
        lowest = np.repeat(np.minimum.reduceat(rank, first), sizes)
        tied = np.where(rank == lowest, key, np.uint64(2 ** 64 - 1))
        chosen = np.minimum.reduceat(tied, first)
        at = np.flatnonzero(tied == np.repeat(chosen, sizes))
        out[row[at], k] = textbytes.mix(key[at] + level[at].astype(np.int64).astype(np.uint64))
    return out


def signatures(docs: DataFrame, weights: ShingleWeights, bands: int = 12, rows: int = 4) -> DataFrame:
    """``doc_id``, ``bag`` (a digest of the counted shingles), ``total`` weight and ``bands``, one hash per band.

    Texts without any word have the bag of the empty text.
    """
    def run(batches):
        tables = _draw_tables(bands * rows)
        for batch in batches:
            ids = batch.column("doc_id")
            for first, data, offsets in textbytes.slices(batch):
                n = len(offsets) - 1
                row, shingle, count = _bags(data, offsets)
                one = textbytes.mix(shingle + textbytes.mix(count.astype(np.uint64)))
                at = np.searchsorted(row, np.arange(n + 1))
                halves = [np.concatenate([[np.uint64(0)], np.cumsum(x)]) for x in (one, textbytes.mix(~one))]
                bag = np.stack([(h[at[1:]] - h[at[:-1]]) for h in halves], 1)
                weight = weights.of(shingle, count)
                drawn = _sample(row, shingle, weight, n, bands * rows, tables)
                factors = textbytes.powers(textbytes.BASE, rows + 1)[1:]
                band = textbytes.mix((drawn.reshape(n, bands, rows) * factors).sum(2, dtype=np.uint64)
                                     + np.arange(bands, dtype=np.uint64))
                yield pa.RecordBatch.from_arrays([
                    ids.slice(first, n), pa.array([x.tobytes() for x in bag], pa.binary()), pa.array(np.bincount(row, weight, n).astype(float)),
                    pa.ListArray.from_arrays(np.arange(0, n * bands + 1, bands, dtype=np.int32),
                                             pa.array(band.reshape(-1).view(np.int64)))],
                    ["doc_id", "bag", "total", "bands"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, bag binary, total double, bands array<long>")


def _similarities(weights: ShingleWeights):
    def run(batches):
        for batch in (b.slice(at, PAIRS_AT_ONCE) for b in batches for at in range(0, b.num_rows, PAIRS_AT_ONCE)):
            n = batch.num_rows
            out = np.zeros(n)
            both = pa.RecordBatch.from_arrays(
                [pa.concat_arrays([batch.column("text_a"), batch.column("text_b")])
                 .take(pa.array(np.arange(2 * n).reshape(2, n).T.reshape(-1)))], ["text"])
            parts = [(row + first, shingle, count) for first, data, offsets in textbytes.slices(both)
                     for row, shingle, count in [_bags(data, offsets)]]
            if parts:
                row, shingle, count = (np.concatenate(x) for x in zip(*parts))
                weight = weights.of(shingle, count)
                total = np.bincount(row // 2, weight, n)
                order = np.lexsort((shingle, row // 2))
                pair, shingle, weight = row[order] // 2, shingle[order], weight[order]
                same = np.flatnonzero((pair[1:] == pair[:-1]) & (shingle[1:] == shingle[:-1]))
                shared = np.bincount(pair[same], np.minimum(weight[same], weight[same + 1]), n)
                out = shared / np.maximum(total - shared, 1e-12)
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(out)],
                                             ["a", "b", "similarity"])
    return run


def similarities(pairs: DataFrame, docs: DataFrame, weights: ShingleWeights) -> DataFrame:
    """``pairs`` (``a``, ``b``: ids) with the weighted Jaccard ``similarity`` of their texts."""
    texts = docs.select("doc_id", "text")
    return pairs.join(texts.toDF("a", "text_a").hint("merge"), "a").join(texts.toDF("b", "text_b").hint("merge"), "b") \
        .select("a", "b", "text_a", "text_b") \
        .mapInArrow(_similarities(weights), "a long, b long, similarity double")


def _first_shingles(weights: ShingleWeights, texts_with: np.ndarray, threshold: float):
    def run(batches):
        for batch in batches:
            for first, data, offsets in textbytes.slices(batch):
                n = len(offsets) - 1
                row, shingle, count = _bags(data, offsets)
                order = np.lexsort((shingle, texts_with[(shingle >> np.uint64(46)).astype(np.int64)], row))
                row, shingle, weight = row[order], shingle[order], weights.of(shingle, count)[order]
                total = np.bincount(row, weight, n).astype(float)
                before = np.cumsum(weight) - weight
                left = total[row] - (before - before[np.searchsorted(row, row)])
                early = np.flatnonzero(left >= threshold * total[row])
                part = (textbytes.mix(shingle) % np.uint64(FINE_PARTS)).astype(np.int64)
                parts = np.bincount(row * PARTS + part % PARTS, weight, n * PARTS).reshape(n, PARTS).astype(np.float32)
                heavy = weight >= weights.idf.max()
                used, full = _marks(row, part, n), _marks(row[heavy], part[heavy], n)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).take(pa.array(row[early] + first)) for c in ("id", "class")),
                     pa.array(shingle[early].view(np.int64)), pa.array(left[early]), pa.array(total[row[early]]),
                     *(_lists(x[row[early]]) for x in (parts, used, full))],
                    ["id", "class", "shingle", "left", "total", "parts", "used", "full"])
    return run


def _marks(row: np.ndarray, part: np.ndarray, n_rows: int) -> np.ndarray:
    """One bit for each of ``FINE_PARTS`` parts that occurs in a row, as rows of whole numbers."""
    marks = np.zeros((n_rows, FINE_PARTS), bool)
    marks[row, part] = True
    return np.packbits(marks, axis=1).view(np.int64)


def _lists(table: np.ndarray) -> pa.Array:
    """The rows of ``table`` as lists."""
    return pa.ListArray.from_arrays(np.arange(0, table.size + 1, table.shape[1], dtype=np.int32), pa.array(table.reshape(-1)))


def pairs_across(texts: DataFrame, weights: ShingleWeights, threshold: float) -> DataFrame:
    """Pairs (``a`` < ``b``) of ``texts`` (``id``, ``class``, ``text``) of different classes that may be linked.

    Every pair with a similarity of at least ``threshold`` is among them.  Such
    texts share a weight of at least ``threshold / (1 + threshold)`` of both
    totals, and all of it lies at or after the first shingle that they share.
    Nor can they share more than the smaller of their weights in each of ``PARTS``
    parts of all shingles, or any weight in those of ``FINE_PARTS`` parts that only one
    of them uses.  So a large group of texts that are almost alike enough doesn't
    have all its pairs compared.
    """
    texts_with = np.zeros(FREQUENCY_BUCKETS, np.int64)
    for bucket, n in _bucket_frequencies(texts).collect():
        texts_with[bucket] = n
    threshold -= 1e-6  # sums of weights are rounded
    share = threshold / (1 + threshold)
    early = cut_lineage(texts.mapInArrow(_first_shingles(weights, texts_with, threshold),
                                         "id long, class long, shingle long, left double, total double, "
                                         "parts array<float>, used array<long>, full array<long>"))
    light = early.where(F.col("left") >= 2 * share * F.col("total")).alias("x")
    heavy = early.alias("y")
    needed = share * (F.col("x.total") + F.col("y.total"))
    common = F.aggregate(F.zip_with("x.parts", "y.parts", lambda a, b: F.least(a, b)), F.lit(0.0), lambda s, w: s + w)
    # each part with a shingle of full weight that the other text doesn't use takes that weight from what they can share
    own = lambda x, y: float(weights.idf.max()) * F.aggregate(
        F.zip_with(f"{x}.full", f"{y}.used", lambda a, b: F.bit_count(a.bitwiseAND(F.bitwise_not(b)))), F.lit(0), lambda s, n: s + n)
    return light.join(heavy, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.class") != F.col("y.class"))
                      & (F.struct("x.total", "x.id") < F.struct("y.total", "y.id")) & (F.least("x.left", "y.left") >= needed)
                      & (F.col("x.total") - own("x", "y") >= needed) & (F.col("y.total") - own("y", "x") >= needed) & (common >= needed)) \
        .select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()


def _stars(members: DataFrame, threshold: float) -> DataFrame:
    """Distinct pairs (``a`` < ``b``) of each member's ``id`` and its ``hub``, where their total weights allow a link."""
    alike = F.least("total", "hub.total") >= (threshold - 1e-6) * F.greatest("total", "hub.total")
    return members.where(alike).select(F.least("id", "hub.id").alias("a"), F.greatest("id", "hub.id").alias("b")).distinct()


def _open_members(met: DataFrame, found: DataFrame) -> DataFrame:
    """``bucket``, ``id``, ``total`` and ``class`` of the members of buckets that hold more than one class."""
    placed = cut_lineage(met.join(found.withColumnRenamed("node", "id"), "id", "left")
                         .select("bucket", "id", "total", F.coalesce("class", "id").alias("class")))
    mixed = placed.groupBy("bucket").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low != high")
    return placed.join(mixed, "bucket", "left_semi")


def _links(found: DataFrame) -> DataFrame:
    """One link from each node to its class, which say as much as all the links behind them."""
    return found.select(F.col("node").alias("a"), F.col("class").alias("b"))


def near_duplicate_classes(docs: DataFrame, threshold: float = 0.8, bands: int = 12, rows: int = 4) -> DataFrame:
    """``doc_id`` and ``class_id``, the smallest id among the near-duplicates linked to the document.

    Two documents are linked when the weighted Jaccard similarity of their
    five-word shingles is at least ``threshold``; classes are the connected
    documents.  Texts of fewer than five words match only the same words; null,
    empty and wordless texts are no duplicates of each other.  Rows with a null
    id are ignored, rows that repeat an id count once.
    """
    docs = docs.where("doc_id is not null")
    weights = shingle_weights(docs)
    signed = cut_lineage(signatures(docs, weights, bands, rows))
    wordless = F.col("bag") == F.lit(bytes(16))
    first = signed.where(~wordless).groupBy("bag").agg(F.min(F.struct("doc_id", "total", "bands")).alias("m")) \
        .select("bag", "m.*")
    representatives = cut_lineage(first)
    member = representatives.select(F.col("doc_id").alias("id"), "total", F.posexplode("bands").alias("band", "bucket")) \
        .select("id", "total", F.xxhash64("band", "bucket").alias("bucket"))
    # another hub in each bucket, so that a text unlike one hub still meets others
    order = F.struct(F.xxhash64("id", "bucket").alias("order"), "id", "total")
    shared = member.groupBy("bucket").agg(F.min(order).alias("hub"), F.count("*").alias("n")).where("n > 1")
    met = cut_lineage(member.join(shared, "bucket").select("bucket", "id", "total", "hub"))
    near = cut_lineage(similarities(_stars(met.where("id != hub.id"), threshold), docs, weights).where(F.col("similarity") >= threshold))
    found = classes(near)

    # the best linked text of a bucket is close to more of the others than a random one
    linked = near.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count("*").alias("links"))
    open_met = cut_lineage(_open_members(met, found))
    best = open_met.join(linked, "id").groupBy("bucket").agg(F.max(F.struct("links", "id", "class", "total")).alias("hub"))
    again = open_met.join(best, "bucket").where("class != hub.class").select("id", "total", "hub")
    texts = cut_lineage(docs.join(open_met.select(F.col("id").alias("doc_id")).distinct().hint("merge"), "doc_id", "left_semi"))
    near = similarities(_stars(again, threshold), texts, weights).where(F.col("similarity") >= threshold)
    found = classes(_links(found).union(near.select("a", "b")))

    rest = _open_members(met, found).select("id", "class").distinct() \
        .join(texts.select(F.col("doc_id").alias("id"), "text").hint("merge"), "id")
    more = similarities(pairs_across(rest, weights, threshold), texts, weights).where(F.col("similarity") >= threshold)
    found = classes(_links(found).union(more.select("a", "b")))

    of_bag = representatives.join(found, F.col("doc_id") == F.col("node"), "left") \
        .select("bag", F.coalesce("class", "doc_id").alias("class_id"))
    return signed.select("doc_id", "bag").distinct().join(of_bag, "bag", "left") \
        .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def keep_one_per_class(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``docs`` without the near-duplicates of a document with a smaller id; same columns.

    Documents without an id are not compared, and all of them stay.
    """
    copies = near_duplicate_classes(docs, threshold).where("doc_id != class_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)
