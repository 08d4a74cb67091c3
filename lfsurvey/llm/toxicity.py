"""Toxicity scores from a factorization machine over hashed terms.

A text is the set of its distinct words and word stems (which catch inflected and
disguised insults), hashed into a fixed number of buckets.
The model adds a weight per term and, for each pair of terms, the inner product
of their factor vectors, so it learns that an insult next to a group mention is
worse than either alone, which a linear model can't express.  The pair sum costs
one pass over the terms: ``0.5 * sum_f((sum_i v_if)**2 - sum_i v_if**2)``.

Training uses at most ``max_rows`` labelled texts, chosen by a hash of their id,
so the fit has one size whatever the corpus; Spark counts and chooses the terms, and the
driver sees only those.  Scoring runs in the tasks that read the texts and moves
no row.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lfsurvey.llm import textbytes
from lfsurvey.sinks import cut_lineage

BUCKETS = 1 << 18
STEM_BYTES = 5


@dataclass(frozen=True)
class FactorizationMachine:
    """A fitted model; ``slot`` maps a term bucket to its row of weights, 0 for terms not learned."""

    bias: float
    slot: np.ndarray
    linear: np.ndarray
    factors: np.ndarray

    def score(self, rows: np.ndarray, buckets: np.ndarray, n_rows: int) -> np.ndarray:
        """Probability of toxicity of rows 0 to ``n_rows`` - 1, given their distinct terms."""
        slot = self.slot[buckets]
        rows, slot = rows[slot > 0], slot[slot > 0]
        return _sigmoid(_margin(self.bias, self.linear, self.factors, rows, slot, n_rows)[0])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _margin(bias, linear, factors, rows, slots, n):
    """Log odds per row, and the factor sums that the gradient needs again."""
    sums = np.stack([np.bincount(rows, factors[slots, f], n) for f in range(factors.shape[1])], 1)
    squares = np.bincount(rows, (factors ** 2).sum(1)[slots], n)
    pairs = 0.5 * ((sums ** 2).sum(1) - squares)
    return bias + np.bincount(rows, linear[slots], n) + pairs, sums


def terms(batch: pa.RecordBatch):
    """For each run of rows of a batch: first row, number of rows, row and bucket of each distinct term."""
    for first, data, offsets in textbytes.slices(batch):
        word, at = textbytes.words(data, offsets)
        row = np.repeat(np.arange(len(at) - 1), np.diff(at))
        stem, _ = textbytes.words(data, offsets, STEM_BYTES)
        both = np.concatenate([word, ~stem]) >> np.uint64(64 - BUCKETS.bit_length() + 1)
        key = np.unique(np.concatenate([row, row]) * BUCKETS + both.astype(np.int64))
        yield first, len(at) - 1, key // BUCKETS, key % BUCKETS


def _term_lists(batches):
    for batch in batches:
        out = []
        for _, n, row, bucket in terms(batch):
            at = np.searchsorted(row, np.arange(n + 1)).astype(np.int32)
            out.append(pa.ListArray.from_arrays(at, pa.array(bucket.astype(np.int32))))
        if out:
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.concat_arrays(out)], ["label", "terms"])


def _telling_terms(texts: DataFrame, min_texts: int, min_deviation: float) -> dict[int, bool]:
    """Terms whose number of toxic texts can't be chance, and whether they have more of them than expected."""
    n, toxic = texts.agg(F.count("*"), F.sum("label")).first()
    share = (toxic or 0) / n if n else 0
    if not 0 < share < 1:
        return {}
    spread = F.sqrt(F.col("texts") * (share * (1 - share)) * (1 - F.col("texts") / n))
    more = F.col("toxic") - F.col("texts") * share
    told = texts.select("label", F.explode("terms").alias("term")).groupBy("term") \
        .agg(F.count("*").alias("texts"), F.sum("label").alias("toxic")) \
        .where((F.col("texts") >= min_texts) & (F.col("texts") < n) & (F.abs(more) >= min_deviation * spread))
    return {term: leaning for term, leaning in told.select("term", more > 0).collect()}


def _known(slot: np.ndarray):
    """Slots of the terms of each text that have one."""
    def run(batches):
        for batch in batches:
            lists = batch.column("terms")
            found = slot[lists.flatten().to_numpy()]
            at = np.concatenate([[0], np.cumsum(found > 0)])[np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), batch.column("terms"), pa.ListArray.from_arrays(at.astype(np.int32), pa.array(found[found > 0]))],
                ["label", "terms", "known"])
    return run


def _with_known(texts: DataFrame, terms: list[int]) -> tuple[np.ndarray, DataFrame]:
    slot = np.zeros(BUCKETS, np.int32)
    slot[terms] = np.arange(1, len(terms) + 1)
    return slot, texts.mapInArrow(_known(slot), "label int, terms array<int>, known array<int>")


def train(labelled: DataFrame, max_rows: int = 20_000, factors: int = 8, min_texts: int = 3,
          min_deviation: float = 3.0, epochs: int = 10, seed: int = 1) -> FactorizationMachine:
    """Fit the model to ``labelled`` (``text``, ``label`` 0 or 1), at most ``max_rows`` rows.

    Terms in fewer than ``min_texts`` texts are not learned, nor those whose number of toxic texts lies
    within ``min_deviation`` standard deviations of what chance gives: a long text has hundreds of
    plain words, whose noise would outweigh the few that matter.  A term that says nothing alone, but does
    among texts with a term that leans towards toxicity, is learned too.  Rows with a null
    label are ignored; without any row every score is 0.
    """
    texts = cut_lineage(labelled.where("label is not null").select("text", F.col("label").cast("int").alias("label"))
                        .limit(max_rows).mapInArrow(_term_lists, "label int, terms array<int>"))
    told = _telling_terms(texts, min_texts, min_deviation)
    beside = _with_known(texts, sorted(t for t, toxic in told.items() if toxic))[1].where(F.size("known") > 0)
    slot, known = _with_known(texts, sorted({*told, *_telling_terms(beside, min_texts, min_deviation)}))
    rows = known.select("label", "known").toArrow().combine_chunks()
    label = rows.column("label").to_numpy().astype(float)
    if not len(label):
        return FactorizationMachine(-30.0, slot, np.zeros(1), np.zeros((1, factors)))
    lists = pa.concat_arrays(rows.column("known").chunks)
    row = np.repeat(np.arange(len(label)), lists.value_lengths().to_numpy())
    return FactorizationMachine(slot=slot, **_fit(row, lists.flatten().to_numpy(), label, slot.max() + 1, factors, epochs, seed))


def _fit(row, term, label, n_terms, n_factors, epochs, seed, batch_rows=256, step=0.1, sparsity=1e-4) -> dict:
    """Minimise the log loss by proximal AdaGrad over mini-batches of rows.

    ``sparsity`` is an L1 penalty, which keeps the weights of uninformative terms at exactly 0.
    """
    rng = np.random.default_rng(seed)
    place = rng.permutation(len(label))
    order = np.argsort(place[row], kind="stable")
    row, term = place[row][order], term[order]
    label = label[np.argsort(place)]
    share = np.clip(label.mean(), 1e-3, 1 - 1e-3)
    bias, linear = float(np.log(share / (1 - share))), np.zeros(n_terms)
    factors = rng.normal(0, 0.01, (n_terms, n_factors))
    seen = [1e-4, np.full(n_terms, 1e-4), np.full(factors.shape, 1e-4)]
    for _ in range(epochs):
        for low in range(0, len(label), batch_rows):
            high = min(low + batch_rows, len(label))
            here = slice(*np.searchsorted(row, [low, high]))
            r, t = row[here] - low, term[here]
            margin, sums = _margin(bias, linear, factors, r, t, high - low)
            error = (_sigmoid(margin) - label[low:high]) / (high - low)
            grads = [error.sum(), np.bincount(t, error[r], n_terms),
                     np.stack([np.bincount(t, error[r] * (sums[r, f] - factors[t, f]), n_terms)
                               for f in range(n_factors)], 1)]
            for total, grad in zip(seen[1:], grads[1:]):
                total += grad ** 2
            seen[0] += grads[0] ** 2
            bias -= step * grads[0] / np.sqrt(seen[0])
            for weights, total, grad in zip((linear, factors), seen[1:], grads[1:]):
                rate = step / np.sqrt(total)
                weights -= rate * grad
                weights[:] = np.sign(weights) * np.maximum(np.abs(weights) - rate * sparsity, 0)
    linear[0], factors[0] = 0, 0
    return {"bias": bias, "linear": linear, "factors": factors}


def score_texts(docs: DataFrame, model: FactorizationMachine, into: str = "score") -> DataFrame:
    """``docs`` (any columns, ``text`` among them) with a score from 0 to 1 added as column ``into``.

    A null or empty text has no terms and gets the score of the bias alone.
    An existing column of that name is replaced.
    """
    docs = docs.drop(into)

    def run(batches):
        for batch in batches:
            scores = [model.score(row, bucket, n) for _, n, row, bucket in terms(batch)]
            if scores:
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(scores))],
                                                 [*batch.schema.names, into])

    return docs.mapInArrow(run, docs.withColumn(into, F.lit(0.0)).schema)


def labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Texts and toxicity labels of at most ``max_rows`` labelled documents, chosen by a hash of the id.

    The chosen labels are few by that bound, so they are broadcast and the texts stay where they are.
    """
    chosen = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("label")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
