"""Near-duplicate vectors: links, and groups of linked vectors, found by walking a graph.

Vectors are dealt to *areas* around centres, each also to every other area whose
border is so near that a partner may lie behind it.  In an area, pieces of
bounded size each get a flat graph: overlapping clusters of the piece are linked
on their own, with robust pruning (a neighbour that a closer one leads to is
left out), and the lists are united.

Every vector then walks the graphs of its area greedily from their medoids towards
itself, and as soon as it meets a partner it spreads over everything within twice
the allowed distance: through pruned neighbours, all partners lie within that reach.
Similarities along the way are exact, so no false link is made.  A sample of vectors is
compared with the whole table; if too many of its links are missing, borders
widen and walks get longer, in the end until they have seen whole graphs.

Copies of one vector count as one until the end, and tasks return sums and one link per
vector, so a group of any size never turns into a list of its pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lfsurvey.llm.components import classes
from lfsurvey.sinks import cut_lineage

SAMPLE_ROWS = 20_000
AREA_ROWS = 32_768
PIECE_ROWS = 4096
CLUSTER_ROWS = 512
NEAREST, RANDOM, DEGREE = 48, 8, 24
QUERIES_AT_ONCE = 256
AUDITED = 1000
SPREAD = 1.2
KEYS = ["dims", "label", "area", "piece"]


def _matrix(vectors) -> np.ndarray:
    flat = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


def _lists(x: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(0, x.size + 1, x.shape[1] or 1, dtype=np.int32), pa.array(x.reshape(-1)))


def _centres(x: np.ndarray, n: int, rounds: int = 5) -> np.ndarray:
    """``n`` or fewer centres of the unit vectors ``x`` by a few rounds of k-means, the same for the same rows."""
    centres = x[np.random.default_rng(3).permutation(len(x))[:n]]
    for _ in range(rounds if len(centres) > 1 else 0):
        nearest = (x @ centres.T - (centres ** 2).sum(1) / 2).argmax(1)
        size = np.bincount(nearest, minlength=len(centres))
        centres = np.stack([np.bincount(nearest, column, len(centres)) for column in x.T], 1)[size > 0] / size[size > 0, None]
    return centres


# ---------------------------------------------------------------- the graph of one piece

def _pruned(x: np.ndarray, rng) -> tuple[np.ndarray, np.ndarray]:
    """Robust-pruned links (from, to) between the rows of one cluster."""
    n, rows = len(x), np.arange(len(x))
    if n < 2:
        return rows[:0], rows[:0]
    close = x @ x.T
    close[rows, rows] = -np.inf
    k = min(NEAREST, n - 1)
    near = np.argpartition(-close, k - 1, axis=1)[:, :k]
    far = rng.integers(0, n, (n, RANDOM))
    one = np.concatenate([near, far], 1)
    one = np.take_along_axis(one, np.argsort(-np.take_along_axis(close, one, 1), axis=1, kind="stable"), 1)
    distance = 2 - 2 * np.take_along_axis(close, one, 1)
    open_ = np.isfinite(distance)
    chosen = np.zeros(one.shape, bool)
    for place in range(one.shape[1]):
        chosen[:, place] = open_[:, place] & (chosen.sum(1) < DEGREE)
        picked = np.flatnonzero(chosen[:, place])
        to_others = 2 - 2 * close[one[picked, place, None], one[picked]]
        to_others[one[picked, place, None] == one[picked]] = 0
        open_[picked] &= SPREAD ** 2 * to_others > distance[picked]
    return np.nonzero(chosen)[0], one[chosen]


def _graph(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbours of each row (offsets, then their rows) and the medoids to start from."""
    rng = np.random.default_rng(len(x))
    centres = _centres(x, -(-len(x) // CLUSTER_ROWS))
    fit = x @ centres.T - (centres ** 2).sum(1) / 2
    member = np.argsort(-fit, axis=1)[:, :2]  # each row belongs to its two nearest clusters
    links = [np.zeros((2, 0), np.int64)]
    for cluster in range(len(centres)):
        own = np.flatnonzero((member == cluster).any(1))
        a, b = _pruned(x[own], rng)
        links.append(np.stack([own[a], own[b]]))
    a, b = np.concatenate(links, 1)
    pair = np.unique(np.concatenate([a * len(x) + b, b * len(x) + a]))
    return np.searchsorted(pair, np.arange(len(x) + 1) * len(x)), pair % len(x), np.unique(fit.argmax(0))


def _build(piece: pa.Table) -> pa.Table:
    piece = piece.sort_by("id")
    offsets, neighbours, medoids = _graph(_matrix(piece["vector"]))
    starts = np.zeros(len(piece), bool)
    starts[medoids] = True
    return piece.append_column("neighbours", pa.ListArray.from_arrays(offsets.astype(np.int32), pa.array(neighbours.astype(np.int32)))) \
        .append_column("medoid", pa.array(starts))


# ---------------------------------------------------------------- the search

def _walk(x, offsets, neighbours, medoids, queries, own, near, steps):
    """Similarity of each query to the rows it met, -inf elsewhere; ``own`` is the query's row among them or -1."""
    met = np.full((len(queries), len(x)), -np.inf)
    done = np.zeros(met.shape, bool)

    def meet(q, row):
        new = np.zeros(met.size, bool)
        new[q * len(x) + row] = True
        new = np.flatnonzero(new & np.isinf(met.reshape(-1)))
        for part in np.array_split(new, len(new) // 65_536 + 1):
            q, row = part // len(x), part % len(x)
            met[q, row] = np.einsum("ij,ij->i", queries[q], x[row])

    def expand(q, row):
        done[q, row] = True
        size = offsets[row + 1] - offsets[row]
        at = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + np.repeat(offsets[row], size)
        meet(np.repeat(q, size), neighbours[at])

    every = np.arange(len(queries))
    meet(np.repeat(every, len(medoids)), np.tile(medoids, len(queries)))
    walking = every
    for _ in range(steps):
        walking = walking[met[walking].max(1) < near]
        ahead = np.where(done[walking], -np.inf, met[walking])
        best = ahead.argmax(1)
        more = np.isfinite(ahead[np.arange(len(walking)), best])
        walking = walking[more]
        if not len(walking):
            break
        expand(walking, best[more])
    # a walk that missed its own row goes on from there
    lost = np.flatnonzero((own >= 0) & np.isinf(met[every, own]))
    meet(lost, own[lost])
    while len(found := np.flatnonzero((met >= near) & ~done)):
        for part in np.array_split(found, len(found) // 16_384 + 1):
            expand(part // len(x), part % len(x))
    return met


def _roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest member of each node's group, given links between nodes 0 to ``n`` - 1."""
    root = np.arange(n)
    while True:
        low, new = np.minimum(root[a], root[b]), root.copy()
        for side in (a, b, root[a], root[b]):
            np.minimum.at(new, side, low)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def _search(threshold: float, steps: int):
    near = 4 * threshold - 3  # the cosine at twice the distance

    def run(graph: pa.Table, asking: pa.Table) -> pa.Table:
        if not len(graph) or not len(asking):
            return pa.table([pa.array([], pa.int64())] * 3, ["id", "links", "root"])
        graph = graph.sort_by("id")
        x, queries = _matrix(graph["vector"]), _matrix(asking["vector"])
        lists = graph["neighbours"].combine_chunks()
        offsets = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
        neighbours, medoids = lists.flatten().to_numpy(), np.flatnonzero(graph["medoid"].to_numpy())
        ids, names, copies = graph["id"].to_numpy(), asking["id"].to_numpy(), graph["copies"].to_numpy()
        own = np.minimum(np.searchsorted(ids, names), len(ids) - 1)
        own = np.where(ids[own] == names, own, -1)
        links, node = np.zeros(len(names), np.int64), np.unique(np.concatenate([ids, names]))
        root = np.arange(len(node))
        for low in range(0, len(names), QUERIES_AT_ONCE):
            part = slice(low, low + QUERIES_AT_ONCE)
            met = _walk(x, offsets, neighbours, medoids, queries[part], own[part], near, steps)
            q, row = np.nonzero(met >= threshold)
            q, row = q[row != own[part][q]], row[row != own[part][q]]
            links[part] = np.bincount(q, copies[row], len(met)).astype(np.int64)
            a, b = np.searchsorted(node, names[part][q]), np.searchsorted(node, ids[row])
            root = _roots(np.concatenate([np.arange(len(node)), a]), np.concatenate([root, b]), len(node))
        total = np.zeros(len(node), np.int64)
        total[np.searchsorted(node, names)] = links
        return pa.table([node, total, node[root]], ["id", "links", "root"])
    return run


# ---------------------------------------------------------------- on the whole table

def _assign(centres: dict[int, np.ndarray], margin: float):
    """Each vector once in its own area and once in each other whose border is within ``margin``."""
    def run(batches):
        for batch in (b.slice(at, 1024) for b in batches for at in range(0, b.num_rows, 1024)):
            dims = batch.column("dims").to_numpy()
            for d in np.unique(dims):
                part = batch.filter(pa.array(dims == d))
                x, c = _matrix(part.column("vector")), centres[int(d)]
                x = x / np.linalg.norm(x, axis=1, keepdims=True)
                fit = x @ c.T - (c ** 2).sum(1) / 2
                home = fit.argmax(1)
                apart = np.linalg.norm(c[home][:, None] - c[None], axis=2)
                row, area = np.nonzero(fit.max(1)[:, None] - fit <= margin * apart)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(n).take(pa.array(row)) for n in ("dims", "label", "id", "copies")), _lists(x[row]),
                     pa.array(area.astype(np.int32)), pa.array(area == home[row])],
                    ["dims", "label", "id", "copies", "vector", "area", "home"])
    return run


def _links(vectors: DataFrame, centres: dict, threshold: float, margin: float, steps: int) -> DataFrame:
    """``id``, ``links`` and ``root``, another vector of its group, for each vector and area that it is in."""
    dealt = cut_lineage(vectors.mapInArrow(_assign(centres, margin),
                                           "dims int, label long, id long, copies long, vector array<double>, area int, home boolean"))
    pieces = dealt.groupBy("dims", "label", "area").agg(F.ceil(F.count("*") / PIECE_ROWS).cast("int").alias("pieces"))
    dealt = dealt.join(pieces, ["dims", "label", "area"]).withColumn("piece", F.pmod(F.xxhash64("id"), "pieces").cast("int"))
    schema = "dims int, label long, area int, piece int, pieces int, id long, copies long, vector array<double>"
    graph = cut_lineage(dealt.select("dims", "label", "area", "piece", "pieces", "id", "copies", "vector").groupBy(*KEYS)
                        .applyInArrow(_build, schema + ", neighbours array<int>, medoid boolean"))
    # every piece of an area's vectors searches the graph of every piece
    every = F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))
    asking = dealt.where("home").withColumnRenamed("piece", "asker").withColumn("piece", every)
    return graph.withColumn("asker", every).groupBy(*KEYS, "asker").cogroup(asking.groupBy(*KEYS, "asker")) \
        .applyInArrow(_search(threshold, steps), "id long, links long, root long")


def _partners(sample: pa.Table, threshold: float):
    """How many vectors of each batch each sampled vector is linked to, by comparing them all."""
    def run(batches):
        for batch in batches:
            for d, label in {*zip(sample["dims"].to_pylist(), sample["label"].to_pylist())}:
                some = sample.filter((pc.field("dims") == d) & (pc.field("label") == label))
                rows = batch.filter((pc.field("dims") == d) & (pc.field("label") == label))
                if rows.num_rows:
                    x, y = _matrix(some["vector"]), _matrix(rows.column("vector"))
                    x, y = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in (x, y))
                    same = some["id"].to_numpy()[:, None] == rows.column("id").to_numpy()
                    linked = ((x @ y.T >= threshold) & ~same) @ rows.column("copies").to_numpy()
                    yield pa.RecordBatch.from_arrays([some["id"].combine_chunks(), pa.array(linked)], ["id", "partners"])
    return run


def recall(vectors: DataFrame, found: DataFrame, threshold: float) -> float:
    """Share of the links of ``AUDITED`` vectors, chosen by a hash, that ``found`` (``id``, ``links``) holds."""
    sample = vectors.orderBy(F.xxhash64("id", F.lit(1)), "id").limit(AUDITED).toArrow()
    true = vectors.mapInArrow(_partners(sample, threshold), "id long, partners long").groupBy("id").agg(F.sum("partners").alias("partners"))
    row = true.join(found, "id", "left").agg(F.sum("partners"), F.sum(F.least("links", "partners"))).first()
    return (row[1] or 0) / row[0] if row[0] else 1.0


def near_duplicate_vectors(table: DataFrame, threshold: float = 0.98, least_recall: float = 0.99) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each vector of ``table``.

    ``table`` holds ``vec_id``, ``embedding`` and ``label``; other columns are
    ignored.  Vectors of one label whose cosine is at least ``threshold`` are
    linked; ``component_id`` is the smallest ``vec_id`` that links lead to, and ``kept``
    marks the vectors that bear it.  Null, empty and zero vectors, those with a null or
    a number that isn't finite, and those without a label have no links.  Rows
    without an id are left out; of rows that repeat an id the one with the smallest
    label, then vector, counts.  Vectors of different lengths are never linked.

    Centres are fitted to at most ``SAMPLE_ROWS`` vectors; all vectors are searched.
    The search is repeated with a wider reach while it finds less than ``least_recall``
    of the links of a sample.
    """
    numbers = F.transform("embedding", lambda x: x.cast("double"))
    usable = F.col("label").isNotNull() & (F.size("embedding") > 0) & F.exists("embedding", lambda x: x != 0) \
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = cut_lineage(table.where("vec_id is not null").groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min(F.when(usable, F.struct(F.col("label").cast("long").alias("label"), numbers.alias("vector")))).alias("row")))
    vectors = rows.where("row is not null").groupBy("row").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    vectors = cut_lineage(vectors.select(F.size("row.vector").alias("dims"), "row.label", "id", "copies", "row.vector"))

    centres, reach = {}, float(np.sqrt(2 - 2 * threshold))
    for dims, n in vectors.groupBy("dims").count().collect():
        sample = _matrix(vectors.where(F.col("dims") == dims).orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS)
                         .select("vector").toArrow()["vector"])
        centres[dims] = _centres(sample / np.linalg.norm(sample, axis=1, keepdims=True), min(-(-n // AREA_ROWS), SAMPLE_ROWS // 16))
    # two vectors this far apart rarely differ by more than this share of it in the direction of a border
    margin, steps = reach * min(1.0, 4 / np.sqrt(max(centres, default=1))), 48
    while True:
        found = cut_lineage(_links(vectors, centres, threshold, margin, steps))
        links = found.groupBy("id").agg(F.sum("links").alias("links"))
        if margin >= reach and steps >= PIECE_ROWS or recall(vectors, links, threshold) >= least_recall:
            break
        margin, steps = min(2 * margin, reach), 4 * steps

    group = classes(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    of_vector = vectors.join(links, "id", "left").join(group.withColumnRenamed("node", "id"), "id", "left") \
        .select(F.struct("label", "vector").alias("row"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("class", "id").alias("component_id"))
    own = F.coalesce("component_id", "vec_id")
    return rows.join(of_vector, "row", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), own.alias("component_id"), (own == F.col("vec_id")).alias("kept"))
