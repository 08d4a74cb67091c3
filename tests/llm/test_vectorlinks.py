"""Near-duplicate vectors of small tables made up here, against all pairs compared."""

import numpy as np

from lfsurvey.llm import vectorlinks

SCHEMA = "vec_id long, embedding array<double>, label int, area string, copies int"


def plain(rows, threshold=0.98):
    usable = {}
    for i, v, label, *_ in rows:
        if i is not None and v and label is not None and all(x is not None and np.isfinite(x) for x in v) and any(v):
            usable[i] = min(usable.get(i, (label, v)), (label, v))
    out = {i: [0, i] for i, *_ in rows if i is not None}
    unit = {i: np.array(v) / np.linalg.norm(v) for i, (_, v) in usable.items()}
    pairs = [(a, b) for a in usable for b in usable if a != b and usable[a][0] == usable[b][0]
             and len(unit[a]) == len(unit[b]) and unit[a] @ unit[b] >= threshold]
    for a, _ in pairs:
        out[a][0] += 1
    moved = True
    while moved:
        moved = False
        for a, b in pairs:
            if out[b][1] < out[a][1]:
                out[a][1], moved = out[b][1], True
    return {i: (n, c, i == c) for i, (n, c) in out.items()}


def made_up_rows(n=700, dims=16):
    rng = np.random.default_rng(2)
    seeds = rng.normal(size=(n // 4, dims))
    crowd = np.concatenate([np.zeros(n // 4, int), rng.integers(0, len(seeds), n - n // 4)])  # a quarter near one vector
    x = seeds[crowd] + rng.normal(size=(n, dims)) * rng.choice([0, 0.05, 0.15], (n, 1))
    rows = [(i, [float(c) for c in v * (1 + i % 3)], i % 2, "mine", i) for i, v in enumerate(x)]
    odd = [None, [], [0.0] * dims, [None] * dims, [float("nan")] * dims, [float("inf")] * dims, rows[0][1] + [1.0]]
    return rows + [(n + i, v, 0, None, None) for i, v in enumerate(odd)] + [(n + 20, rows[0][1], None, None, None),
                                                                         (None, rows[0][1], 0, None, None)] + rows[:30]


def found(spark, rows):
    out = vectorlinks.near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(out) == len({r.vec_id for r in out})
    return {r.vec_id: (r.n_links, r.component_id, r.kept) for r in out}


def test_links_and_groups_match_all_pairs(spark):
    rows = made_up_rows()
    assert found(spark, rows) == plain(rows)


def test_areas_and_pieces_lose_nearly_no_link(spark, monkeypatch):
    monkeypatch.setattr(vectorlinks, "AREA_ROWS", 150)
    monkeypatch.setattr(vectorlinks, "PIECE_ROWS", 60)
    monkeypatch.setattr(vectorlinks, "CLUSTER_ROWS", 25)
    monkeypatch.setattr(vectorlinks, "QUERIES_AT_ONCE", 32)
    rows = made_up_rows()
    got, expected = found(spark, rows), plain(rows)
    assert got.keys() == expected.keys() and all(got[i][0] <= expected[i][0] for i in got)
    assert sum(g[0] for g in got.values()) >= 0.99 * sum(e[0] for e in expected.values())
    assert sum(got[i][1] == expected[i][1] for i in got) >= 0.99 * len(got)


def test_tables_without_links(spark):
    assert found(spark, []) == {}
    assert found(spark, [(3, None, 1, None, None)]) == {3: (0, 3, True)}
