"""Hard negatives on small tables made up here, against a plain search of all windows."""

import math
import random

from pyspark.sql import functions as F

from lfsurvey.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string, place int"


def plain(rows, is_anchor, positives=5, keep=3):
    whole = {}
    for i, v, label, *_ in rows:
        if i is not None and v and label is not None and all(x is not None and math.isfinite(x) for x in v):
            row = (label, [math.floor(256 * x) for x in v])
            whole[i] = min(whole.get(i, row), row)
    out = []
    for a, (label, v) in whole.items():
        if not is_anchor(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, (other, w) in whole.items()
                        if i != a and len(w) == len(v))
        for p, positive, _ in [s for s in scored if s[2] == label][:positives]:
            window = [s for s in scored if s[2] != label and 50 * -p <= 100 * -s[0] <= 95 * -p][:keep]
            out += [(a, positive, n + 1, i, -p, -s) for n, (s, i, _) in enumerate(window)]
    return sorted(out)


def made_up_rows(seed, n):
    rng = random.Random(seed)
    centres = [[rng.choice([0.0, 0.25, 0.5, -0.25]) for _ in range(6)] for _ in range(8)]
    rows = [(i, [x + rng.choice([0, 0, 0.125]) for x in rng.choice(centres)], rng.randrange(3), "mine", i) for i in range(n)]
    odd = [(n, None, 1, None, 0), (n + 1, [0.5] * 6, None, None, 0), (n + 2, [0.5, None] * 3, 1, None, 0), (n + 3, [], 1, None, 0),
           (n + 4, [float("nan")] * 6, 1, None, 0), (n + 5, [float("inf")] * 6, 1, None, 0), (None, [0.5] * 6, 1, None, 0),
           (n + 6, [0.5] * 7, 1, None, 0), (0, [0.5] * 6, 2, None, 0)]
    return rows + odd + rows[:9]


def test_every_window_gets_its_best_rows(spark, monkeypatch):
    monkeypatch.setattr(negatives, "ANCHORS_AT_ONCE", 20)  # several blocks of each side
    monkeypatch.setattr(negatives, "ROWS_AT_ONCE", 60)
    rows = made_up_rows(3, 200)
    out = negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 3 == 0)
    assert sorted(map(tuple, out.collect())) == plain(rows, lambda i: i % 3 == 0)


def test_tables_without_anchors_or_rows_give_nothing(spark):
    table = spark.createDataFrame(made_up_rows(4, 12), SCHEMA)
    assert negatives.hard_negatives(table, F.lit(False)).count() == 0
    assert negatives.hard_negatives(table.limit(0), F.lit(True)).count() == 0
