"""Mix sources to target weights, by a token budget handed down a tree.

The tree's levels are columns, such as domain, language and source.  Each node
splits its budget among its children by weight.  A child can't take more tokens
than its leaves hold over ``max_epochs`` passes; what it leaves over goes to its
siblings first, and only when a whole branch is short to the branches beside it.

A leaf with budget for two and a half passes gives every document twice and, in
the third pass, the documents that come first in an order seeded by that pass.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lfsurvey.sinks import cut_lineage

ROWS_PER_PART = 4096


def token_count(text: str = "text") -> Column:
    """Tokens between white space; a null or blank text has none."""
    words = F.trim(F.coalesce(text, F.lit("")))
    return F.when(words == "", 0).otherwise(F.size(F.split(words, r"\s+"))).cast("long")


def _weight(level: str, weights: Mapping[str, Mapping[str, float]]) -> Column:
    out = F.lit(1.0)
    for value, weight in weights.get(level, {}).items():
        out = F.when(F.col(level) == value, float(weight)).otherwise(out)
    return out


def _hand_down(nodes: DataFrame, parents: Sequence[str], level: str, weight: Column) -> DataFrame:
    """Split ``budget`` of each parent among its children (``capacity`` each) in proportion to weight.

    Children are taken in order of capacity per weight: those that the common
    rate would overfill get their capacity, and the rest share what remains.
    Children without a positive weight are left out.
    """
    of_parent = Window.partitionBy(*parents) if parents else Window.partitionBy(F.lit(0))
    before = of_parent.orderBy("fill", level).rowsBetween(Window.unboundedPreceding, -1)
    rated = nodes.withColumn("weight", weight).where("weight > 0").withColumn("fill", F.col("capacity") / F.col("weight")) \
        .withColumn("rate", F.try_divide(F.col("budget") - F.coalesce(F.sum("capacity").over(before), F.lit(0.0)),
                                         F.sum("weight").over(of_parent) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))) \
        .withColumn("open", F.col("fill") > F.col("rate"))
    rate = F.min(F.when(F.col("open"), F.struct("fill", level, "rate"))).over(of_parent)["rate"]
    share = F.when(rate.isNull() | (F.col("fill") <= rate), F.col("capacity")).otherwise(F.col("weight") * rate)
    return rated.withColumn("budget", share).drop("weight", "fill", "rate", "open")


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], budget: float,
                 weights: Mapping[str, Mapping[str, float]], max_epochs: int) -> DataFrame:
    """``leaves`` (the levels and ``tokens``) with ``budget``, the tokens each is to give."""
    out = None
    for depth, level in enumerate(levels, 1):
        nodes = leaves.groupBy(*levels[:depth]).agg((F.sum("tokens") * max_epochs).cast("double").alias("capacity"))
        if out is None:
            nodes = nodes.withColumn("budget", F.lit(float(budget)))
        else:
            parent = out.select(*[F.col(c).alias(f"p_{c}") for c in levels[:depth - 1]], "budget")
            nodes = nodes.join(parent, [F.col(c) == F.col(f"p_{c}") for c in levels[:depth - 1]]) \
                .drop(*[f"p_{c}" for c in levels[:depth - 1]])
        out = _hand_down(nodes, levels[:depth - 1], level, _weight(level, weights))
    return leaves.join(out.drop("capacity"), list(levels))


def mix(docs: DataFrame, levels: Mapping[str, Column], weights: Mapping[str, Mapping[str, float]],
        budget: int | None = None, max_epochs: int = 3, seed: int = 1) -> DataFrame:
    """Copies of ``docs`` rows that fill the token budget, with ``tokens`` and ``epoch`` (from 0) added.

    ``levels`` names the tree's columns from the top and how to compute them; a
    null is the value "unknown".  A value without a weight has weight 1, and one of
    weight 0 is left out.  The budget defaults to the tokens there are.  Documents
    without tokens cost nothing and come once.  Columns of ``docs`` named ``tokens``
    or ``epoch`` are replaced.  The texts are read twice and never moved.
    """
    names = [f"_{n}" for n in levels]
    kept = [c for c in docs.columns if c not in ("tokens", "epoch")]
    placed = docs.select(F.struct(*[docs[c] for c in kept]).alias("row"), F.col("doc_id").alias("id"), token_count().alias("tokens"),
                         *[F.coalesce(c.cast("string"), F.lit("unknown")).alias(f"_{n}") for n, c in levels.items()])
    rows = cut_lineage(placed.select(*names, "id", "tokens"))
    leaves = cut_lineage(rows.groupBy(*names).agg(F.sum("tokens").alias("tokens"), F.count("*").alias("n")))
    everything, n = leaves.agg(F.sum("tokens"), F.sum("n")).first()
    leaves = leaves.drop("n")
    budget = (everything or 0) if budget is None else budget
    shares = leaf_budgets(leaves, names, budget, {f"_{n}": w for n, w in weights.items()}, max_epochs)
    passes = F.coalesce(F.floor(F.try_divide("budget", "tokens") + 1e-9), F.lit(0))
    shares = cut_lineage(shares.withColumn("passes", passes)
                         .withColumn("left", F.greatest(F.col("budget") - F.col("passes") * F.col("tokens"), F.lit(0.0)))
                         .drop("tokens", "budget"))

    # the last pass's prefix: sum tokens by the first bits of the order, then look into one part per leaf
    order = F.xxhash64("id", F.lit(seed), "passes")
    bits = ((n or 0) // ROWS_PER_PART).bit_length()
    ordered = rows.join(shares, names).withColumn("order", order) \
        .withColumn("part", F.shiftright("order", 64 - bits) if bits else F.lit(0))
    so_far = Window.partitionBy(*names).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    crossed = ordered.groupBy(*names, "part").agg(F.sum("tokens").alias("n"), F.first("left").alias("left")) \
        .withColumn("before", F.coalesce(F.sum("n").over(so_far), F.lit(0))) \
        .where((F.col("before") <= F.col("left")) & (F.col("before") + F.col("n") > F.col("left"))) \
        .select(*names, "part", "before")
    running = Window.partitionBy(*names, "part").orderBy("order").rangeBetween(Window.unboundedPreceding, 0)
    cut = ordered.join(crossed, [*names, "part"]) \
        .withColumn("total", F.col("before") + F.sum("tokens").over(running)) \
        .where(F.col("total") > F.col("left")).groupBy(*names).agg(F.min("order").alias("cut"))
    plan = cut_lineage(shares.join(cut, names, "left").select(*names, "passes", "cut"))

    copies = F.when(F.col("tokens") == 0, 1).otherwise(
        F.col("passes") + F.when(F.xxhash64("id", F.lit(seed), "passes") < F.col("cut"), 1).otherwise(0))
    return placed.join(plan, names).withColumn("copies", copies.cast("int")).where("copies > 0") \
        .select("row.*", "tokens", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("epoch"))
