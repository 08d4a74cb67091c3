"""Connected components of a graph given as links, by repeated DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lfsurvey.sinks import cut_lineage


def _roots(links: DataFrame) -> DataFrame:
    """``node`` and ``class`` of every node of ``links``: where it ends when each node points at its smallest neighbour."""
    now = cut_lineage(links.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("class")))
    while True:
        above = now.select(F.col("node").alias("class"), F.col("class").alias("root"))
        new = cut_lineage(now.join(above, "class").select("node", F.col("root").alias("class"), (F.col("root") != F.col("class")).alias("moved")))
        now = new.select("node", "class")
        if not new.where("moved").limit(1).count():
            return now


def classes(links: DataFrame) -> DataFrame:
    """``node`` and ``class``, the smallest node connected to it, for every node of ``links`` (``a``, ``b``).

    Each round joins every node to the end of its way along smallest neighbours and
    goes on with the links between such ends, at most half as many nodes.  Following a
    way doubles the steps each time, so long chains take few rounds too.  Each round
    is saved to the shared folder; the driver sees one number.
    """
    ways = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    left = cut_lineage(links.where("a != b").select(F.inline(ways)).distinct())
    found = _roots(left)
    now = found
    while True:
        one, other = now.toDF("a", "class_a"), now.toDF("b", "class_b")
        left = cut_lineage(left.join(one, "a").join(other, "b").where("class_a != class_b")
                           .select(F.col("class_a").alias("a"), F.col("class_b").alias("b")).distinct())
        if not left.limit(1).count():
            return found
        now = _roots(left)
        found = cut_lineage(found.join(now.toDF("class", "root"), "class", "left").select("node", F.coalesce("root", "class").alias("class")))
