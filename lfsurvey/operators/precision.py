"""Sampling errors of the labour rates, from the survey's strata and sampling units.

A rate is a ratio of two weighted sums.  Its variance follows from how much each
sampling unit (``upm``) pulls the ratio away, compared with the other units
of its stratum; units without anybody in the group pull with 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lfsurvey.operators.indicators import view_rates
from lfsurvey.sinks import cut_lineage

PERIOD = ["anio", "periodo_num"]


def rate_precision(persons: DataFrame) -> DataFrame:
    """``rate``, ``std_error`` and ``cv`` per year, month, area and labour rate.

    ``persons`` are typed persons with ``anio``, ``periodo_num`` and ``area``.  Those without
    weight, stratum or unit don't count.  A stratum with a single unit adds no variance.  All
    three values are NULL where nobody is in the rate's denominator.
    """
    sampled = F.col("fexp").isNotNull() & F.col("estrato").isNotNull() & F.col("upm").isNotNull()
    weight = lambda test: F.sum(F.when(sampled & test, F.col("fexp")).otherwise(0.0))
    sums = [F.struct(F.lit(name).alias("indicator"), weight(n).alias("x"), weight(d).alias("y")) for name, (n, d) in view_rates().items()]
    # one small row per unit and group leaves each task; everything below works on those
    units = cut_lineage(persons.groupBy(*PERIOD, "area", "estrato", "upm").agg(F.max(sampled).alias("sampled"), F.array(*sums).alias("sums")))

    keys = [*PERIOD, "place", "indicator"]
    place = F.coalesce(F.col("area").cast("string"), F.lit("")).alias("place")  # a NULL area is a group of its own
    each = units.select(*PERIOD, place, "area", "estrato", "upm", "sampled", F.explode("sums").alias("s")) \
        .select(*PERIOD, "place", "area", "estrato", "upm", "sampled", "s.*")
    totals = each.groupBy(*keys).agg(F.first("area").alias("area"), F.sum("x").alias("X"), F.nullif(F.sum("y"), F.lit(0.0)).alias("Y"))
    size = units.where("sampled").groupBy(*PERIOD, "estrato").agg(F.count_distinct("upm").alias("m"))
    pull = 100 * (F.col("x") - F.col("y") * F.col("ratio")) / F.col("Y_all")
    strata = each.where("sampled").join(totals.select(*keys, F.col("Y").alias("Y_all"), (F.col("X") / F.col("Y")).alias("ratio")), keys) \
        .groupBy(*keys, "estrato").agg(F.count("*").alias("k"), F.avg(pull).alias("mean"), F.var_pop(pull).alias("spread")) \
        .join(size, [*PERIOD, "estrato"])
    # squared distances from the stratum's mean, with m - k units at 0
    squares = F.col("k") * (F.col("spread") + F.col("mean") ** 2 * (1 - F.col("k") / F.col("m")))
    variance = strata.groupBy(*keys).agg(F.sum(F.when(F.col("m") == 1, 0.0).otherwise(squares * F.try_divide("m", F.col("m") - 1))).alias("variance"))
    rate = 100 * F.col("X") / F.col("Y")
    error = F.when(F.col("Y").isNotNull(), F.sqrt(F.greatest("variance", F.lit(0.0))))
    return totals.join(variance, keys, "left").select(
        *PERIOD, "area", "indicator", rate.alias("rate"), F.round(error, 6).alias("std_error"),
        F.round(F.try_divide(100 * error, F.nullif(rate, F.lit(0.0))), 6).alias("cv"))
