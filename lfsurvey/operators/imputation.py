"""Missing labour incomes, filled from comparable persons who reported theirs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lfsurvey.functions.text import clean_income
from lfsurvey.operators.deliveries import LINE_KEYS, STRETCH_KEYS, by_stretch
from lfsurvey.sinks import cut_lineage

LINES_TOGETHER = 100_000


def fill_incomes(persons: DataFrame) -> DataFrame:
    """Line keys, ``income``, ``filled``, ``donor_file`` and ``donor_line`` of every paid worker.

    Workers are comparable if they share survey period, area, sex and activity status.  Those with
    and those without an income are numbered in the order of their lines, and the second are spread evenly
    over the first, so a donor tends to come from nearby lines and none serves much more often than another.
    The numbers come from counts per stretch of lines, so no task has to order a large class of workers.
    """
    alike = [F.coalesce(c.cast("string"), F.lit("")) for c in (F.col("periodo"), F.col("area").try_cast("int"), F.col("p02"), F.col("condact"))]
    income = clean_income("ingrl")
    workers = cut_lineage(persons.where(F.col("condact").isin(1, 2, 3, 4, 6)).select(
        *LINE_KEYS, F.concat_ws(":", *alike).alias("alike"), income.alias("income"), income.isNotNull().alias("reported"),
        F.floor(F.col("line_no") / LINES_TOGETHER).alias("stretch")))

    stretch = ["alike", "reported", "source_file", "stretch"]
    same = Window.partitionBy("alike")
    earlier = Window.partitionBy("alike", "reported").orderBy("source_file", "stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = workers.groupBy(*stretch).agg(F.count("*").alias("n")).select(
        *stretch, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
        F.sum(F.when(F.col("reported"), F.col("n"))).over(same).alias("donors"),
        F.sum(F.when(~F.col("reported"), F.col("n"))).over(same).alias("takers"))
    in_stretch = F.row_number().over(Window.partitionBy(*stretch).orderBy("line_no"))
    numbered = workers.withColumn("number", in_stretch - 1).join(stretches, stretch).withColumn("number", F.col("before") + F.col("number"))

    donors = numbered.where("reported").select("alike", F.col("number").alias("donor"), F.col("income").alias("given"),
                                               F.col("source_file").alias("donor_file"), F.col("line_no").alias("donor_line"))
    donor = F.expr("CAST(number AS DECIMAL(19, 0)) * CAST(donors AS DECIMAL(19, 0)) div takers")
    takers = numbered.where("not reported").withColumn("donor", donor).join(donors, ["alike", "donor"], "left") \
        .select(*LINE_KEYS, F.col("given").alias("income"), F.col("given").isNotNull().alias("filled"), "donor_file", "donor_line")
    return workers.where("reported").select(*LINE_KEYS, "income", F.lit(False).alias("filled"), F.lit(None).cast("string").alias("donor_file"),
                                            F.lit(None).cast("int").alias("donor_line")).union(takers)


def with_incomes(persons: DataFrame, incomes: DataFrame) -> DataFrame:
    """``persons`` with the ``ingrl`` that :func:`fill_incomes` found for paid workers, NULL where it found none.

    Copies of a line are collapsed.  The incomes are dealt to tasks together with the persons and sorted before
    them, so each person finds theirs in the row before, and the many columns of a person move only once.
    """
    found = incomes.select(*LINE_KEYS, F.col("income").alias("ingrl"), F.lit(False).alias("_person"))
    rows = by_stretch(persons.withColumn("_person", F.lit(True)).unionByName(found, allowMissingColumns=True))
    line = Window.partitionBy(*STRETCH_KEYS).orderBy("_person")
    rows = rows.withColumns({"_before": F.lag("_person").over(line), "_income": F.lag("ingrl").over(line)})
    income = F.when(F.col("_before").isNull(), F.col("ingrl")).otherwise(F.col("_income"))
    return rows.where("_person AND NOT coalesce(_before, false)").withColumn("ingrl", income).select(persons.columns)
