"""The rotating panel: the same persons in a survey period and three months later.

All rows of a person are brought together once; a window over the survey months
then looks three months ahead, so no table is joined with itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FOLLOW_UP_MONTHS = 3


def _months(persons: DataFrame) -> DataFrame:
    """Persons with an id, all rows of one in one task, and ``month`` counted through the years (NULL unless it is 1 to 12)."""
    month = F.when(F.col("periodo_num").between(1, 12), F.col("anio") * 12 + F.col("periodo_num"))
    return persons.where("id_persona is not null").withColumn("month", month).repartition("id_persona")


def _later(value: str):
    ahead = Window.partitionBy("id_persona").orderBy("month").rangeBetween(FOLLOW_UP_MONTHS, FOLLOW_UP_MONTHS)
    return F.max(value).over(ahead)


def status_flows(persons: DataFrame) -> DataFrame:
    """How many people moved between activity statuses within three months.

    ``persons`` are typed persons with ``anio`` and ``periodo_num``.  Of several rows of a person in a period the
    first by file and line counts; persons not found three months later are left out.
    """
    c = F.col("condact")
    status = F.when(c.between(1, 6), "employed").when(c.between(7, 8), "unemployed").when(c == 9, "inactive").otherwise("none")
    one = _months(persons).where("month is not null").groupBy("id_persona", "month", "anio", "periodo_num") \
        .agg(F.min(F.struct("source_file", "line_no", status.alias("status"), "fexp")).alias("p")) \
        .select("id_persona", "month", "anio", "periodo_num", F.col("p.status").alias("from_status"), "p.fexp")
    moved = one.withColumn("to_status", _later("from_status")).where("to_status is not null")
    flows = moved.groupBy("anio", "periodo_num", "from_status", "to_status").agg(F.count("*").alias("persons"), F.sum("fexp").alias("population"))
    everyone = F.sum("population").over(Window.partitionBy("anio", "periodo_num", "from_status"))
    return flows.withColumn("rate", F.try_divide(100 * F.col("population"), everyone))


def attrition(persons: DataFrame) -> DataFrame:
    """How many persons of each year, month and area are found again three months later, in whatever area.

    ``found`` and ``attrition_pct`` are NULL where the later period has no persons at all.
    """
    seen = _months(persons).groupBy("id_persona", "month", "anio", "periodo_num", "area").agg(F.lit(1).alias("here"))
    # NULL months are peers of each other in the window, but they have no later period
    again = seen.withColumn("again", F.when(F.col("month").isNotNull(), _later("here")))
    groups = again.groupBy("month", "anio", "periodo_num", "area").agg(F.count("*").alias("persons"), F.count("again").alias("found"))
    followed = groups.select((F.col("month") - FOLLOW_UP_MONTHS).alias("month"), F.lit(True).alias("followed")).where("month is not null").distinct()
    return groups.join(followed, "month", "left").select(
        "anio", "periodo_num", "area", "persons", F.when(F.col("followed"), F.col("found")).alias("found"),
        F.when(F.col("followed"), 100 * (F.col("persons") - F.col("found")) / F.col("persons")).alias("attrition_pct"))
