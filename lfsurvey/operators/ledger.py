"""Delivery bookkeeping: ledger status, delivery history, late arrivals and reject counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lfsurvey.functions import text as tx
from lfsurvey.operators import loading as ld

DAY_SECONDS = 86400


def ledger_latest_status(ledger: DataFrame) -> DataFrame:
    """Per ledger file: attempts, latest status (ties: the status that sorts first) and whether it ever loaded."""
    latest = F.min(F.struct((-F.unix_micros("recorded_at")).alias("k"), "status", "recorded_at"))
    return ledger.groupBy("dataset", "source_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        latest.alias("_l"),
        F.bool_or(F.col("status") == "loaded").alias("ever_loaded"),
    ).select("dataset", "source_id", "attempts", F.col("_l.status").alias("status"),
             F.col("_l.recorded_at").alias("recorded_at"), "ever_loaded")


def reject_reason_counts(person_raw: DataFrame, dwelling_raw: DataFrame) -> DataFrame:
    """Rejected lines per dataset, file and reason, with the first such line."""
    rejects = ld.person_rejects(person_raw).select(F.lit("persona").alias("dataset"), "source_file",
                                                   "reason", "line_no") \
        .unionByName(ld.dwelling_rejects(dwelling_raw).select(
            F.lit("vivienda").alias("dataset"), "source_file", "reason", "line_no"))
    return rejects.groupBy("dataset", "source_file", "reason").agg(
        F.count(F.lit(1)).alias("n_lines"), F.min("line_no").alias("first_line"))


def _deliveries(rows: DataFrame, dataset: str) -> DataFrame:
    return rows.select(F.lit(dataset).alias("dataset"), "source_file", "file_modified").distinct()


def late_deliveries(person_raw: DataFrame, dwelling_raw: DataFrame, lag_days: int = 90) -> DataFrame:
    """Deliveries landing more than ``lag_days`` after the month that follows their survey period.

    The period is the first year-month token of the file name; dwelling files
    need no 'persona' in the name.
    """
    d = _deliveries(person_raw, "persona").unionByName(_deliveries(dwelling_raw, "vivienda"))
    year, month = tx.period_token(F.col("source_file"))
    named = F.when(F.col("dataset") == "persona", F.lower("source_file").contains("persona")).otherwise(True)
    d = d.select("*", year.alias("year"), month.alias("month")).filter(
        named & F.col("month").between(1, 12))
    start = F.make_timestamp(
        F.when(F.col("month") == 12, F.col("year") + 1).otherwise(F.col("year")),
        F.when(F.col("month") == 12, F.lit(1)).otherwise(F.col("month") + 1),
        F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    secs = F.unix_micros("file_modified") - F.unix_micros(start)
    return d.select("*", secs.alias("_us")).filter(
        F.col("_us") > F.lit(lag_days * DAY_SECONDS * 1_000_000)).select(
        "dataset", "source_file", "file_modified", "year", "month",
        F.floor(F.col("_us") / F.lit(DAY_SECONDS * 1_000_000)).cast("int").alias("days_late"))


def _digest(cells: list[str]) -> list[Column]:
    """Two numbers, 120 bits in all, that differ if any of the text ``cells`` does; NULL and empty text are different."""
    each = [F.coalesce(F.concat(F.length(c).cast("string"), F.lit(":"), F.col(c)), F.lit("-")) for c in cells]
    digits = F.sha2(F.concat(*each), 256)
    return [F.conv(F.substring(digits, at, 15), 16, 10).cast("long") for at in (1, 16)]


def _versions(rows: DataFrame, dataset: str, cells: list[str]) -> DataFrame:
    """Delivery history of each file of one dataset, with the lines its latest delivery changed.

    Only line numbers are shuffled, with a digest of the cells where a file has an earlier delivery to compare.
    """
    newest = Window.partitionBy("source_file").orderBy(F.col("file_modified").desc())
    whole = Window.partitionBy("source_file")
    files = rows.select("source_file", "file_modified").distinct().select(
        "source_file", F.count("*").over(whole).alias("deliveries"), F.min("file_modified").over(whole).alias("first_landed"),
        F.col("file_modified").alias("latest_landed"), F.lead("file_modified").over(newest).alias("previous"),
        F.row_number().over(newest).alias("_rank")).where("_rank = 1").drop("_rank")
    latest = F.col("file_modified") == F.col("latest_landed")
    digest = [F.when(F.col("previous").isNotNull(), d) for d in _digest(cells)]
    lines = rows.join(F.broadcast(files.select("source_file", "latest_landed", "previous")), "source_file") \
        .where(latest | (F.col("file_modified") == F.col("previous"))) \
        .select("source_file", "line_no", latest.alias("latest"), digest[0].alias("a"), digest[1].alias("b"))
    sides = [F.max(F.when(side, F.col(c))).alias(f"{name}_{c}") for name, side in (("new", F.col("latest")), ("old", ~F.col("latest")))
             for c in ("a", "b")]
    same = (F.col("new_a") == F.col("old_a")) & (F.col("new_b") == F.col("old_b"))
    changed = lines.groupBy("source_file", "line_no").agg(F.max("latest").alias("latest"), *sides).where("latest") \
        .groupBy("source_file").agg(F.count("*").alias("lines"), F.count_if(~F.coalesce(same, F.lit(False))).alias("_changed"))
    return files.join(changed, "source_file").select(
        F.lit(dataset).alias("dataset"), "source_file", "deliveries", "first_landed", "latest_landed",
        "lines", F.when(F.col("deliveries") > 1, F.col("_changed")).alias("changed_lines"))


def latest_file_versions(person_raw: DataFrame, dwelling_raw: DataFrame) -> DataFrame:
    """Per person and dwelling file: deliveries, first and latest landing, lines and changed lines."""
    meta = {"source_file", "file_modified", "line_no"}
    pc = [c for c in person_raw.columns if c not in meta]
    dc = [c for c in dwelling_raw.columns if c not in meta]
    return _versions(person_raw, "persona", pc).unionByName(_versions(dwelling_raw, "vivienda", dc))
