"""Continuous staging of survey files as they land.

The landing folder is read as a binary-file stream (recursive, oldest files
first), so each arriving file is examined exactly once, also across a stop
and restart, thanks to the stream checkpoint.  Every micro-batch applies the
batch staging rules: CSVs under ``<root>/<year>/<period>/``, loose or inside
archives, person or dwelling by the year's naming rules, one candidate per
staged name.  A name staged by an earlier batch, or recorded in the load
ledger, counts as handled, so the earliest-landed candidate wins.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lfsurvey import sinks
from lfsurvey.operators import staging as st
from lfsurvey.sources import landing as ls

STAGED = "staged"
BINARY_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])
STAGED_SCHEMA = T.StructType([
    T.StructField("source_id", T.StringType()),
    T.StructField("dataset", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("period", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("member", T.StringType()),
    T.StructField("length", T.LongType()),
    T.StructField("modification_time", T.TimestampType()),
    T.StructField("batch_id", T.LongType()),
])


def _staged_so_far(spark: SparkSession, store: str) -> DataFrame:
    return sinks.read_or_empty(spark, os.path.join(store, STAGED), STAGED_SCHEMA)


class LandingStager:
    """``foreachBatch`` handler staging the survey files of newly landed files."""

    def __init__(self, landing_uri: str, store: str, staging_dir: str, ledger: DataFrame | None,
                 root: str = ls.SURVEY_ROOT):
        self.prefix = landing_uri.rstrip("/")
        self.store = store
        self.staging_dir = staging_dir
        self.ledger = ledger
        self.root = root

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        landed = batch.select(
            F.regexp_replace("path", "^" + re.escape(self.prefix), "").alias("path"),
            F.col("modificationTime").alias("modification_time"), "length", "content")
        cands = st._survey_candidates(landed, self.root, with_content=True)
        order = F.struct(F.col("modification_time"), F.col("member").isNotNull(), F.col("path"),
                         F.coalesce(F.col("member"), F.lit("")))
        best = cands.groupBy("source_id").agg(F.min(F.struct(order.alias("k"), "path", "member")).alias("w")) \
            .select("source_id", F.col("w.path").alias("_wp"), F.col("w.member").alias("_wm"))
        won = cands.join(best, "source_id").filter(
            (F.col("path") == F.col("_wp")) & F.col("member").eqNullSafe(F.col("_wm")))
        # what this batch staged before a failure is staged again, not taken for an earlier file
        earlier = _staged_so_far(spark, self.store).filter(F.col("batch_id") != batch_id)
        won = won.join(earlier.select("source_id"), "source_id", "left_anti")
        if self.ledger is not None:
            won = won.join(self.ledger.select("source_id").distinct(), "source_id", "left_anti")
        won = won.select(*st.STAGED_COLUMNS, "modification_time", "content").persist()
        sinks.write_staged_files(won, self.staging_dir).count()
        won.drop("content").write.mode("overwrite").parquet(
            os.path.join(self.store, f"{STAGED}/batch_id={batch_id}"))
        won.unpersist()


def watch_landing_folder(spark: SparkSession, landing_uri: str, store: str, staging_dir: str,
                         checkpoint: str, ledger: DataFrame | None = None, root: str = ls.SURVEY_ROOT,
                         files_per_batch: int | None = None, once: bool = True) -> DataFrame:
    """Stage files landing under ``landing_uri``; return every staged file so far.

    ``landing_uri`` is the folder that stands for '/' in landed paths.  With
    ``once`` the stream processes what has landed and stops (a scheduled
    run); otherwise it keeps watching until stopped.
    """
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA) \
        .option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.load(landing_uri)
    writer = stream.writeStream.foreachBatch(LandingStager(landing_uri, store, staging_dir, ledger, root)) \
        .option("checkpointLocation", checkpoint)
    query = writer.trigger(availableNow=True).start() if once else writer.start()
    if once:
        query.awaitTermination()
    return _staged_so_far(spark, store).select(*st.STAGED_COLUMNS)
