"""Spark session settings suited to the survey jobs.

The jobs are declarative DataFrame plans, so the settings mostly enable
adaptive execution (runtime partition coalescing, skew-join splitting and
broadcast conversion) and fix the session time zone to UTC, the zone of every
delivery timestamp.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Few rows share a key where the first row of each is picked, so a
    # map-side pre-sort to drop the others early costs more than it saves.
    "spark.sql.optimizer.windowGroupLimitThreshold": "-1",
    # Coercion plans over the 84 person and 105 dwelling columns are long; keep
    # their text bounded and retain few finished executions on the driver.
    "spark.sql.maxPlanStringLength": "200000",
    "spark.sql.ui.retainedExecutions": "20",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "lfsurvey",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the survey defaults, overridden by ``conf``.

    In local mode the driver is the only JVM, so it gets the memory an
    executor would have on a cluster.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            builder = builder.config("spark.driver.memory", "8g")
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    d = spark.sparkContext.getCheckpointDir()
    return d or spark.conf.get("spark.checkpoint.dir", None)
