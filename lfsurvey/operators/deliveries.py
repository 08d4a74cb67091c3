"""Delivery handling: which copy of a staged file counts.

A staged file can be delivered several times (a replay, a correction).  Only
the latest delivery of each ``source_file`` counts, and a line delivered twice
identically within one delivery counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

DELIVERY_KEYS = ("source_file", "file_modified")
LINE_KEYS = ("source_file", "file_modified", "line_no")
STRETCH_KEYS = ("source_file", "_stretch", "file_modified", "line_no")

# Lines of a file that one task stores.
LINES_PER_STRETCH = 250_000


def latest_deliveries(rows: DataFrame) -> DataFrame:
    """One row per ``source_file`` with the ``file_modified`` of its latest delivery.

    The aggregate is partial on the map side, so its shuffle carries one row
    per file and task no matter how many lines a file holds.
    """
    return rows.groupBy("source_file").agg(F.max("file_modified").alias("file_modified"))


def latest_rows(rows: DataFrame) -> DataFrame:
    """Rows of each file's latest delivery, copies included.

    The list of files, one short row each, is broadcast.  The planner can't tell that
    it is short and would shuffle the cells of every line of a large table to join it.
    """
    return rows.join(F.broadcast(latest_deliveries(rows)), list(DELIVERY_KEYS), "left_semi")


def dedupe_lines(rows: DataFrame) -> DataFrame:
    """One row per line key; the rows sharing a key are identical copies, so any one is kept.

    Rows are compared after a shuffle on the full key (file, delivery, line), which spreads even
    a file holding a third of all rows over many tasks.  Unlike an aggregate, the map side only
    forwards rows, and columns that nobody asks for are pruned before the shuffle.
    """
    return _first_copies(rows, LINE_KEYS)


def _first_copies(rows: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    # A test for an earlier row, unlike one for the first row number, makes no one sort all rows before the shuffle too.
    earlier = F.lag(F.lit(True)).over(Window.partitionBy(*keys).orderBy(*keys))
    return rows.withColumn("_copy", earlier).filter(F.col("_copy").isNull()).drop("_copy")


def by_stretch(rows: DataFrame) -> DataFrame:
    """``rows`` dealt to tasks by file and stretch of lines, the latter as ``_stretch``.

    Tables of lines are stored in this way, and windows over ``STRETCH_KEYS`` need no other shuffle or sort.
    """
    return rows.withColumn("_stretch", F.floor(F.col("line_no") / LINES_PER_STRETCH)).repartition("source_file", "_stretch")


def dedupe_stored_lines(rows: DataFrame) -> DataFrame:
    """:func:`dedupe_lines` for rows that are stored next, so that all their columns move only once."""
    return _first_copies(by_stretch(rows), STRETCH_KEYS).drop("_stretch")
