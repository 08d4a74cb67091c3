"""Readers for the raw survey tables kept as Parquet.

Each table lives at ``<data_dir>/<name>.parquet``.  Readers return lazy
DataFrames so that Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "persona_rows", "vivienda_rows", "geo_dictionary", "landed_files",
    "period_catalog", "file_ledger",
)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def person_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw person lines: staged file name, delivery time, line number, 84 text cells."""
    return read_table(spark, data_dir, "persona_rows")


def dwelling_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw dwelling lines: staged file name, delivery time, line number, 105 text cells."""
    return read_table(spark, data_dir, "vivienda_rows")


def geo_dictionary_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "geo_dictionary")


def landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landing tree as a binary-file listing: path, modification_time, length, content."""
    return read_table(spark, data_dir, "landed_files")


def period_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "period_catalog")


def file_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "file_ledger")
