"""Jobs over the landing tree, the load ledger and delivery history.

Each function takes a SparkSession and the folder holding the raw tables
(``landed_files``, ``file_ledger``, ``period_catalog``, ``persona_rows``,
``vivienda_rows``) and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lfsurvey import sinks
from lfsurvey.operators import ledger as lg
from lfsurvey.operators import reports as rp
from lfsurvey.operators import staging as st
from lfsurvey.sources import landing as ls
from lfsurvey.sources import tables as src


def raw_file_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """CSV and ZIP files of the landing tree with survey year and period from their folders."""
    return ls.raw_file_catalog(src.landed_files(spark, data_dir))


def archive_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every member file of every ZIP archive in the landing tree, nested archives expanded."""
    return ls.archive_expand(src.landed_files(spark, data_dir))


def csv_layout_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delimiter, header and column count of each landed CSV."""
    return ls.csv_layout_profile(src.landed_files(spark, data_dir))


def layout_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed CSVs grouped by delimiter and normalised header."""
    return ls.layout_groups(ls.csv_layout_profile(src.landed_files(spark, data_dir)))


def classify_survey_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person / dwelling classification of every CSV in the landing tree, loose or archived."""
    return st.classify_survey_files(src.landed_files(spark, data_dir))


def _loose_survey_files(landed: DataFrame, person_only: bool = False) -> DataFrame:
    cls = st.classify_survey_files(landed).filter(F.col("member").isNull())
    keep = F.col("is_person") if person_only else (F.col("is_person") | F.col("is_dwelling"))
    return landed.join(cls.filter(keep).select("path"), "path", "left_semi")


def scan_survey_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loose survey CSVs read as the loader does: ';', UTF-8, header, every cell as text (long form)."""
    files = _loose_survey_files(src.landed_files(spark, data_dir))
    return ls.explode_cells(files, ls.decode_utf8(F.col("content")), F.lit(";"))


def scan_latin1_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loose survey CSVs read as the offline report does: Latin-1, each file's own delimiter."""
    landed = src.landed_files(spark, data_dir)
    files = _loose_survey_files(landed)
    prof = ls.csv_layout_profile(landed).select("path", "sep")
    files = files.join(prof, "path")
    return ls.explode_cells(files, ls.decode_latin1(F.col("content")), F.col("sep"))


def resolve_survey_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header roles of each loose person file, found by exact name, alias or prefix."""
    landed = src.landed_files(spark, data_dir)
    files = _loose_survey_files(landed, person_only=True).select("path")
    prof = ls.csv_layout_profile(landed).select("path", "header")
    return rp.resolve_survey_columns(files.join(prof, "path"))


def stage_survey_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey files to stage: one per staged name, names the ledger already holds skipped."""
    return st.stage_survey_files(src.landed_files(spark, data_dir), src.file_ledger(spark, data_dir))


def staged_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey files that lost their staged name, with the winner and whether bytes match."""
    return st.staged_name_conflicts(src.landed_files(spark, data_dir))


def missing_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published survey periods with no folder in the landing tree."""
    return st.missing_periods(src.period_catalog(spark, data_dir), src.landed_files(spark, data_dir))


def _report_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    staged = st.stage_candidates(src.landed_files(spark, data_dir), None, with_content=True)
    return sinks.cut_lineage(rp.staged_report_inputs(staged))


def offline_indicator_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch indicators for every staged person file of the landing tree (national report rows)."""
    return rp.national_report(_report_inputs(spark, data_dir))


def offline_city_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch indicators per staged person file and city (city report rows)."""
    return rp.city_report(_report_inputs(spark, data_dir))


def load_indicator_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported report CSVs read back into indicator columns."""
    return rp.load_indicator_reports(src.landed_files(spark, data_dir))


def ledger_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest status and attempt count of each file in the load ledger."""
    return lg.ledger_latest_status(src.file_ledger(spark, data_dir))


def reject_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected person and dwelling lines per file and reason."""
    return lg.reject_reason_counts(src.person_rows(spark, data_dir), src.dwelling_rows(spark, data_dir))


def late_deliveries(spark: SparkSession, data_dir: str, lag_days: int = 90) -> DataFrame:
    """Deliveries that landed more than ``lag_days`` after their survey month ended."""
    return lg.late_deliveries(src.person_rows(spark, data_dir), src.dwelling_rows(spark, data_dir),
                              lag_days)


def latest_file_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery history of each person and dwelling file and what its last delivery changed."""
    return lg.latest_file_versions(src.person_rows(spark, data_dir), src.dwelling_rows(spark, data_dir))
