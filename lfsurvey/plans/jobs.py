"""Jobs that store what they compute: typed tables, rejects, reports and staged files.

Each job takes a SparkSession and the folder holding the raw tables, writes
its outputs under a fresh folder below the session's checkpoint folder (or
the ``out_dir`` given), and returns its result rows as a DataFrame.
"""

from __future__ import annotations

import logging
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lfsurvey import schemas as S
from lfsurvey import sinks
from lfsurvey.operators import geography as geo
from lfsurvey.operators import loading as ld
from lfsurvey.operators.deliveries import latest_deliveries
from lfsurvey.operators import reports as rp
from lfsurvey.operators import staging as st
from lfsurvey.plans import persons as pp
from lfsurvey.sources import landing as ls
from lfsurvey.sources import tables as src

log = logging.getLogger(__name__)


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir if out_dir else sinks.work_dir(spark, name)


class StrictLoadError(RuntimeError):
    """Raised when strict mode refuses one or more person files."""


# ---------------------------------------------------------------- loading

def person_rejects(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rejected person lines with reasons, also written as one ';' CSV per source file."""
    rejects = sinks.cut_lineage(ld.person_rejects(src.person_rows(spark, data_dir)))
    sinks.write_rejects(rejects, _out(spark, out_dir, "person-rejects"))
    return rejects


def dwelling_rejects(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rejected dwelling lines with reasons, also written as one ';' CSV per source file."""
    rejects = sinks.cut_lineage(ld.dwelling_rejects(src.dwelling_rows(spark, data_dir)))
    sinks.write_rejects(rejects, _out(spark, out_dir, "dwelling-rejects"))
    return rejects


def strict_load(spark: SparkSession, data_dir: str, store: str, raise_on_failure: bool = True) -> DataFrame:
    """Load persons in strict mode: a file with any rejected line loads nothing.

    Validation runs first; only files that pass are written.  Every file's
    status goes to the ledger at ``<store>/ledger``; then, if any file
    failed and ``raise_on_failure`` is set, :class:`StrictLoadError` is raised.
    """
    raw = src.person_rows(spark, data_dir)
    checked = os.path.join(store, "validation")
    ld.strict_file_validation(raw).write.mode("overwrite").parquet(checked)
    validation = spark.read.parquet(checked)
    ok = validation.filter(F.col("status") == "ok").select("source_file")
    typed = ld.load_person_table(raw.join(ok, "source_file", "left_semi"))
    sinks.write_fact_table(typed, os.path.join(store, sinks.PERSON_TABLE))
    latest = latest_deliveries(raw)
    ledger = validation.join(latest, "source_file").select(
        F.lit("persona").alias("dataset"), F.col("source_file").alias("source_id"), "file_modified",
        F.when(F.col("status") == "ok", "loaded").otherwise("failed").alias("status"),
        F.current_timestamp().alias("recorded_at"))
    ledger.write.mode("append").parquet(os.path.join(store, "ledger"))
    n_failed = validation.filter(F.col("status") == "failed").count()
    if n_failed and raise_on_failure:
        raise StrictLoadError(f"{n_failed} person file(s) refused in strict mode; see the ledger")
    return validation


def strict_file_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Strict-mode validation per person file; passing files are stored, failures recorded."""
    return strict_load(spark, data_dir, _out(spark, out_dir, "strict-load"), raise_on_failure=False)


def load_geo_dictionary(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replace the stored dictionary as a whole; conflicting codes are reported and left out."""
    raw = src.geo_dictionary_rows(spark, data_dir)
    store = _out(spark, out_dir, "dictionary")
    dictionary = geo.load_geo_dictionary(raw)
    dictionary.coalesce(1).write.mode("overwrite").parquet(os.path.join(store, sinks.DICTIONARY_TABLE))
    n = geo.geo_dictionary_conflicts(raw).select(*geo.CODE_COLUMNS).distinct().count()
    if n:
        log.warning("%d parish code(s) carry conflicting names and were not loaded", n)
    return spark.read.parquet(os.path.join(store, sinks.DICTIONARY_TABLE))


def indicators_by_area(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Dashboard indicators by area; also stored as the by-area table with 4-byte float measures."""
    df = sinks.cut_lineage(pp.indicators_by_area(spark, data_dir))
    sinks.store_indicators(df, os.path.join(_out(spark, out_dir, "by-area"), sinks.BY_AREA_TABLE),
                           S.INDICATOR_NAMES, ["anio", "periodo_num", "area"])
    return df


def declare_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                   database: str = "indicadores") -> DataFrame:
    """Declare the six stored tables and fill them from the raw tables in one batch load.

    Each call writes to new folders and then points the tables there, so what they held before is
    replaced as a whole.  Returns one row per table with its column count and stored row count.
    """
    store = sinks.work_dir(spark, "warehouse") if out_dir is None else os.path.join(out_dir, f"load-{uuid.uuid4().hex[:12]}")
    names = sinks.declare_tables(spark, store, database)
    area, line = ["anio", "periodo_num", "area"], ["periodo", "source_file", "line_no"]
    filled = {
        sinks.PERSON_TABLE: (pp.persons(spark, data_dir), line),
        sinks.DWELLING_TABLE: (pp.dwellings(spark, data_dir), line),
        sinks.DICTIONARY_TABLE: (pp.dictionary(spark, data_dir), list(geo.CODE_COLUMNS)),
        sinks.BY_AREA_TABLE: (pp.indicators_by_area(spark, data_dir), area),
        sinks.BY_PARISH_TABLE: (pp.indicators_by_parish(spark, data_dir), [*area, "geo_code"]),
        sinks.POVERTY_TABLE: (pp.poverty_by_area(spark, data_dir), area),
    }
    for table, (rows, keys) in filled.items():
        # sorting by range looks at its input twice, so that is saved first
        sinks.replace_table(sinks.cut_lineage(rows), f"{database}.{table}", os.path.join(store, f"{table}-rows"), keys)
    counts = None
    for name in names:
        t = spark.table(name)
        one = t.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table"), F.lit(len(t.columns)).alias("n_columns"), "n_rows")
        counts = one if counts is None else counts.unionByName(one)
    return counts


# ---------------------------------------------------------------- landing

def archive_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members of every landed archive; unreadable archives are logged and yield an error row."""
    expanded = sinks.cut_lineage(ls.archive_expand(src.landed_files(spark, data_dir)))
    n_bad = expanded.filter(F.col("error").isNotNull()).count()
    if n_bad:
        log.warning("%d archive(s) could not be read and were skipped", n_bad)
    return expanded


def stage_survey_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stage new survey files: each winner's bytes are written under its staged name."""
    staged = st.stage_candidates(src.landed_files(spark, data_dir), src.file_ledger(spark, data_dir),
                                 with_content=True)
    sinks.write_staged_files(staged, _out(spark, out_dir, "staged")).count()
    return staged.select(*st.STAGED_COLUMNS)


def offline_indicator_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Batch indicators for every staged person file; national and city report CSVs are written."""
    staged = st.stage_candidates(src.landed_files(spark, data_dir), None, with_content=True)
    inputs = sinks.cut_lineage(rp.staged_report_inputs(staged))
    rp.warn_unusable(inputs)
    national = rp.national_report(inputs)
    out = _out(spark, out_dir, "reports")
    rp.write_report_csv(national, os.path.join(out, "indicadores_nac"), city=False)
    rp.write_report_csv(rp.city_report(inputs), os.path.join(out, "indicadores_ciudad"), city=True)
    return national


def export_indicator_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Batch city indicators of the loaded person files, written as the labelled report CSVs.

    The lines' fields are derived once and saved for both reports.
    """
    lines = sinks.cut_lineage(pp.report_lines(spark, data_dir))
    city = sinks.cut_lineage(pp.city_indicators(lines))
    out = _out(spark, out_dir, "exports")
    rp.write_report_csv(city, os.path.join(out, "indicadores_ciudad"), city=True)
    rp.write_report_csv(pp.national_indicators(lines), os.path.join(out, "indicadores_nac"), city=False)
    return city.select("source_file", "anio", "periodo", "mes", "ciudad", *S.INDICATOR_NAMES)


def load_indicator_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Exported reports read back; national rows and city rows are appended to their tables."""
    rows = rp.load_indicator_reports(src.landed_files(spark, data_dir))
    out = _out(spark, out_dir, "report-tables")
    rows.filter(F.col("kind") == "nacional").drop("ciudad").write.mode("append").parquet(
        os.path.join(out, "indicadores_nacionales_reporte"))
    rows.filter(F.col("kind") == "ciudad").write.mode("append").parquet(
        os.path.join(out, "indicadores_ciudad_reporte"))
    return rows


def union_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loose person files of every layout stacked into one table by normalised column name."""
    landed = src.landed_files(spark, data_dir)
    cls = st.classify_survey_files(landed).filter(F.col("member").isNull() & F.col("is_person"))
    files = landed.join(cls.select("path"), "path", "left_semi")
    return ls.union_by_name(files)
