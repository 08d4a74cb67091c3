"""Reports over the typed person table: indicator tables, totals and load checks.

Every function takes a SparkSession and the folder holding the raw tables and
returns a lazy DataFrame.  Persons are always the lines the typed person
table holds (latest delivery of each file, copies collapsed, loadable lines
only), so every report sees the same population.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lfsurvey.operators import geography as geo
from lfsurvey.operators import indicators as ind
from lfsurvey.operators import loading as ld
from lfsurvey.operators.deliveries import LINE_KEYS, dedupe_lines, latest_rows
from lfsurvey.functions.text import pad_geo_code
from lfsurvey.operators.harmonize import BATCH_INPUTS, batch_field_columns, indicator_input_files
from lfsurvey.schemas import INDICATOR_NAMES
from lfsurvey.sources import tables as src

PERIOD_KEYS = ("anio", "periodo_num")
AREA_KEYS = ("anio", "periodo_num", "area")


def period_columns() -> list[Column]:
    """Survey year and month from ``periodo``, and ``area`` as an integer."""
    return [
        F.substring("periodo", 1, 4).try_cast("int").alias("anio"),
        F.substring("periodo", 5, 2).try_cast("int").alias("periodo_num"),
        F.col("area").try_cast("int").alias("area"),
    ]


def persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed person table built from the raw person lines."""
    return ld.load_person_table(src.person_rows(spark, data_dir))


def by_period(typed: DataFrame) -> DataFrame:
    """Typed persons with survey year and month, and ``area`` as an integer."""
    return typed.withColumnsRenamed({"area": "area_code"}).select(
        "*", *period_columns()[:2], F.col("area_code").try_cast("int").alias("area"))


def persons_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return by_period(persons(spark, data_dir))


def dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.load_geo_dictionary(src.geo_dictionary_rows(spark, data_dir))


def enriched_persons(spark: SparkSession, data_dir: str, columns=ind.VIEW_INPUTS) -> DataFrame:
    """Loaded persons with period keys, parish code and names; the join runs on raw lines."""
    lines = geo.enrich_lines(latest_rows(src.person_rows(spark, data_dir)), dictionary(spark, data_dir))
    typed = dedupe_lines(ld.loadable(ld.coerce_person_lines(lines, carry=geo.GEO_COLUMNS)))
    return typed.select("source_file", "line_no", *period_columns(), "ciudad", *columns, *geo.GEO_COLUMNS)


# ---------------------------------------------------------------- dashboard profile

def indicators_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard-profile labour indicators per survey year, month and area."""
    return ind.aggregate(persons_by_period(spark, data_dir), list(AREA_KEYS), ind.view_measures())


def indicators_national_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard-profile labour indicators per survey year and month, all areas pooled."""
    return ind.aggregate(persons_by_period(spark, data_dir), list(PERIOD_KEYS), ind.view_measures())


def indicators_by_area_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard-profile indicators per source file, year, month and area (one insert's result)."""
    return ind.aggregate(persons_by_period(spark, data_dir), ["source_file", *AREA_KEYS],
                         ind.view_measures())


def indicators_by_parish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard-profile indicators per parish (code and names), survey year, month and area."""
    keys = ["geo_code", *geo.NAME_COLUMNS, *AREA_KEYS]
    return ind.aggregate(enriched_persons(spark, data_dir), keys, ind.view_measures())


def indicators_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard-profile indicators per province, survey year and month, areas pooled."""
    p = enriched_persons(spark, data_dir).withColumn("province", F.substring("ciudad", 1, 2))
    return ind.aggregate(p, ["province", "NombreProvincia", *PERIOD_KEYS], ind.view_measures())


def poverty_by_area(spark: SparkSession, data_dir: str, poverty_line=ind.POVERTY_LINE,
                    extreme_line=ind.EXTREME_POVERTY_LINE) -> DataFrame:
    """Income-poverty and extreme-poverty rates per survey year, month and area."""
    return ind.aggregate(persons_by_period(spark, data_dir), list(AREA_KEYS),
                         ind.poverty_measures(poverty_line, extreme_line))


def poverty_national(spark: SparkSession, data_dir: str, poverty_line=ind.POVERTY_LINE,
                     extreme_line=ind.EXTREME_POVERTY_LINE) -> DataFrame:
    """Income-poverty rates per survey year and month, all areas pooled."""
    return ind.aggregate(persons_by_period(spark, data_dir), list(PERIOD_KEYS),
                         ind.poverty_measures(poverty_line, extreme_line))


def poverty_by_parish(spark: SparkSession, data_dir: str, poverty_line=ind.POVERTY_LINE,
                      extreme_line=ind.EXTREME_POVERTY_LINE) -> DataFrame:
    """Income-poverty rates per parish, survey year, month and area."""
    keys = ["geo_code", *geo.NAME_COLUMNS, *AREA_KEYS]
    p = enriched_persons(spark, data_dir, columns=ind.POVERTY_INPUTS)
    return ind.aggregate(p, keys, ind.poverty_measures(poverty_line, extreme_line))


def weighted_status_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons and expanded population per survey year, month, area and activity status."""
    return persons_by_period(spark, data_dir).groupBy(*AREA_KEYS, "condact").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("fexp").alias("population"))


def weighted_mean_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted mean labour income of employed earners per survey year, month, area and sex."""
    earner = (F.col("condact").between(1, 6) & (F.col("ingrl") > 0) & (F.col("ingrl") < 999999)
              & F.col("fexp").isNotNull())
    return persons_by_period(spark, data_dir).groupBy(*AREA_KEYS, "p02").agg(
        F.count_if(earner).alias("earners"),
        F.sum(F.when(earner, F.col("fexp"))).alias("earners_weight"),
        F.sum(F.when(earner, F.col("fexp") * F.col("ingrl"))).alias("_wx"),
    ).select(*AREA_KEYS, "p02", "earners", "earners_weight",
             F.try_divide(F.col("_wx"), F.nullif(F.col("earners_weight"), F.lit(0.0))).alias("mean_income"))


# ---------------------------------------------------------------- geography

def geo_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every loaded person with its six-digit parish code and the parish's names."""
    return enriched_persons(spark, data_dir, columns=()).select(
        "source_file", "line_no", "geo_code", *geo.NAME_COLUMNS)


def unmatched_geo_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parish codes of loaded persons missing from the dictionary, with persons and weight."""
    return geo.unmatched_geo_codes(enriched_persons(spark, data_dir, columns=("fexp",)))


def load_geo_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parish dictionary with padded codes, one row per parish, conflicting codes set aside."""
    return dictionary(spark, data_dir)


def geo_dictionary_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parish codes that the dictionary gives more than one set of names."""
    return geo.geo_dictionary_conflicts(src.geo_dictionary_rows(spark, data_dir))


# ---------------------------------------------------------------- batch profile

def _batch_persons(spark: SparkSession, data_dir: str, *typed: str) -> DataFrame:
    """Loaded persons with their period, area, harmonised batch fields and ``typed`` columns."""
    tagged = ld.coerce_person_lines(latest_rows(src.person_rows(spark, data_dir)), keep_raw=BATCH_INPUTS)
    return dedupe_lines(ld.loadable(tagged).select(
        *LINE_KEYS, *period_columns(), *typed, *batch_field_columns(prefix="raw_")))


def batch_indicators_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch-profile labour indicators per survey year, month and area of the loaded persons."""
    return ind.aggregate(_batch_persons(spark, data_dir), list(AREA_KEYS), ind.batch_measures())


def harmonize_person_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harmonised batch-profile fields of every latest-delivery person line."""
    from lfsurvey.operators.harmonize import harmonize_person_rows as run
    return run(src.person_rows(spark, data_dir))


def indicator_input_files_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged person files read by the batch report, with year, month and month name."""
    return indicator_input_files(src.person_rows(spark, data_dir))


def report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest-delivery lines of the batch report's input files with their file period and six-character city code."""
    rows = src.person_rows(spark, data_dir)
    files = F.broadcast(indicator_input_files(rows))
    lines = latest_rows(rows.join(F.broadcast(files.select("source_file")), "source_file", "left_semi"))
    city = pad_geo_code("ciudad").alias("ciudad")
    return dedupe_lines(lines.select(*LINE_KEYS, city, *batch_field_columns())).join(files, "source_file")


def national_indicators(lines: DataFrame) -> DataFrame:
    """Batch-profile labour indicators per person file of :func:`report_lines`."""
    return ind.aggregate(lines, ["source_file", "anio", "periodo", "mes"], ind.batch_measures())


def city_indicators(lines: DataFrame) -> DataFrame:
    """Batch-profile labour indicators per person file and city of :func:`report_lines`; lines without a city are left out."""
    return ind.aggregate(lines.filter(F.col("ciudad").isNotNull()), ["source_file", "ciudad", "anio", "periodo", "mes"], ind.batch_measures())


def indicators_national(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch-profile labour indicators per person file, period taken from the file name."""
    return national_indicators(report_lines(spark, data_dir))


def indicators_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch-profile labour indicators per person file and six-character city code.

    Lines without a city code are left out.
    """
    return city_indicators(report_lines(spark, data_dir))


def profile_comparison_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard and batch value of each labour indicator side by side per survey period.

    Both profiles are computed in a single aggregation over the loaded persons,
    each person carrying its typed survey codes and its harmonised fields.
    """
    p = _batch_persons(spark, data_dir, *[c for c in ind.VIEW_INPUTS])
    view = [m.alias(f"v_{n}") for m, n in zip(ind.view_measures(), INDICATOR_NAMES)]
    batch = [m.alias(f"b_{n}") for m, n in zip(ind.batch_measures(), INDICATOR_NAMES)]
    wide = p.groupBy(*PERIOD_KEYS).agg(*view, *batch)
    pairs = F.explode(F.array(*[
        F.struct(F.lit(n).alias("indicator"), F.col(f"v_{n}").alias("view"), F.col(f"b_{n}").alias("batch"))
        for n in INDICATOR_NAMES]))
    return wide.select(*PERIOD_KEYS, pairs.alias("x")).select(
        *PERIOD_KEYS, "x.indicator", "x.view", "x.batch",
        (F.col("x.view") - F.col("x.batch")).alias("diff"))


def period_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files, persons, weighted population, arrival times and late rows per loaded period.

    A person is late when its ``periodo`` differs from the year and month the
    batch report takes from its file name; files the report does not read
    have no late persons.
    """
    rows = src.person_rows(spark, data_dir)
    files = indicator_input_files(rows).select(
        "source_file", F.format_string("%04d%02d", "anio", "periodo").alias("_file_period"))
    p = ld.load_person_table(rows).select("source_file", "file_modified", "periodo", "fexp")
    late = F.col("_file_period").isNotNull() & (F.col("periodo") != F.col("_file_period"))
    return p.join(files, "source_file", "left").groupBy("periodo").agg(
        F.count_distinct("source_file").alias("n_files"),
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("fexp").alias("population"),
        F.min("file_modified").alias("first_landed"),
        F.max("file_modified").alias("last_landed"),
        F.count_if(late).alias("late_rows"),
    )


def duplicate_person_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person identifiers held by more than one loaded person row within one survey period."""
    p = persons(spark, data_dir).filter(F.col("id_persona").isNotNull())
    return p.groupBy("id_persona", "periodo").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("source_file").alias("n_files"),
    ).filter(F.col("n_rows") > 1)


# ---------------------------------------------------------------- load checks

def person_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person lines the typed table cannot hold, with the first rule each breaks."""
    return ld.person_rejects(src.person_rows(spark, data_dir))


def dwelling_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dwelling lines the typed table cannot hold, with the first rule each breaks."""
    return ld.dwelling_rejects(src.dwelling_rows(spark, data_dir))


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines read, loaded and rejected per person and dwelling file."""
    return ld.load_audit(src.person_rows(spark, data_dir), src.dwelling_rows(spark, data_dir))


def strict_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each person file would load whole in strict mode, with its first bad line."""
    return ld.strict_file_validation(src.person_rows(spark, data_dir))


# ---------------------------------------------------------------- dwellings

def dwellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed dwelling table built from the raw dwelling lines."""
    return ld.load_dwelling_table(src.dwelling_rows(spark, data_dir))


def dwelling_period_columns() -> list[Column]:
    """Survey year and month of a dwelling row, NULL unless both parts of ``periodo`` are ASCII digits."""
    y, m = F.substring("periodo", 1, 4), F.substring("periodo", 5, 2)
    ok = y.rlike(r"^[0-9]+$") & m.rlike(r"^[0-9]+$")
    return [F.when(ok, y.try_cast("int")).alias("anio"), F.when(ok, m.try_cast("int")).alias("periodo_num")]


def weighted_households_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Households (rows), distinct dwellings and expanded households per year, month and area.

    Year and month are the digits of ``periodo`` (NULL unless both parts are
    ASCII digits); ``area`` is the trimmed area text; NULL keys group together.
    The distinct dwelling count is planned as a grouping on (keys, dwelling
    id) first, so a large period is spread over many tasks.
    """
    d = dwellings(spark, data_dir).select(*dwelling_period_columns(), "area", "id_vivienda", "fexp")
    return d.groupBy("anio", "periodo_num", "area").agg(
        F.count(F.lit(1)).alias("households"),
        F.count_distinct("id_vivienda").alias("dwellings"),
        F.sum("fexp").alias("weighted_households"))
