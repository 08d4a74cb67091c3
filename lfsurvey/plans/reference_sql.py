"""Reference SQL (DuckDB dialect) stating what the survey reports return.

Each constant is one self-contained statement over the raw tables,
registered as views under their own names (``persona_rows``,
``vivienda_rows``, ``geo_dictionary``, ``file_ledger``, ``period_catalog``).
Tests run them in DuckDB and compare with the Spark jobs; they restate the
rules in plain SQL rather than reuse the Spark code.  The shared common
table expressions (typed persons, harmonised fields) are assembled from the
column lists of :mod:`lfsurvey.schemas`.
"""

from __future__ import annotations

from lfsurvey import schemas as S
from lfsurvey.functions.text import NULL_TOKENS, WHITESPACE_CHARS

_WS = "'" + WHITESPACE_CHARS.replace("'", "''") + "'"
_ASCII_WS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"
_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)


def _strip(c: str) -> str:
    return f"trim({c}, {_WS})"


def _text(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR {_strip(c)} IN ({_TOKENS}) THEN NULL ELSE {c} END"


def _int_ok(c: str) -> str:
    return f"regexp_full_match({_strip(c)}, '-?[0-9]+')"


def _int(c: str, t: str) -> str:
    return f"CASE WHEN {_int_ok(c)} THEN TRY_CAST({_strip(c)} AS {t}) END"


def _overflow(c: str, t: str) -> str:
    return f"coalesce({_int_ok(c)} AND TRY_CAST({_strip(c)} AS {t}) IS NULL, false)"


def _long_id(c: str) -> str:
    return f"coalesce({_int_ok(c)} AND length(replace({_strip(c)}, '-', '')) > 38, false)"


def _id(c: str) -> str:
    return (f"CASE WHEN {_int_ok(c)} AND length(replace({_strip(c)}, '-', '')) <= 38 "
            f"THEN TRY_CAST({_strip(c)} AS DECIMAL(38,0)) END")


def _decimal(c: str) -> str:
    s = _strip(f"replace(replace({c}, ' ', ''), ',', '.')")
    v = (f"CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
         f"THEN TRY_CAST({s} AS DOUBLE) END")
    return f"CASE WHEN isfinite({v}) THEN {v} END"


def _geo(c: str) -> str:
    t = _strip(_text(c))
    return f"CASE WHEN length({t}) < 6 THEN lpad({t}, 6, '0') ELSE {t} END"


def _person_value(c: str) -> str:
    if c in S.PERSON_DOUBLE:
        return _decimal(c)
    if c in S.PERSON_BIGINT:
        return _int(c, "BIGINT")
    if c in S.PERSON_IDS:
        return _id(c)
    if c == "ciudad":
        return _geo(c)
    if c in S.PERSON_STRING:
        return _text(c)
    return _int(c, "INTEGER")


def _person_reason() -> str:
    area = _text("area")
    overflow = " OR ".join([_overflow(c, "INTEGER") for c in S.PERSON_INT]
                           + [_overflow(c, "BIGINT") for c in S.PERSON_BIGINT])
    long_id = " OR ".join(_long_id(c) for c in S.PERSON_IDS)
    return (f"CASE WHEN {_geo('ciudad')} IS NULL THEN 'ciudad_missing' "
            f"WHEN NOT coalesce(regexp_full_match({_text('periodo')}, '[0-9]{{6}}'), false) THEN 'periodo_invalid' "
            f"WHEN {area} IS NOT NULL AND NOT coalesce(regexp_full_match({area}, '[0-9]+') "
            f"AND TRY_CAST({area} AS INTEGER) BETWEEN 0 AND 255, false) THEN 'area_invalid' "
            f"WHEN {overflow} THEN 'integer_overflow' "
            f"WHEN {long_id} THEN 'id_overflow' END")


def _latest_lines(table: str) -> str:
    return (f"SELECT DISTINCT ON (r.source_file, r.file_modified, r.line_no) r.* FROM {table} r "
            f"JOIN (SELECT source_file, max(file_modified) AS fm FROM {table} GROUP BY source_file) l "
            f"ON r.source_file = l.source_file AND r.file_modified = l.fm")


# Typed person lines of each file's latest delivery, with their reject reason.
TAGGED_PERSONS_CTE = (
    "person_lines AS (" + _latest_lines("persona_rows") + "), "
    "tagged_persons AS (SELECT source_file, file_modified, line_no, "
    + _person_reason() + " AS reason, ciudad AS raw_ciudad, periodo AS raw_periodo, area AS raw_area, "
    + ", ".join(f"{_person_value(c)} AS {c}" for c in S.PERSON_COLUMNS)
    + " FROM person_lines), "
    "persons AS (SELECT * EXCLUDE (reason, raw_ciudad, raw_periodo, raw_area) FROM tagged_persons "
    "WHERE reason IS NULL), "
    "pp AS (SELECT * EXCLUDE (area), CAST(substring(periodo, 1, 4) AS INTEGER) AS anio, "
    "CAST(substring(periodo, 5, 2) AS INTEGER) AS periodo_num, CAST(area AS INTEGER) AS area FROM persons)"
)


def _R(n: str, d: str = "true") -> str:
    return (f"coalesce(100.0 * sum(fexp) FILTER (WHERE {n}) / "
            f"nullif(sum(fexp) FILTER (WHERE {d}), 0), 0)")


def _view_measures() -> str:
    act, emp = "condact BETWEEN 1 AND 8", "condact BETWEEN 1 AND 6"

    def share(sex, num):
        return (f"100.0 * coalesce(sum(fexp) FILTER (WHERE p02 = {sex} AND {num}), 0) / "
                f"sum(fexp) FILTER (WHERE p02 = {sex} AND {act})")

    def den(sex):
        return f"coalesce(sum(fexp) FILTER (WHERE p02 = {sex} AND {act}), 0)"

    def mean(sex):
        return (f"(sum(fexp * ingrl) FILTER (WHERE p02 = {sex} AND ingrl > 0) / "
                f"nullif(sum(fexp) FILTER (WHERE p02 = {sex} AND ingrl > 0), 0))")
    m = {
        "tpg": _R(f"p03 >= 15 AND {act}", "p03 >= 15"),
        "tpb": _R(act),
        "td": _R("condact IN (7, 8)", act),
        "empleo_total": _R(emp, act),
        "formal": _R("secemp = 1", emp),
        "informal": _R("secemp = 2", emp),
        "adecuado": _R("condact = 1", act),
        "subempleo": _R("condact IN (2, 3)", act),
        "no_remunerado": _R("condact = 5", act),
        "otro_no_pleno": _R("condact = 4", act),
        "brecha_adecuado_hm": (f"CASE WHEN {den(1)} = 0 OR {den(2)} = 0 THEN 0 "
                               f"ELSE {share(1, 'condact = 1')} - {share(2, 'condact = 1')} END"),
        "brecha_salarial_hm": f"coalesce(100.0 * ({mean(1)} - {mean(2)}) / nullif({mean(1)}, 0), 0)",
        "nini": _R("p03 BETWEEN 15 AND 24 AND (p07 = 2 OR p07 IS NULL)", "p03 BETWEEN 15 AND 24"),
        "desempleo_juvenil": _R("p03 BETWEEN 18 AND 29 AND condact IN (7, 8)", f"p03 BETWEEN 18 AND 29 AND {act}"),
        "trabajo_infantil": _R(f"p03 BETWEEN 5 AND 14 AND ({emp} OR p24 > 0)", "p03 BETWEEN 5 AND 14"),
        "manufactura_empleo": _R("rama1 = 3", emp),
    }
    return ", ".join(f"{m[n]} AS {n}" for n in S.INDICATOR_NAMES)


def _poverty_measures() -> str:
    return (f"{_R('ingpc > 0 AND ingpc < 91.43')} AS tasa_pobreza_ingresos, "
            f"{_R('ingpc > 0 AND ingpc < 51.53')} AS tasa_pobreza_extrema_ingresos")


def _lenient(c: str) -> str:
    rx = "'[ \\t\\n\\r\\f\\v]*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?[ \\t\\n\\r\\f\\v]*'"
    v = f"CASE WHEN regexp_full_match({c}, {rx}) THEN TRY_CAST(trim({c}, {_ASCII_WS}) AS DOUBLE) END"
    return f"CASE WHEN isfinite({v}) THEN {v} END"


def _weight(c: str) -> str:
    run = f"regexp_extract(replace({c}, ',', '.'), '([0-9.]+)', 1)"
    return f"CASE WHEN regexp_full_match({run}, '[0-9]+\\.?[0-9]*|\\.[0-9]+') THEN TRY_CAST({run} AS DOUBLE) END"


# Harmonised batch-profile fields of person lines ``src`` (raw cells).
def _harmonized(src: str) -> str:
    income = _lenient("ingrl")
    return (
        f"h0 AS (SELECT *, {_lenient('p03')} AS age, {_lenient('p02')} AS sex, {_lenient('condact')} AS status, "
        f"{_weight('fexp')} AS weight, CASE WHEN {income} > 0 AND {income} < 999999 THEN {income} END AS income, "
        f"coalesce(TRY_CAST(trunc({_lenient('secemp')}) AS INTEGER), 4) AS sector, "
        f"coalesce({_lenient('p07')} = 2 OR lower(p07) IN ('no', '0', 'n', 'ninguno', ''), false) AS not_studying, "
        f"{_lenient('p24')} AS hours, coalesce({_strip('rama1')} = '3', false) AS manufacturing FROM {src}), "
        "h AS (SELECT *, coalesce(age >= 15 AND weight > 0, false) AS pet, "
        "coalesce(age >= 15 AND weight > 0, false) AND coalesce(status BETWEEN 1 AND 8, false) AS pea, "
        "coalesce(age >= 15 AND weight > 0, false) AND coalesce(status BETWEEN 1 AND 8, false) "
        "AND coalesce(status BETWEEN 1 AND 6, false) AS occ FROM h0)"
    )


def _B(p: str = "true") -> str:
    return f"coalesce(sum(weight) FILTER (WHERE {p}), 0)"


def _P(n: str, d: str) -> str:
    return f"CASE WHEN ({d}) > 0 THEN round_even(({n}) * 100.0 / ({d}) * 100.0, 0) / 100.0 END"


def _batch_measures() -> str:
    def adequate(sex):
        return f"({_B(f'occ AND status = 1 AND sex = {sex}')} / nullif({_B(f'pea AND sex = {sex}')}, 0))"

    def mean(sex):
        e = f"occ AND income IS NOT NULL AND sex = {sex}"
        return f"(sum(income * weight) FILTER (WHERE {e}) / sum(weight) FILTER (WHERE {e}))"

    def earners(sex):
        return f"count(*) FILTER (WHERE occ AND income IS NOT NULL AND sex = {sex})"
    m = {
        "tpg": _P(_B("pea"), _B("pet")),
        "tpb": _P(_B("pea"), _B()),
        "td": _P(_B("pea AND status IN (7, 8)"), _B("pea")),
        "empleo_total": _P(_B("occ"), _B("pea")),
        "formal": _P(_B("occ AND sector = 1"), _B("occ")),
        "informal": _P(_B("occ AND sector = 2"), _B("occ")),
        "adecuado": _P(_B("occ AND status = 1"), _B("pea")),
        "subempleo": _P(_B("occ AND status IN (2, 3)"), _B("pea")),
        "no_remunerado": _P(_B("occ AND status = 5"), _B("pea")),
        "otro_no_pleno": _P(_B("occ AND status = 4"), _B("pea")),
        "brecha_adecuado_hm": (f"CASE WHEN {_B('pea AND sex = 1')} > 0 AND {_B('pea AND sex = 2')} > 0 "
                               f"THEN {_P(f'{adequate(1)} - {adequate(2)}', adequate(1))} END"),
        "brecha_salarial_hm": (f"CASE WHEN {earners(1)} > 0 AND {earners(2)} > 0 "
                               f"THEN {_P(f'{mean(1)} - {mean(2)}', mean(1))} END"),
        "nini": _P(_B("age BETWEEN 15 AND 24 AND not_studying AND status IN (7, 8, 9)"), _B("age BETWEEN 15 AND 24")),
        "desempleo_juvenil": _P(_B("pea AND age BETWEEN 18 AND 29 AND status IN (7, 8)"),
                                _B("pea AND age BETWEEN 18 AND 29")),
        "trabajo_infantil": _P(_B("age BETWEEN 5 AND 14 AND (status BETWEEN 1 AND 6 OR coalesce(hours, 0) > 0)"),
                               _B("age BETWEEN 5 AND 14")),
        "manufactura_empleo": _P(_B("occ AND manufacturing"), _B("occ")),
    }
    return ", ".join(f"{m[n]} AS {n}" for n in S.INDICATOR_NAMES)


_MONTHS = "['Enero', 'Febrero', 'Marzo', 'Abril', 'Mayo', 'Junio', 'Julio', 'Agosto', " \
          "'Septiembre', 'Octubre', 'Noviembre', 'Diciembre']"

INDICATOR_INPUT_FILES_SQL = (
    "WITH f AS (SELECT DISTINCT source_file, regexp_replace(source_file, '\\.[^./]*$', '') AS stem FROM persona_rows), "
    "t AS (SELECT source_file, CAST(nullif(regexp_extract(stem, '([0-9]{4})[^0-9]?([0-9]{2})', 1), '') AS INTEGER) AS anio, "
    "CAST(nullif(regexp_extract(stem, '([0-9]{4})[^0-9]?([0-9]{2})', 2), '') AS INTEGER) AS periodo FROM f "
    "WHERE lower(source_file) LIKE '%persona%') "
    f"SELECT source_file, anio, periodo, {_MONTHS}[periodo] AS mes FROM t WHERE periodo BETWEEN 1 AND 12"
)

# ---------------------------------------------------------------- dashboard profile

INDICATORS_BY_AREA_SQL = (f"WITH {TAGGED_PERSONS_CTE} SELECT anio, periodo_num, area, {_view_measures()} "
                          "FROM pp GROUP BY anio, periodo_num, area")
INDICATORS_NATIONAL_VIEW_SQL = (f"WITH {TAGGED_PERSONS_CTE} SELECT anio, periodo_num, {_view_measures()} "
                                "FROM pp GROUP BY anio, periodo_num")
INDICATORS_BY_AREA_PER_FILE_SQL = (f"WITH {TAGGED_PERSONS_CTE} SELECT source_file, anio, periodo_num, area, "
                                   f"{_view_measures()} FROM pp GROUP BY source_file, anio, periodo_num, area")
POVERTY_BY_AREA_SQL = (f"WITH {TAGGED_PERSONS_CTE} SELECT anio, periodo_num, area, {_poverty_measures()} "
                       "FROM pp GROUP BY anio, periodo_num, area")
POVERTY_NATIONAL_SQL = (f"WITH {TAGGED_PERSONS_CTE} SELECT anio, periodo_num, {_poverty_measures()} "
                        "FROM pp GROUP BY anio, periodo_num")
WEIGHTED_STATUS_TOTALS_SQL = (f"WITH {TAGGED_PERSONS_CTE} SELECT anio, periodo_num, area, condact, "
                              "count(*) AS n_rows, sum(fexp) AS population FROM pp "
                              "GROUP BY anio, periodo_num, area, condact")
WEIGHTED_MEAN_INCOME_SQL = (
    f"WITH {TAGGED_PERSONS_CTE}, e AS (SELECT *, condact BETWEEN 1 AND 6 AND ingrl > 0 AND ingrl < 999999 "
    "AND fexp IS NOT NULL AS earner FROM pp) "
    "SELECT anio, periodo_num, area, p02, count(*) FILTER (WHERE earner) AS earners, "
    "sum(fexp) FILTER (WHERE earner) AS earners_weight, "
    "sum(fexp * ingrl) FILTER (WHERE earner) / nullif(sum(fexp) FILTER (WHERE earner), 0) AS mean_income "
    "FROM e GROUP BY anio, periodo_num, area, p02")
DUPLICATE_PERSON_IDS_SQL = (f"WITH {TAGGED_PERSONS_CTE} SELECT id_persona, periodo, count(*) AS n_rows, "
                            "count(DISTINCT source_file) AS n_files FROM persons WHERE id_persona IS NOT NULL "
                            "GROUP BY id_persona, periodo HAVING count(*) > 1")
PERIOD_LOAD_SUMMARY_SQL = (
    f"WITH {TAGGED_PERSONS_CTE}, files AS ({INDICATOR_INPUT_FILES_SQL}) "
    "SELECT p.periodo, count(DISTINCT p.source_file) AS n_files, count(*) AS n_rows, sum(p.fexp) AS population, "
    "min(p.file_modified) AS first_landed, max(p.file_modified) AS last_landed, "
    "count(*) FILTER (WHERE f.anio IS NOT NULL AND p.periodo <> printf('%04d%02d', f.anio, f.periodo)) AS late_rows "
    "FROM persons p LEFT JOIN files f ON p.source_file = f.source_file GROUP BY p.periodo")

# ---------------------------------------------------------------- rejects and audits

PERSON_REJECTS_SQL = (f"WITH {TAGGED_PERSONS_CTE} SELECT source_file, line_no, reason, raw_ciudad, raw_periodo, "
                      "raw_area FROM tagged_persons WHERE reason IS NOT NULL")
STRICT_FILE_VALIDATION_SQL = (
    f"WITH {TAGGED_PERSONS_CTE} SELECT source_file, "
    "CASE WHEN count(reason) > 0 THEN 'failed' ELSE 'ok' END AS status, "
    "min(line_no) FILTER (WHERE reason IS NOT NULL) AS first_bad_line, "
    "arg_min(reason, line_no) FILTER (WHERE reason IS NOT NULL) AS first_reason, "
    "count(reason) AS n_rejected FROM tagged_persons GROUP BY source_file")

# ---------------------------------------------------------------- geography

DICTIONARY_CTE = (
    "d0 AS (SELECT " + ", ".join(
        f"CASE WHEN length({_strip(c)}) < 2 THEN lpad({_strip(c)}, 2, '0') ELSE {_strip(c)} END AS {c}"
        for c in ("CodigoProvincia", "CodigoCanton", "CodigoParroquia"))
    + ", NombreProvincia, NombreCanton, NombreParroquia FROM geo_dictionary "
      "WHERE CodigoProvincia IS NOT NULL AND CodigoCanton IS NOT NULL AND CodigoParroquia IS NOT NULL), "
    "d1 AS (SELECT CodigoProvincia, CodigoCanton, CodigoParroquia, NombreProvincia, NombreCanton, NombreParroquia, "
    "count(*) AS n_rows FROM d0 GROUP BY ALL), "
    "d2 AS (SELECT *, count(*) OVER (PARTITION BY CodigoProvincia, CodigoCanton, CodigoParroquia) AS n_names FROM d1), "
    "dict AS (SELECT * EXCLUDE (n_rows, n_names) FROM d2 WHERE n_names = 1)"
)
LOAD_GEO_DICTIONARY_SQL = f"WITH {DICTIONARY_CTE} SELECT * FROM dict"
GEO_DICTIONARY_CONFLICTS_SQL = f"WITH {DICTIONARY_CTE} SELECT * EXCLUDE (n_names) FROM d2 WHERE n_names > 1"
_ENRICHED = (
    "e AS (SELECT p.*, substring(p.ciudad, 1, 6) AS geo_code, CASE WHEN d.CodigoProvincia IS NULL THEN '' ELSE d.NombreProvincia END AS NombreProvincia, "
    "CASE WHEN d.CodigoProvincia IS NULL THEN '' ELSE d.NombreCanton END AS NombreCanton, CASE WHEN d.CodigoProvincia IS NULL THEN '' ELSE d.NombreParroquia END AS NombreParroquia, "
    "d.CodigoProvincia IS NOT NULL AS matched FROM pp p LEFT JOIN dict d "
    "ON d.CodigoProvincia = substring(p.ciudad, 1, 2) AND d.CodigoCanton = substring(p.ciudad, 3, 2) "
    "AND d.CodigoParroquia = substring(p.ciudad, 5, 2))"
)
GEO_ENRICH_SQL = (f"WITH {TAGGED_PERSONS_CTE}, {DICTIONARY_CTE}, {_ENRICHED} SELECT source_file, line_no, geo_code, "
                  "NombreProvincia, NombreCanton, NombreParroquia FROM e")
UNMATCHED_GEO_CODES_SQL = (f"WITH {TAGGED_PERSONS_CTE}, {DICTIONARY_CTE}, {_ENRICHED} SELECT geo_code, "
                           "count(*) AS n_rows, sum(fexp) AS weight FROM e WHERE NOT matched GROUP BY geo_code")
INDICATORS_BY_PARISH_SQL = (f"WITH {TAGGED_PERSONS_CTE}, {DICTIONARY_CTE}, {_ENRICHED} SELECT geo_code, "
                            f"NombreProvincia, NombreCanton, NombreParroquia, anio, periodo_num, area, {_view_measures()} "
                            "FROM e GROUP BY ALL")
POVERTY_BY_PARISH_SQL = (f"WITH {TAGGED_PERSONS_CTE}, {DICTIONARY_CTE}, {_ENRICHED} SELECT geo_code, "
                         f"NombreProvincia, NombreCanton, NombreParroquia, anio, periodo_num, area, "
                         f"{_poverty_measures()} FROM e GROUP BY ALL")
INDICATORS_BY_PROVINCE_SQL = (f"WITH {TAGGED_PERSONS_CTE}, {DICTIONARY_CTE}, {_ENRICHED} SELECT "
                              "substring(ciudad, 1, 2) AS province, NombreProvincia, anio, periodo_num, "
                              f"{_view_measures()} FROM e GROUP BY ALL")

# ---------------------------------------------------------------- batch profile

HARMONIZE_PERSON_ROWS_SQL = (
    "WITH person_lines AS (" + _latest_lines("persona_rows") + "), " + _harmonized("person_lines")
    + " SELECT source_file, line_no, age, sex, status, weight, income, pet, pea, occ, sector, not_studying FROM h")
INDICATORS_NATIONAL_SQL = (
    "WITH person_lines AS (" + _latest_lines("persona_rows") + "), " + _harmonized("person_lines")
    + f", files AS ({INDICATOR_INPUT_FILES_SQL}) SELECT h.source_file, f.anio, f.periodo, f.mes, "
    + _batch_measures() + " FROM h JOIN files f ON h.source_file = f.source_file "
    "GROUP BY h.source_file, f.anio, f.periodo, f.mes")
INDICATORS_BY_CITY_SQL = (
    "WITH person_lines AS (" + _latest_lines("persona_rows") + "), " + _harmonized("person_lines")
    + f", files AS ({INDICATOR_INPUT_FILES_SQL}), hc AS (SELECT *, {_geo('ciudad')} AS city FROM h) "
    "SELECT hc.source_file, hc.city AS ciudad, f.anio, f.periodo, f.mes, "
    + _batch_measures() + " FROM hc JOIN files f ON hc.source_file = f.source_file WHERE hc.city IS NOT NULL "
    "GROUP BY hc.source_file, hc.city, f.anio, f.periodo, f.mes")
BATCH_INDICATORS_BY_AREA_SQL = (
    f"WITH {TAGGED_PERSONS_CTE}, loaded AS (SELECT l.*, CAST(substring(t.periodo, 1, 4) AS INTEGER) AS anio, "
    "CAST(substring(t.periodo, 5, 2) AS INTEGER) AS periodo_num, CAST(t.area AS INTEGER) AS area_code "
    "FROM person_lines l JOIN tagged_persons t ON l.source_file = t.source_file AND l.line_no = t.line_no "
    "WHERE t.reason IS NULL), " + _harmonized("loaded")
    + " SELECT anio, periodo_num, area_code AS area, " + _batch_measures() + " FROM h GROUP BY anio, periodo_num, area_code")

# ---------------------------------------------------------------- ledger and deliveries

LEDGER_LATEST_STATUS_SQL = (
    "WITH r AS (SELECT *, row_number() OVER (PARTITION BY dataset, source_id ORDER BY recorded_at DESC, status ASC) AS k, "
    "count(*) OVER (PARTITION BY dataset, source_id) AS attempts, "
    "bool_or(status = 'loaded') OVER (PARTITION BY dataset, source_id) AS ever_loaded FROM file_ledger) "
    "SELECT dataset, source_id, attempts, status, recorded_at, ever_loaded FROM r WHERE k = 1")

MISSING_PERIODS_SQL = (
    "WITH pub AS (SELECT DISTINCT "
    "regexp_replace(regexp_replace(year_label, '[^\\pL\\pN_]+', '_', 'g'), '^_+|_+$', '', 'g') AS year, "
    "regexp_replace(regexp_replace(period_label, '[^\\pL\\pN_]+', '_', 'g'), '^_+|_+$', '', 'g') AS period "
    "FROM period_catalog), "
    "landed AS (SELECT DISTINCT regexp_extract(path, '^/landing/encuesta/([^/]+)/([^/]+)/.+$', 1) AS year, "
    "regexp_extract(path, '^/landing/encuesta/([^/]+)/([^/]+)/.+$', 2) AS period FROM landed_files "
    "WHERE regexp_matches(path, '^/landing/encuesta/[^/]+/[^/]+/.+$')) "
    "SELECT year, period FROM pub EXCEPT SELECT year, period FROM landed")


def reference_sql() -> dict[str, str]:
    """Reference SQL per report name."""
    return {
        "indicators_by_area": INDICATORS_BY_AREA_SQL,
        "indicators_national_view": INDICATORS_NATIONAL_VIEW_SQL,
        "indicators_by_area_per_file": INDICATORS_BY_AREA_PER_FILE_SQL,
        "poverty_by_area": POVERTY_BY_AREA_SQL,
        "poverty_national": POVERTY_NATIONAL_SQL,
        "weighted_status_totals": WEIGHTED_STATUS_TOTALS_SQL,
        "weighted_mean_income": WEIGHTED_MEAN_INCOME_SQL,
        "duplicate_person_ids": DUPLICATE_PERSON_IDS_SQL,
        "period_load_summary": PERIOD_LOAD_SUMMARY_SQL,
        "person_rejects": PERSON_REJECTS_SQL,
        "strict_file_validation": STRICT_FILE_VALIDATION_SQL,
        "load_geo_dictionary": LOAD_GEO_DICTIONARY_SQL,
        "geo_dictionary_conflicts": GEO_DICTIONARY_CONFLICTS_SQL,
        "geo_enrich": GEO_ENRICH_SQL,
        "unmatched_geo_codes": UNMATCHED_GEO_CODES_SQL,
        "indicators_by_parish": INDICATORS_BY_PARISH_SQL,
        "poverty_by_parish": POVERTY_BY_PARISH_SQL,
        "indicators_by_province": INDICATORS_BY_PROVINCE_SQL,
        "indicator_input_files": INDICATOR_INPUT_FILES_SQL,
        "harmonize_person_rows": HARMONIZE_PERSON_ROWS_SQL,
        "indicators_national": INDICATORS_NATIONAL_SQL,
        "indicators_by_city": INDICATORS_BY_CITY_SQL,
        "batch_indicators_by_area": BATCH_INDICATORS_BY_AREA_SQL,
        "ledger_latest_status": LEDGER_LATEST_STATUS_SQL,
        "missing_periods": MISSING_PERIODS_SQL,
    }
