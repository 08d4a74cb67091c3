"""Fixed schemas of the stored survey tables.

The person and dwelling tables keep the survey's own column names, since
those are the interface every downstream report and dashboard reads.  Types
follow the survey's codebook: coded answers are 32-bit integers, the
household number is a 64-bit integer, long identifiers are 38-digit
decimals, weights and incomes are doubles and the remaining codes are text.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Person table columns, in stored order, grouped by type.
PERSON_COLUMNS = (
    "condact desempleo empleo estrato nnivins secemp rama1 upm vivienda epobreza "
    "fexp ingpc ingrl grupo1 hogar id_hogar id_persona id_vivienda area ciudad "
    "cod_inf panelm p01 p02 p03 p04 p06 p07 p09 p10a p10b p15 p20 p21 p22 p23 "
    "p24 p25 p26 p27 p28 p29 p32 p33 p34 p35 p36 p37 p38 p39 p40 p41 p42 p44f "
    "p46 p47a p47b p49 p50 p51a p51b p51c p63 p64a p64b p65 p66 p67 p68a p68b "
    "p69 p70a p70b p71a p71b p72a p72b p73a p73b p74a p74b p75 p76 periodo"
).split()

PERSON_DOUBLE = ("fexp", "ingpc", "ingrl")
PERSON_BIGINT = ("hogar",)
PERSON_IDS = ("upm", "id_hogar", "id_persona", "id_vivienda")
PERSON_STRING = ("area", "ciudad", "cod_inf", "panelm", "periodo")
PERSON_INT = tuple(
    c for c in PERSON_COLUMNS
    if c not in PERSON_DOUBLE + PERSON_BIGINT + PERSON_IDS + PERSON_STRING
)

# Dwelling table columns, in stored order.
DWELLING_COLUMNS = (
    "area ciudad conglomerado estrato fexp hogar id_hogar id_vivienda panelm "
    "periodo sector upm vi01 vi02 vi03a vi03b vi04a vi04b vi05a vi05b vi06 vi07 "
    "vi07a vi07b vi08 vi09 vi09a vi09b vi10 vi101 vi102 vi10a vi11 vi12 vi13 "
    "vi14 vi141 vi142 vi143 vi144 vi1511 vi1512 vi1521 vi1522 vi1531 vi1532 "
    "vi1533 vi1534 vi1541 vi1542 vi1543 vi1544 vi1551 vi1552 vi1553 vi1554 "
    "vi1561 vi1562 vi1563 vi1564 vi16 vi161 vi162 vi163 vi164 vi165 vi166 "
    "vi167 vi168 vi169 vi1610 vi1611 vi1612 vi1613 vi1614 vi17 vi171 vi172 "
    "vi173 vi174 vi175 vi176 vi177 vi178 vi179 vi1710 vi1711 vi1712 vi1713 "
    "vi1714 vi18 vi181 vi182 vi183 vi184 vi185 vi186 vi187 vi188 vi189 vi1810 "
    "vi1811 vi1812 vi1813 vi1814"
).split()

DWELLING_DOUBLE = ("fexp",)
DWELLING_BIGINT = ("hogar",)
DWELLING_IDS = ("upm", "id_hogar", "id_vivienda")
DWELLING_STRING = ("area", "ciudad", "conglomerado", "estrato", "panelm", "periodo")
DWELLING_INT = tuple(
    c for c in DWELLING_COLUMNS
    if c not in DWELLING_DOUBLE + DWELLING_BIGINT + DWELLING_IDS + DWELLING_STRING
)

ID_TYPE = T.DecimalType(38, 0)


def _type_of(name, doubles, bigints, ids, strings):
    if name in doubles:
        return T.DoubleType()
    if name in bigints:
        return T.LongType()
    if name in ids:
        return ID_TYPE
    if name in strings:
        return T.StringType()
    return T.IntegerType()


PERSON_SCHEMA = T.StructType([
    T.StructField(c, _type_of(c, PERSON_DOUBLE, PERSON_BIGINT, PERSON_IDS, PERSON_STRING),
                  c not in ("ciudad", "periodo"))
    for c in PERSON_COLUMNS
])

DWELLING_SCHEMA = T.StructType([
    T.StructField(c, _type_of(c, DWELLING_DOUBLE, DWELLING_BIGINT, DWELLING_IDS, DWELLING_STRING),
                  c != "periodo")
    for c in DWELLING_COLUMNS
])

DICTIONARY_COLUMNS = (
    "CodigoProvincia", "CodigoCanton", "CodigoParroquia",
    "NombreProvincia", "NombreCanton", "NombreParroquia",
)
DICTIONARY_SCHEMA = T.StructType([T.StructField(c, T.StringType(), False) for c in DICTIONARY_COLUMNS])

# The sixteen labour indicators, in report order.
INDICATOR_NAMES = (
    "tpg", "tpb", "td", "empleo_total", "formal", "informal", "adecuado",
    "subempleo", "no_remunerado", "otro_no_pleno", "brecha_adecuado_hm",
    "brecha_salarial_hm", "nini", "desempleo_juvenil", "trabajo_infantil",
    "manufactura_empleo",
)
POVERTY_NAMES = ("tasa_pobreza_ingresos", "tasa_pobreza_extrema_ingresos")


def _indicator_table(keys, measures):
    return T.StructType(
        [T.StructField(name, typ, nullable) for name, typ, nullable in keys]
        + [T.StructField(m, T.FloatType(), True) for m in measures]
    )


_PERIOD_KEYS = [("anio", T.IntegerType(), False), ("periodo_num", T.IntegerType(), False),
                ("area", T.IntegerType(), True)]

# Stored indicator tables keep measures as 4-byte floats; queries return doubles.
BY_AREA_TABLE_SCHEMA = _indicator_table(_PERIOD_KEYS, INDICATOR_NAMES)
BY_PARISH_TABLE_SCHEMA = _indicator_table(
    [("geo_code", T.StringType(), True), ("NombreProvincia", T.StringType(), False),
     ("NombreCanton", T.StringType(), False), ("NombreParroquia", T.StringType(), False)]
    + _PERIOD_KEYS,
    INDICATOR_NAMES,
)
POVERTY_TABLE_SCHEMA = _indicator_table(_PERIOD_KEYS, POVERTY_NAMES)

TABLE_SCHEMAS = {
    "enemdu_persona": PERSON_SCHEMA,
    "enemdu_vivienda": DWELLING_SCHEMA,
    "diccionario_provincias": DICTIONARY_SCHEMA,
    "indicadores_persona_nacionales": BY_AREA_TABLE_SCHEMA,
    "indicadores_persona_canton": BY_PARISH_TABLE_SCHEMA,
    "indicadores_pobreza": POVERTY_TABLE_SCHEMA,
}

# Display labels of the exported reports, paired with the column each holds.
REPORT_LABELS = (
    ("Año", "anio"),
    ("Periodo", "periodo"),
    ("Mes", "mes"),
    ("Ciudad", "ciudad"),
    ("TPG (%)", "tpg"),
    ("TPB (%)", "tpb"),
    ("TD (%)", "td"),
    ("Empleo Total (%)", "empleo_total"),
    ("Formal (%)", "formal"),
    ("Informal (%)", "informal"),
    ("Adecuado (%)", "adecuado"),
    ("Subempleo (%)", "subempleo"),
    ("No Remun. (%)", "no_remunerado"),
    ("Otro No Pleno (%)", "otro_no_pleno"),
    ("Brecha Adecuado H-M (%)", "brecha_adecuado_hm"),
    ("Brecha Salarial H-M (%)", "brecha_salarial_hm"),
    ("NiNi (%)", "nini"),
    ("Desempleo Juvenil (%)", "desempleo_juvenil"),
    ("Trabajo Infantil (%)", "trabajo_infantil"),
    ("Manufactura / Empleo (%)", "manufactura_empleo"),
)
