"""Case tables for cell parsing, file naming rules and sector derivation."""

import pytest
from pyspark.sql import functions as F

from lfsurvey.functions import text as tx
from lfsurvey.operators import indicators as ind


def one_column(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_parse_decimal(spark):
    values = ["12,5", "1 234,5", "1e3", "1.234,56", "1d", "nan", "", None, " 7.25\t", "inf"]
    assert one_column(spark, values, tx.parse_decimal) == [12.5, 1234.5, 1000.0, None, None, None, None,
                                                           None, 7.25, None]


def test_parse_integer(spark):
    values = [" 7 ", "-3", "007", "1.0", "+5", "--5", "12 ", "\t36", "", None, "3000000000"]
    assert one_column(spark, values, tx.parse_integer) == [7, -3, 7, None, None, None, 12, 36, None, None, None]


def test_integer_overflow_flag(spark):
    values = ["3000000000", "2147483647", "-2147483649", "5.0", None]
    assert one_column(spark, values, tx.integer_overflows) == [True, False, True, False, False]


def test_pad_geo_code(spark):
    values = ["10150", "1234567", " ", "NA", " 90150", None]
    assert one_column(spark, values, tx.pad_geo_code) == ["010150", "1234567", None, None, "090150", None]


def test_parse_weight(spark):
    values = ["12.75", "12,75", "-5", "abc", None, "1.2.3"]
    assert one_column(spark, values, tx.parse_weight) == [12.75, 12.75, 5.0, None, None, None]


def test_lenient_number(spark):
    values = [" 30", "\t36", "17  ", "+22", "--57", "4.0", "nan", "NA", "1e3", "12 ", ""]
    assert one_column(spark, values, tx.lenient_number) == [30.0, 36.0, 17.0, 22.0, None, 4.0, None, None,
                                                            1000.0, None, None]


def test_clean_income(spark):
    df = spark.createDataFrame([(0.0,), (-1.0,), (999999.0,), (999998.0,)], "x double")
    assert [r[0] for r in df.select(tx.clean_income("x")).collect()] == [None, None, None, 999998.0]


def test_slugify(spark):
    values = ["Año 2020", "(Enero - Marzo)", "Junio (Trimestral) – revisado", " 2019"]
    assert one_column(spark, values, tx.slugify) == ["Año_2020", "Enero_Marzo", "Junio_Trimestral_revisado", "2019"]


@pytest.mark.parametrize("name,year,month", [
    ("persona_2021_03.csv", 2021, 3), ("persona_202103.csv", 2021, 3),
    ("persona_2021_13.csv", 2021, 13), ("persona_2021.csv", None, None),
])
def test_period_token(spark, name, year, month):
    df = spark.createDataFrame([(name,)], "x string")
    y, m = tx.period_token(F.col("x"))
    assert tuple(df.select(y, m).first()) == (year, month)


def test_month_name(spark):
    df = spark.createDataFrame([(3,), (12,), (13,), (None,)], "m int")
    assert [r[0] for r in df.select(tx.month_name("m")).collect()] == ["Marzo", "Diciembre", None, None]


def test_sector_from_firm(spark):
    rows = [("2", None, "10"), ("1", "1", "1"), ("1", None, "10"), (None, None, "10"), (None, None, None)]
    df = spark.createDataFrame(rows, "s string, r string, d string")
    got = [r[0] for r in df.select(ind.sector_from_firm("s", "r", "d")).collect()]
    assert got == [1, 1, 2, 3, 4]


def test_not_studying(spark):
    values = ["2", "NO", "0", "n", "Ninguno", "", "1", None, "2.0"]
    assert one_column(spark, values, ind.not_studying_flag) == [True, True, True, True, True, True, False, False,
                                                                True]
