"""Sampling errors, panel flows, cantons, dwellings and sentinels on small tables made up here."""

import datetime as dt
import math
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from lfsurvey import schemas as S
from lfsurvey.operators import housing, panel, precision
from lfsurvey.operators import loading as ld
from lfsurvey.plans.persons import by_period

T0 = dt.datetime(2024, 5, 1)
PERSON = "source_file string, line_no int, id_persona bigint, periodo string, anio int, periodo_num int, area int, estrato int, " \
         "upm bigint, id_hogar bigint, fexp double, ingpc double, condact int, p03 int, secemp int, p07 int, p24 int, rama1 int"


def persons(spark, rows):
    names = [field.split()[0] for field in PERSON.split(", ")]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], PERSON)


def close(a, b):
    return (a is None) == (b is None) and (a is None or math.isclose(a, b, rel_tol=1e-9, abs_tol=2e-6))


# ---------------------------------------------------------------- sampling errors

def test_sampling_error_worked_by_hand(spark):
    # One stratum with three units: half of unit 1 and nobody of unit 2 is unemployed, unit 3 lies in another area.
    rows = [dict(estrato=1, upm=u, area=a, fexp=1.0, condact=c) for u, a, c in
            [(1, 1, 7), (1, 1, 1), (2, 1, 1), (2, 1, 1), (3, 2, 1)]]
    out = precision.rate_precision(persons(spark, [r | dict(anio=2024, periodo_num=3, p03=40) for r in rows]))
    td = out.where("area = 1 and indicator = 'td'").first()
    # rate 25; pulls 100 * (1 - 2/4) / 4 = 12.5, 100 * (0 - 2/4) / 4 = -12.5 and 0; variance 3/2 * 312.5
    assert close(td.rate, 25.0) and close(td.std_error, math.sqrt(468.75)) and close(td.cv, 100 * math.sqrt(468.75) / 25)
    none = out.where("area = 1 and indicator = 'trabajo_infantil'").first()
    assert (none.rate, none.std_error, none.cv) == (None, None, None)


def test_sampling_errors_match_the_definition_and_ignore_the_scale_of_weights(spark):
    rng = random.Random(3)
    rows = [dict(anio=2024, periodo_num=rng.choice([3, 4]), area=rng.choice([1, 2, None]), estrato=rng.choice([1, 2, 3, None]),
                 upm=rng.choice([1, 2, 3, 4]), fexp=rng.choice([None, 0.0, 1.5, 80.0]), condact=rng.randrange(10), p03=40) for _ in range(300)]
    got = {(r.periodo_num, r.area): r for r in precision.rate_precision(persons(spark, rows)).where("indicator = 'td'").collect()}
    scaled = precision.rate_precision(persons(spark, [r | dict(fexp=r["fexp"] and r["fexp"] * 1000) for r in rows]))
    for r in scaled.where("indicator = 'td'").collect():
        assert all(close(a, b) for a, b in zip(r[4:], got[r.periodo_num, r.area][4:]))
    used = [r for r in rows if None not in (r["fexp"], r["estrato"], r["upm"])]
    for (month, area), r in got.items():
        mine = [p for p in used if p["periodo_num"] == month and p["area"] == area]
        x = sum(p["fexp"] for p in mine if p["condact"] in (7, 8))
        y = sum(p["fexp"] for p in mine if 1 <= p["condact"] <= 8)
        pulls = {(p["estrato"], p["upm"]): 0.0 for p in used if p["periodo_num"] == month}
        for p in mine:
            if 1 <= p["condact"] <= 8:
                pulls[p["estrato"], p["upm"]] += 100 * (p["fexp"] * (p["condact"] in (7, 8)) - p["fexp"] * x / y) / y
        strata = defaultdict(list)
        for (stratum, _), z in pulls.items():
            strata[stratum].append(z)
        variance = sum(len(z) / (len(z) - 1) * sum((v - sum(z) / len(z)) ** 2 for v in z) for z in strata.values() if len(z) > 1)
        assert close(r.rate, 100 * x / y) and close(r.std_error, round(math.sqrt(variance), 6))


# ---------------------------------------------------------------- panel

@pytest.fixture(scope="module")
def visits(spark):
    def seen(person, period, line, condact=1, fexp=1.0, area=1):
        return dict(source_file="f", line_no=line, id_persona=person, periodo=period, anio=int(period[:4]), periodo_num=int(period[4:]),
                    condact=condact, fexp=fexp, area=area)
    return persons(spark, [seen(1, "202111", 1, 1, 10.0), seen(1, "202202", 2, 7), seen(2, "202111", 4, 9, 5.0), seen(2, "202111", 3, 2, 30.0),
                           seen(2, "202202", 5, 3, area=2), seen(3, "202111", 6), seen(None, "202202", 7), seen(1, "202113", 8),
                           seen(4, "202111", 9, None, None), seen(4, "202202", 10, None), seen(4, "202111", 11, 1, 1.0, area=2)])


def test_status_flows_across_the_turn_of_the_year(visits):
    got = {tuple(r) for r in panel.status_flows(visits).collect()}
    assert got == {(2021, 11, "employed", "unemployed", 1, 10.0, 25.0), (2021, 11, "employed", "employed", 1, 30.0, 75.0),
                   (2021, 11, "none", "none", 1, None, None)}


def test_attrition_counts_each_person_once(visits):
    got = {tuple(r) for r in panel.attrition(visits).collect()}
    assert got == {(2021, 11, 1, 4, 3, 25.0), (2021, 11, 2, 1, 1, 0.0), (2022, 2, 1, 2, None, None), (2022, 2, 2, 1, None, None),
                   (2021, 13, 1, 1, None, None)}


# ---------------------------------------------------------------- cantons


# ---------------------------------------------------------------- dwellings

def dwellings(spark, rows, keys="source_file string, line_no int, periodo string, anio int, periodo_num int, area string, id_hogar bigint, fexp double"):
    table = spark.createDataFrame(rows, keys + ", vi01 int, vi02 int")
    return table.select("*", *[F.lit(None).cast("int").alias(q) for q in housing.QUESTIONS if q not in ("vi01", "vi02")])


def test_answer_shares_add_up(spark):
    rows = [("f", i, "202403", 2024, 3, area, i, w, a, b) for i, (area, w, a, b) in enumerate(
        [("1", 1.0, 1, 5), ("1", 3.0, 2, None), ("1", None, 2, None), (None, 2.0, 1, None)])]
    got = {tuple(r)[2:] for r in housing.answer_shares(dwellings(spark, rows)).collect()}
    assert got == {("1", "vi01", 1, 1, 1.0, 25.0), ("1", "vi01", 2, 2, 3.0, 75.0), ("1", "vi02", 5, 1, 1.0, 100.0), (None, "vi01", 1, 1, 2.0, 100.0)}


def test_households_reconcile_and_carry_poverty(spark):
    people = persons(spark, [dict(periodo=p, anio=2024, periodo_num=int(p[4:]), id_hogar=h, fexp=1.0, ingpc=i) for p, h, i in
                             [("202403", 1, 40.0), ("202403", 1, 200.0), ("202403", 2, 1.0), ("202403", 2, 1.0), ("202403", None, 1.0), ("202404", 1, 9.0)]])
    homes = dwellings(spark, [("b", 1, "202403", 2024, 3, "1", 1, 1.0, 9, None), ("a", 2, "202403", 2024, 3, "1", 1, 1.0, 1, 4),
                              ("a", 3, "202405", 2024, 5, "1", 7, 1.0, 1, 4)])
    out = sorted(map(tuple, housing.reconcile_households(people, homes).collect()))
    assert out == [("202403", 2, 1, 1, 1, 0, 2), ("202404", 1, 0, 0, 1, 0, 1), ("202405", 0, 1, 0, 0, 1, 0)]
    poor = {tuple(r) for r in housing.poverty_by_answer(people, homes).collect()}
    assert poor == {(2024, 3, "vi01", 1, 2, 2.0, 50.0, 50.0), (2024, 3, "vi02", 4, 2, 2.0, 50.0, 50.0)}


def test_answers_of_dwellings_are_never_broadcast(spark, capfd):
    lines = raw(spark, S.DWELLING_COLUMNS, [dict(periodo="202403", id_hogar="1", vi01="1")])
    people = raw(spark, S.PERSON_COLUMNS, [dict(periodo="202403", id_hogar="1", ciudad="10150", fexp=w, ingpc="60") for w in ("1", "3")])
    found = housing.poverty_by_answer(by_period(ld.load_person_table(people)), ld.load_dwelling_table(lines))
    found.explain()
    joins = re.findall(r"(\w+Join) \[periodo", capfd.readouterr().out)
    assert joins == ["SortMergeJoin"]
    assert [tuple(r) for r in found.collect()] == [(2024, 3, "vi01", 1, 2, 4.0, 100.0, 0.0)]


def raw(spark, columns, rows):
    """Raw lines with text cells, NULL where a row names no value."""
    schema = "source_file string, file_modified timestamp, line_no int, " + ", ".join(f"{c} string" for c in columns)
    return spark.createDataFrame([("f", T0, i, *[r.get(c) for c in columns]) for i, r in enumerate(rows)], schema)


def test_every_overflowing_dwelling_column_is_named(spark):
    rows = [dict(periodo="202403", vi01=" 99999999999 ", vi02="-2147483649", hogar="99999999999"), dict(periodo="202403", vi01="0000000000005"),
            dict(vi01="99999999999"), dict(periodo="202403", hogar="9" * 19, id_hogar="1" * 39)]
    got = {tuple(r) for r in ld.dwelling_overflows(raw(spark, S.DWELLING_COLUMNS, rows)).collect()}
    assert got == {("f", 0, "vi01", " 99999999999 "), ("f", 0, "vi02", "-2147483649"), ("f", 3, "hogar", "9" * 19)}


# ---------------------------------------------------------------- sentinels

def test_sentinels_hold_no_null_and_turn_back(spark):
    rows = [dict(ciudad="10150", periodo="202403", p03="40", fexp="1,5", hogar="3"), dict(periodo="202403", ciudad=" "),
            dict(ciudad="10150", periodo="x"), dict(periodo="202403", p03="3000000000")]
    lines = raw(spark, S.PERSON_COLUMNS, rows)
    table = ld.load_person_table_with_sentinels(lines)
    kept = table.orderBy("line_no").collect()
    assert [(r.line_no, r.ciudad, r.p02, r.ingpc, r.cod_inf) for r in kept] == [(0, "010150", -404, -404.0, "-404"), (1, "-404", -404, -404.0, "-404")]
    assert all(v is not None for r in kept for v in r)
    assert ld.without_sentinels(table).collect() == ld.load_person_table(lines).collect()
