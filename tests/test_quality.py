"""Inequality, filled incomes, revisions and lost values on small tables made up here."""

import datetime as dt
import math
import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from lfsurvey import schemas as S
from lfsurvey.functions.text import parse_integer
from lfsurvey.operators import imputation, ledger
from lfsurvey.operators import loading as ld
from lfsurvey.operators.deliveries import latest_rows
from lfsurvey.plans import jobs, persons

T0 = dt.datetime(2024, 5, 1)


def raw(spark, columns, rows):
    """Raw lines with text cells, NULL where a row names no value."""
    schema = "source_file string, file_modified timestamp, line_no int, " + ", ".join(f"{c} string" for c in columns)
    return spark.createDataFrame([(r.get("file", "f"), r.get("when", T0), r.get("line", i), *[r.get(c) for c in columns])
                                  for i, r in enumerate(rows)], schema)


def close(a, b):
    return (a is None) == (b is None) and (a is None or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9))


# ---------------------------------------------------------------- inequality

def _measured(people):
    """Gini index, median and shares straight from their definitions."""
    people = sorted((x, w) for x, w in people if x and w and x > 0 and w > 0)
    if not people:
        return 0, None, None, None, None
    W, T = sum(w for _, w in people), sum(w * x for x, w in people)
    gini = sum(w * v * abs(x - y) for x, w in people for y, v in people) / (2 * W * T)
    below, median, low, high = 0.0, None, 0.0, 0.0
    for x, w in people:
        if median is None and (below + w) / W >= 0.5 - 1e-9:
            median = x
        low += x * max(min(below + w, 0.4 * W) - below, 0)
        high += x * max(below + w - max(below, 0.9 * W), 0)
        below += w
    return len(people), gini, median, 100 * low / T, 100 * high / T


# ---------------------------------------------------------------- filled incomes

def test_incomes_come_evenly_from_comparable_persons(spark, monkeypatch):
    monkeypatch.setattr(imputation, "LINES_TOGETHER", 7)  # many stretches in a small table
    rng = random.Random(2)
    rows = [(f"f{i % 3}", T0, i, "202403", rng.choice(["1", "01", None]), rng.choice([1, None]), rng.choice([1, 2, 5, 7, None]),
             rng.choice([None, 0.0, 999999.0, 100.0 + i])) for i in range(300)] + [("g", T0, 1, "202404", "1", 1, 6, None)]
    people = spark.createDataFrame(rows, "source_file string, file_modified timestamp, line_no int, periodo string, area string, p02 int, condact int, ingrl double")
    found = imputation.fill_incomes(people)
    got = {(r.source_file, r.line_no): r for r in found.collect()}
    person = {(r[0], r[2]): r for r in rows}
    assert set(got) == {k for k, r in person.items() if r[6] in (1, 2, 3, 4, 6)}
    alike = lambda r: (r[3], r[4] and int(r[4]), r[5], r[6])
    donors, served = defaultdict(list), Counter()
    for k, r in person.items():
        if k in got and r[7] and r[7] < 999999:
            donors[alike(r)].append(k)
            assert (got[k].income, got[k].filled, got[k].donor_file) == (r[7], False, None)
    for k, r in got.items():
        if r.filled:
            donor = person[r.donor_file, r.donor_line]
            assert alike(donor) == alike(person[k]) and r.income == donor[7]
            served[r.donor_file, r.donor_line] += 1
        elif k not in donors[alike(person[k])]:
            assert r.income is None and not donors[alike(person[k])]
    for group in filter(None, donors.values()):
        times = [served[d] for d in group]
        assert max(times) - min(times) <= 1
    again = imputation.fill_incomes(people.orderBy(F.desc("line_no")))
    assert sorted(map(str, again.collect())) == sorted(map(str, got.values()))

    table = {(r.source_file, r.line_no): r.ingrl for r in imputation.with_incomes(people, found).collect()}
    assert table == {k: got[k].income if k in got else r[7] for k, r in person.items()}


def test_filled_incomes_reach_the_persons_in_one_shuffle(spark):
    schema = "source_file string, file_modified timestamp, line_no int, condact int, ingrl double"
    people = spark.createDataFrame([("f", T0, 1, 1, None), ("f", T0, 1, 1, None), ("f", T0, 2, 1, 5.0), ("f", T0, 3, 9, 7.0), ("f", T0, 4, 1, -1.0)], schema)
    incomes = spark.createDataFrame([("f", T0, 1, 5.0), ("f", T0, 2, 5.0), ("f", T0, 4, None)], "source_file string, file_modified timestamp, line_no int, income double")
    table = imputation.with_incomes(people, incomes)
    assert sorted((r.line_no, r.ingrl) for r in table.collect()) == [(1, 5.0), (2, 5.0), (3, 7.0), (4, None)]
    plan = table._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    assert plan.count("Exchange") == 1 and "WindowGroupLimit" not in plan


# ---------------------------------------------------------------- revisions


# ---------------------------------------------------------------- lost values

def test_lost_values_are_counted_per_column(spark):
    good = dict(ciudad="10150", periodo="202403")
    rows = [good | dict(p03="5.0", fexp="1.234,5", p02="1"), good | dict(p03=" 40 ", fexp=" ", p02="x"), good | dict(p03="NA", fexp="2,5", p02=" y"),
            dict(p03="5.0"), good | dict(p03="6.0", line=0, file="g")]
    lines = raw(spark, S.PERSON_COLUMNS, rows + rows[:1])
    lines = lines.withColumn("line_no", F.when(F.col("line_no") == 5, 0).otherwise(F.col("line_no")))  # the repeated line keeps its number
    got = {tuple(r) for r in ld.lost_person_values(lines).collect()}
    assert got == {("f", "p03", 2, 1, 50.0, 0, "5.0"), ("f", "fexp", 2, 1, 50.0, 0, "1.234,5"), ("f", "p02", 3, 2, 200 / 3, 1, "x"),
                   ("g", "p03", 1, 1, 100.0, 0, "6.0")}
    homes = raw(spark, S.DWELLING_COLUMNS, [dict(periodo="202403", vi01="uno", upm="7"), dict(periodo="202403", estrato="x")])
    assert [tuple(r) for r in ld.lost_dwelling_values(homes).collect()] == [("f", "vi01", 1, 1, 100.0, 0, "uno")]


# ---------------------------------------------------------------- declared tables

def test_declared_tables_hold_the_last_load_by_period(spark, sf0001, tmp_path):
    one_file = tmp_path / "one"
    for name in ("persona_rows", "vivienda_rows", "geo_dictionary"):
        rows = spark.read.parquet(f"{sf0001}/{name}.parquet")
        if name == "persona_rows":
            rows = rows.where(F.col("source_file") == rows.agg(F.min("source_file")).first()[0])
        rows.write.parquet(f"{one_file}/{name}.parquet")
    for folder in (str(one_file), sf0001):
        got = {r["table"]: r["n_rows"] for r in jobs.declare_tables(spark, folder, str(tmp_path / "store"), "declared").collect()}
        assert got["declared.enemdu_persona"] == persons.persons(spark, folder).count() > 0
        assert got["declared.indicadores_persona_nacionales"] == persons.indicators_by_area(spark, folder).count()
    by_file = spark.table("declared.enemdu_persona").groupBy(F.input_file_name().alias("file")) \
        .agg(F.min("periodo").alias("low"), F.max("periodo").alias("high")).orderBy("low", "high").collect()
    assert all(a.high <= b.low for a, b in zip(by_file, by_file[1:]))


def _shuffled_columns(capfd, table):
    """The number of columns that each shuffle of the plan moves."""
    table.explain("formatted")
    return [int(n) for n in re.findall(r"\) Exchange\nInput \[(\d+)\]", capfd.readouterr().out)]


def test_file_versions_compare_lines_without_shuffling_cells(spark, capfd):
    T1 = T0 + dt.timedelta(days=1)
    cells = [("a", T0, 0, "1", None), ("a", T0, 1, "1", "2"), ("a", T0, 2, "12", "3"), ("a", T0, 3, "5", "5"), ("a", T0, 9, "5", "5"),
             ("a", T1, 0, "1", ""), ("a", T1, 1, "1", "2"), ("a", T1, 2, "1", "23"), ("a", T1, 3, "5", "5"), ("a", T1, 3, "5", "5"),
             ("a", T1, 4, None, None), ("b", T0, 0, "1", "1")]
    rows = [dict(file=f, when=w, line=n, p02=x, p03=y) for f, w, n, x, y in cells]
    persons_, homes = raw(spark, S.PERSON_COLUMNS, rows), raw(spark, S.DWELLING_COLUMNS, [])
    found = ledger.latest_file_versions(persons_, homes)
    assert max(_shuffled_columns(capfd, found)) < 12
    assert {tuple(r)[1:3] + tuple(r)[5:] for r in found.collect()} == {("a", 2, 5, 3), ("b", 1, 1, None)}


def test_integers_are_the_same_with_and_without_trimming(spark):
    texts = [None, "", " ", "5", "-5", "05", "+5", "--5", "-", "5.0", "5.", ".5", "/5", " 5", "5\t", "5\xa0", "\x005", "5\x00", "5\x7f", "5 5", "1e3",
             "NA", "2147483647", "2147483648", "-2147483648", " 2147483648 ", "\u0665"]
    rows = spark.createDataFrame([(x,) for x in texts], "x string")
    got = rows.selectExpr("x", ld._integer_sql("x", "INT") + " AS n").withColumn("expected", parse_integer("x")).collect()
    assert [r for r in got if r.n != r.expected] == []
    assert sum(r.n is not None for r in got) == 8


def test_latest_deliveries_are_picked_without_shuffling_lines(spark, capfd):
    rows = [dict(file="a", line=0, when=T0, p02="1"), dict(file="a", line=0, when=T0 + dt.timedelta(days=1), p02="2")]
    found = latest_rows(raw(spark, S.PERSON_COLUMNS, rows))
    assert max(_shuffled_columns(capfd, found)) == 2
    assert [r.p02 for r in found.collect()] == ["2"]


def test_both_reports_are_made_from_lines_derived_once(spark, sf0001, tmp_path, monkeypatch):
    derived = []
    monkeypatch.setattr(persons, "report_lines", lambda *a, f=persons.report_lines: derived.append(a) or f(*a))
    jobs.export_indicator_reports(spark, sf0001, str(tmp_path))
    assert len(derived) == 1
    for name, expected in (("ciudad", persons.indicators_by_city), ("nac", persons.indicators_national)):
        written = spark.read.option("header", True).csv(str(tmp_path / f"indicadores_{name}"))
        assert written.count() == expected(spark, sf0001).count() > 0
