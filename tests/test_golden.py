"""A twelve-person table whose indicator values are worked out by hand for both profiles."""

import pytest
from pyspark.sql import functions as F

from lfsurvey.operators import indicators as ind
from lfsurvey.schemas import INDICATOR_NAMES

# Made-up survey answers, chosen to separate the two indicator profiles.
GOLDEN = """\
1;202312;1;170150;100;1;40;1;1;3;2;40;1000;400
2;202312;1;170150;100;2;35;1;1;7;2;40;800;400
3;202312;1;170150;50;1;22;2;2;3;2;20;200;91.43
4;202312;1;170150;50;2;20;7;;;2;;;80
5;202312;1;010150;100;2;17;9;;;;;;51.53
6;202312;1;010150;50;1;12;5;2;3;1;10;;40
7;202312;1;010150;50;2;10;0;;;1;;;0
8;202312;1;010150;50;1;50;4;2;1;2;30;999999;
9;202312;1;010150;100;2;28;3;2;7;2;15;150;60
10;202312;1;010150;50;2;60;5;2;1;2;20;-1;120
11;202312;2;999999;100;1;45;1;1;1;2;40;600;300
12;202312;2;999999;;2;30;8;;;2;;;30"""
COLUMNS = "id_persona periodo area ciudad fexp p02 p03 condact secemp rama1 p07 p24 ingrl ingpc".split()

VIEW = {
    1: dict(tpg=83.33, tpb=78.57, td=9.09, empleo_total=90.91, formal=40.00, informal=60.00, adecuado=36.36,
            subempleo=27.27, no_remunerado=18.18, otro_no_pleno=9.09, brecha_adecuado_hm=6.67,
            brecha_salarial_hm=99.81, nini=100.00, desempleo_juvenil=25.00, trabajo_infantil=50.00,
            manufactura_empleo=40.00, tasa_pobreza_ingresos=42.86, tasa_pobreza_extrema_ingresos=7.14),
    2: dict(tpg=100.00, tpb=100.00, td=0.00, empleo_total=100.00, formal=100.00, informal=0.00, adecuado=100.00,
            subempleo=0.00, no_remunerado=0.00, otro_no_pleno=0.00, brecha_adecuado_hm=0.00,
            brecha_salarial_hm=0.00, nini=0.00, desempleo_juvenil=0.00, trabajo_infantil=0.00,
            manufactura_empleo=0.00, tasa_pobreza_ingresos=0.00, tasa_pobreza_extrema_ingresos=0.00),
}
BATCH = {
    1: dict(tpg=83.33, tpb=71.43, td=10.00, empleo_total=90.00, formal=44.44, informal=55.56, adecuado=40.00,
            subempleo=30.00, no_remunerado=10.00, otro_no_pleno=10.00, brecha_adecuado_hm=33.33,
            brecha_salarial_hm=35.23, nini=25.00, desempleo_juvenil=25.00, trabajo_infantil=50.00,
            manufactura_empleo=33.33),
    2: dict(tpg=100.00, tpb=100.00, td=0.00, empleo_total=100.00, formal=100.00, informal=0.00, adecuado=100.00,
            subempleo=0.00, no_remunerado=0.00, otro_no_pleno=0.00, brecha_adecuado_hm=None,
            brecha_salarial_hm=None, nini=None, desempleo_juvenil=None, trabajo_infantil=None,
            manufactura_empleo=0.00),
    None: dict(tpg=85.71, tpb=75.00, td=8.33, empleo_total=91.67, formal=54.55, informal=45.45, adecuado=50.00,
               subempleo=25.00, no_remunerado=8.33, otro_no_pleno=8.33, brecha_adecuado_hm=50.00,
               brecha_salarial_hm=30.15, nini=25.00, desempleo_juvenil=25.00, trabajo_infantil=50.00,
               manufactura_empleo=27.27),
}


@pytest.fixture(scope="module")
def raw(spark):
    rows = [tuple(None if v == "" else v for v in line.split(";")) for line in GOLDEN.splitlines()]
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in COLUMNS))


def _typed(raw):
    ints = ["p02", "p03", "condact", "secemp", "rama1", "p07", "p24"]
    return raw.select("area", *[F.col(c).cast("int").alias(c) for c in ints],
                      *[F.col(c).cast("double").alias(c) for c in ("fexp", "ingrl", "ingpc")])


def _check(row, expected):
    for name, value in expected.items():
        got = row[name]
        if value is None:
            assert got is None, name
        else:
            assert got is not None and abs(got - value) < 0.006, (name, got, value)


@pytest.mark.parametrize("area", [1, 2])
def test_view_profile(raw, area):
    df = _typed(raw).filter(F.col("area") == str(area))
    row = df.agg(*ind.view_measures(), *ind.poverty_measures()).first()
    _check(row, VIEW[area])


@pytest.mark.parametrize("area", [1, 2, None])
def test_batch_profile(raw, area):
    df = raw if area is None else raw.filter(F.col("area") == str(area))
    fields = df.select(*ind.harmonized_fields("p03", "p02", "condact", "fexp", "ingrl", "p07",
                                              ind.sector_from_code("secemp")),
                       *ind.batch_extra_fields("p24", "rama1"))
    row = fields.agg(*ind.batch_measures()).first()
    _check(row, BATCH[area])
    assert list(row.asDict()) == list(INDICATOR_NAMES)


def test_extreme_poverty_never_exceeds_poverty(raw):
    row = _typed(raw).agg(*ind.poverty_measures()).first()
    assert row["tasa_pobreza_extrema_ingresos"] <= row["tasa_pobreza_ingresos"]


def test_scaling_weights_changes_no_rate(raw):
    base = _typed(raw)
    scaled = base.withColumn("fexp", F.col("fexp") * 4)
    a = base.agg(*ind.view_measures()).first()
    b = scaled.agg(*ind.view_measures()).first()
    for n in INDICATOR_NAMES:
        assert abs(a[n] - b[n]) < 1e-9, n


def test_reports_shuffle_only_the_columns_they_need(spark, sf0001):
    from lfsurvey.plans import persons
    plan = persons.indicators_by_area(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    window = next(line for line in plan.splitlines() if "Window" in line)
    below = plan[plan.index(window):].splitlines()[1]
    assert "Project" in below and len(below.split(" AS ")) < 20 and "reject_reason" not in below
