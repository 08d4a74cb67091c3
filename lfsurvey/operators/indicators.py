"""The sixteen labour indicators and the two poverty rates, as aggregate columns.

Two definitions of the labour indicators are in use:

* the **dashboard** profile, computed from the typed person table: rates are
  ``100 * W(n) / W(d)`` over expansion weights, 0 when the denominator is
  empty, with status and age tests applied directly to the survey codes;
* the **batch** profile of the offline report: rates over harmonised fields
  (lenient numbers, cleaned weight and income, working-age / active /
  employed flags), rounded to two decimals and NULL when the denominator is
  not positive.

Each profile is a list of aggregate ``Column``s, so any grouping (by area,
parish, province, file or city) is one ``groupBy(keys).agg(*measures)`` with
partial aggregation before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lfsurvey.functions import text as tx
from lfsurvey.functions.measures import percent_or_zero, percent_rounded, weighted_total
from lfsurvey.schemas import INDICATOR_NAMES

# Default income-poverty lines (per-capita household income).
POVERTY_LINE = 91.43
EXTREME_POVERTY_LINE = 51.53


def _lit(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


# ------------------------------------------------------------ dashboard profile

def view_rates() -> dict[str, tuple[Column, Column]]:
    """Numerator and denominator test of each dashboard-profile indicator that is a plain rate."""
    c, a, p07 = F.col("condact"), F.col("p03"), F.col("p07")
    act, emp = c.between(1, 8), c.between(1, 6)
    youth, young_adult, child = a.between(15, 24), a.between(18, 29), a.between(5, 14)
    return {
        "tpg": ((a >= 15) & act, a >= 15),
        "tpb": (act, F.lit(True)),
        "td": (c.isin(7, 8), act),
        "empleo_total": (emp, act),
        "formal": (F.col("secemp") == 1, emp),
        "informal": (F.col("secemp") == 2, emp),
        "adecuado": (c == 1, act),
        "subempleo": (c.isin(2, 3), act),
        "no_remunerado": (c == 5, act),
        "otro_no_pleno": (c == 4, act),
        "nini": (youth & ((p07 == 2) | p07.isNull()), youth),
        "desempleo_juvenil": (young_adult & c.isin(7, 8), young_adult & act),
        "trabajo_infantil": (child & (emp | (F.col("p24") > 0)), child),
        "manufactura_empleo": (F.col("rama1") == 3, emp),
    }


def view_measures(weight: str = "fexp", total: Callable[[Column, Column], Column] = weighted_total) -> list[Column]:
    """The sixteen dashboard-profile measures over the typed person columns, in report order.

    ``total`` gives the sum of a value over the rows that pass a test.
    """
    w = F.col(weight)
    c, sex = F.col("condact"), F.col("p02")
    men, women, act = sex == 1, sex == 2, c.between(1, 8)

    def share_or_zero(n, d):
        # Rate of a subgroup whose empty numerator counts as 0; NULL when d is empty or 0.
        return F.try_divide(F.lit(100.0) * F.coalesce(total(w, n), F.lit(0.0)), F.nullif(total(w, d), F.lit(0.0)))

    gap_adequate = F.coalesce(
        share_or_zero(men & (c == 1), men & act) - share_or_zero(women & (c == 1), women & act),
        F.lit(0.0))

    def mean_income(s):
        earners = s & (F.col("ingrl") > 0)
        return F.try_divide(total(w * F.col("ingrl"), earners), F.nullif(total(w, earners), F.lit(0.0)))

    m, f = mean_income(men), mean_income(women)
    gap_pay = F.coalesce(F.try_divide(F.lit(100.0) * (m - f), F.nullif(m, F.lit(0.0))), F.lit(0.0))
    measures = {name: percent_or_zero(total(w, n), total(w, d)) for name, (n, d) in view_rates().items()}
    measures |= {"brecha_adecuado_hm": gap_adequate, "brecha_salarial_hm": gap_pay}
    return [measures[name].alias(name) for name in INDICATOR_NAMES]


def view_totals_and_measures() -> tuple[list[Column], list[Column]]:
    """The sums behind the dashboard-profile measures, and the measures as expressions of those sums' columns.

    Sums of separate sets of persons can be added up before the measures are taken.
    """
    totals = []

    def total(value: Column, test: Column) -> Column:
        totals.append(weighted_total(value, test).alias(f"total_{len(totals)}"))
        return F.col(f"total_{len(totals) - 1}")
    measures = view_measures(total=total)
    return totals, measures


VIEW_INPUTS = ("fexp", "condact", "p03", "p02", "secemp", "ingrl", "p07", "p24", "rama1")


def poverty_measures(poverty_line=POVERTY_LINE, extreme_line=EXTREME_POVERTY_LINE,
                     weight: str = "fexp") -> list[Column]:
    """Weighted shares of persons with ``0 < ingpc < line``, over everyone (NULL income included)."""
    w, inc = F.col(weight), F.col("ingpc")
    total = weighted_total(w)
    return [
        percent_or_zero(weighted_total(w, (inc > 0) & (inc < _lit(poverty_line))), total)
        .alias("tasa_pobreza_ingresos"),
        percent_or_zero(weighted_total(w, (inc > 0) & (inc < _lit(extreme_line))), total)
        .alias("tasa_pobreza_extrema_ingresos"),
    ]


POVERTY_INPUTS = ("fexp", "ingpc")


# ------------------------------------------------------------ batch profile

def sector_from_code(secemp) -> Column:
    """Employment sector from the survey's own sector code, 4 (unknown) when missing."""
    return F.coalesce(tx.lenient_number(secemp).try_cast("int"), F.lit(4))


def sector_from_firm(size, ruc, category) -> Column:
    """Employment sector derived when a file has no sector code.

    Size class 2 is formal; size class 1 is formal with tax registration (RUC)
    1 and informal otherwise; else job category 10 (domestic work) is 3; else 4.
    """
    s, r, d = tx.lenient_number(size), tx.lenient_number(ruc), tx.lenient_number(category)
    return (F.when(s == 2, 1).when((s == 1) & (r == 1), 1).when(s == 1, 2)
            .when(d == 10, 3).otherwise(4))


def not_studying_flag(study) -> Column:
    """Code 2, or text no / 0 / n / ninguno / empty (any case); a missing cell is false."""
    study_c = tx.col_(study)
    return F.coalesce(
        (tx.lenient_number(study_c) == 2) | F.lower(study_c).isin("no", "0", "n", "ninguno", ""),
        F.lit(False))


def harmonized_fields(age, sex, status, weight, income, study, sector: Column) -> list[Column]:
    """Per-person fields of the batch profile from raw text cells.

    Age, sex and status are lenient numbers; the weight keeps its first run of
    digits and dots; income outside (0, 999999) is missing.  Working age needs
    age 15+ and a positive weight, the labour force adds status 1-8 and
    employment status 1-6; a missing value makes a flag false.
    """
    age_v = tx.lenient_number(age)
    status_v = tx.lenient_number(status)
    weight_v = tx.parse_weight(weight)
    pet = F.coalesce((age_v >= 15) & (weight_v > 0), F.lit(False))
    pea = pet & F.coalesce(status_v.between(1, 8), F.lit(False))
    occ = pea & F.coalesce(status_v.between(1, 6), F.lit(False))
    not_studying = F.lit(None).cast("boolean") if study is None else not_studying_flag(study)
    return [
        age_v.alias("age"),
        tx.lenient_number(sex).alias("sex"),
        status_v.alias("status"),
        weight_v.alias("weight"),
        tx.clean_income(tx.lenient_number(income)).alias("income"),
        pet.alias("pet"), pea.alias("pea"), occ.alias("occ"),
        sector.cast("int").alias("sector"),
        not_studying.alias("not_studying"),
    ]


def batch_extra_fields(hours, industry) -> list[Column]:
    """Hours worked (lenient, NULL without a column) and whether the industry is manufacturing."""
    h = F.lit(None).cast("double") if hours is None else tx.lenient_number(hours)
    manuf = F.lit(None).cast("boolean") if industry is None else \
        F.coalesce(tx.strip(industry) == "3", F.lit(False))
    return [h.alias("hours"), manuf.alias("manufacturing")]


def batch_measures(has_study: Column | bool = True, has_industry: Column | bool = True) -> list[Column]:
    """The sixteen batch-profile rates over harmonised fields, in report order.

    Flags say whether the group's source file has a study or industry column;
    without one, NiNi or manufacturing is NULL.  A file without an hours
    column has NULL ``hours``, which drops the hours test of child labour.
    """
    w = F.col("weight")
    status, age, sex = F.col("status"), F.col("age"), F.col("sex")
    pet, pea, occ = F.col("pet"), F.col("pea"), F.col("occ")

    def B(p=None):
        return F.coalesce(weighted_total(w, p), F.lit(0.0))

    def P(n, d):
        return percent_rounded(n, d)

    b_pea, b_occ = B(pea), B(occ)
    men, women = sex == 1, sex == 2
    pea_m, pea_w = B(pea & men), B(pea & women)
    h = F.try_divide(B(occ & (status == 1) & men), pea_m)
    wv = F.try_divide(B(occ & (status == 1) & women), pea_w)
    gap_adequate = F.when((pea_m > 0) & (pea_w > 0), P(h - wv, h))

    earner = occ & F.col("income").isNotNull()

    def mean_income(s):
        return F.try_divide(
            F.sum(F.when(earner & s, F.col("income") * w)), F.sum(F.when(earner & s, w)))

    mh, mw = mean_income(men), mean_income(women)
    gap_pay = F.when((F.count_if(earner & men) > 0) & (F.count_if(earner & women) > 0), P(mh - mw, mh))

    youth = age.between(15, 24)
    young_pea = pea & age.between(18, 29)
    child = age.between(5, 14)
    worked = status.between(1, 6)
    hours_test = F.coalesce(F.col("hours"), F.lit(0.0)) > 0
    child_work = worked | hours_test
    return [
        P(b_pea, B(pet)).alias("tpg"),
        P(b_pea, B()).alias("tpb"),
        P(B(pea & status.isin(7, 8)), b_pea).alias("td"),
        P(b_occ, b_pea).alias("empleo_total"),
        P(B(occ & (F.col("sector") == 1)), b_occ).alias("formal"),
        P(B(occ & (F.col("sector") == 2)), b_occ).alias("informal"),
        P(B(occ & (status == 1)), b_pea).alias("adecuado"),
        P(B(occ & status.isin(2, 3)), b_pea).alias("subempleo"),
        P(B(occ & (status == 5)), b_pea).alias("no_remunerado"),
        P(B(occ & (status == 4)), b_pea).alias("otro_no_pleno"),
        gap_adequate.alias("brecha_adecuado_hm"),
        gap_pay.alias("brecha_salarial_hm"),
        F.when(_lit(has_study), P(B(youth & F.col("not_studying") & status.isin(7, 8, 9)), B(youth)))
        .alias("nini"),
        P(B(young_pea & status.isin(7, 8)), B(young_pea)).alias("desempleo_juvenil"),
        P(B(child & child_work), B(child)).alias("trabajo_infantil"),
        F.when(_lit(has_industry), P(B(occ & F.col("manufacturing")), b_occ)).alias("manufactura_empleo"),
    ]


def aggregate(df: DataFrame, keys: list, measures: list[Column]) -> DataFrame:
    """One row per group present, keys first, then the measures."""
    return df.groupBy(*keys).agg(*measures)
