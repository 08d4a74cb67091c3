"""Dwellings: answers to the housing questions, and whether they match the persons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lfsurvey import schemas as S
from lfsurvey.operators.indicators import poverty_measures

QUESTIONS = tuple(c for c in S.DWELLING_COLUMNS if c.startswith("vi"))


def answers() -> Column:
    """The questions that a dwelling row answers, as an array of ``question`` and ``answer``."""
    every = F.array(*[F.struct(F.lit(q).alias("question"), F.col(q).alias("answer")) for q in QUESTIONS])
    return F.filter(every, lambda a: a.answer.isNotNull())


def answer_shares(dwellings: DataFrame) -> DataFrame:
    """Households and their weight per year, month, area, question and answer, with the answer's share.

    Columns become rows within each task, which sums them before anything is shuffled.
    """
    keys = ["anio", "periodo_num", "area", "question"]
    counted = dwellings.select(*keys[:3], "fexp", F.explode(answers()).alias("a")).groupBy(*keys[:3], "a.question", "a.answer") \
        .agg(F.count("*").alias("households"), F.sum("fexp").alias("weighted_households"))
    everyone = F.sum("weighted_households").over(Window.partitionBy(*keys))
    return counted.withColumn("share", F.try_divide(100 * F.col("weighted_households"), everyone))


def reconcile_households(persons: DataFrame, dwellings: DataFrame) -> DataFrame:
    """Per survey period, the households that persons, dwellings or both describe.

    Each side is first reduced to one row per household, then both are counted together.
    """
    def households(table, person_rows, dwelling):
        return table.where("id_hogar is not null").groupBy("periodo", "id_hogar") \
            .agg(person_rows.alias("person_rows"), F.lit(dwelling).alias("dwelling"))
    both = households(persons, F.count("*"), 0).union(households(dwellings, F.lit(0).cast("long"), 1)) \
        .groupBy("periodo", "id_hogar").agg(F.sum("person_rows").alias("person_rows"), F.max("dwelling").alias("dwelling"))
    in_persons, in_dwellings = F.col("person_rows") > 0, F.col("dwelling") == 1
    alone = in_persons & ~in_dwellings
    return both.groupBy("periodo").agg(
        F.count_if(in_persons).alias("person_households"), F.count_if(in_dwellings).alias("dwelling_households"),
        F.count_if(in_persons & in_dwellings).alias("matched"), F.count_if(alone).alias("persons_only"),
        F.count_if(~in_persons).alias("dwellings_only"),
        F.sum(F.when(alone, F.col("person_rows")).otherwise(0)).alias("persons_without_dwelling"))


def poverty_by_answer(persons: DataFrame, dwellings: DataFrame) -> DataFrame:
    """Poverty rates of the people behind each answer to each housing question, per year and month.

    Of several dwelling rows of a household in a period the first by file and line counts.  Members of a
    household with the same income are one row with their number and total weight before answers become
    rows.  Both sides grow with the survey, so neither is broadcast, however small the planner takes it to be.
    """
    first = F.min(F.struct("source_file", "line_no", F.array(*QUESTIONS).alias("answers")))
    homes = dwellings.where("id_hogar is not null").groupBy("periodo", "id_hogar").agg(first["answers"].alias("answers"))
    members = persons.where("id_hogar is not null").groupBy("periodo", "id_hogar", "anio", "periodo_num", "ingpc") \
        .agg(F.count("*").alias("persons"), F.sum("fexp").alias("fexp"))
    answered = members.join(homes.hint("merge"), ["periodo", "id_hogar"]) \
        .select("anio", "periodo_num", "persons", "fexp", "ingpc", F.posexplode("answers").alias("i", "answer")).where("answer is not null")
    rates = answered.groupBy("anio", "periodo_num", "i", "answer") \
        .agg(F.sum("persons").alias("persons"), F.sum("fexp").alias("population"), *poverty_measures())
    question = F.get(F.array(*map(F.lit, QUESTIONS)), "i").alias("question")
    return rates.select("anio", "periodo_num", question, *rates.columns[3:])
