"""From raw documents to training shards, in five stages.

Each stage takes a session, the documents that the stage before it kept, and the
folder with the tables it needs besides them.  ``run`` saves what each stage
returns, so a lost executor never costs more than the stage it was working on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lfsurvey.llm import contamination, neardup, queries, sharding
from lfsurvey.sinks import cut_lineage


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score is low."""
    name = "toxicity"
    while name in docs.columns:
        name = f"_{name}"
    scored = queries.score_documents(docs, spark.read.parquet(f"{folder}/labels.parquet"), name)
    return scored.where(F.col(name) < queries.TOXIC_FROM).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    return neardup.keep_one_per_class(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark passages."""
    return contamination.drop_leaking(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the wanted shares of domains, languages and sources ask for."""
    return queries.mix_by_source(docs.select(F.struct("*").alias("whole"), "doc_id", "text", "lang", "source")).select("whole.*")


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents with their shard and their place in it."""
    return sharding.shard_rows(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mixture", mix_sources),
    ("shards", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The sharded training documents made from the ``documents`` table in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, folder))
    return docs
