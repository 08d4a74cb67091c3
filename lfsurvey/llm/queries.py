"""The corpus operators with production settings, applied to whole tables.

Each function takes a session and the folder that holds the tables as Parquet:
``documents``, ``labels``, ``benchmark`` and ``embeddings``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lfsurvey.llm import chat, contamination, mixing, neardup, pii, repeats, runs, secrets, sharding, topk, toxicity, \
    vectorlinks

TOXIC_FROM = 0.3
MOST_TRAINING_ROWS = 20_000
MIX_WEIGHTS = {"domain": {"web": 1, "curated": 2}, "lang": {"en": 2}}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out() -> Column:
    """The quarter of all documents whose labels are kept for measuring."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4 == 2


def _span_list(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _of_kind(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def score_documents(docs: DataFrame, labels: DataFrame, into: str = "score") -> DataFrame:
    """``docs`` with a toxicity score as column ``into``, learned from the labels that aren't held out."""
    sample = toxicity.labelled_sample(docs, labels.where(~held_out()), MOST_TRAINING_ROWS)
    return toxicity.score_texts(docs, toxicity.train(sample, MOST_TRAINING_ROWS), into)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, and whether that makes it a toxic one."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return score_documents(docs, _table(spark, folder, "labels")) \
        .select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def mix_by_source(docs: DataFrame) -> DataFrame:
    """Copies of ``docs`` mixed by domain, language and source; the largest crawl is the domain "web"."""
    tree = {"domain": F.when(F.col("source") == "src0", "web").otherwise("curated"), "lang": F.col("lang"),
            "source": F.col("source")}
    return mixing.mix(docs, tree, MIX_WEIGHTS)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents to train on, and how often, for the wanted shares of domains, languages and sources."""
    return mix_by_source(_table(spark, folder, "documents")).select("doc_id", "lang", "source", "tokens", "epoch")


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Digests of all conversations as read back from their formatted text, and of the text to learn."""
    return chat.digests(chat.format_conversations(conversations))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to."""
    return neardup.near_duplicate_classes(_table(spark, folder, "documents").select("doc_id", "text"))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stays when strings of 200 bytes that occur twice are removed."""
    cut = repeats.remove_repeats(_table(spark, folder, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["finish"] - s["begin"])
    return cut.select("doc_id", (F.length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def run_digests(docs: DataFrame) -> DataFrame:
    """The periodic runs of words in each document, the longest of them, and digests of all runs and of the text without them."""
    found = runs.collapse_runs(docs.select("doc_id", "text"))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length, -r.start, -r.period)))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n"))), "")
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("r"), listed.alias("listed"), "collapsed") \
        .select("doc_id", "n_runs", (-F.col("r.col2")).alias("start"), "r.length", (-F.col("r.col3")).alias("period"),
                F.floor(1000 * F.col("r.length") / -F.col("r.col3")).alias("exponent_milli"),
                F.sha2("listed", 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the highest inner product to every fiftieth vector."""
    return topk.top_inner_products(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """How many vectors of its label each vector nearly equals, and the group that such links join."""
    return vectorlinks.near_duplicate_vectors(_table(spark, folder, "embeddings"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """E-mail addresses, IP addresses, card and phone numbers in each document."""
    spans = pii.find_personal_data(_table(spark, folder, "documents"))
    every = F.array_sort(F.concat("base", "added"), lambda a, b: F.when(_rank(a) != _rank(b), _rank(a) - _rank(b))
                         .otherwise(a["start"] - b["start"]))
    return spans.select("doc_id", *[_of_kind("base", k) for k in pii.KINDS],
                        F.sha2(_span_list(F.col("base")), 256).alias("base_sha256"), _span_list(every).alias("spans"))


def _rank(span: Column) -> Column:
    return F.array_position(F.array(*map(F.lit, pii.KINDS)), span["kind"]).cast("int")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, access keys and long hexadecimal strings in each document, encoded ones too."""
    spans = secrets.scan_texts(_table(spark, folder, "documents"))
    rank = lambda s: F.array_position(F.array(*map(F.lit, secrets.KINDS)), s["kind"])
    every = F.array_sort(F.concat("open", "hidden"), lambda a, b: F.when(
        a["start"] != b["start"], a["start"] - b["start"]).otherwise(rank(a) - rank(b)).cast("int"))
    return spans.select("doc_id", *[_of_kind("open", k) for k in secrets.KINDS],
                        F.sha2(_span_list(F.col("open")), 256).alias("base_sha256"), _span_list(every).alias("spans"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents contain, word for word or with small edits."""
    return contamination.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of nearly equal bytes, and the place in it, of each document."""
    docs = _table(spark, folder, "documents")
    return sharding.shard_rows(docs).select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
