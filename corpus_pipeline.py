"""From raw documents to training tokens: each stage works on what the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.llm import bpe, contamination, neardup, substrings, toxicity
from barcast.llm.queries import TOXIC_FROM, rank_file, read
from barcast.session import new_run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that score as toxic go; the scorer learns from the labelled documents."""
    labels = read(spark, tables, "labels").select("doc_id", F.col("toxic").alias("label"))
    model = toxicity.toxicity_model(docs, labels)
    columns = [F.col(f"`{c}`") for c in docs.columns]
    return toxicity.score_toxicity(docs, model).where(F.col("toxicity") < TOXIC_FROM).select(*columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Of each group of near-duplicates the document with the smallest id stays."""
    return neardup.drop_near_duplicates(docs, "doc_id")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Passages that stand in several places are cut from the texts."""
    columns = [F.col(f"`{c}`") for c in docs.columns if c != "n_chars"]
    cut = substrings.remove_repeated_passages(docs)
    return cut.select(*columns, F.length("text").cast("long").alias("n_chars")).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold a benchmark passage go."""
    return contamination.drop_contaminated(docs, read(spark, tables, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of every text that is left."""
    return bpe.encode(docs.select("doc_id", "lang", "source", "text"), rank_file()).drop("text").withColumn(
        "n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark passages", drop_benchmark_leaks),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents table, each written to the shared work folder and read again."""
    folder, docs = new_run_dir(spark, "corpus"), read(spark, tables, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
