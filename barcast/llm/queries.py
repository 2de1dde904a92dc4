"""The corpus jobs over the tables of a folder: documents, labels, pages, embeddings,
benchmark and conversations, one ``<name>.parquet`` each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.llm import (
    bpe, chat, contamination, html, licenses, manifest, neardup, packing, quality, substrings, topk, toxicity, whitening,
)
from barcast.llm.labels import held_out

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_FILE = "word_bpe_49k.json"
GOOD_FROM = TOXIC_FROM = 0.3


def rank_file(folder: str | None = None) -> str:
    """The tokenizer's rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)


def word_file(folder: str | None = None) -> str:
    """The word tokenizer's file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], WORD_FILE)


def read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def training_labels(spark: SparkSession, tables: str, label: str, parts: int, part: int) -> DataFrame:
    """Labels of the documents that a classifier may learn from."""
    labels = read(spark, tables, "labels").where(~held_out("doc_id", parts, part))
    return labels.select("doc_id", F.col(label).alias("label"))


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, by exact integer inner product."""
    vectors = read(spark, tables, "embeddings").select("vec_id", "embedding")
    return topk.nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return licenses.scan_licenses(read(spark, tables, "documents").select("doc_id", "text"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of every document; a fifth of the labelled ones are held out of training."""
    docs = read(spark, tables, "documents").select("doc_id", "text")
    model = quality.quality_model(docs, training_labels(spark, tables, "quality", 5, 0))
    scored = quality.score_quality(docs, model)
    return scored.select(
        "doc_id", held_out("doc_id", 5, 0).alias("held_out"), F.col("quality").alias("score"),
        (F.col("quality") >= GOOD_FROM).cast("int").alias("predicted"),
    )


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Number and digest of every document's token ids, and digest of the text decoded from them."""
    return bpe.token_digests(read(spark, tables, "documents"), rank_file(), ["doc_id"])


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document with its nearest examples; a quarter of the labels is held out."""
    docs = read(spark, tables, "documents").select("doc_id", "text")
    model = toxicity.toxicity_model(docs, training_labels(spark, tables, "toxic", 4, 2))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select(
        "doc_id", held_out("doc_id", 4, 2).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"), "example_ids", "example_cosines",
    )


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Words removed from every document as part of repeated passages, and a digest of the rest."""
    cut = substrings.remove_repeated_passages(read(spark, tables, "documents").select("doc_id", "text"))
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def formatted_conversations(spark: SparkSession, tables: str) -> DataFrame:
    """Every conversation in the canonical chat format."""
    return chat.format_conversations(read(spark, tables, "conversations"))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every web page."""
    pages = html.extract_main_text(read(spark, tables, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold passages of benchmark items."""
    return contamination.find_benchmark_overlaps(read(spark, tables, "documents"), read(spark, tables, "benchmark"))


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    return neardup.near_duplicate_groups(read(spark, tables, "documents"), ["doc_id"])


def document_proofs(spark: SparkSession, tables: str) -> DataFrame:
    """A Merkle proof for every document, tried on a copy in which half of the texts lost their line breaks."""
    docs = read(spark, tables, "documents")
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    text = F.when(altered, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    copy = manifest.digest_of(["doc_id", "source", "lang", "n_chars", text])
    proofs = manifest.prove_documents(docs, keep={"copy": copy}).withColumn("folded_root", manifest.fold("copy", "path"))
    proof = F.array_join(F.transform("path", lambda beside: F.concat(beside["before"], beside["after"])), "")
    return proofs.select("doc_id", "leaf", "subroot", "root", F.sha2(proof, 256).alias("proof_sha256"), "folded_root",
                         (F.col("folded_root") == F.col("root")).alias("verified"))


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Every embedding along the eight directions of largest variance, scaled to unit variance."""
    return whitening.whiten(read(spark, tables, "embeddings"))


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Where every piece of every document stands in training sequences of 2,048 tokens."""
    pieces = packing.pack_examples(read(spark, tables, "documents"), word_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
