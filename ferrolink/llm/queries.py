"""Corpus jobs over a folder of tables: ``job(spark, tables_dir)`` returns a DataFrame.

The folder holds ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id,
quality), ``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and
``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrolink.llm import decontaminate, language_id, main_text, minhash, mixing, quality_model, quality_rules, simhash, substring_dedup, token_alignment, token_counts, whitening
from ferrolink.session import materialize, read_table

VOCABULARY = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
MAX_TOKENS = 1024


def _held_out(parts: int, part: int) -> Column:
    """Documents kept from learning, by the checksum of their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that earlier ones have, and where they were."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return substring_dedup.remove_repeated_passages(docs)


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1024 tokens.

    ``tokenizer_dir`` holds the vocabulary file; by default the folder that the
    environment variable TOKENIZER_DIR names.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as f:
        merges = token_counts.read_merges(f.read())
    return token_counts.count_tokens(read_table(spark, tables_dir, "documents"), merges, MAX_TOKENS)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from two thirds of the labels."""
    docs = read_table(spark, tables_dir, "documents")
    shapes = docs.select("doc_id", _held_out(3, 1).alias("held_out"), quality_model.describe(F.col("text")).alias("shape"))
    shapes = materialize(shapes, "text_shapes")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "quality")
    model = quality_model.train(shapes.filter("NOT held_out").join(labels, "doc_id"), "shape", "quality", "doc_id")
    scored = shapes.select("doc_id", "held_out", quality_model.quality(F.col("shape"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(read_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reading order that mixes the documents of all sources by their target weights."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", F.char_length("text").alias("n_chars"))
    return mixing.mix_sources(docs, size=F.col("n_chars"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return main_text.extract_pages(read_table(spark, tables_dir, "pages"))


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return quality_rules.judge(docs).select(*columns)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a test item, with the item, the similarity and the place."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontaminate.find_leaks(docs, read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of those with a known one."""
    docs = read_table(spark, tables_dir, "documents")
    model = language_id.train(docs.filter(~_held_out(5, 0)))
    return docs.select("doc_id", _held_out(5, 0).alias("held_out"), language_id.language(F.col("text"), model).alias("found")).select(
        "doc_id", "held_out", "found.*"
    )


def aligned_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies line up in every document, and how common its token pairs are.

    ``tokenizer_dir`` holds both vocabulary files; by default the folder that the
    environment variable TOKENIZER_DIR names.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, VOCABULARY), encoding="utf-8") as text, open(os.path.join(folder, PIECE_MODEL), "rb") as model:
        return token_alignment.align_tokens(read_table(spark, tables_dir, "documents"), text.read(), model.read())


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 32 whitened components of every usable embedding vector."""
    return whitening.whiten(read_table(spark, tables_dir, "embeddings"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shingle count and group of similar texts of every document, and whether it is the one to keep."""
    return minhash.similar_groups(read_table(spark, tables_dir, "documents"))
