"""Training corpus pipeline: from raw documents to a mixed, clean training set.

Each stage takes the documents that the one before it kept, as a table of its own
on shared storage, so a failed stage starts again from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrolink.llm import decontaminate, mixing, quality_rules, simhash, substring_dedup
from ferrolink.session import materialize, read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that the quality rules of their host reject."""
    return quality_rules.judge(docs).filter("kept").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each near-duplicate group."""
    return simhash.keep_one_per_group(docs, simhash.near_duplicate_groups(docs))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages that an earlier document has, and drops documents whose rest fails the base rule."""
    cut = substring_dedup.remove_repeated_passages(docs)
    shortened = F.size("removed") > 0
    # Only texts that lost something are measured again.
    judged = quality_rules.measure(cut.withColumn("__rest", F.when(shortened, F.col("text"))), "__rest")
    left = judged.filter(~shortened | ~F.col("base_failed"))
    return left.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that hold a test item."""
    found = decontaminate.find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return found.filter("size(leaks) = 0").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds each document's place in the mix of sources, repeating small sources."""
    return mixing.mix_sources(docs)


STAGES = [
    ("quality rules", keep_good_text),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus_{name.replace(' ', '_')}")
    return docs
