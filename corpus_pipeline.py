"""From raw documents to packed training sequences, stage by stage.

Every stage takes what the one before it kept, written as Parquet and read
again, so a lost executor or a stopped run costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlake.llm.decontamination import without_benchmark_items
from sessionlake.llm.line_dedup import without_repeated_lines
from sessionlake.llm.near_duplicates import without_near_duplicates
from sessionlake.llm.packing import packed_sequences
from sessionlake.llm.quality import passing_quality
from sessionlake.llm.tables import stored

LEAST_WORDS = 50   # as the quality rules ask of a whole document


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return passing_quality(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier one has too, if enough words are left of them."""
    cut = without_repeated_lines(docs)
    cut = cut.where((F.col("n_lines_removed") == 0) | (F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")) >= LEAST_WORDS))
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    return without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no item of the benchmark table."""
    return without_benchmark_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of token sequences, with their ids."""
    return packed_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality_rules", keep_good_texts),
    ("line_dedup", cut_repeated_passages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
