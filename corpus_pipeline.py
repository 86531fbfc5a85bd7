"""Prepare a corpus of documents for training, stage by stage.

Every stage takes the documents that the one before it kept. Its result is
written as Parquet and read again, so a lost executor costs no more than the
stage it was in. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspring.llm import bpe, jobs, lines, mixing, ngram_join, toxicity
from wellspring.session import write_scratch


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    scored = toxicity.classify(docs, jobs.toxicity_chain(spark, tables_dir))
    return scored.where(F.col("toxic_probability") < 0.5).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    cleaned = lines.remove_repeated_lines(docs)
    length = F.when(F.col("removed_lines") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", length).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return ngram_join.keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return mixing.mix(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document. Sorting by ``file`` and ``row`` gives the order of the mix."""
    docs = docs.select("*", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))
    return bpe.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the tokens of the mixed corpus."""
    docs = jobs.table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = write_scratch(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
