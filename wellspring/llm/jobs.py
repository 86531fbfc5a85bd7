"""Jobs over the tables of one folder: ``job(spark, tables_dir)`` returns a DataFrame."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspring.llm import bpe, filter_audit, lines, mixing, ngram_join, pseudonyms, reputation, search, simhash, topk, toxicity
from wellspring.session import write_scratch
from wellspring.sources.tables import table_path

#: Sites to keep or leave out whatever their reputation.
SITE_RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block"))
CATEGORIES = ("low_quality", "toxic")


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def toxicity_chain(spark: SparkSession, tables_dir: str) -> toxicity.Chain:
    labels = table(spark, tables_dir, "labels").withColumn("low_quality", 1 - F.col("quality"))
    return toxicity.train(table(spark, tables_dir, "documents"), labels, CATEGORIES)


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of each category for every document, and whether it is rejected as toxic."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = toxicity.classify(docs, toxicity_chain(spark, tables_dir)).drop("text")
    return scored.withColumn("toxic", F.col("toxic_probability") >= 0.5)


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of the ids and the decoded text of every document."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return bpe.round_trip_digests(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).drop("text")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every 50th vector among all others."""
    vectors = table(spark, tables_dir, "embeddings")
    return topk.search(vectors, vectors.where(F.col("vec_id") % 50 == 0), 5)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ngram_join.near_duplicates(table(spark, tables_dir, "documents"))


def pseudonymised_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with personal values replaced.

    The secret is ``PSEUDONYM_KEY``. Without it a random one is drawn, which
    links equal values within this run only.
    """
    return pseudonyms.pseudonymise(table(spark, tables_dir, "documents"), os.environ.get("PSEUDONYM_KEY") or secrets.token_hex(32))


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on every page by its site.

    The last number in a page's path names the document taken from it, whose
    labels tell whether the page was bad: toxic or of low quality.
    """
    pages = table(spark, tables_dir, "pages").select("page_id", "url")
    labels = table(spark, tables_dir, "labels").select(F.col("doc_id"), ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    document = F.regexp_extract(reputation.host_and_path(F.col("url"))[1], r"(\d{1,18})\D*$", 1)
    outcomes = pages.select("url", F.when(document != "", document).cast("long").alias("doc_id")).join(labels, "doc_id")
    return reputation.judge(pages, outcomes, SITE_RULES).select("page_id", "host", "path", "rule", "verdict", "bad_share")


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines.remove_repeated_lines(table(spark, tables_dir, "documents"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes of every document, with the target of its source."""
    drawn = mixing.draw(table(spark, tables_dir, "documents"))
    return drawn.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "finish")


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five common quality filters remove, per language and in every order they could run.

    A: fewer than 100 words. B: under 80% of the words are different ones.
    C: over 10% of the characters are capital letters. D: a character of markup or
    code. E: the text of an earlier document. ``good_lost`` and ``toxic_lost`` count
    the removed documents that labels call good or toxic.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))
    docs = table(spark, tables_dir, "documents").select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("lang"), F.unhex(F.sha2(text, 256)).alias("digest"), F.size(words).alias("words"), F.size(F.array_distinct(words)).alias("different"),
        F.length(text).alias("characters"), F.regexp_count(text, F.lit("[A-Z]")).alias("capitals"), text.rlike("[#$%&*|]").alias("markup"),
    )
    judged = docs.select(
        "doc_id", "lang", "digest", "markup", (F.col("words") < 100).alias("short"),
        (100 * F.col("different") < 80 * F.col("words")).alias("repetitive"), (100 * F.col("capitals") > 10 * F.col("characters")).alias("loud"),
    )
    judged = filter_audit.repeats_earlier(write_scratch(judged, "judged-documents"), "doc_id", "digest")
    labels = table(spark, tables_dir, "labels").groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    failures = {"A": F.col("short"), "B": F.col("repetitive"), "C": F.col("loud"), "D": F.col("markup"), "E": F.col("repeated")}
    return filter_audit.audit(judged.join(labels, "doc_id", "left"), failures, "lang", {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")})


def documents_with_close_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return simhash.near_duplicates(table(spark, tables_dir, "documents"))


def best_documents_per_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that best match each benchmark item."""
    return search.search(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
