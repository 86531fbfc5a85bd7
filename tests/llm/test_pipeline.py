"""Order of the prepared corpus. All texts are made up."""

from __future__ import annotations

import corpus_pipeline
from wellspring.llm import mixing


def test_tokens_keep_the_order_of_the_mix(spark, tmp_path):
    rows = [(i, f"word{i} " * (1 + i % 7), "en", "ab"[i % 2], 0) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    mixed = mixing.mix(docs)
    wanted = [r.doc_id for r in mixed.collect()]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        mixing.mix(docs).write.parquet(f"{tmp_path}/mix")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    tokens = corpus_pipeline.encode_tokens(spark, spark.read.parquet(f"{tmp_path}/mix"), "")
    assert tokens.select("file").distinct().count() > 1
    assert [r.doc_id for r in tokens.orderBy("file", "row").collect()] == wanted
