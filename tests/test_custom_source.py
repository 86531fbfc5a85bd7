"""A user's own data source gets rows, quarantine and provenance."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from tests.fixtures import VOCAB_ROWS
from wellspring.plans.landing import build_observations, custom_source
from wellspring.sources.tables import CODE_VOCABULARY_SCHEMA, PAYLOADS_SCHEMA


def lake_gauge_source():
    # defined in a function so that Spark sends the class itself to its workers; the agency is made up
    class Reader(DataSourceReader):
        def partitions(self):
            return [InputPartition("ok"), InputPartition("broken")]

        def read(self, partition):
            body = '{"levels": [["2024-05-01", 7.5], ["2024-05-02", 8.0]]}' if partition.value == "ok" else '{"levels": ['
            number = 1 if partition.value == "ok" else 2
            yield (number, "reservoir", "lake_gauges", partition.value, "level", 1, f"https://lakes.invalid/{partition.value}?apiKey=k", dt.datetime(2024, 6, 1), 200, body)

    class LakeGauges(DataSource):
        @classmethod
        def name(cls):
            return "lake_gauges"

        def schema(self):
            return PAYLOADS_SCHEMA

        def reader(self, schema):
            return Reader()

    return LakeGauges


def levels(parsed):
    rows = parsed.select("*", F.posexplode(F.try_variant_get("v", "$.levels", "array<array<variant>>")).alias("i", "r"))
    return rows.select(
        "payload_id", "domain", "source", "site_id", F.lit(None).cast("string").alias("site_name"), F.lit("LEVEL").alias("code"),
        F.to_timestamp(F.try_variant_get(F.get("r", F.lit(0)), "$", "string")).alias("instant"),
        F.try_variant_get(F.get("r", F.lit(1)), "$", "double").alias("raw_value"),
        F.lit(None).cast("string").alias("reported_unit"), F.array().cast("array<string>").alias("flags"), F.array("piece", "i").alias("pos"),
    )


def test_registered_source_gets_rows_quarantine_and_provenance(spark, tmp_path):
    spark.dataSource.register(lake_gauge_source())
    responses = spark.read.format("lake_gauges").load()
    codes = [*VOCAB_ROWS, ("LEVEL", "reservoir", "lake_gauges", "elevation_ft", "ft", "reservoir.elevation_ft", True, None)]
    spark.createDataFrame(codes, CODE_VOCABULARY_SCHEMA).write.parquet(f"{tmp_path}/code_vocabulary.parquet")
    judged = custom_source(spark, str(tmp_path), responses, "reservoir", "lake_gauges", levels).orderBy("payload_id").collect()
    assert [(r["source_url"], r["extraction_quality"], r["extraction_notes"], r["rows"]) for r in judged] == [
        ("https://lakes.invalid/ok", "clean", None, 2), ("https://lakes.invalid/broken", "degraded", "parse failed", 0),
    ]
    extra = {("reservoir", "lake_gauges"): (levels, False)}
    rows = build_observations(spark, str(tmp_path), f"{tmp_path}/out", extra=extra, responses=responses).orderBy("datetime").collect()
    assert [(r["site_id"], r["datetime"], r["variable"], r["value"], r["unit"]) for r in rows] == [
        ("ok", dt.date(2024, 5, 1), "elevation_ft", 7.5, "ft"), ("ok", dt.date(2024, 5, 2), "elevation_ft", 8.0, "ft"),
    ]
    assert spark.read.parquet(f"{tmp_path}/out/provenance").count() == 2
    assert [r["error"] for r in spark.read.parquet(f"{tmp_path}/out/errors").collect()] == ["parse failed"]
