"""Writers for the published tables and reports."""

from __future__ import annotations

import os

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspring.session import scratch_path, write_scratch

OBSERVATION_PARTITIONS = ["domain", "source", "variable"]


def write_partitioned(obs: DataFrame, table_dir: str) -> None:
    """Parquet partitioned by domain, source and variable, clustered by site.

    Queries filter on the partition columns, so scans prune folders; rows
    are sorted by (site_id, datetime) within files so site filters skip
    row groups. The rows are rebalanced on the partition columns: adaptive
    execution splits a hot (domain, source, variable) across several tasks
    and merges small ones, so files are neither tiny nor huge.
    """
    (
        obs.hint("rebalance", *OBSERVATION_PARTITIONS)
        .sortWithinPartitions("site_id", "datetime")
        .write.mode("overwrite")
        .partitionBy(*OBSERVATION_PARTITIONS)
        .parquet(table_dir)
    )


def write_observations(spark: SparkSession, obs: DataFrame, target: str, csv_export: bool = True) -> DataFrame:
    """Write the observation table and return it read back from storage.

    The CSV export renames reservoir site columns to ``reservoir_id`` /
    ``reservoir_name``.
    """
    table_dir = os.path.join(target, "observations")
    write_partitioned(obs, table_dir)
    published = spark.read.parquet(table_dir)
    if csv_export:
        export_csv(published, os.path.join(target, "csv"))
    return published


def export_csv(obs: DataFrame, target: str) -> None:
    """CSV export, one folder per domain; reservoir site columns renamed."""
    cols = ["source", "vintage", "site_id", "site_name", "datetime", "variable", "value", "unit", "qa_flag", "concept"]
    reservoir = obs.where(F.col("domain") == "reservoir").select(*cols)
    reservoir = reservoir.withColumnRenamed("site_id", "reservoir_id").withColumnRenamed("site_name", "reservoir_name")
    reservoir.write.mode("overwrite").option("header", True).option("escape", '"').csv(
        os.path.join(target, "domain=reservoir")
    )
    others = obs.where(F.col("domain") != "reservoir").select("domain", *cols)
    others.write.mode("overwrite").partitionBy("domain").option("header", True).option("escape", '"').csv(
        os.path.join(target, "others")
    )


def publish_report(df: DataFrame, name: str, target: str | None = None, order: Sequence[Column | str] = (), file_format: str = "csv") -> DataFrame:
    """Write a report of a few rows as one sorted file, and return its rows.

    It goes to ``target``, or to a new folder ``<name>-report-...`` below the
    checkpoint root. The rows are computed once and read back for both uses.
    """
    rows = write_scratch(df, name)
    path = target or scratch_path(df.sparkSession, f"{name}-report")
    (rows.orderBy(*order) if order else rows).coalesce(1).write.mode("overwrite").option("header", True).format(file_format).save(path)
    return rows
