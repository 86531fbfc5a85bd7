"""Jobs that reconcile sources against each other and against published figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspring.operators import enrich as EN
from wellspring.operators import normals as NM
from wellspring.operators import reconcile as RC
from wellspring.operators import stations as ST
from wellspring.plans.observations import observations_of, written_observations
from wellspring.plans.analytics import snow_swe
from wellspring.session import use_utc
from wellspring.sources.sinks import publish_report
from wellspring.sources.tables import Tables


def _mirror_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(use_utc(spark), tables_dir)
    return RC.mirror_days(observations_of(spark, tables_dir), RC.mirror_links(t.stations))


def mirror_agreement(spark: SparkSession, tables_dir: str, report_dir: str | None = None) -> DataFrame:
    """Agreement of each federal gage with its state mirror, also written as a CSV report."""
    agreement = RC.mirror_agreement(_mirror_days(spark, tables_dir))
    return publish_report(agreement, "mirror-agreement", report_dir, ["usgs_site_no", "dwr_site_id"])


def pair_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RC.pair_differences(_mirror_days(spark, tables_dir))


def top_disagreements(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    return RC.top_disagreements(_mirror_days(spark, tables_dir), k)


def splice_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(use_utc(spark), tables_dir)
    return RC.splice_sources(observations_of(spark, tables_dir), RC.mirror_links(t.stations))


def colocated_agreement(spark: SparkSession, tables_dir: str, max_km: float = 2.0) -> DataFrame:
    t = Tables(use_utc(spark), tables_dir)
    pairs = RC.colocated_pairs(t.stations, max_km)
    return RC.colocated_agreement(observations_of(spark, tables_dir), pairs)


def worst_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RC.worst_agreement(colocated_agreement(spark, tables_dir))


def reconcile_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(use_utc(spark), tables_dir)
    return RC.reconcile_latest(observations_of(spark, tables_dir), t.published_figures)


def reconcile_basins(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(use_utc(spark), tables_dir)
    pct = NM.basin_percent_normal(snow_swe(spark, tables_dir), ST.snow_station_basins(t.stations, t.basin_codes))
    return NM.reconcile_basins(t.published_figures, pct)


def release_gate(spark: SparkSession, tables_dir: str, summary_dir: str | None = None) -> DataFrame:
    """One-row verdict of a refresh, also written as a JSON run summary with the time of the decision."""
    t = Tables(use_utc(spark), tables_dir)
    obs = written_observations(spark, tables_dir)
    latest = RC.reconcile_latest(obs, t.published_figures)
    pct = NM.basin_percent_normal(obs, ST.snow_station_basins(t.stations, t.basin_codes))
    basins = NM.reconcile_basins(t.published_figures, pct)
    out = EN.release_gate(t.payloads, obs, latest, basins)
    return publish_report(out.withColumn("decided_at", F.current_timestamp()), "release-gate", summary_dir, file_format="json").drop("decided_at")
