"""Jobs that turn raw catalog records into station dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspring.operators import enrich as EN
from wellspring.operators import extracts as XT
from wellspring.operators import reconcile as RC
from wellspring.operators import stations as ST
from wellspring.plans.observations import observations_of
from wellspring.session import use_utc
from wellspring.sources.catalogs import catalog_rdb
from wellspring.sources.sinks import publish_report
from wellspring.sources.tables import Tables


def _t(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(use_utc(spark), tables_dir)


def catalog_reservoirs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ST.catalog_reservoirs(_t(spark, tables_dir).stations)


def catalog_gages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ST.catalog_gages(_t(spark, tables_dir).stations)


def catalog_snow(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return ST.catalog_snow(t.stations, t.basin_codes)


def catalog_climate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ST.catalog_climate(_t(spark, tables_dir).stations)


def catalog_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ST.catalog_items(_t(spark, tables_dir).stations)


def assign_basin(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    snow = t.stations.where(F.col("catalog") == "awdb_stations")
    return ST.assign_basin(snow, t.basin_codes).select("record_id", "huc", "basin")


def clean_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = ST.clean_labels(ST.catalog_climate(_t(spark, tables_dir).stations))
    return rows.select("record_id", "site_name", "network")


def collapse_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ST.collapse_segments(ST.clean_labels(ST.catalog_climate(_t(spark, tables_dir).stations)))


def active_stations(spark: SparkSession, tables_dir: str, since: str = "2024-01-01") -> DataFrame:
    return ST.active_stations(collapse_segments(spark, tables_dir), since)


def balanced_sample(spark: SparkSession, tables_dir: str, k: int = 8, since: str = "2024-01-01") -> DataFrame:
    return ST.balanced_sample(active_stations(spark, tables_dir, since), k)


def build_station_seed(spark: SparkSession, tables_dir: str, k: int = 8, since: str = "2024-01-01",
                       out_dir: str | None = None) -> DataFrame:
    """Climate station dimension: cleaned, collapsed, active, balanced per network."""
    collapsed = collapse_segments(spark, tables_dir)
    picked = ST.balanced_sample(ST.active_stations(collapsed, since), k).select("site_id")
    seed = collapsed.join(picked, "site_id").select(
        F.lit("cdss_climate").alias("source"),
        "site_id", "site_name", "network", "site_id_network", "division", "water_district",
        "county", "latitude", "longitude", "start_date", "end_date",
    )
    return publish_report(seed, "station-seed", out_dir, ["source", F.col("site_name").asc_nulls_last()])


def merge_stations(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    t = _t(spark, tables_dir)
    merged = ST.merge_stations(ST.station_inputs(t.stations, t.basin_codes))
    return publish_report(merged, "stations", out_dir, [F.col(c).asc_nulls_last() for c in ("source", "basin", "site_name")])


def refresh_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ST.refresh_metadata(_t(spark, tables_dir).stations)


def colocated_pairs(spark: SparkSession, tables_dir: str, max_km: float = 2.0) -> DataFrame:
    return RC.colocated_pairs(_t(spark, tables_dir).stations, max_km)


def site_crosswalk(spark: SparkSession, tables_dir: str, max_km: float = 2.0) -> DataFrame:
    return RC.site_crosswalk(merge_stations(spark, tables_dir), max_km)


def select_stations(spark: SparkSession, tables_dir: str, sources: list[str] | None = None,
                    variables: list[str] | None = None, ids: list[str] | None = None) -> DataFrame:
    t = _t(spark, tables_dir)
    return EN.select_stations(observations_of(spark, tables_dir), t.stations, sources, variables, ids)


def enrich_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return EN.enrich_stations(observations_of(spark, tables_dir), merge_stations(spark, tables_dir))


def explain_shortfall(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return EN.explain_shortfall(merge_stations(spark, tables_dir), observations_of(spark, tables_dir), t.payloads)


def extract_plan(spark: SparkSession, tables_dir: str, since: str = "1900-01-01", until: str | None = None, endpoints: DataFrame | None = None) -> DataFrame:
    """Expected extracts for the days from ``since`` to ``until``, by default that of the latest landing.

    How each source is asked is taken from past landings; ``endpoints`` (domain,
    source, endpoint, flags) says it for sources that have none yet.
    """
    t = _t(spark, tables_dir)
    last = F.lit(until).cast("date") if until else t.payloads.agg(F.to_date(F.max("landed_at"))).scalar()
    known = XT.endpoints_from_landings(t.payloads)
    if endpoints is not None:
        known = endpoints.select(known.columns).union(known.join(endpoints, ["domain", "source"], "left_anti"))
    return XT.extract_plan(t.stations, t.basin_codes, known, F.lit(since).cast("date"), last)


def scan_extracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planned extracts among the landed payloads; ``operators.extracts.landed_responses`` reads them from a folder of files."""
    t = _t(spark, tables_dir)
    return XT.scan_extracts(extract_plan(spark, tables_dir), t.payloads)


def resolve_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return XT.resolve_locations(_t(spark, tables_dir).stations)


def build_mirror_seed(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return XT.build_mirror_seed(t.stations, catalog_rdb(t.payloads))
