"""Observations joined to station dimensions, and dataset-level verdicts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspring.functions.joins import bounded_broadcast
from wellspring.operators.normalize import DAILY_OBSERVATIONS_SQL, OBSERVATION_CTES
from wellspring.operators.normals import RECONCILE_BASINS_SQL
from wellspring.operators.reconcile import RECONCILE_LATEST_SQL
from wellspring.operators.stations import MERGED_STATIONS_CTES
from wellspring.sources.landing import record_list_size


DOMAINS = ("reservoir", "streamflow", "snowpack", "climate")


def alternate_ids(stations: DataFrame) -> DataFrame:
    """(domain, site_id as observed, alternate id): snow triplet to station id, climate
    station number to network-native id."""
    snow = stations.where((F.col("catalog") == "awdb_stations") & F.col("station_triplet").isNotNull()).select(
        F.lit("snowpack").alias("domain"), F.col("station_triplet").alias("site_id"), F.col("site_id").alias("alt_id")
    )
    climate = stations.where((F.col("catalog") == "climate_stations") & F.col("station_num").isNotNull()).select(
        F.lit("climate").alias("domain"), F.col("station_num").cast("string").alias("site_id"), F.col("site_id").alias("alt_id")
    )
    return snow.unionByName(climate).where(F.col("alt_id").isNotNull()).distinct()


def select_stations(obs: DataFrame, stations: DataFrame, sources: list[str] | None = None,
                    variables: list[str] | None = None, ids: list[str] | None = None) -> DataFrame:
    """Observations of the listed sources, variables and stations; an empty
    list means no restriction. A station matches by its own id or by the
    alternate id that its own domain's catalog gives it."""
    out = obs
    if sources:
        out = out.where(F.col("source").isin(list(sources)))
    if variables:
        out = out.where(F.col("variable").isin(list(variables)))
    if ids:
        spark = obs.sparkSession
        wanted = spark.createDataFrame([(i,) for i in ids], "alt_id string")
        by_alt = alternate_ids(stations).join(wanted, "alt_id", "left_semi").select("domain", "site_id")
        domains = F.explode(F.array(*[F.lit(d) for d in DOMAINS])).alias("domain")
        keys = by_alt.unionByName(wanted.select(domains, F.col("alt_id").alias("site_id"))).distinct()
        out = out.join(bounded_broadcast(keys), ["domain", "site_id"], "left_semi").select(*obs.columns)
    return out


def enrich_stations(obs: DataFrame, merged_stations: DataFrame) -> DataFrame:
    """Every observation with network, basin and location of its station (null when unmatched)."""
    dim = merged_stations.select("source", "site_id", "network", "basin", "latitude", "longitude")
    return obs.join(bounded_broadcast(dim), ["source", "site_id"], "left").select(
        *obs.columns, "network", "basin", "latitude", "longitude"
    )


def explain_shortfall(merged_stations: DataFrame, obs: DataFrame, payloads: DataFrame) -> DataFrame:
    """Catalogued stations without observations, with the reason.

    'not requested': no payload for the station; 'no data': payloads exist
    but none returned records; otherwise 'empty after parsing'.
    """
    have = obs.select("source", "site_id").distinct()
    missing = merged_stations.select("domain", "source", "site_id").join(have, ["source", "site_id"], "left_anti")
    p = payloads.select(
        "domain", "source", "site_id",
        ((F.col("http_status") == 200) & F.col("body").isNotNull()
         & (F.coalesce(record_list_size(F.col("domain"), F.col("source"), F.try_parse_json("body")), F.lit(0)) > 0))
        .alias("has_records"),
    )
    per_site = p.groupBy("domain", "source", "site_id").agg(F.bool_or("has_records").alias("has_records"))
    j = missing.join(per_site, ["domain", "source", "site_id"], "left")
    reason = (
        F.when(F.col("has_records").isNull(), F.lit("not requested"))
        .when(~F.col("has_records"), F.lit("no data"))
        .otherwise(F.lit("empty after parsing"))
    )
    return j.select("domain", "source", "site_id", reason.alias("reason"))


def release_gate(payloads: DataFrame, obs: DataFrame, latest_checks: DataFrame, basin_checks: DataFrame) -> DataFrame:
    """One-row dataset verdict: 3 no raw files, 1 no rows, 2 reconcile mismatch, 0 pass."""
    raw = payloads.agg(F.count_if((F.col("http_status") == 200) & F.col("body").isNotNull())).scalar()
    rows = obs.agg(F.count(F.lit(1))).scalar()
    mism = latest_checks.select("match").unionByName(basin_checks.select("match")).agg(
        F.count_if(~F.col("match"))
    ).scalar()
    status = F.when(raw == 0, F.lit(3)).when(rows == 0, F.lit(1)).when(mism > 0, F.lit(2)).otherwise(F.lit(0))
    return obs.sparkSession.range(1).select(
        status.cast("int").alias("status"),
        raw.cast("bigint").alias("raw_files"),
        rows.cast("bigint").alias("observation_rows"),
        mism.cast("bigint").alias("mismatches"),
    )


# Reference SQL (DuckDB) over the landed tables registered as views.
SELECT_STATIONS_SQL = DAILY_OBSERVATIONS_SQL

RELEASE_GATE_SQL = f"""
SELECT CAST(CASE WHEN raw_files = 0 THEN 3 WHEN observation_rows = 0 THEN 1 WHEN mismatches > 0 THEN 2 ELSE 0 END
            AS INTEGER) AS status,
       raw_files, observation_rows, mismatches
FROM (
    SELECT (SELECT count(*) FROM payloads WHERE http_status = 200 AND body IS NOT NULL) AS raw_files,
           (SELECT count(*) FROM ({DAILY_OBSERVATIONS_SQL})) AS observation_rows,
           (SELECT count(*) FROM ({RECONCILE_LATEST_SQL}) WHERE NOT match)
           + (SELECT count(*) FROM ({RECONCILE_BASINS_SQL}) WHERE NOT match) AS mismatches
)
"""

ENRICH_STATIONS_SQL = "WITH " + OBSERVATION_CTES + "," + MERGED_STATIONS_CTES + """
SELECT o.*, m.network, m.basin, m.latitude, m.longitude
FROM observations o LEFT JOIN merged m ON o.source = m.source AND o.site_id = m.site_id
"""

EXPLAIN_SHORTFALL_SQL = "WITH " + OBSERVATION_CTES + "," + MERGED_STATIONS_CTES + """,
observed_sites AS (SELECT DISTINCT source, site_id FROM observations),
missing AS (
    SELECT m.domain, m.source, m.site_id FROM merged m
    WHERE NOT EXISTS (SELECT 1 FROM observed_sites s WHERE s.source = m.source AND s.site_id = m.site_id)
),
payload_records AS (
    SELECT domain, source, site_id,
           http_status = 200 AND body IS NOT NULL AND coalesce(CASE
               WHEN source IN ('nrcs_snotel', 'nrcs_snowcourse') THEN
                    CASE WHEN json_type(TRY_CAST(body AS JSON)) = 'ARRAY' THEN json_array_length(TRY_CAST(body AS JSON)) END
               WHEN source = 'reclamation_rise' THEN json_array_length(TRY_CAST(body AS JSON), '$.data')
               WHEN source = 'northern_water' THEN json_array_length(TRY_CAST(body AS JSON), '$.features')
               WHEN source = 'usgs_nwis' THEN json_array_length(TRY_CAST(body AS JSON), '$.value.timeSeries')
               WHEN source IN ('dwr_cdss', 'cdss_climate') THEN json_array_length(TRY_CAST(body AS JSON), '$.ResultList')
               END, 0) > 0 AS has_records
    FROM payloads
),
per_site AS (SELECT domain, source, site_id, bool_or(has_records) AS has_records FROM payload_records GROUP BY ALL)
SELECT m.domain, m.source, m.site_id,
       CASE WHEN p.has_records IS NULL THEN 'not requested' WHEN NOT p.has_records THEN 'no data'
            ELSE 'empty after parsing' END AS reason
FROM missing m LEFT JOIN per_site p ON m.domain = p.domain AND m.source = p.source AND m.site_id = p.site_id
"""
