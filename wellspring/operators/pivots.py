"""Wide views derived on demand from the long observation table.

Every pivot is given its value list, so Spark does not run an extra job to
discover the pivot columns, and each is a single grouped aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspring.operators.normalize import OBSERVATION_CTES
from wellspring.operators.series import latest_per_series

# Climate variables in vocabulary order.
CLIMATE_VARIABLES = [
    "temp_max_f",
    "temp_mean_f",
    "temp_min_f",
    "precip_in",
    "snowfall_in",
    "snow_depth_in",
    "swe_in",
    "evap_in",
    "solar_rad_mj_m2",
    "vapor_pressure_kpa",
    "wind_run_km",
    "frost_date",
]
# Reservoir variables and sources, in the order of the published views.
RESERVOIR_VARIABLES = ["storage_af", "elevation_ft", "release_cfs"]
RESERVOIR_SOURCES = ["dwr_cdss", "reclamation_rise", "northern_water"]


def pivot_sites(obs: DataFrame, source: str, variable: str, site_ids: list[str]) -> DataFrame:
    """Date by station matrix of one variable: one column per listed station.

    The station list is a parameter: a wide table has one column per
    station, so the caller chooses which stations to lay side by side.
    """
    v = obs.where((F.col("source") == source) & (F.col("variable") == variable))
    return v.groupBy("datetime").pivot("site_id", site_ids).agg(F.avg("value")).orderBy("datetime")


def pivot_variables(obs: DataFrame) -> DataFrame:
    """Date by variable record for climate stations, one column per variable."""
    c = obs.where(F.col("domain") == "climate")
    return c.groupBy("site_id", "datetime").pivot("variable", CLIMATE_VARIABLES).agg(F.first("value"))


def pivot_latest(obs: DataFrame) -> DataFrame:
    """Latest value of each reservoir variable per (source, site_id)."""
    latest = latest_per_series(obs.where(F.col("domain") == "reservoir"))
    return latest.groupBy("source", "site_id").pivot("variable", RESERVOIR_VARIABLES).agg(F.first("value"))


def pivot_counts(obs: DataFrame) -> DataFrame:
    """Non-null value counts of reservoir rows, source by variable."""
    r = obs.where(F.col("domain") == "reservoir")
    p = r.groupBy("source").pivot("variable", RESERVOIR_VARIABLES).agg(F.count("value"))
    return p.select("source", *[F.coalesce(F.col(v), F.lit(0)).cast("bigint").alias(v) for v in RESERVOIR_VARIABLES])


def pivot_sources(obs: DataFrame, concept: str = "reservoir.storage_af") -> DataFrame:
    """Date by source matrix for one concept, averaging each source's sites."""
    r = obs.where(F.col("concept") == concept)
    return r.groupBy("datetime").pivot("source", RESERVOIR_SOURCES).agg(F.avg("value"))


# Reference SQL (DuckDB) over the landed tables registered as views.
_OBS = "WITH " + OBSERVATION_CTES

PIVOT_VARIABLES_SQL = _OBS + "SELECT site_id, datetime, " + ", ".join(
    f"max(value) FILTER (WHERE variable = '{v}') AS {v}" for v in CLIMATE_VARIABLES
) + " FROM observations WHERE domain = 'climate' GROUP BY site_id, datetime"

PIVOT_LATEST_SQL = _OBS + """,
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY domain, source, site_id, variable ORDER BY datetime DESC) AS rn
        FROM observations WHERE domain = 'reservoir'
    ) WHERE rn = 1
)
SELECT source, site_id,
       max(value) FILTER (WHERE variable = 'storage_af') AS storage_af,
       max(value) FILTER (WHERE variable = 'elevation_ft') AS elevation_ft,
       max(value) FILTER (WHERE variable = 'release_cfs') AS release_cfs
FROM latest GROUP BY source, site_id
"""

PIVOT_COUNTS_SQL = _OBS + """
SELECT source,
       count(value) FILTER (WHERE variable = 'storage_af') AS storage_af,
       count(value) FILTER (WHERE variable = 'elevation_ft') AS elevation_ft,
       count(value) FILTER (WHERE variable = 'release_cfs') AS release_cfs
FROM observations WHERE domain = 'reservoir' GROUP BY source
"""

PIVOT_SOURCES_SQL = _OBS + """
SELECT datetime,
       avg(value) FILTER (WHERE source = 'dwr_cdss') AS dwr_cdss,
       avg(value) FILTER (WHERE source = 'reclamation_rise') AS reclamation_rise,
       avg(value) FILTER (WHERE source = 'northern_water') AS northern_water
FROM observations WHERE concept = 'reservoir.storage_af' GROUP BY datetime
"""
