"""Small hand-built tables for unit tests (all values made up)."""

from __future__ import annotations

import datetime as dt
import json

from wellspring.sources.tables import CODE_VOCABULARY_SCHEMA, PAYLOADS_SCHEMA, READINGS_SCHEMA, STATIONS_SCHEMA

VOCAB_ROWS = [
    ("STORAGE", "reservoir", "dwr_cdss", "storage_af", "acre-ft", "reservoir.storage_af", True, None),
    ("ELEV", "reservoir", "dwr_cdss", "elevation_ft", "ft", "reservoir.elevation_ft", True, None),
    ("Lake/Reservoir Storage", "reservoir", "reclamation_rise", "storage_af", "acre-ft", "reservoir.storage_af", True, None),
    ("STORAGE_AF", "reservoir", "northern_water", "storage_af", "acre-ft", "reservoir.storage_af", True, None),
    ("ELEV_FT", "reservoir", "northern_water", "elevation_ft", "ft", "reservoir.elevation_ft", True, None),
    ("00060", "streamflow", "usgs_nwis", "discharge_cfs", "cfs", "streamflow.discharge_cfs", True, -999999.0),
    ("00065", "streamflow", "usgs_nwis", "gage_height_ft", "ft", "streamflow.gage_height_ft", True, -999999.0),
    ("DISCHRG", "streamflow", "dwr_cdss", "discharge_cfs", "cfs", "streamflow.discharge_cfs", False, None),
    ("WTEQ", "snowpack", "nrcs_snotel", "swe_in", "in", "snowpack.swe_in", False, None),
    ("SNWD", "snowpack", "nrcs_snotel", "snow_depth_in", "in", "snowpack.snow_depth_in", False, None),
    ("TOBS", "snowpack", "nrcs_snotel", "air_temp_obs_f", "degF", "snowpack.air_temp_obs_f", True, -99.9),
    ("WTEQ", "snowpack", "nrcs_snowcourse", "swe_in", "in", "snowpack.swe_in", False, None),
    ("SNWD", "snowpack", "nrcs_snowcourse", "snow_depth_in", "in", "snowpack.snow_depth_in", False, None),
    ("MaxTemp", "climate", "cdss_climate", "temp_max_f", "degF", "climate.temp_max_f", True, -999.0),
    ("Precip", "climate", "cdss_climate", "precip_in", "in", "climate.precip_in", False, -999.0),
    ("Solar", "climate", "cdss_climate", "solar_rad_mj_m2", "mJ/m^2", "climate.solar_rad_mj_m2", False, -999.0),
]


def vocab(spark):
    return spark.createDataFrame(VOCAB_ROWS, CODE_VOCABULARY_SCHEMA)


LANDED = dt.datetime(2026, 11, 1, 12, 0, 0)


def payloads(spark, rows):
    """rows: (payload_id, domain, source, site_id, parameter, page, url, http_status, body)."""
    full = [
        (pid, dom, src, site, param, page, url, LANDED + dt.timedelta(minutes=pid % 1000), status,
         body if body is None or isinstance(body, str) else json.dumps(body))
        for pid, dom, src, site, param, page, url, status, body in rows
    ]
    ordered = [(r[0], r[1], r[2], r[3], r[4], r[5], r[6], r[7], r[8], r[9]) for r in full]
    return spark.createDataFrame(ordered, PAYLOADS_SCHEMA)


def readings(spark, rows):
    """rows: dicts with the readings columns; missing ones default."""
    defaults = dict(vintage="current", site_name=None, extract_variable=None, unit=None, flags=None)
    cols = [f.name for f in READINGS_SCHEMA.fields]
    data = []
    for i, r in enumerate(rows):
        d = dict(defaults)
        d.update(r)
        d.setdefault("reading_id", i + 1)
        d.setdefault("pos", i)
        data.append(tuple(d.get(c) for c in cols))
    return spark.createDataFrame(data, READINGS_SCHEMA)


def stations(spark, rows):
    """rows: dicts with the stations columns; missing ones are null."""
    return spark.createDataFrame([tuple({"record_id": i, **r}.get(f.name) for f in STATIONS_SCHEMA.fields) for i, r in enumerate(rows)], STATIONS_SCHEMA)


def observations(spark, rows):
    """rows: (domain, source, site_id, date, variable, value); the other columns are null."""
    schema = "domain string, source string, site_id string, datetime date, variable string, value double"
    return spark.createDataFrame([(d, s, i, dt.date.fromisoformat(day), v, x) for d, s, i, day, v, x in rows], schema)
