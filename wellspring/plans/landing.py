"""Jobs over landed API responses: ingest per source, whole refresh, provenance."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspring.functions import expressions as E
from wellspring.operators import normalize as N
from wellspring.session import scratch_path, use_utc, write_scratch
from wellspring.sources import catalogs as CT
from wellspring.sources import landing as LD
from wellspring.sources import payloads as PL
from wellspring.sources.sinks import write_partitioned
from wellspring.sources.tables import Tables


def _t(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(use_utc(spark), tables_dir)


def _ingest(spark: SparkSession, tables_dir: str, domain: str, source: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return PL.ingest(t.payloads, t.code_vocabulary, domain, source)


def ingest_telemetry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ingest(spark, tables_dir, "reservoir", "dwr_cdss")


def ingest_jsonapi(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ingest(spark, tables_dir, "reservoir", "reclamation_rise")


def ingest_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ingest(spark, tables_dir, "reservoir", "northern_water")


def ingest_waterml(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ingest(spark, tables_dir, "streamflow", "usgs_nwis")


def ingest_surface_water(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ingest(spark, tables_dir, "streamflow", "dwr_cdss")


def ingest_snow_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ingest(spark, tables_dir, "snowpack", "nrcs_snotel")


def ingest_snow_course(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ingest(spark, tables_dir, "snowpack", "nrcs_snowcourse")


def ingest_climate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ingest(spark, tables_dir, "climate", "cdss_climate")


def merge_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LD.merge_pages(_t(spark, tables_dir).payloads)


def quarantine_extracts(spark: SparkSession, tables_dir: str, error_dir: str | None = None) -> DataFrame:
    """Per-payload verdicts; degraded ones are also appended to the error log in ``error_dir``, by default a new one."""
    t = _t(spark, tables_dir)
    parsed, rows = _parsed_and_rows(spark, t)
    q = write_scratch(LD.quarantine_parsed(parsed, rows, t.code_vocabulary), "quarantine")
    LD.error_log(q).write.mode("append").parquet(error_dir or scratch_path(spark, "error-log"))
    return q


def provenance_sidecar(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    parsed, rows = _parsed_and_rows(spark, t)
    q = LD.quarantine_parsed(parsed, rows, t.code_vocabulary)
    return LD.provenance_of(parsed.where(F.col("landed")), q)


def landing_manifest(spark: SparkSession, tables_dir: str, manifest_dir: str | None = None) -> DataFrame:
    """Responses per source; the hash of each body is written to ``manifest_dir``, by default a new folder."""
    t = _t(spark, tables_dir)
    LD.manifest_hashes(t.payloads).write.mode("overwrite").parquet(manifest_dir or scratch_path(spark, "landing-manifest"))
    return LD.landing_manifest(t.payloads)


def retry_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LD.retry_requests(_t(spark, tables_dir).payloads)


def profile_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LD.profile_raw(_t(spark, tables_dir).payloads)


def catalog_rdb(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CT.catalog_rdb(_t(spark, tables_dir).payloads)


def _parsed_and_rows(spark: SparkSession, t: Tables, extra=None, responses: DataFrame | None = None):
    """Bodies parsed once and flattened once, each stage written to the
    checkpoint folder so later stages read compact results instead of
    re-parsing documents."""
    parsed = write_scratch(LD.parse_payloads(t.payloads if responses is None else responses), "parsed_payloads", ["domain", "source"])
    rows = write_scratch(PL.ingest_parsed(parsed.where(F.col("landed")), t.code_vocabulary, extra), "payload_rows")
    return parsed, rows


def build_observations(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       fail_when_empty: bool = False, extra=None, responses: DataFrame | None = None) -> DataFrame:
    """Whole refresh from landed responses, published and validated.

    ``responses`` replaces the landed payloads of ``tables_dir``, for example by
    those that a registered data source reads; ``extra`` adds flatteners (see
    ``surface_water_flattener``) by domain and source.

    Writes the observation table (partitioned by domain, source, variable),
    the provenance sidecar beside it and the error log of degraded
    extracts, under ``out_dir`` or a new folder below the checkpoint root.
    The table is checked before it replaces one published there earlier.
    Returns the published table read back from storage.
    """
    t = _t(spark, tables_dir)
    parsed, rows = _parsed_and_rows(spark, t, extra, responses)
    obs, q = LD.build_from_parsed(parsed, rows, t.code_vocabulary)
    target = out_dir or scratch_path(spark, "build_observations")
    q_dir = os.path.join(target, "quarantine")
    q.write.mode("overwrite").parquet(q_dir)
    q = spark.read.parquet(q_dir)
    table_dir = os.path.join(target, "observations")
    checked, observation = N.observe_contract(obs.drop("payload_id"), t.code_vocabulary)
    valid = write_scratch(checked, "checked_observations")
    LD.error_log(q).write.mode("append").parquet(os.path.join(target, "errors"))
    N.raise_on_observed(observation)
    if fail_when_empty and valid.isEmpty():
        raise ValueError("refresh produced no observation rows")
    write_partitioned(valid, table_dir)
    published = spark.read.parquet(table_dir)
    LD.provenance_of(parsed.where(F.col("landed")), q).write.mode("overwrite").parquet(
        os.path.join(target, "provenance")
    )
    return published.select(*N.OBSERVATION_COLUMNS)


def trace_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    parsed, rows = _parsed_and_rows(spark, t)
    obs, q = LD.build_from_parsed(parsed, rows, t.code_vocabulary)
    return LD.trace_lineage(obs, LD.provenance_of(parsed.where(F.col("landed")), q))


def surface_water_flattener(parsed: DataFrame) -> DataFrame:
    """A source flattener written against the public extension contract.

    Input: payload rows with the parsed body in ``v`` (a VARIANT), where a very
    long body comes as several rows, numbered by ``piece``. Output:
    one raw row per record with ``payload_id, domain, source, site_id,
    site_name, code, instant, raw_value, reported_unit, flags, pos`` and
    optionally ``_day`` (else the UTC day of ``instant``). Shared code then
    maps codes, cleans values, joins flags, de-duplicates per payload,
    quarantines and records provenance.
    """
    item = "array<struct<abbrev:string, measType:string, measDate:string, value:double, flagA:string, flagB:string>>"
    rows = parsed.select("*", F.posexplode(F.try_variant_get(F.col("v"), "$.ResultList", item)).alias("i", "r"))
    raw = F.col("r.value")
    return rows.select(
        "payload_id", "domain", "source",
        F.col("r.abbrev").alias("site_id"),
        F.lit(None).cast("string").alias("site_name"),
        F.col("r.measType").alias("code"),
        E.utc_instant(F.col("r.measDate")).alias("instant"),
        F.when(raw >= 0, raw).alias("raw_value"),
        F.lit(None).cast("string").alias("reported_unit"),
        F.array("r.flagA", "r.flagB").alias("flags"),
        F.array("piece", "i").alias("pos"),
    )


def custom_source(spark: SparkSession, tables_dir: str, responses: DataFrame | None = None, domain: str = "streamflow",
                  source: str = "dwr_cdss", flattener: PL.Flattener = surface_water_flattener) -> DataFrame:
    """Provenance, quarantine verdict and row count of a source that the user plugs in.

    ``responses`` has the columns of the payload table, one row per response.
    They may come from a data source of the user's own, registered with
    ``spark.dataSource.register``; by default they are the landed payloads of
    ``source``. ``flattener`` turns them into rows, which get the shared
    normalization and checks. ``build_observations`` takes the same responses
    and publishes their observations.
    """
    t = _t(spark, tables_dir)
    chosen = (t.payloads if responses is None else responses).where((F.col("domain") == domain) & (F.col("source") == source))
    parsed, rows = _parsed_and_rows(spark, t, {(domain, source): (flattener, False)}, chosen)
    quarantine = LD.quarantine_parsed(parsed, rows, t.code_vocabulary)
    provenance = LD.provenance_of(parsed.where(F.col("landed")), quarantine)
    return provenance.join(quarantine.select("payload_id", "rows"), "payload_id", "left")
