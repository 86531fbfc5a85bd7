"""Jobs over the daily observation table: normals, series, quality, profiles, pivots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wellspring.operators import history as HI
from wellspring.operators import normals as NM
from wellspring.operators import outlook as OL
from wellspring.operators import pivots as PV
from wellspring.operators import profile as PR
from wellspring.operators import reconcile as RC
from wellspring.operators import series as SE
from wellspring.operators import stations as ST
from wellspring.plans.observations import observations_of, written_observations
from wellspring.session import scratch_path, use_utc, write_scratch
from wellspring.sources import landing as LD
from wellspring.sources.sinks import publish_report, write_partitioned
from wellspring.sources.tables import Tables


def basin_percent_normal(spark: SparkSession, tables_dir: str, target=None, report_dir: str | None = None, window_days: int = 7,
                         baseline: tuple[int, int] = NM.BASELINE, fallback: str = "global") -> DataFrame:
    """Headline product: basin SWE on a target date as a percent of normal.

    ``baseline`` gives the first and last year of the normal. The table is also
    written as a JSON report, basins by name and the statewide row last.
    """
    t = Tables(use_utc(spark), tables_dir)
    basins = ST.snow_station_basins(t.stations, t.basin_codes)
    out = NM.basin_percent_normal(snow_swe(spark, tables_dir), basins, target, window_days, baseline, fallback)
    return publish_report(out, "percent-of-normal", report_dir, [F.col("basin") == "STATEWIDE", "basin"], "json")


def snow_swe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The automatic-station SWE slice of the observation table, written once.

    Percent of normal reads it three times (target date, baseline flag,
    per-station figures); the written slice keeps the observation build
    from running three times.
    """
    obs = observations_of(spark, tables_dir)
    return write_scratch(obs.where((F.col("source") == NM.SNOW_SOURCE) & (F.col("variable") == NM.SWE)), "snow_swe")


def streamflow_percent_of_normal(spark: SparkSession, tables_dir: str, target=None) -> DataFrame:
    """Each federal gage's latest discharge as a percent of its baseline median
    for the same calendar day (the flow counterpart of the snow product)."""
    obs = observations_of(spark, tables_dir)
    flow = write_scratch(obs.where((F.col("source") == "usgs_nwis") & (F.col("variable") == "discharge_cfs")), "flow")
    return NM.station_percent_of_normal(flow, "usgs_nwis", "discharge_cfs", target=target)


def snow_course_percent_of_normal(spark: SparkSession, tables_dir: str, target=None) -> DataFrame:
    """Each manual snow course's latest SWE (within 31 days of the target) as a
    percent of its baseline median within 15 days of the target's anniversaries:
    courses are measured on irregular days, so a same-day normal rarely exists."""
    obs = observations_of(spark, tables_dir)
    course = write_scratch(
        obs.where((F.col("source") == "nrcs_snowcourse") & (F.col("variable") == NM.SWE)), "snow_course_swe"
    )
    return NM.station_percent_of_normal(
        course, "nrcs_snowcourse", NM.SWE, target=target, window_days=31, normal_window_days=15
    )


def station_normals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return NM.station_normals(snow_swe(spark, tables_dir))


def value_as_of(spark: SparkSession, tables_dir: str, target=None, window_days: int = 7) -> DataFrame:
    """Each series' last value before a date; the default date is found by reading the days alone."""
    obs = observations_of(spark, tables_dir)
    return NM.value_as_of(obs, target=target, window_days=window_days)


def latest_per_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SE.latest_per_series(observations_of(spark, tables_dir))


def station_series(spark: SparkSession, tables_dir: str, source: str = "dwr_cdss", site_id: str = "GFKRESCO",
                   variable: str = "storage_af") -> DataFrame:
    return SE.station_series(observations_of(spark, tables_dir), source, site_id, variable)


def water_year_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SE.water_year_mean(observations_of(spark, tables_dir))


def water_year_peak(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SE.water_year_peak(observations_of(spark, tables_dir))


def annual_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SE.annual_snapshot(observations_of(spark, tables_dir))


def daily_increments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SE.daily_increments(observations_of(spark, tables_dir))


def series_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SE.series_completeness(observations_of(spark, tables_dir))


def flow_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SE.flow_duration(observations_of(spark, tables_dir))


def storage_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SE.storage_change(observations_of(spark, tables_dir))


def find_gaps(spark: SparkSession, tables_dir: str, min_days: int = 7) -> DataFrame:
    return SE.find_gaps(observations_of(spark, tables_dir), min_days=min_days)


def filter_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SE.filter_quality(observations_of(spark, tables_dir))


def derive_quantities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SE.derive_quantities(observations_of(spark, tables_dir))


def snow_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SE.snow_density(observations_of(spark, tables_dir))


def percent_capacity(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(use_utc(spark), tables_dir)
    return SE.percent_capacity(observations_of(spark, tables_dir), SE.station_capacities(t.stations))


def basin_storage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SE.basin_storage_summary(observations_of(spark, tables_dir), Tables(spark, tables_dir).stations)


def reservoir_source_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RC.reservoir_source_offsets(observations_of(spark, tables_dir), Tables(spark, tables_dir).stations)


def refresh_changes(spark: SparkSession, tables_dir: str, since=None) -> DataFrame:
    t = Tables(use_utc(spark), tables_dir)
    return HI.refresh_changes(t.readings, t.code_vocabulary, since)


def historical_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return HI.historical_rank(observations_of(spark, tables_dir))


def network_erosion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return HI.network_erosion(observations_of(spark, tables_dir))


def runoff_outlook(spark: SparkSession, tables_dir: str) -> DataFrame:
    """April to July flow per gage; its two variables are taken from the observation table once."""
    used = observations_of(spark, tables_dir).where(F.col("source").isin("nrcs_snotel", "usgs_nwis") & F.col("variable").isin("swe_in", "discharge_cfs"))
    used = write_scratch(used.select("source", "site_id", "variable", "datetime", "value"), "snow-and-flow", ["source"])
    return OL.runoff_outlook(used, Tables(spark, tables_dir).stations)


def range_gate(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantined observations. Both sides are written: ``gated`` (what passed) and ``quarantine``."""
    obs = written_observations(spark, tables_dir)
    passed, failed = SE.range_gate(obs, SE.bounds_table(spark))
    root = out_dir or scratch_path(spark, "range-gate")
    write_partitioned(passed, f"{root}/gated")
    failed.write.mode("overwrite").parquet(f"{root}/quarantine")
    return spark.read.parquet(f"{root}/quarantine")


def profile_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.profile_counts(observations_of(spark, tables_dir))


def profile_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.profile_dates(observations_of(spark, tables_dir))


def profile_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Variable ranges; the observation table is written once since the exact
    median sizes the groups before computing them."""
    return PR.profile_ranges(written_observations(spark, tables_dir))


def profile_ranges_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.profile_ranges_approx(observations_of(spark, tables_dir))


def coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.coverage(observations_of(spark, tables_dir))


def coverage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.coverage_summary(PR.coverage(observations_of(spark, tables_dir)))


def profile_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column profile; the observation table is written once since the
    profile reads it three times (totals, distinct values, samples)."""
    return PR.profile_columns(written_observations(spark, tables_dir))


def network_summary(spark: SparkSession, tables_dir: str, report_dir: str | None = None) -> DataFrame:
    """Figures per climate network, also written as a CSV report, the largest first."""
    t = Tables(use_utc(spark), tables_dir)
    collapsed = ST.collapse_segments(ST.clean_labels(ST.catalog_climate(t.stations)))
    summary = PR.network_summary(observations_of(spark, tables_dir), collapsed)
    return publish_report(summary, "network-summary", report_dir, [F.desc("rows"), "network"])


def pivot_sites(spark: SparkSession, tables_dir: str, source: str = "nrcs_snotel", variable: str = "swe_in",
                site_ids: list[str] | None = None) -> DataFrame:
    """Date by station matrix of one variable; by default one column per
    station reporting it.

    The series slice is written once; the station list (one name per
    column, bounded by the number of stations, not by the data) is read
    from it to name the pivot columns, and the pivot reads it again.
    """
    obs = observations_of(spark, tables_dir)
    part = write_scratch(obs.where((F.col("source") == source) & (F.col("variable") == variable)), "pivot_slice")
    if site_ids is None:
        site_ids = sorted(r["site_id"] for r in part.select("site_id").distinct().collect())
    return PV.pivot_sites(part, source, variable, site_ids)


def pivot_variables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PV.pivot_variables(observations_of(spark, tables_dir))


def pivot_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PV.pivot_latest(observations_of(spark, tables_dir))


def pivot_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PV.pivot_counts(observations_of(spark, tables_dir))


def pivot_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PV.pivot_sources(observations_of(spark, tables_dir))


def audit_reports(spark: SparkSession, tables_dir: str, report_dir: str | None = None) -> DataFrame:
    """Audit stage: raw profile, counts, date span, ranges, coverage and
    column profile, each persisted as JSON under ``report_dir`` (a new
    folder below the checkpoint root when not given).

    The observation table is built once and written to that folder, so the
    six reports read it back instead of re-running the build. Returns one
    row per report with its row count, observed while the report is written.
    """
    t = Tables(use_utc(spark), tables_dir)
    root = report_dir or scratch_path(spark, "audit_reports")
    obs_dir = f"{root}/observations"
    observations_of(spark, tables_dir).write.mode("overwrite").parquet(obs_dir)
    obs = spark.read.parquet(obs_dir)
    reports = {
        "profile_raw": LD.profile_raw(t.payloads),
        "profile_counts": PR.profile_counts(obs),
        "profile_dates": PR.profile_dates(obs),
        "profile_ranges": PR.profile_ranges(obs),
        "coverage": PR.coverage(obs).orderBy("first_date"),
        "profile_columns": PR.profile_columns(obs),
    }
    summary = []
    for name, df in reports.items():
        counted = Observation(name)
        df.observe(counted, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").json(f"{root}/{name}")
        summary.append((name, counted.get["rows"]))
    return spark.createDataFrame(summary, "report string, rows long")
