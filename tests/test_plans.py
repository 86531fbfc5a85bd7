"""Physical plan checks: no Python evaluation, no nested-loop or cartesian
joins, and filters reaching the Parquet scan."""

from __future__ import annotations

import pytest

from wellspring.plans import analytics as A
from wellspring.plans import landing as L
from wellspring.plans import observations as O
from wellspring.plans import reconcile as R
from wellspring.plans import stations as S

JOBS = [
    O.conform, O.latest_per_day, O.validate_contract, A.basin_percent_normal, A.station_normals, A.value_as_of,
    A.water_year_peak, A.daily_increments, A.find_gaps, A.profile_columns, A.profile_ranges, A.pivot_variables,
    A.network_summary, A.flow_duration, A.series_completeness, A.storage_change, A.streamflow_percent_of_normal,
    A.snow_course_percent_of_normal, S.assign_basin, S.catalog_snow, S.colocated_pairs, S.site_crosswalk, S.merge_stations,
    S.balanced_sample, S.explain_shortfall, S.extract_plan, R.mirror_agreement, R.splice_sources,
    R.colocated_agreement, R.reconcile_latest, R.release_gate, L.ingest_waterml, L.ingest_snow_daily,
    L.quarantine_extracts, L.merge_pages, L.profile_raw, L.catalog_rdb, L.trace_lineage,
]
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct",
             "BroadcastNestedLoopJoin"]


def plan_text(spark, df) -> str:
    df.createOrReplaceTempView("plan_under_test")
    return spark.sql("EXPLAIN FORMATTED SELECT * FROM plan_under_test").collect()[0][0]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_stays_in_the_jvm_without_nested_loops(spark, sf0001, job):
    text = plan_text(spark, job(spark, sf0001))
    assert not [f for f in FORBIDDEN if f in text]


def test_readings_scan_reads_only_needed_columns(spark, sf0001):
    text = plan_text(spark, A.profile_dates(spark, sf0001))
    schemas = [ln for ln in text.splitlines() if "ReadSchema" in ln and "observed" in ln]
    assert schemas and all("flags" not in ln and "site_name" not in ln for ln in schemas)


def test_column_samples_keep_only_top_rows_before_the_shuffle(spark, sf0001):
    text = plan_text(spark, A.profile_columns(spark, sf0001))
    assert "WindowGroupLimit" in text


def test_daily_dedup_combines_map_side(spark, sf0001):
    text = plan_text(spark, O.latest_per_day(spark, sf0001))
    assert "partial_max_by" in text


def test_audit_reports_are_written_by_many_tasks(spark, sf0001, tmp_path):
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        rows = {r.report: r.rows for r in A.audit_reports(spark, sf0001, str(tmp_path)).collect()}
    finally:
        spark.conf.set(setting, before)
    assert len(list((tmp_path / "coverage").glob("part-*"))) > 1
    assert spark.read.json(str(tmp_path / "coverage")).count() == rows["coverage"] > 1
