"""Comparisons between sources and record quality, against figures worked out by hand. All values are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.fixtures import observations, payloads
from wellspring.operators import enrich, normals, profile, reconcile, series
from wellspring.sources.tables import PUBLISHED_FIGURES_SCHEMA


def test_state_gages_are_scored_against_federal_ones(spark):
    # differences 0.4, 6, 0.5 and 4; allowed are 0.5, 5, 0.5 and 0.5
    values = [(10.0, 10.4), (100.0, 106.0), (0.0, 0.5), (4.0, 8.0), (5.0, None)]
    rows = [("streamflow", source, site, f"2024-05-0{i + 1}", "discharge_cfs", v[k]) for i, v in enumerate(values) for k, source, site in [(0, "usgs_nwis", "0901"), (1, "dwr_cdss", "GAGECO")]]
    rows += [("streamflow", "dwr_cdss", "NEWCO", "2024-05-01", "discharge_cfs", 10.0)]
    links = spark.createDataFrame([("GAGECO", "0901"), ("NEWCO", "0901")], "dwr_site_id string, usgs_site_no string")
    found = reconcile.mirror_agreement(reconcile.mirror_days(observations(spark, rows), links), min_overlap=4)
    assert [tuple(r) for r in found.collect()] == [("0901", "GAGECO", 4, 2, 0.5, 2.25, 6.0)]


def test_snow_stations_are_scored_against_courses(spark):
    values = [(10.0, 12.5), (20.0, 26.0), (0.0, 2.0), (4.0, 6.5), (8.0, 8.0), (None, 1.0)]
    rows = [("snowpack", source, source[-3:], f"2024-0{i + 1}-01", "swe_in", v[k]) for i, v in enumerate(values) for k, source in enumerate(["nrcs_snotel", "nrcs_snowcourse"])]
    pairs = spark.createDataFrame([("tel", "rse", "Pass", 0.5)], "snotel_site_id string, snowcourse_site_id string, snotel_name string, distance_km double")
    found = reconcile.colocated_agreement(observations(spark, rows), pairs)
    assert [tuple(r) for r in found.collect()] == [("tel", "rse", "Pass", 0.5, 5, 3, 0.6, 2.5)]


def test_published_figures_are_held_against_the_latest_values(spark):
    obs = observations(spark, [
        ("reservoir", "dwr_cdss", "A", "2024-01-01", "storage_af", 5.0), ("reservoir", "dwr_cdss", "A", "2024-01-02", "storage_af", 1010.0),
        ("streamflow", "usgs_nwis", "B", "2024-01-01", "discharge_cfs", 7.0), ("streamflow", "usgs_nwis", "B", "2024-01-02", "discharge_cfs", None),
        ("climate", "cdss_climate", "C", "2024-01-01", "precip_in", 0.35),
    ]).withColumn("qa_flag", F.lit(None).cast("string"))
    figure = lambda i, domain, source, variable, site, expected: (i, "series_latest", domain, source, variable, site, None, dt.date(2024, 1, 2), expected)
    figures = spark.createDataFrame([
        figure(1, "reservoir", "dwr_cdss", "storage_af", "A", 1000.0), figure(2, "reservoir", "dwr_cdss", "storage_af", "A", 998.0), figure(3, "streamflow", "usgs_nwis", "discharge_cfs", "B", 7.0),
        figure(4, "climate", "another", "precip_in", "C", 0.25), figure(5, "reservoir", "dwr_cdss", "storage_af", "absent", 1.0), figure(6, "reservoir", "dwr_cdss", "storage_af", "A", None),
    ], PUBLISHED_FIGURES_SCHEMA)
    found = {r.figure_id: (r.actual, r.match) for r in reconcile.reconcile_latest(obs, figures).collect()}
    assert found == {1: (1010.0, True), 2: (1010.0, False), 3: (None, False), 4: (0.35, True), 5: (None, False), 6: (1010.0, False)}


def test_release_needs_files_rows_and_matches(spark):
    landed = payloads(spark, [(1, "reservoir", "dwr_cdss", "A", "STORAGE", 1, "u", 200, "{}"), (2, "reservoir", "dwr_cdss", "A", "STORAGE", 1, "u", 500, "{}")])
    obs = observations(spark, [("reservoir", "dwr_cdss", "A", "2024-01-01", "storage_af", 5.0)])
    good, bad = (spark.createDataFrame([(True,), (x,)], "match boolean") for x in (True, False))
    gate = lambda *tables: tuple(enrich.release_gate(*tables).first())
    assert gate(landed, obs, good, good) == (0, 1, 1, 0)
    assert gate(landed, obs, bad, bad) == (2, 1, 1, 2)
    assert gate(landed, obs.limit(0), bad, good) == (1, 1, 0, 1)
    assert gate(landed.where("http_status = 500"), obs, good, good) == (3, 0, 1, 0)


def test_the_running_year_ends_with_the_table(spark):
    rows = [("climate", "cdss_climate", site, f"2024-10-{day:02d}", "precip_in", 0.0) for site, days in [("A", [1, 2, 3, 4, 6, 7, 8, 9, 10]), ("B", [1, 2, 3, 4])] for day in days]
    found = {r.site_id: (r.completeness, r.longest_gap_days) for r in series.series_completeness(observations(spark, rows)).collect()}
    assert found == {"A": (0.9, 1), "B": (0.4, 6)}


def test_normals_of_snow_courses_count_days_from_the_anniversary(spark):
    # 15 days before and after 1 April, and one more; 2024 is a leap year, 2019 is not
    days = [("2019-03-17", 10.0), ("2019-04-16", 20.0), ("2019-04-17", 99.0), ("2024-04-01", 30.0)]
    obs = observations(spark, [("snowpack", "nrcs_snowcourse", "A", day, "swe_in", v) for day, v in days])
    found = normals.station_percent_of_normal(obs, "nrcs_snowcourse", "swe_in", normal_window_days=15).first()
    assert (found.normal_value, found.baseline_values, found.pct_of_normal) == (15.0, 2, 200)


def test_columns_of_an_empty_table_are_profiled(spark):
    found = profile.profile_columns(observations(spark, [])).collect()
    assert [(r.column_name, r.distinct_values, r.null_rate, r.samples) for r in found][3:4] == [("datetime", 0, None, [])]
