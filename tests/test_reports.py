"""Jobs write their reports without being asked; the headline product against a sum by hand."""

from __future__ import annotations

import datetime as dt
import glob
import json

import pytest
from pyspark.sql import functions as F

from tests.fixtures import observations, readings, stations, vocab
from wellspring.operators.normals import basin_percent_normal
from wellspring.plans import analytics, landing, reconcile
from wellspring.sources.tables import BASIN_CODES_SCHEMA


def _swe(site, day, value):
    return dict(extract_id=1, landed_at=dt.datetime(2026, 10, 1), domain="snowpack", source="nrcs_snotel", code="WTEQ", site_id=site, observed=day, value=value)


def test_percent_of_normal_with_its_own_baseline(spark, tmp_path):
    # normals of 2015 to 2019: 10 and 20 in one basin, 5 in the other; 2014 is outside
    swe = [_swe("1:CO:SNTL", f"{y}-04-01", v) for y, v in [(2014, 99.0), (2015, 8.0), (2016, 10.0), (2019, 12.0)]]
    swe += [_swe("2:CO:SNTL", "2017-04-01", 20.0), _swe("3:CO:SNTL", "2018-04-01", 5.0)]
    swe += [_swe("1:CO:SNTL", "2024-03-30", 12.0), _swe("2:CO:SNTL", "2024-04-01", 15.0), _swe("3:CO:SNTL", "2024-04-01", 6.0), _swe("3:CO:SNTL", "2024-04-05", 50.0)]
    readings(spark, swe).write.parquet(f"{tmp_path}/readings.parquet")
    vocab(spark).write.parquet(f"{tmp_path}/code_vocabulary.parquet")
    at = lambda n, huc: dict(catalog="awdb_stations", network="SNTL", site_id=str(n), station_triplet=f"{n}:CO:SNTL", huc=huc)
    stations(spark, [at(1, "140100010101"), at(2, "140100010102"), at(3, "101900010101")]).write.parquet(f"{tmp_path}/stations.parquet")
    spark.createDataFrame([("1401", "Upper"), ("1019", "Plains")], BASIN_CODES_SCHEMA).write.parquet(f"{tmp_path}/basin_codes.parquet")
    found = analytics.basin_percent_normal(spark, str(tmp_path), "2024-04-01", f"{tmp_path}/report", window_days=7, baseline=(2015, 2019))
    assert {r["basin"]: (r["stations"], r["pct_of_normal"]) for r in found.collect()} == {"Upper": (2, 90.0), "Plains": (1, 120.0), "STATEWIDE": (3, 94.0)}
    (written,) = glob.glob(f"{tmp_path}/report/*.json")
    assert [json.loads(line)["basin"] for line in open(written)] == ["Plains", "Upper", "STATEWIDE"]
    short = analytics.basin_percent_normal(spark, str(tmp_path), "2024-04-01", window_days=1, baseline=(2015, 2019))
    assert {r["basin"]: r["stations"] for r in short.collect()}["Upper"] == 1


def test_no_snow_gives_no_rows(spark):
    none = observations(spark, [])
    assert basin_percent_normal(none, spark.createDataFrame([], "site_id string, basin string")).count() == 0


@pytest.mark.parametrize("job,name,file_format", [
    (reconcile.mirror_agreement, "mirror-agreement-report", "csv"), (reconcile.release_gate, "release-gate-report", "json"),
    (analytics.network_summary, "network-summary-report", "csv"), (landing.landing_manifest, "landing-manifest", "parquet"),
    (landing.quarantine_extracts, "error-log", "parquet"),
], ids=lambda x: getattr(x, "__name__", None))
def test_reports_are_written_by_default(spark, sf0001, job, name, file_format):
    folders = lambda: set(glob.glob(f"{spark.conf.get('spark.checkpoint.dir')}/{name}-*"))
    before = folders()
    result = job(spark, sf0001)
    (folder,) = folders() - before
    written = spark.read.option("header", True).format(file_format).load(folder)
    if name == "error-log":
        assert written.count() == result.where(F.col("quality") == "degraded").count()
    elif name == "landing-manifest":
        assert written.count() == result.agg(F.sum("fetched")).first()[0]
    else:
        assert written.count() == result.count()
