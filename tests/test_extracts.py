"""Request URLs, and reading planned responses from a landing folder."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tests.fixtures import payloads, stations, vocab
from wellspring.operators.extracts import landed_responses
from wellspring.plans.stations import extract_plan
from wellspring.sources.payloads import ingest
from wellspring.sources.tables import BASIN_CODES_SCHEMA


def _plan(spark, folder, **how):
    # made-up stations of two agencies, of which one has answered before
    places = [dict(catalog="dwr_telemetry_stations", site_id="BIG RES", parameter="STORAGE"), dict(catalog="nwis_sites", site_id="09")]
    stations(spark, places).write.parquet(f"{folder}/stations.parquet")
    url = "https://water.invalid/day?site=X&parameter=ELEV&startDate=2020-01-01&endDate=2020-02-01&format=json&apiKey=secret"
    payloads(spark, [(1, "reservoir", "dwr_cdss", "X", "ELEV", 1, url, 200, "{}")]).write.parquet(f"{folder}/payloads.parquet")
    spark.createDataFrame([], BASIN_CODES_SCHEMA).write.parquet(f"{folder}/basin_codes.parquet")
    return extract_plan(spark, str(folder), **how)


def test_urls_name_days_and_flags_but_no_secret(spark, tmp_path):
    new = spark.createDataFrame([("streamflow", "usgs_nwis", "https://gages.invalid/dv", "")], "domain string, source string, endpoint string, flags string")
    urls = {r["site_id"]: r["url"] for r in _plan(spark, tmp_path, since="2024-01-01", endpoints=new).collect()}
    assert urls == {
        "BIG RES": "https://water.invalid/day?site=BIG+RES&parameter=STORAGE&startDate=2024-01-01&endDate=2026-11-01&format=json",
        "09": "https://gages.invalid/dv?site=09&parameter=00060%2C00065&startDate=2024-01-01&endDate=2026-11-01",
    }


def test_only_planned_files_are_opened(spark, tmp_path):
    plan = _plan(spark, tmp_path / "tables")
    landing = tmp_path / "landing"
    assert landed_responses(plan, str(_file(landing, "reservoir/dwr_cdss/current/unplanned.json", "no JSON"))).count() == 0
    body = '{"ResultList": [{"abbrev": "BIG RES", "parameter": "STORAGE", "measDate": "2024-05-01", "measValue": 5}]}'
    _file(landing, "reservoir/dwr_cdss/current/BIG_RES__STORAGE.json", body)
    found = landed_responses(plan, str(landing))
    assert [os.path.basename(f) for f in found.inputFiles() if "/landing/" in f] == ["BIG_RES__STORAGE.json"]
    assert [(r["site_id"], r["value"]) for r in ingest(found, vocab(spark), "reservoir", "dwr_cdss").collect()] == [("BIG RES", 5.0)]
    assert found.select(F.max("http_status")).first()[0] == 200


def _file(root, name, text):
    path = root / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text)
    return root
