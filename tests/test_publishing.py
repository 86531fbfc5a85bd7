"""Published tables are replaced only by valid ones, and odd inputs keep their meaning."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wellspring.functions import expressions as E
from wellspring.operators.enrich import select_stations
from wellspring.operators.stations import catalog_items
from wellspring.plans.observations import daily_observations
from wellspring.sources.tables import Tables


def test_bad_readings_leave_the_published_table_alone(spark, sf0001, tmp_path):
    good, bad, out = sf0001, str(tmp_path / "bad"), str(tmp_path / "out")
    published = daily_observations(spark, good, out).count()
    t = Tables(spark, good)
    t.readings.where("domain = 'streamflow'").limit(5).withColumn("observed", F.lit("no date")).write.parquet(f"{bad}/readings.parquet")
    t.code_vocabulary.write.parquet(f"{bad}/code_vocabulary.parquet")
    with pytest.raises(Exception):
        daily_observations(spark, bad, out)
    assert spark.read.parquet(f"{out}/observations").count() == published > 0


def test_offsets_without_minutes_or_seconds(spark):
    texts = ["2024-03-01T23:00:00-07", "2024-03-01T23:00-07:00", "2024-03-01T23:00:00-0700", "2024-03-02T06:00Z", "2024-03-02T06:00:00.000"]
    df = spark.createDataFrame([(x,) for x in texts], "observed string")
    seconds = {r[0] for r in df.select(F.unix_seconds(E.utc_instant(F.col("observed")))).collect()}
    assert seconds == {int(dt.datetime(2024, 3, 2, 6, tzinfo=dt.timezone.utc).timestamp())}


def test_zero_padded_entities(spark):
    df = spark.createDataFrame([("&#000000039;&#x0000000027;&#99999999999;",)], "t string")
    assert df.select(E.html_unescape(F.col("t"))).first()[0] == "''&#99999999999;"


def test_alternate_id_stays_in_its_domain(spark):
    obs = spark.createDataFrame([("climate", "cdss_climate", "7", "x"), ("reservoir", "reclamation_rise", "7", "x")], "domain string, source string, site_id string, variable string")
    stations = spark.createDataFrame([("climate_stations", None, 7, "USC001")], "catalog string, station_triplet string, station_num long, site_id string")
    assert [r.domain for r in select_stations(obs, stations, ids=["USC001"]).collect()] == ["climate"]
    assert select_stations(obs, stations, ids=["7"]).count() == 2


def test_lone_catalog_item_is_no_list(spark):
    item = '{"id": "/api/catalog-item/5", "attributes": {"parameterName": "Lake/Reservoir Storage"}}'
    rows = [(1, "rise_locations", "a", item), (2, "rise_locations", "b", f"[{item}]")]
    df = spark.createDataFrame(rows, "record_id long, catalog string, site_id string, rise_items string")
    assert [(r.record_id, r.item_id) for r in catalog_items(df).collect()] == [(2, 5)]
