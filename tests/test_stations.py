"""Catalog cleaning, basins, sampling and the proximity join."""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from wellspring.functions.expressions import EARTH_RADIUS_KM
from wellspring.operators import proximity as PX
from wellspring.operators import reconcile as RC
from wellspring.operators import stations as ST
from wellspring.sources.tables import BASIN_CODES_SCHEMA, STATIONS_SCHEMA

D = dt.date


def _stations(spark, rows):
    cols = [f.name for f in STATIONS_SCHEMA.fields]
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], STATIONS_SCHEMA)


def test_clean_labels_entities_spaces_punctuation_and_networks(spark):
    rows = [
        dict(record_id=1, catalog="climate_stations", station_num=10, name="Ft.&nbsp;Collins &amp;  Co  ",
             network=" coop "),
        dict(record_id=2, catalog="climate_stations", station_num=11, name=" ; ", network="AGNET"),
        dict(record_id=3, catalog="climate_stations", station_num=12, name="O&#39;Brien&#x2F;North\tFork",
             network="Other Net"),
        dict(record_id=4, catalog="climate_stations", station_num=None, name="dropped"),
        dict(record_id=5, catalog="climate_stations", station_num=13, name=None, network=None),
    ]
    out = ST.clean_labels(ST.catalog_climate(_stations(spark, rows)))
    got = {r.record_id: (r.site_name, r.network) for r in out.collect()}
    assert got == {
        1: ("Ft.&nbsp;Collins & Co", "COOP"),
        2: ("", "AgNet"),
        3: ("O'Brien/North Fork", "Other Net"),
        5: (None, None),
    }
    again = ST.clean_labels(out)
    assert {r.record_id: (r.site_name, r.network) for r in again.collect()} == got


def test_assign_basin_longest_prefix(spark):
    codes = spark.createDataFrame([("14020004", "Upper Bramble"), ("1402", "Bramble"), ("1019", "Flint")],
                                  BASIN_CODES_SCHEMA)
    rows = [dict(record_id=1, catalog="awdb_stations", huc="140200041234"),
            dict(record_id=2, catalog="awdb_stations", huc="140200051234"),
            dict(record_id=3, catalog="awdb_stations", huc="999900001111"),
            dict(record_id=4, catalog="awdb_stations", huc=None)]
    out = ST.assign_basin(_stations(spark, rows), codes)
    assert {r.record_id: r.basin for r in out.collect()} == {1: "Upper Bramble", 2: "Bramble", 3: "Other", 4: "Other"}


def test_collapse_active_and_balanced_sample(spark):
    def seg(rid, num, name, div, start, end, net="COOP"):
        return dict(record_id=rid, catalog="climate_stations", station_num=num, site_id=f"N{num}", name=name,
                    network=net, division=div, start_date=start, end_date=end)

    rows = [seg(1, 1, "", 1, "1990-01-01", "2000-01-01"), seg(2, 1, "One", 1, "1980-01-01T00:00:00", "2025-01-01"),
            seg(3, 2, "Two", 1, "2000-01-01", "2025-06-01"), seg(4, 3, "Three", 2, "2000-01-01", "2025-06-01"),
            seg(5, 4, "Four", None, "", "2025-06-01"), seg(6, 5, "Five", 1, "2000-01-01", None),
            seg(7, 6, "Six", 2, "2000-01-01", "2023-12-31")]
    collapsed = ST.collapse_segments(ST.clean_labels(ST.catalog_climate(_stations(spark, rows))))
    c = {r.site_id: (r.site_name, r.start_date, r.end_date) for r in collapsed.collect()}
    assert c["1"] == ("One", D(1980, 1, 1), D(2025, 1, 1))
    assert c["4"] == ("Four", None, D(2025, 6, 1))
    active = ST.active_stations(collapsed, "2024-01-01")
    assert sorted(r.site_id for r in active.collect()) == ["1", "2", "3", "4"]
    sample = ST.balanced_sample(active, k=3)
    got = sorted((r.rank, r.site_id, r.turn, r.division) for r in sample.collect())
    assert got == [(1, "1", 1, 1), (2, "3", 1, 2), (3, "4", 1, None)]


def _brute_pairs(points, max_km):
    out = set()
    for a in points:
        for b in points:
            if a[0] >= b[0]:
                continue
            p1, p2 = math.radians(a[1]), math.radians(b[1])
            dphi, dl = p2 - p1, math.radians(b[2] - a[2])
            h = math.sin(dphi / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
            if 2 * EARTH_RADIUS_KM * math.asin(math.sqrt(h)) <= max_km:
                out.add((a[0], b[0]))
    return out


def test_proximity_join_equals_brute_force(spark):
    rnd = random.Random(7)
    pts = []
    for i in range(400):
        cx, cy = rnd.choice([(39.0, -106.0), (40.5, -105.2), (37.2, -108.9), (89.99, 10.0), (0.0, 179.99)])
        pts.append((f"s{i:03d}", cx + rnd.uniform(-0.05, 0.05), cy + rnd.uniform(-0.05, 0.05)))
    pts.append(("nolat", None, -106.0))
    df = spark.createDataFrame(pts, "id string, latitude double, longitude double")
    for max_km in (0.5, 2.0, 7.5):
        got = {(r.l_id, r.r_id) for r in PX.within_distance(df, df, max_km).where(F.col("l_id") < F.col("r_id"))
               .collect()}
        assert got == _brute_pairs([p for p in pts if p[1] is not None], max_km)


def test_colocated_pairs_by_name_or_distance(spark):
    rows = [
        dict(record_id=1, catalog="awdb_stations", station_triplet="1:QZ:SNTL", network="SNTL", name="Fox Bench",
             latitude=39.0, longitude=-106.0),
        dict(record_id=2, catalog="awdb_stations", station_triplet="A:QZ:SNOW", network="SNOW", name=" FOX BENCH ",
             latitude=39.5, longitude=-106.0),
        dict(record_id=3, catalog="awdb_stations", station_triplet="B:QZ:SNOW", network="SNOW", name="Other",
             latitude=39.001, longitude=-106.001),
        dict(record_id=4, catalog="awdb_stations", station_triplet="C:QZ:SNOW", network="SNOW", name=None,
             latitude=None, longitude=None),
        dict(record_id=5, catalog="awdb_stations", station_triplet="2:QZ:SNTL", network="SNTL", name=None,
             latitude=None, longitude=None),
        dict(record_id=6, catalog="awdb_stations", station_triplet="1:QZ:SNTL", network="SNTL", name="later copy",
             latitude=0.0, longitude=0.0),
    ]
    out = RC.colocated_pairs(_stations(spark, rows), 2.0)
    got = {(r.snotel_site_id, r.snowcourse_site_id): (r.same_name, r.distance_km) for r in out.collect()}
    assert got == {("1:QZ:SNTL", "A:QZ:SNOW"): (True, 55.6), ("1:QZ:SNTL", "B:QZ:SNOW"): (False, 0.14)}


def test_merge_stations_first_row_wins(spark):
    a = spark.createDataFrame([(1, "s", "X", "first"), (2, "s", "X", "second")],
                              "record_id long, source string, site_id string, site_name string")
    b = spark.createDataFrame([("s", "X", "later input"), ("s", "Y", "y")], "source string, site_id string, site_name string")
    merged = ST.merge_stations([("reservoir", a, "record_id"), ("climate", b, "site_id")])
    got = {(r.source, r.site_id): (r.domain, r.site_name) for r in merged.collect()}
    assert got == {("s", "X"): ("reservoir", "first"), ("s", "Y"): ("climate", "y")}
    twice = ST.merge_stations([("reservoir", a.unionByName(a), "record_id"), ("climate", b, "site_id")])
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, merged.collect()))
