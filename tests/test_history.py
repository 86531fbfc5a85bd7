"""Answers worked out by hand for jobs that look at how the record changes, and for the runoff outlook."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from tests.fixtures import observations, readings, stations, vocab
from wellspring.operators import history, normalize, outlook, reconcile, series
from wellspring.operators.proximity import nearest

SNOW = dict(domain="snowpack", source="nrcs_snotel", code="WTEQ")


def _landed(extract, site, day, value, month=10):
    return dict(SNOW, extract_id=extract, landed_at=dt.datetime(2026, month, extract), site_id=site, observed=day, value=value)


def test_applying_the_changes_to_the_old_table_gives_the_new_one(spark):
    before = [_landed(1, "a", "2026-04-01", 5.0), _landed(1, "b", "2026-04-01", None), _landed(1, "c", "2026-04-01", 2.0), _landed(1, "d", "2026-04-01", 1.0), _landed(1, "e", "2026-04-01", None)]
    after = [
        _landed(2, "a", "2026-04-01", 6.0, 11), _landed(2, "b", "2026-04-01", 3.0, 11), _landed(2, "c", "2026-04-01", -99.9, 11),
        _landed(2, "d", "2026-04-01", 1.0, 11), _landed(2, "e", "2026-04-01", None, 11), _landed(2, "f", "2026-04-01", None, 11),
    ]
    both = readings(spark, before + after)
    changes = {r["site_id"]: (r["change"], r["old_value"], r["new_value"]) for r in history.refresh_changes(both, vocab(spark)).collect()}
    assert changes == {"a": ("revised", 5.0, 6.0), "b": ("filled", None, 3.0), "c": ("withdrawn", 2.0, None), "f": ("added", None, None)}
    table = lambda rows: {r["site_id"]: r["value"] for r in normalize.daily_observations(rows, vocab(spark)).collect()}
    assert table(readings(spark, before)) | {site: new for site, (_, _, new) in changes.items()} == table(both)
    everything = history.refresh_changes(both, vocab(spark), dt.datetime(2026, 1, 1)).collect()
    assert {r["change"] for r in everything} == {"added"} and len(everything) == 6


def test_rank_among_the_same_day_of_earlier_years(spark):
    flow = lambda site, day, value: ("streamflow", "usgs_nwis", site, day, "discharge_cfs", value)
    rows = [flow("tie", f"{y}-05-01", v) for y, v in [(2020, 3.0), (2021, 5.0), (2022, 4.0), (2023, 4.0)]] + [flow("tie", "2022-05-02", 1.0), flow("tie", "2023-05-02", None)]
    rows += [flow("leap", "2020-02-29", 1.0), flow("leap", "2023-02-28", 9.0), flow("leap", "2024-02-29", 2.0), flow("new", "2024-01-01", 7.0)]
    found = {r["site_id"]: tuple(r)[4:] for r in history.historical_rank(observations(spark, rows)).collect()}
    assert found == {
        "tie": (dt.date(2023, 5, 1), 4.0, 3, 1, 1, 2022, 2022),
        "leap": (dt.date(2024, 2, 29), 2.0, 1, 1, 0, 2020, None),
        "new": (dt.date(2024, 1, 1), 7.0, 0, 0, 0, None, None),
    }


def test_each_year_s_stations_follow_from_the_year_before(spark):
    flow = lambda source, site, year, value=1.0: ("streamflow", source, site, f"{year}-05-01", "discharge_cfs", value)
    rows = [flow("usgs_nwis", "a", 2018), flow("usgs_nwis", "b", 2018), flow("usgs_nwis", "b", 2019), flow("usgs_nwis", "a", 2022), flow("usgs_nwis", "c", 2021, None), flow("dwr_cdss", "x", 2023)]
    found = {(r["source"], r["year"]): tuple(r)[4:] for r in history.network_erosion(observations(spark, rows)).collect()}
    assert found == {
        ("usgs_nwis", 2018): (2, 2, 0, 2), ("usgs_nwis", 2019): (1, 0, 1, 1), ("usgs_nwis", 2020): (0, 0, 1, 0), ("usgs_nwis", 2021): (0, 0, 0, 0),
        ("usgs_nwis", 2022): (1, 1, 0, 1), ("usgs_nwis", 2023): (0, 0, 1, 0), ("dwr_cdss", 2023): (1, 1, 0, 1),
    }


def test_constant_offset_has_no_deviation(spark):
    named = [dict(catalog="dwr_telemetry_stations", site_id="L", name="Blue  Lake"), dict(catalog="rise_locations", site_id="7", name="blue lake "), dict(catalog="rise_locations", site_id="8", name="")]
    level = lambda source, site, day, value: ("reservoir", source, site, f"2024-01-0{day}", "elevation_ft", value)
    rows = [level("dwr_cdss", "L", d, 100.0 + d) for d in (1, 2, 3, 4)] + [level("reclamation_rise", "7", d, 103.5 + d) for d in (2, 3, 4, 5)] + [level("reclamation_rise", "8", 2, 1.0)]
    found = reconcile.reservoir_source_offsets(observations(spark, rows), stations(spark, named)).collect()
    assert [tuple(r) for r in found] == [("dwr_cdss", "L", "reclamation_rise", "7", "elevation_ft", 3, 3.5, 0.0, 3.5)]


def test_silent_reservoirs_add_to_neither_sum(spark):
    record = lambda site, capacity, district: dict(catalog="dwr_telemetry_stations", parameter="STORAGE", site_id=site, capacity_af=capacity, water_district=district)
    catalog = stations(spark, [record("a", 100.0, 5), record("a", 100.0, 6), record("b", 300.0, 5), record("none", None, 5)])
    stored = lambda site, day, value: ("reservoir", "dwr_cdss", site, f"2024-01-0{day}", "storage_af", value)
    rows = [stored("a", 1, 50.0), stored("b", 1, 0.0), stored("a", 2, 110.0), stored("b", 2, None), stored("none", 2, 9.0)]
    found = sorted(tuple(r) for r in series.basin_storage_summary(observations(spark, rows), catalog).collect())
    assert found == [("5", dt.date(2024, 1, 1), 2, 50.0, 400.0, 12.5), ("5", dt.date(2024, 1, 2), 1, 110.0, 100.0, pytest.approx(110.0))]


def test_forecast_lies_on_the_line_of_earlier_years(spark):
    at = lambda catalog, site, lat: dict(catalog=catalog, site_id=site, station_triplet=site, network="SNTL", latitude=lat, longitude=-105.0)
    places = stations(spark, [at("nwis_sites", "g", 39.0), at("awdb_stations", "s", 39.1)])
    snow = {2010 + i: 10.0 + i for i in range(11)}  # median 15
    rows = [("snowpack", "nrcs_snotel", "s", f"{y}-03-30", "swe_in", v) for y, v in snow.items()]
    rows += [("streamflow", "usgs_nwis", "g", f"{y}-05-{d:02d}", "discharge_cfs", 4 * v) for y, v in snow.items() if y < 2020 for d in range(1, 31)]
    (found,) = outlook.runoff_outlook(observations(spark, rows), places).collect()
    assert (found["site_id"], found["forecast_year"], found["years"]) == ("g", 2020, 10)
    assert (found["snow_index"], found["normal_cfs"], found["forecast_cfs"]) == tuple(map(pytest.approx, (20 / 15, 58.0, 80.0)))
    (short,) = outlook.runoff_outlook(observations(spark, [r for r in rows if r[3] >= "2011"]), places).collect()
    assert short["years"] == 9 and short["forecast_cfs"] is None


def test_neighbours_equal_comparing_all(spark):
    rng = random.Random(4)
    # made-up places: a cluster, some far away, and two at one point
    right = [(f"r{i:02d}", rng.uniform(38, 40), rng.uniform(-107, -105)) for i in range(30)] + [("far", -40.0, 70.0), ("x1", 39.0, -106.0), ("x0", 39.0, -106.0)]
    left = [(f"l{i}", rng.uniform(37, 41), rng.uniform(-108, -104)) for i in range(12)] + [("away", -39.0, 60.0), ("same", 39.0, -106.0)]

    def km(a, b):
        p, q = math.radians(a[1]), math.radians(b[1])
        h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[2] - a[2]) / 2) ** 2
        return round(2 * 6371 * math.asin(math.sqrt(h)), 6)

    schema = "id string, latitude double, longitude double"
    found = nearest(spark.createDataFrame(left, schema), spark.createDataFrame(right, schema), 3, "id").collect()
    expected = {(a[0], b[0]) for a in left for b in sorted(right, key=lambda b: (km(a, b), b[0]))[:3]}
    assert {(r["l_id"], r["r_id"]) for r in found} == expected and len(found) == len(expected)
