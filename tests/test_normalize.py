"""Normalization steps on hand-built readings, including odd rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests import fixtures as FX
from wellspring.operators import normalize as N
from wellspring.operators import normals as NM
from wellspring.plans import analytics, observations
from wellspring.sources.tables import Tables, read_observations, read_observations_csv

T = dt.datetime
D = dt.date


def test_floor_to_day_utc_versus_local(spark):
    r = FX.readings(spark, [
        dict(reading_id=1, extract_id=1, landed_at=T(2026, 10, 1), domain="climate", source="cdss_climate",
             site_id="3", observed="2024-03-01T23:00:00-07:00", code="Precip"),
        dict(reading_id=2, extract_id=1, landed_at=T(2026, 10, 1), domain="streamflow", source="dwr_cdss",
             site_id="X", observed="2024-03-01T23:00:00-07:00", code="DISCHRG"),
        dict(reading_id=3, extract_id=1, landed_at=T(2026, 10, 1), domain="reservoir", source="northern_water",
             site_id="C", observed="1718668800000", code="STORAGE_AF"),
        dict(reading_id=4, extract_id=1, landed_at=T(2026, 10, 1), domain="snowpack", source="nrcs_snowcourse",
             site_id="S", observed="2019-03-28 00:00", code="WTEQ"),
        dict(reading_id=5, extract_id=1, landed_at=T(2026, 10, 1), domain="reservoir", source="dwr_cdss",
             site_id="R", observed="garbled", code="STORAGE"),
    ])
    got = {x.reading_id: (x.instant, x.datetime) for x in N.floor_to_day(r).collect()}
    assert got[1][1] == D(2024, 3, 1)
    assert got[2][1] == D(2024, 3, 2)
    assert got[3] == (T(2024, 6, 18), D(2024, 6, 18))
    assert got[4] == (T(2019, 3, 28), D(2019, 3, 28))
    assert got[5] == (None, None)


def test_join_flags_example(spark):
    r = FX.readings(spark, [
        dict(extract_id=1, landed_at=T(2026, 10, 1), domain="reservoir", source="dwr_cdss", site_id="R",
             observed="2024-01-01", code="STORAGE", flags=["A", None, "0", "1700"]),
        dict(extract_id=1, landed_at=T(2026, 10, 1), domain="reservoir", source="dwr_cdss", site_id="R",
             observed="2024-01-01", code="STORAGE", flags=[None, "None", ""]),
        dict(extract_id=1, landed_at=T(2026, 10, 1), domain="reservoir", source="dwr_cdss", site_id="R",
             observed="2024-01-01", code="STORAGE", flags=None),
    ])
    assert [x.qa_flag for x in N.join_flags(r).orderBy("reading_id").collect()] == ["A 0 1700", None, None]


def _reading(**kw):
    base = dict(extract_id=1, landed_at=T(2026, 10, 1), domain="snowpack", source="nrcs_snotel", site_id="305:QZ:SNTL",
                observed="2024-04-01", code="WTEQ")
    base.update(kw)
    return base


def test_sentinels_zero_negatives_nan_and_temperatures(spark):
    r = FX.readings(spark, [
        _reading(reading_id=1, value=0.0),
        _reading(reading_id=2, value=-0.5),
        _reading(reading_id=3, value=float("nan")),
        _reading(reading_id=4, code="TOBS", value=-12.0),
        _reading(reading_id=5, code="TOBS", value=-99.9),
        _reading(reading_id=6, domain="climate", source="cdss_climate", code="MaxTemp", value=-999.0),
        _reading(reading_id=7, value=None),
    ])
    got = {x.reading_id: x.value for x in N.null_sentinels(r, FX.vocab(spark)).collect()}
    assert got == {1: 0.0, 2: None, 3: None, 4: -12.0, 5: None, 6: None, 7: None}


def test_unknown_codes_fall_back_to_extract_variable_or_drop(spark):
    r = FX.readings(spark, [
        dict(reading_id=1, extract_id=1, landed_at=T(2026, 10, 1), domain="streamflow", source="dwr_cdss",
             site_id="X", observed="2024-01-01T00:00:00-07:00", code="Streamflow", extract_variable="discharge_cfs"),
        dict(reading_id=2, extract_id=1, landed_at=T(2026, 10, 1), domain="reservoir", source="dwr_cdss",
             site_id="R", observed="2024-01-01T00:00:00", code="GAGE_HT"),
        dict(reading_id=3, extract_id=1, landed_at=T(2026, 10, 1), domain="reservoir", source="dwr_cdss",
             site_id="R", observed="2024-01-01T00:00:00", code="storage"),
    ])
    got = [tuple(x) for x in N.harmonize_codes(r, FX.vocab(spark)).collect()]
    assert got == [(1, "discharge_cfs", "cfs", "streamflow.discharge_cfs")]


def test_latest_per_day_example_and_null_winner(spark):
    rows = [
        _reading(reading_id=1, domain="reservoir", source="dwr_cdss", site_id="R", code="STORAGE",
                 observed="2024-06-18T06:00:00", value=1.0, pos=0),
        _reading(reading_id=2, domain="reservoir", source="dwr_cdss", site_id="R", code="STORAGE",
                 observed="2024-06-18T07:00:00", value=2.0, pos=1),
        # a later landing re-delivers the day with the value withdrawn
        _reading(reading_id=3, extract_id=2, landed_at=T(2026, 11, 1), observed="2024-04-01", value=5.0, pos=0),
        _reading(reading_id=4, extract_id=3, landed_at=T(2026, 12, 1), observed="2024-04-01", value=None, pos=0),
    ]
    got = {(x.site_id, x.datetime): (x.reading_id, x.value, x.candidates)
           for x in N.latest_per_day(FX.readings(spark, rows), FX.vocab(spark)).collect()}
    assert got == {("R", D(2024, 6, 18)): (2, 2.0, 2), ("305:QZ:SNTL", D(2024, 4, 1)): (4, None, 2)}


def test_validate_contract_counts_each_check(spark):
    rows = [
        _reading(reading_id=1, value=1.0),
        _reading(reading_id=2, value=2.0),
        _reading(reading_id=3, observed="garbled", value=1.0),
        _reading(reading_id=4, domain="climate", source="cdss_climate", site_id="3", code="Precip",
                 observed="2024-01-01T00:00:00-07:00", unit="furlongs"),
    ]
    conformed = N.conform(FX.readings(spark, rows), FX.vocab(spark))
    got = {x.check_name: x.violations for x in N.validate_contract(conformed, FX.vocab(spark)).collect()}
    assert got == {"missing_required": 1, "unknown_source": 0, "unknown_variable": 0, "unknown_unit": 1,
                   "duplicate_key": 1}


def test_daily_observations_independent_of_partitioning(spark, sf001):
    t = Tables(spark, sf001)
    a = N.daily_observations(t.readings, t.code_vocabulary)
    b = N.daily_observations(t.readings.repartition(13, "value").sortWithinPartitions("pos"), t.code_vocabulary)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_analytics_read_a_published_table_when_named(spark, sf0001, tmp_path):
    out = str(tmp_path / "published")
    observations.daily_observations(spark, sf0001, out_dir=out)
    rebuilt = analytics.profile_counts(spark, sf0001)
    spark.conf.set(observations.PUBLISHED_OBSERVATIONS_CONF, out + "/observations")
    try:
        from_published = analytics.profile_counts(spark, sf0001)
        assert sorted(map(tuple, from_published.collect())) == sorted(map(tuple, rebuilt.collect()))
    finally:
        spark.conf.unset(observations.PUBLISHED_OBSERVATIONS_CONF)


def test_published_table_and_csv_export_round_trip(spark, sf0001, tmp_path):
    out = str(tmp_path / "published")
    published = observations.daily_observations(spark, sf0001, out_dir=out)
    parquet = read_observations(spark, out + "/observations")
    csv = read_observations_csv(spark, out + "/csv")
    for back in (parquet, csv):
        assert published.exceptAll(back).count() == 0 and back.exceptAll(published).count() == 0
    assert csv.where(F.col("site_id").startswith("0")).count() > 0


def test_normals_fallback_global_versus_per_station(spark):
    rows = [("A", D(2000, 4, 1), 10.0), ("A", D(2001, 4, 1), 20.0), ("A", D(1980, 4, 1), 99.0),
            ("B", D(1980, 4, 1), 5.0), ("B", D(1981, 4, 1), 7.0), ("B", D(1981, 4, 2), 70.0)]
    obs = spark.createDataFrame(rows, "site_id string, datetime date, value double").selectExpr(
        "'nrcs_snotel' AS source", "'swe_in' AS variable", "*"
    )
    global_ = {r.site_id: (r.normal, r.values, r.used_fallback) for r in NM.station_normals(obs).collect()}
    assert global_ == {"A": (15.0, 2, False)}
    per_station = {r.site_id: (r.normal, r.values, r.used_fallback)
                   for r in NM.station_normals(obs, fallback="station").collect()}
    assert per_station == {"A": (15.0, 2, False), "B": (6.0, 2, True)}
    only_old = obs.where(F.col("site_id") == "B")
    assert [tuple(r)[1:] for r in NM.station_normals(only_old).collect()] == [(6.0, 2, True)]


def test_observed_contract_checks_raise_on_violations(spark):
    rows = [
        _reading(reading_id=1, value=1.0),
        _reading(reading_id=2, domain="climate", source="cdss_climate", site_id="3", code="Precip",
                 observed="2024-01-01T00:00:00-07:00", unit="furlongs"),
        _reading(reading_id=3, observed="garbled", value=1.0),
    ]
    obs = N.daily_observations(FX.readings(spark, rows), FX.vocab(spark))
    checked, observation = N.observe_contract(obs, FX.vocab(spark))
    checked.write.format("noop").mode("overwrite").save()
    assert observation.get == {"missing_required": 1, "unknown_source": 0, "unknown_variable": 0, "unknown_unit": 1}
    with pytest.raises(N.ContractViolation):
        N.raise_on_observed(observation)


def test_windowed_normal_wraps_around_the_year_end(spark):
    rows = [("C", D(2026, 1, 3), 12.0),            # current, target is the latest date
            ("C", D(1995, 12, 28), 10.0),          # 6 days before 3 January across the year end
            ("C", D(2000, 1, 10), 14.0),           # 7 days after
            ("C", D(2001, 2, 20), 99.0),           # far from the target day
            ("C", D(1980, 1, 3), 50.0)]            # outside the baseline years
    obs = spark.createDataFrame(rows, "site_id string, datetime date, value double").selectExpr(
        "'nrcs_snowcourse' AS source", "'swe_in' AS variable", "*"
    )
    out = NM.station_percent_of_normal(obs, "nrcs_snowcourse", "swe_in", window_days=31, normal_window_days=15)
    assert [tuple(r) for r in out.collect()] == [("C", 12.0, D(2026, 1, 3), 12.0, 2, 100)]
