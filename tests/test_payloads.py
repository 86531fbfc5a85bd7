"""Payload parsers, quarantine, page assembly and provenance on hand-built responses."""

from __future__ import annotations

import datetime as dt
import hashlib
import json

import pytest

from tests import fixtures as FX
from tests.helpers import assert_same, duck_rows
from wellspring.sources import catalogs as CT
from wellspring.sources import payloads as PL

D = dt.date


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _ingest(spark, rows, domain, source):
    return PL.ingest(FX.payloads(spark, rows), FX.vocab(spark), domain, source)


def test_telemetry_naive_times_unknown_codes_and_flags(spark):
    body = {"ResultList": [
        {"abbrev": "MOSSRESX", "parameter": "STORAGE", "measDate": "2022-09-04", "measDateTime": "2022-09-04T23:30:00",
         "measValue": 4210.0, "flagA": None, "flagB": None},
        {"abbrev": "MOSSRESX", "parameter": "STORAGE", "measDate": "2022-09-05", "measDateTime": "2022-09-05T01:00:00",
         "measValue": 4275.5, "flagA": "A", "flagB": "None"},
        {"abbrev": "MOSSRESX", "parameter": "STORAGE", "measDate": "2022-09-05", "measDateTime": "2022-09-05T13:45:00",
         "measValue": 4302.25, "flagA": "P", "flagB": ""},
        {"abbrev": "MOSSRESX", "parameter": "GAGE_HT", "measDate": "2022-09-05", "measDateTime": "2022-09-05T13:45:00",
         "measValue": 3.0},
        {"abbrev": "MOSSRESX", "parameter": "ELEV", "measDate": "2022-09-05", "measDateTime": None, "measValue": -1.0},
    ]}
    out = _ingest(spark, [(1, "reservoir", "dwr_cdss", "MOSSRESX", "STORAGE", 1, "u", 200, body)],
                  "reservoir", "dwr_cdss")
    got = {(r.datetime, r.variable): (r.value, r.qa_flag, r.unit) for r in out.collect()}
    assert got == {
        (D(2022, 9, 4), "storage_af"): (4210.0, None, "acre-ft"),
        (D(2022, 9, 5), "storage_af"): (4302.25, "P", "acre-ft"),
        (D(2022, 9, 5), "elevation_ft"): (-1.0, None, "ft"),
    }


def test_jsonapi_items_with_and_without_attributes_keep_zero(spark):
    body = {"data": [
        {"attributes": {"dateTime": "2024-01-01T00:00:00+00:00", "result": 73350.0, "flag": None}},
        {"attributes": {"dateTime": "2024-01-02T00:00:00+00:00", "result": 0.0, "flag": "e"}},
        {"datetime": "2024-01-03T00:00:00+00:00", "value": 73512.5},
    ], "links": {"next": None}}
    out = _ingest(spark, [(2, "reservoir", "reclamation_rise", "100", "Lake/Reservoir Storage", 1, "u", 200, body)],
                  "reservoir", "reclamation_rise")
    got = [(r.site_id, r.datetime, r.value, r.qa_flag) for r in out.orderBy("datetime").collect()]
    assert got == [("100", D(2024, 1, 1), 73350.0, None), ("100", D(2024, 1, 2), 0.0, "e"),
                   ("100", D(2024, 1, 3), 73512.5, None)]


def test_features_wide_to_long_absent_and_null_fields(spark):
    body = {"features": [
        {"attributes": {"DATE": 1583884800000, "STATION_ID": "FERN", "NAME": "Fern Pond", "STORAGE_AF": 2044.0,
                        "ELEV_FT": 6120.75}},
        {"attributes": {"DATE": "2020-03-12", "STATION_ID": "QUILL", "NAME": "Quill Basin", "STORAGE_AF": None}},
    ]}
    out = _ingest(spark, [(3, "reservoir", "northern_water", None, "STORAGE_AF,ELEV_FT", 1, "u", 200, body)],
                  "reservoir", "northern_water")
    got = sorted((r.site_id, r.site_name, r.datetime, r.variable, r.value) for r in out.collect())
    assert got == [
        ("FERN", "Fern Pond", D(2020, 3, 11), "elevation_ft", 6120.75),
        ("FERN", "Fern Pond", D(2020, 3, 11), "storage_af", 2044.0),
        ("QUILL", "Quill Basin", D(2020, 3, 12), "storage_af", None),
    ]


def test_waterml_no_data_unreadable_and_qualifiers(spark):
    def series(code, vals):
        return {
        "sourceInfo": {"siteName": "OTTER RUN NR MILL", "siteCode": [{"value": "08800123"}]},
        "variable": {"variableCode": [{"value": code}], "noDataValue": -999999.0},
        "values": [{"value": vals}],
        }

    body = {"value": {"timeSeries": [
        series("00060", [
            {"value": "845", "qualifiers": ["P"], "dateTime": "2024-06-01T00:00:00.000"},
            {"value": "-999999", "qualifiers": ["A"], "dateTime": "2024-06-02T00:00:00.000"},
            {"value": "Ice", "qualifiers": ["A", "e"], "dateTime": "2024-06-03T00:00:00.000"},
            {"value": "-3.5", "qualifiers": ["A"], "dateTime": "2024-06-04T00:00:00.000"},
        ]),
        series("99999", [{"value": "1", "qualifiers": [], "dateTime": "2024-06-01T00:00:00.000"}]),
    ]}}
    out = _ingest(spark, [(4, "streamflow", "usgs_nwis", "08800123", "00060", 1, "u", 200, body)],
                  "streamflow", "usgs_nwis")
    got = [(r.site_id, r.site_name, r.datetime, r.value, r.qa_flag) for r in out.orderBy("datetime").collect()]
    assert got == [
        ("08800123", "OTTER RUN NR MILL", D(2024, 6, 1), 845.0, "P"),
        ("08800123", "OTTER RUN NR MILL", D(2024, 6, 2), None, "A"),
        ("08800123", "OTTER RUN NR MILL", D(2024, 6, 3), None, "A e"),
        ("08800123", "OTTER RUN NR MILL", D(2024, 6, 4), -3.5, "A"),
    ]


def test_surface_water_negative_nulled_offset_dates_and_non_object(spark):
    body = {"ResultList": [
        {"abbrev": "OTTMILLX", "measType": "DISCHRG", "measDate": "2024-06-03T00:00:00-06:00", "value": 866.5,
         "flagA": "A", "flagB": None, "flagC": "", "flagD": "None"},
        {"abbrev": "OTTMILLX", "measType": "DISCHRG", "measDate": "2024-01-10T00:00:00-07:00", "value": -2.0,
         "flagA": "B", "flagB": "Ice"},
    ]}
    rows = [(5, "streamflow", "dwr_cdss", "OTTMILLX", "DISCHRG", 1, "u", 200, body),
            (6, "streamflow", "dwr_cdss", "OTTMILLX", "DISCHRG", 1, "u", 200, [body])]
    out = _ingest(spark, rows, "streamflow", "dwr_cdss")
    got = [(r.payload_id, r.datetime, r.value, r.qa_flag) for r in out.orderBy("datetime").collect()]
    assert got == [(5, D(2024, 1, 10), None, "B Ice"), (5, D(2024, 6, 3), 866.5, "A")]


SNOW_BODY = [{"stationTriplet": "9017:QZ:SNTL", "data": [
    {"stationElement": {"elementCode": "WTEQ"}, "values": [
        {"date": "2020-02-01", "value": 11.3, "qcFlag": "V", "qaFlag": "A"},
        {"date": "2020-02-02", "value": "11.8", "qcFlag": None, "qaFlag": ""},
        {"date": "2020-02-03", "value": -0.1},
        {"date": None, "value": 7.0},
        {"date": "2020-02-04", "value": "NaN"},
    ]},
    {"stationElement": {"elementCode": "TOBS"}, "values": [
        {"date": "2020-02-01", "value": 3.25}, {"date": "2020-02-02", "value": -99.9}]},
    {"stationElement": {"elementCode": "XXXX"}, "values": [{"date": "2020-02-01", "value": 1.0}]},
]}]


def test_snow_daily_policy_text_numbers_and_dateless(spark):
    out = _ingest(spark, [(7, "snowpack", "nrcs_snotel", "9017:QZ:SNTL", "WTEQ", 1, "u", 200, SNOW_BODY)],
                  "snowpack", "nrcs_snotel")
    got = sorted((r.variable, r.datetime, r.value, r.qa_flag) for r in out.collect())
    assert got == [
        ("air_temp_obs_f", D(2020, 2, 1), 3.25, None),
        ("air_temp_obs_f", D(2020, 2, 2), None, None),
        ("swe_in", D(2020, 2, 1), 11.3, "V A"),
        ("swe_in", D(2020, 2, 2), 11.8, None),
        ("swe_in", D(2020, 2, 3), None, None),
        ("swe_in", D(2020, 2, 4), None, None),
    ]


def test_snow_course_dated_by_collection_day_and_lone_object(spark):
    body = [{"stationTriplet": "99Z07:QZ:SNOW", "data": [{"stationElement": {"elementCode": "WTEQ"}, "values": [
        {"date": "2016-03-01", "collectionDate": "2016-02-26 00:00", "value": 21.4},
        {"date": "2016-04-01", "collectionDate": None, "value": 22.6}]}]}]
    rows = [(8, "snowpack", "nrcs_snowcourse", "99Z07:QZ:SNOW", "WTEQ", 1, "u", 200, body),
            (9, "snowpack", "nrcs_snowcourse", "99Z07:QZ:SNOW", "WTEQ", 1, "u", 200, body[0])]
    out = _ingest(spark, rows, "snowpack", "nrcs_snowcourse")
    got = sorted((r.payload_id, r.datetime, r.value) for r in out.collect())
    assert got == [(8, D(2016, 2, 26), 21.4), (8, D(2016, 4, 1), 22.6)]


def test_climate_local_date_json_numbers_only_and_units(spark):
    body = {"ResultList": [
        {"stationNum": 3, "measType": "Precip", "measDate": "2024-03-01T23:00:00-07:00", "value": 0.0,
         "measUnit": None, "flagA": "A"},
        {"stationNum": 3, "measType": "Precip", "measDate": "2024-03-02T00:00:00-07:00", "value": "1.5"},
        {"stationNum": 3, "measType": "Precip", "measDate": "2024-03-03T00:00:00-07:00", "value": -999.0},
        {"stationNum": 3, "measType": "MaxTemp", "measDate": "2024-03-03T00:00:00-07:00", "value": -20.0,
         "measUnit": "degF"},
        {"stationNum": 3, "measType": "Solar", "measDate": "2024-06-01T00:00:00-06:00", "value": 19.05,
         "measUnit": "mJ/m^2"},
    ]}
    rows = [(10, "climate", "cdss_climate", "3", "Precip", 1, "u", 200, body),
            (11, "climate", "cdss_climate", "3", "Precip", 1, "u", 200, "No data found for 3 and Precip.")]
    out = _ingest(spark, rows, "climate", "cdss_climate")
    got = sorted((r.site_id, r.datetime, r.variable, r.value, r.unit) for r in out.collect())
    assert got == [
        ("3", D(2024, 3, 1), "precip_in", 0.0, "in"),
        ("3", D(2024, 3, 2), "precip_in", None, "in"),
        ("3", D(2024, 3, 3), "precip_in", None, "in"),
        ("3", D(2024, 3, 3), "temp_max_f", -20.0, "degF"),
        ("3", D(2024, 6, 1), "solar_rad_mj_m2", 19.05, "mJ/m^2"),
    ]


DIRTY = [
    (20, "climate", "cdss_climate", "3", "Precip", 1, "u", 404, None),
    (21, "climate", "cdss_climate", "3", "Precip", 1, "u", 503, "<html><body>Service Unavailable</body></html>"),
    (22, "climate", "cdss_climate", "3", "Precip", 1, "u", 200, '"No data found for 3 and Precip."'),
    (23, "climate", "cdss_climate", "3", "Precip", 1, "u", 200, {"ResultList": []}),
    (24, "climate", "cdss_climate", "3", "Precip", 1, "u", 200, '{"ResultList":[{"stationNum":3,"meas'),
    (25, "snowpack", "nrcs_snotel", "9017:QZ:SNTL", "WTEQ", 1, "u", 200, SNOW_BODY[0]),
    (26, "snowpack", "nrcs_snotel", "9017:QZ:SNTL", "WTEQ", 1, "u", 200, SNOW_BODY),
    (27, "climate", "cdss_climate", "3", "Precip", 1, "u", 200,
     {"ResultList": [{"stationNum": 3, "measType": "Precip", "measDate": "not a date", "value": 1.0}]}),
    (28, "climate", "cdss_climate", "3", "Precip", 1, "u", 200,
     {"ResultList": [{"stationNum": 3, "measType": "Precip", "measDate": "2024-03-01T00:00:00-07:00", "value": 1.0,
                      "measUnit": "furlongs"}]}),
]


def test_catalog_rdb_keeps_leading_zeros_and_optional_columns(spark):
    body = "# comment\n#\nagency_cd\tsite_no\tstation_nm\tdec_lat_va\n5s\t15s\t50s\t16s\n" \
           "USGS\t09000000\tLOST CREEK\t37.5\nUSGS\t09000001\tELK CREEK\t\nUSGS\t09000000\tDUPLICATE\t1.0\n"
    p = FX.payloads(spark, [(70, "streamflow", "usgs_site_catalog", None, None, 1, "u", 200, body)])
    got = sorted(tuple(r) for r in CT.catalog_rdb(p).collect())
    assert got == [(70, "09000000", "LOST CREEK", 37.5, None, None), (70, "09000001", "ELK CREEK", None, None, None)]


@pytest.mark.parametrize("domain,source", sorted(PL.PARSERS))
def test_every_parser_ignores_failed_and_unreadable_bodies(spark, domain, source):
    rows = [(80, domain, source, "s", "p", 1, "u", 404, None), (81, domain, source, "s", "p", 1, "u", 503, "<html>"),
            (82, domain, source, "s", "p", 1, "u", 200, "{trunc")]
    assert _ingest(spark, rows, domain, source).count() == 0


def test_features_parser_equals_reference_sql(spark, tmp_path):
    """The feature-service parser against its SQL on hand-built responses."""
    body = {"features": [
        {"attributes": {"DATE": 1583884800000, "STATION_ID": "FERN", "NAME": "Fern Pond", "STORAGE_AF": 2044.0,
                        "ELEV_FT": 6120.75}},
        {"attributes": {"DATE": 1583971200000, "STATION_ID": "FERN", "NAME": "Fern Pond", "ELEV_FT": None}},
        {"attributes": {"DATE": "2020-03-12", "STATION_ID": "QUILL", "NAME": "Quill Basin", "STORAGE_AF": -1.0}},
    ]}
    p = FX.payloads(spark, [(90, "reservoir", "northern_water", None, "STORAGE_AF,ELEV_FT", 1, "u", 200, body),
                            (91, "reservoir", "northern_water", None, "STORAGE_AF,ELEV_FT", 1, "u", 200, "{bad")])
    folder = str(tmp_path)
    p.write.parquet(f"{folder}/payloads.parquet")
    FX.vocab(spark).write.parquet(f"{folder}/code_vocabulary.parquet")
    for name in ["readings", "stations", "published_figures", "basin_codes"]:
        spark.createDataFrame([], "x int").write.parquet(f"{folder}/{name}.parquet")
    cols, rows = duck_rows(folder, PL.INGEST_FEATURES_SQL)
    assert len(rows) == 4
    assert_same(PL.ingest(p, FX.vocab(spark), "reservoir", "northern_water"), cols, rows)
