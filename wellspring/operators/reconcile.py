"""Cross-source reconciliation and agreement scoring.

Series are joined on (site, date) equi-keys; the link tables (gage
crosswalk, co-located pairs) are station-sized and broadcast behind a
size check. Scores are grouped aggregates per link.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellspring.functions import expressions as E
from wellspring.functions.joins import bounded_broadcast
from wellspring.operators import stations as ST
from wellspring.operators.normalize import OBSERVATION_CTES
from wellspring.operators.proximity import within_distance
from wellspring.operators.series import latest_per_series

FEDERAL_GAGES = "usgs_nwis"
STATE_GAGES = "dwr_cdss"
DISCHARGE = "discharge_cfs"


def mirror_links(stations: DataFrame) -> DataFrame:
    """Distinct (state site_id, federal gage number) pairs of the gage catalog."""
    g = stations.where(
        (F.col("catalog") == "dwr_gage_stations")
        & F.col("site_id").isNotNull()
        & (F.col("site_id") != "")
        & F.col("usgs_site_no").isNotNull()
        & (F.col("usgs_site_no") != "")
    )
    return g.select(F.col("site_id").alias("dwr_site_id"), "usgs_site_no").distinct()


def _discharge(obs: DataFrame, source: str, site_col: str, value_col: str) -> DataFrame:
    return obs.where(
        (F.col("domain") == "streamflow")
        & (F.col("source") == source)
        & (F.col("variable") == DISCHARGE)
        & F.col("value").isNotNull()
    ).select(F.col("site_id").alias(site_col), "datetime", F.col("value").alias(value_col))


def mirror_days(obs: DataFrame, links: DataFrame) -> DataFrame:
    """Per link, the days both the federal gage and its mirror report discharge."""
    state = _discharge(obs, STATE_GAGES, "dwr_site_id", "dwr_value")
    federal = _discharge(obs, FEDERAL_GAGES, "usgs_site_no", "usgs_value")
    s = state.join(bounded_broadcast(links), "dwr_site_id")
    return s.join(federal, ["usgs_site_no", "datetime"]).withColumn(
        "abs_diff", F.abs(F.col("dwr_value") - F.col("usgs_value"))
    )


def mirror_agreement(days: DataFrame, min_overlap: int = 30, rel_tol: float = 0.05, abs_floor: float = 0.5) -> DataFrame:
    """Agreement per link: a day agrees when |s-u| <= max(0.5, 0.05*max(|u|, 0.5))."""
    tol = F.greatest(F.lit(abs_floor), F.lit(rel_tol) * F.greatest(F.abs(F.col("usgs_value")), F.lit(abs_floor)))
    g = days.groupBy("usgs_site_no", "dwr_site_id").agg(
        F.count(F.lit(1)).alias("shared_days"),
        F.count_if(F.col("abs_diff") <= tol).alias("agree_within_tol"),
        F.median("abs_diff").alias("median_abs"),
        F.max("abs_diff").alias("max_abs"),
    )
    return g.where(F.col("shared_days") >= min_overlap).select(
        "usgs_site_no",
        "dwr_site_id",
        "shared_days",
        "agree_within_tol",
        F.bround(F.col("agree_within_tol") / F.col("shared_days"), 4).alias("agree_rate"),
        F.bround("median_abs", 3).alias("median_abs_diff_cfs"),
        F.bround("max_abs", 3).alias("max_abs_diff_cfs"),
    )


def pair_differences(days: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, quartiles and extremes of daily |s-u|."""
    g = days.groupBy("usgs_site_no", "dwr_site_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("abs_diff").alias("mean_abs_diff"),
        F.stddev_samp("abs_diff").alias("std_abs_diff"),
        F.percentile("abs_diff", [0.25, 0.5, 0.75]).alias("q"),
        F.min("abs_diff").alias("min_abs_diff"),
        F.max("abs_diff").alias("max_abs_diff"),
    )
    return g.select(
        "usgs_site_no",
        "dwr_site_id",
        "days",
        "mean_abs_diff",
        "std_abs_diff",
        F.col("q")[0].alias("q25"),
        F.col("q")[1].alias("q50"),
        F.col("q")[2].alias("q75"),
        "min_abs_diff",
        "max_abs_diff",
    )


def top_disagreements(days: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` link-days with the largest |state - federal| (a top-k report)."""
    return (
        days.select("usgs_site_no", "dwr_site_id", "datetime", "usgs_value", "dwr_value", "abs_diff")
        .orderBy(F.desc("abs_diff"), "usgs_site_no", "dwr_site_id", "datetime")
        .limit(k)
    )


def splice_sources(obs: DataFrame, links: DataFrame) -> DataFrame:
    """One discharge series per federal gage: federal value, else its mirror's.

    A gage with several mirrors uses the one with the smallest site_id.
    Never averaged; ``source_used`` names the source of each day.
    """
    one_mirror = links.groupBy("usgs_site_no").agg(F.min("dwr_site_id").alias("dwr_site_id"))
    one_mirror = bounded_broadcast(one_mirror)
    state = _discharge(obs, STATE_GAGES, "dwr_site_id", "dwr_value").join(one_mirror, "dwr_site_id")
    federal = _discharge(obs, FEDERAL_GAGES, "usgs_site_no", "usgs_value").join(
        one_mirror.select("usgs_site_no"), "usgs_site_no"
    )
    j = federal.join(state.drop("dwr_site_id"), ["usgs_site_no", "datetime"], "full_outer")
    use_fed = F.col("usgs_value").isNotNull()
    return j.select(
        "usgs_site_no",
        "datetime",
        F.when(use_fed, F.col("usgs_value")).otherwise(F.col("dwr_value")).alias("value"),
        F.when(use_fed, F.lit(FEDERAL_GAGES)).otherwise(F.lit(STATE_GAGES)).alias("source_used"),
    )


def _trimmed_lower(name: F.Column) -> F.Column:
    t = F.lower(E.strip_space(name))
    return F.nullif(t, F.lit(""))


def snow_pair_candidates(stations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Automatic (SNTL) and course (SNOW) stations, first record per triplet."""
    s = stations.where(
        (F.col("catalog") == "awdb_stations")
        & F.col("station_triplet").isNotNull()
        & F.col("network").isin("SNTL", "SNOW")
    )
    first = s.groupBy("station_triplet").agg(
        F.min_by(F.struct("network", "name", "latitude", "longitude"), "record_id").alias("f")
    )
    first = first.select(F.col("station_triplet").alias("site_id"), "f.*").withColumn(
        "name_key", _trimmed_lower(F.col("name"))
    )
    cols = ["site_id", "name", "latitude", "longitude", "name_key"]
    return first.where(F.col("network") == "SNTL").select(*cols), first.where(F.col("network") == "SNOW").select(*cols)


def colocated_pairs(stations: DataFrame, max_km: float = 2.0) -> DataFrame:
    """Every (SNTL, SNOW) pair sharing a trimmed lower-cased name or within ``max_km``.

    Many-to-many. The name pairs come from an equi-join on the folded name,
    the near pairs from the grid-cell proximity join; their union is
    de-duplicated per pair.
    """
    auto, course = snow_pair_candidates(stations)
    return _pairs(auto, course, max_km, "snotel", "snowcourse", round_km=True)


def _pairs(left: DataFrame, right: DataFrame, max_km: float, ln: str, rn: str, round_km: bool) -> DataFrame:
    l = left.select([F.col(c).alias("l_" + c) for c in left.columns])
    r = right.select([F.col(c).alias("r_" + c) for c in right.columns])
    by_name = l.join(r, F.col("l_name_key") == F.col("r_name_key")).select("l_site_id", "r_site_id")
    near = within_distance(left, right, max_km).select("l_site_id", "r_site_id")
    pairs = by_name.unionByName(near).distinct()
    j = pairs.join(l, "l_site_id").join(r, "r_site_id")
    d = E.haversine_km(F.col("l_latitude"), F.col("l_longitude"), F.col("r_latitude"), F.col("r_longitude"))
    same = F.coalesce(F.col("l_name_key") == F.col("r_name_key"), F.lit(False))
    return j.select(
        F.col("l_site_id").alias(f"{ln}_site_id"),
        F.col("r_site_id").alias(f"{rn}_site_id"),
        F.col("l_name").alias(f"{ln}_name"),
        F.col("r_name").alias(f"{rn}_name"),
        same.alias("same_name"),
        (F.bround(d, 2) if round_km else d).alias("distance_km"),
    )


def colocated_agreement(obs: DataFrame, pairs: DataFrame, min_overlap: int = 5, rel_tol: float = 0.25,
                        abs_floor_in: float = 2.0) -> DataFrame:
    """SWE agreement per co-located pair on shared dates.

    A date agrees when |a-b| <= max(2.0, 0.25*|a|), ``a`` the automatic and
    ``b`` the course value; pairs with fewer than ``min_overlap`` dates drop.
    """
    def swe(source: str, site_col: str, value_col: str) -> DataFrame:
        return obs.where(
            (F.col("source") == source) & (F.col("variable") == "swe_in") & F.col("value").isNotNull()
        ).select(F.col("site_id").alias(site_col), "datetime", F.col("value").alias(value_col))

    p = bounded_broadcast(pairs.select("snotel_site_id", "snowcourse_site_id", "snotel_name", "distance_km"))
    a = swe("nrcs_snotel", "snotel_site_id", "a").join(p, "snotel_site_id")
    b = swe("nrcs_snowcourse", "snowcourse_site_id", "b")
    days = a.join(b, ["snowcourse_site_id", "datetime"])
    diff = F.abs(F.col("a") - F.col("b"))
    tol = F.greatest(F.lit(abs_floor_in), F.lit(rel_tol) * F.abs(F.col("a")))
    g = days.groupBy("snotel_site_id", "snowcourse_site_id").agg(
        F.first("snotel_name").alias("name"),
        F.first("distance_km").alias("distance_km"),
        F.count(F.lit(1)).alias("shared_dates"),
        F.count_if(diff <= tol).alias("agree_within_tol"),
        F.median(diff).alias("median_abs"),
    )
    return g.where(F.col("shared_dates") >= min_overlap).select(
        "snotel_site_id",
        "snowcourse_site_id",
        "name",
        "distance_km",
        "shared_dates",
        "agree_within_tol",
        F.bround(F.col("agree_within_tol") / F.col("shared_dates"), 4).alias("agree_rate"),
        F.bround("median_abs", 2).alias("median_abs_diff_in"),
    )


def worst_agreement(agreement: DataFrame) -> DataFrame:
    """The pair with the lowest agreement rate (ties by the two site ids)."""
    return agreement.orderBy("agree_rate", "snotel_site_id", "snowcourse_site_id").limit(1)


# Tolerance of a latest-value check per domain: max(floor, share * |expected|).
LATEST_TOLERANCE = {"reservoir": (1.0, 0.01), "streamflow": (1.0, 0.05), "climate": (0.1, 0.05)}


def reconcile_latest(obs: DataFrame, figures: DataFrame) -> DataFrame:
    """Each published series figure against the series' latest observation.

    Climate figures match on variable and site id alone. An absent series,
    a null actual or a null expected is a mismatch.
    """
    f = figures.where(
        (F.col("kind") == "series_latest") & F.col("domain").isin(list(LATEST_TOLERANCE))
    ).select("figure_id", "domain", "source", "site_id", "variable", "expected")
    latest = latest_per_series(obs.where(F.col("domain").isin(list(LATEST_TOLERANCE))))
    by_source = latest.where(F.col("domain") != "climate").select(
        F.col("domain").alias("a_domain"),
        F.col("source").alias("a_source"),
        F.col("site_id").alias("a_site_id"),
        F.col("variable").alias("a_variable"),
        F.col("value").alias("a_value"),
        F.col("datetime").alias("a_date"),
    )
    climate = (
        latest.where(F.col("domain") == "climate")
        .groupBy("site_id", "variable")
        .agg(F.max_by(F.struct("value", "datetime"), "datetime").alias("w"))
        .select(
            F.col("site_id").alias("c_site_id"),
            F.col("variable").alias("c_variable"),
            F.col("w.value").alias("c_value"),
            F.col("w.datetime").alias("c_date"),
        )
    )
    j = f.join(
        by_source,
        (f["domain"] != "climate")
        & (f["domain"] == by_source["a_domain"])
        & (f["source"] == by_source["a_source"])
        & (f["site_id"] == by_source["a_site_id"])
        & (f["variable"] == by_source["a_variable"]),
        "left",
    ).join(
        climate,
        (f["domain"] == "climate") & (f["site_id"] == climate["c_site_id"]) & (f["variable"] == climate["c_variable"]),
        "left",
    )
    actual = F.coalesce(F.col("a_value"), F.col("c_value"))
    actual_date = F.coalesce(F.col("a_date"), F.col("c_date"))
    floor_, share = F.lit(None).cast("double"), F.lit(None).cast("double")
    for dom, (fl, sh) in LATEST_TOLERANCE.items():
        floor_ = F.when(F.col("domain") == dom, F.lit(fl)).otherwise(floor_)
        share = F.when(F.col("domain") == dom, F.lit(sh)).otherwise(share)
    tol = F.greatest(floor_, share * F.abs(F.col("expected")))
    match = F.coalesce(F.abs(actual - F.col("expected")) <= tol, F.lit(False))
    return j.select(
        "figure_id", "domain", "source", "site_id", "variable", "expected",
        actual.alias("actual"), actual_date.alias("actual_date"), match.alias("match"),
    )


def site_crosswalk(merged: DataFrame, max_km: float = 2.0) -> DataFrame:
    """The same place across sources and domains by folded name or proximity.

    Pairs of rows of different sources, left before right by (source,
    site_id), each pair once; ``distance_km`` unrounded.
    """
    m = merged.select(
        "source", "site_id", "latitude", "longitude", E.fold_name(F.col("site_name")).alias("name_key")
    )
    l = m.select([F.col(c).alias("l_" + c) for c in m.columns])
    r = m.select([F.col(c).alias("r_" + c) for c in m.columns])
    before = (F.col("l_source") < F.col("r_source")) | (
        (F.col("l_source") == F.col("r_source")) & (F.col("l_site_id") < F.col("r_site_id"))
    )
    other = F.col("l_source") != F.col("r_source")
    by_name = (
        l.join(r, F.col("l_name_key") == F.col("r_name_key"))
        .where(before & other)
        .select("l_source", "l_site_id", "r_source", "r_site_id")
    )
    near = (
        within_distance(m, m, max_km)
        .where(before & other)
        .select("l_source", "l_site_id", "r_source", "r_site_id")
    )
    pairs = by_name.unionByName(near).distinct()
    j = pairs.join(l, ["l_source", "l_site_id"]).join(r, ["r_source", "r_site_id"])
    d = E.haversine_km(F.col("l_latitude"), F.col("l_longitude"), F.col("r_latitude"), F.col("r_longitude"))
    same = F.coalesce(F.col("l_name_key") == F.col("r_name_key"), F.lit(False))
    return j.select(
        F.col("l_source").alias("left_source"),
        F.col("l_site_id").alias("left_site_id"),
        F.col("r_source").alias("right_source"),
        F.col("r_site_id").alias("right_site_id"),
        same.alias("same_name"),
        d.alias("distance_km"),
    )


RESERVOIR_CATALOGS = {"dwr_telemetry_stations": "dwr_cdss", "rise_locations": "reclamation_rise", "northern_water_features": "northern_water"}


def reservoir_source_offsets(observations: DataFrame, stations: DataFrame) -> DataFrame:
    """How the values of one reservoir differ between the agencies that report it.

    A constant offset, as between two vertical datums, shows as a
    ``median_deviation`` near 0. Sites are one reservoir if a folded name of each is
    the same. Both sides of a pair come from one scan: every observation is
    joined to the pairs of its site, and days with both sides are compared.
    """
    source = F.coalesce(*[F.when(F.col("catalog") == c, s) for c, s in RESERVOIR_CATALOGS.items()])
    named = stations.select(source.alias("source"), "site_id", E.fold_name(F.col("name")).alias("name")).where("source is not null and site_id is not null and name is not null").distinct()
    left, right = (named.select(F.struct("source", "site_id").alias(side), "name") for side in ("l", "r"))
    pairs = left.join(right, "name").where("l.source < r.source").select("l", "r").distinct()
    sides = bounded_broadcast(pairs.select("l", "r", F.explode(F.array("l", "r")).alias("site")).select("l", "r", "site.*"))
    values = observations.where((F.col("domain") == "reservoir") & F.col("value").isNotNull()).select("source", "site_id", "variable", "datetime", "value")
    of = lambda side: F.max(F.when(F.col("source") == F.col(f"{side}.source"), F.col("value")))
    days = values.join(sides, ["source", "site_id"]).groupBy("l", "r", "variable", "datetime").agg((of("r") - of("l")).alias("difference"))
    # one number a day at most, whatever the number of readings
    pair = days.where("difference is not null").groupBy("l", "r", "variable").agg(F.sort_array(F.collect_list("difference")).alias("d"))

    def middle(ordered: Column) -> Column:
        n = F.size(ordered)
        return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2

    pair = pair.withColumn("median_difference", middle(F.col("d")))
    deviations = F.sort_array(F.transform("d", lambda x: F.abs(x - F.col("median_difference"))))
    return pair.select(
        F.col("l.source").alias("left_source"), F.col("l.site_id").alias("left_site_id"), F.col("r.source").alias("right_source"), F.col("r.site_id").alias("right_site_id"),
        "variable", F.size("d").cast("bigint").alias("shared_days"), "median_difference", middle(deviations).alias("median_deviation"),
        F.array_max(F.transform("d", F.abs)).alias("max_abs_difference"),
    )


# Reference SQL (DuckDB) over the landed tables registered as views. The
# proximity condition is written directly, as a brute-force check of the
# grid-cell join.
_OBS = "WITH " + OBSERVATION_CTES

MIRROR_DAYS_CTES = """,
links AS (
    SELECT DISTINCT site_id AS dwr_site_id, usgs_site_no FROM stations
    WHERE catalog = 'dwr_gage_stations' AND site_id IS NOT NULL AND site_id <> ''
      AND usgs_site_no IS NOT NULL AND usgs_site_no <> ''
),
st AS (SELECT site_id, datetime, value FROM observations
       WHERE domain = 'streamflow' AND source = 'dwr_cdss' AND variable = 'discharge_cfs' AND value IS NOT NULL),
fe AS (SELECT site_id, datetime, value FROM observations
       WHERE domain = 'streamflow' AND source = 'usgs_nwis' AND variable = 'discharge_cfs' AND value IS NOT NULL),
days AS (
    SELECT l.usgs_site_no, l.dwr_site_id, st.datetime, fe.value AS usgs_value, st.value AS dwr_value,
           abs(st.value - fe.value) AS abs_diff
    FROM links l JOIN st ON st.site_id = l.dwr_site_id
    JOIN fe ON fe.site_id = l.usgs_site_no AND fe.datetime = st.datetime
)
"""

MIRROR_AGREEMENT_SQL = _OBS + MIRROR_DAYS_CTES + """
SELECT usgs_site_no, dwr_site_id, count(*) AS shared_days,
       count(*) FILTER (WHERE abs_diff <= greatest(0.5, 0.05 * greatest(abs(usgs_value), 0.5))) AS agree_within_tol,
       round_even(count(*) FILTER (WHERE abs_diff <= greatest(0.5, 0.05 * greatest(abs(usgs_value), 0.5)))
                  / count(*), 4) AS agree_rate,
       round_even(median(abs_diff), 3) AS median_abs_diff_cfs,
       round_even(max(abs_diff), 3) AS max_abs_diff_cfs
FROM days GROUP BY usgs_site_no, dwr_site_id HAVING count(*) >= 30
"""

PAIR_DIFFERENCES_SQL = _OBS + MIRROR_DAYS_CTES + """
SELECT usgs_site_no, dwr_site_id, count(*) AS days, avg(abs_diff) AS mean_abs_diff,
       stddev_samp(abs_diff) AS std_abs_diff, quantile_cont(abs_diff, 0.25) AS q25,
       quantile_cont(abs_diff, 0.5) AS q50, quantile_cont(abs_diff, 0.75) AS q75,
       min(abs_diff) AS min_abs_diff, max(abs_diff) AS max_abs_diff
FROM days GROUP BY usgs_site_no, dwr_site_id
"""

TOP_DISAGREEMENTS_SQL = _OBS + MIRROR_DAYS_CTES + """
SELECT usgs_site_no, dwr_site_id, datetime, usgs_value, dwr_value, abs_diff FROM days
ORDER BY abs_diff DESC, usgs_site_no, dwr_site_id, datetime LIMIT 20
"""

SPLICE_SOURCES_SQL = _OBS + MIRROR_DAYS_CTES + """,
one_mirror AS (SELECT usgs_site_no, min(dwr_site_id) AS dwr_site_id FROM links GROUP BY usgs_site_no),
f AS (SELECT m.usgs_site_no, fe.datetime, fe.value FROM one_mirror m JOIN fe ON fe.site_id = m.usgs_site_no),
s AS (SELECT m.usgs_site_no, st.datetime, st.value FROM one_mirror m JOIN st ON st.site_id = m.dwr_site_id)
SELECT coalesce(f.usgs_site_no, s.usgs_site_no) AS usgs_site_no, coalesce(f.datetime, s.datetime) AS datetime,
       coalesce(f.value, s.value) AS value,
       CASE WHEN f.value IS NOT NULL THEN 'usgs_nwis' ELSE 'dwr_cdss' END AS source_used
FROM f FULL OUTER JOIN s ON f.usgs_site_no = s.usgs_site_no AND f.datetime = s.datetime
"""

_HAVERSINE = """(2 * 6371.0 * asin(sqrt(pow(sin(radians({b}.latitude - {a}.latitude) / 2), 2)
    + cos(radians({a}.latitude)) * cos(radians({b}.latitude))
      * pow(sin(radians({b}.longitude - {a}.longitude) / 2), 2))))"""

SNOW_PAIRS_CTES = """
snow_first AS (
    SELECT station_triplet AS site_id, arg_min_null(network, record_id) AS network, arg_min_null(name, record_id) AS name,
           arg_min_null(latitude, record_id) AS latitude, arg_min_null(longitude, record_id) AS longitude
    FROM stations
    WHERE catalog = 'awdb_stations' AND station_triplet IS NOT NULL AND network IN ('SNTL', 'SNOW')
    GROUP BY station_triplet
),
snow_keyed AS (
    SELECT *, nullif(lower(regexp_replace(name, '^\\s+|\\s+$', '', 'g')), '') AS name_key FROM snow_first
),
snow_pairs AS (
    SELECT a.site_id AS snotel_site_id, b.site_id AS snowcourse_site_id, a.name AS snotel_name,
           b.name AS snowcourse_name, coalesce(a.name_key = b.name_key, false) AS same_name,
           round_even(""" + _HAVERSINE.format(a="a", b="b") + """, 2) AS distance_km
    FROM snow_keyed a JOIN snow_keyed b ON a.network = 'SNTL' AND b.network = 'SNOW'
    WHERE a.name_key = b.name_key OR """ + _HAVERSINE.format(a="a", b="b") + """ <= 2.0
)
"""

COLOCATED_PAIRS_SQL = "WITH " + SNOW_PAIRS_CTES + "SELECT * FROM snow_pairs"

COLOCATED_AGREEMENT_CTES = """,
""" + SNOW_PAIRS_CTES + """,
agreement AS (
    SELECT p.snotel_site_id, p.snowcourse_site_id, any_value(p.snotel_name) AS name,
           any_value(p.distance_km) AS distance_km, count(*) AS shared_dates,
           count(*) FILTER (WHERE abs(a.value - b.value) <= greatest(2.0, 0.25 * abs(a.value))) AS agree_within_tol,
           round_even(count(*) FILTER (WHERE abs(a.value - b.value) <= greatest(2.0, 0.25 * abs(a.value)))
                      / count(*), 4) AS agree_rate,
           round_even(median(abs(a.value - b.value)), 2) AS median_abs_diff_in
    FROM snow_pairs p
    JOIN observations a ON a.source = 'nrcs_snotel' AND a.variable = 'swe_in' AND a.value IS NOT NULL
         AND a.site_id = p.snotel_site_id
    JOIN observations b ON b.source = 'nrcs_snowcourse' AND b.variable = 'swe_in' AND b.value IS NOT NULL
         AND b.site_id = p.snowcourse_site_id AND b.datetime = a.datetime
    GROUP BY p.snotel_site_id, p.snowcourse_site_id HAVING count(*) >= 5
)
"""

COLOCATED_AGREEMENT_SQL = _OBS + COLOCATED_AGREEMENT_CTES + "SELECT * FROM agreement"

WORST_AGREEMENT_SQL = _OBS + COLOCATED_AGREEMENT_CTES + """
SELECT * FROM agreement ORDER BY agree_rate, snotel_site_id, snowcourse_site_id LIMIT 1
"""

RECONCILE_LATEST_SQL = _OBS + """,
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY domain, source, site_id, variable ORDER BY datetime DESC) AS rn
        FROM observations WHERE domain IN ('reservoir', 'streamflow', 'climate')
    ) WHERE rn = 1
),
climate_latest AS (
    SELECT site_id, variable, arg_max_null(value, datetime) AS value, max(datetime) AS datetime
    FROM latest WHERE domain = 'climate' GROUP BY site_id, variable
),
matched AS (
    SELECT f.*,
           CASE WHEN f.domain = 'climate' THEN c.value ELSE l.value END AS actual,
           CASE WHEN f.domain = 'climate' THEN c.datetime ELSE l.datetime END AS actual_date
    FROM published_figures f
    LEFT JOIN latest l ON f.domain <> 'climate' AND l.domain = f.domain AND l.source = f.source
         AND l.site_id = f.site_id AND l.variable = f.variable
    LEFT JOIN climate_latest c ON f.domain = 'climate' AND c.site_id = f.site_id AND c.variable = f.variable
    WHERE f.kind = 'series_latest' AND f.domain IN ('reservoir', 'streamflow', 'climate')
)
SELECT figure_id, domain, source, site_id, variable, expected, actual, actual_date,
       coalesce(abs(actual - expected) <= CASE domain
            WHEN 'reservoir' THEN greatest(1.0, 0.01 * abs(expected))
            WHEN 'streamflow' THEN greatest(1.0, 0.05 * abs(expected))
            ELSE greatest(0.1, 0.05 * abs(expected)) END, false) AS match
FROM matched
"""

SITE_CROSSWALK_SQL = "WITH " + ST.MERGED_STATIONS_CTES + """,
keyed AS (
    SELECT source, site_id, latitude, longitude,
           nullif(trim(regexp_replace(lower(site_name), '""" + E.WHITE_SPACE + """+', ' ', 'g')), '') AS name_key
    FROM merged
)
SELECT l.source AS left_source, l.site_id AS left_site_id, r.source AS right_source, r.site_id AS right_site_id,
       coalesce(l.name_key = r.name_key, false) AS same_name,
       """ + _HAVERSINE.format(a="l", b="r") + """ AS distance_km
FROM keyed l JOIN keyed r
  ON l.source <> r.source AND (l.source < r.source OR (l.source = r.source AND l.site_id < r.site_id))
WHERE l.name_key = r.name_key OR """ + _HAVERSINE.format(a="l", b="r") + """ <= 2.0
"""

RESERVOIR_SOURCE_OFFSETS_SQL = _OBS + """,
named AS (
    SELECT DISTINCT CASE catalog WHEN 'dwr_telemetry_stations' THEN 'dwr_cdss' WHEN 'rise_locations' THEN 'reclamation_rise' ELSE 'northern_water' END AS source,
           site_id, trim(regexp_replace(lower(name), '\\s+', ' ', 'g')) AS name
    FROM stations WHERE catalog IN ('dwr_telemetry_stations', 'rise_locations', 'northern_water_features') AND site_id IS NOT NULL
),
pairs AS (SELECT DISTINCT a.source AS ls, a.site_id AS li, b.source AS rs, b.site_id AS ri FROM named a JOIN named b
          ON a.name = b.name AND a.name <> '' AND a.source < b.source),
v AS (SELECT * FROM observations WHERE domain = 'reservoir' AND value IS NOT NULL),
d AS (SELECT p.*, a.variable, b.value - a.value AS d FROM pairs p JOIN v a ON a.source = ls AND a.site_id = li
      JOIN v b ON b.source = rs AND b.site_id = ri AND b.variable = a.variable AND b.datetime = a.datetime),
m AS (SELECT *, median(d) OVER (PARTITION BY ls, li, rs, ri, variable) AS m FROM d)
SELECT ls AS left_source, li AS left_site_id, rs AS right_source, ri AS right_site_id, variable, count(*) AS shared_days,
       any_value(m) AS median_difference, median(abs(d - m)) AS median_deviation, max(abs(d)) AS max_abs_difference
FROM m GROUP BY ALL
"""
