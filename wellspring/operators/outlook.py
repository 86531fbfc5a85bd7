"""Forecast of a river's runoff from the snow around its gage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspring.operators.normalize import OBSERVATION_CTES
from wellspring.operators.proximity import nearest

#: Snow stations per gage, days of runoff that make a mean, and years that make a forecast.
NEAREST_STATIONS, LEAST_DAYS, LEAST_YEARS = 5, 30, 10


def located(stations: DataFrame, site: str) -> DataFrame:
    """(site_id, latitude, longitude) by each site's first record; sites that it gives no place are left out."""
    first = stations.where(F.col(site).isNotNull()).groupBy(F.col(site).alias("site_id")).agg(F.min_by(F.struct("latitude", "longitude"), "record_id").alias("at"))
    return first.select("site_id", "at.latitude", "at.longitude").where("latitude is not null and longitude is not null")


def april_snow(observations: DataFrame) -> DataFrame:
    """(snow_id, year, snow): each station's snow water at the start of April, relative to its median year."""
    day = F.month("datetime") * 100 + F.dayofmonth("datetime")
    swe = observations.where((F.col("source") == "nrcs_snotel") & (F.col("variable") == "swe_in") & F.col("value").isNotNull() & day.between(326, 401))
    values = swe.groupBy("site_id", F.year("datetime").alias("year")).agg(F.max_by("value", "datetime").alias("value"))
    usual = values.groupBy("site_id").agg(F.median("value").alias("usual"), F.collect_list(F.struct("year", "value")).alias("years")).where("usual <> 0")
    return usual.select(F.col("site_id").alias("snow_id"), "usual", F.explode("years").alias("y")).select("snow_id", "y.year", (F.col("y.value") / F.col("usual")).alias("snow"))


def summer_runoff(observations: DataFrame) -> DataFrame:
    """(site_id, year, runoff): mean discharge of April to July where enough days have a value."""
    flow = observations.where((F.col("source") == "usgs_nwis") & (F.col("variable") == "discharge_cfs") & F.col("value").isNotNull() & F.month("datetime").between(4, 7))
    means = flow.groupBy("site_id", F.year("datetime").alias("year")).agg(F.avg("value").alias("runoff"), F.count("*").alias("days"))
    return means.where(F.col("days") >= LEAST_DAYS).drop("days")


def runoff_outlook(observations: DataFrame, stations: DataFrame) -> DataFrame:
    """Each federal gage's expected April to July flow, by the snow at its five nearest stations.

    The flow of earlier years is set against their snow on a straight line,
    which is read at the latest year's snow. There is no forecast from fewer than ten years, or
    if all had the same snow.
    """
    gages = located(stations.where("catalog = 'nwis_sites'"), "site_id")
    snow_stations = located(stations.where("catalog = 'awdb_stations' and network = 'SNTL'"), "station_triplet")
    around = nearest(gages, snow_stations, NEAREST_STATIONS, "site_id").select(F.col("l_site_id").alias("site_id"), F.col("r_site_id").alias("snow_id"))
    index = around.join(april_snow(observations), "snow_id").groupBy("site_id", "year").agg(F.avg("snow").alias("index"))
    years = index.join(summer_runoff(observations), ["site_id", "year"], "left")
    latest = years.groupBy("site_id").agg(F.max(F.struct("year", "index")).alias("now"), F.collect_list(F.struct("year", "index", "runoff")).alias("all"))
    known = latest.select("site_id", "now", F.explode("all").alias("y")).withColumn("past", (F.col("y.year") < F.col("now.year")) & F.col("y.runoff").isNotNull())
    x, y = F.when(F.col("past"), F.col("y.index")), F.when(F.col("past"), F.col("y.runoff"))
    lines = known.groupBy("site_id", "now").agg(
        F.count_if("past").alias("years"), F.avg(y).alias("normal"), F.avg(x).alias("usual"), (F.min(x) < F.max(x)).alias("varies"), F.regr_slope(y, x).alias("slope"),
    )
    forecast = F.greatest(F.lit(0.0), F.col("normal") + F.col("slope") * (F.col("now.index") - F.col("usual")))
    return lines.select(
        "site_id", F.col("now.year").alias("forecast_year"), F.col("now.index").alias("snow_index"), "years", F.col("normal").alias("normal_cfs"),
        F.when((F.col("years") >= LEAST_YEARS) & F.col("varies"), forecast).alias("forecast_cfs"),
    )


# Reference SQL (DuckDB) over the landed tables registered as views; neighbours by comparing all.
RUNOFF_OUTLOOK_SQL = "WITH " + OBSERVATION_CTES + """,
g AS (SELECT site_id, latitude, longitude FROM (SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY record_id) AS rn
      FROM stations WHERE catalog = 'nwis_sites' AND site_id IS NOT NULL) WHERE rn = 1 AND latitude IS NOT NULL AND longitude IS NOT NULL),
s AS (SELECT station_triplet AS snow_id, latitude, longitude FROM (SELECT *, row_number() OVER (PARTITION BY station_triplet ORDER BY record_id) AS rn
      FROM stations WHERE catalog = 'awdb_stations' AND network = 'SNTL' AND station_triplet IS NOT NULL)
      WHERE rn = 1 AND latitude IS NOT NULL AND longitude IS NOT NULL),
around AS (SELECT site_id, snow_id FROM (
    SELECT site_id, snow_id, row_number() OVER (PARTITION BY site_id ORDER BY 12742.0 * asin(sqrt(
        pow(sin(radians(s.latitude - g.latitude) / 2), 2)
        + cos(radians(g.latitude)) * cos(radians(s.latitude)) * pow(sin(radians(s.longitude - g.longitude) / 2), 2))), snow_id) AS rn
    FROM g CROSS JOIN s) WHERE rn <= 5),
w AS (SELECT site_id AS snow_id, year(datetime) AS year, arg_max(value, datetime) AS value FROM observations
      WHERE source = 'nrcs_snotel' AND variable = 'swe_in' AND value IS NOT NULL
        AND month(datetime) * 100 + day(datetime) BETWEEN 326 AND 401 GROUP BY ALL),
m AS (SELECT snow_id, median(value) AS usual FROM w GROUP BY ALL),
i AS (SELECT a.site_id, w.year, avg(w.value / m.usual) AS x FROM around a JOIN w USING (snow_id) JOIN m USING (snow_id)
      WHERE m.usual <> 0 GROUP BY ALL),
r AS (SELECT site_id, year(datetime) AS year, avg(value) AS y FROM observations
      WHERE source = 'usgs_nwis' AND variable = 'discharge_cfs' AND value IS NOT NULL AND month(datetime) BETWEEN 4 AND 7
      GROUP BY ALL HAVING count(*) >= 30),
l AS (SELECT site_id, max(year) AS year, arg_max(x, year) AS x FROM i GROUP BY ALL),
p AS (SELECT i.site_id, count(*) AS years, avg(r.y) AS normal, min(i.x) < max(i.x) AS varies, regr_slope(r.y, i.x) AS slope, avg(i.x) AS usual
      FROM i JOIN r USING (site_id, year) JOIN l ON l.site_id = i.site_id AND i.year < l.year GROUP BY ALL)
SELECT l.site_id, CAST(l.year AS INTEGER) AS forecast_year, l.x AS snow_index, coalesce(p.years, 0) AS years, p.normal AS normal_cfs,
       CASE WHEN p.years >= 10 AND p.varies THEN greatest(0.0, p.normal + p.slope * (l.x - p.usual)) END AS forecast_cfs
FROM l LEFT JOIN p USING (site_id)
"""
