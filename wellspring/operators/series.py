"""Per-series analytics over the daily observation table.

A daily series holds at most one row per day, so any window partitioned
by series (or series and water year) is bounded by the calendar - about
28,000 rows for 76 years - however large the table or however hot one
station is. Aggregations are hash aggregates with map-side partials.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wellspring.functions import expressions as E
from wellspring.functions.joins import bounded_broadcast
from wellspring.operators.normalize import OBSERVATION_CTES
from wellspring.operators.stations import catalog_reservoirs

SERIES_KEY = ["domain", "source", "site_id", "variable"]


def latest_per_series(obs: DataFrame) -> DataFrame:
    """The row with the greatest datetime of every series, null value kept."""
    return (
        obs.groupBy(*SERIES_KEY)
        .agg(F.max_by(F.struct("datetime", "value", "qa_flag"), "datetime").alias("w"))
        .select(*SERIES_KEY, "w.datetime", "w.value", "w.qa_flag")
    )


def station_series(obs: DataFrame, source: str, site_id: str, variable: str) -> DataFrame:
    """One station's full record of one variable in date order."""
    return (
        obs.where((F.col("source") == source) & (F.col("site_id") == site_id) & (F.col("variable") == variable))
        .select("datetime", "value", "qa_flag")
        .orderBy("datetime")
    )


def water_year_mean(obs: DataFrame) -> DataFrame:
    """Mean and count of non-null values per series and water year."""
    return (
        obs.withColumn("water_year", E.water_year(F.col("datetime")))
        .groupBy(*SERIES_KEY, "water_year")
        .agg(F.avg("value").alias("mean_value"), F.count("value").alias("days"))
    )


def water_year_peak(obs: DataFrame) -> DataFrame:
    """Maximum per series and water year, with the earliest day holding it."""
    v = obs.where(F.col("value").isNotNull()).withColumn("water_year", E.water_year(F.col("datetime")))
    return (
        v.groupBy(*SERIES_KEY, "water_year")
        .agg(
            F.max("value").alias("peak_value"),
            F.min_by("datetime", F.struct(-F.col("value"), F.col("datetime"))).alias("peak_date"),
        )
    )


def annual_snapshot(obs: DataFrame, source: str = "nrcs_snotel", variable: str = "swe_in",
                    month: int = 4, day: int = 1) -> DataFrame:
    """Value on a fixed month and day per station and year (not a maximum)."""
    return obs.where(
        (F.col("source") == source)
        & (F.col("variable") == variable)
        & (F.month("datetime") == month)
        & (F.dayofmonth("datetime") == day)
    ).select("site_id", F.year("datetime").cast("int").alias("year"), "value")


def daily_increments(obs: DataFrame, source: str = "nrcs_snotel", variable: str = "precip_accum_in") -> DataFrame:
    """Accumulated precipitation to daily increments within a water year.

    increment = value - previous row's value (row, not day), floored at 0;
    null on the first row of a station-water-year and next to a null.
    """
    v = obs.where((F.col("source") == source) & (F.col("variable") == variable)).select(
        "site_id", "datetime", "value"
    )
    v = v.withColumn("water_year", E.water_year(F.col("datetime")))
    w = Window.partitionBy("site_id", "water_year").orderBy("datetime")
    prev = F.lag("value").over(w)
    diff = F.col("value") - prev
    inc = F.when(diff.isNull(), F.lit(None).cast("double")).when(diff < 0, F.lit(0.0)).otherwise(diff)
    return v.select("site_id", "datetime", "water_year", "value", inc.alias("increment"))


def find_gaps(obs: DataFrame, min_days: int = 7) -> DataFrame:
    """Runs of at least ``min_days`` missing days between two dates present."""
    d = obs.select(*SERIES_KEY, "datetime")
    w = Window.partitionBy(*SERIES_KEY).orderBy("datetime")
    d = d.withColumn("prev", F.lag("datetime").over(w))
    missing = F.datediff(F.col("datetime"), F.col("prev")) - 1
    return d.where(F.col("prev").isNotNull() & (missing >= min_days)).select(
        *SERIES_KEY,
        F.date_add(F.col("prev"), 1).alias("gap_start"),
        F.date_sub(F.col("datetime"), 1).alias("gap_end"),
        missing.cast("int").alias("missing_days"),
    )


def series_completeness(obs: DataFrame) -> DataFrame:
    """Record quality per series and water year.

    ``days_present`` counts days with a row, ``days_with_value`` those with
    a non-null value, ``completeness`` = days_with_value / days in the water
    year (4 decimals), and ``longest_gap_days`` the longest run of days
    without a row inside the water year, edges included. The running year ends
    on the last day that any series has. Ranks stations
    before they feed normals or agreement scores.
    """
    v = obs.select(*SERIES_KEY, "datetime", "value").withColumn("water_year", E.water_year(F.col("datetime")))
    wy_start = F.make_date(F.col("water_year") - 1, F.lit(10), F.lit(1))
    wy_end = F.least(F.make_date(F.col("water_year"), F.lit(9), F.lit(30)), obs.agg(F.max("datetime")).scalar())
    w = Window.partitionBy(*SERIES_KEY, "water_year").orderBy("datetime")
    prev = F.coalesce(F.lag("datetime").over(w), F.date_sub(wy_start, 1))
    v = v.withColumn("gap_before", F.datediff(F.col("datetime"), prev) - 1)
    g = v.groupBy(*SERIES_KEY, "water_year").agg(
        F.count(F.lit(1)).alias("days_present"),
        F.count("value").alias("days_with_value"),
        F.max("gap_before").alias("max_inner_gap"),
        F.max("datetime").alias("last_day"),
    )
    days_in_year = F.datediff(wy_end, wy_start) + 1
    end_gap = F.datediff(wy_end, F.col("last_day"))
    return g.select(
        *SERIES_KEY,
        "water_year",
        "days_present",
        "days_with_value",
        F.bround(F.col("days_with_value") / days_in_year, 4).alias("completeness"),
        F.greatest(F.col("max_inner_gap"), end_gap).cast("int").alias("longest_gap_days"),
    )


def storage_change(obs: DataFrame) -> DataFrame:
    """Day-over-day change of reservoir storage per series.

    For each row after the first of a (source, site_id) storage series:
    the change from the previous row, the days between them and the change
    per day; rows next to a null value carry null changes.
    """
    s = obs.where((F.col("domain") == "reservoir") & (F.col("variable") == "storage_af")).select(
        "source", "site_id", "datetime", "value"
    )
    w = Window.partitionBy("source", "site_id").orderBy("datetime")
    s = s.withColumn("prev_date", F.lag("datetime").over(w)).withColumn("prev_value", F.lag("value").over(w))
    days = F.datediff(F.col("datetime"), F.col("prev_date"))
    change = F.col("value") - F.col("prev_value")
    return s.where(F.col("prev_date").isNotNull()).select(
        "source", "site_id", "datetime",
        F.col("value").alias("storage_af"),
        change.alias("change_af"),
        days.alias("days"),
        (change / days).alias("change_af_per_day"),
    )


def flow_duration(obs: DataFrame, variable: str = "discharge_cfs") -> DataFrame:
    """Flow-duration summary per gage: the discharge exceeded on 10, 50 and
    90 percent of the days with a value (the 90th, 50th and 10th percentiles,
    interpolated between closest ranks). A gage's series holds at most one
    value per day, so each group is bounded by its calendar."""
    v = obs.where((F.col("domain") == "streamflow") & (F.col("variable") == variable) & F.col("value").isNotNull())
    g = v.groupBy("source", "site_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.percentile("value", [0.9, 0.5, 0.1]).alias("q"),
    )
    return g.select(
        "source", "site_id", "days",
        F.col("q")[0].alias("exceeded_10pct"),
        F.col("q")[1].alias("exceeded_50pct"),
        F.col("q")[2].alias("exceeded_90pct"),
    )


# Quality flag tokens that make a reading unusable, per domain.
BAD_FLAG_TOKENS = {"snowpack": ["P", "S"], "streamflow": ["P", "e"]}


def filter_quality(obs: DataFrame, bad_tokens: dict[str, list[str]] = BAD_FLAG_TOKENS) -> DataFrame:
    """Non-null values whose flag holds none of the domain's bad tokens.

    Tokens are whole, case-sensitive words of ``qa_flag``; a null flag passes.
    """
    tokens = F.split(F.col("qa_flag"), " ")
    bad = F.lit(False)
    for domain, toks in bad_tokens.items():
        bad = bad | (
            (F.col("domain") == domain)
            & F.col("qa_flag").isNotNull()
            & F.arrays_overlap(tokens, F.array(*[F.lit(t) for t in toks]))
        )
    return obs.where(F.col("value").isNotNull() & ~bad)


def derive_quantities(obs: DataFrame) -> DataFrame:
    """Hourly wind speed from daily wind run; open-water from pan evaporation."""
    c = obs.where((F.col("domain") == "climate") & F.col("value").isNotNull())
    wind = c.where(F.col("variable") == "wind_run_km").select(
        "site_id", "datetime", F.lit("wind_speed_kmh").alias("variable"), (F.col("value") / 24).alias("value")
    )
    evap = c.where(F.col("variable") == "evap_in").select(
        "site_id", "datetime", F.lit("open_water_evap_in").alias("variable"), (F.col("value") * 0.7).alias("value")
    )
    return wind.unionByName(evap)


def snow_density(obs: DataFrame) -> DataFrame:
    """100 x SWE / depth where both are measured the same day; null at depth 0."""
    s = obs.where(
        (F.col("domain") == "snowpack")
        & F.col("variable").isin("swe_in", "snow_depth_in")
        & F.col("value").isNotNull()
    )
    per_day = s.groupBy("source", "site_id", "datetime").agg(
        F.max(F.when(F.col("variable") == "swe_in", F.col("value"))).alias("swe_in"),
        F.max(F.when(F.col("variable") == "snow_depth_in", F.col("value"))).alias("snow_depth_in"),
    )
    both = per_day.where(F.col("swe_in").isNotNull() & F.col("snow_depth_in").isNotNull())
    density = F.when(F.col("snow_depth_in") != 0, F.lit(100.0) * F.col("swe_in") / F.col("snow_depth_in"))
    return both.select("source", "site_id", "datetime", "swe_in", "snow_depth_in", density.alias("density_pct"))


def percent_capacity(obs: DataFrame, capacities: DataFrame) -> DataFrame:
    """Storage as a percent of the station's catalogued capacity.

    ``capacities`` holds one ``capacity_af`` per (source, site_id).
    """
    s = obs.where(F.col("variable") == "storage_af").select(
        "source", "site_id", "datetime", F.col("value").alias("storage_af")
    )
    j = s.join(bounded_broadcast(capacities), ["source", "site_id"], "inner")
    pct = F.when(F.col("capacity_af") != 0, F.lit(100.0) * F.col("storage_af") / F.col("capacity_af"))
    return j.select("source", "site_id", "datetime", "storage_af", "capacity_af", pct.alias("pct_capacity"))


def station_capacities(stations: DataFrame) -> DataFrame:
    """Largest non-null capacity per site from the reservoir catalogs."""
    catalogs = {"dwr_telemetry_stations": "dwr_cdss", "northern_water_features": "northern_water"}
    m = F.create_map(*[x for kv in catalogs.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    s = stations.where(F.col("catalog").isin(list(catalogs)) & F.col("capacity_af").isNotNull())
    return s.groupBy(F.try_element_at(m, F.col("catalog")).alias("source"), "site_id").agg(
        F.max("capacity_af").alias("capacity_af")
    )


def basin_storage_summary(observations: DataFrame, stations: DataFrame) -> DataFrame:
    """Storage and capacity per basin and day, summed over the reservoirs that reported.

    A silent reservoir adds to neither sum, so the percent does not drop when
    a station fails. Reservoirs without a basin or a capacity do not count.
    """
    basins = catalog_reservoirs(stations).groupBy("site_id").agg(F.min_by(F.struct("basin"), "record_id").alias("first")).select("site_id", "first.basin")
    capacities = station_capacities(stations).where((F.col("source") == "dwr_cdss") & (F.col("capacity_af") > 0)).drop("source")
    reservoirs = bounded_broadcast(basins.where("basin is not null").join(capacities, "site_id"))
    storage = observations.where(
        (F.col("domain") == "reservoir") & (F.col("source") == "dwr_cdss") & (F.col("variable") == "storage_af") & F.col("value").isNotNull()
    )
    sums = storage.join(reservoirs, "site_id").groupBy("basin", "datetime").agg(
        F.count("*").alias("reservoirs"), F.sum("value").alias("storage_af"), F.sum("capacity_af").alias("capacity_af")
    )
    return sums.withColumn("pct_of_capacity", 100 * F.col("storage_af") / F.col("capacity_af"))


# Physical bounds (inclusive) per variable, used by the range gate.
DEFAULT_BOUNDS = [
    ("storage_af", 0.0, 3e7),
    ("elevation_ft", 0.0, 15000.0),
    ("release_cfs", 0.0, 1e6),
    ("discharge_cfs", 0.0, 1e6),
    ("gage_height_ft", -10.0, 100.0),
    ("swe_in", 0.0, 600.0),
    ("snow_depth_in", 0.0, 600.0),
    ("precip_accum_in", 0.0, 600.0),
    ("snow_density_pct", 0.0, 100.0),
    ("air_temp_obs_f", -80.0, 140.0),
    ("temp_max_f", -80.0, 140.0),
    ("temp_mean_f", -80.0, 140.0),
    ("temp_min_f", -80.0, 140.0),
    ("precip_in", 0.0, 100.0),
    ("snowfall_in", 0.0, 100.0),
    ("evap_in", 0.0, 100.0),
]


def bounds_table(spark, bounds=DEFAULT_BOUNDS) -> DataFrame:
    return spark.createDataFrame(bounds, "variable string, lower double, upper double")


def range_gate(obs: DataFrame, bounds: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split observations into (passed, quarantined) by per-variable bounds.

    Quarantined rows carry ``reason`` 'below' or 'above'. Null values and
    variables without bounds always pass. The bounds table is broadcast.
    """
    j = obs.join(bounded_broadcast(bounds), "variable", "left")
    reason = F.when(F.col("value") < F.col("lower"), F.lit("below")).when(F.col("value") > F.col("upper"), F.lit("above"))
    j = j.withColumn("reason", reason)
    cols = [c for c in obs.columns]
    return j.where(F.col("reason").isNull()).select(*cols), j.where(F.col("reason").isNotNull()).select(*cols, "reason")


# Reference SQL (DuckDB) over the landed tables registered as views.
_OBS = "WITH " + OBSERVATION_CTES
_WY = "CAST(year(datetime) + CASE WHEN month(datetime) >= 10 THEN 1 ELSE 0 END AS INTEGER)"

LATEST_PER_SERIES_SQL = _OBS + """
SELECT domain, source, site_id, variable, datetime, value, qa_flag FROM (
    SELECT *, row_number() OVER (PARTITION BY domain, source, site_id, variable ORDER BY datetime DESC) AS rn
    FROM observations
) WHERE rn = 1
"""

STATION_SERIES_SQL = _OBS + """
SELECT datetime, value, qa_flag FROM observations
WHERE source = 'dwr_cdss' AND site_id = 'GFKRESCO' AND variable = 'storage_af' ORDER BY datetime
"""

WATER_YEAR_MEAN_SQL = _OBS + f"""
SELECT domain, source, site_id, variable, {_WY} AS water_year, avg(value) AS mean_value, count(value) AS days
FROM observations GROUP BY ALL
"""

WATER_YEAR_PEAK_SQL = _OBS + f"""
SELECT domain, source, site_id, variable, water_year, max(value) AS peak_value,
       min(datetime) FILTER (WHERE value = mx) AS peak_date
FROM (
    SELECT *, {_WY} AS water_year,
           max(value) OVER (PARTITION BY domain, source, site_id, variable, {_WY}) AS mx
    FROM observations WHERE value IS NOT NULL
) GROUP BY domain, source, site_id, variable, water_year
"""

ANNUAL_SNAPSHOT_SQL = _OBS + """
SELECT site_id, CAST(year(datetime) AS INTEGER) AS year, value FROM observations
WHERE source = 'nrcs_snotel' AND variable = 'swe_in' AND month(datetime) = 4 AND day(datetime) = 1
"""

DAILY_INCREMENTS_SQL = _OBS + f"""
SELECT site_id, datetime, water_year, value,
       CASE WHEN value - prev IS NULL THEN NULL WHEN value - prev < 0 THEN 0.0 ELSE value - prev END AS increment
FROM (
    SELECT site_id, datetime, {_WY} AS water_year, value,
           lag(value) OVER (PARTITION BY site_id, {_WY} ORDER BY datetime) AS prev
    FROM observations WHERE source = 'nrcs_snotel' AND variable = 'precip_accum_in'
)
"""

FIND_GAPS_SQL = _OBS + """
SELECT domain, source, site_id, variable, prev + 1 AS gap_start, datetime - 1 AS gap_end,
       CAST(datetime - prev - 1 AS INTEGER) AS missing_days
FROM (
    SELECT domain, source, site_id, variable, datetime,
           lag(datetime) OVER (PARTITION BY domain, source, site_id, variable ORDER BY datetime) AS prev
    FROM observations
) WHERE prev IS NOT NULL AND datetime - prev - 1 >= 7
"""

FILTER_QUALITY_SQL = _OBS + """
SELECT * FROM observations
WHERE value IS NOT NULL AND NOT (
    qa_flag IS NOT NULL AND (
        (domain = 'snowpack' AND list_has_any(string_split(qa_flag, ' '), ['P', 'S']))
        OR (domain = 'streamflow' AND list_has_any(string_split(qa_flag, ' '), ['P', 'e']))))
"""

DERIVE_QUANTITIES_SQL = _OBS + """
SELECT site_id, datetime, 'wind_speed_kmh' AS variable, value / 24 AS value FROM observations
WHERE domain = 'climate' AND value IS NOT NULL AND variable = 'wind_run_km'
UNION ALL
SELECT site_id, datetime, 'open_water_evap_in', value * 0.7 FROM observations
WHERE domain = 'climate' AND value IS NOT NULL AND variable = 'evap_in'
"""

SNOW_DENSITY_SQL = _OBS + """
SELECT source, site_id, datetime, swe_in, snow_depth_in,
       CASE WHEN snow_depth_in <> 0 THEN 100.0 * swe_in / snow_depth_in END AS density_pct
FROM (
    SELECT source, site_id, datetime,
           max(value) FILTER (WHERE variable = 'swe_in') AS swe_in,
           max(value) FILTER (WHERE variable = 'snow_depth_in') AS snow_depth_in
    FROM observations WHERE domain = 'snowpack' AND value IS NOT NULL
    GROUP BY source, site_id, datetime
) WHERE swe_in IS NOT NULL AND snow_depth_in IS NOT NULL
"""

PERCENT_CAPACITY_SQL = _OBS + """,
caps AS (
    SELECT CASE catalog WHEN 'dwr_telemetry_stations' THEN 'dwr_cdss' ELSE 'northern_water' END AS source,
           site_id, max(capacity_af) AS capacity_af
    FROM stations
    WHERE catalog IN ('dwr_telemetry_stations', 'northern_water_features') AND capacity_af IS NOT NULL
    GROUP BY ALL
)
SELECT o.source, o.site_id, o.datetime, o.value AS storage_af, c.capacity_af,
       CASE WHEN c.capacity_af <> 0 THEN 100.0 * o.value / c.capacity_af END AS pct_capacity
FROM observations o JOIN caps c ON o.source = c.source AND o.site_id = c.site_id
WHERE o.variable = 'storage_af'
"""

BASIN_STORAGE_SUMMARY_SQL = _OBS + """,
sites AS (
    SELECT site_id, arg_min(basin, record_id) AS first_basin FROM (
        SELECT site_id, record_id, coalesce(CAST(water_district AS VARCHAR), CAST(division AS VARCHAR), '') AS basin
        FROM stations WHERE catalog = 'dwr_telemetry_stations' AND parameter = 'STORAGE') GROUP BY ALL
),
caps AS (SELECT site_id, max(capacity_af) AS capacity_af FROM stations WHERE catalog = 'dwr_telemetry_stations' GROUP BY ALL)
SELECT s.first_basin AS basin, o.datetime, count(*) AS reservoirs, sum(o.value) AS storage_af, sum(c.capacity_af) AS capacity_af,
       100 * sum(o.value) / sum(c.capacity_af) AS pct_of_capacity
FROM observations o JOIN sites s ON s.site_id = o.site_id JOIN caps c ON c.site_id = o.site_id
WHERE o.domain = 'reservoir' AND o.source = 'dwr_cdss' AND o.variable = 'storage_af' AND o.value IS NOT NULL
  AND s.first_basin <> '' AND c.capacity_af > 0
GROUP BY ALL
"""

RANGE_GATE_SQL = _OBS + """,
bounds(variable, lower, upper) AS (VALUES
    ('storage_af', 0.0, 3e7), ('elevation_ft', 0.0, 15000.0), ('release_cfs', 0.0, 1e6),
    ('discharge_cfs', 0.0, 1e6), ('gage_height_ft', -10.0, 100.0), ('swe_in', 0.0, 600.0),
    ('snow_depth_in', 0.0, 600.0), ('precip_accum_in', 0.0, 600.0), ('snow_density_pct', 0.0, 100.0),
    ('air_temp_obs_f', -80.0, 140.0), ('temp_max_f', -80.0, 140.0), ('temp_mean_f', -80.0, 140.0),
    ('temp_min_f', -80.0, 140.0), ('precip_in', 0.0, 100.0), ('snowfall_in', 0.0, 100.0), ('evap_in', 0.0, 100.0))
SELECT o.*, CASE WHEN o.value < b.lower THEN 'below' ELSE 'above' END AS reason
FROM observations o JOIN bounds b ON o.variable = b.variable
WHERE o.value < b.lower OR o.value > b.upper
"""

SERIES_COMPLETENESS_SQL = _OBS + f"""
SELECT domain, source, site_id, variable, water_year, count(*) AS days_present, count(value) AS days_with_value,
       round_even(count(value) / (max(year_end) - make_date(water_year - 1, 10, 1) + 1), 4) AS completeness,
       CAST(greatest(max(gap_before), max(year_end) - max(datetime)) AS INTEGER) AS longest_gap_days
FROM (
    SELECT *, datetime - coalesce(lag(datetime) OVER (PARTITION BY domain, source, site_id, variable, water_year
                                                      ORDER BY datetime),
                                  make_date(water_year - 1, 10, 1) - 1) - 1 AS gap_before,
           least(make_date(water_year, 9, 30), (SELECT max(datetime) FROM observations)) AS year_end
    FROM (SELECT domain, source, site_id, variable, datetime, value, {_WY} AS water_year FROM observations)
) GROUP BY domain, source, site_id, variable, water_year
"""

STORAGE_CHANGE_SQL = _OBS + """
SELECT source, site_id, datetime, value AS storage_af, value - prev_value AS change_af,
       CAST(datetime - prev_date AS INTEGER) AS days, (value - prev_value) / (datetime - prev_date) AS change_af_per_day
FROM (
    SELECT source, site_id, datetime, value,
           lag(datetime) OVER (PARTITION BY source, site_id ORDER BY datetime) AS prev_date,
           lag(value) OVER (PARTITION BY source, site_id ORDER BY datetime) AS prev_value
    FROM observations WHERE domain = 'reservoir' AND variable = 'storage_af'
) WHERE prev_date IS NOT NULL
"""

FLOW_DURATION_SQL = _OBS + """
SELECT source, site_id, count(*) AS days, quantile_cont(value, 0.9) AS exceeded_10pct,
       quantile_cont(value, 0.5) AS exceeded_50pct, quantile_cont(value, 0.1) AS exceeded_90pct
FROM observations WHERE domain = 'streamflow' AND variable = 'discharge_cfs' AND value IS NOT NULL
GROUP BY source, site_id
"""
