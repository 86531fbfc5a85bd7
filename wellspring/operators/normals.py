"""Percent of normal: station normals, value as of a date, basin roll-up.

Everything runs on the snow rows only: the source filter sits above the
observation build and is pushed down to the readings scan. A default
target date is a one-row aggregate joined back (broadcast), never a value
collected to the driver. Per-station results are small (one row per
station) before the basin join, so the stations lookup is broadcast
behind a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspring.functions.joins import bounded_broadcast
from wellspring.operators.normalize import OBSERVATION_CTES
from wellspring.operators.stations import BASIN_OF_RECORD_CTE

SNOW_SOURCE = "nrcs_snotel"
SWE = "swe_in"
BASELINE = (1991, 2020)


def station_normals(
    obs: DataFrame,
    source: str = SNOW_SOURCE,
    variable: str = SWE,
    month: int = 4,
    day: int = 1,
    baseline: tuple[int, int] = BASELINE,
    fallback: str = "global",
) -> DataFrame:
    """Each station's normal for one month and day.

    The normal is the exact median of the station's non-null values on that
    month-day in the baseline years (inclusive). With ``fallback="global"``
    (the default) every station uses all its years only when no station at
    all has a baseline value (``used_fallback``), and otherwise stations
    without baseline values drop. With ``fallback="station"`` each station
    without baseline values uses all its own years.
    """
    lo, hi = baseline
    rows = obs.where(
        (F.col("source") == source)
        & (F.col("variable") == variable)
        & F.col("value").isNotNull()
        & (F.month("datetime") == month)
        & (F.dayofmonth("datetime") == day)
    ).select("site_id", "datetime", "value")
    in_base = F.year("datetime").between(lo, hi)
    per_site = rows.groupBy("site_id").agg(
        F.median(F.when(in_base, F.col("value"))).alias("base_normal"),
        F.count_if(in_base).alias("base_values"),
        F.median("value").alias("all_normal"),
        F.count(F.lit(1)).alias("all_values"),
    )
    if fallback == "station":
        use_base = F.col("base_values") > 0
    elif fallback == "global":
        use_base = per_site.agg(F.coalesce(F.max(F.col("base_values") > 0), F.lit(False))).scalar()
    else:
        raise ValueError("fallback must be 'global' or 'station'")
    return per_site.select(
        "site_id",
        F.when(use_base, F.col("base_normal")).otherwise(F.col("all_normal")).alias("normal"),
        F.when(use_base, F.col("base_values")).otherwise(F.col("all_values")).cast("bigint").alias("values"),
        (~use_base).alias("used_fallback"),
    ).where(F.col("values") > 0)


def value_as_of(obs: DataFrame, target=None, window_days: int = 7) -> DataFrame:
    """Each series' last non-null value in ``(target - window_days, target]``.

    ``target`` defaults to the latest datetime of the table (null values
    count).
    """
    keys = ["domain", "source", "site_id", "variable"]
    t = _target(obs, target)
    in_window = (
        F.col("value").isNotNull()
        & (F.col("datetime") > F.date_sub(t, window_days))
        & (F.col("datetime") <= t)
    )
    return (
        obs.where(in_window)
        .groupBy(*keys)
        .agg(F.max_by(F.struct("value", "datetime"), "datetime").alias("w"))
        .select(*keys, F.col("w.value").alias("value"), F.col("w.datetime").alias("value_date"))
    )


def _target(obs: DataFrame, target) -> F.Column:
    """The target date: given, or the latest datetime as a scalar subquery
    (computed once, never collected to the driver)."""
    if target is None:
        return obs.agg(F.max("datetime")).scalar()
    return F.lit(target).cast("date")


def basin_percent_normal(
    obs: DataFrame,
    station_basins: DataFrame,
    target=None,
    window_days: int = 7,
    baseline: tuple[int, int] = BASELINE,
    fallback: str = "global",
) -> DataFrame:
    """Basin snow water equivalent on a target date as a percent of normal.

    ``station_basins`` maps ``site_id`` (station triplet) to ``basin``.
    Current: each station's last non-null SWE in ``(target - window, target]``.
    Normal: median on the target's month-day in the baseline years, with the
    all-years fallback only when no station has baseline data (or, with
    ``fallback="station"``, for each station without baseline data). Stations
    with both figures, normal > 0 and a basin are summed per basin, plus a
    ``STATEWIDE`` row; no snow rows at all gives no rows.
    """
    snow = obs.where((F.col("source") == SNOW_SOURCE) & (F.col("variable") == SWE)).select(
        "site_id", "datetime", "value"
    )
    t = _target(snow, target)
    s = snow.withColumn("target", t).withColumn("t_month", F.month("target")).withColumn("t_day", F.dayofmonth("target"))
    lo, hi = baseline
    non_null = s.where(F.col("value").isNotNull())
    in_window = (F.col("datetime") > F.date_sub(F.col("target"), window_days)) & (F.col("datetime") <= F.col("target"))
    on_day = (F.month("datetime") == F.col("t_month")) & (F.dayofmonth("datetime") == F.col("t_day"))
    in_base = on_day & F.year("datetime").between(lo, hi)
    per_site = non_null.groupBy("site_id").agg(
        F.max_by(F.when(in_window, F.col("value")), F.when(in_window, F.col("datetime"))).alias("current"),
        F.median(F.when(in_base, F.col("value"))).alias("base_normal"),
        F.count_if(in_base).alias("base_values"),
        F.median(F.when(on_day, F.col("value"))).alias("all_normal"),
    )
    if fallback == "station":
        use_base = F.col("base_values") > 0
    elif fallback == "global":
        use_base = per_site.agg(F.coalesce(F.max(F.col("base_values") > 0), F.lit(False))).scalar()
    else:
        raise ValueError("fallback must be 'global' or 'station'")
    per_site = per_site.withColumn("normal", F.when(use_base, F.col("base_normal")).otherwise(F.col("all_normal")))
    kept = per_site.where(F.col("current").isNotNull() & F.col("normal").isNotNull() & (F.col("normal") > 0))
    kept = kept.join(bounded_broadcast(station_basins), "site_id", "inner").where(F.col("basin").isNotNull())
    per_basin = kept.groupBy("basin").agg(
        F.count(F.lit(1)).alias("stations"),
        F.sum("current").alias("current_swe_in"),
        F.sum("normal").alias("normal_swe_in"),
    )
    statewide = kept.agg(
        F.count(F.lit(1)).alias("stations"),
        F.coalesce(F.sum("current"), F.lit(0.0)).alias("current_swe_in"),
        F.coalesce(F.sum("normal"), F.lit(0.0)).alias("normal_swe_in"),
    ).withColumn("basin", F.lit("STATEWIDE"))
    # The statewide row exists only when there were snow rows at all.
    statewide = statewide.where(t.isNotNull())
    out = per_basin.unionByName(statewide.select("basin", "stations", "current_swe_in", "normal_swe_in"))
    pct = F.when(
        F.col("normal_swe_in") > 0, F.bround(F.lit(100.0) * F.col("current_swe_in") / F.col("normal_swe_in"), 0)
    ).cast("bigint")
    return out.select(
        "basin",
        F.col("stations").cast("bigint").alias("stations"),
        "current_swe_in",
        "normal_swe_in",
        pct.alias("pct_of_normal"),
    )


def reconcile_basins(figures: DataFrame, pct: DataFrame, tolerance_points: float = 10.0) -> DataFrame:
    """Published basin percents against computed ones, within ``tolerance_points``."""
    f = figures.where(F.col("kind") == "basin_pct_normal").select("figure_id", "basin", "expected")
    j = f.join(pct.select("basin", "pct_of_normal"), "basin", "left")
    match = F.coalesce(F.abs(F.col("pct_of_normal") - F.col("expected")) <= tolerance_points, F.lit(False))
    return j.select("figure_id", "basin", "expected", "pct_of_normal", match.alias("match"))



# Reference SQL (DuckDB) over the landed tables registered as views.
SNOW_SWE_CTES = """,
snow AS (SELECT site_id, datetime, value FROM observations WHERE source = 'nrcs_snotel' AND variable = 'swe_in'),
tgt AS (SELECT max(datetime) AS target FROM snow),
cur AS (
    SELECT site_id, arg_max(value, datetime) AS current FROM snow, tgt
    WHERE value IS NOT NULL AND datetime > target - 7 AND datetime <= target GROUP BY site_id
),
norm_rows AS (
    SELECT s.site_id, s.value, year(s.datetime) BETWEEN 1991 AND 2020 AS in_base FROM snow s, tgt
    WHERE s.value IS NOT NULL AND month(s.datetime) = month(target) AND day(s.datetime) = day(target)
),
any_base AS (SELECT coalesce(bool_or(in_base), false) AS any_base FROM norm_rows),
normal AS (
    SELECT site_id, CASE WHEN (SELECT any_base FROM any_base) THEN median(value) FILTER (WHERE in_base)
                         ELSE median(value) END AS normal
    FROM norm_rows GROUP BY site_id
),
"""

BASIN_PERCENT_NORMAL_SQL = (
    "WITH "
    + OBSERVATION_CTES
    + SNOW_SWE_CTES
    + BASIN_OF_RECORD_CTE
    + """,
kept AS (
    SELECT c.site_id, c.current, n.normal, b.basin FROM cur c JOIN normal n USING (site_id)
    JOIN snow_basins b USING (site_id) WHERE n.normal > 0 AND b.basin IS NOT NULL
),
rollup_rows AS (
    SELECT basin, count(*) AS stations, sum(current) AS current_swe_in, sum(normal) AS normal_swe_in
    FROM kept GROUP BY basin
    UNION ALL
    SELECT 'STATEWIDE', count(*), coalesce(sum(current), 0), coalesce(sum(normal), 0) FROM kept
    HAVING (SELECT count(*) FROM snow) > 0
)
SELECT basin, stations, current_swe_in, normal_swe_in,
       CAST(CASE WHEN normal_swe_in > 0 THEN round_even(100.0 * current_swe_in / normal_swe_in, 0) END AS BIGINT)
           AS pct_of_normal
FROM rollup_rows
"""
)

STATION_NORMALS_SQL = (
    "WITH "
    + OBSERVATION_CTES
    + """,
rows_on_day AS (
    SELECT site_id, value, year(datetime) BETWEEN 1991 AND 2020 AS in_base FROM observations
    WHERE source = 'nrcs_snotel' AND variable = 'swe_in' AND value IS NOT NULL
      AND month(datetime) = 4 AND day(datetime) = 1
),
any_base AS (SELECT coalesce(bool_or(in_base), false) AS any_base FROM rows_on_day),
per_site AS (
    SELECT site_id, median(value) FILTER (WHERE in_base) AS base_normal, count(*) FILTER (WHERE in_base) AS base_n,
           median(value) AS all_normal, count(*) AS all_n
    FROM rows_on_day GROUP BY site_id
)
SELECT site_id,
       CASE WHEN a.any_base THEN base_normal ELSE all_normal END AS normal,
       CASE WHEN a.any_base THEN base_n ELSE all_n END AS "values",
       NOT a.any_base AS used_fallback
FROM per_site, any_base a
WHERE (CASE WHEN a.any_base THEN base_n ELSE all_n END) > 0
"""
)

VALUE_AS_OF_SQL = (
    "WITH "
    + OBSERVATION_CTES
    + """,
tgt AS (SELECT max(datetime) AS target FROM observations)
SELECT domain, source, site_id, variable, arg_max(value, datetime) AS value, max(datetime) AS value_date
FROM observations, tgt
WHERE value IS NOT NULL AND datetime > target - 7 AND datetime <= target
GROUP BY domain, source, site_id, variable
"""
)

RECONCILE_BASINS_SQL = (
    "WITH "
    + OBSERVATION_CTES
    + SNOW_SWE_CTES
    + BASIN_OF_RECORD_CTE
    + """,
kept AS (
    SELECT c.site_id, c.current, n.normal, b.basin FROM cur c JOIN normal n USING (site_id)
    JOIN snow_basins b USING (site_id) WHERE n.normal > 0 AND b.basin IS NOT NULL
),
rollup_rows AS (
    SELECT basin, sum(current) AS cur, sum(normal) AS nor FROM kept GROUP BY basin
    UNION ALL
    SELECT 'STATEWIDE', coalesce(sum(current), 0), coalesce(sum(normal), 0) FROM kept
    HAVING (SELECT count(*) FROM snow) > 0
),
pct AS (
    SELECT basin, CAST(CASE WHEN nor > 0 THEN round_even(100.0 * cur / nor, 0) END AS BIGINT) AS pct_of_normal
    FROM rollup_rows
)
SELECT f.figure_id, f.basin, f.expected, p.pct_of_normal,
       coalesce(abs(p.pct_of_normal - f.expected) <= 10, false) AS match
FROM published_figures f LEFT JOIN pct p ON f.basin = p.basin
WHERE f.kind = 'basin_pct_normal'
"""
)


def station_percent_of_normal(
    obs: DataFrame,
    source: str,
    variable: str,
    target=None,
    window_days: int = 7,
    baseline: tuple[int, int] = BASELINE,
    normal_window_days: int = 0,
) -> DataFrame:
    """Per station: its latest value near a target date as a percent of normal.

    current: the last non-null value in ``(target - window_days, target]``
    (target defaults to the latest date of the slice); normal: the median of
    the station's non-null values in the baseline years on the target's month
    and day - or, with ``normal_window_days`` > 0, on days within that many
    days of an anniversary of the target (28 February for a leap day), for stations measured by hand on irregular days. ``pct_of_normal`` is
    100 * current / normal rounded half-even, null when the station has no
    baseline value or a zero normal. Stations without a current value are
    absent.
    """
    lo, hi = baseline
    rows = obs.where((F.col("source") == source) & (F.col("variable") == variable)).select(
        "site_id", "datetime", "value"
    )
    t = _target(rows, target)
    r = rows.withColumn("target", t).where(F.col("value").isNotNull())
    in_window = (F.col("datetime") > F.date_sub(F.col("target"), window_days)) & (F.col("datetime") <= F.col("target"))
    if normal_window_days > 0:
        years = F.year("datetime") - F.year("target")
        gaps = [F.abs(F.datediff("datetime", F.add_months("target", 12 * (years + i)))) for i in (-1, 0, 1)]
        near = F.least(*gaps) <= normal_window_days
    else:
        near = (F.month("datetime") == F.month("target")) & (F.dayofmonth("datetime") == F.dayofmonth("target"))
    in_base = near & F.year("datetime").between(lo, hi)
    per_site = r.groupBy("site_id").agg(
        F.max_by(F.when(in_window, F.col("value")), F.when(in_window, F.col("datetime"))).alias("current_value"),
        F.max(F.when(in_window, F.col("datetime"))).alias("current_date"),
        F.median(F.when(in_base, F.col("value"))).alias("normal_value"),
        F.count_if(in_base).alias("baseline_values"),
    )
    pct = F.when(F.col("normal_value") != 0, F.bround(F.lit(100.0) * F.col("current_value") / F.col("normal_value"), 0))
    return per_site.where(F.col("current_date").isNotNull()).select(
        "site_id", "current_value", "current_date", "normal_value", "baseline_values",
        pct.cast("bigint").alias("pct_of_normal"),
    )


STREAMFLOW_PERCENT_OF_NORMAL_SQL = (
    "WITH "
    + OBSERVATION_CTES
    + """,
flow AS (SELECT site_id, datetime, value FROM observations
         WHERE source = 'usgs_nwis' AND variable = 'discharge_cfs'),
tgt AS (SELECT max(datetime) AS target FROM flow),
per_site AS (
    SELECT f.site_id,
           arg_max(f.value, f.datetime) FILTER (WHERE f.datetime > t.target - 7 AND f.datetime <= t.target)
               AS current_value,
           max(f.datetime) FILTER (WHERE f.datetime > t.target - 7 AND f.datetime <= t.target) AS current_date,
           median(f.value) FILTER (WHERE month(f.datetime) = month(t.target) AND day(f.datetime) = day(t.target)
                                   AND year(f.datetime) BETWEEN 1991 AND 2020) AS normal_value,
           count(*) FILTER (WHERE month(f.datetime) = month(t.target) AND day(f.datetime) = day(t.target)
                            AND year(f.datetime) BETWEEN 1991 AND 2020) AS baseline_values
    FROM flow f, tgt t WHERE f.value IS NOT NULL GROUP BY f.site_id
)
SELECT site_id, current_value, current_date, normal_value, baseline_values,
       CAST(CASE WHEN normal_value <> 0 THEN round_even(100.0 * current_value / normal_value, 0) END AS BIGINT)
           AS pct_of_normal
FROM per_site WHERE current_date IS NOT NULL
"""
)

SNOW_COURSE_PERCENT_OF_NORMAL_SQL = (
    "WITH "
    + OBSERVATION_CTES
    + """,
course AS (SELECT site_id, datetime, value FROM observations
           WHERE source = 'nrcs_snowcourse' AND variable = 'swe_in'),
tgt AS (SELECT max(datetime) AS target FROM course),
marked AS (
    SELECT c.*, t.target,
           c.datetime > t.target - 31 AND c.datetime <= t.target AS in_window,
           list_min([abs(c.datetime - CAST(t.target + to_years(CAST(year(c.datetime) - year(t.target) + i AS INTEGER)) AS DATE))
                     FOR i IN [-1, 0, 1]]) <= 15
               AND year(c.datetime) BETWEEN 1991 AND 2020 AS in_base
    FROM course c, tgt t WHERE c.value IS NOT NULL
),
per_site AS (
    SELECT site_id, arg_max(value, datetime) FILTER (WHERE in_window) AS current_value,
           max(datetime) FILTER (WHERE in_window) AS current_date,
           median(value) FILTER (WHERE in_base) AS normal_value,
           count(*) FILTER (WHERE in_base) AS baseline_values
    FROM marked GROUP BY site_id
)
SELECT site_id, current_value, current_date, normal_value, baseline_values,
       CAST(CASE WHEN normal_value <> 0 THEN round_even(100.0 * current_value / normal_value, 0) END AS BIGINT)
           AS pct_of_normal
FROM per_site WHERE current_date IS NOT NULL
"""
)
