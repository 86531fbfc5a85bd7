"""How the observation table changes: between refreshes, over the years, and against its own past."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellspring.operators.normalize import OBSERVATION_CTES, OBSERVATION_KEY, WINNER_ORDER, conformed

SERIES = ["domain", "source", "site_id", "variable"]
NETWORK = ["domain", "source", "variable"]


def refresh_changes(readings: DataFrame, vocab: DataFrame, since: dt.datetime | None = None) -> DataFrame:
    """Observations that readings landed from ``since`` on added, filled, withdrew or revised.

    ``since`` is the start of the refresh, by default of the month (UTC) of the latest
    landing. Both states of the table come from one aggregate: the winning
    reading of each key overall, and among those landed before. A response
    that landed again unchanged changes nothing.
    """
    latest = readings.agg(F.date_trunc("month", F.max("landed_at"))).scalar()
    start = latest if since is None else F.lit(since)
    order = F.struct(*WINNER_ORDER)
    states = conformed(readings, vocab).where("has_policy").groupBy(*OBSERVATION_KEY).agg(
        F.max_by(F.struct("value"), F.when(F.col("landed_at") < start, order)).alias("old"),
        F.max_by(F.struct("value"), order).alias("new"),
    )
    old, new = F.col("old.value"), F.col("new.value")
    change = (
        F.when(F.col("old").isNull(), "added")
        .when(old.isNull() & new.isNotNull(), "filled")
        .when(old.isNotNull() & new.isNull(), "withdrawn")
        .when(old != new, "revised")
    )
    changed = states.select(*OBSERVATION_KEY, change.alias("change"), old.alias("old_value"), new.alias("new_value"))
    return changed.where("change is not null")


def historical_rank(observations: DataFrame) -> DataFrame:
    """Each series' latest value among those of the same calendar day in earlier years.

    ``low_since`` is the latest earlier year that was as low or lower, so null beside
    earlier years means a record low; ``high_since`` likewise. A series has at most a
    row a day, which bounds the window.
    """
    values = observations.where("value is not null").select(*SERIES, "datetime", "value")
    last = F.max(F.struct("datetime", "value")).over(Window.partitionBy(*SERIES))
    day, then = F.col("last.datetime"), F.col("last.value")
    same_day = (F.month("datetime") == F.month(day)) & (F.dayofmonth("datetime") == F.dayofmonth(day))
    earlier = F.col("datetime") < day
    year_if = lambda condition: F.max(F.when(earlier & condition, F.year("datetime")))
    return (
        values.withColumn("last", last)
        .where(same_day)
        .groupBy(*SERIES)
        .agg(
            F.max(day).alias("datetime"),
            F.max(then).alias("value"),
            F.count_if(earlier).alias("years"),
            F.count_if(earlier & (F.col("value") < then)).alias("years_lower"),
            F.count_if(earlier & (F.col("value") > then)).alias("years_higher"),
            year_if(F.col("value") <= then).alias("low_since"),
            year_if(F.col("value") >= then).alias("high_since"),
        )
    )


def network_erosion(observations: DataFrame) -> DataFrame:
    """Stations that report per source, variable and year, and how many were gained and lost since the year before.

    Years run without gaps from a network's first value to the latest year of
    any network, so one that went silent keeps rows with 0 stations.
    """
    site_years = observations.where("value is not null").groupBy(*NETWORK, "site_id", F.year("datetime").alias("year")).count()
    # a station speaks for its own year and, as one that was there before, for the next
    told = site_years.select(*NETWORK, "site_id", F.explode(F.array(F.struct("year", "count"), F.struct((F.col("year") + 1).alias("year"), F.lit(None).cast("long").alias("count")))).alias("t"))
    seen = told.groupBy(*NETWORK, "site_id", "t.year").agg(F.sum("t.count").alias("now"), F.bool_or(F.col("t.count").isNull()).alias("before"))
    here = F.col("now").isNotNull()
    years = seen.groupBy(*NETWORK, "year").agg(
        F.count_if(here).alias("stations"), F.count_if(here & ~F.col("before")).alias("gained"),
        F.count_if(~here).alias("lost"), F.coalesce(F.sum("now"), F.lit(0)).alias("observations"),
    )
    # what follows sees a row for each network and year only
    final = F.max(F.when(F.col("stations") > 0, F.col("year"))).over(Window.partitionBy())
    years = years.withColumn("final", final).where(F.col("year") <= F.col("final"))
    until = F.coalesce(F.lead("year").over(Window.partitionBy(*NETWORK).orderBy("year")) - 1, F.col("final"))
    filled = years.withColumn("until", until).withColumn("y", F.explode(F.sequence("year", "until")))
    figure = lambda name: F.when(F.col("y") == F.col("year"), F.col(name)).otherwise(0).alias(name)
    return filled.select(*NETWORK, F.col("y").alias("year"), *[figure(c) for c in ("stations", "gained", "lost", "observations")])


# Reference SQL (DuckDB) over the landed tables registered as views.
def _observations_before(condition: str, name: str) -> str:
    return f"""{name} AS (
    SELECT domain, source, site_id, datetime, variable, value FROM (
        SELECT *, row_number() OVER (PARTITION BY domain, source, site_id, datetime, variable
            ORDER BY landed_at DESC, extract_id DESC, instant_ms DESC NULLS LAST, pos DESC) AS rn
        FROM conformed WHERE has_policy AND {condition}) WHERE rn = 1)"""


REFRESH_CHANGES_SQL = "WITH " + OBSERVATION_CTES + ",\n" + _observations_before("true", "new_table") + ",\n" + _observations_before(
    "landed_at < (SELECT date_trunc('month', max(landed_at)) FROM readings)", "old_table") + """
SELECT n.domain, n.source, n.site_id, n.datetime, n.variable,
       CASE WHEN o.domain IS NULL THEN 'added' WHEN o.value IS NULL THEN 'filled'
            WHEN n.value IS NULL THEN 'withdrawn' ELSE 'revised' END AS change,
       o.value AS old_value, n.value AS new_value
FROM new_table n LEFT JOIN old_table o
  ON n.domain = o.domain AND n.source = o.source AND n.site_id = o.site_id AND n.variable = o.variable
 AND n.datetime IS NOT DISTINCT FROM o.datetime
WHERE o.domain IS NULL OR n.value IS DISTINCT FROM o.value
"""

HISTORICAL_RANK_SQL = "WITH " + OBSERVATION_CTES + """,
v AS (SELECT * FROM observations WHERE value IS NOT NULL),
l AS (SELECT domain, source, site_id, variable, max(datetime) AS datetime, arg_max(value, datetime) AS value FROM v GROUP BY ALL)
SELECT l.domain, l.source, l.site_id, l.variable, l.datetime, l.value, count(v.value) AS years,
       count(*) FILTER (WHERE v.value < l.value) AS years_lower, count(*) FILTER (WHERE v.value > l.value) AS years_higher,
       CAST(max(year(v.datetime)) FILTER (WHERE v.value <= l.value) AS INTEGER) AS low_since,
       CAST(max(year(v.datetime)) FILTER (WHERE v.value >= l.value) AS INTEGER) AS high_since
FROM l LEFT JOIN v ON v.domain = l.domain AND v.source = l.source AND v.site_id = l.site_id AND v.variable = l.variable
 AND v.datetime < l.datetime AND month(v.datetime) = month(l.datetime) AND day(v.datetime) = day(l.datetime)
GROUP BY ALL
"""

NETWORK_EROSION_SQL = "WITH " + OBSERVATION_CTES + """,
sy AS (SELECT domain, source, variable, site_id, year(datetime) AS year, count(*) AS n
       FROM observations WHERE value IS NOT NULL GROUP BY ALL),
spans AS (SELECT domain, source, variable, min(year) AS first, (SELECT max(year) FROM sy) AS last FROM sy GROUP BY ALL),
years AS (SELECT domain, source, variable, unnest(range(first, last + 1)) AS year FROM spans)
SELECT y.domain, y.source, y.variable, CAST(y.year AS INTEGER) AS year,
       (SELECT count(*) FROM sy a WHERE a.domain = y.domain AND a.source = y.source AND a.variable = y.variable AND a.year = y.year) AS stations,
       (SELECT count(*) FROM sy a WHERE a.domain = y.domain AND a.source = y.source AND a.variable = y.variable AND a.year = y.year
          AND NOT EXISTS (SELECT 1 FROM sy b WHERE b.domain = a.domain AND b.source = a.source AND b.variable = a.variable
                          AND b.site_id = a.site_id AND b.year = a.year - 1)) AS gained,
       (SELECT count(*) FROM sy a WHERE a.domain = y.domain AND a.source = y.source AND a.variable = y.variable AND a.year = y.year - 1
          AND NOT EXISTS (SELECT 1 FROM sy b WHERE b.domain = a.domain AND b.source = a.source AND b.variable = a.variable
                          AND b.site_id = a.site_id AND b.year = a.year + 1)) AS lost,
       (SELECT CAST(coalesce(sum(n), 0) AS BIGINT) FROM sy a WHERE a.domain = y.domain AND a.source = y.source AND a.variable = y.variable
          AND a.year = y.year) AS observations
FROM years y
"""
