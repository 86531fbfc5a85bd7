"""Data-quality profiles of the observation table.

All profiles are grouped aggregates with map-side partials. Exact medians
buffer a group's values; ``profile_ranges_approx`` is the option for
variables whose groups are too large for that (a quantile sketch with a
bounded rank error).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellspring.functions.joins import bounded_broadcast
from wellspring.functions.quantiles import exact_median
from wellspring.operators.normalize import OBSERVATION_CTES


def profile_counts(obs: DataFrame) -> DataFrame:
    """Rows, distinct sites and null values per (domain, source, variable)."""
    return obs.groupBy("domain", "source", "variable").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("site_id").alias("sites"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
    )


def profile_dates(obs: DataFrame) -> DataFrame:
    """Earliest and latest date per (domain, source), null values included."""
    return obs.groupBy("domain", "source").agg(
        F.min("datetime").alias("first_date"), F.max("datetime").alias("last_date")
    )


def _ranges(obs: DataFrame, median: F.Column | None, name: str) -> DataFrame:
    aggs = [F.min("unit").alias("unit"), F.min("value").alias("min_value"), F.max("value").alias("max_value")]
    if median is not None:
        aggs.insert(2, median.alias(name))
    return obs.groupBy("domain", "variable").agg(*aggs).where(F.col("min_value").isNotNull())


def profile_ranges(obs: DataFrame) -> DataFrame:
    """Unit, minimum, exact median and maximum per (domain, variable).

    The unit is the smallest one among all rows of the variable, those
    without a value included. The median ranks counted distinct values, so a
    variable that holds a large share of the table is not gathered.
    """
    v = obs.where(F.col("value").isNotNull()).select("domain", "variable", "value")
    medians = exact_median(v, ["domain", "variable"], "value", out_col="median_value")
    return _ranges(obs, None, "median_value").join(medians, ["domain", "variable"]).select(
        "domain", "variable", "unit", "min_value", "median_value", "max_value"
    )


def profile_ranges_approx(obs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """As ``profile_ranges`` with an approximate median (rank error <= n/accuracy)."""
    return _ranges(obs, F.percentile_approx("value", 0.5, accuracy), "approx_median")


def coverage(obs: DataFrame) -> DataFrame:
    """First and last date, rows, distinct variables and record length per series."""
    g = obs.groupBy("domain", "source", "site_id", "site_name").agg(
        F.min("datetime").alias("first_date"),
        F.max("datetime").alias("last_date"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("variable").alias("variables"),
    )
    years = F.bround(F.datediff("last_date", "first_date") / F.lit(365.25), 1)
    return g.withColumn("years", years.cast("double"))


def coverage_summary(cov: DataFrame) -> DataFrame:
    """Series count, overall span and median record length over coverage rows."""
    return cov.agg(
        F.count(F.lit(1)).alias("series"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.median("years").alias("median_years"),
    )


def profile_columns(obs: DataFrame, samples: int = 5) -> DataFrame:
    """Per column: type, distinct non-null values, null rate, smallest samples.

    Rows and nulls are counted in one plain aggregate. Text columns repeat in
    few combinations, so these are taken first and only they are unpivoted;
    every other column is read on its own. The ``samples`` smallest per column
    come from a rank filter that Spark plans as a window group limit (top rows
    kept per task before the shuffle), so no column's values are gathered in
    one place.
    """
    fields = [(f.name, f.dataType.simpleString()) for f in obs.schema.fields]

    def typed(name: str, dtype: str) -> Column:
        value = lambda kind: (F.col(name) if dtype == kind else F.lit(None)).cast(kind)
        return F.struct(F.lit(name).alias("column_name"), value("string").alias("s"), value("date").alias("d"), value("double").alias("x"))

    texts = [name for name, dtype in fields if dtype == "string"]
    values = obs.select(*texts).distinct().select(F.inline(F.array(*[typed(name, "string") for name in texts])))
    for name, dtype in fields:
        if dtype != "string":
            values = values.union(obs.select(name).distinct().select(F.inline(F.array(typed(name, dtype)))))
    distinct = values.where("s is not null or d is not null or x is not null").distinct()
    rows = F.count(F.lit(1))
    described = [
        F.struct(F.lit(i).alias("ord"), F.lit(name).alias("column_name"), F.lit(dtype).alias("data_type"), (rows - F.count(name)).alias("nulls"), rows.alias("rows"))
        for i, (name, dtype) in enumerate(fields)
    ]
    total = obs.agg(F.array(*described).alias("columns")).select(F.inline("columns"))
    counts = distinct.groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values"))
    w = Window.partitionBy("column_name").orderBy("s", "d", "x")
    text = F.coalesce(F.col("s"), F.date_format("d", "yyyy-MM-dd"), F.col("x").cast("string"))
    smallest = (
        distinct.withColumn("rn", F.row_number().over(w))
        .where(F.col("rn") <= samples)
        .groupBy("column_name")
        .agg(F.sort_array(F.collect_list(F.struct("rn", text.alias("t")))).alias("ss"))
        .select("column_name", F.transform("ss", lambda e: e["t"]).alias("samples"))
    )
    out = total.join(counts, "column_name", "left").join(smallest, "column_name", "left")
    return out.orderBy("ord").select(
        "column_name",
        "data_type",
        F.coalesce(F.col("distinct_values"), F.lit(0)).cast("bigint").alias("distinct_values"),
        F.bround(F.try_divide("nulls", "rows"), 4).alias("null_rate"),
        F.coalesce(F.col("samples"), F.array().cast("array<string>")).alias("samples"),
    )


def network_summary(obs: DataFrame, collapsed_stations: DataFrame) -> DataFrame:
    """Per climate network: stations, rows, variables and whether it reports SWE."""
    c = obs.where(F.col("domain") == "climate").select("site_id", "variable")
    nets = collapsed_stations.select("site_id", "network")
    j = c.join(bounded_broadcast(nets), "site_id", "left")
    net = F.coalesce(F.col("network"), F.lit("(unknown)"))
    return j.groupBy(net.alias("network")).agg(
        F.count_distinct("site_id").alias("stations"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("variable").alias("variables"),
        F.bool_or(F.col("variable") == "swe_in").alias("has_swe"),
    )


# Reference SQL (DuckDB) over the landed tables registered as views.
_OBS = "WITH " + OBSERVATION_CTES

PROFILE_COUNTS_SQL = _OBS + """
SELECT domain, source, variable, count(*) AS rows, count(DISTINCT site_id) AS sites,
       count(*) FILTER (WHERE value IS NULL) AS null_values
FROM observations GROUP BY domain, source, variable
"""

PROFILE_DATES_SQL = _OBS + """
SELECT domain, source, min(datetime) AS first_date, max(datetime) AS last_date FROM observations GROUP BY ALL
"""

PROFILE_RANGES_SQL = _OBS + """
SELECT domain, variable, min(unit) AS unit, min(value) AS min_value, median(value) AS median_value,
       max(value) AS max_value
FROM observations GROUP BY domain, variable HAVING count(value) > 0
"""

COVERAGE_SQL = _OBS + """
SELECT domain, source, site_id, site_name, min(datetime) AS first_date, max(datetime) AS last_date,
       count(*) AS rows, count(DISTINCT variable) AS variables,
       CAST(round_even((max(datetime) - min(datetime)) / 365.25, 1) AS DOUBLE) AS years
FROM observations GROUP BY domain, source, site_id, site_name
"""

COVERAGE_SUMMARY_SQL = _OBS + """,
cov AS (
    SELECT min(datetime) AS first_date, max(datetime) AS last_date,
           round_even((max(datetime) - min(datetime)) / 365.25, 1) AS years
    FROM observations GROUP BY domain, source, site_id, site_name
)
SELECT count(*) AS series, min(first_date) AS first_date, max(last_date) AS last_date,
       CAST(median(years) AS DOUBLE) AS median_years
FROM cov
"""


NETWORK_SUMMARY_SQL = _OBS + """,
climate_records AS (
    SELECT record_id, CAST(station_num AS VARCHAR) AS site_id, regexp_replace(network, '^\\s+|\\s+$', '', 'g') AS net
    FROM stations WHERE catalog = 'climate_stations' AND station_num IS NOT NULL
),
first_network AS (
    SELECT site_id, arg_min_null(CASE lower(net) WHEN 'coop' THEN 'COOP' WHEN 'agnet' THEN 'AgNet'
                                    WHEN 'rainwatch' THEN 'RainWatch' WHEN 'districtnet' THEN 'DistrictNet'
                                    ELSE net END, record_id) AS network
    FROM climate_records GROUP BY site_id
),
tagged AS (
    SELECT o.site_id, o.variable, coalesce(f.network, '(unknown)') AS network
    FROM observations o LEFT JOIN first_network f ON o.site_id = f.site_id WHERE o.domain = 'climate'
)
SELECT network, count(DISTINCT site_id) AS stations, count(*) AS rows, count(DISTINCT variable) AS variables,
       bool_or(variable = 'swe_in') AS has_swe
FROM tagged GROUP BY network
"""

_PROFILED = [
    ("domain", "string"), ("source", "string"), ("vintage", "string"), ("site_id", "string"),
    ("site_name", "string"), ("datetime", "date"), ("variable", "string"), ("value", "double"),
    ("unit", "string"), ("qa_flag", "string"), ("concept", "string"),
]


def _column_profile_sql(i: int, name: str, dtype: str) -> str:
    text = {"string": name, "date": f"strftime({name}, '%Y-%m-%d')", "double": f"CAST({name} AS VARCHAR)"}[dtype]
    return f"""SELECT {i} AS ord, '{name}' AS column_name, '{dtype}' AS data_type,
       (SELECT count(DISTINCT {name}) FROM observations) AS distinct_values,
       round_even((SELECT count(*) FILTER (WHERE {name} IS NULL) FROM observations)
                  / (SELECT count(*) FROM observations), 4) AS null_rate,
       coalesce((SELECT list({text} ORDER BY {name}) FROM (
           SELECT DISTINCT {name} FROM observations WHERE {name} IS NOT NULL ORDER BY {name} LIMIT 5)), [])
           AS samples"""


PROFILE_COLUMNS_SQL = _OBS + "SELECT column_name, data_type, distinct_values, null_rate, samples FROM (\n" + (
    "\nUNION ALL\n".join(_column_profile_sql(i, n, t) for i, (n, t) in enumerate(_PROFILED))
) + "\n)"
