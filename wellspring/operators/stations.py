"""Station catalogs to station dimensions.

Catalog records are small dimension tables (thousands of rows even
statewide). They are still handled as distributed DataFrames: parsing is
row-local, de-duplication uses ``min_by`` / ``max_by`` aggregates on the
station key, and lookups (basin codes, vocabularies) are broadcast behind
a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wellspring.functions import expressions as E
from wellspring.functions.joins import bounded_broadcast

# Snow networks and the source each one feeds.
SNOW_NETWORK_SOURCES = {"SNTL": "nrcs_snotel", "SNOW": "nrcs_snowcourse"}
# Canonical spellings of the climate networks, matched ignoring case.
CLIMATE_NETWORKS = ["COOP", "AgNet", "RainWatch", "DistrictNet"]
# Federal catalog parameter names and the variable each one measures.
RISE_PARAMETERS = {
    "Lake/Reservoir Storage": "storage_af",
    "Lake/Reservoir Elevation": "elevation_ft",
    "Lake/Reservoir Release - Total": "release_cfs",
}


def assign_basin(records: DataFrame, basin_codes: DataFrame, huc_col: str = "huc") -> DataFrame:
    """Add ``basin``: the basin of the longest ``huc_prefix`` that prefixes the
    hydrologic unit code, ``Other`` when none matches or the code is null.

    Longest-prefix match as an equi-join: each record lists its candidate
    prefixes (one per length of its code) and joins the broadcast code
    table on the prefix text; the longest match wins.
    """
    codes = bounded_broadcast(
        basin_codes.select(F.col("huc_prefix").alias("_prefix"), F.col("basin").alias("_basin"))
    )
    cand = (
        records.select(F.col("record_id").alias("_rid"), F.col(huc_col).alias("_huc"))
        .where(F.col("_huc").isNotNull() & (F.length("_huc") > 0))
        .select("_rid", F.explode(F.sequence(F.lit(1), F.length("_huc"))).alias("_len"), "_huc")
        .select("_rid", F.substring("_huc", F.lit(1), F.col("_len")).alias("_prefix"), "_len")
    )
    best = (
        cand.join(codes, "_prefix")
        .groupBy("_rid")
        .agg(F.max_by("_basin", "_len").alias("_basin"))
    )
    return (
        records.join(best, records["record_id"] == best["_rid"], "left")
        .withColumn("basin", F.coalesce(F.col("_basin"), F.lit("Other")))
        .drop("_rid", "_basin")
    )


def catalog_reservoirs(stations: DataFrame) -> DataFrame:
    """Telemetry catalog records of storage stations as reservoir rows."""
    s = stations.where((F.col("catalog") == "dwr_telemetry_stations") & (F.col("parameter") == "STORAGE"))
    basin = F.coalesce(F.col("water_district").cast("string"), F.col("division").cast("string"))
    return s.select(
        "record_id",
        F.lit("dwr_cdss").alias("source"),
        "site_id",
        F.col("name").alias("site_name"),
        basin.alias("basin"),
        "latitude",
        "longitude",
        "capacity_af",
        E.title_words(F.col("county")).alias("county"),
        E.text_date(F.col("start_date")).alias("start_date"),
        E.text_date(F.col("end_date")).alias("end_date"),
    )


def catalog_gages(stations: DataFrame) -> DataFrame:
    """State gage catalog records with the cross-link to the federal gage."""
    s = stations.where(
        (F.col("catalog") == "dwr_gage_stations") & F.col("site_id").isNotNull() & (F.col("site_id") != "")
    )
    return s.select(
        "record_id",
        F.lit("dwr_cdss").alias("source"),
        "site_id",
        F.col("name").alias("site_name"),
        "usgs_site_no",
        "latitude",
        "longitude",
        "county",
        E.text_date(F.col("start_date")).alias("start_date"),
        E.text_date(F.col("end_date")).alias("end_date"),
    )


def catalog_snow(stations: DataFrame, basin_codes: DataFrame) -> DataFrame:
    """Snow catalog records of the SNTL and SNOW networks as station rows."""
    net = F.create_map(*[x for kv in SNOW_NETWORK_SOURCES.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    s = stations.where(
        (F.col("catalog") == "awdb_stations")
        & F.col("station_triplet").isNotNull()
        & F.col("network").isin(list(SNOW_NETWORK_SOURCES))
    )
    s = assign_basin(s, basin_codes)
    return s.select(
        "record_id",
        F.try_element_at(net, F.col("network")).alias("source"),
        F.col("station_triplet").alias("site_id"),
        F.col("site_id").alias("station_id"),
        F.col("name").alias("site_name"),
        "basin",
        "network",
        "huc",
        "elevation_ft",
        "latitude",
        "longitude",
        "county",
        E.text_date(F.col("start_date")).alias("begin_date"),
        E.text_date(F.col("end_date")).alias("end_date"),
    )


def snow_station_basins(stations: DataFrame, basin_codes: DataFrame) -> DataFrame:
    """``site_id`` (station triplet) to basin, first catalog record per triplet."""
    s = stations.where((F.col("catalog") == "awdb_stations") & F.col("station_triplet").isNotNull())
    s = assign_basin(s, basin_codes)
    return s.groupBy(F.col("station_triplet").alias("site_id")).agg(F.min_by("basin", "record_id").alias("basin"))


def catalog_climate(stations: DataFrame) -> DataFrame:
    """Climate catalog records keyed by station number; records without one drop."""
    s = stations.where((F.col("catalog") == "climate_stations") & F.col("station_num").isNotNull())
    return s.select(
        "record_id",
        F.col("station_num").cast("string").alias("site_id"),
        F.col("name").alias("site_name"),
        "network",
        F.col("site_id").alias("site_id_network"),
        "division",
        "water_district",
        "county",
        "latitude",
        "longitude",
        E.text_date(F.col("start_date")).alias("start_date"),
        E.text_date(F.col("end_date")).alias("end_date"),
    )


def clean_name(name: F.Column) -> F.Column:
    """Unescape entities, collapse white space, trim; a lone ; & or - becomes empty."""
    trimmed = E.strip_space(E.collapse_space(E.html_unescape(name)))
    return F.when(trimmed.isin(";", "&", "-"), F.lit("")).otherwise(trimmed)


def clean_network(network: F.Column) -> F.Column:
    """Trimmed; a known network in any casing gets its canonical spelling."""
    trimmed = E.strip_space(network)
    out = trimmed
    for canonical in reversed(CLIMATE_NETWORKS):
        out = F.when(F.lower(trimmed) == canonical.lower(), F.lit(canonical)).otherwise(out)
    return out


def clean_labels(climate_rows: DataFrame) -> DataFrame:
    """Catalog climate rows with cleaned ``site_name`` and ``network``."""
    return climate_rows.withColumn("site_name", clean_name(F.col("site_name"))).withColumn(
        "network", clean_network(F.col("network"))
    )


def _non_empty(name: str) -> F.Column:
    return F.when(F.col(name).isNotNull() & (F.col(name) != ""), F.col(name))


def collapse_segments(clean_climate_rows: DataFrame) -> DataFrame:
    """One row per climate station from its catalog segments.

    Widest period of record; the first non-empty name and network id in
    record order; other attributes from the first record.
    """
    first = F.struct("network", "division", "water_district", "county", "latitude", "longitude")
    agg = clean_climate_rows.groupBy("site_id").agg(
        F.min_by(_non_empty("site_name"), F.when(_non_empty("site_name").isNotNull(), F.col("record_id"))).alias(
            "site_name"
        ),
        F.min_by(first, "record_id").alias("f"),
        F.min_by(
            _non_empty("site_id_network"), F.when(_non_empty("site_id_network").isNotNull(), F.col("record_id"))
        ).alias("site_id_network"),
        F.min("start_date").alias("start_date"),
        F.max("end_date").alias("end_date"),
    )
    return agg.select(
        "site_id",
        "site_name",
        "f.network",
        "site_id_network",
        "f.division",
        "f.water_district",
        "f.county",
        "f.latitude",
        "f.longitude",
        "start_date",
        "end_date",
    )


def active_stations(collapsed: DataFrame, since: str = "2024-01-01") -> DataFrame:
    """Stations whose end date is on or after ``since``; no end date is inactive."""
    return collapsed.where(F.col("end_date").isNotNull() & (F.col("end_date") >= F.lit(since).cast("date")))


def balanced_sample(active: DataFrame, k: int = 8) -> DataFrame:
    """Up to ``k`` stations per network, dealt round-robin across divisions.

    ``turn`` is a station's position within its (network, division) by
    site_id; stations are dealt by (turn, division, nulls last) and the
    first ``k`` kept. The rank filter is planned as a window group limit,
    so only ``k`` rows per network survive each task before the shuffle.
    """
    by_div = Window.partitionBy("network", "division").orderBy("site_id")
    dealt = active.withColumn("turn", F.row_number().over(by_div))
    by_net = Window.partitionBy("network").orderBy(F.col("turn"), F.col("division").asc_nulls_last(), "site_id")
    ranked = dealt.withColumn("rank", F.row_number().over(by_net)).where(F.col("rank") <= k)
    return ranked.select(
        "network", "division", "site_id", F.col("turn").cast("int"), F.col("rank").cast("int")
    )


MERGED_COLUMNS = [
    ("domain", T.StringType()),
    ("source", T.StringType()),
    ("site_id", T.StringType()),
    ("site_name", T.StringType()),
    ("basin", T.StringType()),
    ("network", T.StringType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
    ("county", T.StringType()),
    ("start_date", T.DateType()),
    ("end_date", T.DateType()),
]


def merge_stations(inputs: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """Union station lists; the first row per (source, site_id) wins.

    ``inputs`` lists ``(domain, rows, order_column)`` in priority order; an
    earlier input beats a later one, and within one input the smaller
    ``order_column`` wins. Missing columns are null.
    """
    parts = []
    for priority, (domain, rows, order_col) in enumerate(inputs):
        cols = []
        for name, dtype in MERGED_COLUMNS:
            if name == "domain":
                cols.append(F.lit(domain).alias("domain"))
            elif name in rows.columns:
                cols.append(F.col(name).cast(dtype).alias(name))
            else:
                cols.append(F.lit(None).cast(dtype).alias(name))
        numeric = isinstance(rows.schema[order_col].dataType, (T.LongType, T.IntegerType))
        order = F.struct(
            F.lit(priority).alias("p"),
            (F.col(order_col).cast("bigint") if numeric else F.lit(None).cast("bigint")).alias("n"),
            (F.lit(None).cast("string") if numeric else F.col(order_col).cast("string")).alias("k"),
        )
        parts.append(rows.select(*cols, order.alias("_order")))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    names = [n for n, _ in MERGED_COLUMNS]
    payload = F.struct(*[F.col(n) for n in names if n not in ("source", "site_id")])
    merged = (
        union.where(F.col("site_id").isNotNull())
        .groupBy("source", "site_id")
        .agg(F.min_by(payload, F.struct(F.col("_order.p"), F.col("_order.n"), F.col("_order.k"))).alias("w"))
    )
    return merged.select(*[(F.col(n) if n in ("source", "site_id") else F.col(f"w.{n}")).alias(n) for n in names])


def station_inputs(stations: DataFrame, basin_codes: DataFrame) -> list[tuple[str, DataFrame, str]]:
    """The four catalogs in merge priority order."""
    climate = collapse_segments(clean_labels(catalog_climate(stations))).withColumn("source", F.lit("cdss_climate"))
    snow = catalog_snow(stations, basin_codes).withColumnRenamed("begin_date", "start_date")
    return [
        ("reservoir", catalog_reservoirs(stations), "record_id"),
        ("streamflow", catalog_gages(stations), "record_id"),
        ("snowpack", snow, "record_id"),
        ("climate", climate, "site_id"),
    ]


def refresh_metadata(stations: DataFrame) -> DataFrame:
    """Refresh reservoir seed metadata from the latest telemetry catalog record.

    The seed is the first storage record per site; its name, location,
    county and dates are overwritten by the latest record (any parameter)
    of the same site, even with blanks. No rows are added or removed.
    """
    seed = catalog_reservoirs(stations).groupBy("site_id").agg(
        F.min_by(F.struct("site_name", "latitude", "longitude", "county", "start_date", "end_date"), "record_id").alias(
            "s"
        )
    )
    tele = stations.where((F.col("catalog") == "dwr_telemetry_stations") & F.col("site_id").isNotNull())
    latest = tele.groupBy("site_id").agg(
        F.max_by(
            F.struct(
                F.col("name").alias("site_name"),
                "latitude",
                "longitude",
                E.title_words(F.col("county")).alias("county"),
                E.text_date(F.col("start_date")).alias("start_date"),
                E.text_date(F.col("end_date")).alias("end_date"),
            ),
            "record_id",
        ).alias("c")
    )
    j = seed.join(latest, "site_id", "left")
    hit = F.col("c").isNotNull()
    fields = ["site_name", "latitude", "longitude", "county", "start_date", "end_date"]
    return j.select(
        "site_id",
        *[F.when(hit, F.col(f"c.{f}")).otherwise(F.col(f"s.{f}")).alias(f) for f in fields],
        hit.alias("refreshed"),
    )


RISE_ITEMS_SCHEMA = T.ArrayType(
    T.StructType(
        [
            T.StructField("id", T.StringType()),
            T.StructField("attributes", T.StructType([T.StructField("parameterName", T.StringType())])),
        ]
    )
)


def catalog_items(stations: DataFrame) -> DataFrame:
    """Per federal location record and variable, the first numeric catalog item id."""
    params = F.create_map(*[x for kv in RISE_PARAMETERS.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    s = stations.where(F.col("catalog") == "rise_locations").select(
        "record_id", "site_id", F.when(F.col("rise_items").rlike(r"^\s*\["), F.from_json("rise_items", RISE_ITEMS_SCHEMA)).alias("items")
    )
    items = s.select("record_id", "site_id", F.posexplode("items").alias("pos", "item"))
    items = items.select(
        "record_id",
        "site_id",
        "pos",
        F.try_element_at(params, F.col("item.attributes.parameterName")).alias("variable"),
        F.regexp_extract(F.col("item.id"), r"/catalog-item/(\d+)", 1).alias("digits"),
    ).where(F.col("variable").isNotNull() & F.col("digits").try_cast("bigint").isNotNull())
    return items.groupBy("record_id", "site_id", "variable").agg(
        F.min_by(F.col("digits").try_cast("bigint"), "pos").alias("item_id")
    )


# Reference SQL (DuckDB) over the landed tables.
BASIN_OF_RECORD_CTE = """
basin_of_record AS (
    SELECT s.record_id, s.huc, s.station_triplet,
           coalesce((SELECT arg_max(b.basin, length(b.huc_prefix)) FROM basin_codes b
                     WHERE starts_with(s.huc, b.huc_prefix)), 'Other') AS basin
    FROM stations s WHERE s.catalog = 'awdb_stations'
),
snow_basins AS (
    SELECT station_triplet AS site_id, arg_min(basin, record_id) AS basin
    FROM basin_of_record WHERE station_triplet IS NOT NULL GROUP BY station_triplet
)
"""

ASSIGN_BASIN_SQL = "WITH " + BASIN_OF_RECORD_CTE + "SELECT record_id, huc, basin FROM basin_of_record"

CATALOG_RESERVOIRS_SQL = """
SELECT record_id, 'dwr_cdss' AS source, site_id, name AS site_name,
       coalesce(CAST(water_district AS VARCHAR), CAST(division AS VARCHAR)) AS basin,
       latitude, longitude, capacity_af,
       nullif(array_to_string(list_transform(
           regexp_extract_all(lower(trim(county)), '([^ \\-'']+|[ \\-'']+)'),
           lambda t: upper(substr(t, 1, 1)) || substr(t, 2)), ''), '') AS county,
       TRY_CAST(substr(start_date, 1, 10) AS DATE) AS start_date,
       TRY_CAST(substr(end_date, 1, 10) AS DATE) AS end_date
FROM stations WHERE catalog = 'dwr_telemetry_stations' AND parameter = 'STORAGE'
"""

CATALOG_GAGES_SQL = """
SELECT record_id, 'dwr_cdss' AS source, site_id, name AS site_name, usgs_site_no, latitude, longitude, county,
       TRY_CAST(substr(start_date, 1, 10) AS DATE) AS start_date,
       TRY_CAST(substr(end_date, 1, 10) AS DATE) AS end_date
FROM stations WHERE catalog = 'dwr_gage_stations' AND site_id IS NOT NULL AND site_id <> ''
"""

CATALOG_SNOW_SQL = (
    "WITH "
    + BASIN_OF_RECORD_CTE
    + """
SELECT s.record_id, CASE s.network WHEN 'SNTL' THEN 'nrcs_snotel' ELSE 'nrcs_snowcourse' END AS source,
       s.station_triplet AS site_id, s.site_id AS station_id, s.name AS site_name, b.basin, s.network, s.huc,
       s.elevation_ft, s.latitude, s.longitude, s.county,
       TRY_CAST(substr(s.start_date, 1, 10) AS DATE) AS begin_date,
       TRY_CAST(substr(s.end_date, 1, 10) AS DATE) AS end_date
FROM stations s JOIN basin_of_record b USING (record_id)
WHERE s.catalog = 'awdb_stations' AND s.station_triplet IS NOT NULL AND s.network IN ('SNTL', 'SNOW')
"""
)

CATALOG_CLIMATE_SQL = """
SELECT record_id, CAST(station_num AS VARCHAR) AS site_id, name AS site_name, network, site_id AS site_id_network,
       division, water_district, county, latitude, longitude,
       TRY_CAST(substr(start_date, 1, 10) AS DATE) AS start_date,
       TRY_CAST(substr(end_date, 1, 10) AS DATE) AS end_date
FROM stations WHERE catalog = 'climate_stations' AND station_num IS NOT NULL
"""

CATALOG_ITEMS_SQL = """
SELECT record_id, site_id, variable, arg_min(item_id, pos) AS item_id FROM (
    SELECT record_id, site_id, i.pos,
           CASE json_extract_string(i.item, '$.attributes.parameterName')
                WHEN 'Lake/Reservoir Storage' THEN 'storage_af'
                WHEN 'Lake/Reservoir Elevation' THEN 'elevation_ft'
                WHEN 'Lake/Reservoir Release - Total' THEN 'release_cfs' END AS variable,
           TRY_CAST(regexp_extract(json_extract_string(i.item, '$.id'), '/catalog-item/([0-9]+)', 1) AS BIGINT)
               AS item_id
    FROM (
        SELECT record_id, site_id,
               unnest(CAST(json_extract(TRY_CAST(rise_items AS JSON), '$[*]') AS JSON[])) AS item,
               unnest(range(1, CAST(json_array_length(TRY_CAST(rise_items AS JSON)) AS BIGINT) + 1)) AS pos
        FROM stations
        WHERE catalog = 'rise_locations' AND json_type(TRY_CAST(rise_items AS JSON)) = 'ARRAY'
    ) i
) WHERE variable IS NOT NULL AND item_id IS NOT NULL
GROUP BY record_id, site_id, variable
"""


_TITLE_COUNTY_SQL = """nullif(array_to_string(list_transform(
           regexp_extract_all(lower(trim({c})), '([^ \\-'']+|[ \\-'']+)'),
           lambda t: upper(substr(t, 1, 1)) || substr(t, 2)), ''), '')"""

REFRESH_METADATA_SQL = f"""
WITH res AS (
    SELECT record_id, site_id, name, latitude, longitude, {_TITLE_COUNTY_SQL.format(c="county")} AS county,
           TRY_CAST(substr(start_date, 1, 10) AS DATE) AS start_date,
           TRY_CAST(substr(end_date, 1, 10) AS DATE) AS end_date, parameter
    FROM stations WHERE catalog = 'dwr_telemetry_stations'
),
seed AS (
    SELECT site_id, arg_min_null(name, record_id) AS site_name, arg_min_null(latitude, record_id) AS latitude,
           arg_min_null(longitude, record_id) AS longitude, arg_min_null(county, record_id) AS county,
           arg_min_null(start_date, record_id) AS start_date, arg_min_null(end_date, record_id) AS end_date
    FROM res WHERE parameter = 'STORAGE' GROUP BY site_id
),
latest AS (
    SELECT site_id, arg_max_null(name, record_id) AS site_name, arg_max_null(latitude, record_id) AS latitude,
           arg_max_null(longitude, record_id) AS longitude, arg_max_null(county, record_id) AS county,
           arg_max_null(start_date, record_id) AS start_date, arg_max_null(end_date, record_id) AS end_date
    FROM res WHERE site_id IS NOT NULL GROUP BY site_id
)
SELECT s.site_id,
       CASE WHEN l.site_id IS NOT NULL THEN l.site_name ELSE s.site_name END AS site_name,
       CASE WHEN l.site_id IS NOT NULL THEN l.latitude ELSE s.latitude END AS latitude,
       CASE WHEN l.site_id IS NOT NULL THEN l.longitude ELSE s.longitude END AS longitude,
       CASE WHEN l.site_id IS NOT NULL THEN l.county ELSE s.county END AS county,
       CASE WHEN l.site_id IS NOT NULL THEN l.start_date ELSE s.start_date END AS start_date,
       CASE WHEN l.site_id IS NOT NULL THEN l.end_date ELSE s.end_date END AS end_date,
       l.site_id IS NOT NULL AS refreshed
FROM seed s LEFT JOIN latest l ON s.site_id = l.site_id
"""

_WS = E.WHITE_SPACE
_UNESCAPED_SQL = (
    "CASE WHEN {c} IS NULL THEN NULL ELSE "
    "array_to_string(list_transform("
    "regexp_extract_all({c}, '(&#[0-9]{1,7};|&#[xX][0-9a-fA-F]{1,6};|&(?:amp|lt|gt|quot);|[^&]+|&)', 1), "
    "lambda t: CASE "
    "WHEN regexp_full_match(t, '&#[0-9]{1,7};') "
    "AND TRY_CAST(substr(t, 3, length(t) - 3) AS BIGINT) BETWEEN 1 AND 1114111 "
    "THEN chr(CAST(substr(t, 3, length(t) - 3) AS INTEGER)) "
    "WHEN regexp_full_match(t, '&#[xX][0-9a-fA-F]{1,6};') "
    "AND TRY_CAST('0x' || substr(t, 4, length(t) - 4) AS BIGINT) BETWEEN 1 AND 1114111 "
    "THEN chr(CAST('0x' || substr(t, 4, length(t) - 4) AS INTEGER)) "
    "WHEN t = '&amp;' THEN '&' WHEN t = '&lt;' THEN '<' WHEN t = '&gt;' THEN '>' "
    "WHEN t = '&quot;' THEN '\"' "
    "ELSE t END), '') END"
)
_SPACED_SQL = (
    "regexp_replace(regexp_replace(" + _UNESCAPED_SQL + ", '" + _WS + "+', ' ', 'g'), '^" + _WS + "+|" + _WS
    + "+$', '', 'g')"
)
_CLEAN_NAME_SQL = "CASE WHEN " + _SPACED_SQL + " IN (';', '&', '-') THEN '' ELSE " + _SPACED_SQL + " END"
_TRIMMED_SQL = "regexp_replace({c}, '^" + _WS + "+|" + _WS + "+$', '', 'g')"
_CLEAN_NETWORK_SQL = (
    "CASE lower(" + _TRIMMED_SQL + ") WHEN 'coop' THEN 'COOP' WHEN 'agnet' THEN 'AgNet' "
    "WHEN 'rainwatch' THEN 'RainWatch' WHEN 'districtnet' THEN 'DistrictNet' ELSE " + _TRIMMED_SQL + " END"
)

CLIMATE_CTES = f"""
climate_clean AS (
    SELECT record_id, CAST(station_num AS VARCHAR) AS site_id, {_CLEAN_NAME_SQL.replace("{c}", "name")} AS site_name,
           {_CLEAN_NETWORK_SQL.replace("{c}", "network")} AS network, site_id AS site_id_network, division,
           water_district, county, latitude, longitude,
           TRY_CAST(substr(start_date, 1, 10) AS DATE) AS start_date,
           TRY_CAST(substr(end_date, 1, 10) AS DATE) AS end_date
    FROM stations WHERE catalog = 'climate_stations' AND station_num IS NOT NULL
),
collapsed AS (
    SELECT site_id,
           arg_min(site_name, record_id) FILTER (WHERE site_name IS NOT NULL AND site_name <> '') AS site_name,
           arg_min_null(network, record_id) AS network,
           arg_min(site_id_network, record_id) FILTER (WHERE site_id_network IS NOT NULL AND site_id_network <> '')
               AS site_id_network,
           arg_min_null(division, record_id) AS division, arg_min_null(water_district, record_id) AS water_district,
           arg_min_null(county, record_id) AS county, arg_min_null(latitude, record_id) AS latitude,
           arg_min_null(longitude, record_id) AS longitude, min(start_date) AS start_date, max(end_date) AS end_date
    FROM climate_clean GROUP BY site_id
),
active AS (SELECT * FROM collapsed WHERE end_date IS NOT NULL AND end_date >= DATE '2024-01-01'),
dealt AS (SELECT *, row_number() OVER (PARTITION BY network, division ORDER BY site_id) AS turn FROM active),
sample AS (
    SELECT network, division, site_id, CAST(turn AS INTEGER) AS turn, CAST(rnk AS INTEGER) AS rank FROM (
        SELECT *, row_number() OVER (PARTITION BY network ORDER BY turn, division NULLS LAST, site_id) AS rnk
        FROM dealt
    ) WHERE rnk <= 8
)
"""
_COLLAPSED_COLUMNS = ("site_id, site_name, network, site_id_network, division, water_district, county, latitude, "
                      "longitude, start_date, end_date")

CLEAN_LABELS_SQL = "WITH " + CLIMATE_CTES + "SELECT record_id, site_name, network FROM climate_clean"
COLLAPSE_SEGMENTS_SQL = "WITH " + CLIMATE_CTES + f"SELECT {_COLLAPSED_COLUMNS} FROM collapsed"
ACTIVE_STATIONS_SQL = "WITH " + CLIMATE_CTES + f"SELECT {_COLLAPSED_COLUMNS} FROM active"
BALANCED_SAMPLE_SQL = "WITH " + CLIMATE_CTES + "SELECT * FROM sample"
BUILD_STATION_SEED_SQL = (
    "WITH " + CLIMATE_CTES + "SELECT 'cdss_climate' AS source, "
    + ", ".join(f"c.{c.strip()}" for c in _COLLAPSED_COLUMNS.split(","))
    + " FROM collapsed c JOIN sample s ON c.site_id = s.site_id"
)

MERGED_STATIONS_CTES = CLIMATE_CTES + "," + BASIN_OF_RECORD_CTE + f""",
station_union AS (
    SELECT 'reservoir' AS domain, 'dwr_cdss' AS source, site_id, name AS site_name,
           coalesce(CAST(water_district AS VARCHAR), CAST(division AS VARCHAR)) AS basin, NULL::VARCHAR AS network,
           latitude, longitude, {_TITLE_COUNTY_SQL.replace("{c}", "county")} AS county,
           TRY_CAST(substr(start_date, 1, 10) AS DATE) AS start_date,
           TRY_CAST(substr(end_date, 1, 10) AS DATE) AS end_date, 0 AS p, record_id AS n, NULL::VARCHAR AS k
    FROM stations WHERE catalog = 'dwr_telemetry_stations' AND parameter = 'STORAGE'
    UNION ALL
    SELECT 'streamflow', 'dwr_cdss', site_id, name, NULL, NULL, latitude, longitude, county,
           TRY_CAST(substr(start_date, 1, 10) AS DATE), TRY_CAST(substr(end_date, 1, 10) AS DATE), 1, record_id, NULL
    FROM stations WHERE catalog = 'dwr_gage_stations' AND site_id IS NOT NULL AND site_id <> ''
    UNION ALL
    SELECT 'snowpack', CASE s.network WHEN 'SNTL' THEN 'nrcs_snotel' ELSE 'nrcs_snowcourse' END, s.station_triplet,
           s.name, b.basin, s.network, s.latitude, s.longitude, s.county,
           TRY_CAST(substr(s.start_date, 1, 10) AS DATE), TRY_CAST(substr(s.end_date, 1, 10) AS DATE), 2,
           s.record_id, NULL
    FROM stations s JOIN basin_of_record b USING (record_id)
    WHERE s.catalog = 'awdb_stations' AND s.station_triplet IS NOT NULL AND s.network IN ('SNTL', 'SNOW')
    UNION ALL
    SELECT 'climate', 'cdss_climate', site_id, site_name, NULL, network, latitude, longitude, county, start_date,
           end_date, 3, NULL, site_id
    FROM collapsed
),
merged AS (
    SELECT domain, source, site_id, site_name, basin, network, latitude, longitude, county, start_date, end_date
    FROM (
        SELECT *, row_number() OVER (PARTITION BY source, site_id ORDER BY p, n, k) AS rn
        FROM station_union WHERE site_id IS NOT NULL
    ) WHERE rn = 1
)
"""
MERGE_STATIONS_SQL = "WITH " + MERGED_STATIONS_CTES + "SELECT * FROM merged"
