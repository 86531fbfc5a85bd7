"""Tab-separated (RDB) site catalogs delivered as response bodies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SITE_CATALOG_SOURCE = "usgs_site_catalog"


def catalog_rdb(payloads: DataFrame) -> DataFrame:
    """Gage rows from RDB catalog bodies, site numbers kept as text.

    Per body (one row, no shuffle): lines starting with '#' and empty lines
    are skipped, the first remaining line is the header and the next the
    column types; each further line is split on tabs and read by header
    name. Optional columns that are absent or empty give nulls. A site
    repeated within one body keeps its first line.
    """
    p = payloads.where(
        (F.col("source") == SITE_CATALOG_SOURCE) & (F.col("http_status") == 200) & F.col("body").isNotNull()
    )
    lines = F.filter(
        F.transform(F.split("body", "\n"), lambda ln: F.regexp_replace(ln, "\r$", "")),
        lambda ln: (ln != "") & ~ln.startswith("#"),
    )
    p = p.select("payload_id", lines.alias("lines"))
    p = p.select("payload_id", F.split(F.get("lines", 0), "\t").alias("header"),
                 F.slice("lines", F.lit(3), F.size("lines")).alias("data"))
    rows = p.select("payload_id", "header", F.posexplode("data").alias("pos", "line"))
    rec = rows.select("payload_id", "pos", "header", F.split("line", "\t").alias("fields"))

    def field(name: str) -> F.Column:
        idx = F.array_position(F.col("header"), name)
        raw = F.when(idx > 0, F.get(F.col("fields"), (idx - 1).cast("int")))
        return F.nullif(raw, F.lit(""))

    rec = rec.select(
        "payload_id",
        "pos",
        field("site_no").alias("site_no"),
        field("station_nm").alias("station_nm"),
        field("dec_lat_va").try_cast("double").alias("latitude"),
        field("dec_long_va").try_cast("double").alias("longitude"),
        field("alt_va").try_cast("double").alias("elevation_ft"),
    ).where(F.col("site_no").isNotNull())
    first = rec.groupBy("payload_id", "site_no").agg(
        F.min_by(F.struct("station_nm", "latitude", "longitude", "elevation_ft"), "pos").alias("f")
    )
    return first.select("payload_id", "site_no", "f.station_nm", "f.latitude", "f.longitude", "f.elevation_ft")


# Reference SQL (DuckDB) over the landed tables registered as views.
CATALOG_RDB_SQL = """
WITH bodies AS (
    SELECT payload_id,
           list_filter(list_transform(string_split(body, chr(10)), lambda l: regexp_replace(l, '\\r$', '')),
                       lambda l: l <> '' AND NOT starts_with(l, '#')) AS lines
    FROM payloads WHERE source = 'usgs_site_catalog' AND http_status = 200 AND body IS NOT NULL
),
split AS (
    SELECT payload_id, string_split(lines[1], chr(9)) AS header, unnest(lines[3:]) AS line,
           unnest(range(greatest(len(lines) - 2, 0))) AS pos
    FROM bodies
),
fields AS (SELECT payload_id, header, pos, string_split(line, chr(9)) AS f FROM split),
rec AS (
    SELECT payload_id, pos,
           nullif(CASE WHEN list_position(header, 'site_no') > 0 THEN f[list_position(header, 'site_no')] END, '')
               AS site_no,
           nullif(CASE WHEN list_position(header, 'station_nm') > 0 THEN f[list_position(header, 'station_nm')] END, '')
               AS station_nm,
           TRY_CAST(nullif(CASE WHEN list_position(header, 'dec_lat_va') > 0
                                THEN f[list_position(header, 'dec_lat_va')] END, '') AS DOUBLE) AS latitude,
           TRY_CAST(nullif(CASE WHEN list_position(header, 'dec_long_va') > 0
                                THEN f[list_position(header, 'dec_long_va')] END, '') AS DOUBLE) AS longitude,
           TRY_CAST(nullif(CASE WHEN list_position(header, 'alt_va') > 0
                                THEN f[list_position(header, 'alt_va')] END, '') AS DOUBLE) AS elevation_ft
    FROM fields
)
SELECT payload_id, site_no, arg_min_null(station_nm, pos) AS station_nm, arg_min_null(latitude, pos) AS latitude,
       arg_min_null(longitude, pos) AS longitude, arg_min_null(elevation_ft, pos) AS elevation_ft
FROM rec WHERE site_no IS NOT NULL GROUP BY payload_id, site_no
"""
