"""Refresh planning: which extracts to request, which have landed, and the
seed dimensions built from catalogs (reservoir locations, mirror gages)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellspring.functions.joins import bounded_broadcast
from wellspring.operators import stations as ST

# Parameters requested per source: one extract per station and entry.
TELEMETRY_PARAMETERS = ["STORAGE", "ELEV"]
NWIS_PARAMETERS = "00060,00065"
SURFACE_WATER_PARAMETER = "DISCHRG"
SNOTEL_PARAMETERS = "WTEQ,SNWD,PREC"
SNOW_COURSE_PARAMETERS = "WTEQ,SNWD"
CLIMATE_MEASURES = [
    "MaxTemp", "MeanTemp", "MinTemp", "Precip", "Snow", "SnowDepth", "SnowSWE", "Evap", "Solar", "VP", "Wind",
    "FrostDate",
]


def _requests(stations: DataFrame, basin_codes: DataFrame) -> DataFrame:
    """(domain, source, site_id, parameter) of every expected extract."""
    tele = stations.where(
        (F.col("catalog") == "dwr_telemetry_stations") & F.col("parameter").isin(TELEMETRY_PARAMETERS)
    ).select(F.lit("reservoir").alias("domain"), F.lit("dwr_cdss").alias("source"), "site_id", "parameter")
    rise = ST.catalog_items(stations).select(
        F.lit("reservoir").alias("domain"), F.lit("reclamation_rise").alias("source"), "site_id",
        F.try_element_at(
            F.create_map(*[x for k, v in ST.RISE_PARAMETERS.items() for x in (F.lit(v), F.lit(k))]), F.col("variable")
        ).alias("parameter"),
    )
    features = stations.where(F.col("catalog") == "northern_water_features").select(
        F.lit("reservoir").alias("domain"), F.lit("northern_water").alias("source"), "site_id",
        F.lit(",".join(["STORAGE_AF", "ELEV_FT"])).alias("parameter"),
    )
    nwis = stations.where(F.col("catalog") == "nwis_sites").select(
        F.lit("streamflow").alias("domain"), F.lit("usgs_nwis").alias("source"), "site_id",
        F.lit(NWIS_PARAMETERS).alias("parameter"),
    )
    gages = ST.catalog_gages(stations).select(
        F.lit("streamflow").alias("domain"), "source", "site_id", F.lit(SURFACE_WATER_PARAMETER).alias("parameter")
    )
    snow = ST.catalog_snow(stations, basin_codes).select(
        F.lit("snowpack").alias("domain"), "source", "site_id",
        F.when(F.col("source") == "nrcs_snotel", F.lit(SNOTEL_PARAMETERS))
        .otherwise(F.lit(SNOW_COURSE_PARAMETERS)).alias("parameter"),
    )
    climate = (
        ST.catalog_climate(stations)
        .select("site_id")
        .distinct()
        .select(
            F.lit("climate").alias("domain"), F.lit("cdss_climate").alias("source"), "site_id",
            F.explode(F.array(*[F.lit(m) for m in CLIMATE_MEASURES])).alias("parameter"),
        )
    )
    parts = [tele, rise, features, nwis, gages, snow, climate]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("site_id").isNotNull() & (F.col("site_id") != "")).distinct()


#: Parts of a query string that differ between requests of one source, or are secret.
OWN_PARAMETERS = ["site", "parameter", "startdate", "enddate", "page", "apikey"]


def endpoints_from_landings(payloads: DataFrame) -> DataFrame:
    """How each (domain, source) is asked, as landed most often: ``endpoint`` (URL before the query) and ``flags``, the fixed part of the query."""
    query = F.when(F.instr("url", "?") > 0, F.substring_index("url", "?", -1)).otherwise("")
    fixed = F.filter(F.split(query, "&"), lambda p: (p != "") & ~F.lower(F.substring_index(p, "=", 1)).isin(OWN_PARAMETERS))
    form = F.struct(F.substring_index("url", "?", 1).alias("endpoint"), F.array_join(fixed, "&").alias("flags"))
    counts = payloads.groupBy("domain", "source", form.alias("form")).count()
    return counts.groupBy("domain", "source").agg(F.max_by("form", F.struct("count", "form")).alias("form")).select("domain", "source", "form.*")


def extract_plan(stations: DataFrame, basin_codes: DataFrame, endpoints: DataFrame, since: Column, until: Column) -> DataFrame:
    """Expected extracts with request URL and landing path.

    ``endpoints`` gives ``endpoint`` and ``flags`` per (domain, source); the URL
    adds site, parameter and the days from ``since`` to ``until``. A source without an
    endpoint has no URL. Credentials are left to whoever sends the request. The landing path is
    ``<domain>/<source>/current/<site>__<parameter>.json``.
    """
    r = _requests(stations, basin_codes).join(bounded_broadcast(endpoints), ["domain", "source"], "left")
    url = F.concat(
        F.col("endpoint"), F.lit("?site="), F.url_encode("site_id"), F.lit("&parameter="), F.url_encode("parameter"),
        F.lit("&startDate="), F.date_format(since, "yyyy-MM-dd"), F.lit("&endDate="), F.date_format(until, "yyyy-MM-dd"),
        F.when(F.col("flags") != "", F.concat(F.lit("&"), F.col("flags"))).otherwise(""),
    )
    safe = F.regexp_replace(F.concat_ws("__", "site_id", "parameter"), r"[^A-Za-z0-9._-]+", "_")
    path = F.concat_ws("/", "domain", "source", F.lit("current"), F.concat(safe, F.lit(".json")))
    return r.select("domain", "source", "site_id", "parameter", url.alias("url"), path.alias("landing_path"))


def scan_extracts(plan: DataFrame, payloads: DataFrame) -> DataFrame:
    """Planned extracts that have landed: unplanned landings and missing plans drop out."""
    p = payloads.select("payload_id", "domain", "source", "site_id", "parameter", "page", "landed_at", "http_status")
    return plan.join(p, ["domain", "source", "site_id", "parameter"], "inner").select(
        "domain", "source", "site_id", "parameter", "landing_path", "payload_id", "page", "landed_at", "http_status"
    )


def landed_responses(plan: DataFrame, landing_dir: str) -> DataFrame:
    """The planned extracts that lie in a landing folder, as rows of the payload table.

    The folder is first listed by name and joined to the plan. Only the files that
    this leaves are opened, so others cost nothing and may be unreadable. Their names pass
    through the driver; a plan has one for each station and parameter. A file
    stands for a successful response, landed when it was written.
    """
    spark = plan.sparkSession
    root = landing_dir.rstrip("/")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    relative = F.substring_index("path", "/" + root.rsplit("/", 1)[-1] + "/", -1)
    listed = files.load(root).select("path", relative.alias("landing_path"))
    wanted = listed.join(plan.select("landing_path").distinct(), "landing_path", "left_semi")
    paths = [row["path"] for row in wanted.select("path").toLocalIterator()]
    columns = [F.lit(1).alias("page"), "url", F.col("modificationTime").alias("landed_at"), F.lit(200).alias("http_status"), F.decode("content", "UTF-8").alias("body")]
    opened = (files.load(paths) if paths else files.load(root).limit(0)).withColumn("landing_path", relative)
    return opened.join(bounded_broadcast(plan), "landing_path").select(F.xxhash64("landing_path").alias("payload_id"), "domain", "source", "site_id", "parameter", *columns)


def resolve_locations(stations: DataFrame) -> DataFrame:
    """Reservoir locations from the federal catalog: per location record, the
    item used for it (storage, else elevation, else release), the catalog
    record listed for that parameter, and coordinates and elevation (one
    decimal) from the location record."""
    items = ST.catalog_items(stations)
    rank = F.when(F.col("variable") == "storage_af", 1).when(F.col("variable") == "elevation_ft", 2).otherwise(3)
    chosen = items.groupBy("record_id", "site_id").agg(
        F.min_by(F.struct("variable", "item_id"), rank).alias("c")
    )
    loc = stations.where(F.col("catalog") == "rise_locations").select(
        "record_id", "name", "latitude", "longitude", "elevation_ft",
        F.from_json("rise_items", ST.RISE_ITEMS_SCHEMA).alias("items"),
    )
    params = F.create_map(*[x for kv in ST.RISE_PARAMETERS.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    recs = loc.select("record_id", F.posexplode("items").alias("pos", "it")).select(
        "record_id", "pos",
        F.try_element_at(params, F.col("it.attributes.parameterName")).alias("variable"),
        F.regexp_extract(F.col("it.id"), r"/catalog-record/(\d+)", 1).try_cast("bigint").alias("catalog_record"),
    ).where(F.col("catalog_record").isNotNull() & F.col("variable").isNotNull())
    first_rec = recs.groupBy("record_id", "variable").agg(F.min_by("catalog_record", "pos").alias("catalog_record"))
    j = chosen.select("record_id", "site_id", "c.variable", "c.item_id").join(
        first_rec, ["record_id", "variable"], "left"
    ).join(loc.drop("items"), "record_id")
    return j.select(
        "record_id", "site_id", F.col("name").alias("site_name"), "variable", "item_id", "catalog_record",
        "latitude", "longitude", F.bround("elevation_ft", 1).alias("elevation_ft"),
    )


def build_mirror_seed(stations: DataFrame, site_catalog: DataFrame) -> DataFrame:
    """Stream gage seed: curated federal gages with site-catalog names and
    coordinates, county and period of record, plus the first state mirror
    of each gage, which borrows the gage's elevation, and its name if blank."""
    curated = stations.where(F.col("catalog") == "nwis_sites").groupBy("site_id").agg(
        F.min_by(F.struct("name", "county", "start_date", "end_date", "latitude", "longitude"), "record_id").alias("g")
    )
    site = site_catalog.groupBy("site_no").agg(
        F.max_by(F.struct("station_nm", "latitude", "longitude", "elevation_ft"), "payload_id").alias("s")
    )
    gages = curated.join(site, curated["site_id"] == site["site_no"], "left").select(
        F.lit("usgs_nwis").alias("source"),
        "site_id",
        F.coalesce(F.col("s.station_nm"), F.col("g.name")).alias("site_name"),
        F.col("site_id").alias("usgs_site_no"),
        F.coalesce(F.col("s.latitude"), F.col("g.latitude")).alias("latitude"),
        F.coalesce(F.col("s.longitude"), F.col("g.longitude")).alias("longitude"),
        F.col("s.elevation_ft").alias("elevation_ft"),
        F.col("g.county").alias("county"),
        F.try_to_date(F.substring("g.start_date", 1, 10), "yyyy-MM-dd").alias("start_date"),
        F.try_to_date(F.substring("g.end_date", 1, 10), "yyyy-MM-dd").alias("end_date"),
    )
    mirrors = ST.catalog_gages(stations).where(F.col("usgs_site_no").isNotNull())
    first_mirror = mirrors.groupBy("usgs_site_no").agg(
        F.min_by(F.struct("site_id", "site_name", "latitude", "longitude", "county", "start_date", "end_date"),
                 "site_id").alias("m")
    )
    m = first_mirror.join(
        gages.select(F.col("usgs_site_no"), F.col("site_name").alias("g_name"), F.col("elevation_ft").alias("g_elev")),
        "usgs_site_no",
        "inner",
    )
    blank = F.col("m.site_name").isNull() | (F.trim(F.col("m.site_name")) == "")
    mirror_rows = m.select(
        F.lit("dwr_cdss").alias("source"),
        F.col("m.site_id").alias("site_id"),
        F.when(blank, F.col("g_name")).otherwise(F.col("m.site_name")).alias("site_name"),
        "usgs_site_no",
        F.col("m.latitude").alias("latitude"),
        F.col("m.longitude").alias("longitude"),
        F.col("g_elev").alias("elevation_ft"),
        F.col("m.county").alias("county"),
        F.col("m.start_date").alias("start_date"),
        F.col("m.end_date").alias("end_date"),
    )
    return gages.unionByName(mirror_rows)
