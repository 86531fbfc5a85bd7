"""Landed API responses to per-extract observation rows.

Each body is parsed once into a VARIANT (``try_parse_json``: an unreadable
body becomes null and is left to quarantine) and the source's records are
pulled out with declared types by path. A VARIANT has a size limit, so a very
long body is cut into parts first: small responses of the same form, each with
some of its records. Flattening is row-local, so parsing parallelises per
payload with no shuffle, and the body column is dropped right after
flattening so it never crosses the network. The only exchange is the
per-payload de-duplication of (site, day, variable).

Output rows of every parser (``INGEST_COLUMNS``)::

    payload_id, source, site_id, site_name, datetime, variable, value,
    unit, qa_flag, concept

Parsers keep the rows the contract would reject (for example a null day)
so that quarantine can see them; entries the source format defines as
"no row" (unknown codes, dateless snow values, absent feature fields) are
dropped here.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellspring.functions import expressions as E
from wellspring.functions.joins import bounded_broadcast

INGEST_COLUMNS = [
    "payload_id",
    "source",
    "site_id",
    "site_name",
    "datetime",
    "variable",
    "value",
    "unit",
    "qa_flag",
    "concept",
]

# Source record types, as declared variant casts.
TELEMETRY_ITEM = (
    "array<struct<abbrev:string, parameter:string, measDate:string, measDateTime:string, measValue:variant,"
    " flagA:string, flagB:string>>"
)
SURFACE_WATER_ITEM = (
    "array<struct<abbrev:string, measType:string, measDate:string, measDateTime:string, value:variant,"
    " flagA:string, flagB:string, flagC:string, flagD:string>>"
)
CLIMATE_ITEM = (
    "array<struct<stationNum:variant, measType:string, measDate:string, measDateTime:string, value:variant,"
    " measUnit:string, flagA:string, flagB:string, flagC:string, flagD:string>>"
)
WATERML_SERIES = (
    "array<struct<sourceInfo:struct<siteName:string, siteCode:array<struct<value:string>>>,"
    " variable:struct<variableCode:array<struct<value:string>>, noDataValue:double>,"
    " values:array<struct<value:array<struct<value:string, qualifiers:array<string>, dateTime:string>>>>>>"
)
SNOW_STATIONS = (
    "array<struct<stationTriplet:string, data:array<struct<stationElement:struct<elementCode:string>,"
    " values:array<struct<date:string, collectionDate:string, value:variant, qcFlag:string, qaFlag:string>>>>>>"
)

# Where each source keeps its list of records, for "empty response" checks.
RECORD_LIST_PATH = {
    ("reservoir", "dwr_cdss"): "$.ResultList",
    ("reservoir", "reclamation_rise"): "$.data",
    ("reservoir", "northern_water"): "$.features",
    ("streamflow", "usgs_nwis"): "$.value.timeSeries",
    ("streamflow", "dwr_cdss"): "$.ResultList",
    ("snowpack", "nrcs_snotel"): "$",
    ("snowpack", "nrcs_snowcourse"): "$",
    ("climate", "cdss_climate"): "$.ResultList",
}
SITE_CATALOG_SOURCE = "usgs_site_catalog"


#: Longest body, in bytes, that is parsed as a whole.
WHOLE_BODY_BYTES = 16 << 20
#: Records in a part of a longer body.
PART_RECORDS = 1000


def _parts(records: Column, wrap: Callable[[Column], Column]) -> Column:
    """A list of records as several VARIANTs, each wrapped like a response of its own."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(records), F.lit(1)), F.lit(PART_RECORDS))
    return F.transform(starts, lambda i: F.to_variant_object(wrap(F.slice(records, i, F.lit(PART_RECORDS)))))


def _all_parts(items: Column, parts_of: Callable[[Column], Column]) -> Column:
    """The parts of every item in turn; an item without a list has none."""
    return F.flatten(F.filter(F.transform(items, parts_of), lambda parts: parts.isNotNull()))


def _record_list_parts(name: str) -> Callable[[Column], Column]:
    return lambda body: _parts(F.from_json(body, f"{name} array<variant>")[name], lambda part: F.struct(part.alias(name)))


def _snow_parts(body: Column) -> Column:
    element = "struct<stationElement:variant, values:array<variant>>"
    stations = F.from_json(body, f"array<struct<stationTriplet:variant, data:array<{element}>>>")

    def of_element(station: Column, el: Column) -> Column:
        data = lambda part: F.array(F.struct(el["stationElement"].alias("stationElement"), part.alias("values")))
        return _parts(el["values"], lambda part: F.array(F.struct(station["stationTriplet"].alias("stationTriplet"), data(part).alias("data"))))

    parts = _all_parts(stations, lambda station: _all_parts(station["data"], lambda el: of_element(station, el)))
    return F.when(F.ltrim(body).startswith("["), parts)  # a lone object is no list of stations


def _waterml_parts(body: Column) -> Column:
    series = "struct<sourceInfo:variant, variable:variant, values:array<struct<value:array<variant>>>>"
    all_series = F.from_json(body, f"value struct<timeSeries:array<{series}>>")["value"]["timeSeries"]

    def of_block(one: Column, block: Column) -> Column:
        values = lambda part: F.array(F.struct(part.alias("value"))).alias("values")
        same = [one[name].alias(name) for name in ("sourceInfo", "variable")]
        wrap = lambda part: F.struct(F.struct(F.array(F.struct(*same, values(part))).alias("timeSeries")).alias("value"))
        return _parts(block["value"], wrap)

    return _all_parts(all_series, lambda one: _all_parts(one["values"], lambda block: of_block(one, block)))


#: How a long body of each source is cut.
BODY_PARTS: dict[tuple[str, str], Callable[[Column], Column]] = {
    ("reservoir", "dwr_cdss"): _record_list_parts("ResultList"),
    ("reservoir", "reclamation_rise"): _record_list_parts("data"),
    ("reservoir", "northern_water"): _record_list_parts("features"),
    ("streamflow", "usgs_nwis"): _waterml_parts,
    ("streamflow", "dwr_cdss"): _record_list_parts("ResultList"),
    ("snowpack", "nrcs_snotel"): _snow_parts,
    ("snowpack", "nrcs_snowcourse"): _snow_parts,
    ("climate", "cdss_climate"): _record_list_parts("ResultList"),
}


def is_long(body: Column) -> Column:
    return F.octet_length(body) > WHOLE_BODY_BYTES


def is_readable(body: Column) -> Column:
    """Whether a long body is valid JSON: its keys or items can be counted to the end."""
    return F.json_object_keys(body).isNotNull() | F.json_array_length(body).isNotNull()


def whole_body(body: Column) -> Column:
    """A body as one VARIANT; null if it is unreadable or too long."""
    return F.when(~is_long(body), F.try_parse_json(body))


def body_parts(domain: Column, source: Column, body: Column) -> Column:
    """The parts of a long and readable body, in the order of its records; null for any other."""
    parts = F.lit(None).cast("array<variant>")
    for (d, s), cut in BODY_PARTS.items():
        parts = F.when((domain == d) & (source == s), cut(body)).otherwise(parts)
    return F.when(is_long(body) & is_readable(body), parts)


def documents(parsed: DataFrame) -> DataFrame:
    """One row per part of each parsed payload: ``v``, and its number ``piece``."""
    each = F.posexplode(F.coalesce("parts", F.array("v"))).alias("piece", "part")
    return parsed.select("*", each).drop("v", "parts").withColumnRenamed("part", "v")


def landed(payloads: DataFrame) -> DataFrame:
    """Payloads with http 200 and a body, each parsed once: a variant ``v``, or several in ``parts``."""
    with_body = payloads.where((F.col("http_status") == 200) & F.col("body").isNotNull())
    return with_body.withColumns({"v": whole_body(F.col("body")), "parts": body_parts(F.col("domain"), F.col("source"), F.col("body"))})


def record_count(v: Column, path: str) -> Column:
    """Number of records at ``path`` of a parsed body (null when not an array)."""
    return F.size(F.try_variant_get(v, path, "array<variant>"))


def _number(v: Column) -> Column:
    """A variant scalar as a double: JSON numbers and numeric text; NaN and
    anything unreadable become null."""
    d = F.try_variant_get(v, "$", "double")
    return F.when(F.isnan(d), F.lit(None).cast("double")).otherwise(d)


def _is_json_number(v: Column) -> Column:
    t = F.schema_of_variant(v)
    return t.startswith("DECIMAL") | t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def _explode_list(df: DataFrame, path: str, item_type: str) -> DataFrame:
    return df.select(
        "*", F.posexplode(F.try_variant_get(F.col("v"), path, item_type)).alias("pos", "it")
    ).drop("v", "body")


def _telemetry(p: DataFrame) -> DataFrame:
    it = _explode_list(p, "$.ResultList", TELEMETRY_ITEM)
    when = F.coalesce(F.col("it.measDateTime"), F.col("it.measDate"))
    return it.select(
        "payload_id", "domain", "source",
        F.col("it.abbrev").alias("site_id"),
        F.lit(None).cast("string").alias("site_name"),
        F.col("it.parameter").alias("code"),
        E.utc_instant(when).alias("instant"),
        F.try_variant_get(F.col("it.measValue"), "$", "double").alias("raw_value"),
        F.lit(None).cast("string").alias("reported_unit"),
        F.array(F.col("it.flagA"), F.col("it.flagB")).alias("flags"),
        F.array("piece", "pos").alias("pos"),
    )


def _jsonapi(p: DataFrame) -> DataFrame:
    it = p.select("*", F.posexplode(F.try_variant_get(F.col("v"), "$.data", "array<variant>")).alias("pos", "item"))
    attrs = F.coalesce(F.try_variant_get(F.col("item"), "$.attributes", "variant"), F.col("item"))
    it = it.withColumn("a", attrs)
    when = F.coalesce(F.try_variant_get(F.col("a"), "$.dateTime", "string"),
                      F.try_variant_get(F.col("a"), "$.datetime", "string"))
    value = F.coalesce(_number(F.try_variant_get(F.col("a"), "$.result", "variant")),
                       _number(F.try_variant_get(F.col("a"), "$.value", "variant")))
    return it.select(
        "payload_id", "domain", "source", "site_id",
        F.lit(None).cast("string").alias("site_name"),
        F.col("parameter").alias("code"),
        E.utc_instant(when).alias("instant"),
        value.alias("raw_value"),
        F.lit(None).cast("string").alias("reported_unit"),
        F.array(F.try_variant_get(F.col("a"), "$.flag", "string")).alias("flags"),
        F.array("piece", "pos").alias("pos"),
    )


# Measure fields of the feature service, each a source code.
FEATURE_MEASURES = ["STORAGE_AF", "ELEV_FT"]


def _features(p: DataFrame) -> DataFrame:
    it = p.select(
        "*",
        F.posexplode(F.try_variant_get(F.col("v"), "$.features", "array<struct<attributes:map<string,variant>>>"))
        .alias("pos", "f"),
    ).withColumn("attrs", F.col("f.attributes"))
    date = F.try_element_at(F.col("attrs"), F.lit("DATE"))
    date_text = F.try_variant_get(date, "$", "string")
    instant = F.when(_is_json_number(date), E.epoch_millis(F.try_variant_get(date, "$", "bigint"))).otherwise(
        E.utc_instant(date_text)
    )
    measures = F.array(*[F.lit(m) for m in FEATURE_MEASURES])
    present = F.filter(measures, lambda m: F.array_contains(F.map_keys(F.col("attrs")), m))
    it = it.withColumn("code", F.explode(present))
    return it.select(
        "payload_id", "domain", "source",
        F.try_variant_get(F.try_element_at(F.col("attrs"), F.lit("STATION_ID")), "$", "string").alias("site_id"),
        F.try_variant_get(F.try_element_at(F.col("attrs"), F.lit("NAME")), "$", "string").alias("site_name"),
        "code",
        instant.alias("instant"),
        _number(F.try_element_at(F.col("attrs"), F.col("code"))).alias("raw_value"),
        F.lit(None).cast("string").alias("reported_unit"),
        F.array().cast("array<string>").alias("flags"),
        F.array("piece", "pos").alias("pos"),
    )


def _waterml(p: DataFrame) -> DataFrame:
    ts = p.select(
        "*", F.posexplode(F.try_variant_get(F.col("v"), "$.value.timeSeries", WATERML_SERIES)).alias("spos", "ts")
    ).drop("v", "body")
    ts = ts.select(
        "payload_id", "domain", "source", "piece", "spos",
        F.get(F.col("ts.sourceInfo.siteCode"), 0)["value"].alias("site_id"),
        F.col("ts.sourceInfo.siteName").alias("site_name"),
        F.get(F.col("ts.variable.variableCode"), 0)["value"].alias("code"),
        F.col("ts.variable.noDataValue").alias("no_data"),
        F.col("ts.values").alias("vals"),
    )
    blocks = ts.select("*", F.posexplode("vals").alias("bpos", "blk")).drop("vals")
    pts = blocks.select("*", F.posexplode("blk.value").alias("vpos", "pt")).drop("blk")
    num = F.col("pt.value").try_cast("double")
    num = F.when(F.isnan(num) | (num == F.col("no_data")), F.lit(None).cast("double")).otherwise(num)
    return pts.select(
        "payload_id", "domain", "source", "site_id", "site_name", "code",
        E.utc_instant(F.col("pt.dateTime")).alias("instant"),
        num.alias("raw_value"),
        F.lit(None).cast("string").alias("reported_unit"),
        F.col("pt.qualifiers").alias("flags"),
        F.array("piece", "spos", "bpos", "vpos").alias("pos"),
    )


def _surface_water(p: DataFrame) -> DataFrame:
    it = _explode_list(p, "$.ResultList", SURFACE_WATER_ITEM)
    value = F.try_variant_get(F.col("it.value"), "$", "double")
    value = F.when(value < 0, F.lit(None).cast("double")).otherwise(value)
    return it.select(
        "payload_id", "domain", "source",
        F.col("it.abbrev").alias("site_id"),
        F.lit(None).cast("string").alias("site_name"),
        F.col("it.measType").alias("code"),
        E.utc_instant(F.col("it.measDate")).alias("instant"),
        value.alias("raw_value"),
        F.lit(None).cast("string").alias("reported_unit"),
        F.array("it.flagA", "it.flagB", "it.flagC", "it.flagD").alias("flags"),
        F.array("piece", "pos").alias("pos"),
    )


def _snow(p: DataFrame, course: bool) -> DataFrame:
    st = p.select(
        "*", F.posexplode(F.try_variant_get(F.col("v"), "$", SNOW_STATIONS)).alias("spos", "st")
    ).drop("v", "body")
    el = st.select("*", F.posexplode("st.data").alias("epos", "el"))
    vals = el.select("*", F.posexplode("el.values").alias("vpos", "x"))
    day_text = F.coalesce(F.col("x.collectionDate"), F.col("x.date")) if course else F.col("x.date")
    vals = vals.where(day_text.isNotNull())
    return vals.select(
        "payload_id", "domain", "source",
        F.col("st.stationTriplet").alias("site_id"),
        F.lit(None).cast("string").alias("site_name"),
        F.col("el.stationElement.elementCode").alias("code"),
        E.utc_instant(day_text).alias("instant"),
        _number(F.col("x.value")).alias("raw_value"),
        F.lit(None).cast("string").alias("reported_unit"),
        F.array("x.qcFlag", "x.qaFlag").alias("flags"),
        F.array("piece", "spos", "epos", "vpos").alias("pos"),
        E.text_date(day_text).alias("_day"),
    )


def _climate(p: DataFrame) -> DataFrame:
    it = _explode_list(p, "$.ResultList", CLIMATE_ITEM)
    value = F.when(_is_json_number(F.col("it.value")), F.try_variant_get(F.col("it.value"), "$", "double"))
    return it.select(
        "payload_id", "domain", "source",
        F.try_variant_get(F.col("it.stationNum"), "$", "bigint").cast("string").alias("site_id"),
        F.lit(None).cast("string").alias("site_name"),
        F.col("it.measType").alias("code"),
        E.utc_instant(F.col("it.measDate")).alias("instant"),
        value.alias("raw_value"),
        F.col("it.measUnit").alias("reported_unit"),
        F.array("it.flagA", "it.flagB", "it.flagC", "it.flagD").alias("flags"),
        F.array("piece", "pos").alias("pos"),
        E.text_date(F.col("it.measDate")).alias("_day"),
    )


# How each source's bodies are flattened, and whether the vocabulary's
# sentinel and sign policy applies to its values.
Flattener = Callable[[DataFrame], DataFrame]
PARSERS: dict[tuple[str, str], tuple[Flattener, bool]] = {
    ("reservoir", "dwr_cdss"): (_telemetry, False),
    ("reservoir", "reclamation_rise"): (_jsonapi, False),
    ("reservoir", "northern_water"): (_features, False),
    ("streamflow", "usgs_nwis"): (_waterml, False),
    ("streamflow", "dwr_cdss"): (_surface_water, False),
    ("snowpack", "nrcs_snotel"): (lambda p: _snow(p, course=False), True),
    ("snowpack", "nrcs_snowcourse"): (lambda p: _snow(p, course=True), True),
    ("climate", "cdss_climate"): (_climate, True),
}


def flatten(parsed: DataFrame, domain: str, source: str, flattener: Flattener | None = None) -> DataFrame:
    """Raw rows of one (domain, source) from parsed payloads (see ``landed``)."""
    fn = flattener or PARSERS[(domain, source)][0]
    rows = fn(documents(parsed.where((F.col("domain") == domain) & (F.col("source") == source))))
    if "_day" not in rows.columns:
        rows = rows.withColumn("_day", E.utc_date(F.col("instant")))
    return rows.withColumnRenamed("_day", "datetime")


def harmonize_rows(rows: DataFrame, vocab: DataFrame, apply_policy) -> DataFrame:
    """Map codes through the vocabulary (unknown codes drop), clean values,
    join flags, then keep one row per (payload, site, day, variable): the
    latest instant, then the later position.

    ``apply_policy`` (a bool or a boolean column) says whether the
    vocabulary's sentinel and sign policy applies to a row's value. The
    vocabulary is matched on (domain, source, code) and broadcast.
    """
    v = bounded_broadcast(
        vocab.groupBy("domain", "source", "code").agg(
            F.min("variable").alias("variable"),
            F.min("unit").alias("vocab_unit"),
            F.min("concept").alias("concept"),
            F.min("negative_ok").alias("negative_ok"),
            F.min("sentinel_max").alias("sentinel_max"),
        )
    )
    policy = apply_policy if isinstance(apply_policy, Column) else F.lit(bool(apply_policy))
    j = rows.withColumn("_policy", policy).join(v, ["domain", "source", "code"])
    cleaned = E.clean_value(F.col("raw_value"), F.col("sentinel_max"), F.col("negative_ok"))
    plain = F.when(F.isnan("raw_value"), F.lit(None).cast("double")).otherwise(F.col("raw_value"))
    j = j.select(
        "payload_id", "domain", "source", "site_id", "site_name", "datetime", "variable",
        F.when(F.col("_policy"), cleaned).otherwise(plain).alias("value"),
        F.coalesce(F.col("reported_unit"), F.col("vocab_unit")).alias("unit"),
        E.join_flags(F.col("flags")).alias("qa_flag"),
        "concept", "instant", "pos",
    )
    payload = F.struct("site_name", "value", "unit", "qa_flag", "concept")
    return (
        j.groupBy("payload_id", "domain", "source", "site_id", "datetime", "variable")
        .agg(F.max_by(payload, F.struct("instant", "pos")).alias("w"))
        .select("payload_id", "domain", "source", "site_id", "w.site_name", "datetime", "variable",
                "w.value", "w.unit", "w.qa_flag", "w.concept")
    )


_RAW_COLUMNS = ["payload_id", "domain", "source", "site_id", "site_name", "code", "instant", "datetime", "raw_value",
                "reported_unit", "flags", "pos"]


def ingest(payloads: DataFrame, vocab: DataFrame, domain: str, source: str,
           flattener: Flattener | None = None, apply_policy: bool | None = None) -> DataFrame:
    """Per-extract daily observations of one source from its landed payloads."""
    if apply_policy is None:
        apply_policy = PARSERS.get((domain, source), (None, False))[1]
    parsed = landed(payloads.where((F.col("domain") == domain) & (F.col("source") == source)))
    rows = flatten(parsed, domain, source, flattener)
    return harmonize_rows(rows, vocab, apply_policy).select(*INGEST_COLUMNS)


def ingest_all(payloads: DataFrame, vocab: DataFrame,
               extra: dict[tuple[str, str], tuple[Flattener, bool]] | None = None) -> DataFrame:
    """Per-extract rows of every known source (plus ``extra`` user sources),
    with ``domain`` added; the site catalog source is not observations."""
    parsed = landed(payloads.where(F.col("source") != SITE_CATALOG_SOURCE))
    return ingest_parsed(parsed, vocab, extra)


def ingest_parsed(parsed: DataFrame, vocab: DataFrame,
                  extra: dict[tuple[str, str], tuple[Flattener, bool]] | None = None) -> DataFrame:
    """``ingest_all`` over payloads already parsed (variant column ``v``,
    http 200 with a body)."""
    parsers = dict(PARSERS)
    parsers.update(extra or {})
    raw = None
    for (domain, source), (fn, policy) in parsers.items():
        part = flatten(parsed, domain, source, fn).select(*_RAW_COLUMNS).withColumn("_apply", F.lit(policy))
        raw = part if raw is None else raw.unionByName(part)
    return harmonize_rows(raw, vocab, F.col("_apply"))


# Reference SQL (DuckDB) over the landed tables registered as views. Each
# parser's records are unnested with the JSON functions, then mapped,
# cleaned and de-duplicated per payload by the shared tail below.
def _instant_ms_sql(text: str) -> str:
    return f"""CASE WHEN regexp_full_match({text}, '-?[0-9]+') THEN TRY_CAST({text} AS BIGINT)
        WHEN regexp_matches({text}, '(Z|[+-][0-9]{{2}}:?[0-9]{{2}})$') THEN epoch_ms(TRY_CAST({text} AS TIMESTAMPTZ))
        ELSE epoch_ms(TRY_CAST({text} AS TIMESTAMP)) END"""


def _landed_sql(domain: str, source: str) -> str:
    return f"""landed_payloads AS (
    SELECT * FROM payloads
    WHERE domain = '{domain}' AND source = '{source}' AND http_status = 200 AND body IS NOT NULL
      AND json_valid(body)
)"""


_TAIL_SQL = """,
vocab3 AS (
    SELECT domain, source, code, min(variable) AS variable, min(unit) AS vocab_unit, min(concept) AS concept,
           min(negative_ok) AS negative_ok, min(sentinel_max) AS sentinel_max
    FROM code_vocabulary GROUP BY domain, source, code
),
cleaned AS (
    SELECT r.payload_id, r.source, r.site_id, r.site_name, r.datetime, v.variable,
           CASE WHEN r.raw_value IS NULL OR isnan(r.raw_value) THEN NULL
                WHEN {policy} AND v.sentinel_max IS NOT NULL AND r.raw_value <= v.sentinel_max THEN NULL
                WHEN {policy} AND r.raw_value < 0 AND NOT v.negative_ok THEN NULL
                ELSE r.raw_value END AS value,
           coalesce(r.reported_unit, v.vocab_unit) AS unit,
           nullif(array_to_string(list_filter(r.flags, lambda x: x IS NOT NULL AND x <> '' AND x <> 'None'), ' '), '')
               AS qa_flag,
           v.concept, r.instant_ms, r.pos
    FROM raw r JOIN vocab3 v ON r.domain = v.domain AND r.source = v.source AND r.code = v.code
)
SELECT payload_id, source, site_id, site_name, datetime, variable, value, unit, qa_flag, concept FROM (
    SELECT *, row_number() OVER (PARTITION BY payload_id, site_id, datetime, variable
                                 ORDER BY instant_ms DESC NULLS LAST, pos DESC) AS rn
    FROM cleaned
) WHERE rn = 1
"""


def _parser_sql(domain: str, source: str, raw_sql: str, policy: bool) -> str:
    return "WITH " + _landed_sql(domain, source) + ",\n" + raw_sql + _TAIL_SQL.format(
        policy="true" if policy else "false"
    )


INGEST_TELEMETRY_SQL = _parser_sql("reservoir", "dwr_cdss", f"""items AS (
    SELECT payload_id, domain, source, unnest(json_extract(body, '$.ResultList[*]')) AS it,
           unnest(range(CAST(json_array_length(body, '$.ResultList') AS BIGINT))) AS pos
    FROM landed_payloads WHERE json_type(body) = 'OBJECT'
),
raw0 AS (
    SELECT payload_id, domain, source, it->>'abbrev' AS site_id, NULL::VARCHAR AS site_name,
           it->>'parameter' AS code,
           {_instant_ms_sql("coalesce(it->>'measDateTime', it->>'measDate')")} AS instant_ms,
           TRY_CAST(it->>'measValue' AS DOUBLE) AS raw_value, NULL::VARCHAR AS reported_unit,
           [it->>'flagA', it->>'flagB'] AS flags, [pos] AS pos
    FROM items
),
raw AS (SELECT *, epoch_ms(instant_ms)::DATE AS datetime FROM raw0)""", False)

INGEST_SURFACE_WATER_SQL = _parser_sql("streamflow", "dwr_cdss", f"""items AS (
    SELECT payload_id, domain, source, unnest(json_extract(body, '$.ResultList[*]')) AS it,
           unnest(range(CAST(json_array_length(body, '$.ResultList') AS BIGINT))) AS pos
    FROM landed_payloads WHERE json_type(body) = 'OBJECT'
),
raw0 AS (
    SELECT payload_id, domain, source, it->>'abbrev' AS site_id, NULL::VARCHAR AS site_name,
           it->>'measType' AS code, {_instant_ms_sql("it->>'measDate'")} AS instant_ms,
           CASE WHEN TRY_CAST(it->>'value' AS DOUBLE) < 0 THEN NULL ELSE TRY_CAST(it->>'value' AS DOUBLE) END
               AS raw_value,
           NULL::VARCHAR AS reported_unit,
           [it->>'flagA', it->>'flagB', it->>'flagC', it->>'flagD'] AS flags, [pos] AS pos
    FROM items
),
raw AS (SELECT *, epoch_ms(instant_ms)::DATE AS datetime FROM raw0)""", False)

INGEST_CLIMATE_SQL = _parser_sql("climate", "cdss_climate", f"""items AS (
    SELECT payload_id, domain, source, unnest(json_extract(body, '$.ResultList[*]')) AS it,
           unnest(range(CAST(json_array_length(body, '$.ResultList') AS BIGINT))) AS pos
    FROM landed_payloads WHERE json_type(body) = 'OBJECT'
),
raw AS (
    SELECT payload_id, domain, source, CAST(TRY_CAST(it->>'stationNum' AS BIGINT) AS VARCHAR) AS site_id,
           NULL::VARCHAR AS site_name, it->>'measType' AS code, {_instant_ms_sql("it->>'measDate'")} AS instant_ms,
           TRY_CAST(substr(it->>'measDate', 1, 10) AS DATE) AS datetime,
           CASE WHEN json_type(it->'value') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
                THEN TRY_CAST(it->>'value' AS DOUBLE) END AS raw_value,
           it->>'measUnit' AS reported_unit,
           [it->>'flagA', it->>'flagB', it->>'flagC', it->>'flagD'] AS flags, [pos] AS pos
    FROM items
)""", True)

INGEST_JSONAPI_SQL = _parser_sql("reservoir", "reclamation_rise", f"""items AS (
    SELECT payload_id, domain, source, site_id, parameter, unnest(json_extract(body, '$.data[*]')) AS item,
           unnest(range(CAST(json_array_length(body, '$.data') AS BIGINT))) AS pos
    FROM landed_payloads WHERE json_type(body) = 'OBJECT'
),
attrs AS (SELECT *, coalesce(item->'attributes', item) AS a FROM items),
raw0 AS (
    SELECT payload_id, domain, source, site_id, NULL::VARCHAR AS site_name, parameter AS code,
           {_instant_ms_sql("coalesce(a->>'dateTime', a->>'datetime')")} AS instant_ms,
           coalesce(TRY_CAST(a->>'result' AS DOUBLE), TRY_CAST(a->>'value' AS DOUBLE)) AS raw_value,
           NULL::VARCHAR AS reported_unit, [a->>'flag'] AS flags, [pos] AS pos
    FROM attrs
),
raw AS (SELECT *, epoch_ms(instant_ms)::DATE AS datetime FROM raw0)""", False)


def _snow_sql(source: str, course: bool) -> str:
    day = "coalesce(x->>'collectionDate', x->>'date')" if course else "x->>'date'"
    return _parser_sql("snowpack", source, f"""stations_json AS (
    SELECT payload_id, domain, source, unnest(json_extract(body, '$[*]')) AS st,
           unnest(range(CAST(json_array_length(body) AS BIGINT))) AS spos
    FROM landed_payloads WHERE json_type(body) = 'ARRAY'
),
elements AS (
    SELECT payload_id, domain, source, spos, st->>'stationTriplet' AS site_id,
           unnest(json_extract(st, '$.data[*]')) AS el,
           unnest(range(CAST(coalesce(json_array_length(st, '$.data'), 0) AS BIGINT))) AS epos
    FROM stations_json
),
vals AS (
    SELECT payload_id, domain, source, spos, epos, site_id, el->'stationElement'->>'elementCode' AS code,
           unnest(json_extract(el, '$.values[*]')) AS x,
           unnest(range(CAST(coalesce(json_array_length(el, '$.values'), 0) AS BIGINT))) AS vpos
    FROM elements
),
raw AS (
    SELECT payload_id, domain, source, site_id, NULL::VARCHAR AS site_name, code,
           {_instant_ms_sql(day)} AS instant_ms, TRY_CAST(substr({day}, 1, 10) AS DATE) AS datetime,
           TRY_CAST(x->>'value' AS DOUBLE) AS raw_value, NULL::VARCHAR AS reported_unit,
           [x->>'qcFlag', x->>'qaFlag'] AS flags, [spos, epos, vpos] AS pos
    FROM vals WHERE {day} IS NOT NULL
)""", True)


INGEST_SNOW_DAILY_SQL = _snow_sql("nrcs_snotel", course=False)
INGEST_SNOW_COURSE_SQL = _snow_sql("nrcs_snowcourse", course=True)

INGEST_WATERML_SQL = _parser_sql("streamflow", "usgs_nwis", f"""series AS (
    SELECT payload_id, domain, source, unnest(json_extract(body, '$.value.timeSeries[*]')) AS ts,
           unnest(range(CAST(coalesce(json_array_length(body, '$.value.timeSeries'), 0) AS BIGINT))) AS spos
    FROM landed_payloads WHERE json_type(body) = 'OBJECT'
),
blocks AS (
    SELECT payload_id, domain, source, spos,
           ts->'sourceInfo'->'siteCode'->0->>'value' AS site_id, ts->'sourceInfo'->>'siteName' AS site_name,
           ts->'variable'->'variableCode'->0->>'value' AS code,
           TRY_CAST(ts->'variable'->>'noDataValue' AS DOUBLE) AS no_data,
           unnest(json_extract(ts, '$.values[*]')) AS blk,
           unnest(range(CAST(coalesce(json_array_length(ts, '$.values'), 0) AS BIGINT))) AS bpos
    FROM series
),
points AS (
    SELECT *, unnest(json_extract(blk, '$.value[*]')) AS pt,
           unnest(range(CAST(coalesce(json_array_length(blk, '$.value'), 0) AS BIGINT))) AS vpos
    FROM blocks
),
raw0 AS (
    SELECT payload_id, domain, source, site_id, site_name, code,
           {_instant_ms_sql("pt->>'dateTime'")} AS instant_ms,
           CASE WHEN TRY_CAST(pt->>'value' AS DOUBLE) = no_data THEN NULL
                ELSE TRY_CAST(pt->>'value' AS DOUBLE) END AS raw_value,
           NULL::VARCHAR AS reported_unit,
           CAST(json_extract_string(pt, '$.qualifiers[*]') AS VARCHAR[]) AS flags, [spos, bpos, vpos] AS pos
    FROM points
),
raw AS (SELECT *, epoch_ms(instant_ms)::DATE AS datetime FROM raw0)""", False)

INGEST_FEATURES_SQL = _parser_sql("reservoir", "northern_water", f"""features AS (
    SELECT payload_id, domain, source, unnest(json_extract(body, '$.features[*]')) AS f,
           unnest(range(CAST(coalesce(json_array_length(body, '$.features'), 0) AS BIGINT))) AS pos
    FROM landed_payloads WHERE json_type(body) = 'OBJECT'
),
measures AS (
    SELECT *, unnest(list_filter(['STORAGE_AF', 'ELEV_FT'],
                                 lambda m: list_contains(json_keys(f->'attributes'), m))) AS code
    FROM features
),
raw0 AS (
    SELECT payload_id, domain, source, f->'attributes'->>'STATION_ID' AS site_id,
           f->'attributes'->>'NAME' AS site_name, code,
           CASE WHEN json_type(f->'attributes'->'DATE') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN TRY_CAST(f->'attributes'->>'DATE' AS BIGINT)
                ELSE {_instant_ms_sql("(f->'attributes'->>'DATE')")} END AS instant_ms,
           TRY_CAST(json_extract_string(f->'attributes', '$.' || code) AS DOUBLE) AS raw_value,
           NULL::VARCHAR AS reported_unit, []::VARCHAR[] AS flags, [pos] AS pos
    FROM measures
),
raw AS (SELECT *, epoch_ms(instant_ms)::DATE AS datetime FROM raw0)""", False)

# Every parser's rows, with the payload's domain.
PAYLOAD_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{domain}' AS domain, * FROM ({sql})"
    for domain, sql in [
        ("reservoir", INGEST_TELEMETRY_SQL),
        ("reservoir", INGEST_JSONAPI_SQL),
        ("reservoir", INGEST_FEATURES_SQL),
        ("streamflow", INGEST_WATERML_SQL),
        ("streamflow", INGEST_SURFACE_WATER_SQL),
        ("snowpack", INGEST_SNOW_DAILY_SQL),
        ("snowpack", INGEST_SNOW_COURSE_SQL),
        ("climate", INGEST_CLIMATE_SQL),
    ]
)
