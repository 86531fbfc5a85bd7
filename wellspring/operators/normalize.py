"""From delivered readings to one validated daily observation per key.

Steps, each also exposed on its own:

* ``harmonize_codes`` - source code to canonical variable, unit, concept;
* ``floor_to_day``    - delivered time text to a UTC instant and a day;
* ``null_sentinels``  - sentinel and impossible values to null;
* ``join_flags``      - flag fields to one space-joined quality flag;
* ``conform``         - the canonical observation columns per reading;
* ``latest_per_day``  - the winning reading per series and day;
* ``daily_observations`` - the published table;
* ``validate_contract``  - violation counts of the table contract.

Plan shape: the vocabulary is a fixed lookup of a few dozen rows and is
broadcast (behind a size check), so flattening runs map-side with no
shuffle. The only exchange is the key de-duplication, a hash partial
aggregate (``max_by`` on the ordering struct) that combines map-side
before the shuffle - sub-daily telemetry collapses to one row per day
before any data crosses the network. Filters on ``domain``/``source``
placed above it are pushed through to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from wellspring.functions import expressions as E
from wellspring.functions.joins import bounded_broadcast

OBSERVATION_KEY = ["domain", "source", "site_id", "datetime", "variable"]
OBSERVATION_COLUMNS = [
    "domain",
    "source",
    "vintage",
    "site_id",
    "site_name",
    "datetime",
    "variable",
    "value",
    "unit",
    "qa_flag",
    "concept",
]
# Ordering that decides the winner among readings of one key.
WINNER_ORDER = ["landed_at", "extract_id", "instant", "pos"]


def vocabulary_by_code(vocab: DataFrame) -> DataFrame:
    """One vocabulary row per (source, code); equal rows are copies."""
    return vocab.groupBy("source", "code").agg(
        F.min("domain").alias("v_domain"),
        F.min("variable").alias("v_variable"),
        F.min("unit").alias("v_unit"),
        F.min("concept").alias("v_concept"),
        F.min("negative_ok").alias("v_negative_ok"),
        F.min("sentinel_max").alias("v_sentinel_max"),
    )


def vocabulary_by_variable(vocab: DataFrame) -> DataFrame:
    """One policy row per (source, variable) for readings with unknown codes."""
    return vocab.groupBy(F.col("source").alias("f_source"), F.col("variable").alias("f_variable")).agg(
        F.min_by("unit", "code").alias("f_unit"),
        F.min_by("negative_ok", "code").alias("f_negative_ok"),
        F.min_by("sentinel_max", "code").alias("f_sentinel_max"),
    )


def _harmonized(readings: DataFrame, vocab: DataFrame) -> DataFrame:
    """Readings with canonical variable, unit, concept and cleaning policy.

    Known codes take their vocabulary row; unknown codes with an extract
    variable take that variable and the policy of a row of the same source
    and variable (``has_policy`` false when there is none); others drop.
    """
    by_code = bounded_broadcast(vocabulary_by_code(vocab))
    by_var = bounded_broadcast(vocabulary_by_variable(vocab))
    r = readings.join(
        by_code, (readings["source"] == by_code["source"]) & (readings["code"] == by_code["code"]), "left"
    ).drop(by_code["source"], by_code["code"])
    known = F.col("v_variable").isNotNull()
    r = r.where(known | F.col("extract_variable").isNotNull())
    r = r.join(
        by_var,
        (~known) & (r["source"] == by_var["f_source"]) & (r["extract_variable"] == by_var["f_variable"]),
        "left",
    )
    return (
        r.withColumn("variable", F.when(known, F.col("v_variable")).otherwise(F.col("extract_variable")))
        .withColumn(
            "concept",
            F.when(known, F.col("v_concept")).otherwise(F.concat_ws(".", F.col("domain"), F.col("extract_variable"))),
        )
        .withColumn("vocab_unit", F.when(known, F.col("v_unit")).otherwise(F.col("f_unit")))
        .withColumn("negative_ok", F.when(known, F.col("v_negative_ok")).otherwise(F.col("f_negative_ok")))
        .withColumn("sentinel_max", F.when(known, F.col("v_sentinel_max")).otherwise(F.col("f_sentinel_max")))
        .withColumn("has_policy", known | F.col("f_variable").isNotNull())
    )


def harmonize_codes(readings: DataFrame, vocab: DataFrame) -> DataFrame:
    """Per kept reading: canonical ``variable``, vocabulary ``unit``, ``concept``."""
    return _harmonized(readings, vocab).select(
        "reading_id", "variable", F.col("vocab_unit").alias("unit"), "concept"
    )


def with_day(df: DataFrame) -> DataFrame:
    """Add ``instant`` (UTC) and ``datetime``: local date for climate, else UTC date."""
    instant = E.utc_instant(F.col("observed"))
    return df.withColumn("instant", instant).withColumn(
        "datetime",
        F.when(F.col("domain") == "climate", E.text_date(F.col("observed"))).otherwise(E.utc_date(F.col("instant"))),
    )


def floor_to_day(readings: DataFrame) -> DataFrame:
    """Per reading: its UTC ``instant`` and the ``datetime`` day it belongs to."""
    return with_day(readings.select("reading_id", "domain", "observed")).select("reading_id", "instant", "datetime")


def null_sentinels(readings: DataFrame, vocab: DataFrame) -> DataFrame:
    """Per harmonized reading: the value with sentinels and impossible values nulled."""
    h = _harmonized(readings, vocab)
    return h.select("reading_id", E.clean_value(F.col("value"), F.col("sentinel_max"), F.col("negative_ok")).alias("value"))


def join_flags(readings: DataFrame) -> DataFrame:
    """Per reading: its flags joined into one ``qa_flag``."""
    return readings.select("reading_id", E.join_flags(F.col("flags")).alias("qa_flag"))


def conformed(readings: DataFrame, vocab: DataFrame) -> DataFrame:
    """Conform rows plus the columns that order readings of one key."""
    h = with_day(_harmonized(readings, vocab))
    return h.select(
        "domain",
        "source",
        "vintage",
        "site_id",
        F.trim(F.col("site_name")).alias("site_name"),
        "datetime",
        "variable",
        E.clean_value(F.col("value"), F.col("sentinel_max"), F.col("negative_ok")).alias("value"),
        F.coalesce(F.col("unit"), F.col("vocab_unit")).alias("unit"),
        E.join_flags(F.col("flags")).alias("qa_flag"),
        "concept",
        "reading_id",
        "instant",
        "landed_at",
        "extract_id",
        "pos",
        "has_policy",
    )


def conform(readings: DataFrame, vocab: DataFrame) -> DataFrame:
    """Readings coerced to the canonical observation columns, one row per reading."""
    return conformed(readings, vocab).select(*OBSERVATION_COLUMNS, "reading_id", "instant")


def _winner_order() -> F.Column:
    return F.struct(*[F.col(c) for c in WINNER_ORDER])


def latest_per_day(readings: DataFrame, vocab: DataFrame) -> DataFrame:
    """Winning reading per (domain, source, site_id, datetime, variable).

    The winner has the greatest (landed_at, extract_id, instant, pos); its
    value is kept even when null. ``candidates`` counts the key's readings.
    """
    c = conformed(readings, vocab)
    return (
        c.groupBy(*OBSERVATION_KEY)
        .agg(
            F.max_by(F.struct("reading_id", "value"), _winner_order()).alias("w"),
            F.count(F.lit(1)).alias("candidates"),
        )
        .select(*OBSERVATION_KEY, "w.reading_id", "w.value", "candidates")
    )


def resolve_latest(conformed_rows: DataFrame) -> DataFrame:
    """One observation per key from conformed rows carrying the winner order."""
    payload = F.struct("vintage", "site_name", "value", "unit", "qa_flag", "concept")
    return (
        conformed_rows.groupBy(*OBSERVATION_KEY)
        .agg(F.max_by(payload, _winner_order()).alias("w"))
        .select(
            "domain",
            "source",
            "w.vintage",
            "site_id",
            "w.site_name",
            "datetime",
            "variable",
            "w.value",
            "w.unit",
            "w.qa_flag",
            "w.concept",
        )
    )


def daily_observations(readings: DataFrame, vocab: DataFrame) -> DataFrame:
    """The daily observation table: one row per key, latest reading wins.

    Readings whose code is unknown and whose extract variable has no
    vocabulary policy are dropped.
    """
    c = conformed(readings, vocab).where(F.col("has_policy"))
    return resolve_latest(c)


def validate_contract(observations: DataFrame, vocab: DataFrame) -> DataFrame:
    """Violation counts for the five checks of the observation contract.

    One pass computes the row-level checks and the duplicate count: rows
    are grouped by key (a partial aggregate), with the row checks summed
    per key, then a global sum. Vocabulary sets are broadcast lookups.
    """
    sources = bounded_broadcast(vocab.select(F.col("domain").alias("s_domain"), F.col("source").alias("s_source")).distinct())
    variables = bounded_broadcast(
        vocab.select(F.col("source").alias("vv_source"), F.col("variable").alias("vv_variable")).distinct()
    )
    units = bounded_broadcast(vocab.where(F.col("unit").isNotNull()).select(F.col("unit").alias("u_unit")).distinct())
    o = observations.select(*OBSERVATION_KEY, "vintage", "unit")
    o = (
        o.join(sources, (o["domain"] == sources["s_domain"]) & (o["source"] == sources["s_source"]), "left")
        .join(variables, (o["source"] == variables["vv_source"]) & (o["variable"] == variables["vv_variable"]), "left")
        .join(units, o["unit"] == units["u_unit"], "left")
    )
    missing = (
        F.col("domain").isNull()
        | F.col("source").isNull()
        | F.col("vintage").isNull()
        | F.col("site_id").isNull()
        | F.col("datetime").isNull()
        | F.col("variable").isNull()
    )
    per_key = o.groupBy(*OBSERVATION_KEY).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(missing).alias("missing_required"),
        F.count_if(F.col("s_source").isNull()).alias("unknown_source"),
        F.count_if(F.col("vv_variable").isNull()).alias("unknown_variable"),
        F.count_if(F.col("unit").isNotNull() & F.col("u_unit").isNull()).alias("unknown_unit"),
    )
    totals = per_key.agg(
        F.coalesce(F.sum("missing_required"), F.lit(0)).alias("missing_required"),
        F.coalesce(F.sum("unknown_source"), F.lit(0)).alias("unknown_source"),
        F.coalesce(F.sum("unknown_variable"), F.lit(0)).alias("unknown_variable"),
        F.coalesce(F.sum("unknown_unit"), F.lit(0)).alias("unknown_unit"),
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("duplicate_key"),
    )
    checks = ["missing_required", "unknown_source", "unknown_variable", "unknown_unit", "duplicate_key"]
    stack = "stack(5, " + ", ".join(f"'{c}', cast({c} as bigint)" for c in checks) + ") as (check_name, violations)"
    return totals.selectExpr(stack).withColumn("passed", F.col("violations") == 0)


class ContractViolation(ValueError):
    """Raised when an observation table breaks its contract."""


def observe_contract(observations: DataFrame, vocab: DataFrame, name: str = "observation_contract"):
    """Attach the row-level contract checks to ``observations`` as observed metrics.

    Returns ``(frame, observation)``: writing ``frame`` computes the checks in
    the same pass (no second scan, no shuffle - the vocabulary sets are
    broadcast), and ``observation.get`` then holds the counts. Use it on a
    table built as one aggregate over the key, where ``duplicate_key`` is zero
    by construction; ``validate_contract`` checks arbitrary tables.
    """
    sources = bounded_broadcast(
        vocab.select(F.col("domain").alias("s_domain"), F.col("source").alias("s_source")).distinct()
    )
    variables = bounded_broadcast(
        vocab.select(F.col("source").alias("vv_source"), F.col("variable").alias("vv_variable")).distinct()
    )
    units = bounded_broadcast(vocab.where(F.col("unit").isNotNull()).select(F.col("unit").alias("u_unit")).distinct())
    o = observations
    checked = (
        o.join(sources, (o["domain"] == sources["s_domain"]) & (o["source"] == sources["s_source"]), "left")
        .join(variables, (o["source"] == variables["vv_source"]) & (o["variable"] == variables["vv_variable"]), "left")
        .join(units, o["unit"] == units["u_unit"], "left")
    )
    missing = (
        F.col("domain").isNull()
        | F.col("source").isNull()
        | F.col("vintage").isNull()
        | F.col("site_id").isNull()
        | F.col("datetime").isNull()
        | F.col("variable").isNull()
    )
    observation = Observation(name)
    observed = checked.observe(
        observation,
        F.count_if(missing).alias("missing_required"),
        F.count_if(F.col("s_source").isNull()).alias("unknown_source"),
        F.count_if(F.col("vv_variable").isNull()).alias("unknown_variable"),
        F.count_if(F.col("unit").isNotNull() & F.col("u_unit").isNull()).alias("unknown_unit"),
    )
    return observed.select(*observations.columns), observation


def raise_on_observed(observation) -> None:
    """Raise ``ContractViolation`` if the observed checks found any violation."""
    counts = observation.get
    failed = {k: v for k, v in counts.items() if v}
    if failed:
        detail = ", ".join(f"{k}={v}" for k, v in sorted(failed.items()))
        raise ContractViolation(f"observation contract broken: {detail}")


def assert_valid(observations: DataFrame, vocab: DataFrame) -> None:
    """Raise ``ContractViolation`` listing the failed checks, if any."""
    failed = [r for r in validate_contract(observations, vocab).collect() if not r["passed"]]
    if failed:
        detail = ", ".join(f"{r['check_name']}={r['violations']}" for r in failed)
        raise ContractViolation(f"observation contract broken: {detail}")


# Reference SQL (DuckDB) over the landed tables registered as views under
# their names. The common table expressions below define the conformed
# readings and the daily observation table; other reference queries in the
# package build on them.
OBSERVATION_CTES = """
vocab_code AS (
    SELECT source, code, min(domain) AS v_domain, min(variable) AS v_variable, min(unit) AS v_unit,
           min(concept) AS v_concept, min(negative_ok) AS v_negative_ok, min(sentinel_max) AS v_sentinel_max
    FROM code_vocabulary GROUP BY source, code
),
vocab_var AS (
    SELECT source AS f_source, variable AS f_variable, arg_min_null(unit, code) AS f_unit,
           arg_min_null(negative_ok, code) AS f_negative_ok, arg_min_null(sentinel_max, code) AS f_sentinel_max
    FROM code_vocabulary GROUP BY source, variable
),
harmonized AS (
    SELECT r.*, c.v_variable IS NOT NULL AS known,
           CASE WHEN c.v_variable IS NOT NULL THEN c.v_variable ELSE r.extract_variable END AS h_variable,
           CASE WHEN c.v_variable IS NOT NULL THEN c.v_concept ELSE r.domain || '.' || r.extract_variable END AS h_concept,
           CASE WHEN c.v_variable IS NOT NULL THEN c.v_unit ELSE f.f_unit END AS vocab_unit,
           CASE WHEN c.v_variable IS NOT NULL THEN c.v_negative_ok ELSE f.f_negative_ok END AS negative_ok,
           CASE WHEN c.v_variable IS NOT NULL THEN c.v_sentinel_max ELSE f.f_sentinel_max END AS sentinel_max,
           (c.v_variable IS NOT NULL OR f.f_variable IS NOT NULL) AS has_policy,
           CASE WHEN regexp_full_match(r.observed, '-?[0-9]+') THEN TRY_CAST(r.observed AS BIGINT)
                WHEN regexp_matches(r.observed, '(Z|[+-][0-9]{2}:?[0-9]{2})$')
                     THEN epoch_ms(TRY_CAST(r.observed AS TIMESTAMPTZ))
                ELSE epoch_ms(TRY_CAST(r.observed AS TIMESTAMP)) END AS instant_ms
    FROM readings r
    LEFT JOIN vocab_code c ON r.source = c.source AND r.code = c.code
    LEFT JOIN vocab_var f ON c.v_variable IS NULL AND r.source = f.f_source AND r.extract_variable = f.f_variable
    WHERE c.v_variable IS NOT NULL OR r.extract_variable IS NOT NULL
),
conformed AS (
    SELECT domain, source, vintage, site_id, trim(site_name) AS site_name,
           CASE WHEN domain = 'climate' THEN TRY_CAST(substr(observed, 1, 10) AS DATE)
                ELSE epoch_ms(instant_ms)::DATE END AS datetime,
           h_variable AS variable,
           CASE WHEN value IS NULL OR isnan(value) THEN NULL
                WHEN sentinel_max IS NOT NULL AND value <= sentinel_max THEN NULL
                WHEN value < 0 AND NOT negative_ok THEN NULL
                ELSE value END AS value,
           coalesce(unit, vocab_unit) AS unit,
           nullif(array_to_string(list_filter(flags, lambda x: x IS NOT NULL AND x <> '' AND x <> 'None'), ' '), '')
               AS qa_flag,
           h_concept AS concept, reading_id, instant_ms, landed_at, extract_id, pos, has_policy
    FROM harmonized
),
observations AS (
    SELECT domain, source, vintage, site_id, site_name, datetime, variable, value, unit, qa_flag, concept
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY domain, source, site_id, datetime, variable
            ORDER BY landed_at DESC, extract_id DESC, instant_ms DESC NULLS LAST, pos DESC) AS rn
        FROM conformed WHERE has_policy
    ) WHERE rn = 1
)
"""

DAILY_OBSERVATIONS_SQL = "WITH " + OBSERVATION_CTES + "SELECT * FROM observations"

LATEST_PER_DAY_SQL = (
    "WITH "
    + OBSERVATION_CTES
    + """
SELECT domain, source, site_id, datetime, variable, reading_id, value, candidates FROM (
    SELECT *, row_number() OVER w AS rn, count(*) OVER (PARTITION BY domain, source, site_id, datetime, variable)
           AS candidates
    FROM conformed
    WINDOW w AS (PARTITION BY domain, source, site_id, datetime, variable
                 ORDER BY landed_at DESC, extract_id DESC, instant_ms DESC NULLS LAST, pos DESC)
) WHERE rn = 1
"""
)

HARMONIZE_CODES_SQL = (
    "WITH " + OBSERVATION_CTES + "SELECT reading_id, h_variable AS variable, vocab_unit AS unit, h_concept AS concept "
    "FROM harmonized"
)

NULL_SENTINELS_SQL = "WITH " + OBSERVATION_CTES + "SELECT reading_id, value FROM conformed"

JOIN_FLAGS_SQL = """
SELECT reading_id,
       nullif(array_to_string(list_filter(flags, lambda x: x IS NOT NULL AND x <> '' AND x <> 'None'), ' '), '')
           AS qa_flag
FROM readings
"""

FLOOR_TO_DAY_SQL = """
SELECT reading_id,
       make_timestamp(instant_ms * 1000) AS instant,
       CASE WHEN domain = 'climate' THEN TRY_CAST(substr(observed, 1, 10) AS DATE)
            ELSE epoch_ms(instant_ms)::DATE END AS datetime
FROM (
    SELECT reading_id, domain, observed,
           CASE WHEN regexp_full_match(observed, '-?[0-9]+') THEN TRY_CAST(observed AS BIGINT)
                WHEN regexp_matches(observed, '(Z|[+-][0-9]{2}:?[0-9]{2})$')
                     THEN epoch_ms(TRY_CAST(observed AS TIMESTAMPTZ))
                ELSE epoch_ms(TRY_CAST(observed AS TIMESTAMP)) END AS instant_ms
    FROM readings
)
"""

VALIDATE_CONTRACT_SQL = (
    "WITH "
    + OBSERVATION_CTES
    + """,
checked AS (
    SELECT c.*,
           (domain IS NULL OR source IS NULL OR vintage IS NULL OR site_id IS NULL OR datetime IS NULL
            OR variable IS NULL) AS bad_required,
           NOT EXISTS (SELECT 1 FROM code_vocabulary v WHERE v.domain = c.domain AND v.source = c.source) AS bad_source,
           NOT EXISTS (SELECT 1 FROM code_vocabulary v WHERE v.source = c.source AND v.variable = c.variable)
               AS bad_variable,
           (c.unit IS NOT NULL AND NOT EXISTS (SELECT 1 FROM code_vocabulary v WHERE v.unit = c.unit)) AS bad_unit
    FROM conformed c
),
totals AS (
    SELECT count(*) FILTER (WHERE bad_required) AS missing_required,
           count(*) FILTER (WHERE bad_source) AS unknown_source,
           count(*) FILTER (WHERE bad_variable) AS unknown_variable,
           count(*) FILTER (WHERE bad_unit) AS unknown_unit,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT domain, source, site_id, datetime, variable FROM conformed))
               AS duplicate_key
    FROM checked
)
SELECT check_name, violations, violations = 0 AS passed FROM (
    SELECT 'missing_required' AS check_name, missing_required AS violations FROM totals
    UNION ALL SELECT 'unknown_source', unknown_source FROM totals
    UNION ALL SELECT 'unknown_variable', unknown_variable FROM totals
    UNION ALL SELECT 'unknown_unit', unknown_unit FROM totals
    UNION ALL SELECT 'duplicate_key', duplicate_key FROM totals
)
"""
)

CONFORM_SQL = (
    "WITH "
    + OBSERVATION_CTES
    + """
SELECT domain, source, vintage, site_id, site_name, datetime, variable, value, unit, qa_flag, concept, reading_id,
       make_timestamp(instant_ms * 1000) AS instant
FROM conformed
"""
)
