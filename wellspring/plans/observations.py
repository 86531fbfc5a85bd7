"""Jobs for the observation table and each of its normalization steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wellspring.operators import normalize as N
from wellspring.session import scratch_path, use_utc, write_scratch
from wellspring.sources.sinks import write_observations
from wellspring.sources.tables import Tables


# Session setting naming a published observation table (the folder written
# by ``daily_observations``); when set, analytics jobs read it instead of
# rebuilding the table from the readings.
PUBLISHED_OBSERVATIONS_CONF = "wellspring.observations.path"


def observations_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily observation table over ``readings``, as a lazy plan.

    Downstream jobs start from this plan so that their filters (source,
    domain) reach the readings scan. When the session names a published
    table in ``wellspring.observations.path``, that table is read instead:
    its domain/source/variable partitions are pruned by the same filters,
    and the build is not repeated per job.
    """
    use_utc(spark)
    published = spark.conf.get(PUBLISHED_OBSERVATIONS_CONF, None)
    if published:
        return spark.read.parquet(published).select(*N.OBSERVATION_COLUMNS)
    t = Tables(spark, tables_dir)
    return N.daily_observations(t.readings, t.code_vocabulary)


def written_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The observation table for jobs that read it several times: the published one, else built and written once."""
    obs = observations_of(spark, tables_dir)
    return obs if spark.conf.get(PUBLISHED_OBSERVATIONS_CONF, None) else write_scratch(obs, "observations")


def harmonize_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(use_utc(spark), tables_dir)
    return N.harmonize_codes(t.readings, t.code_vocabulary)


def floor_to_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(use_utc(spark), tables_dir)
    return N.floor_to_day(t.readings)


def null_sentinels(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(use_utc(spark), tables_dir)
    return N.null_sentinels(t.readings, t.code_vocabulary)


def join_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(use_utc(spark), tables_dir)
    return N.join_flags(t.readings)


def conform(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(use_utc(spark), tables_dir)
    return N.conform(t.readings, t.code_vocabulary)


def latest_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(use_utc(spark), tables_dir)
    return N.latest_per_day(t.readings, t.code_vocabulary)


def validate_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contract checks over the conformed readings, before de-duplication."""
    t = Tables(use_utc(spark), tables_dir)
    return N.validate_contract(N.conform(t.readings, t.code_vocabulary), t.code_vocabulary)


def daily_observations(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build, publish and validate the daily observation table.

    The table is first written to a new folder under the session's
    checkpoint root. The contract checks run as observed metrics of that
    write (keys are unique because the table is an aggregate over the key)
    and any violation raises before ``out_dir`` is touched. Only then is the
    table published there (partitioned by domain, source, variable, with a
    CSV export beside it), or in a new folder when none is given. The
    written copy is returned, so the plan handed to the caller has no
    lineage back to the readings.
    """
    use_utc(spark)
    t = Tables(spark, tables_dir)
    obs = N.daily_observations(t.readings, t.code_vocabulary)
    checked, observation = N.observe_contract(obs, t.code_vocabulary)
    target = out_dir or scratch_path(spark, "daily_observations")
    valid = write_scratch(checked, "checked_observations")
    N.raise_on_observed(observation)
    published = write_observations(spark, valid, target)
    return published.select(*N.OBSERVATION_COLUMNS)
