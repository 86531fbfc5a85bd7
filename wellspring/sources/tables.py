"""Declared schemas of the landed tables and a reader that enforces them.

Every scan passes its schema, so ids such as ``09001234`` keep their
leading zeros and a missing column fails loudly instead of being inferred.
Parquet scans prune columns and push filters down on their own; callers
select only what they need.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

READINGS_SCHEMA = T.StructType(
    [
        T.StructField("reading_id", T.LongType(), False),
        T.StructField("extract_id", T.LongType(), False),
        T.StructField("landed_at", T.TimestampType(), False),
        T.StructField("pos", T.IntegerType(), False),
        T.StructField("domain", T.StringType(), False),
        T.StructField("source", T.StringType(), False),
        T.StructField("vintage", T.StringType(), False),
        T.StructField("site_id", T.StringType(), False),
        T.StructField("site_name", T.StringType(), True),
        T.StructField("observed", T.StringType(), False),
        T.StructField("code", T.StringType(), False),
        T.StructField("extract_variable", T.StringType(), True),
        T.StructField("value", T.DoubleType(), True),
        T.StructField("unit", T.StringType(), True),
        T.StructField("flags", T.ArrayType(T.StringType(), True), True),
    ]
)

PAYLOADS_SCHEMA = T.StructType(
    [
        T.StructField("payload_id", T.LongType(), False),
        T.StructField("domain", T.StringType(), False),
        T.StructField("source", T.StringType(), False),
        T.StructField("site_id", T.StringType(), True),
        T.StructField("parameter", T.StringType(), True),
        T.StructField("page", T.IntegerType(), False),
        T.StructField("url", T.StringType(), False),
        T.StructField("landed_at", T.TimestampType(), False),
        T.StructField("http_status", T.IntegerType(), False),
        T.StructField("body", T.StringType(), True),
    ]
)

STATIONS_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType(), False),
        T.StructField("catalog", T.StringType(), False),
        T.StructField("site_id", T.StringType(), True),
        T.StructField("station_triplet", T.StringType(), True),
        T.StructField("station_num", T.LongType(), True),
        T.StructField("name", T.StringType(), True),
        T.StructField("network", T.StringType(), True),
        T.StructField("parameter", T.StringType(), True),
        T.StructField("usgs_site_no", T.StringType(), True),
        T.StructField("huc", T.StringType(), True),
        T.StructField("division", T.IntegerType(), True),
        T.StructField("water_district", T.IntegerType(), True),
        T.StructField("county", T.StringType(), True),
        T.StructField("latitude", T.DoubleType(), True),
        T.StructField("longitude", T.DoubleType(), True),
        T.StructField("elevation_ft", T.DoubleType(), True),
        T.StructField("capacity_af", T.DoubleType(), True),
        T.StructField("rise_items", T.StringType(), True),
        T.StructField("start_date", T.StringType(), True),
        T.StructField("end_date", T.StringType(), True),
        T.StructField("notes", T.StringType(), True),
    ]
)

PUBLISHED_FIGURES_SCHEMA = T.StructType(
    [
        T.StructField("figure_id", T.LongType(), False),
        T.StructField("kind", T.StringType(), False),
        T.StructField("domain", T.StringType(), False),
        T.StructField("source", T.StringType(), False),
        T.StructField("variable", T.StringType(), False),
        T.StructField("site_id", T.StringType(), True),
        T.StructField("basin", T.StringType(), True),
        T.StructField("as_of", T.DateType(), False),
        T.StructField("expected", T.DoubleType(), True),
    ]
)

CODE_VOCABULARY_SCHEMA = T.StructType(
    [
        T.StructField("code", T.StringType(), False),
        T.StructField("domain", T.StringType(), False),
        T.StructField("source", T.StringType(), False),
        T.StructField("variable", T.StringType(), False),
        T.StructField("unit", T.StringType(), True),
        T.StructField("concept", T.StringType(), False),
        T.StructField("negative_ok", T.BooleanType(), False),
        T.StructField("sentinel_max", T.DoubleType(), True),
    ]
)

BASIN_CODES_SCHEMA = T.StructType(
    [
        T.StructField("huc_prefix", T.StringType(), False),
        T.StructField("basin", T.StringType(), False),
    ]
)

SCHEMAS = {
    "readings": READINGS_SCHEMA,
    "payloads": PAYLOADS_SCHEMA,
    "stations": STATIONS_SCHEMA,
    "published_figures": PUBLISHED_FIGURES_SCHEMA,
    "code_vocabulary": CODE_VOCABULARY_SCHEMA,
    "basin_codes": BASIN_CODES_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one landed table with its declared schema.

    Parquet files may mark columns nullable even where the data promises
    otherwise, so the declared schema is applied with every field nullable
    (Spark would otherwise refuse the scan) and the column order fixed.
    """
    schema = SCHEMAS[name]
    relaxed = T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])
    return spark.read.schema(relaxed).parquet(table_path(tables_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Give a scan at least the cluster's default parallelism.

    Large tables arrive as many files and row groups and already scan in
    thousands of tasks, so this is a no-op for them. A small table written
    as one row group would otherwise be parsed by a single task; it is
    spread round-robin before the per-row work (a shuffle of a small
    input). Filters and column pruning still reach the scan below it.
    """
    try:
        target = df.sparkSession.sparkContext.defaultParallelism
        scan_tasks = df.rdd.getNumPartitions()
    except Exception:  # sessions without RDD access (Spark Connect): leave the scan as is
        return df
    if scan_tasks < target:
        return df.repartition(target)
    return df


# Tables whose per-row work (time parsing, body parsing) is heavy enough to
# spread when they scan in fewer tasks than there are cores.
SPREAD_TABLES = {"readings", "payloads"}


class Tables:
    """Lazy access to the landed tables of one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            df = read_table(self.spark, self.tables_dir, name)
            self._cache[name] = spread(df) if name in SPREAD_TABLES else df
        return self._cache[name]


OBSERVATIONS_SCHEMA = T.StructType(
    [
        T.StructField("domain", T.StringType(), True),
        T.StructField("source", T.StringType(), True),
        T.StructField("vintage", T.StringType(), True),
        T.StructField("site_id", T.StringType(), True),
        T.StructField("site_name", T.StringType(), True),
        T.StructField("datetime", T.DateType(), True),
        T.StructField("variable", T.StringType(), True),
        T.StructField("value", T.DoubleType(), True),
        T.StructField("unit", T.StringType(), True),
        T.StructField("qa_flag", T.StringType(), True),
        T.StructField("concept", T.StringType(), True),
    ]
)


def read_observations(spark: SparkSession, table_dir: str) -> DataFrame:
    """A published observation table (Parquet, partitioned by domain, source, variable)."""
    return spark.read.parquet(table_dir).select(*[f.name for f in OBSERVATIONS_SCHEMA.fields])


def read_observations_csv(spark: SparkSession, export_dir: str) -> DataFrame:
    """The CSV export read back with the declared schema.

    Site ids stay text (no inferred numbers, so leading zeros survive);
    reservoir files name their site columns ``reservoir_id`` and
    ``reservoir_name`` and are mapped back.
    """
    csv_fields = [f for f in OBSERVATIONS_SCHEMA.fields if f.name != "domain"]
    reservoir_schema = T.StructType(
        [
            T.StructField({"site_id": "reservoir_id", "site_name": "reservoir_name"}.get(f.name, f.name), f.dataType)
            for f in csv_fields
        ]
    )
    other_schema = T.StructType([*csv_fields, T.StructField("domain", T.StringType(), True)])
    reader = spark.read.option("header", True).option("escape", '"')
    reservoir = (
        reader.schema(reservoir_schema)
        .csv(os.path.join(export_dir, "domain=reservoir"))
        .withColumnRenamed("reservoir_id", "site_id")
        .withColumnRenamed("reservoir_name", "site_name")
        .withColumn("domain", F.lit("reservoir"))
    )
    others = reader.schema(other_schema).csv(os.path.join(export_dir, "others"))
    cols = [f.name for f in OBSERVATIONS_SCHEMA.fields]
    return reservoir.select(*cols).unionByName(others.select(*cols))
