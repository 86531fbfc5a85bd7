"""Incremental refresh of the observation table with Structured Streaming.

Readings arrive as files in a landing folder, extracts in any order and
batch size. An event-time watermark would drop revisions that arrive
decades after their day, and streaming ``dropDuplicates`` keeps the first
row where the latest must win, so the fold is done with ``foreachBatch``:

* each micro-batch is normalized and reduced to one winner per key
  (the greatest landed_at, extract_id, instant, pos), and written to
  ``changes/batch_id=<id>`` with overwrite - re-running a batch after a
  failure rewrites the same folder, so replays are idempotent;
* when the stream drains, the newer change batches are folded into the table
  in place: the stored table is partitioned by domain, source and decade, and
  only partitions with changes are merged and written again, to
  ``parts/version=<n>``. ``_manifest/version=<n>`` lists the partitions of that
  version and the folder that holds each. A row appended to ``_log`` names
  the version and the last batch it covers; a version without its log row is
  ignored, so a crash during compaction is safe;
* the current table is the latest logged version plus any newer change
  batches, resolved again.

A refresh therefore costs as much as the decades it touches, however long the
record is. Replaced folders stay for readers of earlier versions, until the
store's owner removes them.

Progress (which files were consumed) lives in the stream checkpoint, so a
stop and restart resumes without loss or duplication. A new checkpoint counts
its batches from 0 again; the store numbers them on from the last one it has,
and ``_streams`` records where the batches of each checkpoint start. Rows deleted
upstream disappear only on a full rebuild.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wellspring.operators import normalize as N
from wellspring.session import is_file
from wellspring.sources.tables import OBSERVATIONS_SCHEMA, READINGS_SCHEMA

ORDER = N.WINNER_ORDER
PAYLOAD = ["vintage", "site_name", "value", "unit", "qa_flag", "concept"]
_LOG_SCHEMA = "version long, covers_batch long"
_STREAMS_SCHEMA = "stream string, first_batch long"
_PARTITION = ["domain", "source", "decade"]
_MANIFEST_SCHEMA = "domain string, source string, decade int, written long"
#: Stored rows: an observation with the columns that decide which reading wins.
_STORED_SCHEMA = T.StructType(
    [f for f in OBSERVATIONS_SCHEMA.fields if f.name not in _PARTITION]
    + [f for f in READINGS_SCHEMA.fields if f.name in ORDER]
    + [
        T.StructField("instant", T.TimestampType()),
        T.StructField("version", T.LongType()),
        T.StructField("domain", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("decade", T.IntegerType()),
    ]
)


def _winners(rows: DataFrame) -> DataFrame:
    """One row per key with its payload and ordering columns."""
    return (
        rows.groupBy(*N.OBSERVATION_KEY)
        .agg(F.max_by(F.struct(*PAYLOAD, *ORDER), F.struct(*ORDER)).alias("w"))
        .select(*N.OBSERVATION_KEY, *[F.col(f"w.{c}").alias(c) for c in PAYLOAD + ORDER])
    )


def decade(day: str = "datetime") -> Column:
    """Part of the record that is written together: small beside the whole, large enough for useful files."""
    return (F.year(day) - F.year(day) % 10).cast("int")


class ObservationStore:
    """A versioned observation table folded from change batches."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def changes_dir(self) -> str:
        return f"{self.root}/changes"

    @property
    def log_dir(self) -> str:
        return f"{self.root}/_log"

    def _read_or_none(self, path: str, schema: str | None = None) -> DataFrame | None:
        try:
            reader = self.spark.read
            if schema:
                reader = reader.schema(schema)
            df = reader.parquet(path)
            df.schema  # resolves the path
            return df
        except Exception as exc:  # a folder not written yet
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
                return None
            raise

    def latest_version(self) -> tuple[int, int] | None:
        """(version, last batch covered) of the newest logged version."""
        log = self._read_or_none(self.log_dir, _LOG_SCHEMA)
        if log is None:
            return None
        row = log.orderBy(F.desc("version")).limit(1).collect()
        return (row[0]["version"], row[0]["covers_batch"]) if row else None

    @property
    def streams_dir(self) -> str:
        return f"{self.root}/_streams"

    def first_batch(self, checkpoint_dir: str) -> int:
        """Number in the store of the checkpoint's batch 0."""
        metadata = self._read_text_or_none(f"{checkpoint_dir}/metadata")
        streams = self._read_or_none(self.streams_dir, _STREAMS_SCHEMA)
        if metadata and streams is not None:
            row = streams.where(F.col("stream") == json.loads(metadata)["id"]).agg(F.max("first_batch")).first()
            if row[0] is not None:
                return row[0]
        latest = self.latest_version()
        last = latest[1] if latest else -1
        changes = self._read_or_none(self.changes_dir)
        if changes is not None:
            newest = changes.select(F.max("batch_id")).first()[0]
            last = max(last, -1 if newest is None else newest)
        return last + 1

    def _read_text_or_none(self, path: str) -> str | None:
        try:
            return self.spark.read.text(path, wholetext=True).first()[0]
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc):
                return None
            raise

    def record_stream(self, stream: str, first_batch: int) -> None:
        self.spark.createDataFrame([(stream, first_batch)], _STREAMS_SCHEMA).write.mode("append").parquet(self.streams_dir)

    def write_batch(self, batch: DataFrame, batch_id: int, vocab: DataFrame) -> None:
        rows = N.conformed(batch, vocab).where(F.col("has_policy"))
        _winners(rows).write.mode("overwrite").parquet(f"{self.changes_dir}/batch_id={batch_id}")

    def manifest(self, version: int) -> DataFrame:
        """The partitions of a table version, each with the version that wrote it."""
        return self.spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{self.root}/_manifest/version={version}")

    def _stored(self, partitions: list[Row]) -> DataFrame:
        """The rows of these partitions of a manifest; no other folder is read."""
        name = lambda *columns: F.concat_ws("|", *[F.coalesce(c.cast("string"), F.lit("")) for c in columns])
        wanted = [f"{p['written']}|{p['domain'] or ''}|{p['source'] or ''}|{p['decade'] or ''}" for p in partitions]
        rows = self.spark.read.schema(_STORED_SCHEMA).parquet(f"{self.root}/parts")
        return rows.where(name(*[F.col(c) for c in ("version", *_PARTITION)]).isin(wanted)).drop("version", "decade")

    def _changes(self, after: int, upto: int | None = None) -> DataFrame | None:
        """Change batches that no version covers yet."""
        changes = self._read_or_none(self.changes_dir)
        if changes is None:
            return None
        changes = changes.where(F.col("batch_id") > after)
        if upto is not None:
            changes = changes.where(F.col("batch_id") <= upto)
        # batch_id is a partition column, so this check reads folder names only
        return changes.drop("batch_id") if changes.select("batch_id").limit(1).count() else None

    def compact(self, upto_batch: int) -> None:
        """Fold the change batches up to ``upto_batch`` into a new version of the table.

        Partitions without changes keep their files; the new manifest points to them.
        """
        version, covered = self.latest_version() or (0, -1)
        changes = self._changes(covered, upto_batch)
        if changes is None:
            return
        changes = changes.withColumn("decade", decade())
        touched = {tuple(r) for r in changes.select(*_PARTITION).distinct().collect()}  # sources times decades
        listed = self.manifest(version).collect() if version else []
        merged = changes.drop("decade")
        old = [p for p in listed if (p["domain"], p["source"], p["decade"]) in touched]
        if old:
            merged = merged.unionByName(self._stored(old))
        merged = _winners(merged).withColumn("decade", decade()).hint("rebalance", *_PARTITION)
        new = version + 1
        merged.write.mode("overwrite").partitionBy(*_PARTITION).parquet(f"{self.root}/parts/version={new}")
        manifest = [tuple(p) for p in listed if p not in old] + [(*partition, new) for partition in touched]
        self.spark.createDataFrame(manifest, _MANIFEST_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{self.root}/_manifest/version={new}")
        self.spark.createDataFrame([(new, upto_batch)], _LOG_SCHEMA).write.mode("append").parquet(self.log_dir)

    def current(self) -> DataFrame:
        """The observation table as of every batch written so far."""
        version, covered = self.latest_version() or (0, -1)
        stored = self._stored(self.manifest(version).collect()) if version else None
        changes = self._changes(covered)
        if changes is not None:
            stored = _winners(changes if stored is None else changes.unionByName(stored))
        if stored is None:
            return self.spark.createDataFrame([], OBSERVATIONS_SCHEMA)
        return stored.select(*N.OBSERVATION_COLUMNS)


# Files per micro-batch: large enough that a landing of thousands of files
# runs in a manageable number of batches, small enough to bound a batch.
FILES_PER_BATCH = 64


def readings_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = FILES_PER_BATCH,
                    file_glob: str | None = None) -> DataFrame:
    """Readings landing as Parquet files, read as a stream with the declared schema.

    ``landing_dir`` is a folder, or a table that is one file. A stream refuses
    the name of a file but takes a pattern, so the name is given as one.
    """
    relaxed = T.StructType([T.StructField(f.name, f.dataType, True) for f in READINGS_SCHEMA.fields])
    reader = spark.readStream.schema(relaxed).option("maxFilesPerTrigger", files_per_batch)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(f"{landing_dir[:-1]}[{landing_dir[-1]}]" if is_file(spark, landing_dir) else landing_dir)


def run_refresh(spark: SparkSession, landing_dir: str, vocab: DataFrame, store_root: str, checkpoint_dir: str,
                files_per_batch: int = FILES_PER_BATCH, compact_every: int | None = None,
                file_glob: str | None = None) -> ObservationStore:
    """Consume every available reading file, fold it into the store, compact, stop.

    Safe to call again: the checkpoint skips files already consumed, and a
    replayed batch overwrites its own change folder. The store is compacted
    once at the end, and after every ``compact_every`` batches if that is
    given; each time rewrites the partitions that changed.
    """
    store = ObservationStore(spark, store_root)
    vocab = vocab.cache()
    first = store.first_batch(checkpoint_dir)
    last = {"batch": -1}

    def fold(batch: DataFrame, batch_id: int) -> None:
        number = first + batch_id
        store.write_batch(batch, number, vocab)
        last["batch"] = number
        if compact_every and (batch_id + 1) % compact_every == 0:
            store.compact(number)

    query = (
        readings_stream(spark, landing_dir, files_per_batch, file_glob)
        .writeStream.foreachBatch(fold)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    store.record_stream(query.id, first)
    query.awaitTermination()
    if last["batch"] >= 0:
        store.compact(last["batch"])
    return store
