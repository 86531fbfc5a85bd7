"""Session settings the jobs rely on."""

from __future__ import annotations

import os
import tempfile
import uuid
import weakref

from pyspark.sql import DataFrame, SparkSession

#: Folders that ``write_scratch`` made in this run, by the table read from them.
_scratch_folders: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def use_utc(spark: SparkSession) -> SparkSession:
    """Run the session in UTC.

    The expressions in this package are written to be independent of the
    session time zone, but timestamps shown to users and written to files
    are rendered in UTC, the time base of every source.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    # an object that repeats a key is valid JSON; the last value counts
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``; that setting wins.
    A local session without the setting (tests, a laptop) gets a fresh
    folder under the system temporary directory; a cluster session without
    it is an error, since a machine-local folder would not survive the loss
    of that machine.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder on shared storage: intermediate tables "
            "must survive the loss of the machine that wrote them"
        )
    path = tempfile.mkdtemp(prefix="wellspring-ckpt-")
    spark.conf.set("spark.checkpoint.dir", path)
    return path


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path below the checkpoint root for one intermediate table."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex}")


def write_scratch(df, name: str, partition_by: list[str] | None = None):
    """Write ``df`` once to a new folder under the checkpoint root and return
    it read back: a lineage cut that survives executor loss (the files live
    in the shared checkpoint folder, not on one machine). With
    ``partition_by``, later filters on those columns read only their folders."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    # Spark deletes the shuffle files behind a finished write once its plan is garbage-collected
    spark._jvm.System.gc()
    table = spark.read.parquet(path)
    _scratch_folders[table] = path
    return table


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names one file rather than a folder, on any storage Spark can reach."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return files.exists(place) and files.getFileStatus(place).isFile()


def drop_scratch(*tables: DataFrame) -> None:
    """Delete intermediate tables once everything made from them is written.

    Takes only what ``write_scratch`` returned in this run; any other
    DataFrame is an error, so no input or published table can be deleted.
    """
    for table in tables:
        path = table.sparkSession._jvm.org.apache.hadoop.fs.Path(_scratch_folders.pop(table))
        path.getFileSystem(table.sparkSession._jsparkSession.sessionState().newHadoopConf()).delete(path, True)
