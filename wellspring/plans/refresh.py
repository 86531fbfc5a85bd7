"""Job for the incremental refresh of the observation table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wellspring.session import scratch_path, use_utc
from wellspring.sources.tables import Tables, table_path
from wellspring.streaming.refresh import FILES_PER_BATCH, run_refresh


def incremental_refresh(spark: SparkSession, tables_dir: str, store_root: str | None = None,
                        checkpoint_dir: str | None = None, files_per_batch: int = FILES_PER_BATCH,
                        compact_every: int | None = None) -> DataFrame:
    """Stream the readings landed in ``tables_dir`` into a versioned table.

    Re-running with the same ``store_root`` and ``checkpoint_dir`` resumes
    where the last run stopped. Returns the current table.
    """
    t = Tables(use_utc(spark), tables_dir)
    root = store_root or scratch_path(spark, "observation_store")
    ckpt = checkpoint_dir or f"{root}/_checkpoint"
    store = run_refresh(
        spark, table_path(tables_dir, "readings"), t.code_vocabulary, root, ckpt,
        files_per_batch=files_per_batch, compact_every=compact_every,
    )
    return store.current()
