"""The incremental refresh equals a full rebuild, across restarts and replays."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from tests.fixtures import readings, vocab
from wellspring.operators import normalize as N
from wellspring.plans.refresh import incremental_refresh
from wellspring.sources.tables import Tables
from wellspring.streaming.refresh import ObservationStore, run_refresh


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_refresh_in_shuffled_batches_with_restart_equals_rebuild(spark, sf0001, tmp_path):
    t = Tables(spark, sf0001)
    readings = t.readings
    vocab = t.code_vocabulary
    landing = str(tmp_path / "landing")
    # Land extracts in an order unrelated to landing time: later revisions
    # may arrive before the rows they replace.
    buckets = readings.withColumn("b", F.abs(F.hash("extract_id")) % 5)
    order = [3, 0, 4, 1, 2]
    root, ckpt = str(tmp_path / "store"), str(tmp_path / "ckpt")
    for i, b in enumerate(order):
        part = buckets.where(F.col("b") == b).drop("b")
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(landing, f"arrival={i:02d}"))
        if i == 2:
            # stop after three arrivals, then resume from the checkpoint
            run_refresh(spark, landing, vocab, root, ckpt, files_per_batch=1, compact_every=2, file_glob="*.parquet")
    store = run_refresh(spark, landing, vocab, root, ckpt, files_per_batch=1, compact_every=2, file_glob="*.parquet")
    expected = N.daily_observations(readings, vocab)
    assert _same(store.current(), expected)

    # a second run with nothing new changes nothing
    again = run_refresh(spark, landing, vocab, root, ckpt, files_per_batch=1, compact_every=2, file_glob="*.parquet")
    assert _same(again.current(), expected)


def test_replayed_batch_is_idempotent(spark, sf0001, tmp_path):
    t = Tables(spark, sf0001)
    store = ObservationStore(spark, str(tmp_path / "store"))
    batch = t.readings.where(F.col("domain") == "snowpack")
    store.write_batch(batch, 0, t.code_vocabulary)
    store.write_batch(batch, 0, t.code_vocabulary)
    store.compact(0)
    store.compact(0)
    assert _same(store.current(), N.daily_observations(batch, t.code_vocabulary))


def test_readings_in_several_files_and_a_new_checkpoint(spark, sf0001, tmp_path):
    readings, vocab = Tables(spark, sf0001).readings, Tables(spark, sf0001).code_vocabulary
    folder = str(tmp_path / "tables")
    snow = F.col("domain") == "snowpack"
    readings.where(snow).repartition(3).write.parquet(f"{folder}/readings.parquet")
    vocab.write.parquet(f"{folder}/code_vocabulary.parquet")
    store = str(tmp_path / "store")
    first = incremental_refresh(spark, folder, store, str(tmp_path / "one"))
    assert _same(first, N.daily_observations(readings.where(snow), vocab))
    readings.where(~snow).repartition(2).write.mode("append").parquet(f"{folder}/readings.parquet")
    both = incremental_refresh(spark, folder, store, str(tmp_path / "two"))
    assert _same(both, N.daily_observations(readings, vocab))


def test_one_file_and_a_folder_give_the_same_table(spark, sf0001, tmp_path):
    expected = N.daily_observations(Tables(spark, sf0001).readings, Tables(spark, sf0001).code_vocabulary)
    assert os.path.isfile(f"{sf0001}/readings.parquet")
    assert _same(incremental_refresh(spark, sf0001, str(tmp_path / "store")), expected)


def test_only_changed_partitions_are_written_again(spark, tmp_path):
    store = ObservationStore(spark, str(tmp_path / "store"))
    day = lambda source, domain, code, extract, observed, value: dict(
        extract_id=extract, landed_at=dt.datetime(2026, 10, extract), domain=domain, source=source, site_id="1", code=code, observed=observed, value=value
    )
    flow = [day("usgs_nwis", "streamflow", "00060", 1, f"{year}-05-01T00:00:00.000", 10.0) for year in (2014, 2025)]
    store.write_batch(readings(spark, [*flow, day("nrcs_snotel", "snowpack", "WTEQ", 1, "2025-04-01", 7.0)]), 0, vocab(spark))
    store.compact(0)
    store.write_batch(readings(spark, [day("usgs_nwis", "streamflow", "00060", 2, "2025-05-01T00:00:00.000", 12.0)]), 1, vocab(spark))
    assert {r["value"] for r in store.current().collect()} == {10.0, 12.0, 7.0}
    store.compact(1)
    written = {(r["source"], r["decade"]): r["written"] for r in store.manifest(2).collect()}
    assert written == {("usgs_nwis", 2010): 1, ("usgs_nwis", 2020): 2, ("nrcs_snotel", 2020): 1}
    assert {r["value"] for r in store.current().collect()} == {10.0, 12.0, 7.0}
    new = [str(p.relative_to(tmp_path / "store" / "parts" / "version=2")) for p in (tmp_path / "store" / "parts" / "version=2").rglob("*.parquet")]
    assert new and all(p.startswith("domain=streamflow/source=usgs_nwis/decade=2020/") for p in new)
