"""The command-line runner finds every job and writes results."""

from __future__ import annotations

from wellspring.__main__ import jobs, main


def test_runner_lists_jobs():
    found = jobs()
    for name in ["daily_observations", "basin_percent_normal", "build_observations", "incremental_refresh",
                 "mirror_agreement", "merge_stations", "audit_reports"]:
        assert name in found
    assert "observations_of" in found and "surface_water_flattener" not in found


def test_runner_writes_a_result(spark, sf0001, tmp_path):
    out = str(tmp_path / "coverage")
    main(["coverage", sf0001, "--out", out])
    assert spark.read.parquet(out).count() > 0
