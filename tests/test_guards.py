"""Size guards: broadcasts stay under their bound, scans are spread only when small."""

from __future__ import annotations

from wellspring.functions.joins import bounded_broadcast
from wellspring.sources.tables import spread


def _join_plan(spark, small):
    big = spark.range(0, 1000).withColumnRenamed("id", "k")
    big.join(small, "k").createOrReplaceTempView("guard_join")
    return spark.sql("EXPLAIN FORMATTED SELECT * FROM guard_join").collect()[0][0]


def test_bounded_broadcast_only_under_its_bound(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        small = spark.range(0, 5).withColumnRenamed("id", "k")
        assert "BroadcastHashJoin" in _join_plan(spark, bounded_broadcast(small, max_rows=10))
        assert "BroadcastHashJoin" not in _join_plan(spark, bounded_broadcast(small, max_rows=2))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")


def test_spread_leaves_parallel_scans_alone(spark):
    target = spark.sparkContext.defaultParallelism
    wide = spark.range(0, 1000, numPartitions=target * 2)
    assert spread(wide) is wide
    narrow = spark.range(0, 1000, numPartitions=1)
    assert spread(narrow).rdd.getNumPartitions() == target
