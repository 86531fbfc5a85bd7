"""How filters interact: what each removes in every order in which they could run.

A document removed by one filter can't be removed by the next, so the figures
of a filter depend on those before it. The states of a run are the subsets of
filters applied so far. They form a lattice whose edges each add one filter.
The orders that reach a state are counted forwards from the empty set, the
orders that leave it backwards from the full set. Their product tells in how
many orders an edge is a step, which weighs the edge's removals in the
filter's Shapley value. The steps of each single order are read from the same
edges.

The documents themselves are read once: all figures follow from how many
documents fail the same set of filters.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspring.session import write_scratch

#: The orders of more filters would be too many to list.
MOST_FILTERS = 7
#: Position of a row without a key: after all others.
LAST = (1 << 63) - 1


def repeats_earlier(docs: DataFrame, key: str, digest: str) -> DataFrame:
    """``docs`` with ``repeated``: whether a row with a smaller ``key`` has the same ``digest``.

    The join is by key and digest together, so a text that a third of all rows
    share is spread like any other.
    """
    place = F.coalesce(F.col(key).cast("long"), F.lit(LAST))
    firsts = docs.groupBy(F.col(digest).alias("_digest")).agg(F.min(place).alias("_first"))
    first = (F.col(digest) == F.col("_digest")) & (place == F.col("_first"))
    return docs.join(firsts, first, "left").withColumn("repeated", F.col("_first").isNull()).drop("_digest", "_first")


def lattice(spark: SparkSession, filters: str) -> DataFrame:
    """One row per edge of the lattice and set of failed filters, which are given as bits.

    Columns: ``before`` (filters applied so far), ``filter`` (the one added),
    ``orders`` (how many take this edge), ``failed``, and what becomes of
    documents with these failures: ``stays``, ``goes``, ``gone`` (fails this filter
    too, but went earlier) and ``alone`` (fails no other filter).
    """
    full = (1 << len(filters)) - 1
    reach, leave = [0] * full + [0], [0] * full + [0]
    reach[0] = leave[full] = 1
    edges = [(state, bit) for state in range(full + 1) for bit in range(len(filters)) if not state >> bit & 1]
    for state, bit in edges:
        reach[state | 1 << bit] += reach[state]
    for state, bit in reversed(edges):
        leave[state] += leave[state | 1 << bit]
    rows = []
    for state, bit in edges:
        for failed in range(full + 1):
            fails, earlier = bool(failed >> bit & 1), bool(failed & state)
            outcome = (not fails and not earlier, fails and not earlier, fails and earlier, failed == 1 << bit)
            rows.append((state, filters[bit], reach[state] * leave[state | 1 << bit], failed, *(int(x) for x in outcome)))
    return spark.createDataFrame(rows, "before int, filter string, orders long, failed int, stays int, goes int, gone int, alone int")


def all_orders(spark: SparkSession, filters: str) -> DataFrame:
    """(filter_order, step, filter, before) for each step of every order."""
    rows = []
    for order in permutations(filters):
        before = 0
        for step, name in enumerate(order, 1):
            rows.append(("".join(order), step, name, before))
            before |= 1 << filters.index(name)
    return spark.createDataFrame(rows, "filter_order string, step int, filter string, before int")


def audit(docs: DataFrame, failures: Mapping[str, Column], part: str, losses: Mapping[str, Column]) -> DataFrame:
    """What every filter does at each step of every order, within each ``part`` of ``docs``.

    ``failures`` maps one letter per filter to the condition under which a row
    fails it; a null condition is not a failure. ``losses`` names further counts of removed rows, each with its
    own condition. Returns one row per part, order and step, zeros included:
    ``kept`` after the step, ``removed`` by it, ``redundant`` (fails the filter,
    removed earlier), ``unique_fails`` (fails no other filter), a count per
    entry of ``losses``, and ``shapley``: the filter's removals summed over all
    orders. Rows without a part make a part of their own, null. An empty table
    gives no rows.
    """
    filters = "".join(sorted(failures))
    if len(filters) != len(failures) or not 1 <= len(filters) <= MOST_FILTERS:
        raise ValueError(f"name 1 to {MOST_FILTERS} filters, each by one letter")
    spark = docs.sparkSession
    bits = [F.when(failures[name], 1 << i).otherwise(0) for i, name in enumerate(filters)]
    failed = sum(bits[1:], bits[0])
    totals = [F.count_if(condition).alias(name) for name, condition in losses.items()]
    # at most a row for each part and set of failures is left to shuffle
    counts = docs.groupBy(F.col(part).alias("part"), failed.cast("int").alias("failed")).agg(F.count("*").alias("docs"), *totals)
    counts = write_scratch(counts, "filter-failures")

    total = lambda outcome, number="docs": F.sum(F.col(outcome) * F.col(number))
    figures = [total("stays").alias("kept"), total("goes").alias("removed"), total("gone").alias("redundant"), total("alone").alias("unique_fails")]
    lost = [total("goes", name).alias(name) for name in losses]
    edges = counts.join(F.broadcast(lattice(spark, filters)), "failed").groupBy("part", "filter", "before", "orders").agg(*figures, *lost)
    edges = write_scratch(edges, "filter-edges")
    shares = edges.groupBy(F.col("part").alias("p"), F.col("filter").alias("f")).agg(F.sum(F.col("orders") * F.col("removed")).alias("shapley"))
    weighed = edges.join(shares, F.col("part").eqNullSafe(F.col("p")) & (F.col("filter") == F.col("f")))
    steps = weighed.join(F.broadcast(all_orders(spark, filters)), ["filter", "before"])
    return steps.select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", *losses, "shapley")
