"""Mix sources to target weights by weighted fair queueing.

The documents of a source stand in a random but fixed queue. A document's
virtual finish time is the number of words its source has sent by its end,
divided by the source's target. All sources reach their targets at time 1,
so sorting by finish time interleaves them in proportion at every point, and
cutting at time 1 is cutting at the total budget.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellspring.session import write_scratch

#: Parts of a source's queue whose sizes are summed before the documents in them.
QUEUE_PARTS = 4096


def word_count(text: str) -> Column:
    """Number of runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """Add ``target`` to (source, source_size), one row per source.

    Sources in order of their names, null last, take the ``weights`` in turn
    and share the sum of all sizes by them. A target stops at ``max_repeats``
    times its source's size; what is over goes to the others by weight. That
    is a common level times weight, and the level is the largest one that the
    sources from any point on, in the order in which they fill up, could get.
    """
    named = Window.orderBy(F.asc_nulls_last("source"))
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(named) - 1) % len(weights) + 1)
    limit = F.col("source_size") * F.lit(float(max_repeats))
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source"))
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = left / F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    shared = sizes.withColumn("weight", turn).withColumn("limit", limit).withColumn("level", level)
    return shared.select("source", "source_size", F.least("limit", F.max("level").over(everything) * F.col("weight")).alias("target"))


def draw(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeats: int = 3, key: str = "doc_id", source: str = "source", text: str = "text", seed: int = 7, row: str | None = None) -> DataFrame:
    """How often each document is taken into the mix, and when.

    Returns (<key>, size, source_size, target, copies, finish), and ``row`` if
    a column of that name numbers the rows of ``docs``: ``size`` in words,
    ``finish`` the virtual time at which the first copy ends. A source whose target exceeds its size starts its queue anew, up to
    ``max_repeats`` times. The document on which a source's target falls is
    taken if most of it lies below. Rows without words take no part in the
    mix (0 copies). The order depends on ``key`` and ``seed`` alone, so
    reruns agree; repeated rows queue side by side. Rows without a key queue
    by their text.

    A queue is summed in parts, so the largest source is spread over many tasks.
    """
    number = [row] if row else []
    shuffled = F.when(F.col(key).isNull(), F.xxhash64(F.lit(seed), F.col(text))).otherwise(F.xxhash64(F.lit(seed), F.col(key)))
    sized = write_scratch(
        docs.select(F.col(key).alias("id"), F.col(source).alias("source"), word_count(text).alias("size"), shuffled.alias("place"), *number).withColumn("part", F.pmod("place", F.lit(QUEUE_PARTS))),
        "mix-sizes",
    )
    parts = sized.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    targets = source_targets(parts.groupBy("source").agg(F.sum("part_size").alias("source_size")), weights, max_repeats)
    before = F.sum("part_size").over(Window.partitionBy("source").orderBy("part")) - F.col("part_size")
    queues = parts.withColumn("before", before).join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).select("s", F.col("part").alias("p"), "before", "source_size", "target")
    placed = sized.join(queues, F.col("source").eqNullSafe(F.col("s")) & (F.col("part") == F.col("p")))
    queue = Window.partitionBy("source", "part").orderBy("place", "id", "size", *number).rowsBetween(Window.unboundedPreceding, 0)
    end = F.col("before") + F.sum("size").over(queue)
    copies = F.floor((F.col("target") - F.col("end") + F.col("size") / 2) / F.col("source_size")) + 1
    taken = F.when(F.col("size") > 0, F.greatest(F.lit(0), F.least(F.lit(max_repeats), copies))).otherwise(0)
    finish = F.when(F.col("target") > 0, F.col("end") / F.col("target"))
    return placed.withColumn("end", end).select(F.col("id").alias(key), "size", "source_size", "target", taken.cast("int").alias("copies"), finish.alias("finish"), *number)


def mix(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeats: int = 3, key: str = "doc_id", source: str = "source", text: str = "text", seed: int = 7) -> DataFrame:
    """The mixed corpus: rows of ``docs`` with repeats, in order of finish time.

    Takes the parameters of :func:`draw`. Files written from the result hold
    consecutive stretches of the mix. Rows may repeat a ``key`` or have none:
    they are numbered first, and each is taken as often as it was drawn.
    """
    numbered = write_scratch(docs.withColumn("_row", F.monotonically_increasing_id()), "mix-rows")
    drawn = draw(numbered, weights, max_repeats, key, source, text, seed, "_row").where("copies > 0")
    epoch = F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    times = drawn.select("_row", "finish", (F.col("source_size") / F.col("target")).alias("lap"), epoch.alias("epoch"))
    times = times.select("_row", (F.col("finish") + F.col("epoch") * F.col("lap")).alias("mix_time"))
    rows = numbered.join(times, "_row").drop("_row")
    return rows.repartitionByRange("mix_time", key).sortWithinPartitions("mix_time", key).drop("mix_time")
