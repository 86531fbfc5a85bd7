"""Exact medians of groups too large to gather in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellspring.session import drop_scratch, write_scratch

#: Ranges into which the values of a group are counted in one round.
RANGES = 1024


def exact_median(df: DataFrame, group_cols: list[str], value_col: str, out_col: str = "median") -> DataFrame:
    """One row per group with the exact median of its non-null values
    (the mean of the two middle values for an even count).

    The middle is found by counting. Each round cuts what is left between a
    group's lowest and highest value into ranges, counts the values in each,
    and keeps the range that holds the middle one. Rounds go on until each
    range holds a single value, which takes few, as a round divides it by
    ``RANGES``. Counts are summed before the shuffle, so no task holds a
    group, even if all its values differ. ``df`` is read once a round and
    should be a written table. Values must be finite.
    """
    values = df.where(F.col(value_col).isNotNull() & ~F.isnan(value_col)).select(*group_cols, F.col(value_col).cast("double").alias("_v"))
    totals = values.groupBy(*group_cols).agg(F.count("*").alias("_n"), F.min("_v").alias("_low"), F.max("_v").alias("_high"))
    # both middle values are searched; for an odd count they are the same
    middles = F.explode(F.array_distinct(F.array(F.floor((F.col("_n") + 1) / 2), F.floor(F.col("_n") / 2) + 1))).alias("_rank")
    sought = write_scratch(totals.select(*group_cols, middles, "_low", "_high"), "medians")
    while not sought.where("_low < _high").isEmpty():
        narrowed = write_scratch(_narrow(values, sought, group_cols), "medians")
        drop_scratch(sought)
        sought = narrowed
    result = write_scratch(sought.groupBy(*group_cols).agg(F.avg("_low").alias(out_col)), "medians")
    drop_scratch(sought)
    return result


def _same_group(group_cols: list[str], prefix: str) -> Column:
    same = F.lit(True)
    for c in group_cols:
        same = same & F.col(c).eqNullSafe(F.col(prefix + c))
    return same


def _narrow(values: DataFrame, sought: DataFrame, group_cols: list[str]) -> DataFrame:
    """The range of each sought value, and its rank therein."""
    part = F.least(F.floor((F.col("_v") - F.col("_low")) / (F.col("_high") - F.col("_low")) * RANGES), F.lit(RANGES - 1))
    open_ranges = sought.where("_low < _high").select(*[F.col(c).alias(f"_g_{c}") for c in group_cols], "_rank", "_low", "_high")
    inside = values.join(F.broadcast(open_ranges), _same_group(group_cols, "_g_") & F.col("_v").between(F.col("_low"), F.col("_high")))
    counted = inside.groupBy(*group_cols, "_rank", part.alias("_part")).agg(F.count("*").alias("_n"), F.min("_v").alias("_low"), F.max("_v").alias("_high"))
    upto = F.sum("_n").over(Window.partitionBy(*group_cols, "_rank").orderBy("_part"))
    placed = counted.withColumn("_upto", upto).where((F.col("_upto") - F.col("_n") < F.col("_rank")) & (F.col("_rank") <= F.col("_upto")))
    found = placed.select(*group_cols, (F.col("_rank") - F.col("_upto") + F.col("_n")).alias("_rank"), "_low", "_high")
    return found.union(sought.where("_low = _high"))
