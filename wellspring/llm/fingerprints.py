"""Document fingerprints by consistent weighted sampling.

A document is its set of five-word runs, each weighing as much as it has
characters in all places where it occurs. Every sample draws two gamma variates and a uniform one from the
hash of each run and keeps the run with the smallest result. Two documents
keep the same run, at the same quantised weight, with a probability equal to
their generalised Jaccard similarity: the weight they share over the weight
of both.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RUN_WORDS = 5
SAMPLES = 32
#: Hex digits that a fingerprint keeps of each sample.
DIGITS = 4
#: Samples computed in one row; ``samples`` is a multiple of it.
GROUP = 4
#: Bits of a run's number that hold the logarithm of its length, and how many of them are a fraction.
LENGTH_BITS, FRACTION_BITS = 16, 11
#: Steps of probability in the tables of gamma variates.
STEPS = 1024


def gamma_quantiles() -> tuple[list[float], list[float]]:
    """Gamma(2, 1) variates in the middle of, and their logarithms at the borders of, equal steps of probability."""
    x = np.concatenate((np.geomspace(1e-4, 1, 20000), np.linspace(1, 25, 40000)[1:]))
    at = lambda p: np.interp(p, 1 - (1 + x) * np.exp(-x), x)
    return at((np.arange(STEPS) + 0.5) / STEPS).tolist(), np.log(at(np.append(np.arange(1, STEPS), STEPS - 0.1) / STEPS)).tolist()


def low(value: Column, width: int, skip: int = 0) -> Column:
    """``width`` bits of a number after the lowest ``skip``."""
    return F.shiftrightunsigned(value, skip).bitwiseAND(F.lit((1 << width) - 1))


def sample(number: Column, rates: Column, sizes: Column) -> Column:
    """One sample's value of a run: its rank in the upper half, its identity in the lower.

    The lower half mixes the run with its quantised weight. Variates are read
    off tables of quantiles; only the smallest sizes, which decide most
    samples, are computed.
    """
    bits = F.xxhash64("_run", number)
    rate = F.get(rates, low(bits, 10).cast("int"))
    offset = (low(bits, 20, 10) + 0.5) / float(1 << 20)
    step = low(bits, 10, 54).cast("int")
    within = (low(bits, 24, 30) + 0.5) / float(1 << 24)
    border = F.get(sizes, step - 1)
    smallest = F.sqrt(within * (2 / STEPS))
    size = F.when(step == 0, F.log(smallest) + smallest / 3).otherwise(border + (F.get(sizes, step) - border) * within)
    level = F.floor(F.col("_weight") / rate + offset)
    rank = size - rate * (level - offset + 1)
    return F.shiftleft(((rank + 96) * float(1 << 23)).cast("long"), 32).bitwiseOR(low(F.xxhash64(bits, level), 32))


def lowest_samples(runs: DataFrame, keys: list[str], groups: int) -> DataFrame:
    """(<keys>, _group, _0, _1, ...): the smallest value of each sample, a few samples a row.

    With more samples in a row, the code that Spark generates for it gets too
    long for the JVM to compile.
    """
    rates, sizes = (F.from_json(F.lit(str(table)), "array<double>") for table in gamma_quantiles())
    rows = runs.select(*keys, "_run", "_weight", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("_group"))
    return rows.groupBy(*keys, "_group").agg(*[F.min(sample(F.col("_group") * GROUP + j, rates, sizes)).alias(f"_{j}") for j in range(GROUP)])


def counted_runs(texts: DataFrame, keys: list[str], text: str) -> DataFrame:
    """(<keys>, _run, _weight): the different runs of each text, with the logarithm of their length times their number.

    A run's number ends in its length, so sorting a text's numbers is enough
    to count its runs, row by row.
    """
    blanks = " \t\n\x0b\f\r"
    words = F.split(F.btrim(F.lower(F.coalesce(F.col(text), F.lit(""))), F.lit(blanks)), r"[ \t\n\x0B\f\r]+")

    def number(at: Column) -> Column:
        parts = [F.get("_words", at + i) for i in range(RUN_WORDS)]
        length = sum((F.coalesce(F.octet_length(p), F.lit(0)) for p in parts[1:]), F.octet_length(parts[0])) + 1
        level = F.round(F.log(length.cast("double")) * (1 << FRACTION_BITS)).cast("long")
        return F.shiftleft(F.xxhash64(*parts), LENGTH_BITS).bitwiseOR(level)

    places = F.sequence(F.lit(0), F.greatest(F.lit(0), F.size("_words") - RUN_WORDS))
    runs = texts.select(*keys, words.alias("_words")).select(*keys, F.sort_array(F.transform(places, number)).alias("_runs"))
    new = lambda i: (i == 0) | (F.get("_runs", i) != F.get("_runs", i - 1))
    runs = runs.select(*keys, "_runs", F.filter(F.sequence(F.lit(0), F.size("_runs") - 1), new).alias("_firsts"))
    # never empty; the plain form would add a filter that sorts the runs anew for each of them
    runs = runs.select(*keys, "_runs", "_firsts", F.posexplode_outer("_firsts").alias("_at", "_first"))
    count = F.coalesce(F.get("_firsts", F.col("_at") + 1), F.size("_runs")) - F.col("_first")
    runs = runs.select(*keys, F.get("_runs", F.col("_first")).alias("_run"), count.alias("_count"))
    return runs.select(*keys, "_run", (low(F.col("_run"), LENGTH_BITS) / float(1 << FRACTION_BITS) + F.log(F.col("_count").cast("double"))).alias("_weight"))


def fingerprints(texts: DataFrame, keys: list[str], text: str = "text", samples: int = SAMPLES) -> DataFrame:
    """Fingerprint every whole text: (<keys>, fingerprint), one row per distinct ``keys``.

    Case and the kind and amount of white space do not count. A text of fewer
    words is one run; null, empty and blank texts share one fingerprint. Rows
    with equal keys are fingerprinted as one document, in which a run occurs as
    often as in that row that has it most. A text's runs are reduced where they
    are read, and only its samples are shuffled.
    """
    lowest = lowest_samples(counted_runs(texts, keys, text), keys, samples // GROUP)
    digits = F.lower(F.concat(*[F.lpad(F.hex(low(F.col(f"_{j}"), 4 * DIGITS)), DIGITS, "0") for j in range(GROUP)]))
    parts = [F.max(F.when(F.col("_group") == g, digits)) for g in range(samples // GROUP)]
    return lowest.groupBy(*keys).agg(F.concat(*parts).alias("fingerprint"))


def likeness(a: Column, b: Column, samples: int = SAMPLES) -> Column:
    """Share of equal samples of two fingerprints, an estimate of the texts' similarity."""
    same = [(F.substring(a, i * DIGITS + 1, DIGITS) == F.substring(b, i * DIGITS + 1, DIGITS)).cast("int") for i in range(samples)]
    return sum(same[1:], same[0]) / F.lit(float(samples))
