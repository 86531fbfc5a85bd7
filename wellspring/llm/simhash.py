"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Two fingerprints that differ in at most ``2 * h`` bits have a variant in
common that differs from each in at most ``h``. So every fingerprint stands
for all its variants within ``h`` bits, its ball, and those with a common
variant are linked (meet in the middle). The other way round, a common variant proves that
the two are close enough, so linking all to one of them loses nothing.

A ball of two bits has 2,081 variants. They are matched by their first bits
first: a fingerprint is sent once to each group of variants that begin alike, and
the variants of a group are made where they are compared. Groups with too
many for one task are shuffled variant by variant instead.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations, repeat
from math import comb, log2

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspring.llm.graph import connected_components
from wellspring.llm.words import in_pieces
from wellspring.session import drop_scratch, write_scratch

BITS = 64
#: Variants that a group holds on average, and at most.
GROUP_VARIANTS, MOST_VARIANTS = 1 << 20, 1 << 22
#: Bytes of a text whose words are held at a time.
CHUNK_BYTES = 1 << 20
SPACE = re.compile(rb"[\x20\x09-\x0D]")


def shingle_hashes(text: bytes, words: int) -> Iterator[np.ndarray]:
    """XXH64 (seed 42) of each run of ``words`` words joined by spaces, repeats included.

    A text with fewer words gives the hash of its whole sequence, one without words none.
    """
    start, last, found = 0, [], False
    while start < len(text):
        cut = SPACE.search(text, start + CHUNK_BYTES)
        end = cut.start() if cut else len(text)
        chunk = last + text[start:end].lower().split()
        runs = len(chunk) - words + 1
        if runs > 0:
            ends = np.cumsum([len(w) + 1 for w in chunk])
            starts = np.concatenate(([0], ends[:-1]))[:runs]
            line = b" ".join(chunk)
            spans = map(slice, starts.tolist(), (ends[words - 1 :] - 1).tolist())
            yield np.fromiter(map(xxhash.xxh64_intdigest, map(line.__getitem__, spans), repeat(42)), np.uint64, runs)
            found = True
        last = chunk[max(0, len(chunk) - words + 1) :]
        start = end
    if last and not found:
        yield np.array([xxhash.xxh64_intdigest(b" ".join(last), 42)], np.uint64)


def simhash(text: bytes, words: int) -> int:
    """A bit is set if it is in over half of the text's shingle hashes; signed."""
    ones, total = np.zeros(BITS, np.int64), 0
    for hashes in shingle_hashes(text, words):
        for i in range(0, len(hashes), 1 << 14):
            part = hashes[i : i + (1 << 14)]
            ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
        total += len(hashes)
    return int(np.packbits(2 * ones > total).view(np.int64)[0])


def fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """(doc, fingerprint) for rows (doc, text); a null text has no words."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_pieces(batches, "text"):
            prints = [simhash(t or b"", words) for t in part.column("text").cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("doc"), pa.array(prints, pa.int64())], ["doc", "fingerprint"])

    return docs.mapInArrow(work, "doc long, fingerprint long")


def ball_size(bits: int, radius: int) -> int:
    return sum(comb(bits, n) for n in range(radius + 1))


@lru_cache(maxsize=8)
def flips(bits: int, radius: int) -> np.ndarray:
    """All numbers with at most ``radius`` of the lowest ``bits`` bits set."""
    return np.array([sum(1 << b for b in chosen) for n in range(radius + 1) for chosen in combinations(range(bits), n)], np.uint64)


def variants(fingerprint: np.ndarray, left: np.ndarray, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(variant, row) with at most ``left`` of the lowest ``bits`` bits changed, which alone are given."""
    low = fingerprint & np.uint64((1 << bits) - 1)
    for radius in np.unique(left):
        row = np.flatnonzero(left == radius)
        masks = flips(bits, int(radius))
        yield (low[row][:, None] ^ masks).ravel(), np.repeat(row, len(masks))


def links_within_groups(groups: DataFrame, bits: int) -> DataFrame:
    """(a, b): documents of which variants in one group are equal, each with the smallest document of that variant."""

    def work(table: pa.Table) -> pa.Table:
        doc = table["doc"].to_numpy()
        found = list(variants(table["fingerprint"].to_numpy().view(np.uint64), table["left"].to_numpy(), bits))
        variant, row = (np.concatenate(columns) for columns in zip(*found, strict=True))
        order = np.argsort(variant)
        variant = variant[order]
        same = variant[1:] == variant[:-1]
        shared = np.concatenate((same, [False])) | np.concatenate(([False], same))
        variant, owner = variant[shared], doc[row[order[shared]]]
        if not len(variant):
            return pa.table({"a": owner, "b": owner})
        starts = np.flatnonzero(np.diff(variant, prepend=~variant[:1]))
        hub = np.repeat(np.minimum.reduceat(owner, starts), np.diff(starts, append=len(owner)))
        pairs = np.unique(np.stack((owner, hub))[:, owner != hub], axis=1)
        return pa.table({"a": pairs[0], "b": pairs[1]})

    return groups.select("prefix", "doc", "fingerprint", "left").groupBy("prefix").applyInArrow(work, "a long, b long")


def links_by_variant(groups: DataFrame, bits: int) -> DataFrame:
    """The same links for groups of any size; no more fingerprints than a ball has variants share one."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                prefix, doc, fingerprint, left = (c.to_numpy() for c in batch.slice(i, 256).columns)
                for variant, row in variants(fingerprint.view(np.uint64), left, bits):
                    columns = prefix[row], variant.view(np.int64), doc[row]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["prefix", "variant", "doc"])

    made = groups.select("prefix", "doc", "fingerprint", "left").mapInArrow(work, "prefix long, variant long, doc long")
    shared = made.groupBy("prefix", "variant").agg(F.min("doc").alias("b"), F.collect_list("doc").alias("docs")).where(F.size("docs") > 1)
    return shared.select(F.explode("docs").alias("a"), "b").where("a <> b").distinct()


def links(prints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that join all documents of ``prints`` (doc, fingerprint) whose fingerprints differ in ``distance`` bits or less.

    No fingerprint may come twice.
    """
    radius = distance // 2
    head = min(40, max(4, round(log2(max(1, prints.count()) * ball_size(BITS, radius) / GROUP_VARIANTS))))
    bits = BITS - head
    masks = F.explode(F.array(*[F.lit(int(m)).cast("long") for m in flips(head, radius)]))
    grouped = prints.select("doc", "fingerprint", masks.alias("mask")).select(
        F.shiftrightunsigned("fingerprint", bits).bitwiseXOR(F.col("mask")).alias("prefix"),
        "doc", "fingerprint", (F.lit(radius) - F.bit_count("mask")).cast("int").alias("left"),
    )
    grouped = write_scratch(grouped, "fingerprint-groups")
    size = F.element_at(F.array(*[F.lit(ball_size(bits, r)).cast("long") for r in range(radius + 1)]), F.col("left") + 1)
    crowded = grouped.groupBy("prefix").agg(F.sum(size).alias("n")).where(F.col("n") > MOST_VARIANTS).select("prefix")
    crowded = write_scratch(crowded, "crowded-groups")
    small = links_within_groups(grouped.join(crowded, "prefix", "left_anti"), bits)
    found = write_scratch(small.union(links_by_variant(grouped.join(crowded, "prefix", "left_semi"), bits)).distinct(), "fingerprint-links")
    drop_scratch(grouped, crowded)
    return found


def near_duplicates(docs: DataFrame, words: int = 4, distance: int = 4, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose fingerprints differ in at most ``distance`` bits, an even number.

    Returns (<key>, fingerprint, component_id): 16 hexadecimal digits, and the
    smallest key reachable over links, itself included. A fingerprint is the
    majority, bit by bit, of the hashes of all runs of ``words`` words. Words
    are parted by ASCII white space and lower-cased in A-Z. A text with fewer words
    counts as one run; the fingerprint of a text without words, or of null, is
    zero, and links like any other. Rows without a key are
    left out; equal rows count once.
    """
    if distance % 2 or not 0 <= distance <= 6:
        raise ValueError("distance must be 0, 2, 4 or 6")
    texts = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    members = write_scratch(fingerprints(texts, words), "fingerprints")
    firsts = write_scratch(members.groupBy("fingerprint").agg(F.min("doc").alias("doc")), "first-fingerprints")
    found = links(firsts, distance)
    groups = connected_components(found).withColumnRenamed("node", "doc")
    labels = firsts.join(groups, "doc", "left").select("fingerprint", F.coalesce("component", "doc").alias("component_id"))
    drop_scratch(found)
    named = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return members.distinct().join(labels, "fingerprint").select(F.col("doc").alias(key), named, "component_id")
