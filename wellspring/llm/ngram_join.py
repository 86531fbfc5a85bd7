"""Near-duplicate documents by a blocked sparse product of documents and n-grams.

The product of the document by n-gram matrix with its transpose holds the
overlap of every two documents. Only a part of it is needed. Cut the range of
n-gram hashes into zones: if two sets are similar enough as a whole, they are
so in some zone too. There they share one of their first n-grams in one common
order, their numbers of n-grams are close, and so are their sketches: 512 bits
of which each n-gram flips one. The product yields only pairs that meet all
three, however many variants a text has, and these are compared in full.

Before that, documents whose samples of n-grams agree are compared with a
few likely matches each. Most variants of a text are in one group by then, and the
product leaves out pairs within a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellspring.llm.graph import connected_components
from wellspring.llm.words import in_pieces, mix, shingle_sets
from wellspring.session import drop_scratch, write_scratch

#: Most n-grams whose frequency is sent to all tasks (16 MB).
KNOWN_FREQUENCIES = 1 << 20
#: Most n-grams that a zone has on average.
ZONE_GRAMS = 256
#: Keys by which likely matches are found, and n-grams in each.
BANDS, BAND_GRAMS = 16, 6
#: Likely matches that a set is compared with at most before the exact search.
LIKELY_MATCHES = 4
#: Columns of a sketch, 64 bits each.
SKETCH = [f"sketch{i}" for i in range(8)]
#: What ``describe`` returns.
DESCRIPTION = pa.schema([(c, pa.int32() if c == "fine" else pa.int64()) for c in ("doc", "size", "grams", "gram", "n", "band", "fine", "zone", *SKETCH)])


def set_hash(grams: np.ndarray) -> int:
    """One number for a set of n-grams; equal sets have equal numbers."""
    return int(mix(np.sum(mix(grams ^ np.uint64(0x5851F42D4C957F2D)), keepdims=True, dtype=np.uint64) + np.uint64(len(grams)))[0].view(np.int64))


def slices(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for part in in_pieces(batches, "text", 8 << 20):
        yield part, shingle_sets(part.column(1), words)


def long_array(values: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(values).view(np.int64), pa.int64())


def level(size: int) -> int:
    """How fine the zones of a set of this size are: 4 to this power, with up to ``ZONE_GRAMS`` n-grams each."""
    fine = 0
    while size > ZONE_GRAMS << 2 * fine:
        fine += 1
    return fine


def levels(size: int, similarity: float) -> range:
    """Levels at which a set meets similar ones; two sets meet at the level of the larger one."""
    return range(level(size), level(int(size / similarity + 1e-9)) + 1)


def zones(grams: np.ndarray, fine: int) -> np.ndarray:
    return (grams >> np.uint64(64 - 2 * fine)).astype(np.int64) if fine else np.zeros(len(grams), np.int64)


def sketches(grams: np.ndarray, fine: int) -> np.ndarray:
    """The numbers of ``SKETCH`` for each zone."""
    bits = 64 * len(SKETCH)
    place = zones(grams, fine) * bits + (mix(grams) % np.uint64(bits)).astype(np.int64)
    odd = np.bincount(place, minlength=bits << 2 * fine) & 1
    return np.packbits(odd.astype(bool)).view(np.int64).reshape(-1, len(SKETCH))


def band_keys(grams: np.ndarray) -> np.ndarray:
    """Keys of a sorted set, each from a few n-grams spread over it; the more similar two sets are, the more keys they share."""
    edges = np.arange(BANDS * BAND_GRAMS, dtype=np.uint64) * np.uint64((1 << 64) // (BANDS * BAND_GRAMS))
    sample = mix(grams[np.searchsorted(grams, edges) % len(grams)] + edges)
    return mix(sample.reshape(BAND_GRAMS, BANDS).sum(axis=0, dtype=np.uint64))


def describe(docs: DataFrame, words: int, similarity: float) -> DataFrame:
    """Rows (doc, size, grams) per document, (gram, n) per n-gram that a slice of documents repeats, (band, grams, size) per key of a set, and (fine, zone, n, sketch, grams) per zone of a set."""

    def rows(**columns: pa.Array) -> pa.RecordBatch:
        n = len(next(iter(columns.values())))
        return pa.RecordBatch.from_arrays([columns[f.name] if f.name in columns else pa.nulls(n, f.type) for f in DESCRIPTION], schema=DESCRIPTION)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, sets in slices(batches, words):
            hashes = [set_hash(s) if len(s) else None for s in sets]
            yield rows(doc=part.column(0), size=pa.array([len(s) for s in sets], pa.int64()), grams=pa.array(hashes, pa.int64()))
            different = {name: s for name, s in zip(hashes, sets, strict=True) if len(s)}
            if not different:
                continue
            grams, n = np.unique(np.concatenate(list(different.values())), return_counts=True)
            yield rows(gram=long_array(grams[n > 1]), n=pa.array(n[n > 1], pa.int64()))
            names, sizes = np.array(list(different), np.int64), np.array([len(s) for s in different.values()], np.int64)
            bands = np.concatenate([band_keys(s) for s in different.values()])
            yield rows(band=long_array(bands), grams=pa.array(np.repeat(names, BANDS)), size=pa.array(np.repeat(sizes, BANDS)))
            each = [(name, fine, s) for name, s in different.items() for fine in levels(len(s), similarity)]
            lengths = [1 << 2 * fine for _, fine, _ in each]
            sketch = np.concatenate([sketches(s, fine) for _, fine, s in each])
            yield rows(
                grams=pa.array(np.repeat(np.array([name for name, _, _ in each], np.int64), lengths)), fine=pa.array(np.repeat(np.array([fine for _, fine, _ in each], np.int32), lengths)),
                zone=pa.array(np.concatenate([np.arange(k) for k in lengths])), n=pa.array(np.concatenate([np.bincount(zones(s, fine), minlength=1 << 2 * fine) for _, fine, s in each])),
                **{name: pa.array(np.ascontiguousarray(sketch[:, i])) for i, name in enumerate(SKETCH)},
            )

    return docs.mapInArrow(work, ", ".join(f"{f.name} {'int' if f.name == 'fine' else 'long'}" for f in DESCRIPTION))


def frequent_grams(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent n-grams, sorted, and their counts.

    The cut is the lowest count that at most ``KNOWN_FREQUENCIES`` n-grams
    reach. It shapes only the order of n-grams, not the result of the join.
    """
    totals = counts.groupBy("gram").agg(F.sum("n").alias("n"))
    level = F.floor(F.log2("n") * 8).cast("int")
    cut, room = 1 << 30, KNOWN_FREQUENCIES
    for row in totals.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():  # a few hundred rows at most
        room -= row["count"]
        if room < 0:
            break
        cut = row["level"]
    table = totals.where(level >= cut).toPandas().sort_values("gram")
    grams = table["gram"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(grams)
    return grams[order], table["n"].to_numpy(np.int64)[order]


def needed(size: Column, similarity: float) -> Column:
    return F.ceil(size * F.lit(similarity) - 1e-9)


def first_grams(docs: DataFrame, words: int, similarity: float, known: tuple[np.ndarray, np.ndarray], frequent: bool) -> DataFrame:
    """(gram, fine, grams, size) for the first n-grams in each zone of a document, in the order of frequency, then hash.

    A zone shows so many that two similar ones share at least one of them.
    Those in the table of frequencies are given if ``frequent``, the others if not.
    """
    table = docs.sparkSession.sparkContext.broadcast(known)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, counts = table.value
        for _, sets in slices(batches, words):
            done, out = set(), []
            for s in sets:
                if not len(s) or (name := set_hash(s)) in done:
                    continue
                done.add(name)
                count = np.zeros(len(s), np.int64)
                if len(grams):
                    at = np.minimum(np.searchsorted(grams, s), len(grams) - 1)
                    count = np.where(grams[at] == s, counts[at], 0)
                for fine in levels(len(s), similarity):
                    zone = zones(s, fine)
                    n = np.bincount(zone)
                    order = np.lexsort((count, zone))
                    rank = np.arange(len(s)) - (np.cumsum(n) - n)[zone]
                    first = order[rank < (n - np.ceil(similarity * n - 1e-9) + 1)[zone]]
                    out.append((s[first[(count[first] > 0) == frequent]], fine, name, len(s)))
            if out:
                lengths = [len(x[0]) for x in out]
                repeated = lambda i, kind: pa.array(np.repeat(np.array([x[i] for x in out], kind), lengths))
                yield pa.RecordBatch.from_arrays([long_array(np.concatenate([x[0] for x in out])), repeated(1, np.int32), repeated(2, np.int64), repeated(3, np.int64)], ["gram", "fine", "grams", "size"])

    return docs.mapInArrow(work, "gram long, fine int, grams long, size long")


def gram_arrays(docs: DataFrame, words: int) -> DataFrame:
    """(grams, items): the n-grams of each document as an array."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, sets in slices(batches, words):
            found = {set_hash(s): s.view(np.int64) for s in sets if len(s)}
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.int64()), pa.array(list(found.values()), pa.list_(pa.int64()))], ["grams", "items"])

    return docs.mapInArrow(work, "grams long, items array<long>")


def similar(pairs: DataFrame, members: DataFrame, texts: DataFrame, words: int, similarity: float) -> DataFrame:
    """Those pairs (a, b) of n-gram sets whose Jaccard similarity is high enough.

    Only texts with a set in ``pairs`` are read again, one for each set.
    """
    pairs = write_scratch(pairs, "set-pairs")
    wanted = pairs.select(F.col("a").alias("grams")).union(pairs.select("b")).distinct()
    owners = members.join(wanted, "grams", "left_semi").groupBy("grams").agg(F.min("doc").alias("doc"))
    # as a table of known size it is sent to the texts if it is small, which spares their shuffle
    owners = write_scratch(owners.select("doc"), "set-owners")
    arrays = write_scratch(gram_arrays(texts.join(owners, "doc", "left_semi"), words), "gram-arrays")
    both = pairs.join(arrays.select(F.col("grams").alias("a"), F.col("items").alias("x")), "a").join(arrays.select(F.col("grams").alias("b"), F.col("items").alias("y")), "b")
    shared = F.size(F.array_intersect("x", "y"))
    found = write_scratch(both.where(shared >= (F.size("x") + F.size("y") - shared) * F.lit(similarity) - 1e-9).select("a", "b"), "links")
    drop_scratch(pairs, owners, arrays)
    return found


def differing_bits(x: str, y: str) -> Column:
    """Bits in which the sketches with these suffixes differ."""
    return sum((F.bit_count(F.col(c + x).bitwiseXOR(F.col(c + y))) for c in SKETCH), F.lit(0))


def suffixed(table: DataFrame, end: str, *same: str) -> DataFrame:
    return table.select(*[F.col(c).alias(c if c in same else c + end) for c in table.columns])


def likely_matches(bands: DataFrame, sketched: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) of sets: each set that shares a key with others, and those most like it among its neighbours under each key."""
    order, owner = Window.partitionBy("band").orderBy("grams"), F.struct("grams", "size")
    beside = F.array_compact(F.array(*[F.lag(owner, i).over(order) for i in (-3, -2, -1, 1, 2, 3)]))
    size, other = F.col("size"), F.col("other.size")
    pairs = bands.withColumn("beside", beside).where(F.size("beside") > 0).select("grams", "size", F.explode("beside").alias("other"))
    pairs = pairs.where(F.least(size, other) >= needed(F.greatest(size, other), similarity)).select(F.col("grams").alias("grams_x"), F.col("other.grams").alias("grams_y")).distinct()
    first = sketched.where("zone = 0")
    both = pairs.join(suffixed(first, "_x", "fine"), "grams_x").join(suffixed(first, "_y", "fine"), ["grams_y", "fine"])
    best = F.slice(F.array_sort(F.collect_set(F.struct(differing_bits("_x", "_y").alias("bits"), "grams_y"))), 1, LIKELY_MATCHES)
    found = both.groupBy(F.col("grams_x").alias("a")).agg(best.alias("best")).select("a", F.explode("best.grams_y").alias("b"))
    return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_duplicates(docs: DataFrame, words: int = 5, similarity: float = 0.75, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose sets of ``words``-word n-grams have a Jaccard similarity of ``similarity`` or more.

    Returns (<key>, n_shingles, component_id): the size of the document's set
    and the smallest key reachable over links between similar documents,
    itself included. Words are parted by ASCII white space and lower-cased in
    A-Z; a text with fewer words is one n-gram. Documents without words link
    with nothing. Rows without a key are left out; a repeated row counts once.

    Documents with equal sets count as one from the start. Others are first
    linked to a few likely matches each; only documents that this leaves in
    different groups are then paired, so a group of many near copies is not
    expanded into all its pairs.
    """
    texts = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    described = write_scratch(describe(texts, words, similarity), "document-sets")
    members = write_scratch(described.where("doc is not null").select("doc", "size", "grams").distinct(), "documents")
    known = frequent_grams(described.where("gram is not null").select("gram", "n"))
    sketched = described.where("zone is not null").select("grams", "fine", "zone", "n", *SKETCH).distinct()
    likely = likely_matches(described.where("band is not null").select("band", "grams", "size").distinct(), sketched, similarity)
    links = similar(likely, members, texts, words, similarity)
    groups = connected_components(links)

    # an n-gram outside the table of frequencies has few documents; frequent ones are summed before they move
    each = Window.partitionBy("gram", "fine")
    rare = first_grams(texts, words, similarity, known, False).withColumns({"low": F.min("grams").over(each), "high": F.max("grams").over(each)})
    columns = write_scratch(first_grams(texts, words, similarity, known, True), "frequent-grams")
    several = columns.groupBy("gram", "fine").agg(F.min("grams").alias("low"), F.max("grams").alias("high")).where("low <> high")
    names = ["gram", "fine", "grams", "size"]
    shared = rare.where("low <> high").select(*names).union(columns.join(several, ["gram", "fine"]).select(*names)).distinct()
    grouped = write_scratch(shared.join(groups, F.col("grams") == F.col("node"), "left").select(*names, F.coalesce("component", "grams").alias("part")), "shared-grams")
    drop_scratch(columns)
    mixed = grouped.groupBy("gram", "fine").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low <> high").select("gram", "fine")
    zone = F.when(F.col("fine") == 0, 0).otherwise(F.expr("shiftrightunsigned(gram, 64 - 2 * fine)"))
    between = write_scratch(grouped.join(mixed, ["gram", "fine"]).withColumn("zone", zone).join(sketched, ["grams", "fine", "zone"]).drop("zone"), "grams-between-groups")
    drop_scratch(grouped, described)
    close = [F.least(f"{c}_x", f"{c}_y") >= needed(F.greatest(f"{c}_x", f"{c}_y"), similarity) for c in ("size", "n")]
    alike = differing_bits("_x", "_y") <= (F.col("n_x") + F.col("n_y")) * F.lit((1 - similarity) / (1 + similarity)) + 1e-9
    product = suffixed(between, "_x", "gram", "fine").join(suffixed(between, "_y", "gram", "fine"), ["gram", "fine"])
    found = product.where((F.col("grams_x") < F.col("grams_y")) & (F.col("part_x") != F.col("part_y")) & close[0] & close[1] & alike)
    more = similar(found.select(F.col("grams_x").alias("a"), F.col("grams_y").alias("b")).distinct(), members, texts, words, similarity)
    drop_scratch(between)
    groups = connected_components(links.union(more))
    drop_scratch(links, more)

    labelled = members.join(groups, F.col("grams") == F.col("node"), "left").select("doc", "size", F.coalesce("component", "grams").alias("part"))
    smallest = labelled.where("part is not null").groupBy("part").agg(F.min("doc").alias("component_id"))
    return labelled.join(smallest, "part", "left").select(F.col("doc").alias(key), F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc").alias("component_id"))


def keep_one_of_each(docs: DataFrame, words: int = 5, similarity: float = 0.75, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document, that of the smallest key, left of every group of near duplicates.

    Rows without a key stay.
    """
    later = near_duplicates(docs, words, similarity, key, text).where(F.col(key) != F.col("component_id")).select(F.col(key).alias("_later"))
    return docs.join(later, F.col(key) == F.col("_later"), "left_anti")
