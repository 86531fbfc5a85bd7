"""Remove lines that repeat earlier ones, exactly or nearly, across all documents.

Two lines match when the Jaccard similarity of their sets of words is high
enough. The words of a line are put in one order, rare ones first, and
neighbours in that order are paired. A word that only one of two lines has
breaks at most one pair that they share, so matching lines share pairs among
the first half or so of each (prefix filter). Pairs are far rarer than words,
so few other lines share one. Those that do must have similar sizes (length
filter) and sketches that differ in few bits, and are then compared word by word.
A sketch has 64 bits; each word flips one, so two of them differ in no more bits
than the lines do in words. So many words of long lines may differ that this tells
nothing; their sketches count words in 32 groups instead.

Most repeated lines are found before that: lines whose words have the same
smallest hashes are likely to match, and each is compared with the earliest of
them. Word pairs are then used only to look for matches of the other lines, so
many variants of one line do not make all their pairs.

Lines of a few words need not share a pair. They match when what is left of
each without a word or so is the same, so those parts are compared instead.

The pairs are dealt to blocks by hash, many to a row; a block is a small,
bounded piece of work for one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import ceil, floor

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wellspring.llm.words import WHITE_SPACE, in_pieces, mix, word_hashes
from wellspring.session import drop_scratch, write_scratch

#: Groups of words, by hash, whose occurrences are counted; the counts go to every task.
WORD_GROUPS = 1 << 16
#: Word pairs that a block holds on average.
BLOCK_PAIRS = 1 << 19
#: Lines that are worked on at a time.
SLICE_LINES = 1 << 16
#: Pairs that matching lines share among their first ones, at least.
SHARED_PAIRS = 2
#: Keys of smallest hashes that a line gets, and hashes in each.
BANDS, BAND_HASHES = 3, 3
#: Words from which on the sketch of a line counts words instead of flipping bits.
COUNTED_WORDS = 64
#: Pairs of lines that are compared at a time.
COMPARED_PAIRS = 1 << 20
#: A word pair of a line as it is sent to its block; ``size`` is twice the number of words, plus one if the line needs no match; only long lines have ``more`` of a sketch.
PAIR = np.dtype([("key", "<u4"), ("doc", "<i8"), ("at", "<i4"), ("size", "<u4"), ("sketch", "<u8"), ("more", "<u8")])
#: Lines that match less than this would need far too many parts.
LEAST_SIMILARITY = 0.65
#: What ``describe`` returns.
DESCRIPTION = pa.schema([("word_group", pa.int64()), ("n", pa.int64()), ("line", pa.int64()), ("doc", pa.int64()), ("at", pa.int32()), ("part", pa.int64()), ("kept", pa.int32()), ("size", pa.int32()), ("band", pa.int64()), ("sketch", pa.int64())])


def paired_size(similarity: float) -> int:
    """Number of words from which on two matching lines share ``SHARED_PAIRS`` pairs."""
    return ceil((1 + SHARED_PAIRS) / (2 * similarity - 1) - 1e-9)


def in_order_of_words(docs: np.ndarray, at: np.ndarray, words: np.ndarray, size: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lines of enough words, those with the same words together; a number for these words; and which line is their first."""
    ends = np.cumsum(size)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(words), dtype=np.uint64)))
    line = mix(sums[ends] - sums[ends - size] + size.astype(np.uint64))
    long = np.flatnonzero(size >= min_words)
    long = long[np.lexsort((at[long], docs[long], line[long]))]
    return long, line[long], np.diff(line[long], prepend=~line[long][:1]) != 0


def short_parts(words: np.ndarray, size: np.ndarray, similarity: float) -> Iterator[tuple[np.ndarray, np.ndarray, int, int]]:
    """(part, line, words of the line, words of the part): all that a match could have in common with each line.

    Covers matches of two lines of which one is too short for word pairs.
    """
    start, short = np.cumsum(size) - size, paired_size(similarity) - 1
    for n in range(1, floor(short / similarity + 1e-9) + 1):
        line = np.flatnonzero(size == n)
        table = mix(words[start[line][:, None] + np.arange(n)])
        for kept in range(ceil(similarity * n - 1e-9), min(n, short) + 1):
            for chosen in combinations(range(n), kept):
                yield mix(table[:, chosen].sum(axis=1, dtype=np.uint64) + np.uint64(kept)), line, n, kept


def sketches(words: np.ndarray, size: np.ndarray) -> np.ndarray:
    """64 bits for each line, all of which have words; every word flips one."""
    return np.bitwise_xor.reduceat(np.uint64(1) << (mix(words) >> np.uint64(58)), np.cumsum(size) - size)


def counting_sketches(words: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Two times 16 counts of 4 bits for each line, all of which have words; a count that is full starts again from zero."""
    groups = np.repeat(np.arange(len(size)), size) * 32 + (mix(words) >> np.uint64(59)).astype(np.int64)
    counts = np.bincount(groups, minlength=len(size) * 32).reshape(-1, 2, 16).astype(np.uint64) % np.uint64(16)
    return (counts << np.arange(0, 64, 4, dtype=np.uint64)).sum(axis=2, dtype=np.uint64)


def differing_counts(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Words that only one of two lines has, at least, by one half of their counting sketches."""
    low, full = np.uint64(0x0F0F0F0F0F0F0F0F), np.uint64(0x1010101010101010)
    total = np.zeros(len(a), np.int64)
    for shift in (np.uint64(0), np.uint64(4)):
        more = ((a >> shift & low | full) - (b >> shift & low) & low).view(np.uint8).reshape(-1, 8)
        total += np.minimum(more, 16 - more).sum(axis=1, dtype=np.int64)
    return total


def band_keys(words: np.ndarray, size: np.ndarray) -> Iterator[np.ndarray]:
    """Keys of each line, all of which have words; the more two lines match, the likelier they share one."""
    start, hashes = np.cumsum(size) - size, mix(words)
    factors = mix(np.arange(1, BANDS * BAND_HASHES + 1, dtype=np.uint64)).reshape(BANDS, BAND_HASHES) | np.uint64(1)
    for band in factors:
        key = np.full(len(size), band[0])
        for factor in band:
            key = mix(key + np.minimum.reduceat(hashes * factor, start))
        yield key


def described_rows(**columns: pa.Array) -> pa.RecordBatch:
    """Rows of a description that have only these columns."""
    n = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays([columns[f.name] if f.name in columns else pa.nulls(n, f.type) for f in DESCRIPTION], schema=DESCRIPTION)


def describe(texts: DataFrame, similarity: float) -> DataFrame:
    """Rows (word_group, n) with counts of words, (line, doc, at) for each line, (part, kept, size, doc, at) for parts of short ones, and (band, size, sketch, doc, at) for others.

    ``line`` stands for the line's set of words; it is null if a line before
    it in the same slice has the same words. Such a line has no parts or bands.
    """
    none = np.zeros(WORD_GROUPS, np.uint64)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(WORD_GROUPS, np.int64)
        for part in in_pieces(batches, "text", 8 << 20):
            for docs, at, lines in split_lines(part.column("doc").to_numpy(), part.column("text")):
                words, size = ranked_words(lines, none)
                n += np.bincount((words % WORD_GROUPS).astype(np.int64), minlength=WORD_GROUPS)
                filled, line, new = in_order_of_words(docs, at, words, size, 1)
                chosen = np.zeros(len(size), bool)
                chosen[filled[new]] = True
                for key, short, length, kept in short_parts(words[np.repeat(chosen, size)], size[chosen], similarity):
                    place = np.flatnonzero(chosen)[short]
                    counts = {"kept": pa.array(np.full(len(key), kept, np.int32)), "size": pa.array(np.full(len(key), length, np.int32))}
                    yield described_rows(part=pa.array(key.view(np.int64)), doc=pa.array(docs[place]), at=pa.array(at[place]), **counts)
                long = chosen & (size >= paired_size(similarity))
                if long.any():
                    some, lengths = words[np.repeat(long, size)], size[long]
                    columns = {"size": lengths.astype(np.int32), "sketch": sketches(some, lengths).view(np.int64), "doc": docs[long], "at": at[long]}
                    for key in band_keys(some, lengths):
                        yield described_rows(band=pa.array(key.view(np.int64)), **{name: pa.array(column) for name, column in columns.items()})
                docs, at = docs[filled], at[filled]
                first = np.flatnonzero(new)[np.cumsum(new) - 1]
                keep = new | (docs != docs[first]) | (at != at[first])
                yield described_rows(line=pa.array(line.view(np.int64), mask=~new).filter(pa.array(keep)), doc=pa.array(docs[keep]), at=pa.array(at[keep]))
        groups = np.flatnonzero(n)
        yield described_rows(word_group=pa.array(groups), n=pa.array(n[groups]))

    return texts.mapInArrow(work, "word_group long, n long, line long, doc long, at int, part long, kept int, size int, band long, sketch long")


def word_levels(counts: DataFrame) -> tuple[np.ndarray, int]:
    """Binary logarithm of the number of words in each group, and the number of all words."""
    levels, total = np.zeros(WORD_GROUPS, np.uint64), 0
    for row in counts.groupBy("word_group").agg(F.sum("n").alias("n")).collect():  # at most one row a group
        levels[row["word_group"]] = row["n"].bit_length()
        total += row["n"]
    return levels, total


def same_lines(lines: DataFrame) -> DataFrame:
    """(doc, lines): the places of lines with the same words as an earlier line."""
    place = F.struct("doc", "at")
    first = F.min(place).over(Window.partitionBy("line"))
    later = lines.where("line is not null").withColumn("first", first).where(place != F.col("first")).select("doc", "at")
    return later.union(lines.where("line is null").select("doc", "at")).groupBy("doc").agg(F.collect_set("at").alias("lines"))


def matching_short_lines(parts: DataFrame, similarity: float) -> DataFrame:
    """Lines (doc, at) that have enough words in common with an earlier one, by their parts."""
    place = F.struct("doc", "at")
    firsts = parts.groupBy("part", F.col("size").alias("first_size")).agg(F.min(place).alias("first"))
    enough = F.col("kept") >= shared_at_least(F.col("size"), F.col("first_size"), similarity)
    return parts.join(firsts, "part").where(enough & (F.col("first") < place)).select("doc", "at").distinct()


def ranked_words(lines: pa.Array, levels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct words of each line as 48-bit numbers that sort by rarity, line after line, and how many each has."""
    first, (words,) = word_hashes(lines, WHITE_SPACE)
    line = np.repeat(np.arange(len(lines), dtype=np.uint64), np.diff(first))
    both = np.sort(line << np.uint64(48) | levels[words % WORD_GROUPS] << np.uint64(42) | words % np.uint64(1 << 42))
    both = both[np.diff(both, prepend=~both[:1]) != 0]
    return both & np.uint64((1 << 48) - 1), np.bincount((both >> np.uint64(48)).astype(np.int64), minlength=len(lines))


def split_lines(docs: np.ndarray, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array]]:
    """(document, place in it, line) of all lines, a slice at a time."""
    parts = pc.split_pattern(texts, "\n")
    n = pc.fill_null(pc.list_value_length(parts), 0).to_numpy(zero_copy_only=False)
    lines = pc.list_flatten(parts)
    at = np.arange(len(lines)) - np.repeat(np.cumsum(n) - n, n)
    docs = np.repeat(docs, n)
    for i in range(0, len(lines), SLICE_LINES):
        yield docs[i : i + SLICE_LINES], at[i : i + SLICE_LINES].astype(np.int32), lines.slice(i, SLICE_LINES)


def places_in(docs: np.ndarray, lines: pa.Array) -> np.ndarray:
    """One number for each document, by its number in the slice, and place in its list ``lines``."""
    n = pc.fill_null(pc.list_value_length(lines), 0).to_numpy(zero_copy_only=False)
    return np.repeat(docs, n) << 32 | pc.list_flatten(lines).to_numpy()


def first_pairs(words: np.ndarray, size: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Key and line of the first pairs of neighbouring words of each line."""
    line = np.repeat(np.arange(len(size)), size)
    rank = np.arange(len(words)) - (np.cumsum(size) - size)[line]
    # of the size - 1 pairs, matching lines share at least (2 * similarity - 1) * size - 1
    shown = size - np.ceil((2 * similarity - 1) * size - 1 - 1e-9) + SHARED_PAIRS - 1
    pair = np.flatnonzero(rank < np.minimum(shown, size - 1)[line])
    return mix(words[pair] * np.uint64(0x9E3779B97F4A7C15) + mix(words[pair + 1])), line[pair]


def packed(pairs: np.ndarray) -> bytes:
    """All first bytes, then all second ones and so on: most of them are zero, and compress well side by side."""
    pairs["doc"][1:] = np.diff(pairs["doc"])
    return pairs.view(np.uint8).reshape(-1, PAIR.itemsize).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    pairs = np.frombuffer(data, np.uint8).reshape(PAIR.itemsize, -1).T.copy().view(PAIR).ravel()
    pairs["doc"] = np.cumsum(pairs["doc"])
    return pairs


def dealt_pairs(texts: DataFrame, levels: np.ndarray, blocks: int, similarity: float) -> DataFrame:
    """The first word pairs of all lines that are long enough and not ``same`` as earlier ones; one row for each block and slice.

    Lines that are ``near`` an earlier one need no match, but may be one.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_pieces(batches, "text", 8 << 20):
            same, near = (places_in(np.arange(len(part)), part.column(c)) for c in ("same", "near"))
            for row, at, lines in split_lines(np.arange(len(part)), part.column("text")):
                docs, place = part.column("doc").to_numpy()[row], row << 32 | at
                words, size = ranked_words(lines, levels)
                long, _, new = in_order_of_words(docs, at, words, size, paired_size(similarity))
                chosen = np.zeros(len(size), bool)
                chosen[long[new]] = True
                chosen &= ~np.isin(place, same)
                if not chosen.any():
                    continue
                words, size = words[np.repeat(chosen, size)], size[chosen]
                docs, at, known = docs[chosen], at[chosen], np.isin(place[chosen], near)
                sketch, more, counted = sketches(words, size), np.zeros(len(size), np.uint64), size >= COUNTED_WORDS
                sketch[counted], more[counted] = counting_sketches(words[np.repeat(counted, size)], size[counted]).T
                key, line = first_pairs(words, size, similarity)
                block = (key % np.uint64(blocks)).astype(np.int64)
                order = np.argsort(block, kind="stable")
                line, pairs = line[order], np.empty(len(order), PAIR)
                pairs["key"] = key[order] >> np.uint64(32)
                for name, column in (("doc", docs), ("at", at), ("size", size * 2 + known), ("sketch", sketch), ("more", more)):
                    pairs[name] = column[line]
                n = np.bincount(block, minlength=blocks)
                some = np.flatnonzero(n)
                yield pa.RecordBatch.from_arrays([pa.array(some), pa.array([packed(p) for p in np.split(pairs, np.cumsum(n[some])[:-1])], pa.binary())], ["block", "pairs"])

    return texts.mapInArrow(work, "block long, pairs binary")


def shared_at_least(a, b, similarity: float):
    """Overlap of sets of ``a`` and ``b`` words that reaches the similarity."""
    return (a + b) * (similarity / (1 + similarity)) - 1e-9


def differing_at_most(a, b, similarity: float):
    """Words that only one of two sets of ``a`` and ``b`` words has, if they reach the similarity."""
    return (a + b) * ((1 - similarity) / (1 + similarity)) + 1e-9


def lines_sharing_pairs(pairs: DataFrame, similarity: float) -> DataFrame:
    """Lines (doc, at) in need of a match and the earlier lines (first_doc, first_at) that share a word pair and may match; a row for each pair."""

    def work(table: pa.Table) -> pa.Table:
        pairs = np.concatenate([unpacked(p.as_buffer()) for p in table["pairs"]])
        order = np.argsort(pairs["key"])
        equal = np.diff(pairs["key"][order]) == 0
        pairs = pairs[order[np.concatenate((equal, [False])) | np.concatenate(([False], equal))]]
        pairs = pairs[np.lexsort((pairs["at"], pairs["doc"], pairs["key"]))]
        key, doc, at, size, sketch, more = (np.ascontiguousarray(pairs[name]) for name in PAIR.names)
        first = np.maximum.accumulate(np.where(np.diff(key, prepend=~key[:1]) != 0, np.arange(len(key)), 0))
        nth = np.arange(len(key)) - first
        asking = np.flatnonzero((nth > 0) & (size % 2 == 0))
        size, found = size // 2, [np.zeros((2, 0), np.int64)]
        cuts = np.flatnonzero(np.diff(np.cumsum(nth[asking]) // COMPARED_PAIRS, prepend=0))
        for some in np.split(asking, cuts):
            n = nth[some]
            later = np.repeat(some, n)
            earlier = np.arange(len(later)) - np.repeat(np.cumsum(n) - n - first[some], n)
            a, b = size[later], size[earlier]
            close = np.minimum(a, b) >= np.maximum(a, b) * similarity - 1e-9
            close &= (doc[later] != doc[earlier]) | (at[later] != at[earlier])
            later, earlier = later[close], earlier[close]
            a, b = size[later], size[earlier]
            flipped, counted = np.maximum(a, b) < COUNTED_WORDS, np.minimum(a, b) >= COUNTED_WORDS
            differing = np.zeros(len(a), np.int64)  # a short and a long line have no sketches to compare
            differing[flipped] = np.bitwise_count(sketch[later[flipped]] ^ sketch[earlier[flipped]])
            differing[counted] = sum(differing_counts(half[later[counted]], half[earlier[counted]]) for half in (sketch, more))
            close = differing <= differing_at_most(a, b, similarity)
            found.append(np.stack((later[close], earlier[close])))
        later, earlier = np.concatenate(found, axis=1)
        return pa.table([pa.array(c) for c in (doc[later], at[later], doc[earlier], at[earlier])], ["doc", "at", "first_doc", "first_at"])

    return pairs.groupBy("block").applyInArrow(work, "doc long, at int, first_doc long, first_at int")


def likely_repeats(bands: DataFrame, similarity: float) -> DataFrame:
    """Lines (doc, at) that share a band with an earlier one and may match it; the earliest is given (first_doc, first_at)."""
    first = F.min(F.struct("doc", "at", "size", "sketch")).over(Window.partitionBy("band"))
    size, first_size = F.col("size"), F.col("first.size")
    close = F.least(size, first_size) >= F.greatest(size, first_size) * similarity - 1e-9
    alike = F.bit_count(F.col("sketch").bitwiseXOR(F.col("first.sketch"))) <= differing_at_most(size, first_size, similarity)
    later = F.struct("first.doc", "first.at") < F.struct("doc", "at")
    found = bands.withColumn("first", first).where(later & close & alike)
    return found.select("doc", "at", F.col("first.doc").alias("first_doc"), F.col("first.at").alias("first_at")).distinct()


def matching(pairs: DataFrame, texts: DataFrame, levels: np.ndarray, similarity: float) -> DataFrame:
    """Those lines (doc, at) whose words match those of (first_doc, first_at)."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_pieces(batches, "text", 8 << 20):
            wanted = places_in(np.arange(len(part)), part.column("lines"))
            for row, at, lines in split_lines(np.arange(len(part)), part.column("text")):
                chosen = np.isin(row << 32 | at, wanted)
                words, size = ranked_words(lines.filter(pa.array(chosen)), levels)
                ends = pa.array(np.concatenate(([0], np.cumsum(size))), pa.int32())
                docs = part.column("doc").to_numpy()[row[chosen]]
                yield pa.RecordBatch.from_arrays([pa.array(docs), pa.array(at[chosen]), pa.ListArray.from_arrays(ends, pa.array(words.view(np.int64)))], ["doc", "at", "words"])

    pairs = write_scratch(pairs, "line-pairs")
    places = pairs.select("doc", "at").union(pairs.select("first_doc", "first_at")).groupBy("doc").agg(F.collect_set("at").alias("lines"))
    places = write_scratch(places, "lines-to-compare")
    sets = texts.join(places.hint("shuffle_hash"), "doc").select("doc", "text", "lines").mapInArrow(work, "doc long, at int, words array<long>")
    sets = write_scratch(sets, "line-words")
    earlier = sets.select(F.col("doc").alias("first_doc"), F.col("at").alias("first_at"), F.col("words").alias("first_words"))
    enough = shared_at_least(F.size("words"), F.size("first_words"), similarity)
    both = pairs.join(sets, ["doc", "at"]).join(earlier, ["first_doc", "first_at"]).where(F.size(F.array_intersect("words", "first_words")) >= enough)
    matched = write_scratch(both.select("doc", "at").distinct(), "matching-lines")
    drop_scratch(pairs, places, sets)
    return matched


def repeated_lines(texts: DataFrame, similarity: float) -> DataFrame:
    """Places (doc, lines) of the lines of ``texts`` (doc, text) that match an earlier line."""
    described = write_scratch(describe(texts, similarity), "words-and-lines")
    levels, words = word_levels(described.where("word_group is not null"))
    same = write_scratch(same_lines(described.where("doc is not null and part is null and band is null").select("line", "doc", "at")), "same-lines")
    short = write_scratch(matching_short_lines(described.where("part is not null").select("part", "kept", "size", "doc", "at"), similarity), "short-lines")
    bands = described.where("band is not null").select("band", "doc", "at", "size", "sketch")
    matched = matching(likely_repeats(bands, similarity), texts, levels, similarity)
    drop_scratch(described)

    none = F.lit(None).cast("array<int>")
    near = matched.union(short).groupBy("doc").agg(F.collect_set("at").alias("near"))
    both = same.select("doc", F.col("lines").alias("same"), none.alias("near")).union(near.select("doc", none, "near"))
    known = write_scratch(both.groupBy("doc").agg(*[F.flatten(F.collect_list(c)).alias(c) for c in ("same", "near")]), "known-lines")
    drop_scratch(same, short, matched)
    # lists of places take many times their size on disk in memory, so they are not sent to all tasks; hashing them spares sorting the texts
    pairs = dealt_pairs(texts.join(known.hint("shuffle_hash"), "doc", "left"), levels, 1 + words // 2 // BLOCK_PAIRS, similarity)
    shared = write_scratch(lines_sharing_pairs(pairs, similarity), "lines-sharing-pairs")
    often = shared.groupBy(*shared.columns).count().where(F.col("count") >= SHARED_PAIRS).drop("count")
    more = matching(often, texts, levels, similarity)
    drop_scratch(shared)
    lines = known.select("doc", F.concat("same", "near").alias("lines")).union(more.groupBy("doc").agg(F.collect_set("at").alias("lines")))
    found = write_scratch(lines.groupBy("doc").agg(F.array_distinct(F.flatten(F.collect_list("lines"))).alias("lines")), "repeated-lines")
    drop_scratch(known, more)
    return found


def remove_repeated_lines(docs: DataFrame, similarity: float = 0.75, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the lines that match an earlier line, and their number in ``removed_lines``.

    Earlier means a smaller ``key``, then a higher place in the text. Words are
    parted by ASCII white space and lower-cased in A-Z. Lines of any length
    are judged; only those without words stay, as they part paragraphs. A line goes
    if any earlier line matches it, whether or not that one stays. Null texts
    stay null; a text that loses all lines becomes empty. Rows that repeat a
    ``key`` with the same text count as one; rows without a key are kept as
    they are.
    """
    if similarity < LEAST_SIMILARITY:
        raise ValueError(f"similarity must be at least {LEAST_SIMILARITY}")
    whole = docs.drop("removed_lines")
    dealt = whole.where(F.col(key).isNotNull())
    gone = repeated_lines(dealt.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text")), similarity)
    gone = gone.select(F.col("doc").alias("_doc"), F.col("lines").alias("_gone"))
    content = F.split(text, "\n")
    stay = F.filter(content, lambda line, i: ~F.array_contains("_gone", i))
    kept = F.when(F.col("_gone").isNull(), F.col(text)).otherwise(F.array_join(stay, "\n"))
    cleaned = dealt.join(gone.hint("shuffle_hash"), F.col(key) == F.col("_doc"), "left").withColumns({text: kept, "removed_lines": F.coalesce(F.size("_gone"), F.lit(0))})
    without_key = whole.where(F.col(key).isNull()).withColumn("removed_lines", F.lit(0))
    return cleaned.select(*whole.columns, "removed_lines").union(without_key)
