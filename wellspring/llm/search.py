"""Ranked search for the best documents of each query, by MaxScore with pair bounds.

The index holds, for one block of documents after another, a list of documents
and impacts per term. A query needs few of them. Its terms are added
up from the rarest, which weighs most, to the most common. Once the sum of what the rest could
add stays below the score that a document needs, no new document can
enter the ranking, and the rest is looked up only for those still in the race.

The usual bound on the rest is the sum of each term's highest impact in the
block. It is loose, as these rarely fall on one document. So common terms are
paired, and the lists' intersection gives the highest impact that both have
together. Bounds of pairs are computed once for a block and serve all queries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wellspring.llm.words import byte_table, in_pieces, word_hashes
from wellspring.session import drop_scratch, write_scratch

#: Terms are runs of ASCII letters and digits and of anything beyond ASCII.
OTHER_ASCII = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))
#: Terms of queries that are searched at a time; they are sent to all tasks.
BLOCK_TERMS = 1 << 18


def query_terms(items: DataFrame) -> DataFrame:
    """(item, term), each once, for rows (item, text)."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_pieces(batches, "text"):
            first, (terms,) = word_hashes(part.column("text"), OTHER_ASCII)
            item = np.repeat(part.column("item").to_numpy(), np.diff(first))
            yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(terms.view(np.int64))], ["item", "term"])

    return items.mapInArrow(work, "item long, term long").distinct()


def posting_blocks(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """One row per block of documents: their ids and lengths, and where and how often each term of the vocabulary occurs.

    ``term`` is a position in ``vocabulary``, which is sorted; postings are in its order.
    """
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc", "length", "term", "at", "times"]
        for part in in_pieces(batches, "text"):
            first, (words,) = word_hashes(part.column("text"), OTHER_ASCII)
            length = np.diff(first)
            place = np.minimum(np.searchsorted(known.value, words), len(known.value) - 1)
            wanted = known.value[place] == words
            at = np.repeat(np.arange(len(length)), length)[wanted]
            posting, times = np.unique(place[wanted] * len(length) + at, return_counts=True)
            longs = [pa.array([c], pa.list_(pa.int64())) for c in (part.column("doc").to_numpy(), length.astype(np.int64))]
            ints = [pa.array([c.astype(np.int32)], pa.list_(pa.int32())) for c in (posting // len(length), posting % len(length), times)]
            yield pa.RecordBatch.from_arrays(longs + ints, names)

    return docs.mapInArrow(work, "doc array<long>, length array<long>, term array<int>, at array<int>, times array<int>")


def term_weights(blocks: DataFrame, terms: int) -> tuple[np.ndarray, int, int]:
    """Weight of each term, the number of documents with any term, and the length of all together."""
    filled = F.size(F.filter("length", lambda n: n > 0))
    total = F.aggregate("length", F.lit(0).cast("long"), lambda a, n: a + n)
    documents, length = blocks.agg(F.sum(filled), F.sum(total)).first()
    holding = np.zeros(terms, np.int64)
    for term, n in blocks.select(F.explode("term").alias("term")).groupBy("term").count().collect():  # at most BLOCK_TERMS and one query's terms
        holding[term] = n
    weights = [math.floor(1000 * math.log((2 * (documents or 0) + 2) / (2 * n + 1))) for n in holding.tolist()]
    return np.array(weights, np.int64), documents or 0, length or 0


class Block:
    """The postings of some documents, with bounds on impacts of terms and of pairs of terms."""

    def __init__(self, doc: np.ndarray, length: np.ndarray, term: np.ndarray, at: np.ndarray, times: np.ndarray, statistics: tuple[np.ndarray, int, int]):
        weights, documents, total = statistics
        self.doc, self.at, self.weights, times = doc, at, weights, times.astype(np.int64)
        self.edges = np.searchsorted(term, np.arange(len(weights) + 1))
        relative = 100 - 50 + 50 * length * documents // max(1, total)
        self.impact = weights[term] * (1_000_000_000 * times // (1000 * times + 20 * relative[at]))
        self.highest = np.zeros(len(weights), np.int64)
        held = np.flatnonzero(np.diff(self.edges))
        if len(held):
            self.highest[held] = np.maximum.reduceat(self.impact, self.edges[held])
        self.pair_bound = lru_cache(maxsize=None)(self._pair_bound)

    def postings(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        span = slice(self.edges[term], self.edges[term + 1])
        return self.at[span], self.impact[span]

    def _pair_bound(self, a: int, b: int) -> int:
        """The most that both terms add to one document."""
        (at_a, impact_a), (at_b, impact_b) = self.postings(a), self.postings(b)
        _, i, j = np.intersect1d(at_a, at_b, assume_unique=True, return_indices=True)
        return int(max(self.highest[a], self.highest[b], (impact_a[i] + impact_b[j]).max(initial=0)))

    def bounds(self, terms: np.ndarray) -> np.ndarray:
        """For each position in ``terms``, the most that terms from there on can add; one entry more, 0.

        Terms are paired from the last one forwards, where the common ones are.
        """
        rest = np.zeros(len(terms) + 1, np.int64)
        for i in range(len(terms) - 1, -1, -1):
            rest[i] = rest[i + 1] + self.highest[terms[i]]
            if i + 1 < len(terms):
                a, b = sorted((int(terms[i]), int(terms[i + 1])))
                rest[i] = min(rest[i], rest[i + 2] + self.pair_bound(a, b))
        return rest

    def best(self, terms: np.ndarray, k: int, needed: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores of at least ``needed`` that could be among the ``k`` best for these terms."""
        terms = terms[self.highest[terms] > 0]
        terms = terms[np.argsort(-self.weights[terms], kind="stable")]
        if not len(terms) or self.highest[terms].sum() < needed:
            return self.doc[:0], self.impact[:0]
        rest = self.bounds(terms)
        if rest[0] < needed:
            return self.doc[:0], self.impact[:0]
        score = np.zeros(len(self.doc), np.int64)
        i = 0
        while i < len(terms) and rest[i] >= needed:
            at, impact = self.postings(terms[i])
            score[at] += impact
            i += 1
            if i % 4 == 0 and len(score) > k:
                needed = max(needed, int(np.partition(score, -k)[-k]))
        racing = np.flatnonzero((score > 0) & (score + rest[i] >= needed))
        for j in range(i, len(terms)):
            at, impact = self.postings(terms[j])
            place = np.minimum(np.searchsorted(at, racing), len(at) - 1)
            score[racing] += np.where(at[place] == racing, impact[place], 0)
            racing = racing[score[racing] + rest[j + 1] >= needed]
        return self.doc[racing], score[racing]


def top(doc: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores, equal ones by document."""
    order = np.lexsort((doc, -score))[:k]
    return doc[order], score[order]


def best_per_task(blocks: DataFrame, queries: dict[int, np.ndarray], statistics: tuple[np.ndarray, int, int], k: int) -> DataFrame:
    """(item, doc, score): the ``k`` best documents per query of each task, which skips what its earlier blocks already beat."""
    shared = blocks.sparkSession.sparkContext.broadcast((queries, statistics))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, statistics = shared.value
        best = {item: (np.empty(0, np.int64), np.empty(0, np.int64)) for item in queries}
        for batch in batches:
            for row in range(batch.num_rows):
                block = Block(*(c[row].values.to_numpy() for c in batch.columns), statistics)
                for item, terms in queries.items():
                    doc, score = best[item]
                    found = block.best(terms, k, int(score[-1]) if len(score) == k else 1)
                    if len(found[0]):
                        best[item] = top(np.concatenate((doc, found[0])), np.concatenate((score, found[1])), k)
        for item, (doc, score) in best.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(doc), item)), pa.array(doc), pa.array(score)], ["item", "doc", "score"])

    return blocks.mapInArrow(work, "item long, doc long, score long")


def search(docs: DataFrame, items: DataFrame, k: int = 50, key: str = "doc_id", item: str = "item_id", text: str = "text") -> DataFrame:
    """The ``k`` documents that score highest for the text of each of ``items``.

    Returns (<item>, rank, <key>, score): whole numbers, rank from 1, equal
    scores by ascending key; only scores above 0. Terms are runs of letters and
    digits, lower-cased in A-Z, and each counts once in a query. Rare terms weigh more, and
    repeats in a document add less and less, the less the shorter it is.

    A null text has no terms. Items without terms or without an id have no
    results; rows that share an item id are one query with the terms of all.
    Documents without a key are left out, and rows that repeat a key are ranked each on its own.
    Queries are searched in blocks of a bounded size; each block reads ``docs`` once.
    """
    texts = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    asked = items.where(F.col(item).isNotNull()).select(F.col(item).cast("long").alias("item"), F.col(text).alias("text"))
    terms = write_scratch(query_terms(asked), "query-terms")
    sizes = terms.groupBy("item").count()
    before = F.sum("count").over(Window.orderBy("item").rowsBetween(Window.unboundedPreceding, -1))
    dealt = write_scratch(sizes.select("item", F.floor(F.coalesce(before, F.lit(0)) / BLOCK_TERMS).alias("part")), "query-parts")
    results = []
    for (part,) in dealt.select("part").distinct().collect():
        table = terms.join(dealt.where(F.col("part") == part), "item").select("item", "term").toArrow()
        vocabulary, place = np.unique(table["term"].to_numpy().view(np.uint64), return_inverse=True)
        names = table["item"].to_numpy()
        order = np.lexsort((place, names))
        starts = np.flatnonzero(np.diff(names[order], prepend=~names[order][:1]))
        queries = dict(zip(names[order][starts].tolist(), np.split(place[order], starts[1:]), strict=True))
        blocks = write_scratch(posting_blocks(texts, vocabulary), "postings")
        statistics = term_weights(blocks, len(vocabulary))
        results.append(write_scratch(best_per_task(blocks, queries, statistics, k), "best-documents"))
        drop_scratch(blocks)
    drop_scratch(terms, dealt)
    found = docs.sparkSession.createDataFrame([], "item long, doc long, score long")
    for result in results:
        found = found.union(result)
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select(F.col("item").alias(item), "rank", F.col("doc").alias(key), "score")
