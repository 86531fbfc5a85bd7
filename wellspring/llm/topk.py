"""Exact top-k search by inner product over a bit-sliced index.

Rows are dealt to blocks. In a block, every attribute is quantised and stored
as bitmaps, one per binary digit. A query adds the bitmaps of all attributes
with carry-save adders, which gives every row's approximate score as bitmaps
too. Walking these from the highest digit down finds the score of the k-th
row. Rows within the error bound of it are then scored exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Binary digits of a component that the index and the queries leave out.
DROPPED_BITS = 2


class BitSlicedIndex:
    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        """``vectors``: one row of integers per id."""
        self.ids, self.vectors = ids, vectors
        n, dims = vectors.shape
        self.low = vectors.min(axis=0)
        level = (vectors - self.low) >> DROPPED_BITS
        self.digits = max(1, int(level.max(initial=0)).bit_length())
        left_out = vectors - self.low - (level << DROPPED_BITS) - (2**DROPPED_BITS - 1) / 2
        self.left_out = np.sqrt((left_out**2).sum(axis=1).max())
        self.longest = np.sqrt((vectors.astype(float) ** 2).sum(axis=1).max())
        words = -(-n // 64)
        bits = np.zeros((dims, self.digits, words * 64), bool)
        for i in range(self.digits):
            bits[:, i, :n] = (level.T >> i) & 1
        plain = np.packbits(bits, axis=-1, bitorder="little").view(np.uint64)
        #: For a negative weight, the complement's digits are added: that differs by a constant.
        self.slices = np.stack((plain, ~plain))
        self.rows = np.packbits(np.arange(words * 64) < n, bitorder="little").view(np.uint64)

    def scores(self, negative: np.ndarray, weight: np.ndarray) -> list[np.ndarray]:
        """Sum of weight times level (or its complement) per row, as bitmaps from the lowest digit."""
        top = int(weight.max(initial=0)).bit_length() + self.digits
        columns: list[list[np.ndarray]] = [[] for _ in range(top + 64)]
        side = negative.astype(int)
        for p in range(top):
            for i in range(max(0, p - top), min(self.digits, p + 1)):
                on = np.flatnonzero((weight >> (p - i)) & 1)
                if len(on):
                    columns[p].append(self.slices[side[on], on, i])
        out = []
        for p, column in enumerate(columns):
            if not column:
                if p >= top:
                    break
                out.append(np.zeros_like(self.rows))
                continue
            x = np.concatenate(column)
            while len(x) > 1:
                if len(x) == 2:
                    columns[p + 1].append(x[:1] & x[1:])
                    x = x[:1] ^ x[1:]
                else:
                    k = len(x) // 3
                    a, b, c = x[:k], x[k : 2 * k], x[2 * k : 3 * k]
                    half = a ^ b
                    columns[p + 1].append((a & b) | (half & c))
                    x = np.concatenate((half ^ c, x[3 * k :]))
            out.append(x[0])
        return out

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and exact scores of the k best rows other than the query's own; ties go to smaller ids."""
        weight = (np.abs(query) + (1 << DROPPED_BITS >> 1)) >> DROPPED_BITS
        digits = self.scores(query < 0, weight)
        rest, equal, cut = k + 1, self.rows, 0
        for p in range(len(digits) - 1, -1, -1):
            ones = equal & digits[p]
            count = int(np.bitwise_count(ones).sum())
            if count >= rest:
                equal, cut = ones, cut | 1 << p
            else:
                rest, equal = rest - count, equal & ~digits[p]
        used = np.sign(query) * (weight << DROPPED_BITS)
        error = np.linalg.norm(query - used) * self.longest + np.linalg.norm(used) * self.left_out
        cut = max(0, cut - int(2 * error / 4**DROPPED_BITS) - 2)
        above, equal = np.zeros_like(self.rows), self.rows
        for p in range(max(len(digits), cut.bit_length()) - 1, -1, -1):
            digit = digits[p] if p < len(digits) else np.zeros_like(self.rows)
            if cut >> p & 1:
                equal = equal & digit
            else:
                above, equal = above | (equal & digit), equal & ~digit
        near = np.flatnonzero(np.unpackbits((above | equal).view(np.uint8), bitorder="little"))
        near = near[self.ids[near] != query_id]
        exact = self.vectors[near] @ query
        best = np.lexsort((self.ids[near], -exact))[:k]
        return self.ids[near][best], exact[best]


def quantised(table: DataFrame, key: str, vector: str, scale: int) -> DataFrame:
    """(id, v): floor(scale * component) of every usable vector.

    Rows without id, and vectors that are null or hold null or non-finite
    components, are left out. An id that occurs more than once stands for the
    smallest of its vectors.
    """
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    rows = table.where(F.col(key).isNotNull() & F.col(vector).isNotNull() & usable)
    return rows.select(F.col(key).cast("long").alias("id"), scaled.alias("v")).groupBy("id").agg(F.min("v").alias("v"))


def search(table: DataFrame, queries: DataFrame, k: int, key: str = "vec_id", vector: str = "embedding", scale: int = 256, row_block: int = 1 << 14, query_block: int = 1 << 12) -> DataFrame:
    """The ``k`` rows of ``table`` with the highest inner product, for each row of ``queries``.

    Components are compared as floor(scale * x). A query never finds its own
    id; ties go to the smaller id; with fewer rows than ``k``, all are given.
    Shorter vectors count as ending in zeros. Scores must fit in 64 bits.
    Every block of rows meets every block of queries in a task of its own, so
    a task's memory depends on the block sizes alone.
    Returns (query_id, rank from 1, <key>, score).
    """
    rows, asked = quantised(table, key, vector, scale), quantised(queries, key, vector, scale)
    row_blocks, query_blocks = (max(1, -(-frame.where(F.col(key).isNotNull()).count() // size)) for frame, size in ((table, row_block), (queries, query_block)))
    place = lambda blocks: F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    left = rows.select("id", "v", place(row_blocks).alias("rows"), every(query_blocks).alias("queries"))
    right = asked.select("id", "v", every(row_blocks).alias("rows"), place(query_blocks).alias("queries"))

    def find(block: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(block) and len(asked):
            width = max(block["v"].map(len).max(), asked["v"].map(len).max(), 1)
            square = lambda vs: np.stack([np.pad(np.asarray(v, np.int64), (0, width - len(v))) for v in vs])
            index = BitSlicedIndex(block["id"].to_numpy(), square(block["v"]))
            for query_id, query in zip(asked["id"], square(asked["v"]), strict=True):
                ids, scores = index.search(query_id, query, k)
                found.append(pd.DataFrame({"query_id": query_id, key: ids, "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], key: [], "score": []}, dtype="int64")

    best = left.groupBy("rows", "queries").cogroup(right.groupBy("rows", "queries")).applyInPandas(find, f"query_id long, `{key}` long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), key)
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", key, "score")
