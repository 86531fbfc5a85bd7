"""Toxicity categories by a chain of linear classifiers.

Categories are predicted in order. Every model after the first also sees the
probabilities of the categories before it. While training, those come from
models that had not seen the document (out-of-fold), so later models learn
how far earlier predictions can be trusted on new text.

The features are words and word beginnings, which stand for inflected forms
that no labelled document holds.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wellspring.llm.words import NON_LETTERS, word_hashes

BEGINNINGS = (4, 6)


def document_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Parallel arrays of document position and feature hash, repeats included."""
    first, hashes = word_hashes(texts, NON_LETTERS, BEGINNINGS)
    return np.tile(np.repeat(np.arange(len(texts)), np.diff(first)), len(hashes)), np.concatenate(hashes)


@dataclass
class Link:
    """One category's linear model: feature hashes in order, their weights, then those of earlier categories and the bias."""

    features: np.ndarray
    weights: np.ndarray

    def predict(self, rows: int, doc: np.ndarray, feature: np.ndarray, earlier: Sequence[np.ndarray]) -> np.ndarray:
        x = np.column_stack([present(rows, doc, feature, self.features), *earlier, np.ones(rows)])
        return sigmoid(x @ self.weights)


@dataclass
class Chain:
    categories: list[str]
    links: list[Link] = field(default_factory=list)

    def predict(self, texts: pa.Array) -> list[np.ndarray]:
        doc, feature = document_features(texts)
        out: list[np.ndarray] = []
        for link in self.links:
            out.append(link.predict(len(texts), doc, feature, out))
        return out


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def present(rows: int, doc: np.ndarray, feature: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Matrix that is 1 where a document has a chosen feature (``chosen`` is sorted)."""
    out = np.zeros((rows, len(chosen)), np.float32)
    if len(chosen):
        at = np.minimum(np.searchsorted(chosen, feature), len(chosen) - 1)
        hit = chosen[at] == feature
        out[doc[hit], at[hit]] = 1
    return out


def fit_link(doc: np.ndarray, feature: np.ndarray, names: np.ndarray, target: np.ndarray, use: np.ndarray, earlier: list[np.ndarray], width: int) -> Link:
    """Fit one category on the documents in ``use``.

    ``feature`` numbers the entries of ``names``, once per document. The
    ``width`` features with the most significant surplus or lack among
    positive documents take part, if it is beyond four standard errors.
    """
    if not use.any():
        return Link(names[:0], np.array([0.0] * len(earlier) + [-30.0]))
    rate = (target[use].sum() + 0.5) / (use.sum() + 1)
    inside = use[doc]
    n = np.bincount(feature[inside], minlength=len(names))
    positive = np.bincount(feature[inside], target[doc[inside]], len(names))
    surplus = np.abs(positive - n * rate) / np.sqrt(n * rate * (1 - rate) + 1)
    best = np.argsort(-surplus, kind="stable")[:width]
    best = np.sort(best[(surplus[best] > 4) & (n[best] >= 5)])
    place = np.full(len(names), -1)
    place[best] = np.arange(len(best))
    hit = place[feature] >= 0
    x = np.zeros((len(target), len(best)), np.float32)
    x[doc[hit], place[feature[hit]]] = 1
    x = np.column_stack([x, *earlier, np.ones(len(target))])[use]
    w = np.zeros(x.shape[1])
    w[-1] = np.log(rate / (1 - rate))
    penalty = np.full(len(w), 0.05)
    penalty[-1] = 1e-6
    for _ in range(12):  # Newton steps
        p = sigmoid(x @ w)
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty)
        w += np.linalg.solve(curve, x.T @ (target[use] - p) - penalty * w)
    return Link(names[best], w)


def train(docs: DataFrame, labels: DataFrame, categories: Sequence[str], key: str = "doc_id", text: str = "text", sample: int = 8000, folds: int = 3, width: int = 300) -> Chain:
    """Train the chain on labelled documents.

    ``labels`` holds ``key`` and one 0/1 column per category, in any order;
    ``categories`` names them in the order of the chain. At most ``sample``
    labelled documents, chosen by a hash of their key, are used: the model's
    size and the driver's memory do not depend on the size of the corpus.
    Rows of ``labels`` that lack one are left out. Without any labelled document
    every probability is next to 0, so nothing is rejected unseen.
    """
    labelled = labels.select(key, *[F.col(c).cast("double").alias(f"label_{i}") for i, c in enumerate(categories)]).dropna()
    chosen = labelled.orderBy(F.xxhash64(key), key, *labelled.columns[1:]).limit(sample)
    rows = docs.select(key, F.col(text).alias("text")).join(F.broadcast(chosen), key)  # bounded by ``sample``
    names = [f"label_{i}" for i in range(len(categories))]

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, feature = document_features(batch.column(1))
            order = np.argsort(doc, kind="stable")
            parts = np.split(feature[order], np.cumsum(np.bincount(doc, minlength=batch.num_rows))[:-1]) if batch.num_rows else []
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([np.unique(x).tobytes() for x in parts], pa.binary()), *[batch.column(2 + i) for i in range(len(names))]], [key, "features", *names])

    schema = T.StructType([docs.schema[key], T.StructField("features", T.BinaryType()), *[T.StructField(n, T.DoubleType()) for n in names]])
    table = rows.mapInArrow(features, schema).toArrow()
    order = pc.sort_indices(table, [(c, "ascending") for c in (key, *names)]).to_numpy()
    labels_of = {name: table[name].to_numpy()[order] for name in names}
    found = table["features"].combine_chunks() if len(order) else []
    sets = [np.frombuffer(found[int(i)].as_buffer(), np.uint64) for i in order]
    doc = np.repeat(np.arange(len(sets), dtype=np.int32), [len(x) for x in sets])
    feature = np.concatenate([*sets, np.empty(0, np.uint64)])
    del table, found, sets  # the texts' features are held once from here on
    hashes = np.unique(feature)
    feature = np.searchsorted(hashes, feature).astype(np.int32)
    documents = len(order)
    fold = np.arange(documents) % folds
    chain, earlier = Chain(list(categories)), []
    for name in names:
        target = labels_of[name] > 0
        held_out = np.full(documents, 0.5)
        for k in range(folds):
            if (fold == k).any() and (fold != k).any():
                link = fit_link(doc, feature, hashes, target, fold != k, earlier, width)
                inside = fold[doc] == k
                held_out[fold == k] = link.predict(documents, doc[inside], hashes[feature[inside]], earlier)[fold == k]
        chain.links.append(fit_link(doc, feature, hashes, target, np.ones(documents, bool), earlier, width))
        earlier.append(held_out)
    return chain


def classify(docs: DataFrame, chain: Chain, text: str = "text") -> DataFrame:
    """Add ``<category>_probability`` for every category of the chain.

    Whole texts are scored, each on its own; a null or empty text gets the
    probability of a text without known words. Columns of these names that
    ``docs`` already has are replaced.
    """
    added = [f"{c}_probability" for c in chain.categories]
    kept = [f for f in docs.schema.fields if f.name not in added]
    model = docs.sparkSession.sparkContext.broadcast(chain)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                new = model.value.predict(part.column(part.schema.get_field_index(text)))
                yield pa.RecordBatch.from_arrays([part.column(part.schema.get_field_index(f.name)) for f in kept] + [pa.array(x, pa.float64()) for x in new], [f.name for f in kept] + added)

    return docs.mapInArrow(score, T.StructType(kept + [T.StructField(n, T.DoubleType()) for n in added]))
