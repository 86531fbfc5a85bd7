"""Byte-pair encoding and decoding of whole texts with a published vocabulary.

The vocabulary file is a ``tokenizers`` JSON of the kind that lower-cases,
drops white space and marks word ends. Merges run over many words at once:
their symbols lie in one flat array, and each round finds the rank of every
adjacent pair by binary search and applies each word's lowest one.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Regex, normalizers, pre_tokenizers

#: Words kept between batches by each worker, to be encoded only once.
KEPT_WORDS = 1 << 19
NO_MERGE = np.iinfo(np.int64).max
SPACES = regex.compile(r"\s+")
#: What a word is cut into, by the classes of letters and digits.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d|[{0}]+|[{1}]|[^\s{0}{1}]+"
#: Controls that str.split() takes for white space, unlike the vocabulary's rules.
SEPARATORS = regex.compile("[\x1c-\x1f]")


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


@lru_cache(maxsize=1)
def character_tables() -> tuple[str, dict[int, str], str]:
    """An exact pattern that cuts words, small letters that Python does not know, and the characters that need either.

    Letters, digits and small letters depend on the version of Unicode. They
    are asked of the library that the vocabulary was made for, so every
    character is treated as it was in training.
    """
    known = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    ranges, unusual = [], set()
    for kind in (r"\p{L}+", r"\p{N}+"):
        runs = [run for run, _ in pre_tokenizers.Split(Regex(kind), "removed", invert=True).pre_tokenize_str(known)]
        ranges.append("".join(f"{regex.escape(run[0])}-{regex.escape(run[-1])}" for run in runs))
        unusual |= set("".join(runs)) ^ set("".join(regex.findall(kind, known)))
    letters, digits = ranges
    small = normalizers.Lowercase().normalize_str("\0".join(known[1:])).split("\0")
    table = {ord(c): s for c, s in zip(known[1:], small, strict=True) if c.lower() != s}
    return PIECES.format(letters, digits), table, "".join(unusual | set(map(chr, table)))


class BytePairs:
    """Encoder and decoder for one vocabulary."""

    def __init__(self, vocabulary: str, characters: tuple[str, dict[int, str], str]):
        """``vocabulary``: the text of the JSON file; ``characters``: what ``character_tables`` returned."""
        self.pieces, self.exact = regex.compile(PIECES.format(r"\p{L}", r"\p{N}")), regex.compile(characters[0])
        self.small, self.unusual = characters[1], frozenset(characters[2])
        spec = json.loads(vocabulary)
        ids = spec["model"]["vocab"]
        end = spec["model"]["end_of_word_suffix"]
        pairs = [(ids[a], ids[b], ids[a + b]) for a, b in spec["model"]["merges"]]
        left, right, merged = np.array(pairs, np.int64).T
        order = np.argsort(keys := left << 32 | right)
        self.keys, self.ranks, self.merged = keys[order], order, merged[order]
        # where a merged symbol takes part in a pair of lower rank, equal pairs merge one by one
        earliest = np.full(max(ids.values()) + 1, NO_MERGE)
        np.minimum.at(earliest, np.concatenate((left, right)), np.tile(np.arange(len(pairs)), 2))
        self.one_by_one = earliest[self.merged] < self.ranks
        letters = byte_letters()
        self.inner = np.array([ids[x] for x in letters], np.int64)
        self.final = np.array([ids[x + end] for x in letters], np.int64)
        self.special = {x["content"]: np.uint32(x["id"]).tobytes() for x in spec["added_tokens"]}
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        names = ids | {x["content"]: x["id"] for x in spec["added_tokens"]}
        self.names = [b""] * (max(names.values()) + 1)
        for name, i in names.items():
            self.names[i] = name.encode()
        self.known: dict[str, bytes] = {}

    def merge(self, words: list[bytes]) -> list[np.ndarray]:
        """Token ids of each non-empty word."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        raw = np.frombuffer(b"".join(words), np.uint8)
        symbols = self.inner[raw]
        ends = np.cumsum(sizes)
        symbols[ends - 1] = self.final[raw[ends - 1]]
        owner = np.repeat(np.arange(len(words)), sizes)
        out: list[np.ndarray] = [symbols[:0]] * len(words)
        while len(symbols):
            first = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
            pair = symbols[:-1] << 32 | symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
            found = (self.keys[at] == pair) & (owner[1:] == owner[:-1])
            rank = np.append(np.where(found, self.ranks[at], NO_MERGE), NO_MERGE)
            lowest = np.minimum.reduceat(rank, first)
            length = np.diff(np.append(first, len(symbols)))
            done = lowest == NO_MERGE
            if done.any():
                for i in np.flatnonzero(done):
                    out[owner[first[i]]] = symbols[first[i] : first[i] + length[i]]
                keep = np.repeat(~done, length)
                symbols, owner, rank, at = symbols[keep], owner[keep], rank[keep], np.append(at, 0)[keep]
                lowest, length = lowest[~done], length[~done]
                if not len(symbols):
                    break
            hit = np.flatnonzero(rank == np.repeat(lowest, length))
            # of overlapping equal pairs (a a a), every second one merges, from the left
            run = np.flatnonzero(np.concatenate(([True], np.diff(hit) != 1)))
            within = np.arange(len(hit)) - np.repeat(run, np.diff(np.append(run, len(hit))))
            leftmost = np.concatenate(([True], owner[hit[1:]] != owner[hit[:-1]]))
            hit = hit[np.where(self.one_by_one[at[hit]], leftmost, within % 2 == 0)]
            symbols[hit] = self.merged[at[hit]]
            keep = np.ones(len(symbols), bool)
            keep[hit + 1] = False
            symbols, owner = symbols[keep], owner[keep]
        return out

    def learn(self, chunks: Iterable[str]) -> None:
        """Encode runs of non-space characters and keep their ids as bytes."""
        split = {}
        for chunk in chunks:
            text = unicodedata.normalize("NFC", chunk)
            pieces = self.pieces
            if not self.unusual.isdisjoint(text):
                pieces, text = self.exact, text.translate(self.small)
            # every capital sigma becomes the plain small one, also at the end of a word
            split[chunk] = [x.encode() for x in pieces.findall(text.replace("Σ", "σ").lower())]
        words = list({w for ws in split.values() for w in ws})
        ids = {w: x.astype("<u4").tobytes() for w, x in zip(words, self.merge(words), strict=True)}
        self.known.update((chunk, b"".join([ids[w] for w in ws])) for chunk, ws in split.items())

    def parts(self, text: str) -> list[str]:
        """Runs of non-space characters, and special tokens on their own."""
        if self.cut and any(x in text for x in self.special):
            return [y for x in self.cut.split(text) for y in ([x] if x in self.special else self.parts(x))]
        return [x for x in SPACES.split(text) if x] if SEPARATORS.search(text) else text.split()

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        split = [self.parts(text) for text in texts]
        if len(self.known) > KEPT_WORDS:
            self.known.clear()
        missing = {x for parts in split for x in parts if x not in self.known} - self.special.keys()
        self.learn(missing)
        self.known.update(self.special)
        return [b"".join(map(self.known.__getitem__, parts)) for parts in split]

    def decode(self, ids: bytes) -> bytes:
        """The tokens' text in UTF-8, parted by blanks, special tokens included."""
        return b" ".join(map(self.names.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def transform(docs: DataFrame, vocabulary_path: str, text: str, added: str, columns) -> DataFrame:
    """Append to ``docs`` what ``columns(codec, texts)`` returns for each batch.

    The vocabulary (a few MB) is read once here and travels with the tasks, so
    workers need no access to the file. Names of ``added`` columns that
    ``docs`` already has are replaced.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast((file.read(), character_tables()))
    extra = T.StructType.fromDDL(added)
    kept = [f for f in docs.schema.fields if f.name not in extra.names]

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = BytePairs(*spec.value)
        for batch in rows:
            # slices bound what one round of merges holds, however long the texts are
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                new = columns(codec, part.column(part.schema.get_field_index(text)))
                yield pa.RecordBatch.from_arrays([part.column(part.schema.get_field_index(f.name)) for f in kept] + new, [f.name for f in kept] + extra.names)

    return docs.mapInArrow(batches, T.StructType(kept + extra.fields))


def encode(docs: DataFrame, vocabulary_path: str, text: str = "text") -> DataFrame:
    """Add ``n_tokens`` and ``ids`` (binary, unsigned 32-bit, little-endian) to each row.

    Whole texts are encoded; a null or blank text has no tokens. Rows are
    independent, so repeated rows give repeated results and no data is shuffled.
    """

    def columns(codec: BytePairs, texts: pa.Array) -> list[pa.Array]:
        ids = codec.encode(x or "" for x in texts.to_pylist())
        return [pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())]

    return transform(docs, vocabulary_path, text, "n_tokens long, ids binary", columns)


def decode(encoded: DataFrame, vocabulary_path: str, ids: str = "ids") -> DataFrame:
    """Add ``decoded``, the text of each row's ``ids``; null ids give an empty text."""

    def columns(codec: BytePairs, values: pa.Array) -> list[pa.Array]:
        return [pa.array([codec.decode(x or b"").decode() for x in values.to_pylist()], pa.string())]

    return transform(encoded, vocabulary_path, ids, "decoded string", columns)


def round_trip_digests(docs: DataFrame, vocabulary_path: str, text: str = "text") -> DataFrame:
    """Encode, decode and digest every text in one pass, to compare corpora without moving their tokens.

    Adds ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` (lower-case hex).
    """

    def columns(codec: BytePairs, texts: pa.Array) -> list[pa.Array]:
        ids = codec.encode(x or "" for x in texts.to_pylist())
        return [
            pa.array([len(x) // 4 for x in ids], pa.int64()),
            pa.array([hashlib.sha256(x).hexdigest() for x in ids]),
            pa.array([hashlib.sha256(codec.decode(x)).hexdigest() for x in ids]),
        ]

    return transform(docs, vocabulary_path, text, "n_tokens long, ids_sha256 string, decoded_sha256 string", columns)
