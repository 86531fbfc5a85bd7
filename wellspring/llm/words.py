"""Word and n-gram hashes computed straight from Arrow text buffers.

A word's hash is a polynomial over its bytes. With a running sum over the
buffer, the hash of every word (or word prefix) is one subtraction, so whole
batches of text are hashed by a few numpy passes and no text is copied.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)


def in_pieces(batches: Iterator[pa.RecordBatch], text: str, piece_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of a piece have about this many bytes together, or are one text."""
    for batch in batches:
        if batch.num_rows:
            sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // piece_bytes, prepend=0))
            edges = np.unique(np.concatenate(([0], cuts, [batch.num_rows])))
            for start, end in zip(edges[:-1], edges[1:], strict=True):
                yield batch.slice(start, end - start)


def byte_table(separators: bytes) -> np.ndarray:
    """A random 64-bit code per byte, zero for separators; A-Z share the codes of a-z."""
    codes = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
    codes[65:91] = codes[97:123]
    codes[list(separators)] = 0
    return codes


#: Words as runs of anything but ASCII white space.
WHITE_SPACE = byte_table(b" \t\n\v\f\r")
#: Words as runs of letters, where every non-ASCII byte counts as part of a letter.
NON_LETTERS = byte_table(bytes(b for b in range(128) if not chr(b).isalpha()))


@lru_cache(maxsize=2)
def powers(base: int, length: int) -> np.ndarray:
    out = np.full(length, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that each bit depends on all bits of the input."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_hashes(texts: pa.Array, codes: np.ndarray, prefixes: tuple[int, ...] = ()) -> tuple[np.ndarray, list[np.ndarray]]:
    """Hash every word of every text; a null text has no words.

    Returns the position of each text's first word (one entry more than
    texts) and a list of hash arrays: whole words first, then, per entry of
    ``prefixes``, the words cut to that many bytes.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    first, last = (int(offsets[0]), int(offsets[-1])) if len(texts) else (0, 0)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[first:last] if last > first else np.empty(0, np.uint8)
    offsets = offsets - first
    inside = codes[data] != 0
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside & (edge[:-1] | ~np.concatenate(([False], inside[:-1]))))
    ends = np.flatnonzero(inside & (edge[1:] | ~np.concatenate((inside[1:], [False])))) + 1
    hashes = [np.empty(len(starts), np.uint64) for _ in range(1 + len(prefixes))]
    i = 0
    while i < len(starts):
        begin = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, begin + CHUNK_BYTES, "right")))
        size = int(ends[j - 1] - begin)
        up, down = (powers(base, max(size, CHUNK_BYTES))[:size] for base in (FACTOR, INVERSE))
        total = np.zeros(size + 1, np.uint64)
        np.cumsum(codes[data[begin : begin + size]] * up, out=total[1:])
        s, e = starts[i:j] - begin, ends[i:j] - begin
        for out, cut in zip(hashes, (None, *prefixes), strict=True):
            stop = e if cut is None else np.minimum(e, s + cut)
            out[i:j] = mix((total[stop] - total[s]) * down[s] + np.uint64(cut or 0))
        i = j
    return np.searchsorted(starts, offsets), hashes


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Per text, the sorted distinct hashes of its runs of ``size`` words.

    Words are lower-cased in A-Z and parted by ASCII white space. A text with
    fewer words has its whole sequence as the one run; one without words has none.
    """
    first, (words,) = word_hashes(texts, WHITE_SPACE)
    weights = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    runs = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        runs += words[k : k + len(runs)] * weights[k]
    runs = mix(runs)
    out = []
    for a, b in zip(first[:-1], first[1:], strict=True):
        if b - a >= size:
            out.append(np.unique(runs[a : b - size + 1]))
        else:
            out.append(mix(np.sum(words[a:b] * weights[: b - a], keepdims=True, dtype=np.uint64) + np.uint64(b - a)) if b > a else words[:0])
    return out
