"""Hashes of words and word shingles, computed for whole Arrow batches at once.

Words are runs of bytes other than ASCII white space, with A-Z lower-cased. All texts of a slice are
hashed with a handful of array operations over their bytes, so the cost per text stays small.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
#: Words of more bytes are hashed one by one: sums of powers modulo 2**64 are equal for some different long words.
LONG_WORD = 64
_BASE = np.uint64(0x9E3779B97F4A7C15)
_WORD_STEP = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: The value of each byte in a word's hash: A-Z count as a-z, white space as nothing.
_BYTES = np.arange(256, dtype=np.uint64)
_BYTES[65:91] += np.uint64(32)
BYTE_VALUES = mix(_BYTES + np.uint64(1))
IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


@lru_cache(maxsize=1)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64, and their inverses."""
    inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
    steps = np.full(1 << bits, _BASE)
    back = np.full(1 << bits, inverse)
    steps[0] = back[0] = 1
    return np.multiply.accumulate(steps), np.multiply.accumulate(back)


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each piece holds about `limit` bytes of text, or a single longer text.

    Memory that earlier batches have freed goes back to the system first and last. Python workers wait for
    further tasks, and would keep it while others need it.
    """
    pa.default_memory_pool().release_unused()
    ends = np.cumsum(np.asarray(pc.binary_length(batch[column]).fill_null(0), dtype=np.int64))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop
    pa.default_memory_pool().release_unused()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and where each text starts and the last one ends; null is empty."""
    texts = pa.concat_arrays([texts.fill_null("").cast(pa.large_string())])
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the index of each text's first word (and one past the last)."""
    solid = np.zeros(len(data) + 2, bool)
    solid[1:-1] = ~IS_SPACE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    starts = np.flatnonzero(solid[1:] & (~solid[:-1] | cut))
    ends = np.flatnonzero(solid[:-1] & (~solid[1:] | cut))
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of every text in order, and the index of each text's first word (and one past the last)."""
    data, offsets = text_bytes(texts)
    starts, ends, firsts = word_spans(data, offsets)
    powers, inverses = _powers(max(20, (len(data) - 1).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers[:len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverses[starts])
    for i in np.flatnonzero(ends - starts > LONG_WORD).tolist():
        word = data[starts[i]:ends[i]].tobytes().lower()
        hashes[i] = int.from_bytes(blake2b(word, digest_size=8).digest(), "little")
    return hashes, firsts


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its `width`-word shingles.

    A text with fewer words has its whole word sequence as its only shingle; one without words has none.
    """
    words, firsts = word_hashes(texts)
    rolled = np.zeros(len(words), np.uint64)
    for shift in range(min(width, len(words))):
        rolled[:len(words) - shift] = mix(rolled[:len(words) - shift] * _WORD_STEP + words[shift:])
    for first, last in zip(firsts[:-1].tolist(), firsts[1:].tolist(), strict=True):
        if last - first >= width:
            yield np.unique(rolled[first:last - width + 1])
        elif last > first:
            places = np.arange(1, last - first + 1, dtype=np.uint64) * _WORD_STEP
            yield mix(np.add.reduce(mix(words[first:last] + places), keepdims=True))
        else:
            yield np.zeros(0, np.uint64)
