"""Word hashes of Arrow text columns, computed with numpy over the raw UTF-8 bytes.

Used inside tasks, on one slice of a batch at a time, so that memory stays bounded by
the slice (or by the longest single text). White space is ASCII, so bytes suffice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_RANDOM = np.random.RandomState(20240501)
_BYTE = _RANDOM.randint(0, 1 << 62, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every input bit over all output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """(first row, texts) slices of about SLICE_BYTES each, nulls read as empty.

    Only the slice at hand is copied, not the whole batch.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    ends = np.append(0, np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64))
    start = 0
    while start < len(texts):
        stop = int(np.searchsorted(ends, ends[start] + SLICE_BYTES, side="right")) - 1
        stop = min(max(stop, start + 1), len(texts))
        part = texts.slice(start, stop - start)
        yield start, part.fill_null("").cast(pa.large_string())
        start = stop


def byte_offsets(texts: pa.Array) -> np.ndarray:
    return np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]


def run_hashes(data: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Hashes of the runs of bytes that begin at firsts and together fill data."""
    lengths = np.diff(np.append(firsts, len(data)))
    places = np.arange(len(data)) - np.repeat(firsts, lengths)
    powers = np.multiply.accumulate(np.full(int(lengths.max()), _STEP))
    return mixed(np.add.reduceat(_BYTE[data] * powers[places], firsts))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, A-Z lower-cased, and where each text's words begin and end.

    The words of text i are hashes[bounds[i]:bounds[i + 1]].
    """
    offsets = byte_offsets(texts)
    buffer = texts.buffers()[2]
    if buffer is None or offsets[0] == offsets[-1]:
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(buffer, np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    inside = ~((data == 32) | ((data >= 9) & (data <= 13)))
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    firsts = offsets[:-1][offsets[:-1] < len(data)]  # a word ends with its text
    begins[firsts] = inside[firsts]
    starts = np.flatnonzero(begins)
    bounds = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.empty(0, np.uint64), bounds
    before = np.cumsum(inside) - inside  # word bytes before each byte
    return run_hashes(_LOWER[data[inside]], before[starts]), bounds
