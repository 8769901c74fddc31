"""Hashes of words and word windows over whole Arrow text columns.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Words hash to 64 bits by a table of random values
indexed by byte and place, so a slice of many documents is hashed with a few
array operations. Equal words always get equal hashes; two given words or
windows that differ collide with a chance of about 2**-62.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = b" \t\n\v\f\r"
#: Texts are hashed in slices of about so many bytes, which bounds memory.
SLICE_BYTES = 1 << 20
_PLACES = 64
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_VALUES = mix(np.arange(1, 256 * _PLACES + 1, dtype=np.uint64) * _STEP)
_IS_SPACE = np.isin(np.arange(256), list(SPACES))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def text_slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Cut record batches into slices holding about SLICE_BYTES of text each."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for start, end in zip(cuts[:-1], cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def text_buffer(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts in a row, and where each text starts (nulls are empty)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(ends):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8)[ends[0]:ends[-1]] if data else np.empty(0, np.uint8)
    return raw, ends - ends[0]


def word_hashes(texts: pa.Array | pa.ChunkedArray, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of every text, and where each text's words start.

    ``lower`` folds A-Z to a-z first.
    """
    data, offsets = text_buffer(texts)
    hashes, places = [], []
    start = 0
    while start < len(data):
        end = _segment_end(data, offsets, start + SLICE_BYTES)
        found = _segment_words(data[start:end], offsets, start, lower)
        hashes.append(found[0])
        places.append(found[1])
        start = end
    if not hashes:
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(places), offsets)


def _segment_end(data: np.ndarray, offsets: np.ndarray, end: int) -> int:
    """First place from ``end`` on where no word is cut in two."""
    if end >= len(data):
        return len(data)
    limit = int(offsets[np.searchsorted(offsets, end)])
    while end < limit:
        spaces = np.flatnonzero(_IS_SPACE[data[end:min(limit, end + 65536)]])
        if len(spaces):
            return end + int(spaces[0])
        end = min(limit, end + 65536)
    return limit


def _segment_words(part: np.ndarray, offsets: np.ndarray, base: int,
                   lower: bool) -> tuple[np.ndarray, np.ndarray]:
    space = _IS_SPACE[part]
    first = ~space
    first[1:] &= space[:-1]
    inside = offsets[np.searchsorted(offsets, base, "right"):np.searchsorted(offsets, base + len(part))] - base
    first[inside] = ~space[inside]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    lengths = np.diff(starts, append=len(part))
    place = np.arange(starts[0], len(part)) - np.repeat(starts, lengths)
    letters = (_LOWER[part] if lower else part)[starts[0]:]
    values = _VALUES[((place & (_PLACES - 1)) << 8) | letters]
    if place.max() >= _PLACES:  # long words: later stretches weigh differently
        far = np.flatnonzero(place >= _PLACES)
        values[far] *= mix((place[far] // _PLACES).astype(np.uint64) * _STEP) | np.uint64(1)
    values[space[starts[0]:]] = 0
    return np.add.reduceat(values, starts - starts[0]), starts + base


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each place on, over ``len(words) - size + 1`` places.

    Windows that run over the end of a text are the caller's to leave out.
    """
    if len(words) < size:
        return np.empty(0, np.uint64)
    up, down = _powers(len(words))
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * up, out=sums[1:])
    return mix((sums[size:] - sums[:-size]) * down[:len(words) - size + 1])


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64."""
    if len(_POWERS[0]) < n:
        size = max(n, 2 * len(_POWERS[0]))
        for i, base in enumerate((int(_STEP), pow(int(_STEP), -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _POWERS[i] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS[0][:n], _POWERS[1][:n]


_POWERS = [np.empty(0, np.uint64), np.empty(0, np.uint64)]
