"""Words of many texts at once, as 64-bit hashes computed on Arrow buffers.

A batch of texts is one byte buffer with offsets.  Word borders and word
hashes come from whole-buffer numpy operations, so no Python string is made
per word.  Work goes through the buffer in segments cut at word borders,
which bounds the memory whatever the length of a text.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEGMENT_BYTES = 1 << 20

_BYTES = np.arange(256)
#: Bytes between words: ASCII white space.
SPACES = np.isin(_BYTES, [0x20, *range(0x09, 0x0E)])
#: Bytes between words made of ASCII letters, digits and all non-ASCII characters.
NON_ALPHANUMERIC = (_BYTES < 0x80) & ~(
    ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES >= 0x41) & (_BYTES <= 0x5A)) | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)))


def mix(values: np.ndarray) -> np.ndarray:
    """The finalizer of splitmix64: every input bit reaches every output bit."""
    x = values.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES)
_LETTER = mix((_LOWER + 1).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BASE = 0xD1342543DE82EF95


@lru_cache(maxsize=1)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    def run(base: int) -> np.ndarray:
        steps = np.full(length, base, np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)
    return run(_BASE), run(pow(_BASE, -1, 1 << 64))


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and where each text starts; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] \
        if len(column) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def _segments(data: np.ndarray, breaks: np.ndarray):
    low = 0
    while low < len(data):
        high = min(low + SEGMENT_BYTES, len(data))
        while high < len(data) and not breaks[data[high - 1]]:
            ahead = np.flatnonzero(breaks[data[high:high + SEGMENT_BYTES]])
            high = high + int(ahead[0]) + 1 if len(ahead) else min(high + SEGMENT_BYTES, len(data))
        yield low, high
        low = high


def hash_words(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = SPACES,
               with_starts: bool = False, heads: tuple[int, ...] = ()):
    """Hashes of all words in order, and the index of each text's first word.

    ``offsets`` has one entry more than there are texts, and so has the second
    result.  A-Z count as a-z.  ``with_starts`` adds the byte position of every
    word.  With ``heads``, the hashes get a second axis: the whole word, then
    its first ``k`` bytes for each ``k`` in ``heads``.
    """
    hashes, starts = [np.zeros((0, 1 + len(heads)) if heads else 0, np.uint64)], [np.zeros(0, np.int64)]
    for low, high in _segments(data, breaks):
        part = data[low:high]
        gap = breaks[part]
        edge = np.zeros(len(part) + 1, bool)
        edge[0] = edge[-1] = True
        edge[offsets[np.searchsorted(offsets, low):np.searchsorted(offsets, high, "right")] - low] = True
        edge[1:] |= gap
        after = edge[1:].copy()
        after[:-1] |= gap[1:]
        first = np.flatnonzero(~gap & edge[:-1])
        last = np.flatnonzero(~gap & after) + 1
        size = max(SEGMENT_BYTES, 1 << (len(part) - 1).bit_length())
        powers, inverse = _powers(size)
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_LETTER[part] * powers[:len(part)], out=total[1:])
        ends = [last, *(np.minimum(first + k, last) for k in heads)]
        found = [mix((total[end] - total[first]) * inverse[first]) for end in ends]
        hashes.append(np.stack(found, axis=1) if heads else found[0])
        starts.append(first + low)
    hashes, starts = np.concatenate(hashes), np.concatenate(starts)
    bounds = np.searchsorted(starts, offsets)
    return (hashes, bounds, starts) if with_starts else (hashes, bounds)


def hash_word(word: str) -> np.uint64:
    """The hash that :func:`hash_words` gives one word."""
    data = np.frombuffer(word.encode(), np.uint8)
    return hash_words(data, np.array([0, len(data)]), np.zeros(256, bool))[0][0]


def hash_shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` words; of the whole sequence when it is shorter."""
    if not len(words):
        return words
    width = min(width, len(words))
    total = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        total = mix(total * np.uint64(0x9E3779B97F4A7C15) + words[k:len(words) - width + 1 + k])
    return total


def slices(column: pa.Array, limit: int = SEGMENT_BYTES):
    """Cut a string column into runs of rows of about ``limit`` bytes, as (first row, rows)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    part = np.cumsum(sizes) // limit
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(column)] if len(column) else [0]
    for low, high in zip(cuts, cuts[1:]):
        yield low, column.slice(low, high - low)
