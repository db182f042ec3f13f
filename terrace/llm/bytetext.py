"""Words and word shingles of Arrow text columns as numpy arrays.

The functions work on the UTF-8 bytes of many texts at once, so a task spends
no Python time on single words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

_U = np.uint64
_STEP = _U(0x9E3779B97F4A7C15)


def mixed_bits(x: np.ndarray) -> np.ndarray:
    """The finaliser of splitmix64: a one-to-one scramble of 64-bit numbers."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_MASK = np.array([(1 << (8 * n)) - 1 for n in range(9)], _U)
_FACTOR = mixed_bits(np.arange(64, dtype=_U) + _U(1)) | _U(1)
#: Longer words are hashed one by one.
_LONG = 64


def slices(column: pa.Array, max_bytes: int = 1 << 18) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of rows as (first row, bytes, row offsets), of ``max_bytes`` or a single row; NULL is empty."""
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1)
        end = min(end, len(column))
        yield first, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def folded(data: np.ndarray) -> np.ndarray:
    """``data`` with A-Z in lower case and 8 more zero bytes."""
    out = np.zeros(len(data) + 8, np.uint8)
    np.add(data, ((data - np.uint8(65)) < 26).view(np.uint8) << 5, out=out[:-8])
    return out


def eights(data: np.ndarray) -> np.ndarray:
    """The 8 bytes from each place of ``data`` on as one number, without a copy."""
    return np.ndarray(len(data) - 7, np.dtype("<u8"), data, strides=(1,))


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts and ends; rows end words too."""
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not((data == 32) | ((data - np.uint8(9)) < 5), out=inside[1:-1])
    starts = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    joints = offsets[1:-1]
    joints = joints[inside[joints] & inside[joints + 1]]
    starts[joints] = ends[joints] = True
    return np.flatnonzero(starts), np.flatnonzero(ends)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word, without regard to A-Z or a-z, and the row it stands in."""
    starts, ends = word_spans(data, offsets)
    text = folded(data)
    loads, length = eights(text), ends - starts
    hashes = mixed_bits((loads[starts] & _MASK[np.minimum(length, 8)]) + length.astype(_U) * _STEP)
    for k in range(8, _LONG, 8):
        more = np.flatnonzero(length > k)
        if not len(more):
            break
        part = loads[starts[more] + k] & _MASK[np.minimum(length[more] - k, 8)]
        hashes[more] = mixed_bits(hashes[more] ^ (part * _FACTOR[k // 8]))
    for i in np.flatnonzero(length > _LONG):
        hashes[i] = xxhash.xxh64_intdigest(text[starts[i] : ends[i]].tobytes())
    return hashes, np.searchsorted(offsets, starts, "right") - 1


def shingles(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, 44-bit shingles and their counts, sorted by row and shingle.

    A row with fewer than ``size`` words, but at least one, has one shingle of
    all its words. ``slices`` gives far fewer than 2**20 rows of text at once.
    """
    words, rows = word_hashes(data, offsets)
    if not len(words):
        return np.zeros(0, np.int64), np.zeros(0, _U), np.zeros(0, np.int64)
    first = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
    length = np.diff(np.append(first, len(rows)))
    total = np.zeros(len(words), _U)
    left = np.repeat(first + length, length) - np.arange(len(words))
    for k in range(min(size, len(words))):
        total[: len(words) - k] += np.where(left[: len(words) - k] > k, words[k:] * _FACTOR[k], _U(0))
    whole = left >= size
    whole[first] = True
    keys = (rows[whole].astype(_U) << _U(44)) | (mixed_bits(total[whole]) >> _U(20))
    keys.sort()
    at = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    counts = np.diff(np.append(at, len(keys)))
    return (keys[at] >> _U(44)).astype(np.int64), keys[at] & _U((1 << 44) - 1), counts
