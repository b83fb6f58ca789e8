"""Numpy views of text columns: whole Arrow batches as bytes, hashed words and word shingles.

The text of a batch stays one UTF-8 byte array; words are hashed for the
whole batch at once, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Space, tab, line feed, vertical tab, form feed, carriage return.
WHITESPACE = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)

#: Bytes of text hashed at once; bounds the temporary arrays (about 25 bytes for each).
BLOCK_BYTES = 1 << 21

_random = np.random.default_rng(20240607)
_IS_SPACE = np.isin(np.arange(256), WHITESPACE)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_CODES = _random.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_BYTE_CODES = _CODES.copy()
_CODES[_IS_SPACE] = 0
_BASE = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.multiply.accumulate(np.full(1 << 12, _BASE))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column (null as empty) and the offsets of its rows in them."""
    filled = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = filled.buffers()
    ends = np.frombuffer(offsets, np.int64)[filled.offset : filled.offset + len(filled) + 1]
    if data is None or len(ends) == 0 or ends[-1] == ends[0]:
        return np.empty(0, np.uint8), np.zeros(len(filled) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def row_blocks(offsets: np.ndarray, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold at most ``limit`` bytes together, or one longer row alone."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, last
        first = last


def code_points(data: np.ndarray) -> np.ndarray:
    """How many code points of UTF-8 text start before each byte, and in all (one more entry than bytes)."""
    counts = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=counts[1:])
    return counts


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case and everything else as it is."""
    return _LOWER[data]


def mix(hashes: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit hashes over all their bits."""
    hashes = hashes ^ (hashes >> np.uint64(33))
    hashes = hashes * np.uint64(0xFF51AFD7ED558CCD)
    hashes = hashes ^ (hashes >> np.uint64(33))
    hashes = hashes * np.uint64(0xC4CEB9FE1A85EC53)
    return hashes ^ (hashes >> np.uint64(33))


def word_starts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words start, and the index of each row's first word (one more entry than rows)."""
    space = _IS_SPACE[data]
    fresh = np.ones(len(data), bool)
    fresh[1:] = space[:-1]
    fresh[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(fresh & ~space)
    return starts, np.searchsorted(starts, offsets)


def hash_words(data: np.ndarray, starts: np.ndarray, prefix: int | None = None, every_byte: bool = False) -> np.ndarray:
    """A 64-bit hash for each word, or for its first ``prefix`` bytes; white space counts with ``every_byte`` only."""
    codes = _BYTE_CODES if every_byte else _CODES
    hashes = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + BLOCK_BYTES)))
        end = starts[last] if last < len(starts) else len(data)
        own = starts[first:last] - starts[first]
        place = np.arange(end - starts[first]) - np.repeat(own, np.diff(own, append=end - starts[first]))
        longest = int(place.max()) + 1
        powers = _POWERS if longest <= len(_POWERS) else np.multiply.accumulate(np.full(longest, _BASE))
        terms = codes[data[starts[first] : end]] * powers[place]
        if prefix is not None:
            terms[place >= prefix] = 0
        hashes[first:last] = np.add.reduceat(terms, own)
        first = last
    return mix(hashes)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of the ``size``-word shingles of one text, or of the whole text if it has fewer words."""
    if len(words) == 0:
        return words
    size = min(size, len(words))
    count = len(words) - size + 1
    total = np.zeros(count, np.uint64)
    for k in range(size):
        total = total * _BASE + words[k : k + count]
    return np.unique(mix(total + np.uint64(size)))
