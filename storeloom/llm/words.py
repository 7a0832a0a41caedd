"""Words of texts and hashes of word windows, as arrays.

A word is a run of characters other than ASCII white space (space, tab, line
feed, vertical tab, form feed, carriage return), kept as UTF-8 bytes. Functions
here run inside tasks and hold one text, or one bounded chunk, at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

_MULTIPLIERS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))

# What each byte of a text becomes before it is split into terms: A-Z in lower case, other ASCII signs a space.
_TERM_BYTES = bytes(byte if byte >= 0x80 or chr(byte).isalnum() else 0x20 for byte in range(256)).lower()


def texts(column: pa.Array) -> Iterator[bytes]:
    """Each text of an Arrow string column as UTF-8 bytes; a null text is empty."""
    for value in column.cast(pa.large_binary()):
        yield value.as_py() or b""


def terms(data: bytes) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, with A to Z in lower case."""
    return data.translate(_TERM_BYTES).split()


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word, the same on every machine."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over their range (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def window_hashes(hashes: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of each run of ``width`` consecutive word hashes; seeds 0 and 1 are independent."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = hashes[:count].copy()
    for offset in range(1, width):
        total *= _MULTIPLIERS[seed]
        total += hashes[offset:offset + count]
    return mix(total)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values; there must be as many."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def covered_words(starts: np.ndarray, width: int, n_words: int) -> np.ndarray:
    """Which of ``n_words`` words lie in a window of ``width`` words that begins at one of ``starts``."""
    edges = np.zeros(n_words + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + width, -1)
    return np.cumsum(edges[:-1]) > 0
