"""Words of whole texts as numpy arrays, for use inside Arrow tasks.

A text is a view of its UTF-8 bytes.  Word separators are ASCII in every
vocabulary used here, so words are found on bytes without decoding.  Each word
gets a 64-bit fingerprint, and each run of consecutive words gets one from the
fingerprints of its words.  Work and memory follow the length of one text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Words are what stands between white space: [^\x20\x09-\x0D]+
SPACED = np.ones(256, bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False

# Words are letters and digits: [^\x00-\x2F\x3A-\x60\x7B-\x7F]+ after lower-casing A-Z.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

# One random 64-bit value per byte, fixed so that fingerprints agree between tasks and runs.
BYTE_VALUES = np.random.default_rng(7919).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
LOWER_VALUES = BYTE_VALUES[LOWER]

BLOCK = 1 << 16
_STEP = 0x5851F42D4C957F2D
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd number modulo 2**64, and their inverses."""
    if len(_powers[0]) < n:
        size = max(BLOCK + 1, 1 << (n - 1).bit_length())
        for k, factor in enumerate((_STEP, pow(_STEP, -1, 1 << 64))):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps)
    return _powers[0][:n], _powers[1][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def texts(column: pa.Array) -> Iterator[np.ndarray]:
    """The bytes of each text of an Arrow string column; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if pa.types.is_null(column.type):
        column = column.cast(pa.string())
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    if not len(column):
        return
    ends = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    content = np.frombuffer(data, np.uint8) if data and data.size else np.empty(0, np.uint8)
    for k in range(len(column)):
        yield content[ends[k]:ends[k + 1]]


def word_spans(text: np.ndarray, kind: np.ndarray = SPACED) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts and ends, in bytes."""
    inside = np.zeros(len(text) + 2, bool)
    inside[1:-1] = kind[text]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def word_prints(text: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """A fingerprint per word; ``LOWER_VALUES`` ignores the case of A-Z."""
    prints = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        base = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, base + BLOCK, "right")))
        piece = text[base:ends[last - 1]]
        up, down = powers(len(piece) + 1)
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(values[piece] * up[:-1], out=sums[1:])
        at = starts[first:last] - base
        prints[first:last] = (sums[ends[first:last] - base] - sums[at]) * down[at]
        first = last
    return mix(prints)


def window_prints(prints: np.ndarray, size: int) -> np.ndarray:
    """A fingerprint for each run of ``size`` consecutive words."""
    count = len(prints) - size + 1
    if count < 1:
        return np.empty(0, np.uint64)
    up, down = powers(len(prints) + 1)
    sums = np.zeros(len(prints) + 1, np.uint64)
    np.cumsum(prints * up[:-1], out=sums[1:])
    return mix((sums[size:] - sums[:count]) * down[:count])


def covered(starts: np.ndarray, size: int, n_words: int) -> np.ndarray:
    """Which of ``n_words`` words lie in a window of ``size`` words that begins at one of ``starts``."""
    steps = np.zeros(n_words + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, np.minimum(starts + size, n_words), -1)
    return np.cumsum(steps[:-1]) > 0
