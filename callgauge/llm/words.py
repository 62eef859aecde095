"""Words of many texts at once, as flat numpy arrays over their UTF-8 bytes.

A block holds the bytes of several whole texts one after the other. Words never
cross texts. Blocks hold about a mebibyte, so the arrays stay small whatever the
batch size; one longer text is a block of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

# A-Z to a-z; every other byte stays.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Words split at ASCII white space: [^\x20\x09-\x0D]+
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[32, *range(9, 14)]] = False

# Words of lower-case letters, digits and everything beyond ASCII: [^\x00-\x2F\x3A-\x60\x7B-\x7F]+
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True

_BASE = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.default_rng(20240101).integers(1, 2**63, 256, dtype=np.uint64)


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, text starts with the end appended) per block; null texts count as empty."""
    column = column.fill_null("").cast(pa.large_binary())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(at, at[row] + limit, "right")) - 1)
        yield row, raw[at[row] : at[end]], at[row : end + 1] - at[row]
        row = end


def word_bounds(data: np.ndarray, texts: np.ndarray, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words, and the number of words before each text (with the total appended)."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = kept[data]
    edge = inside[1:] != inside[:-1]
    cuts = texts[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    joined = np.unique(cuts[inside[cuts] & inside[cuts + 1]])  # a word would run on into the next text
    edges = np.flatnonzero(edge)
    if len(joined):
        edges = np.sort(np.concatenate([edges, joined, joined]))
    starts, ends = edges[::2], edges[1::2]
    return starts, ends, np.searchsorted(starts, texts)


def single_spaced(data: np.ndarray, texts: np.ndarray, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The texts' words in lower case with one space after each, then as ``word_bounds`` gives them.

    A text's last word may touch the next text's first; the bounds still part them.
    """
    data = LOWER[data]
    starts, ends, words = word_bounds(data, texts, kept)
    keep = kept[data]
    data = np.where(keep, data, np.uint8(32))
    keep[ends[ends < len(data)]] = True
    moved = np.concatenate([[0], np.cumsum(keep)])
    return data[keep], moved[starts], moved[ends], words


def mix(values: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit values that spreads every bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def prefix_hashes(data: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function from starts and ends to 64-bit hashes of those byte ranges, equal for equal bytes wherever they stand."""
    up, down = np.full(len(data) + 1, _BASE, np.uint64), np.full(len(data) + 1, pow(_BASE, -1, 2**64), np.uint64)
    up[0] = down[0] = 1
    np.multiply.accumulate(up, out=up)
    np.multiply.accumulate(down, out=down)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * up[:-1], out=total[1:])
    return lambda starts, ends: mix((total[ends] - total[starts]) * down[starts])


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hashes of some byte ranges."""
    return prefix_hashes(data)(starts, ends)


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` neighbouring values; runs may cross texts, which callers rule out."""
    out = np.zeros(max(0, len(hashes) - length + 1), np.uint64)
    for k in range(length):
        out = out * np.uint64(_BASE) + hashes[k : k + len(out)]
    return mix(out)
