"""Word and window hashes of whole Arrow text columns, computed with NumPy.

A word's hash is a polynomial over its bytes modulo 2**64, finished with a
mixing step. All words of a column are hashed together from running sums, so
the cost is a few array operations per byte and no Python object is made per
word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed at a time; bounds the working memory at about 50 bytes per byte.
CHUNK = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finisher: spreads every input bit over the output."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values(lower: bool) -> np.ndarray:
    codes = np.arange(256, dtype=np.uint64)
    if lower:
        codes[ord("A") : ord("Z") + 1] += np.uint64(32)
    values = mixed(codes * np.uint64(_BASE) + np.uint64(0xD1B54A32D192ED03))
    values[_SEPARATOR] = 0
    return values


_VALUES = {lower: _byte_values(lower) for lower in (False, True)}


def _progression(ratio: int, n: int) -> np.ndarray:
    out = np.full(n, ratio, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    return _progression(_BASE, n), _progression(_INVERSE, n)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n-1 (at least) of the base and of its inverse."""
    return _powers(1 << max(20, (n - 1).bit_length()))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and where each text starts; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data and len(column) else np.zeros(0, np.uint8)
    return data, (offsets - offsets[0] if len(offsets) else np.zeros(1, np.int64))


def word_spans(data: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word; a word also ends at each of ``breaks``."""
    word = ~_SEPARATOR[data]
    first, last = word.copy(), word.copy()
    first[1:] &= ~word[:-1]
    last[:-1] &= ~word[1:]
    inner = breaks[(breaks > 0) & (breaks < len(data))]
    first[inner] = word[inner]
    last[inner - 1] = word[inner - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def _chunks(data: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, int]]:
    """Stretches of about CHUNK bytes that end where no word goes on."""
    at = 0
    while at < len(data):
        end = min(at + CHUNK, len(data))
        if end < len(data):
            text_end = starts[np.searchsorted(starts, end)]
            stop = end
            while stop < text_end:
                found = np.flatnonzero(_SEPARATOR[data[stop : min(stop + 4096, text_end)]])
                if len(found):
                    stop += int(found[0])
                    break
                stop = min(stop + 4096, text_end)
            end = int(stop)
        yield at, end
        at = end


def word_hashes(column: pa.Array, lower: bool = False, spans: bool = False):
    """Hashes of all words of a text column, in order.

    Returns ``(hashes, offsets)``: the words of text ``i`` are
    ``hashes[offsets[i]:offsets[i + 1]]``. With ``lower``, A-Z count as a-z.
    With ``spans``, also the bytes and the start and end of every word in them.
    """
    data, starts = text_bytes(column)
    hashes, firsts, lasts = [], [], []
    for at, end in _chunks(data, starts):
        piece = data[at:end]
        lo, hi = np.searchsorted(starts, [at, end])
        first, last = word_spans(piece, starts[lo:hi] - at)
        if not len(first):
            continue
        up, down = powers(len(piece))
        total = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(_VALUES[lower][piece] * up[: len(piece)], out=total[1:])
        hashes.append(mixed((total[last] - total[first]) * down[first] + (last - first).astype(np.uint64)))
        firsts.append(first + at)
        lasts.append(last + at)
    join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
    hashes, firsts = join(hashes, np.uint64), join(firsts, np.int64)
    offsets = np.searchsorted(firsts, starts)
    return (hashes, offsets, data, firsts, join(lasts, np.int64)) if spans else (hashes, offsets)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every ``width`` consecutive entries; the i-th covers ``hashes[i:i + width]``."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    up, down = powers(len(hashes))
    total = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * up[: len(hashes)], out=total[1:])
    return mixed((total[width:] - total[:-width]) * down[:n])


def blocks(batches: Iterator[pa.RecordBatch], text: str, limit: int) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that a batch holds about ``limit`` bytes of text, or a single longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + limit, "right")))
            yield batch.slice(at, end - at)
            at = end
