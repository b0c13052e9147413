"""Words and word hashes of whole Arrow text columns, vectorised over bytes.

A word is a maximal run of bytes other than space and the control characters
9 to 13, so multi-byte characters never split. Texts are scanned in blocks of
bounded size (one long text may exceed the bound on its own), which keeps a
task's memory independent of how many rows a batch holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 19

_SOLID = np.ones(256, dtype=bool)
_SOLID[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False
_CODES = np.random.default_rng(20240301).integers(1, 2**63, 256, dtype=np.uint64)
_FOLDED = _CODES.copy()
_FOLDED[ord("A") : ord("Z") + 1] = _CODES[ord("a") : ord("z") + 1]
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Finalise 64-bit hashes so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


class Words(NamedTuple):
    """Words of a block of texts: ``text_start[i]:text_start[i + 1]`` are text i's."""

    hashes: np.ndarray
    first_byte: np.ndarray
    end_byte: np.ndarray
    text_start: np.ndarray


def text_blocks(texts: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Cut a text column into blocks of whole texts: rows, bytes and text offsets."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    if not len(texts):
        return
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + max_bytes, side="right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield slice(row, end), data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def hash_spans(covered: np.ndarray, sizes: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """64-bit hashes of spans of ``sizes`` bytes (none empty) that lie end to end in ``covered``."""
    inner = np.cumsum(sizes) - sizes
    powers = np.multiply.accumulate(np.full(int(sizes.max()), _BASE, dtype=np.uint64))
    place = np.arange(int(sizes.sum())) - np.repeat(inner, sizes)
    codes = (_FOLDED if fold_case else _CODES)[covered]
    return mix(np.add.reduceat(codes * powers[place], inner) + sizes.astype(np.uint64))


def word_edges(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which bytes of a block belong to words, which open one and which close one."""
    solid = _SOLID[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    opens = solid.copy()
    opens[1:] &= ~solid[:-1] | edge[1:-1]
    closes = solid.copy()
    closes[:-1] &= ~solid[1:] | edge[1:-1]
    return solid, opens, closes


def scan_words(data: np.ndarray, offsets: np.ndarray, fold_case: bool = False) -> Words:
    """Find and hash every word of a block. ``fold_case`` lower-cases A-Z only."""
    solid, opens, closes = word_edges(data, offsets)
    first, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    if not len(first):
        return Words(np.zeros(0, np.uint64), first, end, np.zeros(len(offsets), np.int64))
    hashes = hash_spans(data[solid], end - first, fold_case)
    return Words(hashes, first, end, np.searchsorted(first, offsets))


def window_hashes(hashes: np.ndarray, size: int, salt: int = 0) -> np.ndarray:
    """Hash of the ``size`` consecutive words from each position (doubling, so a
    window costs the logarithm of its size). Positions whose window would pass
    the end of the array are left out; callers mask windows that span texts."""
    left, right = np.uint64(0xA24BAED4963EE407 + 2 * salt), np.uint64(0x9FB21C651E98DF25)
    total, span, power, rest = None, 0, mix(hashes + np.uint64(salt)), size
    width = 1
    while rest:
        if rest & 1:
            if total is None:
                total, span = power, width
            else:
                n = len(hashes) - span - width + 1
                if n <= 0:
                    return np.zeros(0, np.uint64)
                total, span = mix(total[:n] * left + power[span : span + n] * right), span + width
        rest >>= 1
        if rest:
            n = len(power) - width
            if n <= 0:
                return np.zeros(0, np.uint64)
            power, width = mix(power[:n] * left + power[width : width + n] * right), width * 2
    return total
