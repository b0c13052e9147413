"""Locally consistent names for stretches of words.

Each round names runs of one symbol, then pairs of a left and a right symbol;
which side a symbol is on depends on its name and the round alone. Names are
64-bit hashes of what they stand for, so every task gives equal stretches equal
names without talking to the others.

A symbol's parse depends on a few words around it, its context. Two equal
stretches of words therefore hold the same symbols at the same places wherever
the context lies inside the stretch. Every window of words picks one such
symbol, its anchor, by a rule that looks at the window alone: the highest round
that has any, then the longest, then the hash, then the leftmost. Equal windows
have equal anchors, so only windows whose anchor occurs twice can repeat.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from cellscope.llm.wordscan import mix

ROUNDS = 4
_FAR = np.int64(1) << 40


class Symbols(NamedTuple):
    """Symbols in text order: name, words covered, context, and text bounds."""

    name: np.ndarray
    first: np.ndarray
    end: np.ndarray
    low: np.ndarray
    high: np.ndarray
    opens: np.ndarray


def _neighbours(s: Symbols) -> tuple[np.ndarray, np.ndarray]:
    """Context that knowing the left and the right neighbour takes; past a text's
    bounds nothing is known, which no window can satisfy."""
    low = np.concatenate(([-_FAR], s.low[:-1]))
    low[s.opens] = -_FAR
    high = np.concatenate((s.high[1:], [_FAR]))
    high[:-1][s.opens[1:]] = _FAR
    return low, high


def _name_runs(s: Symbols) -> Symbols:
    low, high = _neighbours(s)
    fresh = np.ones(len(s.name), dtype=bool)
    fresh[1:] = (s.name[1:] != s.name[:-1]) | s.opens[1:]
    at = np.flatnonzero(fresh)
    last = np.append(at[1:], len(s.name)) - 1
    count = (last - at + 1).astype(np.uint64)
    name = np.where(count > 1, mix(s.name[at] * np.uint64(0x8CB92BA72F3D8DD7) + count), s.name[at])
    return Symbols(name, s.first[at], s.end[last], low[at], high[last], s.opens[at])


def _name_pairs(s: Symbols, turn: int) -> Symbols:
    left = (mix(s.name + np.uint64(turn + 1)) & np.uint64(1)).astype(bool)
    n = len(s.name)
    joins = np.zeros(n, dtype=bool)
    joins[:-1] = left[:-1] & ~left[1:] & ~s.opens[1:]
    joined = np.zeros(n, dtype=bool)
    joined[1:] = joins[:-1]
    low, high = _neighbours(s)
    # A lone left symbol knows its right neighbour, a lone right symbol its left one.
    own_low = np.where(left, s.low, np.minimum(low, s.low))
    own_high = np.where(left, np.maximum(high, s.high), s.high)
    at = np.flatnonzero(~joined)
    pair = joins[at]
    mate = np.minimum(at + 1, n - 1)
    name = np.where(pair, mix(s.name[at] * np.uint64(0xC2B2AE3D27D4EB4F) + mix(s.name[mate])), s.name[at])
    return Symbols(
        name,
        s.first[at],
        np.where(pair, s.end[mate], s.end[at]),
        np.where(pair, np.minimum(s.low[at], s.low[mate]), own_low[at]),
        np.where(pair, np.maximum(s.high[at], s.high[mate]), own_high[at]),
        s.opens[at],
    )


def window_anchors(hashes: np.ndarray, text_start: np.ndarray, size: int, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """Anchor of the ``size``-word window at each word: its name and its place, a
    number that tells this occurrence from the others of the block.

    Words whose window would leave the text get place -1."""
    n = len(hashes)
    opens = np.zeros(n + 1, dtype=bool)
    opens[text_start] = True
    place = np.arange(n, dtype=np.int64)
    level = Symbols(hashes, place, place + 1, place, place + 1, opens[:n])
    levels = [level]
    for turn in range(rounds):
        level = _name_pairs(_name_runs(level), turn)
        levels.append(level)
    counts = np.diff(text_start)
    free = place + size <= np.repeat(text_start[1:], counts)
    names, at = np.zeros(n, np.uint64), np.full(n, -1, dtype=np.int64)
    for depth in range(rounds, -1, -1):
        open_before = np.concatenate(([0], np.cumsum(free)))
        if not open_before[-1]:
            break
        s = levels[depth]
        start = np.maximum(s.high - size, 0)
        reach = s.low - start + 1
        use = np.flatnonzero((s.low >= 0) & (s.high < _FAR) & (reach > 0))
        use = use[open_before[start[use] + reach[use]] > open_before[start[use]]]
        # Later writes win, so the preferred symbols of a window are written last.
        length = np.minimum(s.end[use] - s.first[use], 255).astype(np.uint64)
        rank = (length << np.uint64(56)) | (s.name[use] >> np.uint64(8))
        use = use[::-1][np.argsort(rank[::-1], kind="stable")]
        start, reach = start[use], reach[use]
        best = np.full(n, -1, dtype=np.int32)
        cells = np.arange(int(reach.sum())) + np.repeat(start - (np.cumsum(reach) - reach), reach)
        best[cells] = np.repeat(use.astype(np.int32), reach)
        hit = np.flatnonzero(free & (best >= 0))
        symbol = best[hit]
        names[hit], at[hit] = mix(s.name[symbol] + np.uint64(depth)), s.first[symbol] * (rounds + 1) + depth
        free[hit] = False
    return names, at
