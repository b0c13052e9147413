"""What a function returns for the distinct pieces of many texts, worked out once each.

Texts are cut into pieces that a tokenizer treats independently. Pieces are found
and hashed over whole blocks of bytes; only those that a task has not met yet are
decoded to strings.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

#: Pieces that a task remembers; it forgets them all when there are more.
REMEMBERED = 1_000_000

_BLANK = np.zeros(256, dtype=bool)
_BLANK[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
#: White space outside ASCII, in UTF-8.
_WIDE_BLANKS = [chr(c).encode() for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]


def space_led_pieces(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where pieces start: at each text's start and at every space after a character
    that is not white space. Byte-level and piece tokenizers never join what this cuts."""
    starts = np.flatnonzero((data[1:] == 0x20) & ~_BLANK[data[:-1]]) + 1
    wide = starts[data[starts - 1] >= 0x80]
    after_blank = np.zeros(len(wide), dtype=bool)
    for blank in _WIDE_BLANKS:
        same = np.ones(len(wide), dtype=bool)
        for back, byte in enumerate(reversed(blank), 1):
            same &= data[np.maximum(wide - back, 0)] == byte
        after_blank |= same
    if after_blank.any():
        starts = np.setdiff1d(starts, wide[after_blank], assume_unique=True)
    return np.union1d(starts, offsets[:-1][np.diff(offsets) > 0])


class Remembered:
    """Numbers distinct pieces from 0 and keeps what ``learn`` makes of new ones.

    ``learn`` gets a list of pieces as bytes, in the order of their numbers; ``forget``
    is called before numbering starts again."""

    def __init__(self, learn: Callable[[list[bytes]], None], forget: Callable[[], None]):
        self._learn, self._forget = learn, forget
        self._hashes, self._numbers = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def numbers(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The number of the piece in each span of ``data``, which ``hashes`` tell apart."""
        if not len(starts):
            return np.zeros(0, np.int64)
        distinct = pa.array(hashes).dictionary_encode()
        found, inverse = distinct.dictionary.to_numpy(), distinct.indices.to_numpy()
        # Hashes are numbered as they appear, so a new one raises the highest number so far.
        first = np.flatnonzero(np.diff(np.maximum.accumulate(inverse), prepend=-1))
        order = np.argsort(found)
        found, first = found[order], first[order]
        if len(self._hashes) + len(found) > REMEMBERED:
            self._forget()
            self._hashes, self._numbers = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        place = np.searchsorted(self._hashes, found)
        known = np.zeros(len(found), dtype=bool)
        inside = place < len(self._hashes)
        known[inside] = self._hashes[place[inside]] == found[inside]
        fresh = np.flatnonzero(~known)
        if len(fresh):
            at = first[fresh]
            self._learn([data[s:e].tobytes() for s, e in zip(starts[at].tolist(), ends[at].tolist())])
            named = len(self._hashes) + np.arange(len(fresh))
            self._hashes = np.insert(self._hashes, place[fresh], found[fresh])
            self._numbers = np.insert(self._numbers, place[fresh], named)
            place = np.searchsorted(self._hashes, found)
        numbers = np.empty(len(found), np.int64)
        numbers[order] = self._numbers[place]
        return numbers[inverse]


class Lists:
    """Rows of varying length in one growing array."""

    def __init__(self, dtype):
        self._values, self._ends = np.zeros(0, dtype), np.zeros(1, np.int64)

    def add(self, values: np.ndarray, sizes: np.ndarray) -> None:
        self._values = np.concatenate([self._values, values.astype(self._values.dtype)])
        self._ends = np.concatenate([self._ends, self._ends[-1] + np.cumsum(sizes)])

    def sizes(self, rows: np.ndarray) -> np.ndarray:
        return self._ends[rows + 1] - self._ends[rows]

    def take(self, rows: np.ndarray) -> np.ndarray:
        """The values of ``rows``, end to end."""
        sizes = self.sizes(rows)
        shift = self._ends[rows] - (np.cumsum(sizes) - sizes)
        return self._values[np.repeat(shift, sizes) + np.arange(int(sizes.sum()))]
