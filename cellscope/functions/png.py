"""PNG decoding to row-major RGB bytes, for use inside Arrow batch functions.

A small per-image helper: zlib inflates the image data and NumPy undoes the
scanline filters. Alpha is dropped, grey is copied to three channels and
palette indices are expanded, so every decodable image becomes
``height x width x 3`` uint8. Anything else (truncated data, a damaged
stream, a file that is not a PNG) raises :class:`UndecodableImage`.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np
from numpy.lib.stride_tricks import as_strided

SIGNATURE = b"\x89PNG\r\n\x1a\n"
_CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}


class UndecodableImage(ValueError):
    pass


def _chunks(data: bytes):
    pos = len(SIGNATURE)
    end = len(data)
    while pos + 8 <= end:
        (length,) = struct.unpack(">I", data[pos : pos + 4])
        kind = data[pos + 4 : pos + 8]
        body = data[pos + 8 : pos + 8 + length]
        if len(body) < length:
            raise UndecodableImage("truncated chunk")
        yield kind, body
        if kind == b"IEND":
            return
        pos += 12 + length


def _along_diagonals(kinds: np.ndarray, data: np.ndarray, bpp: int) -> np.ndarray:
    """Undo the filters of an image whose pixels need their left neighbour and the row above.

    A pixel's neighbours lie on the two diagonals before its own, so each diagonal
    is restored at once. ``slant[d + 2, y + 1]`` holds row y's pixel on diagonal d."""
    height, width = data.shape[0], data.shape[1] // bpp
    slant = np.zeros((width + height + 1, height + 1, bpp), dtype=np.int16)
    down, right, lane = slant.strides
    pixels = as_strided(slant[2:, 1:], (height, width, bpp), (down + right, down, lane))
    pixels[:] = data.reshape(height, width, bpp)
    by_kind = [(kinds == k)[:, None] for k in range(4)]
    used = [k for k in range(4) if by_kind[k].any()]
    for d in range(width + height - 1):
        top, end = max(0, d - width + 1), min(height, d + 1)
        left, up, corner = slant[d + 1, top + 1 : end + 1], slant[d + 1, top:end], slant[d, top:end]
        to_left, to_up = up - corner, left - corner
        to_corner = np.abs(to_left + to_up)
        to_left, to_up = np.abs(to_left), np.abs(to_up)
        guess = np.where(to_left <= np.minimum(to_up, to_corner), left, np.where(to_up <= to_corner, up, corner))
        for k in used:
            other = (0, left, up, (left + up) >> 1)[k]
            np.copyto(guess, other, where=by_kind[k][top:end])
        here = slant[d + 2, top + 1 : end + 1]
        here += guess
        here &= 0xFF
    return pixels.astype(np.uint8).reshape(height, width * bpp)


def _sub_row(line: np.ndarray, bpp: int) -> np.ndarray:
    # Running sum per byte lane, modulo 256.
    lanes = line.reshape(-1, bpp).astype(np.uint32)
    return (np.cumsum(lanes, axis=0) & 0xFF).astype(np.uint8).reshape(-1)


def _unfilter(raw: bytes, height: int, stride: int, bpp: int) -> np.ndarray:
    need = height * (stride + 1)
    if len(raw) < need:
        raise UndecodableImage("image data too short")
    rows = np.frombuffer(raw, dtype=np.uint8, count=need).reshape(height, stride + 1)
    kinds = rows[:, 0]
    data = rows[:, 1:]
    if not kinds.any():
        return data.copy()
    if kinds.max() > 4:
        raise UndecodableImage("unknown filter type")
    if kinds.max() > 2:
        return _along_diagonals(kinds, data, bpp)
    out = np.empty((height, stride), dtype=np.uint8)
    prior = np.zeros(stride, dtype=np.uint8)
    for r in range(height):
        line, kind = data[r], kinds[r]
        if kind == 0:
            cur = line
        elif kind == 1:
            cur = _sub_row(line, bpp)
        else:
            cur = line + prior
        out[r] = cur
        prior = out[r]
    return out


def _samples(rows: np.ndarray, width: int, channels: int, depth: int) -> np.ndarray:
    """Unpack filtered-away rows into (height, width, channels) 8-bit samples."""
    height = rows.shape[0]
    if depth == 8:
        return rows[:, : width * channels].reshape(height, width, channels)
    if depth == 16:
        return rows[:, 0 : width * channels * 2 : 2].reshape(height, width, channels)
    bits = np.unpackbits(rows, axis=1)
    per = bits.shape[1] // depth
    vals = bits[:, : per * depth].reshape(height, per, depth)
    weights = (1 << np.arange(depth - 1, -1, -1)).astype(np.uint8)
    packed = (vals * weights).sum(axis=2).astype(np.uint8)[:, : width * channels]
    return packed.reshape(height, width, channels)


def decode_png(data: bytes) -> np.ndarray:
    """Decode PNG bytes to a (height, width, 3) uint8 RGB array."""
    if not data or data[:8] != SIGNATURE:
        raise UndecodableImage("not a PNG")
    header = None
    palette = None
    idat = []
    ended = False
    for kind, body in _chunks(data):
        if kind == b"IHDR":
            if len(body) < 13:
                raise UndecodableImage("short header")
            header = struct.unpack(">IIBBBBB", body[:13])
        elif kind == b"PLTE":
            palette = np.frombuffer(body[: len(body) // 3 * 3], dtype=np.uint8).reshape(-1, 3)
        elif kind == b"IDAT":
            idat.append(body)
        elif kind == b"IEND":
            ended = True
    if header is None or not idat:
        raise UndecodableImage("missing header or image data")
    width, height, depth, color, _, _, interlace = header
    if width == 0 or height == 0 or color not in _CHANNELS or depth not in (1, 2, 4, 8, 16):
        raise UndecodableImage("unsupported header")
    if interlace != 0:
        raise UndecodableImage("interlaced PNG is not supported")
    inflater = zlib.decompressobj()
    try:
        raw = inflater.decompress(b"".join(idat))
    except zlib.error as exc:
        raise UndecodableImage(str(exc)) from exc
    if not inflater.eof and not ended:
        raise UndecodableImage("truncated image data")
    channels = _CHANNELS[color]
    bits_per_pixel = channels * depth
    stride = (width * bits_per_pixel + 7) // 8
    bpp = max(1, bits_per_pixel // 8)
    rows = _unfilter(raw, height, stride, bpp)
    px = _samples(rows, width, channels, depth)
    if color == 3:
        if palette is None:
            raise UndecodableImage("palette image without palette")
        idx = px[:, :, 0]
        if int(idx.max()) >= len(palette):
            raise UndecodableImage("palette index out of range")
        return palette[idx]
    if color == 0 and depth < 8:
        px = (px.astype(np.uint16) * (255 // ((1 << depth) - 1))).astype(np.uint8)
    if color in (0, 4):
        return np.repeat(px[:, :, :1], 3, axis=2)
    return np.ascontiguousarray(px[:, :, :3])


def png_size(data: bytes) -> tuple[int, int] | None:
    """(height, width) from the header, or None."""
    if not data or data[:8] != SIGNATURE or len(data) < 24:
        return None
    width, height = struct.unpack(">II", data[16:24])
    return height, width
