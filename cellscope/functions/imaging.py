"""Per-image pixel arithmetic in NumPy: nearest-neighbour resize, the affine
warp with bilinear sampling and edge clamping, and mirroring.

Images are (height, width, 3) arrays in row-major R, G, B order. Each warp maps
*output* pixel coordinates to the input point it samples, about the centre
((height - 1) / 2, (width - 1) / 2).
"""

from __future__ import annotations

import math

import numpy as np


def resize_nearest(img: np.ndarray, size_h: int, size_w: int | None = None) -> np.ndarray:
    """Target pixel (i, j) copies source ((2i + 1) h div 2H, (2j + 1) w div 2W)."""
    size_w = size_h if size_w is None else size_w
    h, w = img.shape[:2]
    rows = ((2 * np.arange(size_h) + 1) * h) // (2 * size_h)
    cols = ((2 * np.arange(size_w) + 1) * w) // (2 * size_w)
    return img[rows[:, None], cols[None, :]]


def affine_matrix(
    rotation_deg: float = 0.0,
    shift_rows: float = 0.0,
    shift_cols: float = 0.0,
    shear_deg: float = 0.0,
    zoom_rows: float = 1.0,
    zoom_cols: float = 1.0,
) -> np.ndarray:
    """3x3 map of centred output (row, col, 1) to centred input coordinates:
    rotation . shift . shear . zoom, applied right to left."""
    t = math.radians(rotation_deg)
    s = math.radians(shear_deg)
    rotation = np.array([[math.cos(t), -math.sin(t), 0.0], [math.sin(t), math.cos(t), 0.0], [0.0, 0.0, 1.0]])
    shift = np.array([[1.0, 0.0, shift_rows], [0.0, 1.0, shift_cols], [0.0, 0.0, 1.0]])
    shear = np.array([[1.0, -math.sin(s), 0.0], [0.0, math.cos(s), 0.0], [0.0, 0.0, 1.0]])
    zoom = np.array([[zoom_rows, 0.0, 0.0], [0.0, zoom_cols, 0.0], [0.0, 0.0, 1.0]])
    return rotation @ shift @ shear @ zoom


def warp(img: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Bilinear samples (float64, 0..255) of ``img`` at the input points that
    ``matrix`` maps each output pixel to; coordinates are clamped to the image,
    which repeats edge pixels."""
    return warp_all(img[None], matrix[None])[0]


def warp_all(images: np.ndarray, matrices: np.ndarray) -> np.ndarray:
    """:func:`warp` for each of several images of one size (B, H, W, 3) by its own matrix."""
    n, h, w = images.shape[:3]
    cr, cc = (h - 1) / 2.0, (w - 1) / 2.0
    r, c = np.arange(h, dtype=np.float64)[:, None] - cr, np.arange(w, dtype=np.float64) - cc
    m = matrices[:, :, :, None, None]
    src_r = np.clip(m[:, 0, 0] * r + m[:, 0, 1] * c + m[:, 0, 2] + cr, 0.0, h - 1.0)
    src_c = np.clip(m[:, 1, 0] * r + m[:, 1, 1] * c + m[:, 1, 2] + cc, 0.0, w - 1.0)
    r0, c0 = src_r.astype(np.int64), src_c.astype(np.int64)
    fr, fc = (src_r - r0)[..., None], (src_c - c0)[..., None]
    first = np.arange(n)[:, None, None] * h
    above, below = (first + r0) * w, (first + np.minimum(r0 + 1, h - 1)) * w
    c1 = np.minimum(c0 + 1, w - 1)
    x = images.reshape(-1, 3).astype(np.float64)

    def between(row):
        left, right = x.take(row + c0, axis=0), x.take(row + c1, axis=0)
        left *= 1.0 - fc
        right *= fc
        left += right
        return left

    top, bottom = between(above), between(below)
    top *= 1.0 - fr
    bottom *= fr
    top += bottom
    return top


def mirror(img: np.ndarray) -> np.ndarray:
    """Left-right mirror: output (r, c) = input (r, width - 1 - c)."""
    return img[:, ::-1]


def to_unit_floats(values: np.ndarray) -> np.ndarray:
    """Divide by 255 and return a flat float32 array."""
    return (np.asarray(values, dtype=np.float64) / 255.0).astype(np.float32).reshape(-1)
