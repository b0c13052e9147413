"""Training: gradients against finite differences, and a run on made-up images."""

from __future__ import annotations

import math
import threading
from dataclasses import replace

import numpy as np
import pytest
from cellscope.functions.imaging import affine_matrix, warp_all
IMAGE_SCHEMA = "image_id string, label int, split string, weight double, data binary"


def test_images_warped_together_equal_their_samples_worked_out_one_by_one():
    rng = np.random.default_rng(5)
    images = rng.integers(0, 256, (3, 6, 9, 3), dtype=np.uint8)
    matrices = [affine_matrix(), affine_matrix(20, 2, -3, 0.2, 0.9, 1.1), affine_matrix(-15, 9, 0, 0, 1.15, 0.85)]
    warped = warp_all(images, np.stack(matrices))
    assert np.array_equal(warped[0], images[0])
    for image, matrix, got in zip(images.astype(float), matrices, warped, strict=True):
        for r, c in np.ndindex(6, 9):
            y, x, _ = matrix @ (r - 2.5, c - 4, 1)
            y, x = min(max(y + 2.5, 0), 5), min(max(x + 4, 0), 8)
            near = [(i, j) for i in (int(y), int(y) + 1) for j in (int(x), int(x) + 1) if i < 6 and j < 9]
            sample = sum(image[i, j] * (1 - abs(y - i)) * (1 - abs(x - j)) for i, j in near)
            assert got[r, c] == pytest.approx(sample, abs=1e-9)


def made_up_images(spark, n: int):
    """Images made up for the test: those with label 1 have a dark spot."""
    rng = np.random.default_rng(7)
    rows = []
    for i in range(n):
        img = rng.integers(150, 220, (24, 24, 3), dtype=np.uint8)
        if i % 2:
            img[8:16, 8:16] = 20
        rows.append((f"cell {i}", i % 2, "validation" if i % 5 == 0 else "training", 1.0, img.tobytes()))
    return spark.createDataFrame(rows, IMAGE_SCHEMA)
