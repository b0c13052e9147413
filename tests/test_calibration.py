"""Calibrated probabilities against the min-max formula of isotonic regression."""

from __future__ import annotations

import numpy as np
import pytest

from cellscope.operators.calibration import calibrate, isotonic_fit


def brute_force(pos, n):
    mean = lambda j, k: pos[j : k + 1].sum() / n[j : k + 1].sum()
    return [max(min(mean(j, k) for k in range(i, len(n))) for j in range(i + 1)) for i in range(len(n))]


def test_fit_equals_the_min_max_formula():
    rng = np.random.default_rng(3)
    for size in (0, 1, 2, 9, 30):
        n = rng.integers(1, 6, size)
        pos = rng.integers(0, n + 1) if size else n
        assert isotonic_fit(pos, n) == pytest.approx(brute_force(pos, n))


def test_calibration_counts_images_once(spark):
    rows = [("r", "a", 0, 0.2), ("r", "b", 1, 0.1), ("r", "c", 1, 0.9), ("r", "d", 0, 0.2000001), ("s", "a", 1, 0.5)]
    # A second score of one image is averaged with the first.
    rows += [("r", "c", 1, 0.7)]
    scored = spark.createDataFrame(rows, "run_id string, path string, label int, score double")
    found = sorted(tuple(r) for r in calibrate(scored).collect())
    third = pytest.approx(1 / 3)
    assert found == [("r", 0.1, 1, 1, third), ("r", 0.2, 2, 0, third), ("r", 0.8, 1, 1, 1.0), ("s", 0.5, 1, 1, 1.0)]
    assert calibrate(scored.where("false")).isEmpty()
