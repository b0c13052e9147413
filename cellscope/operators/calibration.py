"""Turn raw scores into probabilities: how often images with such a score are positive.

The calibrated probability is the isotonic fit of the labels: among all functions that never
fall as the score rises, the one with the least squared error. Only counts per run and
distinct score matter to it. Scores are rounded, so a run has at most a million and one of them
however many images it scored, and one task can fit it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.sources.storage import ship_library

SCORE_DECIMALS = 6


def isotonic_fit(positives: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Non-decreasing shares closest to ``positives / counts``, weighted by ``counts``.

    Neighbours whose shares fall are pooled until none do."""
    pos: list[int] = []
    n: list[int] = []
    width: list[int] = []
    for p, c in zip(positives.tolist(), counts.tolist(), strict=True):
        w = 1
        # Whole numbers compare shares exactly: a / b >= c / d if a * d >= c * b.
        while n and pos[-1] * c >= p * n[-1]:
            p, c, w = p + pos.pop(), c + n.pop(), w + width.pop()
        pos.append(p), n.append(c), width.append(w)
    return np.repeat(np.array(pos, dtype=np.float64) / np.array(n, dtype=np.float64), width)


def calibrate(scored: DataFrame) -> DataFrame:
    """``run_id, score, n, n_parasitized, probability`` for each distinct score of a run.

    ``scored`` has ``run_id, path, label, score``. Several scores of one image are averaged."""
    images = scored.groupBy("run_id", "path").agg(F.max("label").alias("label"), F.avg("score").alias("score"))
    counts = images.groupBy("run_id", F.round("score", SCORE_DECIMALS).alias("score")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1).alias("n_parasitized")
    )

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches).sort_by("score")
        shares = isotonic_fit(table["n_parasitized"].to_numpy(), table["n"].to_numpy())
        yield from table.append_column("probability", pa.array(shares)).to_batches()

    ship_library(scored.sparkSession)
    return counts.groupBy("run_id").applyInArrow(
        fit, "run_id string, score double, n long, n_parasitized long, probability double"
    )
