"""Evaluation reports worked out by hand, and laws of the image operators, on rows made up here."""

from __future__ import annotations

from math import log, nan

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellscope.operators import evaluation as ev
from cellscope.operators import images as im

ROWS = [(1, 0.9), (1, 0.4), (0, 0.6), (0, 0.1), (0, 0.2)]


@pytest.fixture(scope="module")
def scored(spark):
    rows = [("r", 2, f"/x/SM0000000{i % 2}_{i}.png", label, score) for i, (label, score) in enumerate(ROWS)]
    rows += [("r", 2, "/x/SM00000000_8.png", 1, nan), ("r", 2, "/x/SM00000000_9.png", 0, None)]
    rows += [("r", 1, "/x/SM00000000_0.png", 1, 0.1), ("s", 1, "/x/SM00000000_0.png", 1, nan)]
    return spark.createDataFrame(rows, "run_id string, epoch int, path string, label int, score double")


def test_one_run_by_hand(scored):
    last = scored.where("run_id = 'r' and epoch = 2 and score is not null and not isnan(score)")
    report = {r["entry"]: tuple(r)[3:] for r in ev.classification_report(ev.threshold_scores(last)).collect()}
    two, half = 2 / 3, 1 / 2
    assert report["Uninfected"] == pytest.approx((two, two, two, 3)) and report["Parasitized"] == (half, half, half, 2)
    assert report["accuracy"] == (None, None, pytest.approx(0.6), 5)
    assert report["macro avg"] == pytest.approx((7 / 12,) * 3 + (5,)) and report["weighted avg"] == pytest.approx((0.6,) * 3 + (5,))
    metrics = ev.epoch_metrics(last).first().asDict()
    loss = -(2 * log(0.9) + 2 * log(0.4) + log(0.8)) / 5
    want = {"val_loss": loss, "val_accuracy": 0.6, "val_precision": 0.5, "val_recall": 0.5, "val_auc": 5 / 6}
    assert {k: metrics[k] for k in want} == pytest.approx(want)


def test_final_epochs_by_hand(scored):
    found = {r["run_id"]: r.asDict() for r in ev.evaluate_runs(scored).collect()}
    counts = ("epoch", "n", "n_invalid", "tn", "fp", "fn", "tp")
    assert [found["r"][c] for c in counts] == [2, 5, 2, 2, 1, 1, 1]
    assert found["r"]["roc_auc"] == pytest.approx(5 / 6) and found["r"]["accuracy"] == pytest.approx(0.6)
    # A run that diverged has nothing to judge.
    assert [found["s"][c] for c in counts] == [1, 0, 1, 0, 0, 0, 0] and found["s"]["roc_auc"] is None
    slides = {(r["run_id"], r["slide"]): tuple(r)[2:7] for r in ev.metrics_by_slide(scored).collect()}
    assert slides == {("r", "SM00000000"): (3, 1, 1, 0, 1), ("r", "SM00000001"): (2, 1, 0, 1, 0)}


def test_laws_of_image_operators(spark):
    pixels = np.random.default_rng(8).integers(0, 256, (6, 5, 3), dtype=np.uint8)
    image = spark.createDataFrame(
        [("a", 1, 6, 5, bytearray(pixels.tobytes()))], "image_id string, label int, height int, width int, data binary"
    )
    once = im.flip_images(image.withColumn("flip", F.lit(True)))
    assert bytes(once.first()["data"]) == pixels[:, ::-1].tobytes()
    assert bytes(im.flip_images(once.withColumn("flip", F.lit(True))).first()["data"]) == pixels.tobytes()
    floats = pixels.reshape(-1) / 255
    assert im.rescale_pixels(image).first()["pixels"] == pytest.approx(floats, abs=1e-6)
    still = image.withColumn("rotation_deg", F.lit(0.0)).withColumn("zoom_rows", F.lit(1.0))
    assert im.warp_images(still).first()["pixels"] == pytest.approx(floats, abs=1e-6)
    down = im.warp_images(image.withColumn("shift_rows", F.lit(1.0))).first()["pixels"]
    assert down == pytest.approx(pixels[[1, 2, 3, 4, 5, 5]].reshape(-1) / 255, abs=1e-6)
    large = im.resize_images(image, 30).first()
    assert bytes(large["data"]) == pixels.repeat(5, axis=0).repeat(6, axis=1).tobytes()
