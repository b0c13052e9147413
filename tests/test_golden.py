"""Hand-written cases with known answers, on small frames built here."""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pytest

from cellscope.functions.png import UndecodableImage, decode_png
from cellscope.operators import evaluation as ev
from cellscope.operators import history as hist


def test_published_matrix_ratios(spark):
    counts = spark.createDataFrame([("r", 1, 1698, 219, 17, 2738)], "run_id string, epoch int, tn long, fp long, fn long, tp long")
    row = ev.ratios_from_counts(counts).first()
    assert row["accuracy"] == pytest.approx(0.949486, abs=1e-6)
    assert row["precision"] == pytest.approx(0.925938, abs=1e-6)
    assert row["recall"] == pytest.approx(0.993829, abs=1e-6)
    assert row["specificity"] == pytest.approx(0.885759, abs=1e-6)
    assert row["f1"] == pytest.approx(0.958683, abs=1e-6)
    assert row["miss_rate"] == pytest.approx(0.006171, abs=1e-6)


def _aligned(spark, pos, neg):
    rows = [("r", 1, 1, float(s)) for s in pos] + [("r", 1, 0, float(s)) for s in neg]
    return spark.createDataFrame(rows, "run_id string, epoch int, label int, score double")


def test_ties_and_threshold(spark):
    aligned = _aligned(spark, [0.4, 0.8, 0.9], [0.1, 0.4, 0.5])
    m = ev.binary_metrics(ev.threshold_scores(aligned)).first()
    assert (m["tn"], m["fp"], m["fn"], m["tp"]) == (3, 0, 1, 2)
    assert ev.roc_auc(aligned).first()["auc"] == pytest.approx(0.833333, abs=1e-6)
    assert ev.approx_roc_auc(aligned).first()["auc"] == pytest.approx(0.833333, abs=1e-6)


def test_constant_scores_and_one_class(spark):
    const = _aligned(spark, [0.1, 0.1], [0.1, 0.1, 0.1])
    assert ev.roc_auc(const).first()["auc"] == 0.5
    assert ev.approx_roc_auc(const).first()["auc"] == 0.5
    m = ev.binary_metrics(ev.threshold_scores(const)).first()
    assert (m["precision"], m["recall"], m["f1"]) == (0.0, 0.0, 0.0)
    one = _aligned(spark, [], [0.2, 0.7])
    cells = ev.confusion_matrix(ev.threshold_scores(one)).collect()
    assert len(cells) == 4 and sum(c["n"] for c in cells) == 2
    assert ev.roc_auc(one).first()["auc"] is None
    assert ev.binary_metrics(ev.threshold_scores(one)).first()["miss_rate"] is None


def test_roc_curve_matches_pairwise_area(spark):
    rng = np.random.default_rng(3)
    pos = np.round(rng.uniform(0, 1, 40), 2)
    neg = np.round(rng.uniform(0, 0.8, 50), 2)
    aligned = _aligned(spark, pos, neg)
    pts = sorted(ev.roc_curve(aligned).collect(), key=lambda r: r["step"])
    assert pts[0]["step"] == 0 and pts[0]["fpr"] == 0.0 and pts[-1]["tpr"] == 1.0
    area = sum((b["fpr"] - a["fpr"]) * (a["tpr"] + b["tpr"]) / 2 for a, b in zip(pts, pts[1:]))
    pairs = np.mean([(p > n) + 0.5 * (p == n) for p in pos for n in neg])
    assert area == pytest.approx(pairs, abs=1e-9)
    assert ev.roc_auc(aligned).first()["auc"] == pytest.approx(pairs, abs=1e-9)


PLATEAU = [0.7, 0.5, 0.49995, 0.52, 0.51, 0.53, 0.54, 0.55]


def _history(spark, losses):
    rows = [("r", i + 1, v) for i, v in enumerate(losses)]
    return spark.createDataFrame(rows, "run_id string, epoch int, val_loss double")


def test_early_stopping_and_plateau(spark):
    clean = _history(spark, PLATEAU)
    stop = hist.early_stopping(clean).first()
    assert (stop["stop_epoch"], stop["restored_epoch"]) == (8, 3)
    rates = spark.createDataFrame([("r", 0.001)], "run_id string, learning_rate double")
    sched = {r["epoch"]: (r["lr"], r["lr_next"]) for r in hist.lr_plateau_schedule(clean, rates).collect()}
    assert sched[5] == (0.001, 0.0005) and sched[6][0] == 0.0005
    assert sched[8] == (0.0005, 0.00025)


def test_nan_and_null_losses(spark):
    clean = _history(spark, [None, float("nan"), 0.5, None, 0.6, 0.7, 0.8, 0.9, 1.0])
    stop = hist.early_stopping(clean).first()
    assert stop["restored_epoch"] == 3 and stop["stop_epoch"] == 9


def _png(pixels: np.ndarray, color: int, filters) -> bytes:
    h, w = pixels.shape[:2]
    flat = pixels.reshape(h, -1).astype(np.int32)
    bpp = {0: 1, 2: 3, 6: 4}[color]
    raw = bytearray()
    prev = np.zeros(flat.shape[1], np.int32)
    for r in range(h):
        line = flat[r]
        kind = filters[r % len(filters)]
        left = np.concatenate([np.zeros(bpp, np.int32), line[:-bpp]])
        upleft = np.concatenate([np.zeros(bpp, np.int32), prev[:-bpp]])
        if kind == 0:
            out = line
        elif kind == 1:
            out = line - left
        elif kind == 2:
            out = line - prev
        elif kind == 3:
            out = line - (left + prev) // 2
        else:
            p = left + prev - upleft
            pa, pb, pc = abs(p - left), abs(p - prev), abs(p - upleft)
            pred = np.where((pa <= pb) & (pa <= pc), left, np.where(pb <= pc, prev, upleft))
            out = line - pred
        raw += bytes([kind]) + bytes((out % 256).astype(np.uint8))
        prev = line

    def chunk(kind, body):
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))

    header = struct.pack(">IIBBBBB", w, h, 8, color, 0, 0, 0)
    return b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", header) + chunk(b"IDAT", zlib.compress(bytes(raw))) + chunk(b"IEND", b"")


@pytest.mark.parametrize("filters", [[0], [1], [2], [3], [4], [0, 1, 2, 3, 4]])
def test_png_filters_and_colour_types(filters):
    rng = np.random.default_rng(7)
    rgba = rng.integers(0, 256, (9, 7, 4), dtype=np.uint8)
    assert np.array_equal(decode_png(_png(rgba, 6, filters)), rgba[:, :, :3])
    rgb = rgba[:, :, :3]
    assert np.array_equal(decode_png(_png(rgb, 2, filters)), rgb)
    grey = rgba[:, :, :1]
    assert np.array_equal(decode_png(_png(grey, 0, filters)), np.repeat(grey, 3, axis=2))


def test_truncated_png_is_undecodable():
    img = np.random.default_rng(1).integers(0, 256, (20, 20, 3), dtype=np.uint8)
    data = _png(img, 2, [0])
    with pytest.raises(UndecodableImage):
        decode_png(data[: len(data) // 2])
    with pytest.raises(UndecodableImage):
        decode_png(b"")
