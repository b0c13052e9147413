"""Archives with one class or no files, tables stored as folders, and narrow scores."""

from __future__ import annotations

import random

import pytest

from cellscope.operators import dataset as ds
from cellscope.operators import evaluation as ev
from cellscope.sources.archive import archive_root
from cellscope.sources.storage import read_if_there
from cellscope.streaming import jobs as streaming


def listing(spark, paths):
    return spark.createDataFrame([(p, 1) for p in paths], "path string, length long")


def test_one_class_folder_is_enough(spark):
    files = listing(spark, [f"file:/a/cells/Parasitized/{i}.png" for i in range(11)])
    root = archive_root(files)
    assert root == "file:/a/cells/"
    assert ds.dataset_count(files, root).first()["n"] == 11
    assert [tuple(r) for r in ds.class_distribution(files, root).collect()] == [(1, 11)]
    assert [r["class_name"] for r in ds.class_index(files, root).collect()] == ["Parasitized"]


def test_empty_archive_counts_nothing(spark):
    files = listing(spark, [])
    root = archive_root(files)
    assert ds.dataset_count(files, root).first()["n"] == 0
    assert ds.class_distribution(files, root).count() == 0


def test_archive_without_class_folders(spark):
    files = listing(spark, ["file:/a/b/x.png", "file:/a/b/c/y.png"])
    assert archive_root(files) == "file:/a/b/"
    assert ds.dataset_count(files, archive_root(files)).first()["n"] == 0


@pytest.mark.parametrize("parts", [1, 3])
def test_streams_read_tables_stored_as_folders(spark, sf0001, tmp_path, parts):
    history = spark.read.parquet(f"{sf0001}/training_history.parquet")
    history.repartition(parts).write.parquet(str(tmp_path / "training_history.parquet"))
    key = lambda r: repr(tuple(r))
    want = sorted(streaming.monitor_training_runs(spark, sf0001).collect(), key=key)
    got = sorted(streaming.monitor_training_runs(spark, str(tmp_path)).collect(), key=key)
    assert list(map(key, got)) == list(map(key, want)) and got


def test_only_a_missing_table_counts_as_missing(spark, tmp_path):
    assert read_if_there(spark, str(tmp_path / "none")) is None
    (tmp_path / "bad").mkdir()
    (tmp_path / "bad" / "part-0.parquet").write_bytes(b"made up for the test, not Parquet")
    with pytest.raises(Exception, match="(?i)parquet|footer"):
        read_if_there(spark, str(tmp_path / "bad"))


@pytest.mark.parametrize("kind", ["narrow", "ties", "skewed"])
def test_approximate_auc_stays_within_its_bound(spark, kind):
    draw = random.Random(4)
    score = {
        "narrow": lambda y: 0.3 + 1e-6 * (draw.random() + 0.3 * y),
        "ties": lambda y: draw.choice([0.2, 0.2, 0.5, draw.random()]) if y else draw.choice([0.2, 0.4, draw.random() / 2]),
        "skewed": lambda y: draw.random() ** (1 if y else 3),
    }[kind]
    labels = [int(draw.random() < (0.02 if kind == "skewed" else 0.5)) for _ in range(6000)]
    rows = [("r", 1, y, score(y)) for y in labels]
    aligned = spark.createDataFrame(rows, "run_id string, epoch int, label int, score double")
    exact = ev.roc_auc(aligned).first()["auc"]
    assert abs(ev.approx_roc_auc(aligned).first()["auc"] - exact) <= 0.005
