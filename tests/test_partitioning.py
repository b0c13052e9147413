"""Order-dependent jobs give the same rows under any number of partitions."""

from __future__ import annotations

import pytest

from cellscope.plans import dataset_jobs, evaluation_jobs

from .conftest import data_dir
from .helpers import rows_of

JOBS = [dataset_jobs.stratified_split, dataset_jobs.shuffled_batches, evaluation_jobs.roc_curve, evaluation_jobs.roc_auc]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_same_rows_with_1_and_7_partitions(spark, job):
    tables = data_dir("sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = rows_of(job(spark, tables).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "7")
        seven = rows_of(job(spark, tables).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == seven


def test_batches_hold_every_training_row_once_per_epoch(spark):
    tables = data_dir("sf0.01")
    batches = dataset_jobs.shuffled_batches(spark, tables, epochs=3, batch_size=32).collect()
    split = dataset_jobs.stratified_split(spark, tables).collect()
    training = {r["image_id"] for r in split if r["split"] == "training"}
    for epoch in (1, 2, 3):
        rows = [r for r in batches if r["epoch"] == epoch]
        assert {r["image_id"] for r in rows} == training and len(rows) == len(training)
        slots = {(r["batch_id"], r["position"]) for r in rows}
        assert slots == {(i // 32, i % 32) for i in range(len(training))}
    orders = [sorted((r["batch_id"], r["position"], r["image_id"]) for r in batches if r["epoch"] == e) for e in (1, 2)]
    assert orders[0] != orders[1]
