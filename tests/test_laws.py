"""Laws of the approximate, streaming and resumable jobs on the sf0.01 tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from cellscope.plans import evaluation_jobs, history_jobs
from cellscope.streaming import jobs as streaming_jobs

from .conftest import data_dir


def test_approx_auc_close_to_exact(spark):
    tables = data_dir("sf0.01")
    exact = {(r["run_id"], r["epoch"]): r for r in evaluation_jobs.roc_auc(spark, tables).collect()}
    approx = {(r["run_id"], r["epoch"]): r for r in evaluation_jobs.approx_roc_auc(spark, tables).collect()}
    assert exact.keys() == approx.keys()
    for key, e in exact.items():
        a = approx[key]
        assert (a["n_positive"], a["n_negative"]) == (e["n_positive"], e["n_negative"])
        if e["auc"] is None:
            assert a["auc"] is None
        else:
            assert abs(a["auc"] - e["auc"]) <= 0.005


def test_quantiles_are_stored_scores_and_monotone(spark):
    tables = data_dir("sf0.01")
    rows = evaluation_jobs.approx_score_quantiles(spark, tables).collect()
    stored = {float(r["score"]) for r in spark.read.parquet(f"{tables}/image_scores.parquet").collect() if r["score"] is not None}
    by_group = {}
    for r in rows:
        assert r["value"] in stored
        by_group.setdefault((r["run_id"], r["epoch"]), []).append((r["q"], r["value"]))
    for values in by_group.values():
        ordered = [v for _, v in sorted(values)]
        assert ordered == sorted(ordered)


def test_monitor_resumes_without_repeats(spark):
    tables = data_dir("sf0.01")
    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "monitor")
    first = sorted(streaming_jobs.monitor_training_runs(spark, tables, out).collect())
    again = sorted(streaming_jobs.monitor_training_runs(spark, tables, out).collect())
    assert first == again
    stops = {r["run_id"]: r for r in history_jobs.early_stopping(spark, tables).collect()}
    for r in first:
        assert r["should_stop"] == (stops[r["run_id"]]["stop_epoch"] is not None)
        assert r["best_epoch"] == stops[r["run_id"]]["restored_epoch"]


@pytest.mark.parametrize("job", [streaming_jobs.stream_ingest_cell_images])
def test_ingest_rerun_keeps_rows_once(spark, job):
    tables = data_dir("sf0.01")
    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "ingest")
    first = job(spark, tables, output=out).select("image_id").collect()
    second = job(spark, tables, output=out).select("image_id").collect()
    ids = [r["image_id"] for r in second]
    assert len(ids) == len(set(ids)) == len(first)
