"""Averaged scores of several runs, on a few rows made up here."""

from __future__ import annotations

import datetime as dt
import math

from cellscope.operators import ensemble

ROOT = "file:/a/cells/"
AT = dt.datetime(2024, 5, 1)


def final_scores(spark):
    names = ["Parasitized/a 1.png", "Parasitized/b+2.png", "Uninfected/c.png", "notes.txt"]
    files = spark.createDataFrame([(ROOT + n,) for n in names], "path string")
    runs = [("one", AT, "Parasitized"), ("two", AT, "Parasitized"), ("two", AT + dt.timedelta(1), "Uninfected")]
    url = lambda n: (ROOT + n).replace(" ", "%20")
    a, b, c, notes = map(url, names)
    scores = [
        ("one", a, 1, 0.0), ("one", a, 2, 0.75), ("one", b, 2, 0.25), ("one", c, 2, 0.5), ("one", a, 3, math.nan),
        ("two", a, 1, 0.25), ("two", b, 1, 0.25), ("two", b, 1, 0.25), ("two", notes, 1, 0.5), ("stranger", a, 1, 0.0),
    ]
    rows = spark.createDataFrame([(r, i, e, s, AT) for r, i, e, s in scores], "run_id string, image_path string, epoch int, score float, scored_at timestamp")
    registry = spark.createDataFrame(runs, "run_id string, updated_at timestamp, positive_class string")
    return ensemble.final_image_scores(rows, files, registry, ROOT)


def test_ensemble_against_each_run(spark):
    found = {r["run_id"]: tuple(r)[1:] for r in ensemble.evaluate_ensemble(final_scores(spark)).collect()}
    # Means: a 0.75, b 0.5, c 0.5. Run "two" has no uninfected image, so no ROC area.
    assert found == {"one": (3, 2, 2 / 3, 2 / 3, 0.5, 0.75), "two": (2, 2, 1.0, 0.5, None, None)}


def test_contradicted_images_rank_first(spark):
    found = {tuple(r) for r in ensemble.review_diagnoses(final_scores(spark)).collect()}
    assert found == {
        ("Parasitized/a 1.png", 1, 2, 0.75, False, 3),
        ("Parasitized/b+2.png", 1, 2, 0.5, True, 1),
        ("Uninfected/c.png", 0, 1, 0.5, False, 1),
    }
