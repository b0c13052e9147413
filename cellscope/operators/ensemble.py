"""Several runs' scores of the same images: averaged, and held against the class folders.

Only valid scores of registered runs for files below the two class folders count, and
of each run only its highest such epoch. Several scores of a run for one image are
averaged first, so repeated rows change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.operators.evaluation import THRESHOLD, final_epoch_rows, matched_scores, roc_auc
from cellscope.operators.ordering import sequence_within
from cellscope.sources.archive import NEGATIVE_CLASS, POSITIVE_CLASS, relative_path
from cellscope.sources.storage import pin

DECIMALS = 6


def final_image_scores(scores: DataFrame, files: DataFrame, runs: DataFrame, root: str) -> DataFrame:
    """run_id, image_id, label and score: each run's final score of each image."""
    usable = (
        matched_scores(scores, files, runs, root, valid_only=True)
        .withColumn("image_id", relative_path(root))
        .where(F.col("image_id").rlike(f"^({POSITIVE_CLASS}|{NEGATIVE_CLASS})/"))
        .join(runs.select("run_id"), "run_id", "left_semi")
    )
    return final_epoch_rows(usable).groupBy("run_id", "image_id", "label").agg(F.avg("score").alias("score"))


def mean_scores(final: DataFrame) -> DataFrame:
    """image_id, label, n_runs and mean_score over the runs that scored the image."""
    return final.groupBy("image_id", "label").agg(
        F.count("run_id").alias("n_runs"), F.round(F.avg("score"), DECIMALS).alias("mean_score")
    )


def evaluate_ensemble(final: DataFrame) -> DataFrame:
    """Accuracy and ROC AUC per run of its own scores and of the mean scores, on its images."""
    means = mean_scores(final).select("image_id", "n_runs", "mean_score")
    both = pin(final.withColumn("score", F.round("score", DECIMALS)).join(means, "image_id"))
    right = lambda score: F.avg(((F.col(score) > THRESHOLD) == (F.col("label") == 1)).cast("double"))
    ratios = both.groupBy("run_id").agg(
        F.count("image_id").alias("n"),
        F.count_if(F.col("n_runs") > 1).alias("n_shared"),
        right("score").alias("run_accuracy"),
        right("mean_score").alias("ensemble_accuracy"),
    )
    sides = F.array(
        F.struct(F.lit("run").alias("judge"), F.col("score")),
        F.struct(F.lit("ensemble").alias("judge"), F.col("mean_score").alias("score")),
    )
    areas = roc_auc(both.select("run_id", "label", F.inline(sides)), by=("run_id", "judge"))
    wide = areas.groupBy("run_id").agg(
        *[F.max(F.when(F.col("judge") == side, F.col("auc"))).alias(f"{side}_roc_auc") for side in ("run", "ensemble")]
    )
    return ratios.join(wide, "run_id")


def review_diagnoses(final: DataFrame) -> DataFrame:
    """Scored images ranked by how far their mean score lies from their label.

    The distance is a whole number of millionths, so there are at most a million and
    one distances to put in order, however many images there are."""
    far = F.round(F.abs(F.col("label") - F.col("mean_score")) * 10**DECIMALS).cast("long")
    images = pin(mean_scores(final).withColumn("distance", far))
    counts = images.groupBy("distance").agg(F.count("image_id").alias("images"))
    ranks = sequence_within(counts, [], [F.col("distance").desc()], sum_cols=["images"])
    return images.join(ranks, "distance").select(
        "image_id",
        "label",
        "n_runs",
        "mean_score",
        ((F.col("mean_score") > THRESHOLD) != (F.col("label") == 1)).alias("contradicted"),
        (F.col("cum_images") - F.col("images") + 1).alias("rank"),
    )
