"""The append-only run registry: one current row per run.

The registry gains a row at every state change of a run; configuration repeats
on every row. The current row is the one with the latest ``updated_at``.
``max_by`` is a plain aggregate with a partial phase, so a run with many state
changes never gathers its rows in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CONFIG_COLUMNS = (
    "status",
    "updated_at",
    "finished_at",
    "image_size",
    "batch_size",
    "max_epochs",
    "learning_rate",
    "dropout",
    "conv_dropout",
    "dense_units",
    "conv_filters",
    "val_fraction",
    "positive_class",
    "augment_validation",
)


def latest_runs(runs: DataFrame) -> DataFrame:
    """One row per run_id with the columns of its latest registry row."""
    cols = [c for c in CONFIG_COLUMNS if c in runs.columns]
    return runs.groupBy("run_id").agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.col("updated_at")).alias("_cur")
    ).select("run_id", *[F.col(f"_cur.{c}").alias(c) for c in cols])


def latest_run_status(runs: DataFrame) -> DataFrame:
    """Current row per run with its first submission time and number of stops."""
    agg = runs.groupBy("run_id").agg(
        F.max_by(
            F.struct(
                "status", "updated_at", "finished_at", "image_size", "batch_size", "max_epochs",
                "learning_rate", "dense_units", "positive_class",
            ),
            F.col("updated_at"),
        ).alias("_cur"),
        F.min("updated_at").alias("submitted_at"),
        F.count_if(F.col("status") == F.lit("stopped")).alias("n_stops"),
    )
    return agg.select(
        "run_id",
        F.col("_cur.status").alias("status"),
        F.col("_cur.updated_at").alias("updated_at"),
        "submitted_at",
        F.col("_cur.finished_at").alias("finished_at"),
        F.col("_cur.image_size").alias("image_size"),
        F.col("_cur.batch_size").alias("batch_size"),
        F.col("_cur.max_epochs").alias("max_epochs"),
        F.col("_cur.learning_rate").alias("learning_rate"),
        F.col("_cur.dense_units").alias("dense_units"),
        F.col("_cur.positive_class").alias("positive_class"),
        F.col("n_stops").cast("bigint").alias("n_stops"),
    )
