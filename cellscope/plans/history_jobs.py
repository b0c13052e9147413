"""Training-history and run-registry jobs.

Each job reads the raw training log and/or the run registry from the tables
folder, cleans the log (exact repeats once, latest ``logged_at`` per run and
epoch) and applies one analysis.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.operators import history as hist
from cellscope.operators import registry as reg
from cellscope.sources.archive import archive_root, image_candidates
from cellscope.sources.storage import read_if_there, scratch_path
from cellscope.sources.tables import cell_images, training_history, training_runs


def cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hist.clean_history(training_history(spark, tables_dir))


def clean_training_history(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write the cleaned history table (Parquet, partitioned by nothing but
    keyed by run_id, epoch) and return it read back."""
    output = output or scratch_path(spark, "clean-history")
    cleaned(spark, tables_dir).write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


def latest_run_status(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Upsert one current row per run into a runs table at ``output``.

    The table is rebuilt from the registry plus any rows already in ``output``
    (its current rows are states too), so a rerun on a larger registry updates
    each run's row in place and never duplicates it."""
    output = output or scratch_path(spark, "runs")
    fresh = reg.latest_run_status(training_runs(spark, tables_dir))
    previous = read_if_there(spark, output)
    if previous is not None:
        # Merge: the newer current row wins; stop counts come from the full
        # registry, which is append-only and so already includes earlier ones.
        merged = fresh.unionByName(previous.join(fresh.select("run_id"), "run_id", "left_anti"))
        staged = scratch_path(spark, "runs-staged")
        merged.write.mode("overwrite").parquet(staged)
        spark.read.parquet(staged).write.mode("overwrite").parquet(output)
    else:
        fresh.write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hist.run_summary(cleaned(spark, tables_dir))


def early_stopping(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hist.early_stopping(cleaned(spark, tables_dir))


def lr_plateau_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    latest = reg.latest_runs(training_runs(spark, tables_dir))
    return hist.lr_plateau_schedule(cleaned(spark, tables_dir), latest)


def best_checkpoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hist.best_epoch_by_val_accuracy(cleaned(spark, tables_dir))


def learning_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hist.learning_curves(cleaned(spark, tables_dir))


def run_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    latest = reg.latest_runs(training_runs(spark, tables_dir))
    return hist.run_leaderboard(cleaned(spark, tables_dir), latest)


def diverged_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    latest = reg.latest_runs(training_runs(spark, tables_dir))
    return hist.diverged_runs(cleaned(spark, tables_dir), latest)


def overfitting_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hist.overfitting_gap(cleaned(spark, tables_dir))


def training_split_size(spark: SparkSession, tables_dir: str, fraction: float = 0.2) -> int:
    """Training rows of the archive's split: per class n - floor(fraction * n).
    Needs only class counts, not the order of the files."""
    files = cell_images(spark, tables_dir).select("path")
    per_class = image_candidates(files, archive_root(files)).groupBy("label").count()
    row = per_class.agg(
        F.sum(F.col("count") - F.floor(F.lit(float(fraction)) * F.col("count"))).alias("n")
    ).first()
    return int(row["n"] or 0)


def training_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    latest = reg.latest_runs(training_runs(spark, tables_dir))
    n_train = training_split_size(spark, tables_dir)
    return hist.training_throughput(cleaned(spark, tables_dir), latest, n_train)


# ---------------------------------------------------------------- reference SQL
CLEAN_HISTORY_SQL = """
SELECT run_id, epoch, loss, accuracy, precision, recall, auc, val_loss, val_accuracy, val_precision,
       val_recall, val_auc, epoch_seconds, logged_at
FROM (SELECT *, row_number() OVER (PARTITION BY run_id, epoch ORDER BY logged_at DESC) AS rn
      FROM (SELECT DISTINCT * FROM training_history))
WHERE rn = 1
"""

CLEAN_TRAINING_HISTORY_SQL = CLEAN_HISTORY_SQL

RUN_SUMMARY_SQL = f"""
SELECT run_id, count(*)::BIGINT AS epochs_trained,
  coalesce(sum(epoch_seconds) FILTER (WHERE NOT (lower(epoch_seconds::VARCHAR) IN ('nan', '-nan')) AND epoch_seconds >= 0), 0.0) AS training_seconds,
  coalesce(sum(epoch_seconds) FILTER (WHERE NOT (lower(epoch_seconds::VARCHAR) IN ('nan', '-nan')) AND epoch_seconds >= 0), 0.0) / count(*) AS mean_epoch_seconds
FROM ({CLEAN_HISTORY_SQL}) GROUP BY run_id
"""

BEST_CHECKPOINT_SQL = f"""
SELECT run_id,
  (arg_max(epoch, (val_accuracy, -epoch)) FILTER (WHERE NOT (lower(val_accuracy::VARCHAR) IN ('nan', '-nan'))))::INTEGER AS best_epoch,
  max(val_accuracy) FILTER (WHERE NOT (lower(val_accuracy::VARCHAR) IN ('nan', '-nan'))) AS best_val_accuracy
FROM ({CLEAN_HISTORY_SQL}) GROUP BY run_id
"""

DIVERGED_RUNS_SQL = f"""
WITH h AS (SELECT *, ((lower(loss::VARCHAR) IN ('nan', '-nan')) OR isinf(loss) OR (lower(val_loss::VARCHAR) IN ('nan', '-nan')) OR isinf(val_loss)) AS bad FROM ({CLEAN_HISTORY_SQL})),
runs AS (SELECT run_id, arg_max(learning_rate, updated_at) AS learning_rate FROM training_runs GROUP BY run_id)
SELECT h.run_id, (min(epoch) FILTER (WHERE bad))::INTEGER AS first_bad_epoch, count(*)::BIGINT AS epochs_logged,
  count(*) FILTER (WHERE bad)::BIGINT AS n_bad, any_value(r.learning_rate) AS learning_rate
FROM h LEFT JOIN runs r ON r.run_id = h.run_id
GROUP BY h.run_id HAVING count(*) FILTER (WHERE bad) > 0
"""

OVERFITTING_GAP_SQL = f"""
SELECT run_id, epoch, accuracy - val_accuracy AS accuracy_gap, val_loss - loss AS loss_gap,
  CASE WHEN (lower((accuracy - val_accuracy)::VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE accuracy - val_accuracy > 0.05 END AS overfit
FROM ({CLEAN_HISTORY_SQL})
"""

LEARNING_CURVES_SQL = f"""
SELECT run_id, epoch, metric, split, value FROM ({CLEAN_HISTORY_SQL}) h,
LATERAL (VALUES
  ('accuracy', 'training', h.accuracy), ('accuracy', 'validation', h.val_accuracy),
  ('loss', 'training', h.loss), ('loss', 'validation', h.val_loss),
  ('precision', 'training', h.precision), ('precision', 'validation', h.val_precision),
  ('recall', 'training', h.recall), ('recall', 'validation', h.val_recall)) v(metric, split, value)
"""

LATEST_RUN_STATUS_SQL = """
SELECT run_id, arg_max(status, updated_at) AS status, max(updated_at) AS updated_at, min(updated_at) AS submitted_at,
  arg_max(finished_at, updated_at) AS finished_at, arg_max(image_size, updated_at) AS image_size,
  arg_max(batch_size, updated_at) AS batch_size, arg_max(max_epochs, updated_at) AS max_epochs,
  arg_max(learning_rate, updated_at) AS learning_rate, arg_max(dense_units, updated_at) AS dense_units,
  arg_max(positive_class, updated_at) AS positive_class,
  count(*) FILTER (WHERE status = 'stopped')::BIGINT AS n_stops
FROM training_runs GROUP BY run_id
"""
