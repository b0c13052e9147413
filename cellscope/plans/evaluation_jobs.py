"""Evaluation jobs over stored scores, the archive listing and the run registry.

Each job reads only the columns it needs: scores, archive paths (never image
bytes) and the registry's orientation column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.operators import ensemble
from cellscope.operators import evaluation as ev
from cellscope.operators.calibration import calibrate
from cellscope.sources.archive import CLASS_LABELS, archive_root, with_archive_columns
from cellscope.sources.storage import scratch_path
from cellscope.sources.tables import cell_images, image_scores, training_runs


def _inputs(spark: SparkSession, tables_dir: str):
    files = cell_images(spark, tables_dir).select("path")
    root = archive_root(files)
    return image_scores(spark, tables_dir), files, training_runs(spark, tables_dir), root


def matched(spark: SparkSession, tables_dir: str) -> DataFrame:
    scores, files, runs, root = _inputs(spark, tables_dir)
    return ev.matched_scores(scores, files, runs, root)


def aligned(spark: SparkSession, tables_dir: str) -> DataFrame:
    scores, files, runs, root = _inputs(spark, tables_dir)
    return ev.align_predictions(scores, files, runs, root)


def align_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aligned(spark, tables_dir)


def threshold_scores(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    return ev.threshold_scores(aligned(spark, tables_dir), threshold)


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.confusion_matrix(ev.threshold_scores(aligned(spark, tables_dir)))


def binary_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.binary_metrics(ev.threshold_scores(aligned(spark, tables_dir)))


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.classification_report(ev.threshold_scores(aligned(spark, tables_dir)))


def log_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.log_loss(aligned(spark, tables_dir))


def bucketed_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.bucketed_auc(aligned(spark, tables_dir))


def epoch_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.epoch_metrics(aligned(spark, tables_dir))


def roc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.roc_curve(aligned(spark, tables_dir))


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.roc_auc(aligned(spark, tables_dir))


def approx_roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.approx_roc_auc(aligned(spark, tables_dir))


def approx_score_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.approx_score_quantiles(image_scores(spark, tables_dir))


def invalid_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.invalid_scores(image_scores(spark, tables_dir))


def unmatched_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.unmatched_scores(image_scores(spark, tables_dir), cell_images(spark, tables_dir).select("path"))


def metrics_by_slide(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.metrics_by_slide(matched(spark, tables_dir))


def evaluate_classifier(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Whole evaluation job: match each run's final scores to the archive by
    decoded path, reject null and NaN scores before thresholding, and write
    the per-run evaluation table (Parquet) to ``output``; returns it read back."""
    output = output or scratch_path(spark, "evaluation")
    ev.evaluate_runs(matched(spark, tables_dir)).write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


def evaluate_ensemble(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the mean of several runs' scores classifies better than each run alone."""
    return ensemble.evaluate_ensemble(ensemble.final_image_scores(*_inputs(spark, tables_dir)))


def review_diagnoses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Second opinion on manual diagnoses: images whose scores contradict their folder rank first."""
    return ensemble.review_diagnoses(ensemble.final_image_scores(*_inputs(spark, tables_dir)))


# ------------------------------------------------------------------ reference SQL
ALIGNED_SQL = """
WITH root AS (
  SELECT regexp_extract(min(path), '^(.*/)(Parasitized|Uninfected)/', 1) AS r
  FROM cell_images WHERE regexp_matches(path, '/(Parasitized|Uninfected)/')
), files AS (
  SELECT path, CASE WHEN starts_with(path, root.r || 'Parasitized/') THEN 1 ELSE 0 END AS label
  FROM cell_images, root
), runs AS (
  SELECT run_id, arg_max(positive_class, updated_at) AS positive_class FROM training_runs GROUP BY run_id
), s AS (
  SELECT DISTINCT run_id, image_path, epoch, score, scored_at FROM image_scores
)
SELECT s.run_id, s.epoch, f.path, f.label::INTEGER AS label,
       CASE WHEN r.positive_class = 'Uninfected' THEN 1.0 - s.score::DOUBLE ELSE s.score::DOUBLE END AS score
FROM s JOIN files f ON f.path = url_decode(s.image_path)
LEFT JOIN runs r ON r.run_id = s.run_id
WHERE s.score IS NOT NULL AND NOT (lower(s.score::VARCHAR) IN ('nan', '-nan'))
"""

ALIGN_PREDICTIONS_SQL = ALIGNED_SQL

THRESHOLD_SCORES_SQL = f"SELECT *, (score > 0.5)::INTEGER AS prediction FROM ({ALIGNED_SQL})"

CONFUSION_COUNTS_SQL = f"""
SELECT run_id, epoch,
  count(*) FILTER (WHERE label = 0 AND prediction = 0)::BIGINT AS tn,
  count(*) FILTER (WHERE label = 0 AND prediction = 1)::BIGINT AS fp,
  count(*) FILTER (WHERE label = 1 AND prediction = 0)::BIGINT AS fn,
  count(*) FILTER (WHERE label = 1 AND prediction = 1)::BIGINT AS tp
FROM ({THRESHOLD_SCORES_SQL}) GROUP BY run_id, epoch
"""

CONFUSION_MATRIX_SQL = f"""
SELECT run_id, epoch, l AS label, p AS prediction,
  (CASE WHEN l = 0 AND p = 0 THEN tn WHEN l = 0 THEN fp WHEN p = 0 THEN fn ELSE tp END)::BIGINT AS n
FROM ({CONFUSION_COUNTS_SQL}), (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) cells(l, p)
"""

BINARY_METRICS_SQL = f"""
SELECT run_id, epoch, tn, fp, fn, tp,
  CASE WHEN n = 0 THEN NULL ELSE (tp + tn) / n END AS accuracy,
  coalesce(tp / nullif(tp + fp, 0), 0.0) AS precision,
  coalesce(tp / nullif(tp + fn, 0), 0.0) AS recall,
  coalesce(tn / nullif(tn + fp, 0), 0.0) AS specificity,
  coalesce(2.0 * (coalesce(tp / nullif(tp + fp, 0), 0.0)) * (coalesce(tp / nullif(tp + fn, 0), 0.0))
           / nullif(coalesce(tp / nullif(tp + fp, 0), 0.0) + coalesce(tp / nullif(tp + fn, 0), 0.0), 0), 0.0) AS f1,
  CASE WHEN n = 0 THEN NULL ELSE (fp + fn) / n END AS error_rate,
  fn / nullif(tp + fn, 0) AS miss_rate
FROM (SELECT *, (tn + fp + fn + tp)::DOUBLE AS n FROM ({CONFUSION_COUNTS_SQL}))
"""

LOG_LOSS_SQL = f"""
SELECT run_id, epoch, count(*)::BIGINT AS n,
  avg(-(label * ln(least(greatest(score, 1e-7), 1 - 1e-7))
        + (1 - label) * ln(1 - least(greatest(score, 1e-7), 1 - 1e-7)))) AS log_loss
FROM ({ALIGNED_SQL}) GROUP BY run_id, epoch
"""

ROC_AUC_SQL = f"""
SELECT run_id, epoch, P::BIGINT AS n_positive, N::BIGINT AS n_negative,
  CASE WHEN P = 0 OR N = 0 THEN NULL ELSE a2 / (2.0 * P * N) END AS auc
FROM (
  SELECT run_id, epoch, sum(pos) AS P, sum(neg) AS N, sum(neg * (2 * cum_pos - pos))::DOUBLE AS a2
  FROM (
    SELECT *, sum(pos) OVER (PARTITION BY run_id, epoch ORDER BY score DESC) AS cum_pos
    FROM (SELECT run_id, epoch, score, count(*) FILTER (WHERE label = 1) AS pos,
                 count(*) FILTER (WHERE label = 0) AS neg
          FROM ({ALIGNED_SQL}) GROUP BY run_id, epoch, score)
  ) GROUP BY run_id, epoch
)
"""

INVALID_SCORES_SQL = """
SELECT run_id, epoch, count(*)::BIGINT AS n,
  count(*) FILTER (WHERE score IS NULL)::BIGINT AS n_null,
  count(*) FILTER (WHERE (lower(score::VARCHAR) IN ('nan', '-nan')))::BIGINT AS n_nan,
  count(*) FILTER (WHERE NOT (lower(score::VARCHAR) IN ('nan', '-nan')) AND (score < 0 OR score > 1))::BIGINT AS n_out_of_range,
  count(DISTINCT score) FILTER (WHERE NOT (lower(score::VARCHAR) IN ('nan', '-nan')) AND score BETWEEN 0 AND 1)::BIGINT AS distinct_scores,
  count(*) FILTER (WHERE NOT (lower(score::VARCHAR) IN ('nan', '-nan')) AND score BETWEEN 0 AND 1) = 0 AS all_invalid,
  count(DISTINCT score) FILTER (WHERE NOT (lower(score::VARCHAR) IN ('nan', '-nan')) AND score BETWEEN 0 AND 1) = 1 AS constant
FROM (SELECT DISTINCT run_id, image_path, epoch, score, scored_at FROM image_scores)
GROUP BY run_id, epoch
"""

UNMATCHED_SCORES_SQL = """
SELECT run_id, image_path, count(*)::BIGINT AS n_rows FROM image_scores s
WHERE NOT EXISTS (SELECT 1 FROM cell_images c WHERE c.path = url_decode(s.image_path))
GROUP BY run_id, image_path
"""

FINAL_IMAGE_SCORES_SQL = f"""
WITH usable AS (
  SELECT run_id, epoch, label, score, regexp_extract(path, '/((Parasitized|Uninfected)/.*)$', 1) AS image_id
  FROM ({ALIGNED_SQL})
  WHERE regexp_matches(path, '/(Parasitized|Uninfected)/') AND run_id IN (SELECT run_id FROM training_runs)
), final AS (
  SELECT run_id, image_id, label, avg(score) AS score
  FROM usable JOIN (SELECT run_id, max(epoch) AS epoch FROM usable GROUP BY run_id) USING (run_id, epoch)
  GROUP BY ALL
), means AS (
  SELECT image_id, label, count(*) AS n_runs, round(avg(score), 6) AS mean_score FROM final GROUP BY ALL
)"""

REVIEW_DIAGNOSES_SQL = f"""{FINAL_IMAGE_SCORES_SQL}
SELECT image_id, label, n_runs, mean_score, (mean_score > 0.5) <> (label = 1) AS contradicted,
       rank() OVER (ORDER BY round(abs(label - mean_score), 6) DESC) AS rank
FROM means"""

EVALUATE_ENSEMBLE_SQL = f"""{FINAL_IMAGE_SCORES_SQL}, both_scores AS (
  SELECT f.run_id, f.label, m.n_runs, round(f.score, 6) AS own, m.mean_score AS shared
  FROM final f JOIN means m USING (image_id)
), areas AS (
  SELECT p.run_id, avg(CASE WHEN p.own > q.own THEN 1 WHEN p.own = q.own THEN 0.5 ELSE 0 END) AS own_area,
         avg(CASE WHEN p.shared > q.shared THEN 1 WHEN p.shared = q.shared THEN 0.5 ELSE 0 END) AS shared_area
  FROM both_scores p JOIN both_scores q ON p.run_id = q.run_id AND p.label = 1 AND q.label = 0
  GROUP BY p.run_id
)
SELECT run_id, count(*) AS n, count(*) FILTER (WHERE n_runs > 1) AS n_shared,
       avg(((own > 0.5) = (label = 1))::INTEGER) AS run_accuracy,
       avg(((shared > 0.5) = (label = 1))::INTEGER) AS ensemble_accuracy,
       any_value(own_area) AS run_roc_auc, any_value(shared_area) AS ensemble_roc_auc
FROM both_scores LEFT JOIN areas USING (run_id)
GROUP BY run_id"""


def calibrate_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often cells with a given score really are infected, for each registered run.

    Uses the run's last epoch with usable scores. Per run and distinct score: its images, the
    infected ones among them, and the probability, which never falls as the score rises."""
    scores, files, runs, root = _inputs(spark, tables_dir)
    diagnosed = with_archive_columns(files, root).where(F.col("top").isin(*CLASS_LABELS)).select("path")
    registered = scores.join(runs.select("run_id"), "run_id", "left_semi")
    return calibrate(ev.final_epoch_rows(ev.matched_scores(registered, diagnosed, runs, root, valid_only=True)))
