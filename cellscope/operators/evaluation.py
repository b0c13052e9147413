"""Classifier evaluation over stored scores.

Scores are matched to archive files by path, never by position, and oriented so
that every score is the probability of the positive class. All metrics are
computed per (run_id, epoch) with hash aggregates (partial, then final), so a
run holding a large share of the rows is combined map-side rather than in one
task. Metrics that need the scores in order (ROC curve, exact AUC) use the
distributed sequence helper; the approximate and bucketed AUCs need only
aggregates over a bounded number of bins per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellscope.operators.ordering import sequence_within
from cellscope.operators.registry import latest_runs
from cellscope.sources.archive import NEGATIVE_CLASS, POSITIVE_CLASS, percent_decoded, with_archive_columns
from cellscope.sources.storage import pin

GROUP = ("run_id", "epoch")
CLIP = 1e-7
THRESHOLD = 0.5
N_AUC_THRESHOLDS = 200


def _ratio(num: Column, den: Column) -> Column:
    """num / den as double, null when den is 0."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def _ratio0(num: Column, den: Column) -> Column:
    """num / den as double, 0 when den is 0."""
    return F.coalesce(_ratio(num, den), F.lit(0.0))


def is_valid_score(score: Column) -> Column:
    return score.isNotNull() & ~F.isnan(score)


# ------------------------------------------------------------------ alignment
def matched_scores(
    scores: DataFrame, files: DataFrame, runs: DataFrame, root: str, valid_only: bool = False
) -> DataFrame:
    """Distinct score rows matched to archive files by percent-decoded path.

    Returns run_id, epoch, path, label, score (oriented to the positive class,
    double) and image_path. Unmatched rows are dropped. Null and NaN scores are
    kept unless ``valid_only``, which drops them before the distinct and the
    join (the null test reaches the Parquet scan)."""
    picked = scores.select("run_id", "image_path", "epoch", "score", "scored_at")
    if valid_only:
        picked = picked.where(is_valid_score(F.col("score")))
    distinct = picked.distinct()
    truth = with_archive_columns(files.select("path"), root).select(
        "path", F.when(F.col("top") == F.lit(POSITIVE_CLASS), 1).otherwise(0).alias("label")
    )
    orientation = latest_runs(runs.select("run_id", "updated_at", "positive_class")).select(
        "run_id", "positive_class"
    )
    raw = F.col("score").cast("double")
    return (
        distinct.withColumn("path", percent_decoded(F.col("image_path")))
        .join(truth, "path")
        .join(orientation, "run_id", "left")
        .select(
            "run_id",
            "epoch",
            "path",
            "image_path",
            F.col("label").cast("int").alias("label"),
            F.when(F.col("positive_class") == F.lit(NEGATIVE_CLASS), F.lit(1.0) - raw)
            .otherwise(raw)
            .alias("score"),
        )
    )


def align_predictions(scores: DataFrame, files: DataFrame, runs: DataFrame, root: str) -> DataFrame:
    """run_id, epoch, path, label, score for every valid matched score row."""
    return matched_scores(scores, files, runs, root, valid_only=True).select(
        "run_id", "epoch", "path", "label", "score"
    )


def threshold_scores(aligned: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Add prediction = 1 when score > threshold, strictly."""
    return aligned.withColumn("prediction", (F.col("score") > F.lit(threshold)).cast("int"))


def final_epoch_rows(matched: DataFrame) -> DataFrame:
    """Rows of each run's highest scored epoch."""
    last = matched.groupBy("run_id").agg(F.max("epoch").alias("epoch"))
    return matched.join(last, ["run_id", "epoch"], "left_semi")


# ------------------------------------------------------------------ counts
def confusion_counts(predicted: DataFrame, by=GROUP) -> DataFrame:
    """tn, fp, fn, tp per group (positive class = label 1)."""
    lab, pred = F.col("label"), F.col("prediction")
    return predicted.groupBy(*by).agg(
        F.count_if((lab == 0) & (pred == 0)).alias("tn"),
        F.count_if((lab == 0) & (pred == 1)).alias("fp"),
        F.count_if((lab == 1) & (pred == 0)).alias("fn"),
        F.count_if((lab == 1) & (pred == 1)).alias("tp"),
    )


def confusion_matrix(predicted: DataFrame, by=GROUP) -> DataFrame:
    """Four (label, prediction) cells per group, zeros included."""
    counts = confusion_counts(predicted, by)
    cells = F.explode(
        F.array(
            F.struct(F.lit(0).alias("label"), F.lit(0).alias("prediction"), F.col("tn").alias("n")),
            F.struct(F.lit(0).alias("label"), F.lit(1).alias("prediction"), F.col("fp").alias("n")),
            F.struct(F.lit(1).alias("label"), F.lit(0).alias("prediction"), F.col("fn").alias("n")),
            F.struct(F.lit(1).alias("label"), F.lit(1).alias("prediction"), F.col("tp").alias("n")),
        )
    ).alias("cell")
    return counts.select(*by, cells).select(
        *by, "cell.label", "cell.prediction", F.col("cell.n").cast("bigint").alias("n")
    )


def ratios_from_counts(counts: DataFrame) -> DataFrame:
    """Add accuracy, precision, recall, specificity, f1, error_rate, miss_rate.

    Precision, recall, specificity and F1 are 0 on a zero denominator;
    accuracy, error rate and miss rate are null there."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    n = tn + fp + fn + tp
    out = (
        counts.withColumn("accuracy", _ratio(tp + tn, n))
        .withColumn("precision", _ratio0(tp, tp + fp))
        .withColumn("recall", _ratio0(tp, tp + fn))
        .withColumn("specificity", _ratio0(tn, tn + fp))
    )
    p, r = F.col("precision"), F.col("recall")
    return (
        out.withColumn("f1", _ratio0(F.lit(2.0) * p * r, p + r))
        .withColumn("error_rate", _ratio(fp + fn, n))
        .withColumn("miss_rate", _ratio(fn, tp + fn))
    )


def binary_metrics(predicted: DataFrame, by=GROUP) -> DataFrame:
    counts = confusion_counts(predicted, by)
    return ratios_from_counts(counts).select(
        *by,
        *[F.col(c).cast("bigint").alias(c) for c in ("tn", "fp", "fn", "tp")],
        "accuracy", "precision", "recall", "specificity", "f1", "error_rate", "miss_rate",
    )


def classification_report(predicted: DataFrame, by=GROUP) -> DataFrame:
    """Per group five rows: each class, accuracy, macro avg and weighted avg."""
    c = confusion_counts(predicted, by)
    tn, fp, fn, tp = (F.col(x) for x in ("tn", "fp", "fn", "tp"))
    n = tn + fp + fn + tp

    def f1(p, r):
        return _ratio0(F.lit(2.0) * p * r, p + r)

    pos_p, pos_r = _ratio0(tp, tp + fp), _ratio0(tp, tp + fn)
    neg_p, neg_r = _ratio0(tn, tn + fn), _ratio0(tn, tn + fp)
    c = c.select(
        *by, n.alias("n"), (tp + fn).alias("pos_support"), (tn + fp).alias("neg_support"),
        pos_p.alias("pp"), pos_r.alias("pr"), neg_p.alias("np"), neg_r.alias("nr"),
        _ratio(tp + tn, n).alias("acc"),
    )
    c = c.withColumn("pf", f1(F.col("pp"), F.col("pr"))).withColumn("nf", f1(F.col("np"), F.col("nr")))
    ps, ns, tot = F.col("pos_support"), F.col("neg_support"), F.col("n")

    def wavg(a, b):
        return _ratio(F.col(a) * ns + F.col(b) * ps, tot)

    def row(entry, p, r, f, s):
        return F.struct(
            F.lit(entry).alias("entry"), p.cast("double").alias("precision"),
            r.cast("double").alias("recall"), f.cast("double").alias("f1"), s.cast("bigint").alias("support"),
        )

    rows = F.array(
        row(NEGATIVE_CLASS, F.col("np"), F.col("nr"), F.col("nf"), ns),
        row(POSITIVE_CLASS, F.col("pp"), F.col("pr"), F.col("pf"), ps),
        row("accuracy", F.lit(None), F.lit(None), F.col("acc"), tot),
        row(
            "macro avg", (F.col("np") + F.col("pp")) / 2, (F.col("nr") + F.col("pr")) / 2,
            (F.col("nf") + F.col("pf")) / 2, tot,
        ),
        row("weighted avg", wavg("np", "pp"), wavg("nr", "pr"), wavg("nf", "pf"), tot),
    )
    return c.select(*by, F.explode(rows).alias("r")).select(*by, "r.*")


def clipped_log_loss_term(label: Column, score: Column) -> Column:
    """-(y ln p + (1 - y) ln(1 - p)) with p clipped to [1e-7, 1 - 1e-7]."""
    p = F.least(F.greatest(score, F.lit(CLIP)), F.lit(1.0 - CLIP))
    return -(label * F.ln(p) + (F.lit(1) - label) * F.ln(F.lit(1.0) - p))


def log_loss(aligned: DataFrame, by=GROUP) -> DataFrame:
    return aligned.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(clipped_log_loss_term(F.col("label"), F.col("score"))).alias("log_loss"),
    )


# ------------------------------------------------------------------ bucketed AUC
def auc_threshold_bucket(score: Column) -> Column:
    """Number of the 200 fixed thresholds (-1e-7, i/199 for i = 1..198,
    1 + 1e-7) that ``score`` is strictly above; exact in double arithmetic."""
    inner = N_AUC_THRESHOLDS - 2
    c0 = F.least(F.greatest(F.ceil(score * F.lit(inner + 1)) - 1, F.lit(0)), F.lit(inner))
    c1 = F.when((c0 < inner) & ((c0 + 1).cast("double") / F.lit(float(inner + 1)) < score), c0 + 1).otherwise(c0)
    c2 = F.when((c1 >= 1) & (c1.cast("double") / F.lit(float(inner + 1)) >= score), c1 - 1).otherwise(c1)
    return (
        (score > F.lit(-CLIP)).cast("int") + c2.cast("int") + (score > F.lit(1.0 + CLIP)).cast("int")
    )


def bucket_summary(aligned: DataFrame, by=GROUP, threshold: float = THRESHOLD) -> DataFrame:
    """One pass over aligned rows: per group and threshold bucket ``k``, the
    positive and negative counts, the log-loss sum and confusion counts."""
    lab, score = F.col("label"), F.col("score")
    pred = score > F.lit(threshold)
    return aligned.groupBy(*by, auc_threshold_bucket(score).alias("k")).agg(
        F.count_if(lab == 1).alias("pos"),
        F.count_if(lab == 0).alias("neg"),
        F.sum(clipped_log_loss_term(lab, score)).alias("loss_sum"),
        F.count_if((lab == 1) & pred).alias("tp"),
        F.count_if((lab == 0) & pred).alias("fp"),
    )


def bucketed_auc_from_summary(summary: DataFrame, by=GROUP) -> DataFrame:
    """Trapezoid AUC over the fixed thresholds, per group. A group has at most
    201 buckets, so the window below is over a bounded number of rows."""
    above = Window.partitionBy(*by).orderBy(F.col("k").desc()).rowsBetween(Window.unboundedPreceding, -1)
    s = summary.withColumn("pos_above", F.coalesce(F.sum("pos").over(above), F.lit(0)))
    in_range = (F.col("k") >= 1) & (F.col("k") <= N_AUC_THRESHOLDS - 1)
    term = F.when(in_range, F.col("neg") * (F.lit(2) * F.col("pos_above") + F.col("pos"))).otherwise(0)
    agg = s.groupBy(*by).agg(
        F.sum(term.cast("double")).alias("_area2"), F.sum("pos").alias("P"), F.sum("neg").alias("N")
    )
    return agg.select(
        *by, _ratio(F.col("_area2"), F.lit(2.0) * F.col("P") * F.col("N")).alias("auc"), "P", "N"
    )


def bucketed_auc(aligned: DataFrame, by=GROUP) -> DataFrame:
    return bucketed_auc_from_summary(bucket_summary(aligned, by), by).select(*by, "auc")


def epoch_metrics(aligned: DataFrame, by=GROUP, threshold: float = THRESHOLD) -> DataFrame:
    """Validation loss, accuracy, precision, recall and bucketed AUC per group,
    all from one aggregate over the aligned rows."""
    summary = bucket_summary(aligned, by, threshold)
    auc = bucketed_auc_from_summary(summary, by).select(*by, "auc")
    totals = summary.groupBy(*by).agg(
        F.sum("pos").alias("P"), F.sum("neg").alias("N"), F.sum("loss_sum").alias("loss_sum"),
        F.sum("tp").alias("tp"), F.sum("fp").alias("fp"),
    )
    n = F.col("P") + F.col("N")
    tn = F.col("N") - F.col("fp")
    metrics = totals.select(
        *by,
        _ratio(F.col("loss_sum"), n).alias("val_loss"),
        _ratio(F.col("tp") + tn, n).alias("val_accuracy"),
        _ratio0(F.col("tp"), F.col("tp") + F.col("fp")).alias("val_precision"),
        _ratio0(F.col("tp"), F.col("P")).alias("val_recall"),
    )
    return metrics.join(auc, list(by)).withColumnRenamed("auc", "val_auc")


# ------------------------------------------------------------------ ROC and exact AUC
def score_counts(aligned: DataFrame, by=GROUP) -> DataFrame:
    """Positive and negative counts per group and distinct score."""
    return aligned.groupBy(*by, "score").agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg")
    )


def _descending_totals(counts: DataFrame, by) -> DataFrame:
    """Distinct scores of each group in descending order with running
    positive and negative totals (scores at or above the row's)."""
    return sequence_within(counts, list(by), [F.col("score").desc()], sum_cols=["pos", "neg"])


def roc_auc(aligned: DataFrame, by=GROUP) -> DataFrame:
    """Exact AUC: share of (positive, negative) pairs ordered correctly, ties
    counting half; null when a class is absent."""
    counts = score_counts(aligned, by)
    running = _descending_totals(counts, by)
    agg = running.groupBy(*by).agg(
        F.sum("pos").alias("n_positive"),
        F.sum("neg").alias("n_negative"),
        F.sum((F.col("neg") * (F.lit(2) * F.col("cum_pos") - F.col("pos"))).cast("double")).alias("_a2"),
    )
    return agg.select(
        *by,
        F.col("n_positive").cast("bigint").alias("n_positive"),
        F.col("n_negative").cast("bigint").alias("n_negative"),
        _ratio(F.col("_a2"), F.lit(2.0) * F.col("n_positive") * F.col("n_negative")).alias("auc"),
    )


def roc_curve(aligned: DataFrame, by=GROUP, drop_intermediate: bool = True) -> DataFrame:
    """ROC points at each distinct score (descending), an origin row first.

    An interior point is dropped when its (fp, tp) increment from the previous
    point equals the increment to the next one. ``step`` numbers kept points
    from 1; the origin is step 0."""
    by = list(by)
    counts = score_counts(aligned, by)
    running = _descending_totals(counts, by)
    totals = counts.groupBy(*by).agg(
        F.sum("pos").alias("P"), F.sum("neg").alias("N"), F.count(F.lit(1)).alias("n_points")
    )
    pts = running.join(totals, by)
    if drop_intermediate:
        nxt = running.select(
            *by, (F.col("seq") - 1).alias("seq"), F.col("pos").alias("next_pos"), F.col("neg").alias("next_neg")
        )
        pts = pts.join(nxt, by + ["seq"], "left")
        interior = (F.col("seq") > 0) & (F.col("seq") < F.col("n_points") - 1)
        same = (F.col("pos") == F.col("next_pos")) & (F.col("neg") == F.col("next_neg"))
        pts = pts.where(~(interior & F.coalesce(same, F.lit(False))))
    kept = sequence_within(pts, by, [F.col("score").desc()], seq_col="_k")
    points = kept.select(
        *by,
        (F.col("_k") + 1).cast("int").alias("step"),
        F.col("score").alias("threshold"),
        _ratio(F.col("cum_neg"), F.col("N")).alias("fpr"),
        _ratio(F.col("cum_pos"), F.col("P")).alias("tpr"),
    )
    origin = totals.select(
        *by,
        F.lit(0).alias("step"),
        F.lit(None).cast("double").alias("threshold"),
        F.lit(0.0).alias("fpr"),
        F.lit(0.0).alias("tpr"),
    )
    return origin.unionByName(points)


# ------------------------------------------------------------------ approximate AUC
def approx_roc_auc(aligned: DataFrame, by=GROUP, bins: int = 250) -> DataFrame:
    """AUC from a histogram of scores; pairs inside one bin count half.

    Bin edges are quantiles of each group's positive scores, and a score equal to
    an edge has a bin of its own. The scores between two edges therefore hold at
    most one part in ``bins`` of the positives, wherever scores crowd, and the
    error is at most half of that. Ordering runs over bins, not rows."""
    by = list(by)
    levels = [i / bins for i in range(bins + 1)]
    rows = aligned.select(*by, "label", F.col("score").cast("double").alias("_score"))
    edges = rows.groupBy(*[F.col(c).alias(f"_{c}") for c in by]).agg(
        F.percentile_approx(F.when(F.col("label") == 1, F.col("_score")), levels, 20 * bins).alias("_edges")
    )
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in by]
    binned = rows.join(edges, same, "left").withColumn(
        "_edges", F.array_distinct(F.coalesce("_edges", F.array().cast("array<double>")))
    )
    below = F.size(F.filter("_edges", lambda e: e < F.col("_score")))
    own = F.array_contains("_edges", F.col("_score"))
    hist = binned.groupBy(*by, F.struct(below.alias("below"), own.alias("own")).alias("bin")).agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg")
    )
    at_or_above = Window.partitionBy(*by).orderBy(F.col("bin").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    hist = hist.withColumn("cum_pos", F.sum("pos").over(at_or_above))
    agg = hist.groupBy(*by).agg(
        F.sum("pos").alias("n_positive"),
        F.sum("neg").alias("n_negative"),
        F.sum((F.col("neg") * (F.lit(2) * F.col("cum_pos") - F.col("pos"))).cast("double")).alias("_a2"),
    )
    return agg.select(
        *by,
        F.col("n_positive").cast("bigint").alias("n_positive"),
        F.col("n_negative").cast("bigint").alias("n_negative"),
        _ratio(F.col("_a2"), F.lit(2.0) * F.col("n_positive") * F.col("n_negative")).alias("auc"),
    )


# ------------------------------------------------------------------ data checks
QUANTILE_LEVELS = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def approx_score_quantiles(scores: DataFrame, levels=QUANTILE_LEVELS, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of the stored (not oriented) valid scores per run
    and epoch; ``percentile_approx`` merges per-task sketches, so a hot run is
    summarised without gathering its rows. Rank error is at most n/accuracy."""
    valid = (
        scores.select("run_id", "image_path", "epoch", "score", "scored_at")
        .distinct()
        .where(is_valid_score(F.col("score")))
    )
    agg = valid.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(F.col("score").cast("double"), list(levels), accuracy).alias("_v"),
    )
    return agg.select(
        *GROUP,
        F.posexplode("_v").alias("_i", "value"),
        "n",
    ).select(
        *GROUP,
        F.element_at(F.array(*[F.lit(float(q)) for q in levels]), F.col("_i") + 1).alias("q"),
        F.col("n").cast("bigint").alias("n"),
        F.col("value").cast("double").alias("value"),
    )


def invalid_scores(scores: DataFrame) -> DataFrame:
    """Per run and epoch: distinct rows, null, NaN and out-of-range counts,
    distinct valid values and flags for all-invalid and constant output."""
    s = scores.select("run_id", "image_path", "epoch", "score", "scored_at").distinct()
    score = F.col("score")
    is_nan = score.isNotNull() & F.isnan(score)
    numeric = score.isNotNull() & ~F.isnan(score)
    out = numeric & ((score < 0) | (score > 1))
    valid = numeric & (score >= 0) & (score <= 1)
    agg = s.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(score.isNull()).alias("n_null"),
        F.count_if(is_nan).alias("n_nan"),
        F.count_if(out).alias("n_out_of_range"),
        F.count_distinct(F.when(valid, score)).alias("distinct_scores"),
        F.count_if(valid).alias("_n_valid"),
    )
    return agg.select(
        *GROUP,
        *[F.col(c).cast("bigint").alias(c) for c in ("n", "n_null", "n_nan", "n_out_of_range", "distinct_scores")],
        (F.col("_n_valid") == 0).alias("all_invalid"),
        (F.col("distinct_scores") == 1).alias("constant"),
    )


def unmatched_scores(scores: DataFrame, files: DataFrame) -> DataFrame:
    """Per run, stored image paths that match no archive file, with row counts."""
    keyed = scores.select("run_id", "image_path").withColumn("path", percent_decoded(F.col("image_path")))
    missing = keyed.join(files.select("path"), "path", "left_anti")
    return missing.groupBy("run_id", "image_path").agg(F.count(F.lit(1)).alias("n_rows"))


# ------------------------------------------------------------------ whole evaluation
def evaluate_runs(matched: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Per run, on its highest scored epoch: counts, invalid rows, ratios and
    exact ROC AUC.

    All of it follows from one pass over the scores, which counts the images of each
    distinct score; invalid scores count as null."""
    score = F.when(is_valid_score(F.col("score")), F.col("score"))
    last = final_epoch_rows(pin(score_counts(matched.withColumn("score", score))))
    running = _descending_totals(last.where(F.col("score").isNotNull()), GROUP)
    rows = running.unionByName(last.where(F.col("score").isNull()), allowMissingColumns=True)
    pos, neg, valid = F.col("pos"), F.col("neg"), F.col("score").isNotNull()
    high = F.col("score") > F.lit(threshold)
    # Pairs ordered correctly, twice: a tie counts half.
    ordered = (neg * (F.lit(2) * F.col("cum_pos") - pos)).cast("double")
    amount = lambda value, where: F.coalesce(F.sum(F.when(where, value)), F.lit(0)).cast("bigint")
    base = (
        rows.groupBy(*GROUP)
        .agg(
            amount(neg, ~high).alias("tn"), amount(neg, high).alias("fp"),
            amount(pos, ~high).alias("fn"), amount(pos, high).alias("tp"),
            amount(pos + neg, ~valid).alias("n_invalid"), F.sum(ordered).alias("ordered"),
        )
        .withColumn(
            "roc_auc", _ratio(F.col("ordered"), F.lit(2.0) * (F.col("tp") + F.col("fn")) * (F.col("tn") + F.col("fp")))
        )
        .drop("ordered")
    )
    rated = ratios_from_counts(base)
    return rated.select(
        "run_id",
        "epoch",
        (F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")).cast("bigint").alias("n"),
        "n_invalid", "tn", "fp", "fn", "tp",
        "accuracy", "precision", "recall", "specificity", "f1", "roc_auc",
    )


def metrics_by_slide(matched: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Confusion counts, accuracy and sensitivity of each run's final scores
    per slide (first 10 characters of the file name)."""
    last = final_epoch_rows(matched).where(is_valid_score(F.col("score")))
    predicted = threshold_scores(last, threshold).withColumn(
        "slide", F.substring(F.substring_index(F.col("path"), "/", -1), 1, 10)
    )
    counts = confusion_counts(predicted, ("run_id", "slide"))
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    n = tn + fp + fn + tp
    return counts.select(
        "run_id",
        "slide",
        n.cast("bigint").alias("n"),
        *[F.col(c).cast("bigint").alias(c) for c in ("tn", "fp", "fn", "tp")],
        _ratio(tp + tn, n).alias("accuracy"),
        _ratio(tp, tp + fn).alias("sensitivity"),
    )
