"""Training-history analytics: cleaning the raw log and replaying the
early-stopping, plateau and checkpoint rules.

The raw log repeats rows (retried writes) and re-logs epochs after a restart;
the row with the latest ``logged_at`` is the valid one. Cleaning is a single
``max_by`` aggregate per (run_id, epoch). The rule replays fold each run's
epochs in order with the ``aggregate`` higher-order function; a run has at
most ``max_epochs`` rows, so its array is small and bounded by configuration,
not by data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellscope.operators.ordering import sequence_within

HISTORY_COLUMNS = (
    "loss", "accuracy", "precision", "recall", "auc",
    "val_loss", "val_accuracy", "val_precision", "val_recall", "val_auc",
    "epoch_seconds", "logged_at",
)
PATIENCE = 5
PLATEAU_PATIENCE = 3
PLATEAU_FACTOR = 0.5
PLATEAU_MIN_DELTA = 1e-4
MIN_LR = 1e-7


def is_number(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)


def clean_history(history: DataFrame) -> DataFrame:
    """One row per (run_id, epoch): the latest-logged row, copied unchanged."""
    cols = [c for c in HISTORY_COLUMNS if c in history.columns]
    return (
        history.select("run_id", "epoch", *cols)
        .distinct()
        .groupBy("run_id", "epoch")
        .agg(F.max_by(F.struct(*cols), F.col("logged_at")).alias("_row"))
        .select("run_id", "epoch", *[F.col(f"_row.{c}").alias(c) for c in cols])
    )


def _valid_seconds(c: Column) -> Column:
    return F.when(is_number(c) & (c >= 0), c)


def run_summary(clean: DataFrame) -> DataFrame:
    """Epochs trained, total and mean epoch time per run; negative, null and
    NaN epoch times are left out of the total."""
    agg = clean.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("epochs_trained"),
        F.coalesce(F.sum(_valid_seconds(F.col("epoch_seconds"))), F.lit(0.0)).alias("training_seconds"),
    )
    return agg.select(
        "run_id",
        F.col("epochs_trained").cast("bigint"),
        "training_seconds",
        F.try_divide(F.col("training_seconds"), F.col("epochs_trained").cast("double")).alias("mean_epoch_seconds"),
    )


def _epochs_in_order(clean: DataFrame, value: str) -> DataFrame:
    return clean.groupBy("run_id").agg(
        F.array_sort(F.collect_list(F.struct(F.col("epoch"), F.col(value).alias("v")))).alias("_epochs")
    )


def early_stopping(clean: DataFrame, patience: int = PATIENCE) -> DataFrame:
    """Replay early stopping on val_loss: stop epoch, restored epoch and its loss.

    A null val_loss skips the epoch; the first number improves; later, strictly
    lower improves; NaN never improves. The run stops when ``patience``
    non-improving epochs follow the last improvement."""
    state0 = F.struct(
        F.lit(None).cast("double").alias("best"),
        F.lit(None).cast("int").alias("best_epoch"),
        F.lit(0).alias("misses"),
        F.lit(None).cast("int").alias("stop_epoch"),
    )

    def step(s, e):
        v = e["v"]
        improves = ~F.isnan(v) & (s["best"].isNull() | (v < s["best"]))
        missed = s["misses"] + 1
        return (
            F.when(s["stop_epoch"].isNotNull() | v.isNull(), s)
            .when(
                improves,
                F.struct(
                    v.alias("best"), e["epoch"].alias("best_epoch"), F.lit(0).alias("misses"),
                    s["stop_epoch"].alias("stop_epoch"),
                ),
            )
            .otherwise(
                F.struct(
                    s["best"].alias("best"), s["best_epoch"].alias("best_epoch"), missed.alias("misses"),
                    F.when(missed >= patience, e["epoch"]).otherwise(s["stop_epoch"]).alias("stop_epoch"),
                )
            )
        )

    runs = _epochs_in_order(clean, "val_loss")
    return runs.select("run_id", F.aggregate("_epochs", state0, step).alias("_s")).select(
        "run_id",
        F.col("_s.stop_epoch").cast("int").alias("stop_epoch"),
        F.col("_s.best_epoch").cast("int").alias("restored_epoch"),
        F.col("_s.best").alias("best_val_loss"),
    )


def lr_plateau_schedule(clean: DataFrame, start_rates: DataFrame) -> DataFrame:
    """Replay reduce-on-plateau: the learning rate in force in each epoch.

    ``start_rates`` holds run_id, learning_rate; runs missing there are left
    out. best starts at +infinity and moves only on an improvement of more
    than 1e-4; the third miss halves the rate (floor 1e-7) from the next epoch."""
    runs = _epochs_in_order(clean, "val_loss").join(start_rates.select("run_id", "learning_rate"), "run_id")
    state0 = F.struct(
        F.lit(float("inf")).alias("best"),
        F.lit(0).alias("misses"),
        F.col("learning_rate").cast("double").alias("lr"),
        F.array().cast("array<struct<epoch:int,val_loss:double,lr:double,lr_next:double>>").alias("out"),
    )

    def step(s, e):
        v, lr = e["v"], s["lr"]
        improves = v < s["best"] - F.lit(PLATEAU_MIN_DELTA)
        missed = s["misses"] + 1
        reduce = (missed >= PLATEAU_PATIENCE) & (lr > F.lit(MIN_LR))
        new_lr = F.when(reduce, F.greatest(lr * F.lit(PLATEAU_FACTOR), F.lit(MIN_LR))).otherwise(lr)

        def emit(next_lr):
            return F.array_append(
                s["out"],
                F.struct(e["epoch"].alias("epoch"), v.alias("val_loss"), lr.alias("lr"), next_lr.alias("lr_next")),
            )

        return (
            F.when(
                v.isNull(),
                F.struct(s["best"].alias("best"), s["misses"].alias("misses"), lr.alias("lr"), emit(lr).alias("out")),
            )
            .when(improves, F.struct(v.alias("best"), F.lit(0).alias("misses"), lr.alias("lr"), emit(lr).alias("out")))
            .otherwise(
                F.struct(
                    s["best"].alias("best"),
                    F.when(reduce, F.lit(0)).otherwise(missed).alias("misses"),
                    new_lr.alias("lr"),
                    emit(new_lr).alias("out"),
                )
            )
        )

    return runs.select("run_id", F.inline(F.aggregate("_epochs", state0, step)["out"]))


def best_epoch_by_val_accuracy(clean: DataFrame) -> DataFrame:
    """Per run: the highest numeric val_accuracy and the earliest epoch with it
    (both null when no epoch has one)."""
    va = F.col("val_accuracy")
    best = F.max(F.when(is_number(va), F.struct(va.alias("v"), (-F.col("epoch")).alias("neg_epoch"))))
    return clean.groupBy("run_id").agg(best.alias("_b")).select(
        "run_id",
        (-F.col("_b.neg_epoch")).cast("int").alias("best_epoch"),
        F.col("_b.v").alias("best_val_accuracy"),
    )


def learning_curves(clean: DataFrame) -> DataFrame:
    """Long form: eight rows per cleaned row, metric x split."""
    cells = []
    for metric in ("accuracy", "loss", "precision", "recall"):
        for split, col in (("training", metric), ("validation", f"val_{metric}")):
            cells.append(
                F.struct(F.lit(metric).alias("metric"), F.lit(split).alias("split"), F.col(col).alias("value"))
            )
    return clean.select("run_id", "epoch", F.inline(F.array(*cells)))


def rank_descending(df: DataFrame, value: str, rank_col: str = "rank") -> DataFrame:
    """1 + number of rows with a strictly higher ``value`` (ties share a rank;
    null values rank last). Ordered with the distributed sequence helper over
    distinct values rather than one window over every row."""
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_cnt"))
    ordered = sequence_within(counts, [], [F.col(value).desc_nulls_last()], sum_cols=["_cnt"])
    ranks = ordered.select(value, (F.col("cum__cnt") - F.col("_cnt") + 1).cast("int").alias(rank_col))
    return df.join(ranks, df[value].eqNullSafe(ranks[value]), "left").drop(ranks[value])


def run_leaderboard(clean: DataFrame, latest: DataFrame) -> DataFrame:
    """Runs with a best validation accuracy and a registry row, ranked."""
    best = best_epoch_by_val_accuracy(clean).where(F.col("best_val_accuracy").isNotNull())
    joined = best.join(
        latest.select("run_id", "learning_rate", "batch_size", "dropout", "image_size", "dense_units"), "run_id"
    )
    return rank_descending(joined, "best_val_accuracy").select(
        "run_id", "rank", "best_val_accuracy", "best_epoch",
        "learning_rate", "batch_size", "dropout", "image_size", "dense_units",
    )


def _is_bad(c: Column) -> Column:
    return c.isNotNull() & (F.isnan(c) | (F.abs(c) == F.lit(float("inf"))))


def diverged_runs(clean: DataFrame, latest: DataFrame) -> DataFrame:
    """Runs whose loss or val_loss became NaN or infinite."""
    bad = _is_bad(F.col("loss")) | _is_bad(F.col("val_loss"))
    agg = clean.groupBy("run_id").agg(
        F.min(F.when(bad, F.col("epoch"))).alias("first_bad_epoch"),
        F.count(F.lit(1)).alias("epochs_logged"),
        F.count_if(bad).alias("n_bad"),
    ).where(F.col("n_bad") > 0)
    return agg.join(latest.select("run_id", "learning_rate"), "run_id", "left").select(
        "run_id",
        F.col("first_bad_epoch").cast("int"),
        F.col("epochs_logged").cast("bigint"),
        F.col("n_bad").cast("bigint"),
        "learning_rate",
    )


def overfitting_gap(clean: DataFrame, limit: float = 0.05) -> DataFrame:
    gap = F.col("accuracy") - F.col("val_accuracy")
    return clean.select(
        "run_id",
        "epoch",
        gap.alias("accuracy_gap"),
        (F.col("val_loss") - F.col("loss")).alias("loss_gap"),
    ).withColumn(
        "overfit",
        F.when(~is_number(F.col("accuracy_gap")), F.lit(None).cast("boolean")).otherwise(
            F.col("accuracy_gap") > F.lit(limit)
        ),
    )


def training_throughput(clean: DataFrame, latest: DataFrame, n_train: int) -> DataFrame:
    """Steps per epoch and images per second per run, from the training split
    size, the run's batch size and its logged epoch times."""
    summary = run_summary(clean)
    joined = summary.join(latest.select("run_id", "batch_size"), "run_id")
    n = F.lit(int(n_train))
    return joined.select(
        "run_id",
        "batch_size",
        F.ceil(n / F.col("batch_size")).cast("bigint").alias("steps_per_epoch"),
        "epochs_trained",
        "training_seconds",
        F.when(
            F.col("training_seconds") != 0,
            (n * F.col("epochs_trained")).cast("double") / F.col("training_seconds"),
        ).alias("images_per_second"),
    )
