"""Dataset preparation: listings, class counts and weights, splits and batches.

Every function takes the archive listing (``path, length, ...``) and its root
and returns a new DataFrame; none reads ``content``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellscope.functions.random import hash_key
from cellscope.operators.ordering import sequence_within
from cellscope.sources.archive import (
    NEGATIVE_CLASS,
    POSITIVE_CLASS,
    class_folder_files,
    has_image_extension,
    image_candidates,
    listed_images,
    with_archive_columns,
)

VALIDATION_FRACTION = 0.2


# ---------------------------------------------------------------- listings
def scan_image_files(files: DataFrame, root: str) -> DataFrame:
    """Every file directly inside a class folder, any name: path, class_name, length."""
    return class_folder_files(files, root).select("path", "class_name", "length")


def filter_image_extensions(files: DataFrame, root: str) -> DataFrame:
    """Class-folder files named .png/.jpg/.jpeg (case-sensitive): path, class_name."""
    return listed_images(files, root).select("path", "class_name")


def labelled_manifest(files: DataFrame, root: str) -> DataFrame:
    """One row per listed image file, labelled by its folder: image_path, label."""
    return listed_images(files, root).select(
        F.col("path").alias("image_path"), F.col("label").cast("bigint").alias("label")
    )


def union_labelled_sources(files: DataFrame, root: str) -> DataFrame:
    """Positive-class list followed by negative-class list, each with its
    constant label; duplicates are kept."""
    listed = listed_images(files, root)
    first = listed.where(F.col("top") == POSITIVE_CLASS).select(
        F.col("path").alias("image_path"), F.lit(1).cast("bigint").alias("label")
    )
    second = listed.where(F.col("top") == NEGATIVE_CLASS).select(
        F.col("path").alias("image_path"), F.lit(0).cast("bigint").alias("label")
    )
    return first.unionByName(second)


def filter_by_label(files: DataFrame, root: str, k: int = 1) -> DataFrame:
    """Listed image files of one class."""
    return labelled_manifest(files, root).where(F.col("label") == F.lit(k))


# ---------------------------------------------------------------- counts
def dataset_count(files: DataFrame, root: str) -> DataFrame:
    """Number of listed image files, one row (0 when there are none)."""
    return listed_images(files, root).agg(F.count(F.lit(1)).alias("n"))


def class_distribution(files: DataFrame, root: str) -> DataFrame:
    """Listed image files per label."""
    return (
        listed_images(files, root)
        .groupBy(F.col("label").cast("bigint").alias("label"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def _balanced(counts: DataFrame, n_col: str, weight_col: str) -> DataFrame:
    # At most one row per class, so the un-partitioned window is over <= 2 rows.
    total = F.sum(n_col).over(Window.partitionBy())
    return counts.withColumn(weight_col, total.cast("double") / (F.lit(2.0) * F.col(n_col)))


def class_weights(files: DataFrame, root: str) -> DataFrame:
    """Balanced weights total / (2 * class count) over the whole listing."""
    return _balanced(class_distribution(files, root), "n", "weight")


def class_profile(files: DataFrame, root: str) -> DataFrame:
    """Per class folder: class_name, label, n_files, class_weight."""
    counts = (
        listed_images(files, root)
        .groupBy("class_name", "label")
        .agg(F.count(F.lit(1)).alias("n_files"))
    )
    return _balanced(counts, "n_files", "class_weight").select(
        "class_name", F.col("label").cast("int"), "n_files", "class_weight"
    )


def class_index(files: DataFrame, root: str) -> DataFrame:
    """Class folders (any folder under the root holding an image file at any
    depth), numbered from 0 in code-point order of their names."""
    df = with_archive_columns(files, root)
    classes = (
        df.where((F.col("depth") >= 1) & has_image_extension(F.col("name")))
        .select(F.col("top").alias("class_name"))
        .distinct()
    )
    # One row per class folder: a handful of rows, ranked in one task.
    order = Window.orderBy(F.col("class_name").cast("binary"))
    return classes.select("class_name", (F.row_number().over(order) - 1).cast("int").alias("class_index"))


# ---------------------------------------------------------------- split
def split_candidates(files: DataFrame, root: str, fraction: float = VALIDATION_FRACTION) -> DataFrame:
    """Training candidates with ``split``: per class, the first
    floor(fraction * n) in (folder, name) code-point order are 'validation'.

    The order within a class is computed with a distributed sort, not a window
    over the class, since one class holds about half of all files."""
    cands = image_candidates(files, root)
    ranked = sequence_within(
        cands,
        ["label"],
        [F.col("folder").cast("binary"), F.col("name").cast("binary")],
        seq_col="_rank",
    )
    sizes = cands.groupBy("label").agg(F.count(F.lit(1)).alias("_class_n"))
    # One row per class: always small enough to broadcast.
    return (
        ranked.join(F.broadcast(sizes), "label")
        .withColumn(
            "split",
            F.when(
                F.col("_rank") < F.floor(F.lit(float(fraction)) * F.col("_class_n")), F.lit("validation")
            ).otherwise(F.lit("training")),
        )
        .drop("_rank")
    )


def stratified_split(files: DataFrame, root: str, fraction: float = VALIDATION_FRACTION) -> DataFrame:
    """image_id, label, split."""
    return split_candidates(files, root, fraction).select(
        "image_id", F.col("label").cast("int"), "split"
    )


def split_with_weights(files: DataFrame, root: str, fraction: float = VALIDATION_FRACTION) -> DataFrame:
    """Split candidates with ``weight``: total / (2 * class count) over all
    candidates before splitting, so a file's weight follows its folder's class."""
    sizes = image_candidates(files, root).groupBy("label").agg(F.count(F.lit(1)).alias("_n"))
    weights = _balanced(sizes, "_n", "weight").drop("_n")
    # One row per class: always small enough to broadcast.
    return split_candidates(files, root, fraction).join(F.broadcast(weights), "label")


def split_summary(split: DataFrame, batch_size: int = 32) -> DataFrame:
    """Rows, positive rows and steps per epoch for each split; a split with no
    rows shows zeros."""
    counts = split.groupBy("split").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.when(F.col("label") == 1, 1).otherwise(0)).alias("n_positive")
    )
    both = split.sparkSession.createDataFrame([("training",), ("validation",)], "split string")
    return (
        F.broadcast(both)
        .join(counts, "split", "left")
        .select(
            "split",
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
            F.coalesce(F.col("n_positive"), F.lit(0)).cast("bigint").alias("n_positive"),
        )
        .withColumn("steps", F.ceil(F.col("n") / F.lit(batch_size)).cast("bigint"))
    )


def attach_class_weights(files: DataFrame, root: str, fraction: float = VALIDATION_FRACTION) -> DataFrame:
    """Training rows with their class's balanced weight: image_id, label, weight."""
    return (
        split_with_weights(files, root, fraction)
        .where(F.col("split") == "training")
        .select("image_id", F.col("label").cast("int"), "weight")
    )


def shuffled_batches(
    split: DataFrame, epochs: int = 25, batch_size: int = 32, seed: int = 42
) -> DataFrame:
    """Training rows assigned to mini-batches in a fresh seeded order per epoch.

    The order of an epoch sorts rows by a hash of (seed, epoch, image_id), so it
    does not depend on partitioning. Positions come from the distributed
    sequence helper: one epoch holds every training row, far too many for one
    task at scale."""
    rows = (
        split.where(F.col("split") == "training")
        .select("image_id")
        .withColumn("epoch", F.explode(F.sequence(F.lit(1), F.lit(epochs))))
        .withColumn("_key", hash_key(seed, F.col("epoch"), F.col("image_id"), "order"))
    )
    seq = sequence_within(rows, ["epoch"], [F.col("_key"), F.col("image_id").cast("binary")], seq_col="_seq")
    return seq.select(
        "image_id",
        F.col("epoch").cast("int"),
        F.floor(F.col("_seq") / F.lit(batch_size)).cast("bigint").alias("batch_id"),
        (F.col("_seq") % F.lit(batch_size)).cast("int").alias("position"),
    )
