"""Image jobs: decode the archive's candidates and transform their pixels.

Only candidates (files below a class folder with an image extension, any
depth, case ignored) are decoded. Listing columns are built from ``path``, and
``content`` is read only for those rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.operators import dataset as ds
from cellscope.operators import images as im
from cellscope.sources.archive import archive_root
from cellscope.sources.tables import cell_images


def _archive(spark: SparkSession, tables_dir: str):
    files = cell_images(spark, tables_dir)
    return files, archive_root(files.select("path"))


def decode_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    files, root = _archive(spark, tables_dir)
    return im.decode_images(files, root)


def invalid_image_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    files, root = _archive(spark, tables_dir)
    return im.invalid_image_files(files, root)


def image_size_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    files, root = _archive(spark, tables_dir)
    return im.image_size_profile(files, root)


def resize_images(spark: SparkSession, tables_dir: str, size: int = 128) -> DataFrame:
    return im.resize_images(decode_images(spark, tables_dir), size).select("image_id", "height", "width", "data")


def rescale_pixels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return im.rescale_pixels(decode_images(spark, tables_dir)).select("image_id", "height", "width", "pixels")


def rotate_images(spark: SparkSession, tables_dir: str, angle: float = 20.0) -> DataFrame:
    imgs = decode_images(spark, tables_dir).withColumn("rotation_deg", F.lit(float(angle)))
    return im.warp_images(imgs).select("image_id", "height", "width", "pixels")


def shift_images(spark: SparkSession, tables_dir: str, fraction: float = 0.2) -> DataFrame:
    imgs = (
        decode_images(spark, tables_dir)
        .withColumn("shift_rows", F.lit(float(fraction)) * F.col("height"))
        .withColumn("shift_cols", F.lit(float(fraction)) * F.col("width"))
    )
    return im.warp_images(imgs).select("image_id", "height", "width", "pixels")


def shear_images(spark: SparkSession, tables_dir: str, degrees: float = 0.2) -> DataFrame:
    imgs = decode_images(spark, tables_dir).withColumn("shear_deg", F.lit(float(degrees)))
    return im.warp_images(imgs).select("image_id", "height", "width", "pixels")


def zoom_images(spark: SparkSession, tables_dir: str, zoom_rows: float = 1.15, zoom_cols: float = 0.85) -> DataFrame:
    imgs = (
        decode_images(spark, tables_dir)
        .withColumn("zoom_rows", F.lit(float(zoom_rows)))
        .withColumn("zoom_cols", F.lit(float(zoom_cols)))
    )
    return im.warp_images(imgs).select("image_id", "height", "width", "pixels")


def flip_images(spark: SparkSession, tables_dir: str, flip: bool = True) -> DataFrame:
    imgs = decode_images(spark, tables_dir).withColumn("flip", F.lit(bool(flip)))
    return im.flip_images(imgs).select("image_id", "height", "width", "data")


def training_images(spark: SparkSession, tables_dir: str, fraction: float = 0.2, keep_pixels: bool = True) -> DataFrame:
    """Decodable training-split images (the split is made over all candidates,
    decodable or not, by name order)."""
    files, root = _archive(spark, tables_dir)
    split = ds.split_candidates(files.select("path"), root, fraction).select("path", "split")
    decoded = im.decoded_candidates(files, root, keep_pixels).where(F.col("reason").isNull())
    return decoded.join(split, "path").where(F.col("split") == "training")


def augmentation_params(spark: SparkSession, tables_dir: str, epochs: int = 25, seed: int = 42) -> DataFrame:
    rows = training_images(spark, tables_dir, keep_pixels=False).select(
        "image_id", "height", "width", F.explode(F.sequence(F.lit(1), F.lit(epochs))).alias("epoch")
    )
    return im.augmentation_params(rows, seed).select(
        "image_id", "epoch", "rotation_deg", "shift_rows", "shift_cols", "shear_deg", "zoom_rows", "zoom_cols", "flip"
    )


def augment_images(
    spark: SparkSession, tables_dir: str, epochs: int = 25, seed: int = 42, image_size: int = 128
) -> DataFrame:
    """Training images resized to ``image_size``, then per epoch one random
    combined warp, a random mirror and /255. Validation rows are not augmented."""
    imgs = training_images(spark, tables_dir).select("image_id", F.col("label").cast("int"), "height", "width", "data")
    resized = im.resize_images(imgs, image_size)
    per_epoch = resized.withColumn("epoch", F.explode(F.sequence(F.lit(1), F.lit(epochs))))
    params = im.augmentation_params(per_epoch, seed)
    return im.augment_batch_images(params).select("image_id", "epoch", "label", "pixels")


# ------------------------------------------------------------------ byte copies
def _content_keyed(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, str]:
    """Non-empty files at any depth below a class folder, keyed by a SHA-256
    digest and length of their bytes (equal keys mean equal content)."""
    files, root = _archive(spark, tables_dir)
    from cellscope.sources.archive import NEGATIVE_CLASS, POSITIVE_CLASS, with_archive_columns

    df = with_archive_columns(files, root).where(
        (F.col("depth") >= 1) & F.col("top").isin(POSITIVE_CLASS, NEGATIVE_CLASS) & (F.col("length") > 0)
    )
    return df.withColumn("content_key", F.sha2(F.col("content"), 256)).drop("content"), root


def duplicate_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files whose bytes equal another file's: path, group_path (smallest
    path of the group), n_copies and the file's class folder. Groups are
    aggregated first (partial aggregation absorbs a hot group); the join back
    to files is planned by AQE, which splits a skewed key."""
    keyed, _ = _content_keyed(spark, tables_dir)
    groups = (
        keyed.groupBy("content_key", "length")
        .agg(F.count(F.lit(1)).alias("n_copies"), F.min("path").alias("group_path"))
        .where(F.col("n_copies") >= 2)
    )
    return keyed.join(groups, ["content_key", "length"]).select(
        "path", "group_path", F.col("n_copies").cast("bigint"), F.col("top").alias("class_name")
    )


def conflicting_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Content groups filed under both classes."""
    from cellscope.sources.archive import NEGATIVE_CLASS, POSITIVE_CLASS

    keyed, _ = _content_keyed(spark, tables_dir)
    return (
        keyed.groupBy("content_key", "length")
        .agg(
            F.min("path").alias("group_path"),
            F.count_if(F.col("top") == POSITIVE_CLASS).alias("n_parasitized"),
            F.count_if(F.col("top") == NEGATIVE_CLASS).alias("n_uninfected"),
        )
        .where((F.col("n_parasitized") > 0) & (F.col("n_uninfected") > 0))
        .select("group_path", F.col("n_parasitized").cast("bigint"), F.col("n_uninfected").cast("bigint"))
    )


def split_leakage(spark: SparkSession, tables_dir: str, fraction: float = 0.2) -> DataFrame:
    """Identical non-empty content in both the training and validation split."""
    files, root = _archive(spark, tables_dir)
    split = ds.split_candidates(files.select("path", "length"), root, fraction).select("path", "image_id", "split")
    keyed = (
        files.where(F.col("length") > 0)
        .select("path", "length", F.sha2(F.col("content"), 256).alias("content_key"))
        .join(split, "path")
    )
    return (
        keyed.groupBy("content_key", "length")
        .agg(
            F.min("image_id").alias("group_path"),
            F.count_if(F.col("split") == "training").alias("n_training"),
            F.count_if(F.col("split") == "validation").alias("n_validation"),
        )
        .where((F.col("n_training") > 0) & (F.col("n_validation") > 0))
        .select("group_path", F.col("n_training").cast("bigint"), F.col("n_validation").cast("bigint"))
    )
