"""Image operators: decode, validate, resize, rescale, warp, flip and augment.

Pixel work runs in ``mapInArrow`` functions over Arrow batches (NumPy per
image, no per-row Python UDF and no shuffle). Each function bounds the size of
the batches it yields, since a float image is far larger than its PNG.
Parameters of random transforms are ordinary columns drawn with seeded hashes
(:mod:`cellscope.functions.random`), so they are reproducible under any
partitioning or retry, and the pixel step stays a pure function of its row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    FloatType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from cellscope.functions.imaging import affine_matrix, mirror, resize_nearest, to_unit_floats, warp
from cellscope.functions.png import UndecodableImage, decode_png
from cellscope.functions.random import uniform, uniform_between
from cellscope.sources.archive import image_candidates
from cellscope.sources.storage import pin, ship_library

OUT_ROWS = 256  # rows per yielded Arrow batch

ROTATION_RANGE = 20.0
SHIFT_RANGE = 0.2
SHEAR_RANGE = 0.2
ZOOM_RANGE = 0.15
SMALLEST_NETWORK_INPUT = 22


def _fields(df: DataFrame, names) -> list[StructField]:
    return [df.schema[n] for n in names]


def _chunks(batch: pa.RecordBatch, size: int = OUT_ROWS):
    for start in range(0, batch.num_rows, size):
        yield batch.slice(start, size)


def _float_lists(arrays: list[np.ndarray | None]) -> pa.Array:
    lengths = [0 if a is None else len(a) for a in arrays]
    offsets = np.zeros(len(arrays) + 1, dtype=np.int32)
    np.cumsum(lengths, out=offsets[1:])
    flat = np.concatenate([a for a in arrays if a is not None]) if any(lengths) else np.zeros(0, np.float32)
    mask = pa.array([a is None for a in arrays])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, type=pa.float32()), mask=mask)


def _image_of(data: bytes, height: int, width: int) -> np.ndarray:
    return np.frombuffer(data, dtype=np.uint8).reshape(height, width, 3)


# ------------------------------------------------------------------ decode
def decode_batches(files: DataFrame, keep_pixels: bool = True) -> DataFrame:
    """Decode ``content`` of every row; adds height, width, data (RGB bytes)
    and reason (null, 'empty' or 'undecodable'). ``content`` is dropped."""
    keep = [c for c in files.columns if c != "content"]
    schema = StructType(
        _fields(files, keep)
        + [
            StructField("height", IntegerType()),
            StructField("width", IntegerType()),
            StructField("data", BinaryType()),
            StructField("reason", StringType()),
        ]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for big in batches:
            for batch in _chunks(big):
                contents = batch.column("content").to_pylist()
                heights, widths, datas, reasons = [], [], [], []
                for content in contents:
                    if not content:
                        heights.append(None), widths.append(None), datas.append(None), reasons.append("empty")
                        continue
                    try:
                        img = decode_png(content)
                    except (UndecodableImage, ValueError, IndexError):
                        heights.append(None), widths.append(None), datas.append(None)
                        reasons.append("undecodable")
                        continue
                    heights.append(img.shape[0]), widths.append(img.shape[1])
                    datas.append(img.tobytes() if keep_pixels else None)
                    reasons.append(None)
                cols = [batch.column(c) for c in keep] + [
                    pa.array(heights, pa.int32()),
                    pa.array(widths, pa.int32()),
                    pa.array(datas, pa.binary()),
                    pa.array(reasons, pa.string()),
                ]
                yield pa.RecordBatch.from_arrays(cols, names=[f.name for f in schema.fields])

    ship_library(files.sparkSession)
    return files.mapInArrow(run, schema)


def decoded_candidates(files: DataFrame, root: str, keep_pixels: bool = True) -> DataFrame:
    """Training candidates with decode results (valid and invalid)."""
    cands = image_candidates(files, root).select(
        "image_id", "class_name", "label", "path", "length", "modificationTime", "content"
    )
    return decode_batches(cands, keep_pixels)


def distinct_contents(files: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Candidates by what they hold: ``image_id, name, content_key`` of every file, and each
    distinct content decoded once: ``content_key, height, width, data, reason``.

    Contents are told apart by their SHA-256. Only the first file of each is read again."""
    candidates = image_candidates(files, root)
    keyed = pin(candidates.select("image_id", "name", "path", F.sha2("content", 256).alias("content_key")))
    first = keyed.groupBy("content_key").agg(F.min("path").alias("path"))
    chosen = candidates.select("path", "content").join(first, "path").select("content_key", "content")
    return keyed.drop("path"), decode_batches(chosen)


def decode_images(files: DataFrame, root: str) -> DataFrame:
    """One row per decodable candidate: image_id, label, height, width, data."""
    return (
        decoded_candidates(files, root)
        .where(F.col("reason").isNull())
        .select("image_id", F.col("label").cast("int"), "height", "width", "data")
    )


def invalid_image_files(files: DataFrame, root: str) -> DataFrame:
    """Quarantine list: candidates that are empty or do not decode."""
    return (
        decoded_candidates(files, root, keep_pixels=False)
        .where(F.col("reason").isNotNull())
        .select("path", "reason", "length", F.col("modificationTime").alias("modification_time"))
    )


def image_size_profile(files: DataFrame, root: str) -> DataFrame:
    """Per label: count and extremes and means of decoded sizes, and how many
    are below the network's smallest input side."""
    ok = decoded_candidates(files, root, keep_pixels=False).where(F.col("reason").isNull())
    small = (F.col("height") < SMALLEST_NETWORK_INPUT) | (F.col("width") < SMALLEST_NETWORK_INPUT)
    return ok.groupBy(F.col("label").cast("int").alias("label")).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("height").alias("min_height"),
        F.max("height").alias("max_height"),
        F.min("width").alias("min_width"),
        F.max("width").alias("max_width"),
        F.avg("height").alias("mean_height"),
        F.avg("width").alias("mean_width"),
        F.count_if(small).alias("n_small"),
    )


# ------------------------------------------------------------------ pixel maps
def _map_images(images: DataFrame, keep, out_fields, fn) -> DataFrame:
    """Apply ``fn(row: dict) -> tuple`` per image; output keeps ``keep``
    columns and adds ``out_fields``."""
    schema = StructType(_fields(images, keep) + out_fields)
    names = [f.name for f in schema.fields]
    kinds = [f.dataType for f in out_fields]

    def to_arrow(values, dtype):
        if isinstance(dtype, ArrayType):
            return _float_lists(values)
        if isinstance(dtype, BinaryType):
            return pa.array(values, pa.binary())
        if isinstance(dtype, IntegerType):
            return pa.array(values, pa.int32())
        return pa.array(values)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for big in batches:
            for batch in _chunks(big):
                rows = batch.to_pylist()
                results = [fn(r) for r in rows]
                outs = list(zip(*results)) if results else [[] for _ in kinds]
                cols = [batch.column(c) for c in keep] + [to_arrow(list(v), t) for v, t in zip(outs, kinds)]
                yield pa.RecordBatch.from_arrays(cols, names=names)

    ship_library(images.sparkSession)
    return images.mapInArrow(run, schema)


def resize_images(images: DataFrame, size: int = 128) -> DataFrame:
    """Nearest-neighbour resize to size x size (aspect ratio not kept)."""

    def fn(r):
        img = resize_nearest(_image_of(r["data"], r["height"], r["width"]), size)
        return size, size, img.tobytes()

    keep = [c for c in images.columns if c not in ("height", "width", "data")]
    return _map_images(
        images, keep,
        [StructField("height", IntegerType()), StructField("width", IntegerType()), StructField("data", BinaryType())],
        fn,
    )


def rescale_pixels(images: DataFrame) -> DataFrame:
    """Bytes to floats in [0, 1]: ``pixels`` replaces ``data``."""

    def fn(r):
        return (to_unit_floats(np.frombuffer(r["data"], dtype=np.uint8)),)

    keep = [c for c in images.columns if c != "data"]
    return _map_images(images, keep, [StructField("pixels", ArrayType(FloatType()))], fn)


def flip_images(images: DataFrame, flip_col: str = "flip") -> DataFrame:
    """Mirror left to right where ``flip_col`` is true."""

    def fn(r):
        img = _image_of(r["data"], r["height"], r["width"])
        return ((np.ascontiguousarray(mirror(img)) if r[flip_col] else img).tobytes(),)

    keep = [c for c in images.columns if c not in ("data", flip_col)]
    return _map_images(images, keep, [StructField("data", BinaryType())], fn)


WARP_COLUMNS = ("rotation_deg", "shift_rows", "shift_cols", "shear_deg", "zoom_rows", "zoom_cols")
_IDENTITY = {"rotation_deg": 0.0, "shift_rows": 0.0, "shift_cols": 0.0, "shear_deg": 0.0, "zoom_rows": 1.0, "zoom_cols": 1.0}


def warp_images(images: DataFrame) -> DataFrame:
    """Affine warp with bilinear sampling and edge repeat, then /255.

    Uses whichever of ``WARP_COLUMNS`` are present (others are identity);
    ``pixels`` replaces ``data``; the parameter columns are dropped."""
    present = [c for c in WARP_COLUMNS if c in images.columns]

    def fn(r):
        params = {k: (float(r[k]) if r[k] is not None else _IDENTITY[k]) for k in present}
        img = _image_of(r["data"], r["height"], r["width"])
        return (to_unit_floats(warp(img, affine_matrix(**params))),)

    keep = [c for c in images.columns if c not in ("data", *present)]
    return _map_images(images, keep, [StructField("pixels", ArrayType(FloatType()))], fn)


def augmentation_params(rows: DataFrame, seed: int = 42) -> DataFrame:
    """Independent uniform draws per (image_id, epoch): rotation, shifts
    (fractions of height and width), shear (degrees), zooms and flip."""
    e, i = F.col("epoch"), F.col("image_id")
    return (
        rows.withColumn("rotation_deg", uniform_between(-ROTATION_RANGE, ROTATION_RANGE, seed, e, i, "rotation"))
        .withColumn("shift_rows", uniform_between(-SHIFT_RANGE, SHIFT_RANGE, seed, e, i, "shift_rows") * F.col("height"))
        .withColumn("shift_cols", uniform_between(-SHIFT_RANGE, SHIFT_RANGE, seed, e, i, "shift_cols") * F.col("width"))
        .withColumn("shear_deg", uniform_between(-SHEAR_RANGE, SHEAR_RANGE, seed, e, i, "shear"))
        .withColumn("zoom_rows", uniform_between(1 - ZOOM_RANGE, 1 + ZOOM_RANGE, seed, e, i, "zoom_rows"))
        .withColumn("zoom_cols", uniform_between(1 - ZOOM_RANGE, 1 + ZOOM_RANGE, seed, e, i, "zoom_cols"))
        .withColumn("flip", uniform(seed, e, i, "flip") < F.lit(0.5))
    )


def augment_batch_images(images: DataFrame) -> DataFrame:
    """One fused pass: combined warp, optional mirror, then /255. Expects the
    warp columns and ``flip``; ``pixels`` replaces ``data``."""

    def fn(r):
        img = _image_of(r["data"], r["height"], r["width"])
        params = {k: float(r[k]) for k in WARP_COLUMNS}
        out = warp(img, affine_matrix(**params))
        if r["flip"]:
            out = mirror(out)
        return (to_unit_floats(out),)

    keep = [c for c in images.columns if c not in ("data", "flip", *WARP_COLUMNS)]
    return _map_images(images, keep, [StructField("pixels", ArrayType(FloatType()))], fn)
