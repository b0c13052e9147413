"""The image archive as a binary-file listing, and the two ways it is listed.

The archive holds one folder per class directly under its root; the folder name
is the label. Two listings are used:

* the *profiling* listing: files directly inside a class folder whose name ends
  with ``.png``, ``.jpg`` or ``.jpeg`` (case-sensitive);
* the *training* candidates: files at any depth below a class folder whose name
  ends, case ignored, with a decodable image extension.

All columns are built from ``path`` with built-in string functions, so a
listing never reads ``content`` unless a later step asks for it.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

POSITIVE_CLASS = "Parasitized"
NEGATIVE_CLASS = "Uninfected"
CLASS_LABELS = {POSITIVE_CLASS: 1, NEGATIVE_CLASS: 0}

# Extensions of the profiling listing, matched case-sensitively.
LISTING_EXTENSIONS = ("png", "jpg", "jpeg")
# Extensions the training scan accepts, matched with case ignored.
IMAGE_EXTENSIONS = ("png", "jpg", "jpeg", "bmp", "ppm", "tif", "tiff")


def archive_root(files: DataFrame, path_col: str = "path") -> str:
    """The folder that holds the class folders, ending with ``/``.

    It is what stands before the first class folder of a path, so one class folder
    is enough to find it. If no file lies in a class folder, it is the longest
    common folder of all paths; for an empty listing it is ``/``."""
    path = F.col(path_col)
    above = F.regexp_extract(path, rf"^(.*?/)(?:{POSITIVE_CLASS}|{NEGATIVE_CLASS})/", 1)
    found = F.when(above != "", F.struct(F.length(above).alias("size"), above.alias("root")))
    row = files.agg(F.min(found).alias("best"), F.min(path).alias("lo"), F.max(path).alias("hi")).first()
    if row["best"] is not None:
        return row["best"]["root"]
    # The common prefix of a set of strings is that of its smallest and largest.
    return os.path.commonprefix([row["lo"] or "", row["hi"] or ""]).rpartition("/")[0] + "/"


def _normalised_root(root: str) -> str:
    return root if root.endswith("/") else root + "/"


def relative_path(root: str, path_col: str = "path") -> Column:
    """Path below the root (``Parasitized/x.png``), or null outside the root."""
    root = _normalised_root(root)
    col = F.col(path_col)
    return F.when(col.startswith(F.lit(root)), F.substring(col, len(root) + 1, 1 << 30))


def with_archive_columns(files: DataFrame, root: str, path_col: str = "path") -> DataFrame:
    """Add ``rel`` (path below root), ``top`` (first folder), ``folder``
    (containing folder below root), ``name`` and ``depth`` (folders below the
    class folder's parent: 1 for files directly in a class folder)."""
    rel = relative_path(root, path_col)
    return (
        files.withColumn("rel", rel)
        .withColumn("name", F.substring_index(F.col("rel"), "/", -1))
        .withColumn("depth", F.size(F.split(F.col("rel"), "/")) - 1)
        .withColumn("top", F.when(F.col("depth") >= 1, F.substring_index(F.col("rel"), "/", 1)))
        .withColumn(
            "folder",
            F.when(
                F.col("depth") >= 1,
                F.expr("substring(rel, 1, length(rel) - length(name) - 1)"),
            ),
        )
    )


def label_of(class_col: Column) -> Column:
    """1 for the positive class folder, 0 for the negative one, else null."""
    return (
        F.when(class_col == F.lit(POSITIVE_CLASS), F.lit(1))
        .when(class_col == F.lit(NEGATIVE_CLASS), F.lit(0))
    )


def _ext_pattern(exts) -> str:
    return r"\.(" + "|".join(exts) + r")$"


def has_listing_extension(name_col: Column) -> Column:
    """Name ends with .png, .jpg or .jpeg, case-sensitive."""
    return name_col.rlike(_ext_pattern(LISTING_EXTENSIONS))


def has_image_extension(name_col: Column) -> Column:
    """Name ends with a decodable image extension, case ignored."""
    return F.lower(name_col).rlike(_ext_pattern(IMAGE_EXTENSIONS))


def class_folder_files(files: DataFrame, root: str) -> DataFrame:
    """Files directly inside one of the two class folders, any name:
    ``path, class_name, label`` plus the archive columns."""
    df = with_archive_columns(files, root)
    return (
        df.where((F.col("depth") == 1) & F.col("top").isin(POSITIVE_CLASS, NEGATIVE_CLASS))
        .withColumn("class_name", F.col("top"))
        .withColumn("label", label_of(F.col("top")))
    )


def listed_images(files: DataFrame, root: str) -> DataFrame:
    """The profiling listing: class-folder files with a case-sensitive
    .png/.jpg/.jpeg name. Empty, undecodable and copied files all stay."""
    return class_folder_files(files, root).where(has_listing_extension(F.col("name")))


def image_candidates(files: DataFrame, root: str) -> DataFrame:
    """Training candidates: files at any depth below a class folder with an
    image extension (case ignored). Adds ``image_id`` (path below the root)."""
    df = with_archive_columns(files, root)
    return (
        df.where(
            (F.col("depth") >= 1)
            & F.col("top").isin(POSITIVE_CLASS, NEGATIVE_CLASS)
            & has_image_extension(F.col("name"))
        )
        .withColumn("class_name", F.col("top"))
        .withColumn("label", label_of(F.col("top")))
        .withColumn("image_id", F.col("rel"))
    )


def percent_decoded(col: Column) -> Column:
    """Decode %XX escapes as UTF-8 bytes; a literal ``+`` stays ``+``.

    ``url_decode`` treats ``+`` as a space, so it is escaped first. A malformed
    escape leaves the value unchanged."""
    escaped = F.replace(col, F.lit("+"), F.lit("%2B"))
    return F.coalesce(F.try_url_decode(escaped), col)
