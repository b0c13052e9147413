"""Dataset jobs over the archive table: listings, counts, weights, splits.

Each job takes a SparkSession and the folder holding the tables, reads the
archive listing (``path`` and ``length`` only; ``content`` is pruned from the
scan) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.operators import dataset as ds
from cellscope.sources.archive import archive_root
from cellscope.sources.tables import cell_images


def _listing(spark: SparkSession, tables_dir: str):
    files = cell_images(spark, tables_dir).select("path", "length", "modificationTime")
    return files, archive_root(files)


def scan_image_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    files, root = _listing(spark, tables_dir)
    return ds.scan_image_files(files, root)


def filter_image_extensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    files, root = _listing(spark, tables_dir)
    return ds.filter_image_extensions(files, root)


def labelled_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    files, root = _listing(spark, tables_dir)
    return ds.labelled_manifest(files, root)


def union_labelled_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    files, root = _listing(spark, tables_dir)
    return ds.union_labelled_sources(files, root)


def filter_by_label(spark: SparkSession, tables_dir: str, k: int = 1) -> DataFrame:
    files, root = _listing(spark, tables_dir)
    return ds.filter_by_label(files, root, k)


def dataset_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    files, root = _listing(spark, tables_dir)
    return ds.dataset_count(files, root)


def class_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    files, root = _listing(spark, tables_dir)
    return ds.class_distribution(files, root)


def class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    files, root = _listing(spark, tables_dir)
    return ds.class_weights(files, root)


def class_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    files, root = _listing(spark, tables_dir)
    return ds.class_index(files, root)


def stratified_split(spark: SparkSession, tables_dir: str, fraction: float = 0.2) -> DataFrame:
    files, root = _listing(spark, tables_dir)
    return ds.stratified_split(files, root, fraction)


def split_summary(
    spark: SparkSession, tables_dir: str, fraction: float = 0.2, batch_size: int = 32
) -> DataFrame:
    files, root = _listing(spark, tables_dir)
    return ds.split_summary(ds.split_candidates(files, root, fraction), batch_size)


def attach_class_weights(spark: SparkSession, tables_dir: str, fraction: float = 0.2) -> DataFrame:
    files, root = _listing(spark, tables_dir)
    return ds.attach_class_weights(files, root, fraction)


def shuffled_batches(
    spark: SparkSession, tables_dir: str, epochs: int = 25, batch_size: int = 32, seed: int = 42
) -> DataFrame:
    files, root = _listing(spark, tables_dir)
    return ds.shuffled_batches(ds.split_candidates(files, root), epochs, batch_size, seed)


def profile_cell_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole profiling job: list the two class folders one level deep, keep
    names by case-sensitive extension, label by folder, count each class and
    derive balanced class weights. One row per class present."""
    files, root = _listing(spark, tables_dir)
    return ds.class_profile(files, root).select(
        "class_name", "label", F.col("n_files").cast("bigint"), "class_weight"
    )


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the tables registered as views under their names;
# the tests compare the jobs above with them.
ARCHIVE_FILES_SQL = """
WITH root AS (
  SELECT regexp_extract(min(path), '^(.*/)(Parasitized|Uninfected)/', 1) AS r
  FROM cell_images WHERE regexp_matches(path, '/(Parasitized|Uninfected)/')
), f AS (
  SELECT c.path, c.length, substr(c.path, length(root.r) + 1) AS rel
  FROM cell_images c, root WHERE starts_with(c.path, root.r)
)
SELECT path, length, rel,
       split_part(rel, '/', 1) AS top,
       regexp_extract(rel, '[^/]*$') AS name,
       regexp_replace(rel, '/[^/]*$', '') AS folder,
       length(rel) - length(replace(rel, '/', '')) AS depth
FROM f
"""

LISTED_SQL = f"""
SELECT *, CASE top WHEN 'Parasitized' THEN 1 ELSE 0 END AS label FROM ({ARCHIVE_FILES_SQL})
WHERE depth = 1 AND top IN ('Parasitized', 'Uninfected') AND regexp_matches(name, '\\.(png|jpg|jpeg)$')
"""

CANDIDATES_SQL = f"""
SELECT *, CASE top WHEN 'Parasitized' THEN 1 ELSE 0 END AS label FROM ({ARCHIVE_FILES_SQL})
WHERE depth >= 1 AND top IN ('Parasitized', 'Uninfected')
  AND regexp_matches(lower(name), '\\.(png|jpg|jpeg|bmp|ppm|tif|tiff)$')
"""

DATASET_COUNT_SQL = f"SELECT count(*)::BIGINT AS n FROM ({LISTED_SQL})"

CLASS_DISTRIBUTION_SQL = f"SELECT label::BIGINT AS label, count(*)::BIGINT AS n FROM ({LISTED_SQL}) GROUP BY label"

CLASS_WEIGHTS_SQL = f"""
SELECT label::BIGINT AS label, n::BIGINT AS n, (sum(n) OVER ())::DOUBLE / (2.0 * n) AS weight
FROM (SELECT label, count(*) AS n FROM ({LISTED_SQL}) GROUP BY label)
"""

LABELLED_MANIFEST_SQL = f"SELECT path AS image_path, label::BIGINT AS label FROM ({LISTED_SQL})"

FILTER_BY_LABEL_SQL = f"SELECT path AS image_path, label::BIGINT AS label FROM ({LISTED_SQL}) WHERE label = 1"

SCAN_IMAGE_FILES_SQL = f"""
SELECT path, top AS class_name, length FROM ({ARCHIVE_FILES_SQL})
WHERE depth = 1 AND top IN ('Parasitized', 'Uninfected')
"""

FILTER_IMAGE_EXTENSIONS_SQL = f"SELECT path, top AS class_name FROM ({LISTED_SQL})"

CLASS_INDEX_SQL = f"""
SELECT top AS class_name, (row_number() OVER (ORDER BY encode(top)) - 1)::INTEGER AS class_index
FROM (SELECT DISTINCT top FROM ({ARCHIVE_FILES_SQL})
      WHERE depth >= 1 AND regexp_matches(lower(name), '\\.(png|jpg|jpeg|bmp|ppm|tif|tiff)$'))
"""

SPLIT_SQL = f"""
SELECT rel AS image_id, label::INTEGER AS label, n_class,
       CASE WHEN rn < floor(0.2 * n_class) THEN 'validation' ELSE 'training' END AS split,
       (sum_n / (2.0 * n_class)) AS weight
FROM (
  SELECT *, row_number() OVER (PARTITION BY label ORDER BY encode(folder), encode(name)) - 1 AS rn,
         count(*) OVER (PARTITION BY label) AS n_class, count(*) OVER () AS sum_n
  FROM ({CANDIDATES_SQL})
)
"""

STRATIFIED_SPLIT_SQL = f"SELECT image_id, label, split FROM ({SPLIT_SQL})"

SPLIT_SUMMARY_SQL = f"""
SELECT s.split, coalesce(n, 0)::BIGINT AS n, coalesce(n_positive, 0)::BIGINT AS n_positive,
       ceil(coalesce(n, 0) / 32.0)::BIGINT AS steps
FROM (VALUES ('training'), ('validation')) s(split)
LEFT JOIN (SELECT split, count(*) AS n, sum(label) AS n_positive FROM ({SPLIT_SQL}) GROUP BY split) c
  ON c.split = s.split
"""

ATTACH_CLASS_WEIGHTS_SQL = f"SELECT image_id, label, weight FROM ({SPLIT_SQL}) WHERE split = 'training'"

PROFILE_CELL_DATASET_SQL = f"""
SELECT top AS class_name, label::INTEGER AS label, n::BIGINT AS n_files,
       (sum(n) OVER ())::DOUBLE / (2.0 * n) AS class_weight
FROM (SELECT top, label, count(*) AS n FROM ({LISTED_SQL}) GROUP BY top, label)
"""
