"""Readers for the project's tables.

Each table is Parquet; callers pass the folder holding them. Readers return the
table as stored and leave projection to the operators, so Catalyst prunes the
scan to the columns a job uses (``content`` is only read by jobs that decode or
hash image bytes).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("cell_images", "image_scores", "training_history", "training_runs", "model_weights")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table from ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def cell_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Binary-file listing of the archive: path, modificationTime, length, content."""
    return read_table(spark, tables_dir, "cell_images")


def image_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "image_scores")


def training_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "training_history")


def training_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "training_runs")


def model_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "model_weights")


def stopped_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Configuration and finished epochs of training runs that wait to be resumed."""
    return read_table(spark, tables_dir, "stopped_runs")


def stopped_checkpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved tensors of the stopped runs, with their optimiser moments."""
    return read_table(spark, tables_dir, "stopped_checkpoints")


def partner_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files sent by partner sites in their own formats: path, site, diagnosis, content."""
    return read_table(spark, tables_dir, "partner_images")
