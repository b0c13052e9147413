"""Structured Streaming jobs: ingest and score image files as they arrive, and
monitor training logs as epochs are written.

Each stream keeps its progress in a checkpoint location in the shared folder.
Sinks are written with ``foreachBatch`` into one folder per micro-batch id,
overwritten on replay, so a restarted query that re-runs its last batch
replaces that batch's output instead of adding to it: every input row lands
exactly once however often the stream stops.

The jobs read a table folder as a file stream (new Parquet files in the
binary-file or training-log layout are picked up as they land) with the
``availableNow`` trigger, so a run processes everything present and stops.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from cellscope.operators import images as im
from cellscope.operators import model as md
from cellscope.operators.registry import latest_runs
from cellscope.sources.archive import archive_root
from cellscope.sources.storage import scratch_path, ship_library
from cellscope.sources.tables import model_weights, table_path, training_runs

PATIENCE = 5


def file_stream(spark: SparkSession, tables_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """One table of a tables folder read as a stream of Parquet files.

    A table that is a folder is streamed from there; one that is a single file is
    picked up, with later files named like it, from the tables folder.
    ``max_files`` limits the files of a micro-batch; by default it takes all."""
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    if place.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(place).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}*.parquet").parquet(tables_dir)


def _batch_writer(output: str, transform, partition_by=None):
    """foreachBatch function writing ``transform(batch)`` to
    ``output/batch=<id>`` (overwritten on replay)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch)
        writer = out.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{output}/batch={batch_id}")

    return write


def _run_available(stream: DataFrame, writer, checkpoint: str, mode: str = "append") -> None:
    query = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(writer)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _read_batches(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.option("basePath", output).parquet(f"{output}/batch=*")


# ------------------------------------------------------------------ ingest
def start_image_ingest(files_stream: DataFrame, root: str, output: str, checkpoint: str) -> None:
    """Decode arriving archive files; decodable images go to
    ``output/images``, empty and undecodable ones to ``output/quarantine``."""
    ship_library(files_stream.sparkSession)

    def transform(batch: DataFrame) -> DataFrame:
        return im.decoded_candidates(batch, root).select(
            "image_id", "class_name", F.col("label").cast("int").alias("label"), "height", "width", "data",
            F.col("modificationTime").alias("modification_time"), "path", "reason", "length",
        )

    def write(batch: DataFrame, batch_id: int) -> None:
        decoded = transform(batch).persist()
        try:
            decoded.where(F.col("reason").isNull()).drop("reason", "length", "path").write.mode(
                "overwrite"
            ).parquet(f"{output}/images/batch={batch_id}")
            decoded.where(F.col("reason").isNotNull()).select(
                "path", "reason", "length", "modification_time"
            ).write.mode("overwrite").parquet(f"{output}/quarantine/batch={batch_id}")
        finally:
            decoded.unpersist()

    _run_available(files_stream, write, checkpoint)


def stream_ingest_cell_images(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    root = archive_root(spark.read.parquet(table_path(tables_dir, "cell_images")).select("path"))
    output = output or scratch_path(spark, "stream-ingest")
    checkpoint = f"{output}/_checkpoint"
    start_image_ingest(file_stream(spark, tables_dir, "cell_images"), root, output, checkpoint)
    return _read_batches(spark, f"{output}/images").select(*im_columns())


def im_columns():
    return ("image_id", "class_name", "label", "height", "width", "data", "modification_time")


# ------------------------------------------------------------------ scoring
def start_image_scoring(
    files_stream: DataFrame, root: str, weights: dict, image_size: int, run_id: str, epoch: int,
    output: str, checkpoint: str,
) -> None:
    """Score arriving files with a fixed checkpoint: scores, with run, epoch and
    time, go to ``output/scores``, empty and undecodable files to
    ``output/quarantine``."""
    ship_library(files_stream.sparkSession)

    def write(batch: DataFrame, batch_id: int) -> None:
        decoded = im.decoded_candidates(batch, root).persist()
        try:
            scored = md.score_images(decoded.where("reason is null"), weights, image_size).withColumns(
                {"run_id": F.lit(run_id), "epoch": F.lit(int(epoch)), "scored_at": F.current_timestamp()}
            )
            scored.write.mode("overwrite").parquet(f"{output}/scores/batch={batch_id}")
            decoded.where("reason is not null").select(
                "path", "reason", "length", F.col("modificationTime").alias("modification_time")
            ).write.mode("overwrite").parquet(f"{output}/quarantine/batch={batch_id}")
        finally:
            decoded.unpersist()

    _run_available(files_stream, write, checkpoint)


def stream_score_cell_images(
    spark: SparkSession, tables_dir: str, run_id: str = "run-20240318-071502-prod", epoch: int = 10,
    output: str | None = None,
) -> DataFrame:
    latest = latest_runs(training_runs(spark, tables_dir))
    weights, config = md.load_checkpoint(model_weights(spark, tables_dir), latest, run_id, epoch)
    root = archive_root(spark.read.parquet(table_path(tables_dir, "cell_images")).select("path"))
    output = output or scratch_path(spark, "stream-scores")
    start_image_scoring(
        file_stream(spark, tables_dir, "cell_images"), root, weights, int(config["image_size"]),
        run_id, epoch, output, f"{output}/_checkpoint",
    )
    return _read_batches(spark, f"{output}/scores").select("image_id", "label", "score")


# ------------------------------------------------------------------ run monitor
MONITOR_SCHEMA = StructType(
    [
        StructField("run_id", StringType()),
        StructField("last_epoch", IntegerType()),
        StructField("best_epoch", IntegerType()),
        StructField("best_val_loss", DoubleType()),
        StructField("misses", LongType()),
        StructField("should_stop", BooleanType()),
        StructField("version", LongType()),
    ]
)
MONITOR_STATE = StructType([StructField("epochs", StringType()), StructField("version", LongType())])


def replay_monitor(epochs: dict[int, tuple[int, float | None]]) -> tuple:
    """Early-stopping view of one run's cleaned epochs {epoch: (logged_at, val_loss)}."""
    best = best_epoch = None
    misses = 0
    run = 0
    stop = False
    for epoch in sorted(epochs):
        v = epochs[epoch][1]
        if v is None:
            continue
        if v == v and (best is None or v < best):
            best, best_epoch, run = v, epoch, 0
        else:
            run += 1
            if run >= PATIENCE:
                stop = True
    if best_epoch is None:
        misses = sum(1 for e in epochs if epochs[e][1] is not None)
    else:
        misses = sum(1 for e in epochs if e > best_epoch and epochs[e][1] is not None)
    return (max(epochs) if epochs else None), best_epoch, best, misses, stop


def _monitor_update(key, frames, state):
    """applyInPandasWithState function: merge arriving rows into the run's
    epochs (latest logged_at wins) and emit its current row."""
    (run_id,) = key
    if state.exists:
        stored, version = state.get
        epochs = {int(k): tuple(v) for k, v in json.loads(stored).items()}
    else:
        epochs, version = {}, 0
    for pdf in frames:
        for epoch, logged, loss, missing in zip(pdf["epoch"], pdf["logged_micros"], pdf["val_loss"], pdf["loss_null"]):
            value = None if bool(missing) else float(loss)
            old = epochs.get(int(epoch))
            if old is None or int(logged) >= old[0]:
                epochs[int(epoch)] = (int(logged), value)
    version += 1
    state.update((json.dumps({str(k): list(v) for k, v in epochs.items()}), version))
    last, best_epoch, best, misses, stop = replay_monitor(epochs)
    yield pd.DataFrame(
        [{
            "run_id": run_id, "last_epoch": last, "best_epoch": best_epoch, "best_val_loss": best,
            "misses": misses, "should_stop": stop, "version": version,
        }]
    )


def start_run_monitor(history_stream: DataFrame, output: str, checkpoint: str) -> None:
    """Keep per-run early-stopping state as training logs stream in; each
    micro-batch writes the updated rows of the runs it touched."""
    ship_library(history_stream.sparkSession)
    rows = history_stream.select(
        "run_id", "epoch", F.unix_micros("logged_at").alias("logged_micros"), "val_loss",
        F.col("val_loss").isNull().alias("loss_null"),
    )
    # Arrow turns a null double into NaN in pandas; the flag keeps null apart.
    updates = rows.groupBy("run_id").applyInPandasWithState(
        _monitor_update, MONITOR_SCHEMA, MONITOR_STATE, "update", GroupStateTimeout.NoTimeout
    )
    _run_available(updates, _batch_writer(output, lambda b: b), checkpoint, mode="update")


def monitor_training_runs(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Final per-run rows: the newest version written for each run."""
    output = output or scratch_path(spark, "run-monitor")
    start_run_monitor(file_stream(spark, tables_dir, "training_history"), output, f"{output}/_checkpoint")
    written = _read_batches(spark, output)
    return (
        written.groupBy("run_id")
        .agg(F.max_by(F.struct(*[c for c in MONITOR_SCHEMA.names if c != "run_id"]), "version").alias("r"))
        .select(
            "run_id", "r.last_epoch", "r.best_epoch", "r.best_val_loss", F.col("r.misses").cast("bigint").alias("misses"),
            "r.should_stop",
        )
    )
