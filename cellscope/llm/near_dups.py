"""Near-duplicate documents by circulant MinHash.

A document's set holds its distinct runs of ``width`` words. Two permutations
make a whole signature: the first scatters the set over a fixed universe, the
second, shifted by one place per coordinate, ranks it. Signatures are cut into
bands; documents that agree on a band are candidates, and every link is
confirmed on the full sets.

Documents with equal sets form one class and are compared once. Within a band's
group nobody lists all pairs. All are compared with the group's centre first,
the class that meets most others. Groups that this leaves in several components
are compared in blocks of bounded size, by matrix products; only links between
different components leave a task. Classes whose own runs, those that no other
candidate has, rule out any link take no part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.llm.components import connected_components
from cellscope.llm.shingles import compared, links_across_parts, sets_of, shingle_sets
from cellscope.llm.wordscan import mix
from cellscope.sources.storage import pin, ship_library
from cellscope.sources.tables import read_table

SHINGLE_WORDS = 5
BANDS, BAND_ROWS = 24, 5
UNIVERSE = 1 << 20


def _signatures(shingles: np.ndarray, starts: np.ndarray, ranks: np.ndarray, length: int) -> np.ndarray:
    """One row of ``length`` minima per text. Row p of the sliding view holds the
    ranks that place p gets under each shift of the second permutation."""
    shifted = np.lib.stride_tricks.sliding_window_view(ranks, length)
    place = (mix(shingles + np.uint64(7)) & np.uint64(UNIVERSE - 1)).astype(np.int64)
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    out = np.full((len(starts) - 1, length), np.iinfo(np.int32).max, np.int32)
    for at in range(0, len(place), 16384):
        part = text[at : at + 16384]
        cuts = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
        least = np.minimum.reduceat(shifted[place[at : at + 16384]], cuts, axis=0)
        out[part[cuts]] = np.minimum(out[part[cuts]], least)
    return out


def _sketch(width: int, bands: int, band_rows: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = np.random.default_rng(5).permutation(UNIVERSE).astype(np.int32)
        ranks = np.concatenate([ranks, ranks[: bands * band_rows]])
        odd = (np.arange(1, band_rows + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
        for batch in batches:
            for rows, shingles, starts in shingle_sets(batch.column(1), width):
                sizes = np.diff(starts)
                minima = _signatures(shingles, starts, ranks, bands * band_rows)
                parts = minima.astype(np.uint64).reshape(len(sizes), bands, band_rows)
                keys = mix((mix(parts + np.uint64(1)) * odd).sum(axis=2) + np.arange(bands, dtype=np.uint64))
                keys = keys[sizes > 0].view(np.int64)
                ends = np.cumsum(np.append(0, np.where(sizes > 0, bands, 0))).astype(np.int32)
                sums = [
                    np.diff(np.append(np.uint64(0), np.cumsum(mix(shingles + np.uint64(salt))))[starts]).view(np.int64)
                    for salt in (11, 13)
                ]
                yield pa.record_batch(
                    [
                        batch.column(0).slice(rows.start, rows.stop - rows.start),
                        pa.array(sizes.astype(np.int64)),
                        *map(pa.array, sums),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.reshape(-1))),
                    ],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "bands"],
                )

    return scan


def near_duplicates(
    docs: DataFrame, percent: int = 80, width: int = SHINGLE_WORDS, bands: int = BANDS, band_rows: int = BAND_ROWS
) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for each row of ``docs``.

    Documents are linked when their sets' intersection is at least ``percent``
    hundredths of their union; ``component_id`` is the smallest ``doc_id`` that
    links reach and ``kept`` marks that document. Case of A-Z is ignored. A text
    with fewer than ``width`` words counts as one run; a null or empty text links
    with nothing and is kept. Rows that share a ``doc_id`` count as linked; rows
    without one keep a null component and are kept."""
    ship_library(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = pin(
        texts.mapInArrow(
            _sketch(width, bands, band_rows), "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"
        )
    )
    key = ["set_a", "set_b", "n_shingles"]
    named = sketches.where("n_shingles > 0 and doc_id is not null")
    classes = named.groupBy(*key).agg(F.min("doc_id").alias("class_id"))
    first = named.join(classes, key).where("doc_id = class_id")
    grouped = first.select("class_id", "n_shingles", F.explode("bands").alias("band"))
    shared = grouped.groupBy("band").agg(F.min("class_id").alias("x"), F.max("class_id").alias("y")).where("x <> y")
    members = pin(grouped.join(shared.select("band"), "band"))
    active = members.select("class_id").distinct()

    sets = pin(
        texts.join(active, texts["doc_id"] == active["class_id"], "left_semi").mapInArrow(
            sets_of(width), "class_id long, shingles array<long>"
        )
    )
    alone = (
        sets.select("class_id", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.count(F.lit(1)).alias("n"), F.min("class_id").alias("class_id"))
        .where("n = 1")
        .groupBy("class_id")
        .agg(F.count(F.lit(1)).alias("own"))
    )
    members = members.join(alone, "class_id", "left").fillna(0, ["own"])
    # Whoever meets most others over all bands lies nearest to the middle of its group.
    meets = members.join(members.groupBy("band").agg(F.count(F.lit(1)).alias("n")), "band")
    members = members.join(meets.groupBy("class_id").agg(F.sum("n").alias("meets")), "class_id")
    centre = members.groupBy("band").agg(
        F.max(F.struct("meets", "class_id")).alias("c"), F.min("own").alias("least_own")
    )
    bounded = pin(
        members.join(centre, "band").where(
            100 * (F.col("n_shingles") - F.col("own")) >= percent * (F.col("n_shingles") + F.col("least_own"))
        )
    )
    to_centre = bounded.where(F.col("class_id") != F.col("c.class_id")).select(
        F.col("class_id").alias("a"), F.col("c.class_id").alias("b")
    )
    near_centre = pin(compared(to_centre, sets))
    linked = 100 * F.col("both") >= percent * F.col("all")
    links = near_centre.where(linked).select("a", "b")

    parts = connected_components(links)
    placed = bounded.join(parts, bounded["class_id"] == parts["node"], "left").select(
        "band", "class_id", "n_shingles", F.col("c.class_id").alias("centre"), F.coalesce("component", "class_id").alias("part")
    )
    split = placed.groupBy("band").agg(F.min("part").alias("x"), F.max("part").alias("y")).where("x <> y").select("band")
    placed = pin(placed.join(split, "band"))
    parts = connected_components(links.union(links_across_parts(placed, sets, percent)))

    named_parts = classes.join(parts, classes["class_id"] == parts["node"], "left").select(
        *key, F.coalesce("component", "class_id").alias("component_id")
    )
    found = sketches.drop("bands").join(named_parts, key, "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document at a similarity of 0.85."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), percent=85)
