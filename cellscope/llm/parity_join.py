"""Links between texts whose word runs mostly agree, by parity sketches.

A set's sketch has one bit for every place of a very wide vector: each run flips the
bit at its hash. Two sketches therefore differ in at most as many bits as the sets
have runs that only one of them holds, and sets that link have few of those. A sketch
is cut into more blocks than linked sets can differ in, so most blocks of a link agree
entirely. A block is stored as the exclusive or of the places of its set bits.

The number of blocks depends on a set's size: sizes from 2^k to 2^(k+1) form a band,
and sets close enough to the next band to link into it are sketched for both. Blocks
that no other set has count against a set; one with too many of them has no link. Of the
others, each set keeps only as many as it takes to meet every partner, the rarest
first, which leaves out empty blocks and those of very common passages. Sets that meet
are compared in full, first with the most central set they meet, then, where that leaves
several components, block by block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellscope.llm.components import connected_components
from cellscope.llm.shingles import compared, links_across_parts, pack_texts, sets_of, shingle_sets
from cellscope.llm.wordscan import mix
from cellscope.sources.storage import pin, ship_library
from cellscope.sources.tables import read_table

SKETCH_SCHEMA = "doc_id long, n_shingles long, set_a long, set_b long, keys array<long>"


def most_apart(size, percent: int):
    """Most runs that only one of two linked sets holds, if the smaller has ``size``."""
    return size * (100 - percent) // percent


def _band_copies(sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(set, band) pairs: each set in the band of its size, and also in the next if a
    partner can lie there. Sets that link only with equal ones are left out."""
    able = np.flatnonzero(most_apart(sizes, percent) > 0)
    band = np.frexp(sizes[able].astype(np.float64))[1] - 1
    upper = 100 * sizes[able] >= percent * (np.int64(1) << (band + 1))
    return np.concatenate([able, able[upper]]), np.concatenate([band, band[upper] + 1])


def _blocks(band: np.ndarray, percent: int) -> np.ndarray:
    """Blocks of a band: a quarter more than its sets can differ in, and two."""
    apart = (np.int64(4) << band) * (100 - percent) // (100 + percent)
    return apart + apart // 4 + 2


def _sketch(width: int, percent: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, shingles, starts in shingle_sets(batch.column(1), width):
                sizes = np.diff(starts)
                held, band = _band_copies(sizes, percent)
                order = np.lexsort((band, held))
                held, band = held[order], band[order]
                blocks = _blocks(band, percent)
                ends = np.cumsum(blocks)
                words = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint64)
                places = mix(shingles + np.uint64(29))
                for level in np.unique(band):
                    mine = np.flatnonzero(band == level)
                    n = sizes[held[mine]]
                    inner = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                    of = np.repeat(starts[held[mine]], n) + inner
                    count = np.uint64(blocks[mine[0]])
                    block = (mix(places[of] + np.uint64(level)) % count).astype(np.int64)
                    np.bitwise_xor.at(words, np.repeat(ends[mine] - blocks[mine], n) + block, places[of])
                # A key names band, block and bits; its last six bits are the band.
                number = np.arange(len(words)) - np.repeat(ends - blocks, blocks)
                named = (np.repeat(band, blocks).astype(np.uint64) << np.uint64(40)) + number.astype(np.uint64)
                keys = mix(words + mix(named + np.uint64(31))) & ~np.uint64(63) | np.repeat(band, blocks).astype(np.uint64)
                sums = [
                    np.diff(np.append(np.uint64(0), np.cumsum(mix(shingles + np.uint64(salt))))[starts]).view(np.int64)
                    for salt in (11, 13)
                ]
                first = np.append(0, ends)[np.searchsorted(held, np.arange(len(sizes) + 1))].astype(np.int32)
                yield pa.record_batch(
                    [
                        batch.column(0).slice(rows.start, rows.stop - rows.start),
                        pa.array(sizes.astype(np.int64)),
                        *map(pa.array, sums),
                        pa.ListArray.from_arrays(pa.array(first), pa.array(keys.view(np.int64))),
                    ],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "keys"],
                )

    return scan


def _meeting_blocks(first: DataFrame, percent: int) -> DataFrame:
    """``class_id, n_shingles, key, times``: the blocks by which each set meets every set
    that it can link with."""
    # Nearly all blocks are alone, so they travel once and without anything but their set.
    entries = first.select("class_id", F.explode("keys").alias("key"))
    band = F.col("key").bitwiseAND(63)
    sizes = first.select("class_id", "n_shingles")
    apart = F.floor(F.pow(F.lit(2.0), F.col("band") + 2) * (100 - percent) / (100 + percent))
    blocks = apart + F.floor(apart / 4) + 2
    agree = blocks - F.floor(F.col("n_shingles") * (100 - percent) / percent)
    # The second pass counts only the sets that the first one left.
    for _ in range(2):
        met = (
            entries.withColumn("times", F.count(F.lit(1)).over(Window.partitionBy("key")))
            .where("times > 1")
            .groupBy("class_id", band.alias("band"))
            .agg(F.array_sort(F.collect_list(F.struct("times", "key"))).alias("met"))
            .join(sizes, "class_id")
            .withColumn("spare", (F.size("met") - agree).cast("int"))
        )
        met = pin(met.where("spare >= 0"))
        entries = met.select("class_id", F.explode("met.key").alias("key"))
    return met.select("class_id", "n_shingles", F.inline(F.slice("met", F.lit(1), F.col("spare") + 1)))


def similar_texts(docs: DataFrame, percent: int = 90, width: int = 3) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row of ``docs`` (``doc_id, text``).

    Rows link when the intersection of their sets is at least ``percent`` hundredths of
    their union; ``component_id`` is the smallest ``doc_id`` that links reach. A text with
    fewer than ``width`` words counts as one run; a null or empty text links with nothing.
    Rows that share a ``doc_id`` count as linked; rows without one have a null component.
    ``doc_id`` holds whole numbers. Other columns are ignored."""
    ship_library(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = pin(texts.mapInArrow(_sketch(width, percent), SKETCH_SCHEMA))
    key = ["set_a", "set_b", "n_shingles"]
    # Equal sets form one class, compared once.
    named = sketches.where("n_shingles > 0 and doc_id is not null")
    classes = named.groupBy(*key).agg(F.min("doc_id").alias("class_id"))
    first = named.join(classes, named["doc_id"] == classes["class_id"], "left_semi").withColumnRenamed("doc_id", "class_id")

    members = _meeting_blocks(first, percent)
    met = members.groupBy("class_id").agg(F.sum("times").alias("meets"))
    members = pin(members.join(met, "class_id"))
    packed = texts.mapInArrow(pack_texts, "doc_id long, text binary")
    sets = pin(
        packed.join(met, packed["doc_id"] == met["class_id"], "left_semi").mapInArrow(
            sets_of(width), "class_id long, shingles array<long>"
        )
    )
    # Whoever meets most others lies nearest to the middle of its group.
    centres = members.groupBy("key").agg(F.max(F.struct("meets", "class_id")).alias("c"))
    placed = members.join(centres, "key").select("key", "class_id", "n_shingles", F.col("c.class_id").alias("centre"))
    placed = pin(placed)
    to_centre = placed.where("class_id <> centre").select(F.col("class_id").alias("a"), F.col("centre").alias("b"))
    linked = 100 * F.col("both") >= percent * F.col("all")
    links = pin(compared(to_centre, sets).where(linked).select("a", "b"))

    parts = connected_components(links)
    parted = placed.join(parts, placed["class_id"] == parts["node"], "left").select(
        "key", "class_id", "n_shingles", "centre", F.coalesce("component", "class_id").alias("part")
    )
    split = parted.groupBy("key").agg(F.min("part").alias("x"), F.max("part").alias("y")).where("x <> y").select("key")
    parted = pin(parted.join(split, "key"))
    parts = connected_components(links.union(links_across_parts(parted, sets, percent)))

    named_parts = classes.join(parts, classes["class_id"] == parts["node"], "left").select(
        *key, F.coalesce("component", "class_id").alias("component_id")
    )
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return (
        sketches.drop("keys").join(named_parts, key, "left").select("doc_id", "n_shingles", component.alias("component_id"))
    )


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of every document whose three-word runs agree to nine tenths."""
    return similar_texts(read_table(spark, tables_dir, "documents"))
