"""Sets of word runs (shingles) of whole texts, and links between such sets.

A text's set holds its distinct runs of ``width`` words, A-Z in lower case; a text
with fewer words counts as one run. Runs are 52-bit hashes.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.llm.components import connected_components
from cellscope.llm.wordscan import scan_words, text_blocks, window_hashes

#: Most sets and shingles of a block on average, and shingles in a step, of the comparison in blocks.
BLOCK_SETS, BLOCK_SHINGLES, MATRIX_COLUMNS = 512, 1 << 20, 4096
_ID_BITS = np.uint64(12)


def _distinct_shingles(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct 52-bit shingle hashes of each text, sorted, and where texts start."""
    words = scan_words(data, offsets, fold_case=True)
    counts = np.diff(words.text_start)
    text = np.repeat(np.arange(len(counts)), counts)
    hashes = np.zeros(len(text), np.uint64)
    full = window_hashes(words.hashes, width)
    hashes[: len(full)] = full
    keep = np.arange(len(text)) + width <= words.text_start[1:][text]
    for i in np.flatnonzero((counts > 0) & (counts < width)):
        start, end = words.text_start[i], words.text_start[i + 1]
        hashes[start] = window_hashes(words.hashes[start:end], int(counts[i]))[0]
        keep[start] = True
    # Texts of a block fit the id bits; see the cut in shingle_sets.
    keyed = np.sort((text[keep].astype(np.uint64) << np.uint64(52)) | (hashes[keep] >> _ID_BITS))
    if len(keyed):
        keyed = keyed[np.append(True, keyed[1:] != keyed[:-1])]
    starts = np.searchsorted(keyed, np.arange(len(counts) + 1, dtype=np.uint64) << np.uint64(52))
    return keyed & np.uint64((1 << 52) - 1), starts


def shingle_sets(texts: pa.Array, width: int) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Blocks of whole texts: their rows, the shingles of all, and where each text's start."""
    most = 1 << int(_ID_BITS)
    for first in range(0, len(texts), most - 1):
        part = texts.slice(first, most - 1)
        for rows, data, offsets in text_blocks(part):
            yield slice(rows.start + first, rows.stop + first), *_distinct_shingles(data, offsets, width)


def pack_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of (id, text) with compressed texts, to shuffle whole texts in less space."""
    for batch in batches:
        texts = [None if t is None else zlib.compress(t.encode(), 1) for t in batch.column(1).to_pylist()]
        yield batch.set_column(1, "text", pa.array(texts, pa.binary()))


def _unpacked(texts: pa.Array) -> pa.Array:
    if pa.types.is_binary(texts.type):
        return pa.array([None if t is None else zlib.decompress(t) for t in texts.to_pylist()], pa.large_string())
    return texts


def sets_of(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Arrow function from rows of (id, text) to rows of (class_id, shingles). Texts may
    be packed by ``pack_texts``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, shingles, starts in shingle_sets(_unpacked(batch.column(1)), width):
                yield pa.record_batch(
                    [
                        batch.column(0).slice(rows.start, rows.stop - rows.start),
                        pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(shingles.view(np.int64))),
                    ],
                    names=["class_id", "shingles"],
                )

    return scan


def compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs ``a, b`` with the sizes of the intersection (``both``) and union
    (``all``) of their full sets."""
    left = sets.select(F.col("class_id").alias("a"), F.col("shingles").alias("set_a"))
    right = sets.select(F.col("class_id").alias("b"), F.col("shingles").alias("set_b"))
    shared = F.size(F.array_intersect("set_a", "set_b"))
    joined = pairs.select("a", "b").distinct().join(left, "a").join(right, "b")
    sized = joined.select("a", "b", shared.alias("both"), (F.size("set_a") + F.size("set_b")).alias("total"))
    return sized.select("a", "b", "both", (F.col("total") - F.col("both")).alias("all"))


def _links_between(percent: int):
    """Links between different parts among the sets of two blocks, one for each pair of
    parts, from products of their 0/1 matrices over the shingles that at least two hold."""

    def compare(table: pa.Table) -> pa.Table:
        ids, parts = table["class_id"].to_numpy(), table["part"].to_numpy()
        lists = table["shingles"].combine_chunks()
        sizes = lists.value_lengths().to_numpy()
        row = np.repeat(np.arange(len(ids)), sizes)
        _, column, times = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
        column = np.where(times > 1, np.cumsum(times > 1) - 1, -1)[column]
        order = np.argsort(column, kind="stable")[np.count_nonzero(column < 0) :]
        row, column = row[order], column[order]
        shared = np.zeros((len(ids), len(ids)), np.float32)
        for first in range(0, int(column[-1]) + 1 if len(column) else 0, MATRIX_COLUMNS):
            low, high = np.searchsorted(column, (first, first + MATRIX_COLUMNS))
            held = np.zeros((len(ids), MATRIX_COLUMNS), np.float32)
            held[row[low:high], column[low:high] - first] = 1
            shared += held @ held.T
        linked = 100 * shared >= percent * (sizes[:, None] + sizes - shared)
        a, b = np.nonzero(linked & (parts[:, None] > parts))
        _, first_of = np.unique(np.stack([parts[a], parts[b]]), axis=1, return_index=True)
        return pa.table({"a": ids[a[first_of]], "b": ids[b[first_of]]})

    return compare


def links_across_parts(placed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links that join different parts among classes that meet at a common centre.

    ``placed`` holds ``class_id, n_shingles, centre, part``. All classes that centres
    connect are compared in pairs of blocks of bounded size. Only links leave a task."""
    groups = connected_components(placed.select(F.col("class_id").alias("a"), F.col("centre").alias("b")))
    members = (
        placed.groupBy("class_id")
        .agg(F.min("part").alias("part"), F.max("n_shingles").alias("n_shingles"))
        .join(groups, F.col("class_id") == F.col("node"))
    )
    needed = F.greatest(F.count(F.lit(1)) / BLOCK_SETS, F.sum("n_shingles") / BLOCK_SHINGLES)
    sizes = members.groupBy("component").agg(F.ceil(needed).alias("blocks"))
    dealt = (
        members.join(sizes, "component")
        .withColumn("own_block", F.pmod(F.xxhash64("class_id"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select("component", F.least("own_block", "other").alias("i"), F.greatest("own_block", "other").alias("j"), "class_id", "part")
    )
    return dealt.join(sets, "class_id").groupBy("component", "i", "j").applyInArrow(_links_between(percent), "a long, b long")
