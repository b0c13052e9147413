"""Remove passages of words that occur more than once in a corpus.

A window is ``size`` consecutive words of one text. Every word covered by a
window whose words also start anywhere else, the same text included, is cut.
Windows are judged on the input, so all occurrences of a passage go.

1. One scan names stretches by recompression and gives each window its anchor
   (``recompression``). Windows served by one anchor travel as one row.
2. Rows are shuffled by anchor name. Equal windows have equal anchors, so each
   anchor's rows settle which of its windows repeat.
3. The repeated windows return to their texts, which drop the covered words.

Frequent windows would gather in one task. A bounded sample of texts finds
them first: a window seen twice there is known to repeat and needs no shuffle,
and the windows of an anchor that is frequent with ever other words travel one
by one. The result does not depend on the sample.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellscope.llm.recompression import window_anchors
from cellscope.llm.sampling import hash_sample
from cellscope.llm.wordscan import mix, scan_words, text_blocks, window_hashes
from cellscope.sources.storage import ship_library
from cellscope.sources.tables import read_table

WINDOW_WORDS = 35
SAMPLE_TEXTS = 4000
FREQUENT = 4

_STRETCH = "anchor long, id long, text_key long, start int, windows binary, known boolean"


def _windows(data: np.ndarray, offsets: np.ndarray, size: int):
    """Anchor name, anchor place and hash of every whole window of a block, with
    the text and the word at which it starts."""
    words = scan_words(data, offsets)
    names, places = window_anchors(words.hashes, words.text_start, size)
    at = np.flatnonzero(places >= 0)
    text = np.searchsorted(words.text_start, at, side="right") - 1
    return names[at], places[at], window_hashes(words.hashes, size)[at], text, at - words.text_start[text]


def _frequent(spark: SparkSession, docs: DataFrame, size: int, sample: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of windows, and names of anchors, that are frequent in a
    sample of at most ``sample`` texts."""
    empty = np.zeros(0, np.uint64)
    if not sample:
        return empty, empty

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [_windows(data, offsets, size) for b in batches for _, data, offsets in text_blocks(b.column(0))]
        if not found:
            return
        names, places, hashes = (np.concatenate([f[i] for f in found]) for i in range(3))
        seen, times = np.unique(hashes, return_counts=True)
        known = seen[times >= FREQUENT]
        other = ~np.isin(hashes, known)
        fresh = np.ones(len(places), dtype=bool)
        fresh[1:] = places[1:] != places[:-1]
        seen, times = np.unique(names[other & fresh], return_counts=True)
        varied = seen[times >= FREQUENT]
        yield pa.record_batch([pa.array([known.tobytes(), varied.tobytes()], pa.binary())], names=["values"])

    chosen = hash_sample(docs, sample, "id", "text_key").select("text")
    rows = chosen.coalesce(1).mapInArrow(count, "values binary").collect()
    return tuple(np.frombuffer(bytes(r[0]), np.uint64) for r in rows) if rows else (empty, empty)


def _contains(sorted_values: np.ndarray, x: np.ndarray) -> np.ndarray:
    if not len(sorted_values):
        return np.zeros(len(x), dtype=bool)
    return sorted_values[np.minimum(np.searchsorted(sorted_values, x), len(sorted_values) - 1)] == x


def _binaries(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """A binary column whose row i holds ``values[starts[i]:starts[i + 1]]``."""
    offsets = (np.append(starts, len(values)) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())])


def _stretches(size: int, known_windows: np.ndarray, varied_anchors: np.ndarray):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            for rows, data, offsets in text_blocks(batch.column(2)):
                names, places, hashes, text, start = _windows(data, offsets, size)
                if not len(names):
                    continue
                known = _contains(known_windows, hashes)
                single = _contains(varied_anchors, names) & ~known
                names = np.where(single, mix(names ^ hashes), names)
                cut = np.ones(len(names), dtype=bool)
                cut[1:] = (text[1:] != text[:-1]) | (known[1:] != known[:-1]) | single[1:]
                cut[1:] |= ((places[1:] != places[:-1]) | single[:-1]) & ~known[1:]
                at = np.flatnonzero(cut)
                carried = np.where(known, np.uint64(0), hashes)
                # Known rows have nothing to meet; their names only spread them.
                anchor = np.where(known[at], mix(hashes[at] + keys[rows][text[at]].astype(np.uint64)), names[at])
                yield pa.record_batch(
                    [
                        pa.array(anchor.view(np.int64)),
                        pa.array(ids[rows][text[at]]),
                        pa.array(keys[rows][text[at]]),
                        pa.array(start[at].astype(np.int32)),
                        _binaries(carried, at),
                        pa.array(known[at]),
                    ],
                    names=["anchor", "id", "text_key", "start", "windows", "known"],
                )

    return scan


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by anchor in, places of repeated windows out. Only the rows of
    the anchor that a batch ends with wait for the next batch."""

    def settle(table: pa.Table) -> pa.RecordBatch | None:
        table = table.combine_chunks()
        anchor = table.column(0).to_numpy()
        known = table.column(5).to_numpy(zero_copy_only=False)
        same = np.zeros(len(anchor), dtype=bool)
        same[1:] = anchor[1:] == anchor[:-1]
        meets = same.copy()
        meets[:-1] |= same[1:]
        rows = np.flatnonzero(meets | known)
        if not len(rows):
            return None
        table, known, group = table.take(pa.array(rows)), known[rows], np.cumsum(~same)[rows]
        windows = table.column(4).combine_chunks()
        if isinstance(windows, pa.ChunkedArray):
            windows = windows.chunk(0)
        kind = np.int64 if pa.types.is_large_binary(windows.type) else np.int32
        offsets = np.frombuffer(windows.buffers()[1], kind)[windows.offset : windows.offset + len(rows) + 1] // 8
        hashes = np.frombuffer(windows.buffers()[2], np.uint8)[8 * offsets[0] : 8 * offsets[-1]].view(np.uint64)
        counts = np.diff(offsets)
        row = np.repeat(np.arange(len(rows)), counts)
        order = np.lexsort((hashes, group[row]))
        twice = np.zeros(len(row), dtype=bool)
        # A known row's windows are placeholders and match nothing.
        live = order[~known[row[order]]]
        a, b = live[1:], live[:-1]
        equal = (hashes[a] == hashes[b]) & (group[row[a]] == group[row[b]])
        twice[a[equal]] = True
        twice[b[equal]] = True
        hit = np.flatnonzero(twice | known[row])
        if not len(hit):
            return None
        place = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts) + table.column(3).to_numpy()[row]
        first = np.flatnonzero(np.append(True, row[hit][1:] != row[hit][:-1]))
        owner = pa.array(row[hit][first])
        return pa.record_batch(
            [
                table.column(1).take(owner).combine_chunks(),
                table.column(2).take(owner).combine_chunks(),
                _binaries(place[hit].astype(np.int32), first),
            ],
            names=["id", "text_key", "places"],
        )

    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        anchor = batch.column(0).to_numpy()
        closed = int(np.searchsorted(anchor, anchor[-1]))
        if waiting and (closed or waiting[-1].column(0)[0].as_py() != anchor[0]):
            out = settle(pa.Table.from_batches([*waiting, batch.slice(0, closed)]))
            waiting = []
            if out is not None:
                yield out
        elif closed:
            out = settle(pa.Table.from_batches([batch.slice(0, closed)]))
            if out is not None:
                yield out
        waiting.append(batch.slice(closed))
    if waiting and (out := settle(pa.Table.from_batches(waiting))) is not None:
        yield out


def _cut(raw: bytes, places: list[bytes] | None, size: int) -> tuple[bytes, int, int]:
    """The text without the words of its repeated windows, in its own layout."""
    if not places:
        return raw, len(raw.split()), 0
    data = np.frombuffer(raw, np.uint8)
    words = scan_words(data, np.array([0, len(data)]))
    n = len(words.hashes)
    change = np.zeros(n + 1, np.int64)
    starts = np.unique(np.concatenate([np.frombuffer(p, np.int32) for p in places]))
    change[starts] += 1
    np.add.at(change, np.minimum(starts + size, n), -1)
    gone = np.cumsum(change[:n]) > 0
    # Each word goes with the white space that follows it.
    upto = np.append(words.first_byte[1:], len(data))
    first = np.flatnonzero(gone & np.append(True, ~gone[:-1]))
    last = np.flatnonzero(gone & np.append(~gone[1:], True))
    kept, at = [], 0
    for a, b in zip(words.first_byte[first].tolist(), upto[last].tolist(), strict=True):
        kept.append(raw[at:a])
        at = b
    return b"".join([*kept, raw[at:]]), n, int(gone.sum())


def repeated_windows(docs: DataFrame, size: int = WINDOW_WORDS, sample: int = SAMPLE_TEXTS) -> DataFrame:
    """Places of repeated windows: ``id, text_key`` (the text's hash) and
    ``places`` (the words at which windows start, 32-bit integers)."""
    spark = docs.sparkSession
    ship_library(spark)
    texts = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("id"), F.xxhash64("text").alias("text_key"), "text"
    ).where(F.col("text").isNotNull())
    known, varied = _frequent(spark, texts, size, sample)
    rows = texts.mapInArrow(_stretches(size, known, varied), _STRETCH)
    return (
        rows.repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(_repeats, "id long, text_key long, places binary")
    )


def remove_repeats(
    docs: DataFrame, size: int = WINDOW_WORDS, sample: int = SAMPLE_TEXTS, digest_only: bool = False
) -> DataFrame:
    """Cut repeated passages from ``text`` and add ``n_words`` and ``n_removed``.

    The remaining text keeps its layout. Null texts stay null and have no words;
    texts shorter than a window stay whole; repeated rows repeat each other and
    lose everything a window covers. Other columns pass through, except older
    ones named like the added ones. With ``digest_only`` the result is
    ``doc_id, n_words, n_removed, kept_sha256``: the hash of the kept words joined
    by one space."""
    # Longer than any column's name, so that no added name meets one of the table.
    own = "_" * (1 + max(map(len, docs.columns)))
    places = (
        repeated_windows(docs, size, sample)
        .groupBy("id", "text_key")
        .agg(F.collect_list("places").alias(f"{own}places"))
        .withColumnsRenamed({"id": f"{own}found_id", "text_key": f"{own}found_key"})
    )
    added = ["n_words", "n_removed"] + ["kept_sha256"] * digest_only
    base = docs.select("doc_id", "text") if digest_only else docs.drop(*added)
    keyed = base.withColumns(
        {f"{own}id": F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)), f"{own}key": F.xxhash64("text")}
    )
    packed = T.StructType([T.StructField(f.name, T.BinaryType() if f.name == "text" else f.dataType) for f in keyed.schema])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Whole texts are most of what is shuffled here, so they travel compressed."""
        for batch in batches:
            texts = [None if t is None else zlib.compress(t.encode(), 1) for t in batch.column("text").to_pylist()]
            yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.binary()))

    joined = (
        keyed.mapInArrow(pack, packed)
        .join(places, (F.col(f"{own}id") == F.col(f"{own}found_id")) & (F.col(f"{own}key") == F.col(f"{own}found_key")), "left")
        .select(*base.columns, f"{own}places")
    )
    names = [c for c in base.columns if not (digest_only and c == "text")]
    fields = [T.StructField(c, base.schema[c].dataType) for c in names]
    fields += [T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())]
    fields += [T.StructField("kept_sha256", T.StringType())] * digest_only

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, found = batch.column("text"), batch.column(f"{own}places")
            kept, n_words, n_removed = [], [], []
            for text, where in zip(texts, found, strict=True):
                raw = zlib.decompress(text.as_py()) if text.is_valid else b""
                value, n, removed = _cut(raw, where.as_py(), size)
                if digest_only:
                    value = hashlib.sha256(b" ".join(value.split())).hexdigest()
                kept.append(value if text.is_valid or digest_only else None)
                n_words.append(n)
                n_removed.append(removed)
            columns = {c: batch.column(c) for c in names}
            if not digest_only:
                columns["text"] = pa.array(kept, pa.binary()).cast(pa.string())
            columns |= {"n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64())}
            if digest_only:
                columns["kept_sha256"] = pa.array(kept, pa.string())
            yield pa.record_batch(list(columns.values()), names=list(columns))

    return joined.mapInArrow(clean, T.StructType(fields))


def passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words each document loses to repeated passages, with the hash of
    the words it keeps."""
    return remove_repeats(read_table(spark, tables_dir, "documents"), digest_only=True)
