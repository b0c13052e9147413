"""The tree of shared beginnings among conversations, from sorted neighbours.

Conversations are sorted turn by turn over the whole cluster, so those that begin alike
lie side by side, and the turns that neighbours share tell where a beginning ends. Each
task takes one slice of the order. A sparse table of range minima over the shared
lengths lets every beginning search its first and last member on its own, in a
logarithm of steps, and running totals over the rows give the sums of whole subtrees.

Beginnings that reach over a slice's border are few, at most the turns of one
conversation for each border. Their parts are added up afterwards, so a beginning that
very many conversations share never has to lie in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellscope.sources.storage import pin, ship_library

WORD = r"[^\x20\x09-\x0D]+"
NODE_SCHEMA = (
    "key binary, parent_key binary, slice int, conv_id long, depth long, parent_conv_id long, n_convs long, "
    "n_children long, n_leaves long, saved_tokens long, ends string, ends_sha256 string"
)


class RangeMinimum:
    """Minima over ranges of an array, from a table of all ranges of 2^k values."""

    def __init__(self, values: np.ndarray):
        self._levels = [values]
        while 2 ** len(self._levels) <= len(values):
            last, half = self._levels[-1], 2 ** (len(self._levels) - 1)
            self._levels.append(np.minimum(last[:-half], last[half:]))

    def between(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The least value from ``first`` to ``last``, both included."""
        level = np.frexp((last - first + 1).astype(np.float64))[1] - 1
        out = np.empty(len(first), self._levels[0].dtype)
        for k in np.unique(level):
            at = level == k
            out[at] = np.minimum(self._levels[k][first[at]], self._levels[k][last[at] - 2**k + 1])
        return out

    def reach(self, start: np.ndarray, floor: np.ndarray, step: int) -> np.ndarray:
        """How many values from ``start`` on, going right (``step`` 1) or left (-1), are
        at least ``floor``."""
        at = start.copy()
        for k in range(len(self._levels) - 1, -1, -1):
            table = self._levels[k]
            begin = at if step > 0 else at - 2**k + 1
            inside = (begin >= 0) & (begin < len(table))
            good = np.zeros(len(at), dtype=bool)
            good[inside] = table[begin[inside]] >= floor[inside]
            at = at + step * 2**k * good
        return np.abs(at - start)


def shared_turns(keys: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """How many first turns each row shares with the row before it; the first row: 0.
    ``keys`` has one line for each turn, and row i's begin at ``starts[i]``."""
    sizes = np.diff(starts)
    least = np.append(0, np.minimum(sizes[1:], sizes[:-1]))[: len(sizes)]
    ends = np.cumsum(least)
    inner = np.arange(int(least.sum())) - np.repeat(ends - least, least)
    row = np.repeat(np.arange(len(sizes)), least)
    unequal = np.flatnonzero((keys[starts[row] + inner] != keys[starts[row - 1] + inner]).any(axis=1))
    first = np.searchsorted(unequal, ends - least)
    return np.minimum(np.append(unequal, len(inner))[first] - (ends - least), least)


def _nodes(conv: np.ndarray, keys: np.ndarray, words: np.ndarray, starts: np.ndarray, before: int, after: int, part: int) -> pa.RecordBatch:
    """All beginnings in a slice; ``before`` and ``after`` are the turns shared over its
    borders, -1 where the order begins or ends."""
    n, sizes = len(conv), np.diff(starts)
    lcp = np.append(shared_turns(keys, starts), after)
    lcp[0] = -1
    # Beginnings that no earlier row of the slice has: all depths above the shared ones.
    new = sizes - lcp[:-1]
    first_node = np.cumsum(new) - new
    row = np.repeat(np.arange(n), new)
    depth = np.arange(len(row)) - first_node[row] + lcp[row] + 1
    minima = RangeMinimum(lcp[:-1])
    last = row + minima.reach(row + 1, depth, 1)
    members = last - row + 1

    # A row's shallowest new beginning hangs below one that an earlier row began.
    parent = np.arange(len(row)) - 1
    tops = np.arange(1, n)[new[1:] > 0]
    left = tops - minima.reach(tops, lcp[tops], -1)
    parent[first_node[tops]] = first_node[left] + lcp[tops] - lcp[left] - 1

    # From here on, the first row also knows what it shares with the slice before.
    begun = lcp[:-1].copy()
    begun[0] = before
    fresh = depth > begun[row]
    children = np.bincount(parent[fresh & (depth > 0)], minlength=len(row))
    leaves = np.append(0, np.cumsum(lcp[1:] < sizes))
    spent = np.append(0, np.cumsum(words))
    total = spent[starts[1:]] - spent[starts[:-1]]
    upto = lambda rows, turns: spent[starts[rows] + np.maximum(turns, 0)] - spent[starts[rows]]
    totals, added = np.append(0, np.cumsum(total)), np.append(0, np.cumsum(total - upto(np.arange(n), begun)))
    once = added[last + 1] - added[row + 1] + total[row] - upto(row, np.maximum(depth - 1, begun[row]))
    saved = totals[last + 1] - totals[row] - members * upto(row, depth - 1) - once

    # Whole conversations that end at a beginning lie first in it, by number.
    split = (depth <= before) & (row == 0) | (last == n - 1) & (depth <= after)
    same = np.append(lcp[1:-1] == np.maximum(sizes[1:], sizes[:-1]), False)
    run_end = np.flatnonzero(~same)
    ending = np.flatnonzero(depth == sizes[row])
    stop = run_end[np.searchsorted(run_end, row[ending])] + 1
    names = list(map(str, conv.tolist()))
    ends = [""] * len(row)
    for node, a, b in zip(ending.tolist(), row[ending].tolist(), stop.tolist()):
        ends[node] = ",".join(names[a:b])

    # Only beginnings on a border need a name that other slices know.
    named: list[bytes | None] = [None] * len(row)
    for i in np.unique(row[split]).tolist():
        digest, at = hashlib.blake2b(digest_size=16), 0
        for node in np.flatnonzero(split & (row == i)).tolist():
            digest.update(keys[starts[i] + at : starts[i] + depth[node]].tobytes())
            at, named[node] = depth[node], digest.digest()
    above = [named[p] if p >= 0 else None for p in parent.tolist()]
    least = RangeMinimum(conv).between(row, last)
    return pa.record_batch(
        [
            pa.array(named, pa.binary()), pa.array(above, pa.binary()), pa.array(np.full(len(row), part, np.int32)),
            pa.array(least), pa.array(depth), pa.array(least[parent], mask=depth == 0),
            *map(pa.array, (members, children, leaves[last + 1] - leaves[row], saved)),
            pa.array([e if s else None for e, s in zip(ends, split.tolist())], pa.string()),
            pa.array([None if s else hashlib.sha256(e.encode()).hexdigest() for e, s in zip(ends, split.tolist())], pa.string()),
        ],
        names=[c.split()[0] for c in NODE_SCHEMA.split(", ")],
    )


def _joined_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each key's texts, comma-joined in the order they come, as a stream."""
    key, digest, some = None, hashlib.sha256(), False

    def line():
        return pa.record_batch([pa.array([key], pa.binary()), pa.array([digest.hexdigest()])], names=["key", "ends_sha256"])

    for batch in batches:
        for now, text in zip(batch.column(0), batch.column(1), strict=True):
            if now.as_py() != key:
                if key is not None:
                    yield line()
                key, digest, some = now.as_py(), hashlib.sha256(), False
            if text.as_py():
                digest.update(("," if some else "").encode() + text.as_py().encode())
                some = True
    if key is not None:
        yield line()


def prefix_tree(conversations: DataFrame) -> DataFrame:
    """One row for each distinct beginning of the conversations, the empty one included.

    ``conversations`` holds ``conv_id`` and ``turns``, an array of structs with ``role`` and
    ``text``; other columns are ignored. A beginning's members are the conversations that
    start with it. Columns: ``conv_id``, its smallest member; ``depth``, its turns;
    ``parent_conv_id``, the smallest member of the beginning one turn shorter; ``n_convs``,
    ``n_children`` and ``n_leaves``, the members, the beginnings one turn longer, and those
    in the subtree that nothing continues; ``saved_tokens``, the words that need not be
    processed again if each beginning in the subtree is processed once; ``ends_sha256``, of
    the ascending, comma-joined numbers of the members that end there.

    Null roles and texts count as empty, null ``turns`` as none. Rows without a ``conv_id``
    are left out; rows that share one count one by one. Without rows there is no tree. The
    turns of one conversation take some 20 bytes each in one row."""
    spark = conversations.sparkSession
    ship_library(spark)
    text, role = (lambda t, c=c: F.coalesce(t[c], F.lit("")) for c in ("text", "role"))
    turns = F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType))
    digests = F.transform(turns, lambda t: F.array(F.xxhash64(role(t), text(t)), F.xxhash64(F.lit(1), text(t), role(t))))
    rows = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.flatten(digests).alias("keys"),
        F.transform(turns, lambda t: F.regexp_count(text(t), F.lit(WORD))).alias("words"),
    )
    # The number breaks ties, so equal conversations spread over tasks as well.
    ordered = pin(rows.orderBy("keys", "conv_id").withColumn("slice", F.spark_partition_id()).withColumn("at", F.monotonically_increasing_id()))
    edges = ordered.groupBy("slice").agg(F.min_by("keys", "at").alias("first"), F.max_by("keys", "at").alias("last"))
    # One row for each slice.
    previous = F.lag("last").over(Window.orderBy("slice"))
    unequal = F.array_position(F.zip_with("first", "previous", lambda a, b: a.eqNullSafe(b)), False)
    common = F.when(unequal > 0, unequal - 1).otherwise(F.size("first"))
    borders = edges.withColumn("previous", previous).select("slice", F.when(F.col("previous").isNull(), -1).otherwise(F.floor(common / 2)).alias("n"))
    found = sorted((r["slice"], int(r["n"])) for r in borders.collect())
    shared = {s: (n, following) for (s, n), following in zip(found, [n for _, n in found[1:]] + [-1])}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = [b for b in batches if b.num_rows]
        if whole:
            table = pa.Table.from_batches(whole).combine_chunks()
            conv, keys, words = (table[c].combine_chunks() for c in ("conv_id", "keys", "words"))
            part = table["slice"][0].as_py()
            starts = np.append(0, np.cumsum(words.value_lengths().to_numpy())).astype(np.int64)
            yield _nodes(
                conv.to_numpy(), keys.flatten().to_numpy().reshape(-1, 2), words.flatten().to_numpy().astype(np.int64),
                starts, *shared[part], part,
            )

    nodes = pin(ordered.select("conv_id", "keys", "words", "slice").mapInArrow(scan, NODE_SCHEMA))
    on_border = nodes.where("key is not null")
    ends = on_border.select("key", "ends", "slice").repartition("key").sortWithinPartitions("key", "slice")
    hashed = ends.select("key", "ends").mapInArrow(_joined_ends, "key binary, ends_sha256 string")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    merged = pin(
        on_border.groupBy("key", "depth")
        .agg(F.min("conv_id").alias("conv_id"), F.max("parent_key").alias("parent_key"), F.min("parent_conv_id").alias("parent_conv_id"), *sums)
        .join(hashed, "key")
    )
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    every = nodes.where("key is null").select("parent_key", *columns).unionByName(merged.select("parent_key", *columns))
    parents = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("least"))
    return (
        every.join(parents, "parent_key", "left")
        .withColumn("parent_conv_id", F.coalesce("least", "parent_conv_id"))
        .select(*columns)
    )
