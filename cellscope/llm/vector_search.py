"""Exact top-k search by inner product, as a Voronoi join.

Pivots from a bounded sample split the vectors into cells. A summary of each cell
(how many vectors, how far from the pivot, how long at most) bounds the score
that any of its vectors can reach with a query. The sample itself gives every
query k real scores to beat, so a query travels only to cells whose bound allows
better ones. Cells are dealt out in blocks of bounded size, queries in batches of
bounded size; each block answers its batch with one matrix product, and a last
step merges the blocks' answers.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellscope.llm.sampling import hash_sample
from cellscope.sources.storage import pin, ship_library
from cellscope.sources.tables import read_table

PIVOTS, SAMPLE = 64, 2048
BLOCK_ROWS, BATCH_QUERIES = 8192, 4096
SCALE = 1024


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<f8").reshape(len(column), -1)


def _whole_numbers(vectors: DataFrame, scale: int) -> DataFrame:
    """Usable vectors as ``id, size, vector``: components scaled and rounded down, in
    binary. Sums of their products stay exact in doubles below 2**53."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            values = np.floor(scale * lists.flatten().to_numpy(zero_copy_only=False).astype("<f8")) + 0.0
            ends = np.cumsum(np.append(0, lists.value_lengths().to_numpy(zero_copy_only=False))).astype(np.int64)
            packed = [values[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.record_batch(
                [batch.column(0), pa.array(np.diff(ends).astype(np.int32)), pa.array(packed, pa.binary())],
                names=["id", "size", "vector"],
            )

    chosen = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & (F.size("embedding") > 0) & usable)
    return chosen.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).mapInArrow(
        scan, "id long, size int, vector binary"
    )


def _place(pivots: np.ndarray):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column(2))
            squares = (x * x).sum(axis=1)
            apart = squares[:, None] - 2 * (x @ pivots.T) + (pivots * pivots).sum(axis=1)
            cell = apart.argmin(axis=1)
            far = np.sqrt(np.maximum(apart[np.arange(len(x)), cell], 0))
            columns = [pa.array(cell.astype(np.int32)), pa.array(far), pa.array(np.sqrt(squares)), batch.column(0), batch.column(2)]
            yield pa.record_batch(columns, names=["cell", "far", "norm", "id", "vector"])

    return scan


def _route(k: int, pivots: np.ndarray, sample_ids: np.ndarray, sample: np.ndarray, cells: list[tuple]):
    """For each query the blocks that may hold one of its ``k`` best."""
    number, count, far, norm = (np.array(c) for c in zip(*cells, strict=True))
    blocks = -(-count // BLOCK_ROWS)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, x = batch.column(0).to_numpy(), _matrix(batch.column(1))
            scores = np.where(ids[:, None] == sample_ids, -np.inf, x @ sample.T)
            beat = np.partition(scores, -k, axis=1)[:, -k] if len(sample_ids) >= k else np.full(len(x), -np.inf)
            length = np.sqrt((x * x).sum(axis=1))[:, None]
            most = np.minimum(x @ pivots[number].T + length * far, length * norm)
            # Bounds are rounded doubles; scores are whole numbers, so 1 is ample slack.
            row, cell = np.nonzero(most + 1 >= beat[:, None])
            times = blocks[cell]
            block = np.arange(int(times.sum())) - np.repeat(np.cumsum(times) - times, times)
            row, cell = np.repeat(row, times), np.repeat(number[cell], times)
            yield pa.record_batch(
                [pa.array(cell.astype(np.int32)), pa.array(block.astype(np.int32)), batch.column(0).take(pa.array(row)), batch.column(1).take(pa.array(row))],
                names=["cell", "block", "query_id", "query"],
            )

    return scan


def _solve(k: int):
    def best(data: pa.Table, queries: pa.Table) -> pa.Table:
        out: list[np.ndarray] = []
        if data.num_rows and queries.num_rows:
            ids, x = data["id"].to_numpy(), _matrix(data["vector"])
            order = np.argsort(ids, kind="stable")
            ids, x = ids[order], x[order]
            asked, q = queries["query_id"].to_numpy(), _matrix(queries["query"])
            for at in range(0, len(q), 256):
                scores = q[at : at + 256] @ x.T
                scores[asked[at : at + 256, None] == ids] = -np.inf
                # Ids ascend, so a stable order settles ties by the smaller id.
                for query, row in zip(asked[at : at + 256], scores, strict=True):
                    least = np.partition(row, -k)[-k] if len(row) > k else -np.inf
                    near = np.flatnonzero((row >= least) & (row > -np.inf))
                    near = near[np.argsort(-row[near], kind="stable")][:k]
                    out.append(np.stack([np.full(len(near), query), ids[near], row[near].astype(np.int64)]))
        found = np.concatenate(out, axis=1) if out else np.zeros((3, 0), np.int64)
        return pa.table({n: pa.array(c) for n, c in zip(("query_id", "vec_id", "score"), found, strict=True)})

    return best


def _search(data: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of ``data`` for each row of ``asked``; all vectors have one length."""
    rows = hash_sample(data, SAMPLE, "id").select("id", "vector").collect()
    sample_ids, sample = np.array([r[0] for r in rows]), np.stack([np.frombuffer(bytes(r[1]), "<f8") for r in rows])
    pivots = np.unique(sample[:PIVOTS], axis=0)
    placed = pin(data.mapInArrow(_place(pivots), "cell int, far double, norm double, id long, vector binary"))
    cells = [tuple(r) for r in placed.groupBy("cell").agg(F.count(F.lit(1)), F.max("far"), F.max("norm")).collect()]
    batches = max(1, -(-asked.count() // BATCH_QUERIES))
    routed = asked.mapInArrow(
        _route(k, pivots, sample_ids, sample, cells), "cell int, block int, query_id long, query binary"
    ).withColumn("batch", (F.pmod(F.xxhash64("query_id"), F.lit(batches))).cast("int"))
    counts = F.create_map(*[F.lit(v) for cell, n, *_ in cells for v in (cell, -(-n // BLOCK_ROWS))])
    dealt = placed.select(
        "cell", F.pmod(F.xxhash64("id"), F.element_at(counts, F.col("cell"))).cast("int").alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(batches - 1))).alias("batch"), "id", "vector",
    )
    key = ["cell", "block", "batch"]
    found = dealt.groupBy(*key).cogroup(routed.groupBy(*key)).applyInArrow(_solve(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = SCALE) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` rows of ``vectors`` with the highest
    inner product with each row of ``queries`` (both ``vec_id, embedding``).

    Components count as ``floor(scale * x)``. A query never finds its own id; ties go
    to the smaller id. Vectors that are null or empty, or hold a null or non-finite
    component, take no part. Each query is answered among the vectors of its own length."""
    spark = vectors.sparkSession
    ship_library(spark)
    data, asked = _whole_numbers(vectors, scale), _whole_numbers(queries, scale)
    lengths = data.select("size").distinct().join(asked.select("size").distinct(), "size").orderBy("size").collect()
    found = []
    for (size,) in lengths:
        fits = F.col("size") == size
        found.append(_search(data.where(fits), asked.where(fits).select("id", "vector"), k))
    return reduce(DataFrame.union, found) if found else spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return top_k(vectors, vectors.where("vec_id % 100 = 0"))
