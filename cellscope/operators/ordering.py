"""Positions and running totals within groups, without one task per group.

A window ``partitionBy(group).orderBy(key)`` sends a whole group to one task; a
class of an image archive or one run's scores can hold a third of all rows. The
helper here orders rows with a global range-partitioned sort instead, so every
task gets a bounded slice, and then stitches the slices together:

1. sort by ``group, order`` (Spark samples the keys and range-partitions);
2. tag each row with its sort partition and a position that grows within it;
3. pin that layout in the shared checkpoint folder;
4. total each (group, partition) slice; a window over those few rows per group
   gives the offset of every slice;
5. number and sum rows inside each slice (a window over the slice only) and
   add the slice's offset.

The result is exact and independent of how many tasks ran.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellscope.sources.storage import pin


def sequence_within(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    sum_cols: Sequence[str] = (),
    seq_col: str = "seq",
) -> DataFrame:
    """Add ``seq_col`` (0-based position in the group's order) and, for each
    name in ``sum_cols``, ``cum_<name>``: the running total up to and including
    the row. ``order_cols`` must make the order total within a group."""
    group_cols = list(group_cols)
    sorted_rows = df.orderBy(*[F.col(g) for g in group_cols], *order_cols)
    tagged = pin(
        sorted_rows.withColumn("_slice", F.spark_partition_id()).withColumn(
            "_pos", F.monotonically_increasing_id()
        )
    )

    slice_totals = tagged.groupBy(*group_cols, "_slice").agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(c).alias(f"_t_{c}") for c in sum_cols]
    )
    before = Window.partitionBy(*group_cols).orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = slice_totals.select(
        *group_cols,
        "_slice",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off_n"),
        *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in sum_cols],
    )

    inside = Window.partitionBy("_slice", *group_cols).orderBy("_pos")
    running = Window.partitionBy("_slice", *group_cols).orderBy("_pos").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # Null-safe equality keeps rows whose group key is null.
    cond = [tagged[g].eqNullSafe(offsets[g]) for g in group_cols] + [
        tagged["_slice"] == offsets["_slice"]
    ]
    joined = tagged.join(offsets, cond, "inner").select(
        tagged["*"], offsets["_off_n"], *[offsets[f"_off_{c}"] for c in sum_cols]
    )
    out = joined.withColumn(seq_col, F.col("_off_n") + F.row_number().over(inside) - 1)
    for c in sum_cols:
        out = out.withColumn(f"cum_{c}", F.col(f"_off_{c}") + F.sum(c).over(running))
    return out.drop("_slice", "_pos", "_off_n", *[f"_off_{c}" for c in sum_cols])
