"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.sources.storage import pin


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``, both long); the
    component is its smallest node.

    Each turn points the larger neighbours of every node at its smallest one,
    then does the same with the smaller neighbours, until each component is a
    star. Both steps are grouped minima, so a node with very many links is
    combined before the shuffle."""
    pairs = pin(
        links.where("a is not null and b is not null and a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )
    while True:
        both = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lower = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (
            large.join(lower, "a")
            .select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("p"))
            .select("p.*")
            .where("a <> b")
            .distinct()
        )
        following = pin(small)
        # A star forest stays as it is: every node points at one that points nowhere.
        centres = following.select(F.col("b").alias("a")).distinct()
        done = (
            following.groupBy("a").count().where("count > 1").isEmpty()
            and following.join(centres, "a", "left_semi").isEmpty()
        )
        pairs = following
        if done:
            break
    stars = pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(stars.select(F.col("component").alias("node"), "component").distinct())
