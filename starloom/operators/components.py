"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.runtime import shared_dir


def connected_components(links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """(node, component) for every node of `links` (columns a, b), component being the smallest node reachable.

    Alternating star contraction: each round hangs a node's larger neighbours on its smallest neighbour, then its
    smaller ones, until every component is a star. No round holds a node's neighbours in one place, and the number of
    rounds grows with the logarithm of the graph's size. Rounds are checkpointed to the session's shared checkpoint
    folder, so a lost executor costs no more than the running round. Null ends and self-links are ignored; an empty
    graph gives an empty result.

    Joins are merge joins: a checkpoint keeps the size estimated from the files it came from, which can be far below the
    number of links made of them, and a side taken for small would be gathered on the driver.
    """
    shared_dir(links.sparkSession)
    state = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    for _ in range(max_rounds):
        both = state.unionByName(state.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        # Larger neighbours move to the smallest one of each node.
        large = both.where("b > a").join(low.hint("merge"), "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b").distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        # Smaller neighbours, and the node itself, hang on the smallest one.
        small = large.join(low.hint("merge"), "a")
        state = (
            small.select(F.col("b").alias("a"), F.col("low").alias("b"))
            .unionByName(small.select("a", F.col("low").alias("b")))
            .where("a != b")
            .distinct()
            .checkpoint()
        )
        now = tuple(state.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.hash("a", "b").cast("long"))).first())
        if now == before:
            return state.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                state.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = now
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")
