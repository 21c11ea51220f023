"""Exact nearest neighbours among binary codes by incremental multi-index hashing.

Codes of 64 bits are cut into four segments. A code within 4 * (r + 1) - 1 bits of a query differs from it in at most
r bits in some segment. So the search looks up segment values at radius 0, 1, 2, ... and stops for a query as soon as
its k-th verified distance is within what the radius covers: nothing closer can be left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.runtime import shared_dir

SEGMENTS, BITS = 4, 16


def sign_codes(vectors: DataFrame, vector: str = "embedding") -> Column:
    """A code column: one bit for each component above zero; null for a null or empty vector. At most 64 components."""
    wide = F.size(vector) > 64
    bits = F.expr(f"aggregate(sequence(0, size({vector}) - 1), 0L, (code, i) -> code | shiftleft(if({vector}[i] > 0, 1L, 0L), i))")
    return F.when(wide, F.raise_error(F.lit("vectors of more than 64 components need another code")).cast("long")).when(F.size(vector) > 0, bits)


def _at_segments(codes: DataFrame, name: str) -> DataFrame:
    """Each code once per segment, with the segment's value."""
    return codes.withColumn("segment", F.explode(F.sequence(F.lit(0), F.lit(SEGMENTS - 1)))).withColumn(
        "value", F.expr(f"int(shiftrightunsigned({name}, segment * {BITS}) & {(1 << BITS) - 1})")
    )


def nearest(codes: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, rank, id, distance): for each query the `k` rows of least Hamming distance, ties by smaller id.

    codes and queries have columns id and code. A query that is also among the rows finds itself. Equal codes are
    searched once, on either side, however many rows share them. Rows with a null code are found by nothing and find
    nothing; if there are fewer than `k` rows, all are returned.
    """
    shared_dir(codes.sparkSession)
    rows, asked = (d.where("code is not null and id is not null").select("id", "code") for d in (codes, queries))
    # A row behind k others of its own code can't be among the nearest.
    first = Window.partitionBy("code").orderBy("id")
    members = rows.withColumn("n", F.row_number().over(first)).where(F.col("n") <= k).drop("n").checkpoint()
    index = members.groupBy("code").agg(F.min("id").alias("least_id")).checkpoint()
    there = min(k, index.count())
    table = _at_segments(index, "code")
    best = None
    open_queries = asked.select(F.col("code").alias("query")).distinct().withColumn("limit", F.lit(64)).checkpoint()
    done = []
    for radius in range(BITS + 1):
        # One constant: the planner works it out once, not once for each query.
        flips = F.split(F.lit(",".join(str(x) for x in range(1 << BITS) if x.bit_count() == radius)), ",").cast("array<int>")
        probes = _at_segments(open_queries, "query").select("query", "limit", "segment", "value", F.explode(flips).alias("flip")).withColumn("value", F.expr("value ^ flip"))
        distance = F.bit_count(F.col("query").bitwiseXOR(F.col("code")))
        met = probes.join(table, (probes.segment == table.segment) & (probes.value == table.value) & (distance <= F.col("limit")))
        found = met.select("query", "code", "least_id", distance.alias("distance")).distinct()
        if best is not None:
            found = found.unionByName(best.join(open_queries, "query", "left_semi")).distinct()
        closest = Window.partitionBy("query").orderBy("distance", "least_id")
        best = found.withColumn("n", F.row_number().over(closest)).where(F.col("n") <= there).drop("n").checkpoint()
        state = best.groupBy("query").agg(F.count("*").alias("n"), F.max("distance").alias("kth"))
        state = open_queries.drop("limit").join(state, "query", "left")
        full = F.coalesce(F.col("n") >= there, F.lit(False))
        proven = full & ((F.col("kth") <= SEGMENTS * (radius + 1) - 1) | F.lit(there < k))
        state = state.select("query", F.when(full, F.col("kth")).otherwise(64).alias("limit"), proven.alias("proven")).checkpoint()
        done.append(best.join(state.where("proven"), "query", "left_semi"))
        open_queries = state.where("not proven").drop("proven")
        if open_queries.isEmpty():
            break
    answers = done[0]
    for more in done[1:]:
        answers = answers.unionByName(more)
    ranked = Window.partitionBy("query").orderBy("distance", "id")
    answers = answers.join(members, "code").withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
    return answers.join(asked.select(F.col("id").alias("query_id"), F.col("code").alias("query")), "query").select("query_id", "rank", "id", "distance")
