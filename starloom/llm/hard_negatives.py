"""Hard negatives for contrastive training, found exactly with a multiway tree of split points.

For an anchor and one of its positives, a hard negative is a row of another label whose inner product with the anchor
lies in a window just below the positive's. Padding every vector to the same length turns inner products into
distances, and a window of scores into an annulus around the anchor. Each node of the tree sends a row to the nearest
of its split points and knows, for every pair of them, how near to and how far from the one the rows below the other
are. A subtree is skipped when these ranges don't meet any of an anchor's annuli; the leaves that remain are compared
in full, so no result is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.runtime import new_work_dir

#: Split points of a node, and levels of nodes.
FANOUT, DEPTH = 8, 2
LEAVES = FANOUT**DEPTH
#: Rows of a leaf that one task holds; larger leaves are dealt out.
BLOCK = 1 << 16
#: Rows from which the split points are chosen. All rows are filed in the tree and measured.
SAMPLE = 4096
_LONGEST = float(1 << 53)  # squared lengths up to here have exact inner products


def integer_vectors(rows: DataFrame, scale: float) -> DataFrame:
    """(id, label, code, length2): vectors as 32-bit integers floor(scale * x), with their squared lengths.

    Left out: rows with a null id, label or vector, a null or non-finite component, or too long for exact products.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            vectors = b.column(2)
            sizes = np.diff(vectors.offsets.to_numpy())
            flat = np.floor(scale * vectors.values[vectors.offsets[0].as_py() : vectors.offsets[-1].as_py()].to_numpy(zero_copy_only=False).astype(np.float64))
            of = np.repeat(np.arange(len(b)), sizes)
            length2 = np.bincount(of, np.square(flat, where=np.isfinite(flat), out=np.full(len(flat), np.inf)), len(b))
            good = length2 < _LONGEST
            codes = np.where(good[of], flat, 0).astype("<i4")
            ends = np.r_[0, np.cumsum(4 * sizes)].astype(np.int32)
            code = pa.Array.from_buffers(pa.binary(), len(b), [None, pa.py_buffer(ends), pa.py_buffer(codes)])
            out = pa.RecordBatch.from_arrays([b.column(0), b.column(1), code, pa.array(length2)], ["id", "label", "code", "length2"])
            yield out.filter(pa.array(good))

    known = rows.select(F.col("id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<double>")).dropna()
    return known.mapInArrow(each, "id long, label long, code binary, length2 double")


def _matrix(codes: pa.Array, width: int) -> np.ndarray:
    """Codes as rows of numbers; shorter ones end in zeros."""
    offsets = np.frombuffer(codes.buffers()[1], np.int32)[codes.offset : codes.offset + len(codes) + 1]
    flat = np.frombuffer(codes.buffers()[2] or b"", "<i4", count=int(offsets[-1]) // 4)[offsets[0] // 4 :]
    sizes = np.diff(offsets) // 4
    out = np.zeros((len(codes), width))
    out[np.arange(width) < sizes[:, None]] = flat
    return out


@dataclass
class SplitTree:
    """The split points of each level (node, point, component) and the distances from each to the rows below another."""

    points: list[np.ndarray]
    length2: float  # squared length of all padded vectors
    sample: tuple[np.ndarray, np.ndarray, np.ndarray]  # ids, labels, vectors
    least: list[np.ndarray] | None = None
    most: list[np.ndarray] | None = None

    @classmethod
    def of(cls, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, length2: float) -> SplitTree:
        """Split points far from each other, chosen from the given rows."""
        tree = cls([], length2, (ids, labels, vectors))
        padded, node = tree.padded(vectors), np.zeros(len(ids), int)
        for level in range(DEPTH):
            points = np.zeros((FANOUT**level, FANOUT, padded.shape[1]))
            for k in np.unique(node):
                mine = padded[node == k]
                points[k] = mine[0]
                nearest = tree.distances(mine, points[k][:1])[:, 0]
                for i in range(1, FANOUT):
                    points[k, i] = mine[nearest.argmax()]
                    nearest = np.minimum(nearest, tree.distances(mine, points[k, i : i + 1])[:, 0])
            tree.points.append(points)
            node = node * FANOUT + next(tree.descend(padded, level, node))[2]
        return tree

    def padded(self, vectors: np.ndarray) -> np.ndarray:
        return np.column_stack([vectors, np.sqrt(np.maximum(self.length2 - np.square(vectors).sum(axis=1), 0))])

    def distances(self, padded: np.ndarray, points: np.ndarray, length2: np.ndarray | None = None) -> np.ndarray:
        own = self.length2 if length2 is None else length2[:, None]
        return np.sqrt(np.maximum(self.length2 + own - 2 * (padded @ points.T), 0))

    def descend(self, padded: np.ndarray, level: int = 0, node: np.ndarray | int = 0) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each level: every row's node, its distances to the node's split points, and the nearest of them."""
        node = np.zeros(len(padded), int) + node
        for points in self.points[level:]:
            away = np.empty((len(padded), FANOUT))
            for k in np.unique(node):
                away[node == k] = self.distances(padded[node == k], points[k])
            near = away.argmin(axis=1)
            yield node, away, near
            node = node * FANOUT + near

    def reached(self, vectors: np.ndarray, lows: np.ndarray, highs: np.ndarray) -> np.ndarray:
        """Which leaves may hold a row whose inner product with a vector is in one of its windows."""
        length2 = np.square(vectors).sum(axis=1)
        radius = lambda score: np.sqrt(np.maximum((self.length2 + length2)[:, None] - 2 * score, 0))
        inner, outer = np.where(lows > highs, np.inf, radius(highs)), np.where(lows > highs, -np.inf, radius(lows))
        slack = 1e-6 * np.sqrt(self.length2) + 1e-6
        alive, padded = np.ones((len(vectors), 1), bool), np.pad(vectors, ((0, 0), (0, 1)))
        for points, least, most in zip(self.points, self.least, self.most):
            below = np.zeros((len(vectors), len(points), FANOUT), bool)
            for k in range(len(points)):
                away = self.distances(padded, points[k], length2)[:, :, None]
                nearest = np.maximum(away - most[k], least[k] - away).max(axis=1)
                farthest = (away + most[k]).min(axis=1)
                meets = (inner[:, None] <= farthest[:, :, None] + slack) & (outer[:, None] >= nearest[:, :, None] - slack)
                below[:, k] = alive[:, k : k + 1] & meets.any(axis=2)
            alive = below.reshape(len(vectors), -1)
        return alive


def _measured(tree: SplitTree, filed: DataFrame, width: int) -> np.ndarray:
    """Set the tree's ranges from all filed rows; returns how many rows each leaf holds."""
    shapes = [(FANOUT**level, FANOUT, FANOUT) for level in range(DEPTH)]
    first = np.cumsum([0] + [int(np.prod(s)) for s in shapes])

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least, most, n = np.full(first[-1], np.inf), np.full(first[-1], -np.inf), np.zeros(first[-1], np.int64)
        for b in batches:
            for start, (node, away, near) in zip(first, tree.descend(tree.padded(_matrix(b.column(0), width)))):
                place = start + (node[:, None] * FANOUT + np.arange(FANOUT)) * FANOUT + near[:, None]
                np.minimum.at(least, place, away)
                np.maximum.at(most, place, away)
                np.add.at(n, place, 1)
        seen = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (seen, least[seen], most[seen], n[seen])], ["place", "least", "most", "n"])

    ranges = filed.select("code").mapInArrow(each, "place long, least double, most double, n long")
    found = ranges.groupBy("place").agg(F.min("least").alias("least"), F.max("most").alias("most"), F.sum("n").alias("n")).toArrow()
    place, values = found.column("place").to_numpy(), []
    for name, empty in (("least", np.inf), ("most", -np.inf), ("n", 0)):
        flat = np.full(first[-1], empty)
        flat[place] = found.column(name).to_numpy()
        values.append([flat[a:b].reshape(s) for a, b, s in zip(first, first[1:], shapes)])
    tree.least, tree.most = values[0], values[1]
    return values[2][-1][:, 0].ravel().astype(int)


@dataclass
class VectorIndex:
    """Rows filed in a split tree: (leaf, id, label, code)."""

    rows: DataFrame
    tree: SplitTree
    width: int
    parts: list[int]  # tasks that share each leaf

    @classmethod
    def build(cls, rows: DataFrame, sample: int = SAMPLE, block: int = BLOCK) -> VectorIndex | None:
        """File rows (id, label, code, length2); None if there are none. Of rows that share an id the least counts."""
        spark, folder = rows.sparkSession, new_work_dir(rows.sparkSession, "vector-index")
        once = rows.groupBy("id").agg(F.min(F.struct("label", "code", "length2")).alias("row")).select("id", "row.*")
        once.write.parquet(f"{folder}/rows")
        rows = spark.read.parquet(f"{folder}/rows")
        length2, size = rows.agg(F.max("length2"), F.max(F.octet_length("code"))).first()
        if size is None:
            return None
        width = size // 4
        chosen = rows.orderBy(F.xxhash64("id"), "id").limit(sample).select("id", "label", "code").toArrow().combine_chunks()
        ids, labels = (chosen.column(c).to_numpy() for c in ("id", "label"))
        tree = SplitTree.of(ids, labels, _matrix(chosen.column("code").combine_chunks(), width), length2)

        def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for b in batches:
                for node, _, near in tree.descend(tree.padded(_matrix(b.column(2), width))):
                    leaf = node * FANOUT + near
                yield pa.RecordBatch.from_arrays([pa.array(leaf), *b.columns], ["leaf", "id", "label", "code"])

        filed = rows.select("id", "label", "code").mapInArrow(file, "leaf long, id long, label long, code binary")
        filed.write.parquet(f"{folder}/filed")
        filed = spark.read.parquet(f"{folder}/filed")
        return cls(filed, tree, width, [max(1, -(-int(n) // block)) for n in _measured(tree, filed, width)])

    def best(self, queries: DataFrame, k: int, same_label: bool) -> DataFrame:
        """For each window of each query, the `k` other rows with the highest inner products in it, ties by smaller id.

        queries: id, label, code and equally long arrays lows and highs, the windows' ends (inclusive). Returns
        query_id, slot (the window's place in the arrays), rank, id, score.
        """
        tree, width, parts = self.tree, self.width, np.array(self.parts)
        exact = np.float32 if tree.length2 < 1 << 24 else np.float64
        names = ["grp", "kind", "id", "label", "code", "lows", "highs"]
        kinds = "grp long, kind int, id long, label long, code binary, lows array<long>, highs array<long>"

        def fits(score: np.ndarray, label: np.ndarray, ids: np.ndarray, other_labels: np.ndarray, other_ids: np.ndarray) -> np.ndarray:
            kin = label[:, None] == other_labels
            return np.where((kin if same_label else ~kin) & (ids[:, None] != other_ids), score, -np.inf)

        def unpacked(b: pa.RecordBatch) -> tuple[np.ndarray, ...]:
            ids, labels = (b.column(c).to_numpy() for c in ("id", "label"))
            lows, highs = (b.column(c) for c in ("lows", "highs"))
            slots = np.diff(lows.offsets.to_numpy())
            ends = np.full((2, len(b), max(slots.max(initial=0), 1)), [[[1]], [[0]]], np.float64)
            ends[:, np.arange(ends.shape[2]) < slots[:, None]] = [lows.flatten().to_numpy(), highs.flatten().to_numpy()]
            return ids, labels, _matrix(b.column("code"), width), ends[0], ends[1]

        def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """Queries to every part of the leaves they reach, once the sample's own hits have narrowed their windows."""
            for whole in batches:
                for lo in range(0, len(whole), 256):
                    b = whole.slice(lo, 256)
                    ids, labels, vectors, lows, highs = unpacked(b)
                    score = fits(vectors @ tree.sample[2].T, labels, ids, tree.sample[1], tree.sample[0])
                    if score.shape[1] >= k:
                        for s in range(lows.shape[1]):
                            inside = np.where((score >= lows[:, s : s + 1]) & (score <= highs[:, s : s + 1]), score, -np.inf)
                            lows[:, s] = np.maximum(lows[:, s], np.partition(inside, -k, axis=1)[:, -k])
                    query, leaf = np.nonzero(tree.reached(vectors, lows, highs))
                    times = parts[leaf]
                    part = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                    rows = b.take(pa.array(np.repeat(query, times)))
                    # The narrower windows travel with the query; slots keep their places.
                    slots = lows.shape[1]
                    ends = [
                        pa.ListArray.from_arrays(np.arange(0, slots * len(rows) + 1, slots, dtype=np.int32), pa.array(x[np.repeat(query, times)].ravel().astype(np.int64)))
                        for x in (lows, highs)
                    ]
                    grp = np.repeat(leaf, times) + LEAVES * part
                    yield pa.RecordBatch.from_arrays([pa.array(grp), pa.array(np.ones(len(rows), np.int32)), *rows.columns[:3], *ends], names)

        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """Each group's rows come first and are kept, then its queries pass by."""
            current, held, ready = None, [], None
            for whole in batches:
                grp, kind = whole.column(0).to_numpy(), whole.column(1).to_numpy()
                edges = np.flatnonzero(np.r_[True, (grp[1:] != grp[:-1]) | (kind[1:] != kind[:-1]), True])
                for lo, hi in zip(edges, edges[1:]):
                    if grp[lo] != current:
                        current, held, ready = grp[lo], [], None
                    b = whole.slice(lo, hi - lo)
                    if kind[lo] == 0:
                        held.append((b.column("id").to_numpy(), b.column("label").to_numpy(), _matrix(b.column("code"), width).astype(exact)))
                        continue
                    if ready is None and held:
                        ready, held = [np.concatenate(x) for x in zip(*held)], []
                    for at in range(0, len(b) if ready else 0, 64):
                        yield from hits(unpacked(b.slice(at, 64)), *ready)

        def hits(asked: tuple[np.ndarray, ...], ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> Iterator[pa.RecordBatch]:
            query, label, code, lows, highs = asked
            score = fits(code.astype(exact) @ vectors.T, label, query, labels, ids)
            for s in range(lows.shape[1]):
                q, r = np.nonzero((score >= lows[:, s : s + 1]) & (score <= highs[:, s : s + 1]))
                order = np.lexsort((ids[r], -score[q, r], q))
                q, r = q[order], r[order]
                first = np.arange(len(q)) - np.searchsorted(q, q) < k
                q, r = q[first], r[first]
                values = (query[q], np.full(len(q), s, np.int32), ids[r], score[q, r].astype(np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(v) for v in values], ["query_id", "slot", "id", "score"])

        sent = queries.select("id", "label", "code", "lows", "highs").mapInArrow(send, kinds)
        part = F.pmod(F.xxhash64("id"), F.element_at(F.array(*[F.lit(p) for p in self.parts]), (F.col("leaf") + 1).cast("int")))
        rows = self.rows.select(
            (F.col("leaf") + LEAVES * part).alias("grp"), F.lit(0).alias("kind"), "id", "label", "code",
            F.lit(None).cast("array<long>").alias("lows"), F.lit(None).cast("array<long>").alias("highs"),
        )
        met = rows.unionByName(sent).repartition("grp").sortWithinPartitions("grp", "kind")
        found = met.mapInArrow(compare, "query_id long, slot int, id long, score long")
        ranked = Window.partitionBy("query_id", "slot").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95), scale: float = 256.0) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the anchors among `rows`.

    rows: id, label, vector; other columns are ignored. anchors: a condition on id. An anchor's positives are the
    `positives` other rows of its label with the highest scores, and a pair's negatives the `negatives` rows of other
    labels with the highest scores between the given percentages of the positive's. A score is the inner product of
    vectors rounded down to integers after scaling; ties go to the smaller id. Rows lacking a label, a vector or a
    finite component take no part, shorter vectors are filled up with zeros, rows delivered twice count once, and an
    empty table or a pair without a negative gives no row.
    """
    spark = rows.sparkSession
    index = VectorIndex.build(integer_vectors(rows, scale))
    if index is None:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    asked, most = index.rows.where(anchors).select("id", "label", "code"), int(index.tree.length2) + 1
    anywhere = asked.withColumn("lows", F.array(F.lit(-most).cast("long"))).withColumn("highs", F.array(F.lit(most).cast("long")))
    folder = new_work_dir(spark, "positives")
    index.best(anywhere, positives, same_label=True).write.parquet(folder)
    near = spark.read.parquet(folder).select("query_id", (F.col("rank") - 1).alias("slot"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    low, high = (F.col("positive_score") * p / 100 for p in window)
    ends = F.sort_array(F.collect_list(F.struct("slot", F.ceil(low).alias("low"), F.floor(high).alias("high"))))
    windows = near.groupBy(F.col("query_id").alias("id")).agg(ends.alias("ends"))
    windows = asked.join(windows, "id").select("id", "label", "code", F.col("ends.low").alias("lows"), F.col("ends.high").alias("highs"))
    found = index.best(windows, negatives, same_label=False)
    return found.join(near, ["query_id", "slot"]).select(
        F.col("query_id").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"),
    )
