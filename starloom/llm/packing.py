"""Packing of tokenised documents into as few fixed-length training sequences as possible.

Only the lengths matter for a packing, and there are at most `capacity` of them. So the documents are counted by
length on the cluster, the packing is planned on those counts (how many sequences take which lengths), and each
document then finds its place by its number among those of equal length. The plan covers all documents at once, and
its size doesn't grow with their number.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.encode import TextEncoder, definition
from starloom.runtime import new_work_dir

#: (length, first item, first sequence, items per sequence, offset of the first one, items)
Placement = tuple[int, int, int, int, int, int]


def best_fit(counts: dict[int, int], capacity: int) -> tuple[int, list[Placement]]:
    """Best-fit decreasing: each item, longest first, goes to the fullest sequence that still has room for it."""
    room: dict[int, list[tuple[int, int]]] = {}  # free space: ranges of sequences (first, how many)
    frees: list[int] = []
    used, plan = 0, []

    def put(free: int, first: int, n: int) -> None:
        if free and n:
            if free not in room:
                room[free] = []
                insort(frees, free)
            room[free].append((first, n))

    for length in sorted(counts, reverse=True):
        left, done = counts[length], 0
        while left:
            at = bisect_left(frees, length)
            if at < len(frees):
                free = frees[at]
                first, n = room[free].pop()
                if not room[free]:
                    del room[free], frees[at]
            else:
                free, first, n = capacity, used, math.ceil(left / (capacity // length))
                used += n
            each = min(free // length, left)
            full = min(n, left // each)
            plan.append((length, done, first, each, capacity - free, each * full))
            put(free - each * length, first, full)
            put(free, first + full, n - full)
            left, done = left - each * full, done + each * full
    return used, plan


class _Completion:
    """Bin completion: sequences are filled one kind at a time, each around the longest item left."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.counts, self.capacity = dict(counts), capacity
        self.lengths = sorted(counts)
        self.reachable: tuple[object, list[int]] = (None, [])  # the sums of the filling in hand, and whose they are

    def take(self, filling: Counter, times: int) -> None:
        for length, n in filling.items():
            before = self.counts[length]
            self.counts[length] = before - n * times
            if before and not self.counts[length]:
                del self.lengths[bisect_left(self.lengths, length)]
            elif not before and self.counts[length]:
                insort(self.lengths, length)

    def _sums(self, spare: Callable[[int], int], free: int) -> list[int]:
        """Bit s of the i-th number: some of the first i lengths add up to s, at most `free`."""
        sums, within = [1], (1 << free + 1) - 1
        for length in self.lengths:
            bits, step = sums[-1], 1
            n = min(spare(length), free // length)
            while n:
                bits |= bits << min(step, n) * length
                n, step = n - min(step, n), 2 * step
            sums.append(bits & within)
        return sums

    def fillings(self) -> Iterator[tuple[int, Counter, int]]:
        """(waste, filling, times) for every undominated filling around the longest item, least waste first.

        Left out are fillings that could take one more item, or a longer one in place of another. Each is offered for as
        many sequences as the items allow, then for fewer.

        Whoever takes a filling must give it back before asking for the next one: a search holds thousands of these
        iterators, so they read the items left from the shared counts instead of keeping copies.
        """
        longest, lengths, counts, me = self.lengths[-1], self.lengths, self.counts, object()
        free = self.capacity - longest

        def spare(length: int) -> int:
            return counts[length] - (length == longest)

        def adds_up(top: int, rest: int) -> int:
            """Whether some of the first `top` lengths add up to `rest`."""
            if self.reachable[0] is not me:
                self.reachable = me, self._sums(spare, free)
            return self.reachable[1][top] >> rest & 1

        def exactly(rest: int, top: int) -> Iterator[Counter]:
            """Choices from the first `top` lengths that add up to `rest`, long items first."""
            if not rest:
                yield Counter()
                return
            for i in range(min(top, bisect_right(lengths, rest)) - 1, -1, -1):
                length = lengths[i]
                for k in range(min(spare(length), rest // length), 0, -1):
                    if adds_up(i, rest - k * length):
                        for others in exactly(rest - k * length, i):
                            others[length] = k
                            yield others
                if not adds_up(i, rest):
                    return

        def dominated(waste: int, filling: Counter) -> bool:
            if any(counts[k] > filling[k] for k in lengths[: bisect_right(lengths, waste)]):
                return True
            larger = (k for length in filling if length != longest for k in lengths[bisect_right(lengths, length) : bisect_right(lengths, length + waste)])
            return any(counts[k] > filling[k] for k in larger)

        for total in range(free, -1, -1):
            if adds_up(len(lengths), total):
                for filling in exactly(total, len(lengths)):
                    filling[longest] += 1
                    if not dominated(free - total, filling):
                        for times in range(min(counts[k] // n for k, n in filling.items()), 0, -1):
                            yield free - total, filling, times


def plan_sequences(counts: dict[int, int], capacity: int, nodes: int = 20_000) -> tuple[int, list[Placement]]:
    """(sequences, placements) for `counts` items of each length, in as few sequences as found.

    Starts from the best-fit packing. Unless that meets the lower bound (all items end to end), a branch-and-bound
    search fills sequences around the longest item left and gives a branch up once its waste rules out a better
    packing. Without a limit it finds the fewest. It ends after `nodes` fillings and keeps the best packing so far.
    """
    counts = {k: n for k, n in counts.items() if n}
    total = sum(k * n for k, n in counts.items())
    fewest = max(math.ceil(total / capacity), sum(n for k, n in counts.items() if 2 * k > capacity))
    best, plan = best_fit(counts, capacity)
    state, path, stack, waste = _Completion(counts, capacity), [], [], 0
    if best > fewest:
        stack.append(state.fillings())
    while stack and nodes and best > fewest:
        step = next(stack[-1], None)
        if step is None:
            stack.pop()
            if path:
                filling, times, lost = path.pop()
                state.take(filling, -times)
                waste -= lost
            continue
        nodes -= 1
        lost, filling, times = step
        if waste + lost * times > (best - 1) * capacity - total:
            continue
        state.take(filling, times)
        path.append((filling, times, lost * times))
        waste += lost * times
        if state.lengths:
            stack.append(state.fillings())
            continue
        best, plan = _placed([(f, t) for f, t, _ in path], capacity)
        stack.append(iter(()))  # back to the last choice
    return best, plan


def _placed(kinds: list[tuple[Counter, int]], capacity: int) -> tuple[int, list[Placement]]:
    plan, done, first = [], Counter(), 0
    for filling, times in kinds:
        at = 0
        for length, n in sorted(filling.items(), reverse=True):
            plan.append((length, done[length], first, n, at, n * times))
            done[length] += n * times
            at += n * length
        first += times
    return first, plan


def pack(pieces: DataFrame, capacity: int, nodes: int = 20_000) -> DataFrame:
    """`pieces` with `sequence_id` and `offset`: each row's sequence of `capacity` places and its first place there.

    Rows need doc_id, piece and length (1 to `capacity`); other columns pass through. Sequences are filled from 0
    without gaps. Equal lengths, however common, are numbered in separate groups; an empty table gives no rows.
    """
    spark = pieces.sparkSession
    groups = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    sizes = rows.groupBy("length", "_group").count()
    earlier = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("_before", F.coalesce(F.sum("count").over(earlier), F.lit(0))).drop("count")
    counts = {r.length: r.n for r in rows.groupBy("length").agg(F.count("*").alias("n")).collect()}  # `capacity` rows at most
    _, plan = plan_sequences(counts, capacity, nodes)
    placed = spark.createDataFrame(plan, "length long, _first long, _sequence long, _each long, _at long, _items long")
    inside = Window.partitionBy("length", "_group").orderBy("doc_id", "piece")
    rows = rows.withColumn("_row", F.row_number().over(inside) - 1).join(sizes, ["length", "_group"])
    rows = rows.withColumn("_nth", F.col("_before") + F.col("_row"))
    # The plan has a few rows per length, whatever the number of documents.
    found = rows.join(F.broadcast(placed), (rows.length == placed.length) & (F.col("_nth") >= F.col("_first")) & (F.col("_nth") < F.col("_first") + F.col("_items")))
    return found.select(
        *[rows[c] for c in pieces.columns],
        F.expr("_sequence + (_nth - _first) div _each").alias("sequence_id"),
        (F.col("_at") + (F.col("_nth") - F.col("_first")) % F.col("_each") * rows.length).alias("offset"),
    )


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int = 1) -> DataFrame:
    """(doc_id, piece, start, length, ids): every text encoded, ended with `end_id` and cut where it is too long.

    A null or empty text is its end id alone. ids are little-endian unsigned 32-bit integers. The rows are written to
    the shared work folder once and read from there.
    """
    model = definition(tokenizer)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder.of(model)
        for b in batches:
            rows, size = [], 0
            for doc, ids in zip(b.column(0).to_pylist(), encoder.encode(t.as_py() for t in b.column(1))):
                ids = np.append(ids, np.uint32(end_id))
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start : start + capacity]
                    rows.append((doc, piece, start, len(part), part.tobytes()))
                    size += len(part)
                    if size > 1 << 21:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                        rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())])
    path = new_work_dir(docs.sparkSession, "pieces")
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    rows.mapInArrow(each, "doc_id long, piece int, start long, length long, ids binary").write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.parquet(path)
