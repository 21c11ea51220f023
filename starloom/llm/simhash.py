"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

Two texts are linked when their 64-bit fingerprints differ in few bits. A fingerprint is cut into segments; two
fingerprints that differ in at most `max_bits` bits must nearly agree in one segment, so each fingerprint is looked up
under its own segment values and those within a small Hamming ball around them. Every pair that meets this way is then
verified on all 64 bits, so no link is missed and none is false.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.components import connected_components
from starloom.runtime import shared_dir

#: Lookups under one segment value that a task compares at a time; larger buckets are dealt out as pairs of parts.
BUCKET = 1 << 16
_SMALL = 8


def _fingerprint(text: str | None, shingle: int) -> int:
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes: only A-Z change, only ASCII blanks split
    if not words:
        return 0
    if len(words) <= shingle:
        return int(np.uint64(xxhash.xxh64_intdigest(b" ".join(words), 42)).astype(np.int64))
    joined = b" ".join(words)
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts = [0, *(gaps[: len(words) - shingle] + 1).tolist()]
    ends = [*gaps[shingle - 1 :].tolist(), len(joined)]
    digest, counts = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for i in range(0, len(starts), 1 << 16):
        part = np.array([digest(joined[a:b], 42) for a, b in zip(starts[i : i + (1 << 16)], ends[i : i + (1 << 16)])], np.uint64)
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(starts), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """(doc_id, code): the SimHash of each text over its word shingles, as a signed 64-bit number.

    Words are runs of anything but ASCII white space, A-Z lower-cased; repeated shingles count each time. A text of
    fewer words is one shingle; a null text or one without words has code 0.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            codes = pa.array([_fingerprint(t.as_py(), shingle) for t in b.column(1)], pa.int64())
            yield pa.RecordBatch.from_arrays([b.column(0), codes], ["doc_id", "code"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(each, "doc_id long, code long")


def _lookups(codes: DataFrame, max_bits: int, segments: int) -> DataFrame:
    """Each code under every key it is looked up by; `own` marks its own segment values.

    If two codes differ in at most m * a + b bits over m segments, one of the first b + 1 segments differs in at most
    a bits, or one of the others in at most a - 1.
    """
    near, first = divmod(max_bits, segments)
    width, wide, places, shift = 64 // segments, 64 % segments, [], 0
    for s in range(segments):
        bits = width + (s >= segments - wide)
        radius = near if s <= first else near - 1
        flips = {0} if radius >= 0 else set()
        for _ in range(radius):
            flips |= {f | 1 << i for f in flips for i in range(bits)}
        places += [(s, shift, (1 << bits) - 1, flip) for flip in sorted(flips)]
        shift += bits
    names = ("segment", "shift", "mask", "flip")
    places = F.array(*[F.struct(*[F.lit(v).cast("long").alias(n) for n, v in zip(names, p)]) for p in places])
    return codes.withColumn("at", F.explode(places)).select(
        F.expr("struct(at.segment, (shiftrightunsigned(code, int(at.shift)) & at.mask) ^ at.flip AS value)").alias("key"),
        "code", "doc_id", (F.col("at.flip") == 0).alias("own"),
    )


def _spanning_links(codes: np.ndarray, max_bits: int) -> tuple[list, list]:
    """Links that join whatever is connected among `codes`; each code is compared only with those not yet reached."""
    left, right, rest, queue = [], [], np.arange(len(codes)), []
    while len(rest):
        if not queue:
            queue, rest = [rest[:1]], rest[1:]
        wave = queue.pop()
        for i in wave:
            if not len(rest):
                break
            near = np.bitwise_count(codes[rest] ^ codes[i]) <= max_bits
            if near.any():
                found, rest = rest[near], rest[~near]
                left.append(np.full(len(found), i))
                right.append(found)
                queue.append(found)
    return left, right


def _linked(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Verified links among rows (group, code, doc_id, own) that arrive sorted by group."""
    held: list[np.ndarray] | None = None

    def links(rows: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        group, code, doc, own = rows
        if len(group) < 2:
            return
        begin = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
        size = np.diff(np.r_[begin, len(group)])
        of = np.repeat(np.arange(len(begin)), size)
        small = size[of] <= _SMALL
        left, right = [], []
        for step in range(1, _SMALL):
            at = np.flatnonzero((of[step:] == of[:-step]) & small[step:] & (own[step:] | own[:-step]))
            at = at[np.bitwise_count(code[at] ^ code[at + step]) <= max_bits]
            left.append(at)
            right.append(at + step)
        for g in np.flatnonzero((size > _SMALL) & np.logical_or.reduceat(own, begin)):
            lo = begin[g]
            a, b = _spanning_links(code[lo : lo + size[g]], max_bits)
            left += [x + lo for x in a]
            right += [x + lo for x in b]
        a, b = doc[np.concatenate(left)], doc[np.concatenate(right)]
        pairs = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)]), axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])

    for b in batches:
        new = [b.column(i).to_numpy(zero_copy_only=False) for i in range(4)]
        new[1] = new[1].view(np.uint64)
        rows = new if held is None else [np.concatenate(x) for x in zip(held, new)]
        if not len(rows[0]):
            continue
        cut = int(np.searchsorted(rows[0], rows[0][-1])) if rows[0][0] != rows[0][-1] else 0  # the last group may go on
        yield from links([x[:cut] for x in rows])
        held = [x[cut:] for x in rows]
    if held is not None:
        yield from links(held)


def near_links(codes: DataFrame, max_bits: int = 4, segments: int = 3, bucket: int = BUCKET) -> DataFrame:
    """(a, b) document pairs that connect every two distinct codes (doc_id, code) within `max_bits` bits.

    Within a crowded bucket a chain of links replaces the full set of pairs. A bucket of more than `bucket` lookups
    is dealt out: its rows fall into parts, and each pair of parts is compared in a group of its own.
    """
    rows = _lookups(codes, max_bits, segments)
    crowded = rows.where("own").groupBy("key").count().where(F.col("count") > bucket // 32)
    part = F.lit(0)
    if not crowded.isEmpty():
        parts = rows.groupBy("key").agg(F.ceil(F.count("*") / bucket).cast("int").alias("parts")).where("parts > 1")
        rows = rows.join(parts, "key", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
        rows = rows.withColumn("mine", F.pmod(F.xxhash64("code"), "parts").cast("int")).select(
            "*", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
        )
        part = F.least("mine", "other") * F.col("parts") + F.greatest("mine", "other")
    grouped = rows.select(F.xxhash64("key", part).alias("grp"), "code", "doc_id", "own")
    return (
        grouped.repartition("grp")
        .sortWithinPartitions("grp")
        .mapInArrow(lambda batches: _linked(batches, max_bits), "a long, b long")
        .distinct()
    )


def simhash_groups(docs: DataFrame, shingle: int = 4, max_bits: int = 4, segments: int = 3, bucket: int = BUCKET) -> DataFrame:
    """(doc_id, code, component_id): documents grouped by chains of fingerprints within `max_bits` bits.

    `component_id` is the smallest doc_id in the group, the document's own if it has no near copy. Texts without words
    share code 0 and are grouped like any others; exact copies share a code, so a text copied any number of times is
    compared once. Columns besides doc_id and text are ignored. An empty table gives an empty result.
    """
    shared_dir(docs.sparkSession)
    coded = fingerprints(docs, shingle).checkpoint()
    first = coded.groupBy("code").agg(F.min("doc_id").alias("doc_id"))
    groups = connected_components(near_links(first, max_bits, segments, bucket))
    named = first.join(groups, first.doc_id == groups.node, "left").select("code", F.coalesce("component", "doc_id").alias("component_id"))
    return coded.join(named, "code").select("doc_id", "code", "component_id")


def drop_near_copies(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """The documents without those that have a near copy with a smaller doc_id in their group."""
    kept = simhash_groups(docs, shingle, max_bits).where("doc_id = component_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(*docs.columns)
