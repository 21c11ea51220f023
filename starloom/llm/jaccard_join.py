"""Groups documents whose sets of word shingles overlap almost fully, by an exact size-aware similarity join.

Sets are split by size. Small sets list all subsets they may have in common with a similar set; two small sets are
similar if they meet under a subset that is large enough. Large sets would have too many subsets. They are looked up in
inverted lists instead, under their rarest shingles only: similar sets share one of these. What meets there is compared
in full, unless the sizes or the counts per hash range already rule it out. The boundary between small and large is
the one with the least estimated cost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm import textcols as tc
from starloom.operators.components import connected_components
from starloom.runtime import new_work_dir

#: Shingles are counted in this many cells, which tell frequent from rare ones well enough to order them.
CELL_BITS = 18
#: Largest size that may count as small.
MOST_SMALL = 40
#: Rows of an inverted list that are compared at once with each other; longer lists are first reduced to stars.
CROWD = 8
#: Rows of a long list that one task holds, and members compared with a text in one task.
BLOCK, MEMBERS = 1 << 13, 1 << 10
#: Bits that mark the documents whose texts are compared.
ID_BITS = 25
#: Hash ranges in which each set's shingles are counted: a few for the inverted lists, more for what meets there.
RANGES, FINE_RANGES = 32, 256


def shingle_sets(texts: pa.Array, words: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For blocks of rows: the sorted hashes of each row's distinct shingles, one row after the other, and the row ends."""
    data, rows = tc.text_bytes(texts)
    for lo, hi in tc.blocks(rows):
        codes, starts, ends, first = tc.words(data, rows[lo : hi + 1], tc.SPACED_WORDS)
        word, n = tc.span_hashes(codes, starts, ends), np.diff(first)
        count = np.where(n < words, np.minimum(n, 1), n - words + 1)
        until = np.r_[0, np.cumsum(count)]
        at = np.arange(until[-1]) + np.repeat(first[:-1] - until[:-1], count)
        stop, hashes = np.repeat(first[1:], count), np.zeros(len(at), np.uint64)
        for k in range(words):
            hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + np.where(at + k < stop, word[np.minimum(at + k, len(word) - 1)], np.uint64(1))
        hashes = tc.mixed(hashes)
        for a, b in zip(until.tolist(), until[1:].tolist()):
            hashes[a:b].sort()
        new = np.ones(len(hashes), bool)
        new[1:] = hashes[1:] != hashes[:-1]
        new[until[:-1][count > 0]] = True
        yield hashes[new], np.r_[0, np.cumsum(new)][until[1:]]


def _digests(hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One number for each set, equal for equal sets."""
    sums = np.r_[np.uint64(0), np.cumsum(tc.mixed(hashes + np.uint64(7)), dtype=np.uint64)]
    return tc.mixed(np.diff(sums[np.r_[0, ends]]) + np.diff(np.r_[0, ends]).astype(np.uint64)).view(np.int64)


def _spare(n: int, percent: int) -> int:
    """How many of a set's n shingles a similar set may lack."""
    return n - -(-n * percent // 100)


def _counted(hashes: np.ndarray, size: np.ndarray, ranges: int) -> np.ndarray:
    """How many shingles each set has in each hash range, modulo 256 like the differences taken later."""
    place = np.repeat(np.arange(len(size)), size) * ranges + (hashes % np.uint64(ranges)).astype(np.int64)
    return np.bincount(place, minlength=len(size) * ranges).astype(np.uint8).reshape(-1, ranges)


def _packed(counts: np.ndarray) -> pa.Array:
    ends = np.arange(len(counts) + 1, dtype=np.int32) * counts.shape[1]
    return pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(counts))])


def _unpacked(counts: pa.Array, ranges: int) -> np.ndarray:
    flat = np.frombuffer(counts.buffers()[2] or b"", np.int8)
    return flat[counts.offset * ranges : (counts.offset + len(counts)) * ranges].reshape(-1, ranges)


def _read_sets(docs: DataFrame, words: int) -> DataFrame:
    """Per document doc_id, digest, n, counts and, of small sets, the shingles; besides, how many fell into each cell."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(1 << CELL_BITS, np.int64)
        for b in batches:
            done = 0
            for hashes, ends in shingle_sets(b.column(1), words):
                cells += np.bincount((hashes >> np.uint64(64 - CELL_BITS)).astype(np.int64), minlength=len(cells))
                begins, size = np.r_[0, ends[:-1]], np.diff(np.r_[0, ends])
                small = [hashes[a : a + n].tobytes() if 0 < n <= MOST_SMALL else None for a, n in zip(begins.tolist(), size.tolist())]
                ids, none = b.column(0).slice(done, len(ends)), pa.nulls(len(ends), pa.int32())
                counts = _packed(_counted(hashes, size, FINE_RANGES))
                yield pa.RecordBatch.from_arrays([ids, pa.array(_digests(hashes, ends)), pa.array(size), counts, pa.array(small, pa.binary()), none], names)
                done += len(ends)
        cell = np.flatnonzero(cells).astype(np.int32)
        none, empty = pa.nulls(len(cell), pa.int64()), pa.nulls(len(cell), pa.binary())
        yield pa.RecordBatch.from_arrays([none, none, pa.array(cells[cell]), empty, empty, pa.array(cell)], names)

    names = ["doc_id", "digest", "n", "counts", "shingles", "cell"]
    return docs.mapInArrow(each, "doc_id long, digest long, n long, counts binary, shingles binary, cell int")


def _boundary(small: DataFrame, cells: np.ndarray, percent: int) -> int:
    """The size up to which listing subsets costs less than scanning inverted lists, over all small sets together."""
    usual = cells.mean()

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scans = np.zeros(MOST_SMALL + 1)
        for b in batches:
            for x in b.column(0):
                often = np.sort(cells[np.frombuffer(x.as_py(), np.uint64) >> np.uint64(64 - CELL_BITS)])
                scans[len(often)] += np.maximum(often[: _spare(len(often), percent) + 1] - usual, 1).sum()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(scans))), pa.array(scans)], ["n", "cost"])

    scan = dict(small.select("shingles").mapInArrow(each, "n long, cost double").groupBy("n").agg(F.sum("cost")).collect())  # one row per size
    sets = dict(small.groupBy("n").count().collect())
    gain = [scan.get(n, 0) - sets.get(n, 0) * sum(comb(n, k) for k in range(_spare(n, percent) + 1)) for n in range(MOST_SMALL + 1)]
    return int(np.cumsum(gain).argmax())


def _small_links(small: DataFrame, percent: int) -> DataFrame:
    """(a, b) digests of similar small sets: each is linked to the smallest set under every subset they share."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for digest, n, x in zip(*(c.to_pylist() for c in b.columns)):
                parts = tc.mixed(np.frombuffer(x, np.uint64) + np.uint64(11))
                whole = parts.sum(dtype=np.uint64)
                for k in range(_spare(n, percent) + 1):
                    left_out = np.array(list(combinations(parts, k)), np.uint64).reshape(comb(n, k), k).sum(axis=1, dtype=np.uint64)
                    key = (whole - left_out).view(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(key), *(pa.array(np.full(len(key), v)) for v in (n - k, n, digest))], ["subset", "common", "n", "digest"])

    subsets = small.select("digest", "n", "shingles").mapInArrow(each, "subset long, common long, n long, digest long")
    first = subsets.groupBy("subset", "common").agg(F.min(F.struct("n", "digest")).alias("first"))
    alike = 100 * F.col("common") >= percent * (F.col("n") + F.col("first.n") - F.col("common"))
    return subsets.join(first, ["subset", "common"]).where(alike).select(F.col("digest").alias("a"), F.col("first.digest").alias("b")).where("a != b").distinct()


def _list_entries(docs: DataFrame, words: int, percent: int, least: int, cells: np.ndarray) -> DataFrame:
    """Large sets under each of their rarest shingles, with their sizes and counts per hash range."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # copies within a task are dropped here, others where they meet
        for b in batches:
            for hashes, ends in shingle_sets(b.column(0), words):
                begins, size, digests = np.r_[0, ends[:-1]], np.diff(np.r_[0, ends]), _digests(hashes, ends)
                counts = _counted(hashes, size, RANGES)
                often, chosen, row = cells[hashes >> np.uint64(64 - CELL_BITS)], [], []
                for i, (a, n, digest) in enumerate(zip(begins.tolist(), size.tolist(), digests.tolist())):
                    if n >= max(least, 1) and digest not in seen:
                        seen.add(digest)
                        rare = np.argsort(often[a : a + n], kind="stable")[: _spare(n, percent) + 1]
                        chosen.append(hashes[a : a + n][rare])
                        row.append(np.full(len(rare), i))
                if len(seen) > 1 << 20:
                    seen.clear()
                if chosen:
                    row = np.concatenate(row)
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(chosen).view(np.int64)), pa.array(size[row]), pa.array(digests[row]), _packed(counts[row])], ["shingle", "n", "digest", "counts"])

    return docs.select("text").mapInArrow(each, "shingle long, n long, digest long, counts binary")


def _entries(b: pa.RecordBatch, ranges: int) -> list[np.ndarray]:
    """The columns of list entries: shingle, n, digest, counts and any others."""
    return [*(b.column(i).to_numpy() for i in range(3)), _unpacked(b.column(3), ranges), *(c.to_numpy() for c in b.columns[4:])]


def _possible(n: np.ndarray, counts: np.ndarray, m: np.ndarray, others: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets of these sizes and counts per hash range can be similar: the counts differ no more than the sets."""
    return np.abs((counts - others).astype(np.int16)).sum(axis=-1) * (100 + percent) <= (100 - percent) * (n + m)


def _meetings(entries: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) from short inverted lists, and the entries (shingle, n, a) of long ones as they are."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, long_list = None, None
        for b in batches:
            new = _entries(b, RANGES)
            rows = new if held is None else [np.concatenate(x) for x in zip(held, new)]
            if not len(rows[0]):
                continue
            # The last list may go on: its latest rows wait, all of them while it is short.
            cut = int(np.searchsorted(rows[0], rows[0][-1]))
            if len(rows[0]) - cut > CROWD:
                yield from met([x[:cut] for x in rows], long_list)
                yield members([x[cut:] for x in rows])
                long_list, held = rows[0][-1], None
            else:
                yield from met([x[:cut] for x in rows], long_list)
                held = [x[cut:] for x in rows]
        if held is not None:
            yield from met(held, long_list)

    def met(rows: list[np.ndarray], long_list: int | None) -> Iterator[pa.RecordBatch]:
        shingle, n, digest, counts = rows
        new = np.r_[True, (shingle[1:] != shingle[:-1]) | (digest[1:] != digest[:-1])][: len(shingle)]
        shingle, n, digest, counts = (x[new] for x in rows)
        begin = np.flatnonzero(np.r_[True, shingle[1:] != shingle[:-1]][: len(shingle)])
        size = np.diff(np.r_[begin, len(shingle)])
        size = np.repeat(size, size)
        crowded = (size > CROWD) | (shingle == long_list)
        if crowded.any():
            yield members([x[crowded] for x in (shingle, n, digest)])
        for step in range(1, CROWD):
            at = np.flatnonzero((shingle[step:] == shingle[:-step]) & ~crowded[step:])
            at = at[_possible(n[at], counts[at], n[at + step], counts[at + step], percent)]
            none = pa.nulls(len(at), pa.int64())
            yield pa.RecordBatch.from_arrays([none, none, pa.array(digest[at]), pa.array(digest[at + step])], names)

    def members(rows: list[np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*(pa.array(x) for x in rows[:3]), pa.nulls(len(rows[0]), pa.int64())], names)

    names = ["shingle", "n", "a", "b"]
    return entries.repartition("shingle").sortWithinPartitions("shingle", "n", "digest").mapInArrow(each, "shingle long, n long, a long, b long")


def _likely(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The `pairs` (a, b) of digests that the finer counts don't rule out."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            n, m = (b.column(i).to_numpy() for i in (2, 3))
            keep = _possible(n, _unpacked(b.column(4), FINE_RANGES), m, _unpacked(b.column(5), FINE_RANGES), percent)
            yield pa.RecordBatch.from_arrays(b.columns[:2], ["a", "b"]).filter(pa.array(keep))

    a, b = (classes.select(F.col("digest").alias(c), F.col("n").alias(f"{c}_n"), F.col("counts").alias(f"{c}_counts")) for c in ("a", "b"))
    return pairs.join(a, "a").join(b, "b").select("a", "b", "a_n", "b_n", "a_counts", "b_counts").mapInArrow(each, "a long, b long")


def _across(entries: DataFrame, classes: DataFrame, percent: int, block: int) -> DataFrame:
    """(a, b): the possible pairs in long lists (shingle, n, a, grp) whose sets are not yet in one group."""
    lists = entries.groupBy("shingle").agg(F.ceil(F.count("*") / block).cast("int").alias("parts"), F.min("grp").alias("low"), F.max("grp").alias("high"))
    counts = classes.select(F.col("digest").alias("a"), "counts")
    rows = entries.join(lists.where("low != high").drop("low", "high"), "shingle").join(counts, "a").withColumn("mine", F.pmod(F.xxhash64("a"), "parts").cast("int"))
    # Each pair of a list's parts is compared in one place.
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    place = F.xxhash64("shingle", F.least("mine", "other"), F.greatest("mine", "other"))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for b in batches:
            new = _entries(b, FINE_RANGES)
            rows = new if held is None else [np.concatenate(x) for x in zip(held, new)]
            edges = np.flatnonzero(np.r_[True, rows[0][1:] != rows[0][:-1]][: len(rows[0])]).tolist()
            for lo, hi in zip(edges, edges[1:]):
                yield from pairs([x[lo:hi] for x in rows])
            held = [x[edges[-1] :] for x in rows] if edges else None
        if held is not None:
            yield from pairs(held)

    def pairs(rows: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        _, n, digest, counts, grp = rows
        for i in range(len(n) - 1):  # sorted by size: only the next few sizes can be similar
            upto = np.searchsorted(n, 100 * n[i] // percent, "right")
            at = i + 1 + np.flatnonzero(grp[i + 1 : upto] != grp[i])
            at = at[_possible(n[i], counts[i], n[at], counts[at], percent)]
            if len(at):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), digest[i])), pa.array(digest[at])], ["a", "b"])

    dealt = rows.select(place.alias("place"), "n", "a", "counts", "grp").repartition("place").sortWithinPartitions("place", "n")
    return dealt.mapInArrow(each, "a long, b long").distinct()


def _among(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """`docs` without most of those whose doc_id is not in `ids`, told by one bit for each hash: 4 MB at any size."""
    cell = F.pmod(F.xxhash64("doc_id"), F.lit(1 << ID_BITS)) + 1
    marked = ids.select(F.bitmap_bucket_number(cell).alias("bucket"), F.bitmap_bit_position(cell).alias("bit"))
    maps = F.broadcast(marked.groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("bits")))
    looked_up = docs.withColumn("bucket", F.bitmap_bucket_number(cell)).withColumn("bit", F.bitmap_bit_position(cell)).join(maps, "bucket")
    return looked_up.where("int(conv(hex(substring(bits, int(bit div 8) + 1, 1)), 16, 10)) & shiftleft(1, int(bit % 8)) != 0").select(*docs.columns)


def _similar(docs: DataFrame, classes: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of the `pairs` (a, b) of digests whose sets are similar, by the documents' texts.

    Each text `a` is held once by every task that compares some of its partners with it.
    """
    parts = pairs.groupBy("a").agg(F.ceil(F.count("*") / MEMBERS).cast("int").alias("parts"))
    second = pairs.join(parts, "a").select("a", F.pmod(F.xxhash64("b"), "parts").cast("int").alias("part"), F.col("b").alias("digest"))
    first = parts.select("a", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("a").alias("digest"))
    wanted = first.unionByName(second).join(classes.select("digest", F.col("first").alias("doc_id")), "digest")
    folder = new_work_dir(docs.sparkSession, "compared-sets")
    wanted.write.parquet(folder)
    wanted = docs.sparkSession.read.parquet(folder)
    rows = _among(docs, wanted).join(wanted, "doc_id").select("a", "part", (F.col("digest") != F.col("a")).alias("later"), "digest", "text")

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held, size = None, np.zeros(0, np.uint64), 0
        for b in batches:
            digest, a, found, done = b.column(3).to_numpy(), b.column(0).to_numpy(), [], 0
            for hashes, ends in shingle_sets(b.column(4), words):
                for lo, hi, own in zip(np.r_[0, ends[:-1]].tolist(), ends.tolist(), _digests(hashes, ends).tolist()):
                    if own != digest[done]:
                        pass  # another text under the same doc_id
                    elif own == a[done]:
                        current, held, size = own, hashes[lo:hi], hi - lo
                    elif a[done] == current:
                        common = np.count_nonzero(held[np.minimum(np.searchsorted(held, hashes[lo:hi]), size - 1)] == hashes[lo:hi])
                        if 100 * common >= percent * (size + hi - lo - common):
                            found.append(done)
                    done += 1
            yield pa.RecordBatch.from_arrays([pa.array(a[found]), pa.array(digest[found])], ["a", "b"])

    dealt = rows.repartition("a", "part").sortWithinPartitions("a", "part", "later")
    return dealt.mapInArrow(each, "a long, b long").distinct()


def _merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """(digest, grp): the groups after joining those that `links` (a, b) between digests connect."""
    a, b = (groups.select(F.col("digest").alias(c), F.col("grp").alias(f"{c}_grp")) for c in ("a", "b"))
    between = links.join(a, "a").join(b, "b").select(F.col("a_grp").alias("a"), F.col("b_grp").alias("b"))
    found = connected_components(between)
    return groups.join(found, F.col("grp") == F.col("node"), "left").select("digest", F.coalesce("component", "grp").alias("grp"))


def jaccard_groups(docs: DataFrame, words: int = 3, percent: int = 90, small: int | None = None, block: int = BLOCK) -> DataFrame:
    """(doc_id, n_shingles, component_id): documents in groups linked by sets of shingles that are `percent` % alike.

    Two sets are alike if their intersection has at least this share of their union. A set holds the distinct runs of
    `words` words (anything but ASCII white space, A-Z lower-cased); a text of fewer words is one run. component_id is
    the smallest doc_id reachable over links, the document's own if it has none. Texts that are null or have no words
    have empty sets, which are linked with nothing. Equal sets are compared once, however many documents share them;
    other columns are ignored and an empty table gives an empty result. small: the largest size whose subsets are
    listed, chosen by cost unless given.
    """
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "jaccard")
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    read = kept(_read_sets(docs, words), "sets")
    counted = read.where("cell IS NOT NULL").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    cells = np.zeros(1 << CELL_BITS, np.int64)
    cells[counted.column("cell").to_numpy()] = counted.column("n").to_numpy()
    sets = read.where("cell IS NULL")
    classes = kept(sets.where("n > 0").groupBy("digest").agg(F.min("doc_id").alias("first"), F.min("n").alias("n"), F.first("counts").alias("counts")), "classes")
    short = sets.where("shingles IS NOT NULL").select("digest", "n", "shingles").dropDuplicates(["digest"])
    short = kept(short, "small")
    if small is None:
        small = _boundary(short, cells, percent)
    links = kept(_small_links(short.where(F.col("n") <= small), percent), "small-links")

    # A large set can be similar to the largest of the small ones, which are therefore in the lists as well.
    met = kept(_meetings(_list_entries(docs, words, percent, -(-(small + 1) * percent // 100), cells), percent), "met")
    long_lists = met.where("b IS NULL").drop("b").distinct()
    # Near copies are many in a long list, so all are first compared with one of about their size.
    near_size = ["shingle", F.floor(F.log("n") / np.log(100 / percent)).alias("class")]
    star = long_lists.select(*near_size, "a").groupBy("shingle", "class").agg(F.min("a").alias("middle"))
    stars = long_lists.select(*near_size, "a").join(star, ["shingle", "class"]).select(F.col("middle").alias("a"), F.col("a").alias("b")).where("a != b")
    pairs = kept(met.where("b IS NOT NULL").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).unionByName(stars).distinct(), "pairs")
    likely = kept(_likely(pairs, classes, percent), "likely")
    links = links.unionByName(kept(_similar(docs, classes, likely, words, percent), "links"))
    groups = kept(_merged(classes.select("digest", F.col("first").alias("grp")), links), "first-groups")
    rest = _across(long_lists.join(groups.withColumnRenamed("digest", "a"), "a").select("shingle", "n", "a", "grp"), classes, percent, block)
    rest = kept(rest.join(pairs, ["a", "b"], "left_anti"), "rest")
    if not rest.isEmpty():
        groups = _merged(groups, kept(_similar(docs, classes, rest, words, percent), "more-links"))
    return sets.join(groups, "digest", "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("grp", "doc_id").alias("component_id"))
