"""Benchmark passages inside training documents, found by winnowing.

Of every few neighbouring word k-grams the one with the smallest hash is kept, by the same rule in documents and
benchmark items. A shared run of `window` words holds the same k-grams on both sides, so at least one kept k-gram is
shared as well. Documents and items are joined on these, and each hit is extended over the words around it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm import textcols as tc
from starloom.runtime import new_work_dir

#: Bits of the map of benchmark hashes that each task checks first. It only saves shuffling: whatever passes is joined.
MAP_BITS = 22
_GRAMS = "id long, n_words long, at long, kind int, hash long, gram string, before array<string>, after array<string>"


def _marks(hashes: np.ndarray, ends: np.ndarray, k: int, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and values of the kept k-grams. ends: for each word, the word after the last one of its text.

    Of the k-grams inside each run of `span` words the smallest is kept, the rightmost of equals.
    """
    n = len(hashes)
    if n < span:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    grams = np.zeros(n - k + 1, np.uint64)
    for j in range(k):
        grams = grams * np.uint64(0xD6E8FEB86659FD93) + hashes[j : n - k + 1 + j]
    grams = tc.mixed(grams)
    best, at = grams[: n - span + 1].copy(), np.arange(n - span + 1)
    for j in range(1, span - k + 1):
        other = grams[j : n - span + 1 + j]
        less = other <= best
        best = np.where(less, other, best)
        at[less] = np.flatnonzero(less) + j
    at = at[np.arange(n - span + 1) + span <= ends[: n - span + 1]]
    at = at[np.r_[True, at[1:] != at[:-1]]] if len(at) else at
    return at, grams[at]


def _grams(rows: DataFrame, k: int, window: int, whole: list[int], known: bytes | None, items: bool) -> DataFrame:
    """A row for each text with its word count, and one for each kept k-gram with up to window - k words either side.

    whole: lengths of benchmark items shorter than a window, which are looked up in full at every place (`kind` is
    their length, else 0). known: map of the hashes worth returning. items: short texts give their whole sequence.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = None if known is None else np.unpackbits(np.frombuffer(known, np.uint8), bitorder="little").view(bool)
        for b in batches:
            ids = b.column(0).to_numpy(zero_copy_only=False)
            data, rows = tc.text_bytes(b.column(1))
            for lo, hi in tc.blocks(rows):
                codes, starts, ends, first = tc.words(data, rows[lo : hi + 1], tc.PLAIN_WORDS)
                hashes, counts = tc.span_hashes(codes, starts, ends), np.diff(first)
                owner, limit = np.repeat(np.arange(hi - lo), counts), np.repeat(first[1:], counts)
                found = [(0, k, *_marks(hashes, limit, k, window))]
                for n in whole:
                    at, value = _marks(hashes, limit, n, n)
                    keep = counts[owner[at]] == n if items else slice(None)
                    found.append((n, n, at[keep], value[keep]))
                yield pa.RecordBatch.from_pylist(
                    [{"id": int(i), "n_words": int(c)} for i, c in zip(ids[lo:hi], counts)], schema=SCHEMA
                )
                text, out = codes.tobytes(), []

                def word(i: int) -> str:
                    return text[starts[i] : ends[i]].decode("utf-8", "replace")

                for kind, length, at, value in found:
                    value = value + np.uint64(kind)
                    if bits is not None:
                        keep = bits[(value >> np.uint64(64 - MAP_BITS)).astype(np.int64)]
                        at, value = at[keep], value[keep]
                    reach = 0 if kind else window - length
                    for i, v in zip(at.tolist(), value.view(np.int64).tolist()):
                        low, high = int(first[owner[i]]), int(limit[i])
                        out.append({
                            "id": int(ids[lo + owner[i]]), "at": i - low, "kind": kind, "hash": v,
                            "gram": " ".join(map(word, range(i, i + length))),
                            "before": [word(j) for j in range(i - 1, max(low, i - reach) - 1, -1)],
                            "after": [word(j) for j in range(i + length, min(high, i + length + reach))],
                        })
                    for j in range(0, len(out), 20_000):
                        yield pa.RecordBatch.from_pylist(out[j : j + 20_000], schema=SCHEMA)
                    out = []

    return rows.mapInArrow(each, _GRAMS)


SCHEMA = pa.schema([
    ("id", pa.int64()), ("n_words", pa.int64()), ("at", pa.int64()), ("kind", pa.int32()), ("hash", pa.int64()),
    ("gram", pa.string()), ("before", pa.list_(pa.string())), ("after", pa.list_(pa.string())),
])


def _same(mine: str, theirs: str) -> F.Column:
    """How many words agree before the first difference."""
    differs = F.expr(f"array_position(zip_with({mine}, {theirs}, (x, y) -> x <=> y), false)")
    return F.when(differs > 0, differs - 1).otherwise(F.size(mine)).cast("long")


def benchmark_spans(docs: DataFrame, benchmark: DataFrame, window: int = 10, k: int = 5) -> tuple[DataFrame, DataFrame]:
    """(word counts by doc_id, spans): spans (doc_id, item_id, start, stop) of words that documents share with items.

    A span is a run of at least `window` words that stands in the item as well, or a whole item of fewer words. Words
    are runs of letters, digits and non-ASCII characters, A-Z lower-cased. Longer shared runs come as overlapping
    spans. Null texts have no words; items without words match nothing; repeated items and texts count like others.
    """
    spark = docs.sparkSession
    lengths = list(range(1, window))
    base = new_work_dir(spark, "decontaminate")
    _grams(benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")), k, window, lengths, None, True).write.parquet(f"{base}/items")
    items = spark.read.parquet(f"{base}/items").where("hash is not null")
    whole = sorted(r.kind for r in items.select("kind").distinct().collect() if r.kind)  # at most window - 1 lengths
    slot = F.shiftrightunsigned("hash", 64 - MAP_BITS) + 1
    known = bytearray(1 << (MAP_BITS - 3))
    for part, bits in items.groupBy(F.bitmap_bucket_number(slot)).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot))).collect():
        known[(part - 1) * 4096 : part * 4096] = bits  # 4 KB a row, 2 ** (MAP_BITS - 15) rows at most
    _grams(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), k, window, whole, bytes(known), False).write.parquet(f"{base}/docs")
    texts = spark.read.parquet(f"{base}/docs")
    theirs = items.select("hash", "kind", "gram", F.col("id").alias("item_id"), F.col("before").alias("b"), F.col("after").alias("a")).distinct()
    hits = (
        texts.where("hash is not null").drop("n_words").join(theirs, ["hash", "kind", "gram"])
        .withColumn("left", _same("before", "b")).withColumn("right", _same("after", "a"))
        .withColumn("length", F.when(F.col("kind") > 0, F.col("kind")).otherwise(k))
        .where(F.expr(f"kind > 0 or left + length + right >= {window}"))
    )
    spans = hits.select(F.col("id").alias("doc_id"), "item_id", (F.col("at") - F.col("left")).alias("start"), (F.col("at") + F.col("length") + F.col("right")).alias("stop"))
    return texts.where("n_words is not null").select(F.col("id").alias("doc_id"), "n_words"), spans.distinct()


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10, k: int = 5) -> DataFrame:
    """For every document: n_words, n_hit (words inside shared spans), item_ids (sorted as strings), contaminated.

    See `benchmark_spans` for what counts as shared. Documents without words have zeros and no items.
    """
    counts, spans = benchmark_spans(docs, benchmark, window, k)
    earlier = Window.partitionBy("doc_id").orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.coalesce(F.max("stop").over(earlier), F.lit(0))
    found = (
        spans.withColumn("new", F.greatest(F.lit(0), F.col("stop") - F.greatest("start", covered)))
        .groupBy("doc_id")
        .agg(F.sum("new").alias("n_hit"), F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    )
    return counts.join(found, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"), F.coalesce(F.col("n_hit") > 0, F.lit(False)).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10, k: int = 5) -> DataFrame:
    """The documents that share no window of words with any benchmark item."""
    dirty = contamination(docs, benchmark, window, k).where("contaminated").select("doc_id")
    return docs.join(dirty, "doc_id", "left_anti").select(*docs.columns)
