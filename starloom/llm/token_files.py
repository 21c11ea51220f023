"""Token-id files: documents encoded, packed into few bytes an id, written in doc_id order and read back.

A file holds blocks of whole documents. Within a block ids are replaced by their rank of frequency, and a rank is
stored in as few bytes as it needs: the lengths of four ranks share one control byte, and control bytes stand apart
from the data, so that a block is decoded with table look-ups instead of a loop over ids. Blocks are rows of Parquet
files, which any store that Spark writes to can hold and which appear only when a write is complete.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.encode import TextEncoder, definition

#: Ids in a block at least, the last block of a file aside; a longer document is a block of its own size.
BLOCK_IDS = 1 << 21
_BLOCK = "part int, block int, doc_ids array<long>, lengths array<long>, ids binary, controls binary, data binary"
_CHUNK = 1 << 18

#: For each control byte: the lengths of its four ranks.
_LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def pack_ids(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """(ids by falling frequency, control bytes, data bytes) of unsigned 32-bit ids; equal counts go by id."""
    if len(ids) and int(ids.max()) < 1 << 20:
        counts = np.bincount(ids)
        values, place = np.flatnonzero(counts), ids
        order = np.lexsort((values, -counts[values]))
        rank = np.zeros(len(counts), "<u4")
        rank[values[order]] = np.arange(len(values), dtype="<u4")
    else:
        values, place, counts = np.unique(ids, return_inverse=True, return_counts=True)
        order = np.lexsort((values, -counts))
        rank = np.empty(len(values), "<u4")
        rank[order] = np.arange(len(values), dtype="<u4")
    controls, data = [], []
    for lo in range(0, len(ids), _CHUNK):
        ranks = rank[place[lo : lo + _CHUNK]]
        size = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
        padded = np.zeros(-(-len(size) // 4) * 4, np.uint8)
        padded[: len(size)] = size
        controls.append((padded.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8).tobytes())
        data.append(ranks.view(np.uint8).reshape(-1, 4)[np.arange(4) <= size[:, None]].tobytes())
    return values[order].astype("<u4").tobytes(), b"".join(controls), b"".join(data)


def unpack_ids(values: bytes, controls: bytes, data: bytes, count: int) -> np.ndarray:
    """The ids that `pack_ids` packed."""
    table, codes, packed = np.frombuffer(values, "<u4"), np.frombuffer(controls, np.uint8), np.frombuffer(data, np.uint8)
    out, at = np.empty(count, "<u4"), 0
    for lo in range(0, count, _CHUNK):
        n = min(_CHUNK, count - lo)
        size = _LENGTHS[codes[lo // 4 : lo // 4 + -(-n // 4)]].ravel()[:n]
        ranks = np.zeros((n, 4), np.uint8)
        total = int(size.sum())
        ranks[np.arange(4) < size[:, None]] = packed[at : at + total]
        out[lo : lo + n], at = table[ranks.view("<u4").ravel()], at + total
    return out


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2) -> None:
    """Encode every text (null: empty), end each document with `end_id` and write packed blocks to `path`.

    Files, and the documents in them, are in ascending doc_id order. doc_id must be unique and not null; columns
    besides doc_id and text are ignored; an empty table gives files without blocks.
    """
    model = definition(tokenizer)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, block = TextEncoder.of(model), TaskContext.get().partitionId(), 0
        docs, held, size = [], [], 0

        def full() -> pa.RecordBatch:
            ids = np.concatenate(held)
            row = [part, block, docs, [len(x) for x in held], *pack_ids(ids)]
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, schema)], schema=schema)

        for b in batches:
            for doc, ids in zip(b.column(0).to_pylist(), encoder.encode(t.as_py() for t in b.column(1))):
                docs.append(doc)
                held.append(np.append(ids, np.uint32(end_id)))
                size += len(held[-1])
                if size >= BLOCK_IDS:
                    yield full()
                    docs, held, size, block = [], [], 0, block + 1
        if docs:
            yield full()

    schema = pa.schema([
        ("part", pa.int32()), ("block", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
        ("ids", pa.binary()), ("controls", pa.binary()), ("data", pa.binary()),
    ])
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    rows.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id").mapInArrow(each, _BLOCK).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, ids): each document's ids as little-endian unsigned 32-bit integers; `start` ids come before it."""
    blocks = spark.read.schema(_BLOCK).parquet(path)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for row in range(b.num_rows):
                part, block, docs, lengths, *packed = (c[row].as_py() for c in b.columns)
                ends = np.cumsum([0, *lengths])
                raw = unpack_ids(*packed, int(ends[-1])).tobytes()
                for lo in range(0, len(docs), 1000):
                    n = len(docs[lo : lo + 1000])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([part] * n, pa.int32()), pa.array([block] * n, pa.int32()), pa.array(docs[lo : lo + n]), pa.array(ends[lo : lo + n]),
                         pa.array([raw[4 * a : 4 * e] for a, e in zip(ends[lo : lo + n], ends[lo + 1 : lo + n + 1])], pa.binary())],
                        ["part", "block", "doc_id", "within", "ids"],
                    )

    # Offsets in two steps: one row per file, then the blocks inside each file.
    sizes = blocks.select("part", "block", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x).alias("n"))
    files = sizes.groupBy("part").agg(F.sum("n").alias("n"))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("part", F.coalesce(F.sum("n").over(before.orderBy("part")), F.lit(0)).alias("file_start"))
    inside = F.coalesce(F.sum("n").over(before.partitionBy("part").orderBy("block")), F.lit(0))
    starts = sizes.select("part", "block", inside.alias("block_start")).join(files, "part").select("part", "block", (F.col("file_start") + F.col("block_start")).alias("begin"))
    docs = blocks.mapInArrow(each, "part int, block int, doc_id long, within long, ids binary")
    return docs.join(starts, ["part", "block"]).select("doc_id", (F.col("begin") + F.col("within")).alias("start"), "ids")
