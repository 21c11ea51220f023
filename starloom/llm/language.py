"""Language identification with high-dimensional letter vectors.

Every letter has a fixed random vector of +1 and -1. A run of three letters is the product of their vectors, each
rotated by its place, so that different runs are nearly orthogonal. A text is the sum over its runs, a language the
sum over its sample texts, and a text belongs to the language whose vector has the largest cosine with its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.textcols import mixed

DIMENSIONS = 1024
UNDETERMINED = "und"
#: Characters of text, and different letter runs, that a task turns into vectors at a time.
_TEXT, _RUNS = 1 << 18, 4096


@cache
def _letters() -> np.ndarray:
    """For each code point below 0x30000: is it a letter?"""
    return np.array([chr(i).isalpha() for i in range(0x30000)])


def _vectors(points: np.ndarray) -> np.ndarray:
    """The vector of each code point, drawn from a hash of it; code point 0 stands for what parts words."""
    words = mixed(points.astype(np.uint64)[:, None] * np.uint64(DIMENSIONS) + np.arange(1, DIMENSIONS // 64 + 1, dtype=np.uint64))
    bits = np.unpackbits(words.astype("<u8").view(np.uint8), axis=1, bitorder="little")
    return 2 * bits.astype(np.int8) - 1


def _text_vectors(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(sum of letter-run vectors of each text, number of letters)."""
    texts_points = [np.frombuffer(t.lower().encode("utf-32-le", "surrogatepass"), "<u4") for t in texts]
    of = np.repeat(np.arange(len(texts)), [len(p) + 2 for p in texts_points])
    zero = np.zeros(1, "<u4")
    flat = np.concatenate([x for p in texts_points for x in (zero, p, zero)]) if texts else zero[:0]
    letter = _letters()[np.minimum(flat, 0x2FFFF)]
    letters = np.bincount(of[letter], minlength=len(texts))
    kept = letter | (np.diff(of, prepend=-1) != 0)  # letters, a gap before each text
    kept[1:] |= letter[:-1]  # and one after each word
    points, symbol = np.unique(np.where(letter, flat, 0)[kept], return_inverse=True)
    of, size = of[kept], len(points)
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    if len(of) < 3:
        return out, letters
    same = of[2:] == of[:-2]
    runs, counts = np.unique((((of[2:] * size + symbol[:-2]) * size + symbol[1:-1]) * size + symbol[2:])[same], return_counts=True)
    kinds, column = np.unique(runs % size**3, return_inverse=True)
    row, v = runs // size**3, _vectors(points)
    rotated, twice = np.roll(v, 1, axis=1), np.roll(v, 2, axis=1)
    for lo in range(0, len(kinds), _RUNS):
        k, here = kinds[lo : lo + _RUNS], (column >= lo) & (column < lo + _RUNS)
        table = np.zeros((len(texts), len(k)), np.float32)
        table[row[here], column[here] - lo] = counts[here]
        out += table @ (twice[k // size**2] * rotated[k // size % size] * v[k % size]).astype(np.float32)
    return out, letters


def _grouped(column: pa.Array) -> Iterator[tuple[int, list[str]]]:
    first, group, size = 0, [], 0
    for i, text in enumerate(column):
        group.append(text.as_py() or "")
        size += len(group[-1]) + 64
        if size >= _TEXT:
            yield first, group
            first, group, size = i + 1, [], 0
    if group:
        yield first, group


@dataclass
class LanguageProfiles:
    """Unit vectors of the learned languages."""

    languages: list[str]
    vectors: np.ndarray

    def identify(self, docs: DataFrame) -> DataFrame:
        """(doc_id, lang_pred, score): the closest language and the cosine with it, 0 at least.

        A null text or one without a letter is `und` with score 0, as is every text if no language was learned. Of
        equally close languages the first by name is taken.
        """
        names, vectors = self.languages, self.vectors

        def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for b in batches:
                for first, texts in _grouped(b.column(1)):
                    sums, letters = _text_vectors(texts)
                    known = (letters > 0) & bool(names)
                    cosines = sums @ vectors.T / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9) if names else np.zeros((len(texts), 1))
                    best = cosines.argmax(axis=1)
                    score = np.where(known, np.clip(cosines[np.arange(len(texts)), best], 0, 1), 0).astype(float)
                    named = [names[i] if k else UNDETERMINED for i, k in zip(best, known)]
                    yield pa.RecordBatch.from_arrays([b.column(0)[first : first + len(texts)], pa.array(named, pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

        return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(each, "doc_id long, lang_pred string, score double")


def without_letters(docs: DataFrame) -> DataFrame:
    """(doc_id, text) of the documents whose text is null or has no letter, and so is in no language."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield b.filter(pa.array([not any(map(str.isalpha, t.as_py() or "")) for t in b.column(1)], pa.bool_()))

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(each, "doc_id long, text string")


def learn_languages(docs: DataFrame, among: Column | None = None, per_language: int = 1000) -> LanguageProfiles:
    """Profiles of the languages that `docs` names in `lang`.

    among: condition on doc_id that sample texts must meet. per_language: texts taken of each language, chosen by a
    hash of doc_id; every text has the same weight. Up to 1,000, Spark picks them before it shuffles, however many
    documents a language has. Rows with a null lang or text teach nothing.
    """
    known = docs.where("lang is not null and text is not null and doc_id is not null")
    known = known.where(among) if among is not None else known
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = known.select("doc_id", "lang").withColumn("n", F.row_number().over(order)).where(F.col("n") <= per_language).drop("n")

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for b in batches:
            names = b.column(0).to_pylist()
            for first, texts in _grouped(b.column(1)):
                vectors, _ = _text_vectors(texts)
                vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
                for name, v in zip(names[first:], vectors):
                    sums[name] = sums[name] + v if name in sums else v.astype(float)
        if sums:
            yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.string()), pa.array([v.tobytes() for v in sums.values()], pa.binary())], ["lang", "vector"])

    sample = known.select("doc_id", "text").join(chosen, "doc_id").select(F.col("lang").cast("string"), F.col("text").cast("string"))
    totals: dict[str, np.ndarray] = {}
    for row in sample.mapInArrow(each, "lang string, vector binary").collect():  # a vector per task and language
        totals[row.lang] = totals.get(row.lang, 0) + np.frombuffer(row.vector)
    names = sorted(totals)
    vectors = np.array([totals[n] for n in names]).reshape(len(names), DIMENSIONS)
    return LanguageProfiles(names, (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32))
