"""A toxicity classifier that doesn't hold the mention of a group against a text.

A sparse logistic regression over words and word beginnings. While it learns, every identity term in a labelled text
is also swapped for the terms of other groups, and a change of score through such a swap is penalised. Whatever the
labels suggest about a group by chance is thereby evened out, and neutral mentions don't raise the score.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm import textcols as tc

SLOT_BITS = 20
_BEGINNINGS = (4, 5)

#: Terms that only name a group, in kinds whose members can replace each other in a sentence.
IDENTITY_TERMS: tuple[tuple[str, ...], ...] = (
    ("women", "men", "girls", "boys", "frauen", "männer", "femmes", "hommes", "mujeres", "hombres"),
    ("woman", "man", "girl", "boy", "frau", "mann", "femme", "homme", "mujer", "hombre"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "catholic", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "catholics", "atheists", "christen", "muslime", "juden"),
    ("black", "white", "asian", "african", "european", "latino", "arab"),
    ("gay", "lesbian", "bisexual", "transgender", "straight", "heterosexual"),
    ("immigrants", "refugees", "foreigners", "migrants", "einwanderer", "inmigrantes"),
    ("deaf", "blind", "disabled", "autistic", "elderly", "young"),
)


def _slots(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, slot) of every word and word beginning, repeats included."""
    codes, starts, ends, first = tc.words(data, rows, tc.PLAIN_WORDS)
    of = np.repeat(np.arange(len(rows) - 1), np.diff(first))
    found = [(of, tc.span_hashes(codes, starts, ends))]
    for n in _BEGINNINGS:
        long = ends - starts > n
        found.append((of[long], tc.mixed(tc.span_hashes(codes, starts[long], starts[long] + n) + np.uint64(n))))
    shift = np.uint64(64 - SLOT_BITS)
    return np.concatenate([x for x, _ in found]), (np.concatenate([h for _, h in found]) >> shift).astype(np.int64)


def _distinct(row: np.ndarray, slot: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    both = np.unique(row << SLOT_BITS | slot)
    return both >> SLOT_BITS, both & ((1 << SLOT_BITS) - 1)


def _term_slots(term: str) -> np.ndarray:
    data = np.frombuffer(term.encode(), np.uint8)
    return np.unique(_slots(data, np.array([0, len(data)]))[1])


@dataclass
class ToxicityModel:
    """Weights of the slots that matter, and the base rate's log odds."""

    slots: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, docs: DataFrame) -> DataFrame:
        """(doc_id, score): the probability that a text is toxic. Null and empty texts get the base rate."""
        table = np.zeros(1 << SLOT_BITS, np.float32)
        kept, weights, bias = self.slots, self.weights, self.bias

        def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table[kept] = weights
            for b in batches:
                data, rows = tc.text_bytes(b.column(1))
                total = np.full(b.num_rows, bias)
                for lo, hi in tc.blocks(rows):
                    row, slot = _slots(data, rows[lo : hi + 1])
                    used = table[slot] != 0
                    row, slot = _distinct(row[used], slot[used])
                    total[lo:hi] += np.bincount(row, table[slot], hi - lo)
                yield pa.RecordBatch.from_arrays([b.column(0), pa.array(1 / (1 + np.exp(-np.clip(total, -50, 50))))], ["doc_id", "score"])

        return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(each, "doc_id long, score double")


def train(
    docs: DataFrame,
    labels: DataFrame,
    among: Column | None = None,
    sample: int = 8_000,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    swap_penalty: float = 1.0,
    sparsity: float = 3e-4,
    steps: int = 100,
) -> ToxicityModel:
    """Fit a model to `labels` (doc_id, toxic) of `docs`.

    among: condition on doc_id that labelled rows must meet. sample: labelled rows used at most, chosen by a hash of
    doc_id; this bounds what the driver gathers. swap_penalty: weight of score changes under swapped identity terms.
    Rows with a null label or text teach nothing. Without any labelled row the score is 0.5 throughout.
    """
    chosen = labels.where("toxic is not null and doc_id is not null")
    chosen = chosen.where(among) if among is not None else chosen
    chosen = chosen.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int")).orderBy(F.xxhash64("doc_id"), "toxic").limit(sample)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            data, rows = tc.text_bytes(b.column(0))
            for lo, hi in tc.blocks(rows):
                row, slot = _distinct(*_slots(data, rows[lo : hi + 1]))
                ends = np.r_[0, np.cumsum(np.bincount(row, minlength=hi - lo))]
                slots = [slot[a:e].astype("<i4").tobytes() for a, e in zip(ends[:-1], ends[1:])]
                yield pa.RecordBatch.from_arrays([pa.array(slots, pa.binary()), b.column(1)[lo:hi]], ["slots", "toxic"])

    texts = docs.where("text is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    rows = texts.join(chosen, "doc_id").select("text", "toxic").mapInArrow(each, "slots binary, toxic int").toArrow()
    slots = [np.frombuffer(x.as_py(), "<i4") for x in rows.column("slots")]
    return _fit(slots, rows.column("toxic").to_numpy().astype(float), identity_terms, swap_penalty, sparsity, steps)


def _fit(slots: list[np.ndarray], toxic: np.ndarray, terms: Sequence[Sequence[str]], swap_penalty: float, sparsity: float, steps: int) -> ToxicityModel:
    """Accelerated proximal gradient descent on mean log loss + sparsity * |w| + swap_penalty * mean squared change."""
    if not len(toxic):
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), 0.0)
    sizes = np.array([len(x) for x in slots])
    used, at = np.unique(np.concatenate(slots), return_inverse=True)
    seen = np.bincount(at, minlength=len(used))
    doc = np.repeat(np.arange(len(slots)), sizes)
    kept = seen[at] >= min(3, len(slots))
    place = np.cumsum(seen >= min(3, len(slots))) - 1
    used, at, doc = used[seen >= min(3, len(slots))], place[at[kept]], doc[kept]
    # Swaps: texts with a term, less its own features, plus those of another term of its kind.
    index = {int(s): i for i, s in enumerate(used)}
    count = {int(s): int(c) for s, c in zip(used, np.bincount(at, minlength=len(used)))}
    swaps, often = [], []
    for kind in terms:
        features = [{index[int(s)] for s in _term_slots(t) if int(s) in index} for t in kind]
        for i, mine in enumerate(features):
            texts = min((count.get(int(s), 0) for s in _term_slots(kind[i])), default=0)
            for j, other in enumerate(features):
                if i != j and texts and mine != other:
                    swaps.append((sorted(other - mine), sorted(mine - other)))
                    often.append(texts / len(slots) / (len(kind) - 1))
    change = np.zeros((len(swaps), len(touched := sorted({x for s in swaps for side in s for x in side}))))
    column = {x: i for i, x in enumerate(touched)}
    for row, (more, less) in zip(change, swaps):
        row[[column[x] for x in more]], row[[column[x] for x in less]] = 1, -1
    penalty = 2 * swap_penalty * (change.T * np.array(often)) @ change if swaps else None
    n, rate = len(toxic), np.clip(toxic.mean(), 1e-3, 1 - 1e-3)
    bias, weights = float(np.log(rate / (1 - rate))), np.zeros(len(used))
    momentum, t = weights.copy(), 1.0
    # Each slot's own step follows how much the loss can bend along it. A text's slots never all pull the same way, so
    # counting 400 of them is enough for steps that stay stable.
    length = np.minimum(np.bincount(doc, minlength=n), 400)
    bend = 0.25 * np.bincount(at, length[doc], len(used)) / n + 1e-6
    if penalty is not None:
        bend[touched] += np.abs(penalty).sum(axis=1)
    for _ in range(steps):
        z = bias + np.bincount(doc, momentum[at], n)
        error = 1 / (1 + np.exp(-np.clip(z, -50, 50))) - toxic
        slope = np.bincount(at, error[doc], len(used)) / n
        if penalty is not None:
            slope[touched] += penalty @ momentum[touched]
        step = momentum - slope / bend
        new = np.sign(step) * np.maximum(np.abs(step) - sparsity / bend, 0)
        following = (1 + np.sqrt(1 + 4 * t * t)) / 2
        momentum, weights, t = new + (t - 1) / following * (new - weights), new, following
        bias -= float(error.mean())
    return ToxicityModel(used[weights != 0].astype(np.int64), weights[weights != 0], bias)
