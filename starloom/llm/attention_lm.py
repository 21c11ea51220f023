"""Log probabilities of texts under a small causal self-attention model, beside those of plain word counts.

The model predicts each subword id from the ones before it. It is written in numpy: one attention layer over windows
of `WINDOW` ids, a hidden layer, and outputs in two steps, first the class of the next id, then the id in its class.
Neighbouring windows overlap, so that each id is scored once and, beyond the start of its text, with
at least `CONTEXT` ids before it. Training starts with a bounded sample and goes on with all documents where they are:
every task improves the model on its own part of them, and the results are averaged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm import textcols as tc
from starloom.llm.encode import TextEncoder, definition
from starloom.runtime import new_work_dir

WINDOW, CONTEXT = 64, 16
#: Windows scored at a time, and those that training takes for a step.
BATCH, STEP = 16, 64
#: Ids that a task trains on at a time.
_PASS = 1 << 18
#: Classes of one frequent id each, and bands of like frequency that hold the others.
SINGLE, BANDS = 32, 32
#: Ids with vectors of their own, as input and as member of a band; the rarer ones share the last.
ROWS = 4096
WIDTH, HIDDEN = 16, 48
#: Most words whose counts go to every task; the counts of rarer words are joined.
COMMON_WORDS = 1 << 20
_END_WORD = 1  # takes the place of a word's hash

Weights = dict[str, np.ndarray]


@dataclass
class Vocabulary:
    """For each id: its row, its class and its log probability among the ids that share both.

    first, stop: the rows of each class. class_share, row_share: log frequency of each class, and of each row in its
    class, with which training begins.
    """

    row: np.ndarray
    kind: np.ndarray
    inner: np.ndarray
    first: np.ndarray
    stop: np.ndarray
    class_share: np.ndarray
    row_share: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray) -> Vocabulary:
        """From how often each id was seen; every id counts half a time more, so that none is impossible."""
        order = np.lexsort((np.arange(len(counts)), -counts))
        rank = np.empty(len(counts), np.int64)
        rank[order] = np.arange(len(counts))
        mass = counts[order] + 0.5
        below = np.cumsum(mass[SINGLE:]) / max(mass[SINGLE:].sum(), 1e-9)
        kinds = np.r_[np.arange(min(SINGLE, len(counts))), SINGLE + np.minimum((below * BANDS).astype(int), BANDS - 1)]
        kinds = np.unique(kinds, return_inverse=True)[1]  # a very frequent id can leave a band empty
        rows = np.minimum(np.arange(len(counts)), ROWS - 1)
        first, last = (np.searchsorted(kinds, np.arange(kinds[-1] + 1), side) for side in ("left", "right"))
        totals, shared = np.bincount(kinds, mass), np.unique(kinds * ROWS + rows, return_inverse=True)[1]
        together = np.bincount(shared, mass)[shared]
        row_share = np.zeros(ROWS, np.float32)
        row_share[rows] = np.log(together / totals[kinds])
        return cls(rows[rank], kinds[rank], np.log(mass / together)[rank], rows[first], rows[last - 1] + 1, np.log(totals / totals.sum()).astype(np.float32), row_share)


def _new_weights(vocabulary: Vocabulary, seed: int = 7) -> Weights:
    rng = np.random.default_rng(seed)
    shapes = {
        "ids": (ROWS + 1, WIDTH, 0.5), "before": (ROWS + 1, WIDTH, 0.5), "places": (WINDOW, WIDTH, 0.1), "mixing": (WIDTH, 3 * WIDTH, 0.25),
        "up": (WIDTH, HIDDEN, 0.25), "classes": (WIDTH + HIDDEN, len(vocabulary.first), 0.05), "members": (ROWS, WIDTH + HIDDEN, 0.05),
    }
    weights = {k: (rng.standard_normal((n, m)) * scale).astype(np.float32) for k, (n, m, scale) in shapes.items()}
    return weights | {"lift": np.zeros(HIDDEN, np.float32), "class_bias": vocabulary.class_share.copy(), "member_bias": vocabulary.row_share.copy()}


_MASK = np.triu(np.full((WINDOW, WINDOW), -1e9, np.float32), 1)
_SCALE = np.float32(1 / math.sqrt(WIDTH))


def _softmax(z: np.ndarray) -> np.ndarray:
    """In place, over the last axis."""
    z -= z.max(axis=-1, keepdims=True)
    np.exp(z, out=z)
    z /= z.sum(axis=-1, keepdims=True)
    return z


def _flat(m: np.ndarray) -> np.ndarray:
    return m.reshape(-1, m.shape[-1])


def _attend(w: Weights, rows: np.ndarray) -> tuple[np.ndarray, ...]:
    """What attention makes of each place in windows of input rows, and what the backward pass needs."""
    x = w["ids"][rows] + w["places"]
    x[:, 1:] += w["before"][rows[:, :-1]]
    q, k, v = np.split((_flat(x) @ w["mixing"]).reshape(*rows.shape, -1), 3, axis=2)
    a = (q * _SCALE) @ np.ascontiguousarray(k.transpose(0, 2, 1))
    a += _MASK
    _softmax(a)
    return x + a @ v, x, q, k, v, a


def _states(w: Weights, seen: np.ndarray) -> np.ndarray:
    """The attended vectors, each beside a hidden layer over it."""
    return np.concatenate([seen, np.maximum(seen @ w["up"] + w["lift"], 0)], axis=1)


def _by_band(vocabulary: Vocabulary, kinds: np.ndarray) -> Iterator[tuple[np.ndarray, slice]]:
    """The places of each class that has several rows, and these rows."""
    order = np.argsort(kinds, kind="stable")
    several = np.flatnonzero(vocabulary.stop - vocabulary.first > 1)
    for band, lo, hi in zip(several, *(np.searchsorted(kinds[order], several, side) for side in ("left", "right"))):
        if lo < hi:
            yield order[lo:hi], slice(vocabulary.first[band], vocabulary.stop[band])


def _row_sums(rows: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    order = np.argsort(rows, kind="stable")
    found, starts = np.unique(rows[order], return_index=True)
    sums = np.zeros((size, values.shape[1]), np.float32)
    sums[found] = np.add.reduceat(values[order], starts, axis=0)
    return sums


def _gradients(w: Weights, vocabulary: Vocabulary, inputs: np.ndarray, kinds: np.ndarray, rows: np.ndarray, scored: np.ndarray) -> Weights:
    """Slopes of the mean negative log probability of the scored places."""
    h, x, q, k, v, a = _attend(w, inputs)
    kinds, rows = kinds[scored], rows[scored]
    seen, share = h[scored], np.float32(1 / max(len(kinds), 1))
    s = _states(w, seen)
    z = _softmax(s @ w["classes"] + w["class_bias"])
    z[np.arange(len(z)), kinds] -= 1
    z *= share
    g = {"classes": s.T @ z, "class_bias": z.sum(axis=0), "members": np.zeros_like(w["members"]), "member_bias": np.zeros_like(w["member_bias"])}
    ds = z @ w["classes"].T
    for places, band in _by_band(vocabulary, kinds):
        z = _softmax(s[places] @ w["members"][band].T + w["member_bias"][band])
        z[np.arange(len(z)), rows[places] - band.start] -= 1
        z *= share
        g["members"][band] += z.T @ s[places]
        g["member_bias"][band] += z.sum(axis=0)
        ds[places] += z @ w["members"][band]
    du = ds[:, WIDTH:] * (s[:, WIDTH:] > 0)
    g |= {"up": seen.T @ du, "lift": du.sum(axis=0)}
    dh = np.zeros_like(h)
    dh[scored] = ds[:, :WIDTH] + du @ w["up"].T
    da, dv = dh @ v.transpose(0, 2, 1), a.transpose(0, 2, 1) @ dh
    da -= (da * a).sum(axis=2, keepdims=True)
    da *= a
    mixed = _flat(np.concatenate([da @ k * _SCALE, da.transpose(0, 2, 1) @ q * _SCALE, dv], axis=2))
    dx = dh + (mixed @ w["mixing"].T).reshape(dh.shape)
    return g | {
        "mixing": _flat(x).T @ mixed, "places": dx.sum(axis=0), "ids": _row_sums(inputs.ravel(), _flat(dx), ROWS + 1),
        "before": _row_sums(inputs[:, :-1].ravel(), _flat(dx[:, 1:]), ROWS + 1),
    }


def _improve(w: Weights, vocabulary: Vocabulary, windows: tuple[np.ndarray, ...], steps: int, rate: float, seed: int) -> Weights:
    """Adam with a falling step size over batches of windows, all of which take their turn in random order."""
    rng, w = np.random.default_rng(seed), {k: v.copy() for k, v in w.items()}
    first, second = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    order, size = rng.permutation(len(windows[0])), min(STEP, len(windows[0]))
    for step in range(1, steps + 1):
        pick = order.take(np.arange((step - 1) * size, step * size), mode="wrap")
        pace = np.float32(rate * (1 - 0.9 * step / steps) / (1 - 0.9**step))
        spread = np.float32(1 / math.sqrt(1 - 0.99**step))
        for k, g in _gradients(w, vocabulary, *(m[pick] for m in windows)).items():
            first[k] += np.float32(0.1) * (g - first[k])
            g *= g
            second[k] += np.float32(0.01) * (g - second[k])
            w[k] -= pace * first[k] / (np.sqrt(second[k]) * spread + np.float32(1e-8))
    return w


def _windows(texts: list[np.ndarray], vocabulary: Vocabulary) -> tuple[np.ndarray, ...]:
    """Windows over texts of ids: input rows, classes and rows to predict, places to score, and their index in all ids."""
    lengths = np.array([len(t) for t in texts])
    ids = np.concatenate(texts)
    starts = np.r_[0, np.cumsum(lengths)[:-1]]
    step = WINDOW - CONTEXT
    n = 1 + np.maximum(0, -(-(lengths - WINDOW) // step))
    of = np.repeat(np.arange(len(texts)), n)
    nth = np.arange(len(of)) - np.repeat(np.cumsum(n) - n, n)
    places = (nth * step)[:, None] + np.arange(WINDOW)
    at = np.minimum(starts[of][:, None] + places, len(ids) - 1)
    kinds, rows = vocabulary.kind[ids], vocabulary.row[ids]
    inputs = np.where(places == 0, ROWS, rows[np.maximum(at - 1, 0)])
    scored = (places < lengths[of][:, None]) & ((np.arange(WINDOW) >= CONTEXT) | (nth == 0)[:, None])
    return inputs, kinds[at], rows[at], scored, at


def id_scores(w: Weights, vocabulary: Vocabulary, texts: list[np.ndarray]) -> np.ndarray:
    """The log probability of every id of the texts, one text after the other, each id given those before it."""
    inputs, kinds, rows, scored, at = _windows(texts, vocabulary)
    result = vocabulary.inner[np.concatenate(texts)]
    for lo in range(0, len(inputs), BATCH * 16):
        states, where = [], []
        for part in (slice(i, i + BATCH) for i in range(lo, min(lo + BATCH * 16, len(inputs)), BATCH)):
            states.append(_states(w, _attend(w, inputs[part])[0][scored[part]]))
            z = states[-1] @ w["classes"] + w["class_bias"]
            z -= z.max(axis=1, keepdims=True)
            where.append(at[part][scored[part]])
            right = z[np.arange(len(z)), kinds[part][scored[part]]]
            result[where[-1]] += right - np.log(np.exp(z, out=z).sum(axis=1))
        part = slice(lo, lo + BATCH * 16)
        s, place, row = np.concatenate(states), np.concatenate(where), rows[part][scored[part]]
        for places, band in _by_band(vocabulary, kinds[part][scored[part]]):
            z = s[places] @ w["members"][band].T + w["member_bias"][band]
            z -= z.max(axis=1, keepdims=True)
            right = z[np.arange(len(z)), row[places] - band.start]
            result[place[places]] += right - np.log(np.exp(z, out=z).sum(axis=1))
    return result


def _encoded(encoder: TextEncoder, texts: pa.Array, end: int) -> Iterator[np.ndarray]:
    """Ids of each text's words, A-Z lower-cased and parted by single blanks, then the end id."""
    plain = (b" ".join([b"", *(t.as_py() or "").encode("utf-8", "replace").lower().split()]).decode() for t in texts)
    return (np.append(ids, np.uint32(end)) for ids in encoder.encode(plain))


@dataclass
class AttentionModel:
    weights: Weights
    vocabulary: Vocabulary
    tokenizer: str
    end: int


def _id_counts(encoded: DataFrame, kind: str, size: int) -> np.ndarray:
    """How often each id below `size` stands in the encoded texts."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for b in batches:
            for ids in b.column(0):
                counts += np.bincount(np.frombuffer(ids.as_py(), kind), minlength=size)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["id", "n"])

    counts = np.zeros(size, np.int64)
    found = encoded.select("ids").mapInArrow(each, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts[found.column("id").to_numpy()] = found.column("n").to_numpy()
    return counts


def learn_model(docs: DataFrame, tokenizer: str, sample: int = 1500, steps: int = 800) -> AttentionModel:
    """Train on the texts of `docs`, all of which count for the ids' frequencies and for the weights.

    sample: texts, chosen by a hash of doc_id, on which the first `steps` steps are made. From there the tasks improve
    the weights on all the texts they hold, and Spark averages what they reach.
    """
    model = definition(tokenizer)
    end = TextEncoder.of(model).tokenizer.get_vocab_size()
    kind = "<u2" if end < 1 << 16 else "<u4"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ids = [x.astype(kind).tobytes() for x in _encoded(TextEncoder.of(model), b.column(1), end)]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    # Encoding takes longer than reading ids again.
    folder = new_work_dir(docs.sparkSession, "training-ids")
    texts = docs.where("text is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    texts.mapInArrow(encode, "doc_id long, ids binary").write.parquet(folder + "/ids")
    encoded = docs.sparkSession.read.parquet(folder + "/ids")
    vocabulary = Vocabulary.of(_id_counts(encoded, kind, end + 1))
    chosen = encoded.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    known = [np.frombuffer(x.as_py(), kind) for x in encoded.join(chosen, "doc_id").select("ids").toArrow().column("ids")]
    weights = _new_weights(vocabulary)
    if known:
        weights = _improve(weights, vocabulary, _windows(known, vocabulary)[:4], steps, 0.015, 1)

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mine, seen, held, size = weights, 0, [], 0
        for b in batches:
            for ids in b.column(0):
                held.append(np.frombuffer(ids.as_py(), kind))
                size += len(held[-1])
                if size >= _PASS:
                    mine, seen, held, size = _pass(mine, held), seen + size, [], 0
        if held:
            mine, seen = _pass(mine, held), seen + size
        if seen:
            values = np.concatenate([[1.0], *(mine[k].ravel() for k in weights)]).astype(float) * seen
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values), dtype=np.int32)), pa.array(values)], ["place", "value"])

    def _pass(w: Weights, held: list[np.ndarray]) -> Weights:
        windows = _windows(held, vocabulary)[:4]
        return _improve(w, vocabulary, windows, -(-len(windows[0]) // STEP), 0.002, len(windows[0]))

    # Spark adds up the tasks' weights place by place, so the driver gets one set, however many tasks there are.
    summed = encoded.select("ids").mapInArrow(local, "place int, value double").groupBy("place").agg(F.sum("value").alias("value")).toArrow().sort_by("place")
    if len(summed):
        values = summed.column("value").to_numpy()
        parts = np.split((values[1:] / values[0]).astype(np.float32), np.cumsum([v.size for v in weights.values()])[:-1])
        weights = {k: part.reshape(v.shape) for (k, v), part in zip(weights.items(), parts)}
    return AttentionModel(weights, vocabulary, model, end)


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n): how often each word stands in the texts, by its 64-bit hash; each text adds one end."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)

        def merged(*parts: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
            words, place = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
            return words, np.bincount(place, np.concatenate([p[1] for p in parts]), len(words)).astype(np.int64)

        for b in batches:
            data, rows = tc.text_bytes(b.column(0))
            for lo, hi in tc.blocks(rows, 1 << 23):
                new = tc.span_hashes(*tc.words(data, rows[lo : hi + 1], tc.SPACED_WORDS)[:3]).view(np.int64)
                words, counts = merged((words, counts), (new, np.ones(len(new))), (np.array([_END_WORD]), np.array([hi - lo])))
                if len(words) > 1 << 20:
                    yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(counts)], ["word", "n"])
                    words, counts = words[:0], counts[:0]
        yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(counts)], ["word", "n"])

    return docs.select(F.col("text").cast("string")).mapInArrow(each, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def score_texts(docs: DataFrame, training: DataFrame, tokenizer: str, common_words: int = COMMON_WORDS, **learning: int) -> DataFrame:
    """Score every text of `docs` with what is learned from `training` (both doc_id, text).

    Returns doc_id, n_tokens (words and one end), n_known (those that occur in training), train_tokens, base_score
    (log10 probability under smoothed word counts) and score (log10 probability of the words under the attention
    model). Words are parted by ASCII white space, A-Z lower-cased. A null text is empty: its end alone is scored.
    Without training texts nothing is known and the attention model is untrained.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "language-model")
    word_counts(training).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    # Counts of the most frequent words go to every task: as many bands of frequency as hold `common_words` at most.
    bands = words.groupBy(F.floor(F.log2("n") * 16).alias("band")).agg(F.count("*").alias("words"), F.sum("n").alias("tokens"), F.min("n").alias("least"))
    known, least = 0, 1 << 62
    bands = sorted(bands.collect(), reverse=True)  # 16 for each doubling
    for band in bands:
        known += band.words
        if known > common_words:
            break
        least = band.least
    tokens, kinds = sum(b.tokens for b in bands), sum(b.words for b in bands)
    below = tokens + 0.5 * (kinds + 1)
    frequent = words.where(F.col("n") >= least).toArrow().sort_by("word")
    table = spark.sparkContext.broadcast((frequent.column("word").to_numpy(), frequent.column("n").to_numpy()))
    model = spark.sparkContext.broadcast(learn_model(training, tokenizer, **learning))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, often = (np.append(x, y) for x, y in zip(table.value, (np.iinfo(np.int64).max, 0)))
        lm = model.value
        encoder = TextEncoder.of(lm.tokenizer)
        for b in batches:
            data, rows = tc.text_bytes(b.column(1))
            for lo, hi in tc.blocks(rows, 1 << 20):
                codes, starts, ends, first = tc.words(data, rows[lo : hi + 1], tc.SPACED_WORDS)
                n = np.diff(first)
                word = np.r_[tc.span_hashes(codes, starts, ends).view(np.int64), np.full(hi - lo, _END_WORD)]
                of = np.r_[np.repeat(np.arange(hi - lo), n), np.arange(hi - lo)]
                at = np.searchsorted(common, word)
                found = common[at] == word
                base = np.bincount(of[found], np.log10((often[at[found]] + 0.5) / below), hi - lo)
                texts = list(_encoded(encoder, b.column(1)[lo:hi], lm.end))
                ids = id_scores(lm.weights, lm.vocabulary, texts)
                score = np.add.reduceat(ids, np.r_[0, np.cumsum([len(t) for t in texts])[:-1]]) / math.log(10)
                doc = b.column(0)[lo:hi]
                yield pa.RecordBatch.from_arrays(
                    [doc, pa.array(n + 1), pa.array(np.bincount(of[found], minlength=hi - lo)), pa.array(base), pa.array(score), pa.nulls(hi - lo, pa.int64())], names
                )
                rare, times = np.unique(np.stack([of[~found], word[~found]]), axis=1, return_counts=True) if not found.all() else (np.zeros((2, 0), int), np.zeros(0, int))
                empty = pa.nulls(len(times), pa.float64())
                yield pa.RecordBatch.from_arrays([doc.take(pa.array(rare[0])), pa.array(times), pa.nulls(len(times), pa.int64()), empty, empty, pa.array(rare[1])], names)

    names = ["doc_id", "n_tokens", "n_known", "base", "score", "word"]
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    rows.mapInArrow(each, "doc_id long, n_tokens long, n_known long, base double, score double, word long").write.parquet(f"{folder}/scores")
    scores = spark.read.parquet(f"{folder}/scores")
    seen = F.coalesce("n", F.lit(0))
    rare = (
        scores.where("word is not null").join(words, "word", "left").groupBy("doc_id")
        .agg(F.sum(F.when(seen > 0, F.col("n_tokens")).otherwise(0)).alias("more"), F.sum(F.col("n_tokens") * F.log10((seen + 0.5) / below)).alias("rest"))
    )
    return scores.where("word is null").join(rare, "doc_id", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rest", F.lit(0.0))).alias("base_score"), "score",
    )
