"""Hard negatives, spelling variants, the Jaccard join and letter vectors against brute force. All data are made up."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from starloom.llm import jaccard_join, language, packing, spelling
from starloom.llm.hard_negatives import hard_negatives

DOCS = "doc_id long, text string, shingle long, n long"  # the last two clash with names used inside


def vectors(spark, rows):
    return spark.createDataFrame(rows, "id long, label int, vector array<float>, leaf int")


def expected_negatives(rows):
    rows = [(i, l, np.floor(256 * np.array(v, np.float32).astype(float)).astype(int)) for i, l, v, _ in rows if l is not None and v is not None and None not in v and np.isfinite(v).all()]
    out = set()
    for i, label, v in rows:
        if i % 5 == 0:
            score = sorted(((-int(v @ w), j, m) for j, m, w in rows if j != i))
            for p, j, _ in [s for s in score if s[2] == label][:5]:
                found = [s for s in score if s[2] != label and 50 * p >= 100 * s[0] >= 95 * p][:3]
                out |= {(i, j, rank, k, -p, -n) for rank, (n, k, _) in enumerate(found, 1)}
    return out


def test_hard_negatives_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(4, 6))
    rows = [(i, int(rng.integers(3)), [float(x) for x in (centres[i % 4] + 0.4 * rng.normal(size=6)) / 4], 0) for i in range(300)]
    rows += [(1000 + i, i % 3, rows[0][2], 0) for i in range(40)]  # ties
    odd = [(2001, None, rows[1][2], 0), (2005, 1, None, 0), (2010, 1, [None] * 6, 0), (2015, 1, [float("nan")] * 6, 0), (2020, 1, [float("inf")] * 6, 0)]
    rows = [r for r in rows + odd]
    got = hard_negatives(vectors(spark, rows + rows[:50]), "id % 5 = 0").collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == expected_negatives(rows)
    assert hard_negatives(vectors(spark, []), "id % 5 = 0").count() == 0


@pytest.mark.parametrize("part", [spelling.PART, 3])
def test_near_words_equal_all_pairs(spark, part):
    rng = random.Random(2)
    words = sorted({"".join(rng.choice("abé") for _ in range(rng.randrange(1, 8))) for _ in range(250)} | {"a" * 3000, "a" * 3001})
    cuts = lambda w: {w[:i] + w[i + 1 :] for i in range(len(w))}
    near = lambda a, b: b in cuts(a) or a in cuts(b) or len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1
    got = spelling.near_words(spark.createDataFrame([(w,) for w in words], "word string"), part).collect()
    expected = {frozenset(p) for p in combinations(words, 2) if near(*p)}
    assert len(got) == len(expected) and {frozenset(p) for p in got} == expected


def test_spelling_variants_follow_the_forms(spark):
    counts = {"spelling": 12, "speling": 6, "spelin": 3, "spellings": 7, "other": 3, "words": 2}
    texts = [" ".join([w.upper() if i % 2 else w] * n) for i, (w, n) in enumerate(counts.items())]
    docs = spark.createDataFrame([(i, t, 0, 0) for i, t in enumerate([*texts, None, "", "1 2 3"])], DOCS)
    got = {r.word: tuple(r)[1:] for r in spelling.spelling_variants(docs).collect()}
    assert got == {
        "spelling": (None, "spelling", 12, 2, None), "speling": ("spelling", "spelling", 6, 2, 12), "spelin": ("speling", "spelling", 3, 1, 6),
        "spellings": (None, "spellings", 7, 1, None), "other": (None, "other", 3, 0, None),
    }
    assert spelling.spelling_variants(docs.limit(0)).count() == 0


def shingles(text):
    words = (text or "").lower().split()
    return frozenset(tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))) if words else frozenset()


@pytest.mark.parametrize("small", [None, 0, 25])
def test_jaccard_groups_equal_all_pairs(spark, small):
    rng = random.Random(3)
    texts = [None, "", " \t", "one", "ONE", "one two", "x " * 30_000]
    for length in (5, 12, 25, 60, 150):
        for _ in range(3):
            source = [rng.choice("abcdefghijklmnop") * rng.randrange(1, 4) for _ in range(length)]
            for _ in range(14):  # near copies, more than a short list holds
                copy = list(source)
                for _ in range(rng.randrange(0, 3)):
                    copy[rng.randrange(length)] = "new" + str(rng.randrange(9))
                texts.append(" ".join(copy))
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
            group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    docs = spark.createDataFrame([(i, t, 0, 0) for i, t in enumerate(texts)], DOCS)
    got = Counter(map(tuple, jaccard_join.jaccard_groups(docs, small=small, block=8).collect()))
    assert got == Counter((i, len(s), g) for i, (s, g) in enumerate(zip(sets, group)))
    assert jaccard_join.jaccard_groups(docs.limit(0)).count() == 0


def test_letters_of_different_scripts_are_not_alike():
    greek = "".join(map(chr, range(0x3B1, 0x3C2)))
    hangul = "".join(chr(0xAC00 + (ord(c) & 255)) for c in greek)  # the same low bytes
    sums, letters = language._text_vectors([greek, hangul, "Ā ā", "123"])
    assert abs(sums[0] @ sums[1]) < 0.2 * np.linalg.norm(sums[0]) * np.linalg.norm(sums[1])
    assert letters.tolist() == [17, 17, 2, 0]


def fewest_sequences(items, capacity):
    """The true minimum, by trying every sequence for every item."""
    best = len(items)

    def place(i, free):
        nonlocal best
        if len(free) >= best:
            return
        if i == len(items):
            best = len(free)
            return
        for j in {f: j for j, f in enumerate(free) if f >= items[i]}.values():
            place(i + 1, [f - items[i] * (k == j) for k, f in enumerate(free)])
        place(i + 1, [*free, capacity - items[i]])

    place(0, [])
    return best


def test_packing_finds_the_fewest_sequences():
    assert packing.plan_sequences(Counter([60, 39, 38, 37, 36, 27, 23, 21, 19]), 100)[0] == 3
    rng, better = random.Random(4), 0
    for _ in range(300):
        capacity = rng.randrange(12, 60)
        items = sorted((rng.randint(2, capacity * 3 // 4) for _ in range(rng.randint(1, 10))), reverse=True)
        used, _ = packing.plan_sequences(Counter(items), capacity)
        assert used == fewest_sequences(items, capacity), (items, capacity)
        better += used < packing.best_fit(Counter(items), capacity)[0]
    assert better
