"""Spelling variants: groups rare forms of a word with the frequent form one edit away.

The vocabulary is held as the smallest automaton that accepts it. Composing this acceptor with a transducer that makes
one edit, and with the acceptor again, accepts exactly the pairs of words that differ by one inserted, deleted or
replaced character; they are enumerated by walking the composition. It is never built for the whole vocabulary: two
such words agree in the front or in the back half of the shorter one, so each half starts a part of its own, with the
acceptor of what lies between. Parts that are still large are halved again.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.runtime import new_work_dir

LETTERS = "[A-Za-zÀ-ÿ]+"
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Words whose acceptor a task builds at a time; larger parts are divided.
PART = 1 << 14

_PART = ["lead", "trail", "short"]


class Acceptor:
    """The smallest automaton that accepts the given words, which are sorted and distinct."""

    def __init__(self, words: list[str]):
        self.arcs: list[dict[str, int]] = []
        self.final: list[bool] = []
        states: dict[tuple, int] = {}
        path: list[tuple[bool, dict[str, int]]] = [(False, {})]
        before = ""
        for word in [*words, ""]:
            same = len(commonprefix([before, word]))
            while len(path) > same + 1:  # these states get no more arcs; equal ones become one
                end = path.pop()
                path[-1][1][before[len(path) - 1]] = self._state(states, *end)
            if word:
                path += [(False, {}) for _ in word[same:]]
            path[-1] = (bool(word) or bool(words) and not words[0], path[-1][1])
            before = word
        self.start = self._state(states, *path[0])

    def _state(self, states: dict[tuple, int], final: bool, arcs: dict[str, int]) -> int:
        state = states.setdefault((final, *arcs.items()), len(self.arcs))
        if state == len(self.arcs):
            self.arcs.append(arcs)
            self.final.append(final)
        return state

    def one_edit_pairs(self) -> Iterator[tuple[str, str]]:
        """Pairs of accepted words one edit apart, the longer first; a pair may come up more than once."""
        arcs, final = self.arcs, self.final
        path: list[str] = []  # what the first word has spelled; the edit tells what the second has instead
        stack = [(self.start, self.start, 0, "", None)]
        while stack:
            a, b, depth, letter, edit = stack.pop()
            path[depth:] = letter
            depth = len(path)
            if edit and final[a] and final[b]:
                word, (at, instead) = "".join(path), edit
                yield word, word[:at] + instead + word[at + 1 :]
            for letter, to in arcs[a].items():
                if edit:
                    if letter in arcs[b]:
                        stack.append((to, arcs[b][letter], depth, letter, edit))
                    continue
                stack.append((to, to, depth, letter, None))
                stack.append((to, a, depth, letter, (depth, "")))
                stack += [(to, other, depth, letter, (depth, x)) for x, other in arcs[a].items() if x > letter]


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n): maximal runs of letters up to U+00FF in all texts, A-Z lower-cased, with how often each occurs."""
    runs = docs.select(F.explode(F.regexp_extract_all(F.col("text").cast("string"), F.lit(LETTERS), F.lit(0))).alias("run"))
    return runs.groupBy(F.translate("run", _CAPITALS, _SMALL).alias("word")).agg(F.count("*").alias("n"))


def _halved(parts: DataFrame) -> DataFrame:
    """Each word once with more of its front settled, once with more of its back.

    A part holds words lead + middle + trail, with middles of `short` letters or one more. Of two words one edit apart,
    the edit lies behind the first half of the shorter middle, or else all behind that half is equal.
    """
    front = parts.selectExpr("concat(lead, left(middle, short div 2)) AS lead", "trail", "int(short - short div 2) AS short", "substring(middle, int(short div 2) + 1) AS middle")
    back = parts.selectExpr(
        "lead", "concat(right(middle, int(short - short div 2)), trail) AS trail", "int(short div 2) AS short", "left(middle, int(length(middle) - short + short div 2)) AS middle"
    )
    return front.unionByName(back)


def near_words(words: DataFrame, part: int = PART) -> DataFrame:
    """(a, b): every two of the distinct `words` (column word) that one inserted, deleted or replaced letter sets apart.

    Each pair comes once, the longer word first. Parts of more than `part` words are divided until they hold fewer, or
    until their words differ in two letters at most, of which there are few.
    """
    spark, folder = words.sparkSession, new_work_dir(words.sparkSession, "near-words")
    length = F.length("word")
    whole = words.select(F.lit("").alias("lead"), F.lit("").alias("trail"), F.explode(F.array(length, length - 1)).alias("short"), F.col("word").alias("middle"))
    done, rest = [], _halved(whole.where("short > 0"))
    while True:
        path = f"{folder}/parts-{len(done)}"
        rest.write.parquet(path)
        parts = spark.read.parquet(path)
        large = parts.where("short > 1").groupBy(_PART).count().where(F.col("count") > part).drop("count").checkpoint()
        if large.isEmpty():
            done.append(parts)
            break
        done.append(parts.join(large, _PART, "left_anti"))
        rest = _halved(parts.join(large, _PART, "left_semi"))
    parts = done[0]
    for more in done[1:]:
        parts = parts.unionByName(more)

    def enumerate_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
        found: list[tuple[str, str]] = []
        for (lead, trail, short), group in groupby(rows, key=itemgetter(0, 1, 2)):
            middles = sorted({row[3] for row in group})
            if len(middles) > 1 and any(len(m) == short for m in middles):
                pairs = {p for p in Acceptor(middles).one_edit_pairs() if len(p[1]) == short}
                found += [(lead + a + trail, lead + b + trail) for a, b in pairs]
            if len(found) > 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*found)], ["a", "b"])
                found = []
        yield pa.RecordBatch.from_arrays([pa.array([p[i] for p in found], pa.string()) for i in (0, 1)], ["a", "b"])

    dealt = parts.select(*_PART, "middle").repartition(*_PART).sortWithinPartitions(*_PART)
    return dealt.mapInArrow(enumerate_pairs, "a string, b string").distinct()


def spelling_variants(docs: DataFrame, min_length: int = 5, min_count: int = 3, times: int = 2, part: int = PART) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for the words of all texts with `min_length` letters and `min_count` uses.

    A word's form is the most frequent word one edit away (ties: the first in code-point order) if that is used at least
    `times` (two or more) times as often; else it is null. root follows the forms to the last one, the word itself if it has none.
    n_near counts the words one edit away. Null texts have no words; repeated rows count each time; columns besides
    text are ignored; without such words the result is empty.
    """
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "spelling")
    word_counts(docs).where((F.col("n") >= min_count) & (F.length("word") >= min_length)).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    near_words(words, part).write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = both.join(words.withColumnRenamed("word", "b"), "b").groupBy(F.col("a").alias("word")).agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("n")).alias("less"), "b")).alias("best"))
    frequent = -F.col("best.less") >= times * F.col("n")
    formed = words.join(near, "word", "left").select(
        "word", F.when(frequent, F.col("best.b")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(frequent, -F.col("best.less")).alias("form_n")
    )
    formed.write.parquet(f"{folder}/forms")
    formed = spark.read.parquet(f"{folder}/forms")
    # Counts at least double with every step, so a few rounds that double the reach follow every chain to its end.
    roots = formed.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ahead = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        roots = ahead.drop("moved")
        if ahead.where("moved").isEmpty():
            break
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
