"""Fast encoding of texts with a ready-made tokenizer file, inside Spark tasks."""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
#: A plain word, with the blank before it, up to white space or a stop; or else white space that the tokenizers'
#: patterns know and all up to the next. No token of theirs reaches from a letter into a stop, nor from other characters
#: into white space, so a text's ids are those of its chunks, one after the other.
_CHUNK = re.compile(rf" ?[{_LETTERS}]+(?=[^\S\x1c-\x1f]|[.,;:!?]|\Z)|[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
_WORD = re.compile(rf" ?[{_LETTERS}]+")
#: Chunks remembered in each of two generations, and the longest one worth remembering.
_KEPT_CHUNKS = 400_000
_KEPT_LENGTH = 48
#: Characters of text whose chunks are looked up together.
_GROUP = 1 << 21

# Spark runs a task on every core already.
os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

_encoders: dict[str, TextEncoder] = {}


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class TextEncoder:
    """Encodes texts chunk by chunk and remembers the ids of chunks seen lately.

    Strings of special tokens inside a text are ordinary text. When the memory is full, what was not used since it
    last filled up is forgotten, which changes the speed and never the ids.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        # Plain words can skip the tokenizer's normalising and splitting, most of its time, if it keeps them whole.
        letters = {c for c in map(chr, range(256)) if _WORD.fullmatch(c)} | {" "}
        self.spelling = {ord(c): self._spelled(c) for c in letters}
        probes = ["the", " Wordings", " ÀÉîõüß", "ÿØø", " abcdefghijklmnopqrstuvwxyz", *letters - {" "}]
        self.whole_words = self._words(probes) == self._any(probes)

    def _spelled(self, character: str) -> str:
        """The character as the tokenizer's vocabulary writes it."""
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        text = normalizer.normalize_str(character) if normalizer else character
        return "".join(piece for piece, _ in splitter.pre_tokenize_str(text)) if splitter else text

    def _words(self, words: list[str]) -> list[bytes]:
        tokenize, spelling = self.tokenizer.model.tokenize, self.spelling
        return [_packed([t.id for t in tokenize(w.translate(spelling))]) for w in words]

    def _any(self, chunks: list[str]) -> list[bytes]:
        return [_packed(e.ids) for e in self.tokenizer.encode_batch_fast(chunks, add_special_tokens=False)]

    @classmethod
    def of(cls, definition: str) -> TextEncoder:
        """One encoder per tokenizer and Python worker, so that its memory serves all tasks of the worker."""
        if definition not in _encoders:
            _encoders.clear()
            _encoders[definition] = cls(definition)
        return _encoders[definition]

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text as unsigned 32-bit integers; a null text is empty."""
        group, size = [], 0
        for text in texts:
            group.append(_CHUNK.findall(text or ""))
            size += len(text or "")
            if size >= _GROUP:
                yield from self._encode(group)
                group, size = [], 0
        yield from self._encode(group)

    def _encode(self, group: list[list[str]]) -> Iterator[np.ndarray]:
        if len(self.known) > _KEPT_CHUNKS:
            self.known, self.older = {}, self.known
        known, older = self.known, self.older
        missing = set().union(*group).difference(known)
        known.update((c, older[c]) for c in missing if c in older)
        new = [c for c in missing if c not in older]
        words = [c for c in new if _WORD.fullmatch(c)] if self.whole_words else []
        known.update(zip(words, self._words(words)))
        others = [c for c in new if c not in known]
        known.update(zip(others, self._any(others)))
        for chunks in group:
            yield np.frombuffer(b"".join([known[c] for c in chunks]), "<u4")
        for c in new:
            if len(c) > _KEPT_LENGTH:
                del known[c]


def definition(path: str) -> str:
    """The tokenizer file's content, read once by the caller; tasks get it with their code and need no such file."""
    return Path(path).read_text(encoding="utf-8")
