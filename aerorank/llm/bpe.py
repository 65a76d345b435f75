"""Byte-pair encoding of texts and decoding of ids, with the vocabulary and merges of a tokenizer file.

Reads files of byte-level BPE with word ends: text is composed (NFC), white
space unified, letters made small, split by the file's pattern, and each word
merged by the ranks of its pairs. Special tokens in a text are their own ids.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from functools import lru_cache
from itertools import chain
from typing import Any

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from aerorank.llm.batches import add_columns

NEVER = 1 << 60
SHORT = 64
CACHED_WORDS = 200_000


def byte_signs() -> list[str]:
    """The printable sign that stands for each byte in a vocabulary: itself, or one from code 256 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class Encoder:
    """Encodes words with a rank array for each, and remembers frequent ones."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.end = model["end_of_word_suffix"] or ""
        self.vocab: dict[str, int] = model["vocab"]
        # For each pair of ids: the rank of its merge, and the id that it becomes.
        self.merges = {
            (self.vocab[a], self.vocab[b]): (rank, self.vocab[a.removesuffix(self.end) + b])
            for rank, (a, b) in enumerate(model["merges"])
        }
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names = {k: name for name, k in (self.vocab | self.special).items()}
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.split = regex.compile(pattern.replace(r"\s", r"\p{White_Space}")).findall
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split if self.special else None
        self.signs = byte_signs()
        self.words = _Words(self)

    def merge(self, word: str) -> tuple[int, ...]:
        """Ids of one word."""
        signs = [self.signs[b] for b in word.encode("utf-8", "surrogatepass")]
        signs[-1] += self.end
        parts = [self.vocab[s] for s in signs]
        return tuple(self._merge_short(parts) if len(parts) <= SHORT else self._merge_long(parts))

    def _rank(self, a: int, b: int) -> int:
        found = self.merges.get((a, b))
        return found[0] if found else NEVER

    def _merge_short(self, parts: list[int]) -> list[int]:
        """Keeps the ranks of adjacent pairs in an array and merges its first minimum until none is left."""
        ranks = [self._rank(a, b) for a, b in zip(parts, parts[1:])]
        while ranks and (least := min(ranks)) < NEVER:
            k = ranks.index(least)
            parts[k] = self.merges[parts[k], parts[k + 1]][1]
            del parts[k + 1], ranks[k]
            if k:
                ranks[k - 1] = self._rank(parts[k - 1], parts[k])
            if k < len(ranks):
                ranks[k] = self._rank(parts[k], parts[k + 1])
        return parts

    def _merge_long(self, parts: list[int]) -> list[int]:
        """The same merges for words in which scanning for each minimum would take too long."""
        n = len(parts)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        queue = [(self._rank(parts[k], parts[k + 1]), k, parts[k], parts[k + 1]) for k in range(n - 1)]
        queue = [x for x in queue if x[0] < NEVER]
        heapq.heapify(queue)
        while queue:
            _, k, a, b = heapq.heappop(queue)
            nxt = after[k]
            if parts[k] != a or nxt >= n or parts[nxt] != b:
                continue
            parts[k], parts[nxt] = self.merges[a, b][1], -1
            after[k] = after[nxt]
            if after[k] < n:
                before[after[k]] = k
            for x, y in ((before[k], k), (k, after[k])):
                if x >= 0 and y < n and (rank := self._rank(parts[x], parts[y])) < NEVER:
                    heapq.heappush(queue, (rank, x, parts[x], parts[y]))
        return [p for p in parts if p >= 0]

    def _plain(self, text: str) -> chain[int]:
        # A capital sigma always becomes the small one of a word's middle.
        small = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return chain.from_iterable(map(self.words.__getitem__, self.split(small)))

    def encode(self, text: str) -> list[int]:
        if self.cut is None or "<" not in text:
            return list(self._plain(text))
        ids: list[int] = []
        for part in self.cut(text):
            if part in self.special:
                ids.append(self.special[part])
            else:
                ids += self._plain(part)
        return ids

    def decode(self, ids: list[int]) -> str:
        """The tokens' names joined by spaces, word ends and special tokens included."""
        return " ".join(map(self.names.__getitem__, ids))


class _Words(dict[str, tuple[int, ...]]):
    """Ids by word, worked out when first asked for; emptied when full, so that memory stays bounded."""

    def __init__(self, encoder: Encoder) -> None:
        super().__init__()
        self.encoder = encoder

    def __missing__(self, word: str) -> tuple[int, ...]:
        ids = self.encoder.merge(word)
        if len(word) <= SHORT:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = ids
        return ids


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The encoder of a file, one for each Python process."""
    return Encoder(path)


def encode_texts(docs: DataFrame, path: str, text: str = "text", decoded: str | None = None) -> DataFrame:
    """``docs`` with ``ids``, the token ids of each whole text, and on demand those ids decoded, as column ``decoded``.

    ``path`` is a tokenizer file that every executor can open. A null text is
    encoded as an empty one, which has no ids.
    """

    def run(texts: pa.Array) -> list[pa.Array]:
        coder = encoder(path)
        ids, sizes, again = [], [0], []
        for text in texts:
            of_text: Any = coder.encode(text.as_py() or "")
            if decoded:
                again.append(coder.decode(of_text))
            ids.append(np.array(of_text, np.int32))
            sizes.append(sizes[-1] + len(of_text))
        flat = pa.array(np.concatenate([np.empty(0, np.int32), *ids]))
        return [pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), flat), *([pa.array(again, pa.string())] if decoded else [])]

    # Executors reuse their Python processes, so words remembered for one task would weigh on all later ones.
    forget = lambda: encoder(path).words.clear()
    return add_columns(docs, text, run, "ids array<int>" + (f", {decoded} string" if decoded else ""), end=forget)
