"""Byte-pair encoding and decoding with a public tokenizer's vocabulary file.

A word's symbols form a doubly linked list.  A priority queue holds the merge rank
of each neighbouring pair; the best pair is merged, its new neighbours are queued,
and entries whose symbols have changed meanwhile are skipped.  Words repeat, so each
Python worker remembers the words that it has met."""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

#: Words that a worker remembers; beyond it, it starts afresh.
REMEMBERED = 400_000


def _byte_letters() -> dict[int, str]:
    """The printable letter that byte-level vocabularies use for each byte: itself
    where it is printable, else the next free code point from 256 on."""
    own = [b for b in range(256) if chr(b).isprintable() and b != 0x20 and b != 0xAD]
    rest = [b for b in range(256) if b not in own]
    return {b: chr(b) for b in own} | {b: chr(256 + i) for i, b in enumerate(rest)}


class WordBpe(dict):
    """Maps a word to its token ids; made from the JSON text of a tokenizer file.

    Reads byte-level BPE files whose words end in a suffix, with NFC and lower case
    as normalisers and no decoder."""

    def __init__(self, source: str):
        import regex

        spec = json.loads(source)
        model, split = spec["model"], spec["pre_tokenizer"]["pretokenizers"][0]
        if model["type"] != "BPE" or spec["decoder"] is not None or not split["invert"]:
            raise ValueError("expected a BPE file with a word pattern and no decoder")
        self.ids = model["vocab"]
        self.suffix = model["end_of_word_suffix"] or ""
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
        self.letters = _byte_letters()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        tokens = {i: t for t, i in (self.ids | self.special).items()}
        self.tokens = pa.array([tokens.get(i) for i in range(max(tokens) + 1)], pa.string())
        self.marks = re.compile("|".join(f"({re.escape(t)})" for t in self.special) or r"(?!)")
        self.find_words = regex.compile(split["pattern"]["Regex"].replace(r"^\s", r"^\p{White_Space}")).findall

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= REMEMBERED:
            self.clear()
        ids = self[word] = tuple(self.ids[s] for s in self.merge(word))
        return ids

    def merge(self, word: str) -> list[str]:
        symbols = [self.letters[b] for b in word.encode()]
        symbols[-1] += self.suffix
        n = len(symbols)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        queue = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < n:
                pair = symbols[i], symbols[after[i]]
                if pair in self.ranks:
                    heapq.heappush(queue, (self.ranks[pair], i, pair))

        for i in range(n):
            offer(i)
        while queue:
            _, i, (left, right) = heapq.heappop(queue)
            j = after[i]
            if symbols[i] != left or j == n or symbols[j] != right:
                continue
            symbols[i], symbols[j] = left + right, ""
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
            offer(before[i])
            offer(i)
        return [s for s in symbols if s]

    def encode(self, text: str) -> np.ndarray:
        parts = []
        for piece in filter(None, self.marks.split(text)):
            if piece in self.special:
                parts.append([(self.special[piece],)])
            else:
                # A capital sigma becomes the same small letter everywhere in a word.
                lower = unicodedata.normalize("NFC", piece).replace("\u03a3", "\u03c3").lower()
                parts.append(map(self.__getitem__, self.find_words(lower)))
        return np.fromiter(chain.from_iterable(chain.from_iterable(parts)), np.int32)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list of ids."""
        tokens = pa.ListArray.from_arrays(ids.offsets, self.tokens.take(ids.values))
        return pc.if_else(ids.is_valid(), pc.binary_join(tokens, " "), None)


_loaded: dict[str, WordBpe] = {}


def _tokenizer(source: str) -> WordBpe:
    if source not in _loaded:
        _loaded.clear()
        _loaded[source] = WordBpe(source)
    return _loaded[source]


class BpeColumns:
    """Column functions for one tokenizer file, read on the driver and sent to the
    executors (a vocabulary is a few megabytes)."""

    def __init__(self, spark: SparkSession, path: str):
        with open(path, encoding="utf-8") as f:
            source = spark.sparkContext.broadcast(f.read())

        @F.arrow_udf("array<int>")
        def encode(texts: pa.Array) -> pa.Array:
            t = _tokenizer(source.value)
            ids = [t.encode(x.as_py() or "") for x in texts]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            return pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int32), *ids]))

        @F.arrow_udf("string")
        def decode(ids: pa.Array) -> pa.Array:
            return _tokenizer(source.value).decode(ids)

        #: Text to token ids (null: no ids), and ids to text (null: null).  Spark would
        #: repeat a deterministic function for each use of its result.
        self.encode, self.decode = encode.asNondeterministic(), decode
