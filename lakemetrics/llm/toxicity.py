"""Toxicity of texts, by how much better a toxic dictionary compresses their words.

Two zstandard dictionaries are made from labelled texts.  The ordinary one is trained
on ordinary words.  The toxic one holds the same and, in front, the parts of words
that are far more common in toxic texts.  Each word is compressed with both: only where the
toxic parts help do the lengths differ.  A logistic curve, fitted on texts that the
dictionaries were not made from, turns a document's differences into a probability.

Words are written with two bytes a character, so that a short one costs more than a
reference into the dictionary."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import filled

#: Letters in the shortest part of a word that can be toxic.
PART = 5
#: Bytes of ordinary and of toxic words in the dictionaries; nearer is cheaper to refer to.
ORDINARY_BYTES, TOXIC_BYTES = 256, 4096
#: Parts of the labelled texts; each is measured with dictionaries made from the others.
FOLDS = 3
#: Words that a worker remembers; beyond it, it starts afresh.
REMEMBERED = 400_000

_words = re.compile(r"[^\x20\x09-\x0D]+").findall


def _parts(word: str) -> set[str]:
    word = f" {word} "
    return {word, *(word[i:i + PART] for i in range(len(word) - PART + 1))}


def _settings(texts: list[str]) -> dict[str, set[str]]:
    """Each word with the different words that it follows.  A passage that many texts
    copy counts once that way."""
    found = defaultdict(set)
    for text in texts:
        before = ""
        for word in _words(text.lower()):
            found[word].add(before)
            before = word
    return found


def _counts(settings: dict[str, set[str]]) -> Counter:
    counts = Counter()
    for word, before in settings.items():
        for part in _parts(word):
            counts[part] += len(before)
    return counts


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters(
        window_log=15, hash_log=13, chain_log=13, search_log=4, min_match=3, target_length=64,
        strategy=zstandard.STRATEGY_BTLAZY2, write_content_size=False, write_checksum=False, write_dict_id=False,
    )
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


class Dictionaries(dict):
    """The contents of both dictionaries.  Maps a word to the bytes that the toxic parts
    save in it, and their share of its length."""

    def __init__(self, toxic: list[str], ordinary: list[str], surprise: float = 4.0, ratio: float = 25.0):
        """A part of a word is toxic if it is ``ratio`` times as common in toxic texts
        and that is at least ``surprise`` standard deviations from chance."""
        in_toxic, in_ordinary = _settings(toxic), _settings(ordinary)
        scale = sum(map(len, toxic)) / max(sum(map(len, ordinary)), 1)
        there, here = _counts(in_ordinary), _counts(in_toxic)

        def typical(part: str) -> bool:
            n, expected = here[part], there[part] * scale
            return n > ratio * expected and n - expected > surprise * math.sqrt(n + expected * scale + 1)

        known = {p for p in here if typical(p)}
        pieces = Counter()
        for word, before in in_toxic.items():
            padded = f" {word} "
            inside = bytearray(len(padded))
            for i in range(len(padded)):
                for n in (PART, len(padded)):
                    if padded[i:i + n] in known:
                        inside[i:i + n] = b"\1" * len(padded[i:i + n])
            for m in re.finditer(b"\1+", inside):
                pieces[padded[m.start():m.end()]] += len(before)
        usual = [f" {w} " for w, before in sorted(in_ordinary.items()) if not _parts(w) & known for _ in range(min(len(before), 50))]
        wide = lambda parts: "".join(parts).encode("utf-16-le", "replace")
        self.ordinary = wide(self._trained(usual))
        self.toxic = wide(p for p, _ in reversed(pieces.most_common()))[-TOXIC_BYTES:]

    @staticmethod
    def _trained(samples: list[str]) -> str:
        order = np.random.default_rng(1).permutation(len(samples))[:300_000]
        try:
            trained = zstandard.train_dictionary(ORDINARY_BYTES, [samples[i].encode() for i in order], k=16, d=6)
        except zstandard.ZstdError:
            # Too few samples to choose from: take the most common ones.
            return "".join(w for w, _ in reversed(Counter(samples).most_common(ORDINARY_BYTES // 8)))
        return trained.as_bytes().decode("utf-8", "ignore")

    def __reduce__(self):
        # The words are not sent along.
        return _opened, (self.ordinary, self.toxic)

    @cached_property
    def lengths(self):
        """Compressed length of a word with each dictionary, and of none."""
        # Every window starts with known text; else zstandard stores short ones as they are.
        start = self.ordinary[-64:]
        plain, toxic = (
            lambda w, compress=_compressor(content).compress: len(compress(start + w)) for content in (self.ordinary, self.toxic + self.ordinary)
        )
        return plain, toxic, plain(b"")

    def __missing__(self, word: str) -> tuple[float, float]:
        if len(self) >= REMEMBERED:
            self.clear()
        plain, toxic, least = self.lengths
        window = f" {word} ".encode("utf-16-le", "replace")
        length = plain(window)
        saved = length - toxic(window)
        gain = self[word] = saved, saved / max(length - least, 1)
        return gain

    def measures(self, text: str) -> list[float]:
        """What a document's gains look like: the best, the second best, and all."""
        gains = chain.from_iterable(map(self.__getitem__, _words(text.lower())))
        saved, share = np.fromiter(gains, float).reshape(-1, 2).T
        if not len(saved):
            return [0.0] * 7
        best = lambda x: np.partition(x, -2)[-2:] if len(x) > 1 else x
        return [
            saved.max(), share.max(), best(saved).mean(), best(share).mean(), saved.mean(),
            (saved * share).max(), (share > 0.5).mean(),
        ]


def _opened(ordinary: bytes, toxic: bytes) -> Dictionaries:
    found = Dictionaries([], [])
    found.ordinary, found.toxic = ordinary, toxic
    return found


class ToxicityModel:
    """Dictionaries and a logistic curve, learned from texts and their labels (1: toxic)."""

    def __init__(self, texts: list[str], labels: list[int], odds: float | None = None):
        """``odds`` of toxic to other texts where they are used, if the given ones differ."""
        labels = np.array(labels, float)
        rows, folds = np.arange(len(texts)), np.arange(len(texts)) % FOLDS
        made_from = lambda some: Dictionaries(*([texts[i] for i in some if labels[i] == k] for k in (1, 0)))
        measured = np.zeros((len(texts), 7))
        for fold in range(FOLDS):
            others = made_from(rows[folds != fold])
            for i in rows[folds == fold]:
                measured[i] = others.measures(texts[i])
        self.dictionaries = made_from(rows)
        self.middle, self.spread = (measured.mean(0), measured.std(0) + 1e-9) if len(texts) else (np.zeros(7), np.ones(7))
        self.weights = np.zeros(8)
        x = self._inputs(measured)
        for _ in range(30 if len(texts) else 0):
            p = self._curve(x)
            bend = (x.T * (p * (1 - p))) @ x + np.eye(8)
            self.weights += np.linalg.solve(bend, x.T @ (labels - p) - self.weights)
        if odds and 0 < labels.sum() < len(labels):
            self.weights[0] += math.log(odds * (len(labels) - labels.sum()) / labels.sum())

    def _inputs(self, measured: np.ndarray) -> np.ndarray:
        return np.column_stack([np.ones(len(measured)), (measured - self.middle) / self.spread])

    def _curve(self, inputs: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(inputs @ self.weights, -30, 30)))

    def score(self, texts: list[str]) -> np.ndarray:
        measured = np.array([self.dictionaries.measures(t) for t in texts]).reshape(-1, 7)
        return self._curve(self._inputs(measured))


def learn(docs: DataFrame, labels: DataFrame, id_col="doc_id", text_col="text", label_col="toxic",
          most: int = 2000, longest: int = 20_000) -> ToxicityModel:
    """A model of the documents that ``labels`` marks (1: toxic, 0: not; others are ignored).

    It learns on the driver from a sample: about ``most`` documents of each label, chosen
    by a hash of the identifier, none longer than ``longest`` characters.  Of several
    labels of one document the larger counts, of several texts the smaller."""
    short = docs.where(F.length(filled(F.col(text_col))) <= longest).select(F.col(id_col).alias("id"), filled(F.col(text_col)).alias("text"))
    marks = labels.where(F.col(label_col).isin(0, 1)).groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).alias("label"))
    # Only identifiers are shuffled here; texts are read for the chosen ones alone.
    labelled = marks.join(short.select("id"), "id", "left_semi")
    number = labelled.agg(*[F.count_if(F.col("label") == k) for k in (0, 1)]).first()
    share = F.when(F.col("label") == 1, most / max(number[1], 1)).otherwise(most / max(number[0], 1))
    chosen = labelled.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share * 1_000_000)
    sample = short.join(F.broadcast(chosen), "id").groupBy("id", "label").agg(F.min("text").alias("text")).collect()
    sample.sort(key=lambda r: r["id"])
    return ToxicityModel([r["text"] for r in sample], [r["label"] for r in sample], number[1] / max(number[0], 1))


def toxicity(spark, model: ToxicityModel, text: Column) -> Column:
    """The probability that a text is labelled toxic; null counts as empty."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.score(texts.to_pylist()), pa.float64())

    return score(filled(text))
