"""Licence texts and notices inside documents.

Templates and documents are winnowed: of every ``WINDOW`` neighbouring word triples, the
one with the smallest hash is a fingerprint.  An inverted index from fingerprints to
places in the templates picks candidates.  Each one is aligned word by word with the
document, inside a band around the place where the fingerprints met.  Any run of four
words shared with a template is looked at, so nothing with a longer one is missed.

Licences often differ in a word or two: a version, "Lesser", "NonCommercial".  Such words
must be the same in template and document, however much of the rest is there."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .license_wordings import HEADERS, NAMES, SAME, full_texts, notices
from .shingles import sequences, word_hashes

#: Words in a fingerprint, fingerprints in a window, and words that an alignment may drift.
GRAM, WINDOW, BAND = 3, 2, 12

#: Names and standard wordings of public licences.
TEMPLATES = {
    "MIT notice": "Released under the MIT License.",
    "Apache-2.0 notice": "Licensed under the Apache License, Version 2.0.",
    "GPL-3.0 notice": "This work is licensed under the GNU General Public License, version 3.",
    "CC-BY-NC-4.0 notice": "Licensed under CC BY-NC 4.0.",
    "CC-BY-4.0 notice": "Licensed under CC BY 4.0.",
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "Apache-2.0 header": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
    "GPL-3.0 header": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.",
    "MPL-2.0 header": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    **HEADERS,
    **full_texts(),
}

#: ASCII punctuation separates words, so quotes, commas and comment marks don't matter.
_PLAIN = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))

FOUND = "array<struct<license:string,coverage:double,start:long,end:long>>"


def _words(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end of every word; words that mean the same share a hash."""
    words, starts, ends = word_hashes(text.encode().translate(_PLAIN))
    at = np.minimum(np.searchsorted(_ALIAS, words), len(_ALIAS) - 1)
    return np.where(_ALIAS[at] == words, _MEANT[at], words), starts, ends


_groups = [word_hashes(group.encode())[0] for group in SAME]
_ALIAS, _MEANT = np.concatenate(_groups), np.concatenate([np.full(len(g), g[0]) for g in _groups])
_order = np.argsort(_ALIAS)
_ALIAS, _MEANT = _ALIAS[_order], _MEANT[_order]

#: Words that tell licences apart: in any text, in headers too, and in notices of up to SHORT words.
SHORT, HEADER = 20, 150
_KINDS = _words("affero lesser sharealike noncommercial noderivatives noderivs sa nc nd")[0]
_VERSIONS = np.union1d(_KINDS, _words(" ".join(f"{n} v{n}" for n in range(100)))[0])
_NAMED = np.setdiff1d(
    np.union1d(_VERSIONS, _words(" ".join(name for names in NAMES.values() for name in names))[0]),
    _words("license version v public general software creative commons")[0],
)


def winnow(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of a word sequence and their places; none below GRAM words."""
    if len(words) < GRAM:
        return np.empty(0, np.uint64), np.empty(0, int)
    grams = sequences(words, GRAM)
    if len(grams) < WINDOW:
        return grams, np.arange(len(grams))
    windows = np.lib.stride_tricks.sliding_window_view(grams, WINDOW)
    at = np.unique(np.arange(len(windows)) + windows.argmin(axis=1))
    return grams[at], at


def align(template: np.ndarray, words: np.ndarray, offset: int, band: int = BAND, least: float = 0) -> tuple[int, int, int]:
    """Most template words found in order in the document, at most ``band`` words away from
    ``offset`` plus their place in the template; with the first and last word used (only
    the first for fewer than ``least`` words).

    A cell of the band holds matches and first word in one number, so that among equal
    matches the tightest span wins."""
    one, width = 1 << 40, 2 * band + 1
    best = np.zeros(width + 1, np.int64)
    places = np.arange(offset - band, offset + band + 1)
    for word in template:
        inside = (places >= 0) & (places < len(words))
        same = inside & (words[np.clip(places, 0, len(words) - 1)] == word)
        taken = np.where(best[:-1] > 0, best[:-1] + one, one + np.maximum(places, 0))
        best[:-1] = np.maximum.accumulate(np.maximum(best[1:], np.where(same, taken, 0)))
        places = places + 1
    top = int(best.max())
    count, first = top >> 40, top & (one - 1)
    if count < least:
        return count, first, first
    # Run back over the end to find the earliest place where all matches are done.
    last, left = first, 0
    row = np.zeros(len(template) + 1, np.int64)
    for last in range(first, min(len(words), offset + len(template) + band)):
        step = np.where(template == words[last], row[:-1] + 1, 0)
        row[1:] = np.maximum.accumulate(np.maximum(row[1:], step))
        left = int(row[-1])
        if left >= count:
            break
    return count, first, last


class Templates:
    """Winnowed templates in an inverted index."""

    def __init__(self, texts: dict[str, str], more: list[tuple[str, str]] = ()):
        """``more`` has further wordings, whose names may repeat."""
        both = [*texts.items(), *more]
        self.names = [name for name, _ in both]
        self.words = [_words(t)[0] for _, t in both]
        for name, w in zip(self.names, self.words):
            if len(w) < GRAM + WINDOW - 1:
                raise ValueError(f"template {name!r} needs at least {GRAM + WINDOW - 1} words")
        self.sizes = np.array([len(w) for w in self.words])
        self.telling = [w[np.isin(w, self._telling(len(w)))] for w in self.words]
        self.told = np.unique(np.concatenate(self.telling))
        self.needs = np.array([np.isin(self.told, w) for w in self.telling])
        marks = [winnow(w) for w in self.words]
        flat = np.concatenate([m[0] for m in marks])
        order = np.argsort(flat, kind="stable")
        self.marks = flat[order]
        self.which = np.repeat(np.arange(len(marks)), [len(m[0]) for m in marks])[order]
        self.places = np.concatenate([m[1] for m in marks])[order]

    @staticmethod
    def _telling(size: int) -> np.ndarray:
        return _NAMED if size <= SHORT else _VERSIONS if size <= HEADER else _KINDS

    def scan(self, text: str, coverage: float) -> list[dict]:
        words, starts, ends = _words(text)
        marks, at = winnow(words)
        low, high = np.searchsorted(self.marks, marks, "left"), np.searchsorted(self.marks, marks, "right")
        many = high - low
        if not many.any():
            return []
        hit = np.repeat(low, many) + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        which, offsets = self.which[hit], np.repeat(at, many) - self.places[hit]
        # Only templates that fit into the text and whose telling words are all there.
        possible = (self.sizes * coverage <= len(words)) & ~(self.needs & ~np.isin(self.told, words)).any(axis=1)
        found = []
        for t in np.unique(which[possible[which]]):
            mine = which == t
            found += self._places(int(t), words, np.repeat(at, many)[mine], offsets[mine], coverage)
        # Where templates overlap, the one that explains more words stays, or the one more fully there.
        chosen = []
        for f in sorted(found, key=lambda f: (-round(f[1] * len(self.words[f[0]])), -f[1], f)):
            if all(f[3] < c[2] or c[3] < f[2] for c in chosen):
                chosen.append(f)
        if not chosen:
            return []
        points = np.cumsum((np.frombuffer(text.encode(), np.uint8) & 0xC0) != 0x80)
        return [
            {"license": self.names[t], "coverage": c, "start": int(points[starts[a]]) - 1, "end": int(points[ends[b] - 1])}
            for t, c, a, b in sorted(chosen, key=lambda f: f[2])
        ]

    def _places(self, t: int, words: np.ndarray, at: np.ndarray, offsets: np.ndarray, coverage: float) -> list[tuple]:
        """Where one template is, as (template, coverage, first word, last word).

        An alignment never crosses an earlier one.  It is repeated beside what was found
        until every fingerprint is inside a span or leads to none."""
        template, telling = self.words[t], self._telling(self.sizes[t])
        size, band, told = len(template), max(BAND, len(template) // 50), np.isin(template, telling)
        # In a copy, words left out and put in break up only so many word triples; a quarter
        # of the others at least are fingerprints that meet along its diagonal.
        whole = size - 2 - 5 * (1 - coverage) * size - 4 * band
        ordered = np.sort(offsets)
        near = np.searchsorted(ordered, offsets + band, "right") - np.searchsorted(ordered, offsets - band, "left")
        at, offsets = at[near >= whole / 4], offsets[near >= whole / 4]
        if not len(at):
            return []
        known = np.concatenate([[0], np.cumsum(np.isin(words, template))])
        spans, failed = [], set()
        for place, offset in zip(at.tolist(), offsets.tolist()):
            while not any(a <= place <= b for a, b, _, _ in spans):
                left = max((b + 1 for _, b, _, _ in spans if b < place), default=0)
                right = min((a for a, _, _, _ in spans if a > place), default=len(words))
                low, high = max(left, offset - band), min(right, offset + size + band)
                tried = (offset // (band // 2), left, right)
                if tried in failed or high <= low or known[high] - known[low] < coverage * size:
                    break
                there = np.isin(template, words[low:high])
                if there.sum() < coverage * size or not there[told].all():
                    failed.add(tried)
                    break
                count, first, last = align(template, words[left:right], offset - left, band, coverage * size)
                if count < coverage * size:
                    failed.add(tried)
                    break
                inside = words[left + first:left + last + 1]
                same = np.array_equal(inside[np.isin(inside, telling)], self.telling[t])
                spans.append((left + first, left + last, count / size, same))
        return [(t, share, a, b) for a, b, share, same in spans if same]


def find_licenses(
    docs: DataFrame, id_col="doc_id", text_col="text", templates: dict[str, str] | None = None, coverage=0.85
) -> DataFrame:
    """One row per input row: the identifier and licenses, an array of (license, coverage,
    start, end) in order of start; code points, end exclusive.

    Coverage is the share of a template's words found in order.  Null and empty texts
    have no licences.  Without ``templates`` those of TEMPLATES and all notices are looked
    for.  Templates are few and travel with the task."""
    index = Templates(templates) if templates else Templates(TEMPLATES, notices())

    @F.arrow_udf(FOUND)
    def scan(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("start", pa.int64()), ("end", pa.int64())]))
        return pa.array([index.scan(t.as_py() or "", coverage) for t in texts], kind)

    return docs.select(F.col(id_col), scan(F.col(text_col)).alias("licenses"))
