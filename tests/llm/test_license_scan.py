import random
import re

import numpy as np
import pytest

from lakemetrics.llm.license_scan import BAND, TEMPLATES, Templates, align, find_licenses
from lakemetrics.llm.license_wordings import notices
from llm.brute import DOCS, LONG, ODD


@pytest.fixture(scope="module")
def index():
    return Templates(TEMPLATES, notices())


def longest_common(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        old = row[:]
        for j, y in enumerate(b):
            row[j + 1] = old[j] + 1 if x == y else max(old[j + 1], row[j])
    return row[-1]


def test_alignment_matches_the_full_table():
    draw = random.Random(4)
    for _ in range(200):
        template = np.array([draw.randrange(30) for _ in range(draw.randrange(4, 40))])
        words = list(template)
        for _ in range(draw.randrange(4)):
            words.insert(draw.randrange(len(words)), 99)
            words[draw.randrange(len(words))] = 98
        lead = draw.randrange(20)
        text = np.array([97] * lead + words + [96] * 5)
        count, first, last = align(template, text, lead)
        assert count == longest_common(list(template), list(text))
        assert longest_common(list(template), list(text[first:last + 1])) == count
        assert first >= lead and last < lead + len(words) and last - first < len(template) + BAND


def test_templates_are_found_in_place_despite_changes(spark):
    draw = random.Random(5)
    rows, want = [], {}
    for i, (name, text) in enumerate(TEMPLATES.items()):
        words = text.split()
        if len(words) > 20:
            words[draw.randrange(5, 15)] = "changed"
            words.insert(draw.randrange(5, 15), "added")
        notice = "\n# ".join(" ".join(words[k:k + 9]) for k in range(0, len(words), 9))
        lead = "ü\U0001F600 " + " ".join(f"w{draw.randrange(999)}" for _ in range(40)) + " "
        rows.append((i, lead + notice + " and more", "en", "a", 0))
        want[i] = (name, len(lead), len(lead + notice.rstrip('.",)/')))
    got = {r.doc_id: r.licenses for r in find_licenses(spark.createDataFrame(rows, DOCS)).collect()}
    for i, (name, start, end) in want.items():
        assert [(f.license, f.start, f.end) for f in got[i]] == [(name, start, end)]


def test_stored_documents_have_their_notices_and_no_others(spark, small):
    notice = re.compile("Licensed under CC BY-NC|MIT License|Apache License|GNU General Public License")
    docs = spark.read.parquet(f"{small}/documents.parquet")
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for r in find_licenses(docs).collect():
        assert len(r.licenses) == len(notice.findall(texts[r.doc_id]))


def test_odd_and_empty_tables(spark):
    got = find_licenses(spark.createDataFrame([*ODD, (77, f"{LONG} Released under the MIT License", "en", "a", 0)], DOCS)).collect()
    assert [r.doc_id for r in got if r.licenses] == [77] and len(got) == len(ODD) + 1
    assert find_licenses(spark.createDataFrame([], DOCS)).count() == 0


@pytest.mark.parametrize("notice, license", [
    ("Licensed under the MIT License", "MIT"),
    ("This project is released under the terms of the MIT licence", "MIT"),
    ("This work is licensed under the GNU General Public License, version 2", "GPL-2.0"),
    ("distributed under the GNU Lesser General Public License v2.1", "LGPL-2.1"),
    ("Licensed under the GNU Affero General Public License, version 3", "AGPL-3.0"),
    ("Licensed under CC BY-SA 4.0", "CC-BY-SA-4.0"),
    ("Licensed under CC BY-NC-ND 3.0", "CC-BY-NC-ND-3.0"),
    ("licensed under a Creative Commons Attribution-ShareAlike 4.0", "CC-BY-SA-4.0"),
    ("SPDX-License-Identifier: BSD-3-Clause", "BSD-3-Clause"),
])
def test_notices_name_the_right_licence(index, notice, license):
    found = index.scan(f"{LONG} {notice}. {LONG}", 0.85)
    assert [(f["license"], f["start"], f["end"]) for f in found] == [(f"{license} notice", len(LONG) + 1, len(LONG) + 1 + len(notice))]


def test_a_text_of_another_kind_is_not_taken_for_a_known_one(index):
    text = TEMPLATES["CC-BY-SA-4.0 text"].replace("ShareAlike", "NonCommercial")
    assert "CC-BY-SA-4.0 text" not in [f["license"] for f in index.scan(text, 0.85)]
    assert [f["license"] for f in index.scan(TEMPLATES["GPL-3.0 header"].replace("version 3", "version 2"), 0.85)] == ["GPL-2.0 header"]


def test_short_template_is_refused():
    with pytest.raises(ValueError):
        Templates({"short": "all rights reserved"})


@pytest.mark.parametrize("gap", ["", "and seven other words stand between the copies", "x " * 10])
@pytest.mark.parametrize("copies", [2, 3, 5])
def test_repeated_notices_are_all_found(index, gap, copies):
    notice = "Released under the MIT License."
    text = f" {gap} ".join([notice] * copies)
    want = [m.start() for m in re.finditer("Released", text)]
    assert [f["start"] for f in index.scan(text, 0.85)] == want


def test_a_notice_beside_one_of_a_related_licence_is_found(index):
    one, other = "Licensed under CC BY 4.0.", "Licensed under CC BY-SA 4.0."
    for text, want in [(f"{one} {other}", ["CC-BY-4.0 notice", "CC-BY-SA-4.0 notice"]), (f"{other} {one}", ["CC-BY-SA-4.0 notice", "CC-BY-4.0 notice"])]:
        assert [f["license"] for f in index.scan(text, 0.85)] == want
