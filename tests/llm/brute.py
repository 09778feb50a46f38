"""Plain Python statements of what the corpus operators compute, and odd documents."""

import re
from collections import Counter

WORD = re.compile(r"[^\x20\x09-\x0D]+")

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
LONG = " ".join(f"w{i % 7919}" for i in range(30000))

#: Made up for the tests: nulls, blanks, copies, repeated rows, repeated lines, a very long text.
ODD = [
    (1, "one two three\nfour", "en", "a", 18),
    (2, "one two three\nfour", "en", "b", 18),
    (2, "one two three\nfour", "en", "b", 18),
    (3, None, None, None, None),
    (4, "", "en", "a", 0),
    (5, " \t\n ", "de", None, 4),
    (6, "one two three\nfour ", "en", "a", 19),
    (7, "a b c d e f g h a b c d e f g h i\n\na b\na b\n a b", "fr", "b", 46),
    (8, LONG, "en", "c", len(LONG)),
    (None, "no identifier \U0001F600 ü", "en", "c", 17),
    (9, "same same " * 30, "en", "c", 300),
]


def words(text):
    return WORD.findall(text or "")


def measures(text):
    w = words(text)
    windows = [tuple(w[i:i + 8]) for i in range(len(w) - 7)]
    often = {k for k, n in Counter(windows).items() if n > 1}
    covered = {i + k for i, x in enumerate(windows) if x in often for k in range(8)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return {
        "n_words": len(w),
        "word_chars": sum(map(len, w)),
        "n_symbols": sum(c in "#*$%&|<>" for c in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(covered),
        "n_lines": len(lines),
    }
