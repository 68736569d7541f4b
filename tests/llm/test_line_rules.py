"""Text counts against plain Python, and lines that a host's documents share."""

from __future__ import annotations

import re
from collections import Counter

from skyframe.llm import line_rules
from tests.llm.tables import ODD_TEXTS, by_id, save, words

TEXTS = [
    *ODD_TEXTS[:7],
    "a b\na b\n\n\n a b\na b",
    "the same eight words come back here again " * 3,
    "# * $ % & | < > x",
    "x y " * 40,
    words(3, 40) + "\n" + words(4, 5) + "\n" + words(3, 40),
    words(5, 25),
]


def expected(text: str | None) -> tuple[int, ...]:
    text = text or ""
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(found[i : i + 8]) for i in range(len(found) - 7)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_counts_match_brute_force(spark, tmp_path):
    got = by_id(line_rules.document_rules(spark, save(spark, tmp_path, TEXTS)))
    for i, text in enumerate(TEXTS):
        want = expected(text)
        assert tuple(got[i][k] for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == want, text
        assert got[i]["base_failed"] == (want[0] < 20 or 100 * want[4] > 30 * want[0])


def test_common_lines_deplete_documents(spark, tmp_path):
    shared = [words(100 + k, 12) for k in range(3)]
    mostly_shared = ["\n".join([*shared, words(i, 3)]) for i in range(20)]
    partly_shared = ["\n".join([shared[0].upper(), words(200 + i, 40)]) for i in range(20)]
    copies = [words(999, 60)] * 30
    texts = mostly_shared + partly_shared + copies
    got = by_id(line_rules.document_rules(spark, save(spark, tmp_path, texts, sources=["h"] * len(texts))))
    assert [got[i]["kept"] for i in range(len(texts))] == [False] * 20 + [True] * 50
    assert got[20]["n_words_left"] == 40


def test_texts_lose_their_common_lines_only(spark, tmp_path):
    own = [f"{words(300 + i, 30)}\n\n  {words(400 + i, 9)}" for i in range(20)]
    texts = [f"Page {i}  of 20\n{text}\nAll rights reserved" for i, text in enumerate(own)] + ODD_TEXTS
    got = by_id(line_rules.document_rules(spark, save(spark, tmp_path, texts, sources=["h"] * len(texts))))
    assert [got[i]["text_left"] for i in range(len(texts))] == own + ODD_TEXTS
    assert all(got[i]["n_words_left"] == 39 and got[i]["n_words"] == 46 for i in range(20))


def test_empty_table(spark, tmp_path):
    assert line_rules.document_rules(spark, save(spark, tmp_path, [])).count() == 0
