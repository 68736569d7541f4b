"""License notices: phrases and template matches against a comparison of every block with every template."""

from __future__ import annotations

import random
import re

import pytest

from skyframe.llm.licenses import BLOCK, PHRASES, TEMPLATES, build_index, document_licenses, find_licenses
from tests.llm.tables import ODD_TEXTS, by_id, save


def words_of(text: str | None) -> list[str]:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def every_match(text: str | None, templates, threshold: float) -> list[tuple]:
    words, out = words_of(text), []
    for start in range(0, len(words), BLOCK // 2):
        block = set(words[start : start + BLOCK])
        for template, label in templates:
            wanted = set(words_of(template))
            if len(wanted & block) >= threshold * len(wanted) - 1e-9:
                out.append((label, start, round(len(wanted & block) / len(wanted), 9)))
    return sorted(out)


def texts() -> list[str | None]:
    pick = random.Random(5)
    common = [w for t, _ in TEMPLATES for w in words_of(t)] + ["filler", "ÉTÉ", "été"]
    made = [" ".join(pick.choices(common, k=pick.randint(1, 400))) for _ in range(150)]
    for template, _ in TEMPLATES:
        for changed in (0, 1, 3):
            own = template.split()
            for at in pick.sample(range(len(own)), changed):
                own[at] = "changed"
            made.append(" ".join(pick.choices(["some", "words", "apart"], k=pick.randint(0, 90)) + own) + ".\n")
    return ODD_TEXTS + made + ["CC-BY cc by, CC\nBY", "all rights", "All RIGHTS_reserved all rights reserved", "General  public license"] * 2


@pytest.mark.parametrize("threshold", [0.5, 0.9, 1.0])
def test_every_block_that_matches_is_found(spark, tmp_path, threshold):
    docs = spark.read.parquet(save(spark, tmp_path, texts()) + "/documents.parquet")
    got = by_id(find_licenses(docs, threshold=threshold, name="path"))
    matches = 0
    for i, text in enumerate(texts()):
        want = every_match(text, TEMPLATES, threshold)
        assert sorted((b["label"], b["word"], round(b["share"], 9)) for b in got[i]["path"]["blocks"]) == want
        matches += len(want)
    assert matches > 30


def test_document_licenses(spark, tmp_path):
    got = by_id(document_licenses(spark, save(spark, tmp_path, texts())))
    for i, text in enumerate(texts()):
        words, row = words_of(text), got[i]
        base = [(at, label) for phrase, label in PHRASES for at in range(len(words)) if words[at : at + len(phrase.split())] == phrase.split()]
        places, labels = [at for at, _ in base], {label for _, label in base}
        more = every_match(text, TEMPLATES, 0.9)
        assert (row["n_words"], row["n_base"], row["first_word"], row["last_word"]) == (len(words), len(base), min(places, default=None), max(places, default=None))
        assert row["base_labels"] == ",".join(sorted(labels))
        assert row["labels"] == ",".join(sorted(labels | {label for label, _, _ in more}))
        assert row["score"] == pytest.approx(1.0 if base else max((share for _, _, share in more), default=0.0))


def test_empty_table_and_bad_templates(spark, tmp_path):
    assert document_licenses(spark, save(spark, tmp_path, [])).count() == 0
    with pytest.raises(ValueError, match="templates"):
        build_index([("...", "none"), ("word", "one")], 0.9, {})
