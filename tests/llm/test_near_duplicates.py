"""Near-duplicate classes against all pairs, large groups, and odd rows."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from skyframe.llm import components, near_duplicates
from tests.llm.tables import ODD_TEXTS, by_id, save, words
from tests.llm.test_decontamination import grams


def edited(text: str, share: float, seed: int) -> str:
    pick, out = random.Random(seed), text.split()
    for i in range(len(out)):
        if pick.random() < share:
            out[i] = f"new{pick.randrange(10**6)}"
    return " ".join(out)


def test_classes_match_all_pairs(spark, sf001):
    got = by_id(near_duplicates.document_classes(spark, sf001))
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()}
    sets = {i: grams(t) for i, t in texts.items()}
    holders = defaultdict(list)
    for i, s in sets.items():
        for g in s:
            holders[g].append(i)
    common = Counter((a, b) for h in holders.values() for a in h for b in h if a < b)
    near = {(a, b): n / len(sets[a] | sets[b]) for (a, b), n in common.items()}
    missed = [p for p, s in near.items() if s >= 0.8 and got[p[0]]["class_id"] != got[p[1]]["class_id"]]
    assert not missed and sum(s >= 0.8 for s in near.values()) > 20
    likest = defaultdict(float)
    for (a, b), s in near.items():
        likest[a], likest[b] = max(likest[a], s), max(likest[b], s)
    copies = Counter(texts.values())
    sizes = Counter(r["class_id"] for r in got.values())
    joined = [i for i, r in got.items() if sizes[r["class_id"]] > 1 and copies[texts[i]] == 1]
    assert all(likest[i] > 0.7 for i in joined)


def test_groups_and_odd_rows(spark, tmp_path):
    base = [words(50 + i, 200) for i in range(3)]
    boiler = words(77, 60)
    texts = [base[0]] * 60 + [" ".join("changed" if k == 3 * i else w for k, w in enumerate(base[1].split())) for i in range(60)] + [f"{boiler} {words(500 + i, 90)}" for i in range(60)] + ODD_TEXTS
    got = by_id(near_duplicates.document_classes(spark, save(spark, tmp_path, texts)))
    assert {got[i]["class_id"] for i in range(60)} == {0}
    assert {got[i]["class_id"] for i in range(60, 120)} == {60}
    assert all(got[i]["class_id"] == i for i in range(120, 180))
    odd = [got[180 + i]["class_id"] - 180 for i in range(len(ODD_TEXTS))]
    assert odd == [0, 0, 2, 3, 4, 5, 6, 7, 8, 8]
    assert sum(r["kept"] for r in got.values()) == len({r["class_id"] for r in got.values()})


def test_no_pair_is_lost_in_a_large_family(spark):
    """Relatives of one text lie below the threshold; each has one closer copy, which must be found among all of them."""
    base = words(8, 200)
    relatives = [edited(base, 0.05, i) for i in range(1500)]
    texts = relatives + [edited(t, 0.015, 5000 + i) for i, t in enumerate(relatives)] + [words(20_000 + i, 8) for i in range(14_000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates.duplicate_classes(docs).collect()}
    sets = [grams(t) for t in texts[:3000]]
    near = [i for i in range(1500) if len(sets[i] & sets[i + 1500]) >= 0.85 * len(sets[i] | sets[i + 1500])]
    assert len(near) > 500
    assert not [i for i in near if got[i] != got[i + 1500]]


def test_pairs_are_as_similar_in_a_large_group(spark):
    """Every text has 16 shingles in common with the others and two of its own: 0.8 of all, whatever part of the corpus they are."""
    base = words(9, 22).split()
    texts = [" ".join([*base[:20], f"own{i}", f"last{i}"]) for i in range(300)]
    for others in (600, 3000):
        docs = enumerate(texts + [words(30_000 + i, 8) for i in range(others)])
        classes = near_duplicates.duplicate_classes(spark.createDataFrame(list(docs), "doc_id long, text string"))
        assert classes.where("doc_id < 300").select("class_id").distinct().count() == 1


def test_outlines_never_rule_out_a_similar_pair(spark):
    base = words(6, 300)
    left, right = pa.array([base] * 100), pa.array([edited(base, i / 400, i) for i in range(100)])
    weights = np.random.default_rng(1).choice(np.array([0.7, 1.8], np.float32), near_duplicates.FREQUENCY_BUCKETS, p=[0.002, 0.998])
    real = near_duplicates.weighted_jaccard(left, right, weights)
    pairs = zip(*(near_duplicates.outlines(x, weights).to_pylist() for x in (left, right)), strict=True)
    kind = "struct<number:double,bits:array<long>>"
    table = spark.createDataFrame(list(pairs), f"a {kind}, b {kind}").coalesce(1)
    most = np.array([r[0] for r in table.select(near_duplicates.greatest_similarity(table["a"], table["b"])).collect()])
    assert (most >= real - 1e-5).all() and (most - real).mean() < 0.1


def test_samples_agree_as_often_as_texts_are_similar():
    base = words(5, 400)
    texts = [base, *[edited(base, 0.03, i) for i in range(200)]]
    weights = np.full(near_duplicates.FREQUENCY_BUCKETS, 3, np.float32)
    block = next(near_duplicates.blocks(pa.array(texts), 1 << 30))
    _, keys = near_duplicates.band_keys(block, weights, near_duplicates.Draws.seeded())
    real = near_duplicates.weighted_jaccard(pa.array([base] * 200), pa.array(texts[1:]), weights)
    agreed = (keys[1:] == keys[0]).mean()
    assert abs(agreed - (real**near_duplicates.ROWS).mean()) < 0.05


def test_short_texts_are_alike_if_all_words_are(spark):
    texts = ["Red", "red!", "red red", "One two", "one, TWO", "two one", "a b c d", "A b (c) d", "a b c", "a b c d e", "a b c d e.", "?", "!", None, ""]
    got = near_duplicates.duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [r["class_id"] for r in got.orderBy("doc_id").collect()] == [0, 0, 2, 3, 3, 5, 6, 6, 8, 9, 9, 11, 12, 13, 13]


@pytest.mark.parametrize("one_task", [components.ONE_TASK, 0])
def test_components_of_chains(spark, monkeypatch, one_task):
    monkeypatch.setattr(components, "ONE_TASK", one_task)
    links = [(i, i + 1) for i in range(40)] + [(100, 200), (300, 200), (7, 7)]
    got = components.components(spark.createDataFrame(links, "a long, b long"))
    found = {r["node"]: r["component"] for r in got.collect()}
    assert found == {**dict.fromkeys(range(1, 41), 0), 200: 100, 300: 100}
    assert components.components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_empty_table(spark, tmp_path):
    assert near_duplicates.document_classes(spark, save(spark, tmp_path, [])).count() == 0
