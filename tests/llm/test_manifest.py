"""Manifest: digests, proofs and failed copies against a manifest built in plain Python."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from skyframe.llm.manifest import build, document_proofs, folded
from tests.llm.tables import DOCUMENTS, ODD_TEXTS, save


def h(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(doc_id, source, lang, n_chars, text) -> str:
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)])


def climb(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Top digest, and for each node its siblings before and after it, from the lowest level up."""
    where, paths = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for path, at in zip(paths, where):
            low = at // 8 * 8
            path.append(("".join(nodes[low:at]), "".join(nodes[at + 1 : low + 8])))
        nodes, where = [h(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)], [at // 8 for at in where]
    return nodes[0], paths


def expected(rows: list[tuple]) -> Counter:
    """Rows are (doc_id, source, lang, n_chars, text)."""
    groups = defaultdict(list)
    for r in rows:
        groups[r[2]].append((r[0] is not None, r[0] or 0, leaf(*r), r))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: climb([x[2] for x in sorted(groups[g], key=lambda x: x[:3])]) for g in order}
    root, tops = climb([trees[g][0] for g in order])
    out = Counter()
    for g, top in zip(order, tops):
        for (_, _, digest, r), path in zip(sorted(groups[g], key=lambda x: x[:3]), trees[g][1]):
            copy = digest
            if r[0] is not None and zlib.crc32(str(r[0]).encode()) % 3 == 0 and r[4] is not None:
                copy = leaf(*r[:4], "".join(c.lower() if "A" <= c <= "Z" else c for c in r[4]))
            for left, right in path + top:
                copy = h(left, copy, right)
            out[r[0], digest, trees[g][0], root, h(*[x + y for x, y in path + top]), copy, copy == root] += 1
    return out


@pytest.mark.parametrize("n_langs", [1, 3, 20])
def test_document_proofs(spark, tmp_path, n_langs):
    texts = ODD_TEXTS + ["É Ärger UND ß", "lower", "UPPER"] * 60
    langs = [None if i % 11 == 0 and n_langs > 1 else "é" * (i % 2 * (n_langs > 9)) + f"l{min(i % 50, n_langs - 1)}" for i in range(len(texts))]
    got = document_proofs(spark, save(spark, tmp_path, texts, langs=langs))
    want = expected([(i, None, langs[i], len(t or ""), t) for i, t in enumerate(texts)])
    assert Counter(tuple(r) for r in got.collect()) == want
    assert {r[-1] for r in want} == {True, False}


def test_repeated_and_missing_ids(spark, tmp_path):
    rows = [(1, "a", None), (1, "a", None), (1, "B", "x"), (None, "a", "x"), (None, "a", "x"), (None, None, "x"), (2, "Z", "y")]
    spark.createDataFrame([(i, t, g, "s", 1, 7, "p") for i, t, g in rows], DOCUMENTS).write.parquet(f"{tmp_path}/documents.parquet")
    got = document_proofs(spark, str(tmp_path))
    assert Counter(tuple(r) for r in got.collect()) == expected([(i, "s", g, 1, t) for i, t, g in rows])


def test_one_document_and_none(spark, tmp_path):
    only = document_proofs(spark, save(spark, tmp_path / "one", ["a"])).first()
    assert only["leaf"] == only["subroot"] == only["root"] == only["folded_root"] and only["proof_sha256"] == h("") and only["verified"]
    none = document_proofs(spark, save(spark, tmp_path / "none", []))
    assert none.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"] and none.count() == 0


def test_proofs_of_chosen_leaves(spark):
    leaves = spark.range(700).select(
        F.lit("g").alias("group"), F.col("id").alias("key"), F.sha2(F.col("id").cast("string"), 256).alias("digest"), F.lit("kept").alias("leaf")
    )
    manifest = build(leaves)
    got = manifest.proofs(manifest.leaves.where("key in (0, 63, 699)")).select("request.*", folded(F.col("leaf"), F.col("path")).alias("root")).collect()
    root, _ = climb([h(str(i)) for i in range(700)])
    assert sorted((r["key"], r["root"], r["leaf"]) for r in got) == [(k, root, "kept") for k in (0, 63, 699)]
