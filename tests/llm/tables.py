"""Small document tables made up for the tests, with odd rows among them."""

from __future__ import annotations

import random
from pathlib import Path

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, shard int, path string"


def words(seed: int, n: int, letters: str = "abcdefghij") -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(letters, k=pick.randint(2, 7))) for _ in range(n))


#: NULL and empty texts, one word, only spaces, characters of one to four bytes, control characters, a very long text.
ODD_TEXTS = [None, "", "x", " \n\t ", "\n\n", "é ñ 漢字 😀 a\x1cb", "1 2 3 4 5", "a" * 50_000, words(1, 30_000), words(1, 30_000)]


def save(spark, folder: Path, texts: list[str | None], name: str = "documents", langs=None, sources=None) -> str:
    """Write texts as a documents table, with extra columns named like those that operators add."""
    rows = [
        (i, t, langs[i] if langs else None, sources[i] if sources else None, len(t or ""), 7, "p") for i, t in enumerate(texts)
    ]
    spark.createDataFrame(rows, DOCUMENTS).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def by_id(df) -> dict[int, dict]:
    rows = [r.asDict() for r in df.collect()]
    out = {r["doc_id"]: r for r in rows}
    assert len(out) == len(rows)
    return out
