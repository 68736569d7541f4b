"""Mix sources to target weights through a tree of domains, languages and sources.

A node's budget is shared among its children by weight.  A child never gets more than
its subtree can supply; what it can't use goes to its siblings first, and only what a
whole family can't use goes to the siblings of the parent.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyframe.llm.storage import running_total, written

Path = tuple[str, ...]
#: Leaves are families of sources, not documents; a column with more values is not a mixing level.
MAX_LEAVES = 100_000


def word_count(text: Column) -> Column:
    """Words between ASCII spaces, as the measure of tokens; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def share_out(budget: float, weights: list[float], supplies: list[float]) -> list[float]:
    """Share `budget` by weight with no part above its supply; leftovers go to the parts that can take more."""
    shares = [0.0] * len(weights)
    open_parts = [i for i, w in enumerate(weights) if w > 0 and supplies[i] > 0]
    while open_parts and budget > 0:
        total = sum(weights[i] for i in open_parts)
        full = [i for i in open_parts if budget * weights[i] / total >= supplies[i]]
        if not full:
            for i in open_parts:
                shares[i] = budget * weights[i] / total
            break
        for i in full:
            shares[i] = supplies[i]
        budget -= sum(supplies[i] for i in full)
        open_parts = [i for i in open_parts if i not in full]
    return shares


def leaf_budgets(supply: Mapping[Path, float], weights: Mapping[Path, float], budget: float) -> dict[Path, float]:
    """Tokens for each leaf.  `weights` holds nodes by their path from the root; a node not named weighs 1."""
    depth = max(map(len, supply), default=0)
    supplies: dict[Path, float] = {}
    children: dict[Path, set[Path]] = {}
    for leaf, tokens in supply.items():
        usable = tokens if all(weights.get(leaf[:k], 1.0) > 0 for k in range(1, depth + 1)) else 0.0
        for k in range(depth + 1):
            supplies[leaf[:k]] = supplies.get(leaf[:k], 0.0) + usable
            if k:
                children.setdefault(leaf[: k - 1], set()).add(leaf[:k])
    budgets: dict[Path, float] = {(): min(budget, supplies.get((), 0.0))}
    for k in range(depth):
        for parent in [p for p in budgets if len(p) == k]:
            nodes = sorted(children.get(parent, ()))
            shares = share_out(budgets[parent], [weights.get(n, 1.0) for n in nodes], [supplies[n] for n in nodes])
            budgets.update(zip(nodes, shares, strict=True))
    return {leaf: budgets[leaf] for leaf in supply}


def mix_plan(
    docs: DataFrame, levels: list[Column], weights: Mapping[Path, float], share: float, max_epochs: int, seed: int
) -> DataFrame:
    """How often each document is taken: doc_id, path, n_tokens, copies (0: left out).

    `share` is the budget as a part of all tokens there are.  A leaf reads its documents
    in a new seeded order each epoch, at most `max_epochs` times; full epochs take all of
    them, the last one a prefix of its order, which ends with the document that reaches
    the budget.  NULL level values form a family named ``(none)``.  Documents without a
    token belong to every epoch's beginning and are taken as often as their leaf is
    read in full, or once if it is not.
    """
    path = F.array(*[F.coalesce(level.cast("string"), F.lit("(none)")) for level in levels])
    sized = written(docs.select("doc_id", path.alias("path"), word_count(F.col("text")).alias("n_tokens")), "mix")
    leaves = sized.groupBy("path").agg(F.sum("n_tokens").alias("tokens")).limit(MAX_LEAVES + 1).collect()
    if len(leaves) > MAX_LEAVES:
        raise ValueError(f"more than {MAX_LEAVES} leaves: mix by columns with fewer values")
    tokens = {tuple(r["path"]): float(r["tokens"]) for r in leaves}
    budgets = leaf_budgets({k: v * max_epochs for k, v in tokens.items()}, weights, share * sum(tokens.values()))
    rows = []
    for leaf, n in tokens.items():
        epochs = int(budgets[leaf] // n) if n else 0
        rows.append((list(leaf), epochs, budgets[leaf] - epochs * n if n else 0.0))
    plan = docs.sparkSession.createDataFrame(rows, "path array<string>, epochs int, rest double")
    order = F.xxhash64("doc_id", F.col("epochs"), F.lit(seed))
    placed = running_total(sized.join(F.broadcast(plan), "path"), ["path"], order, "doc_id", F.col("n_tokens"), "before")
    partial = (F.col("before") < F.col("rest")) | ((F.col("n_tokens") == 0) & (F.col("epochs") == 0))
    return placed.select("doc_id", "path", "n_tokens", (F.col("epochs") + partial.cast("int")).alias("copies"))


#: Target weights by path: domain, then language, then source.  Nodes not named weigh 1.
CORPUS_WEIGHTS: dict[Path, float] = {
    ("crawl",): 1.0,
    ("sites",): 3.0,
    **{(domain, lang): w for domain in ("crawl", "sites") for lang, w in (("en", 5.0), ("de", 2.0), ("fr", 2.0), ("es", 1.0))},
}


def corpus_levels(crawl: str = "src0") -> list[Column]:
    """Domain, language and source of `documents`; one source holds the general crawl."""
    return [F.when(F.col("source") == crawl, "crawl").otherwise("sites"), F.col("lang"), F.col("source")]


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per document and epoch in which the mix takes it: doc_id, domain, lang, source, n_tokens, epoch."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    plan = mix_plan(documents, corpus_levels(), CORPUS_WEIGHTS, share=1.0, max_epochs=4, seed=17)
    return plan.where("copies > 0").select(
        "doc_id",
        F.col("path")[0].alias("domain"),
        F.col("path")[1].alias("lang"),
        F.col("path")[2].alias("source"),
        "n_tokens",
        F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("epoch"),
    )
