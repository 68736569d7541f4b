"""Prepare a training corpus: from raw documents to language-checked, unique, clean, mixed and sharded ones.

Each stage takes the session, the documents that the stage before it kept, and the
folder of the other tables.  All but the last return the columns they were given.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyframe.llm import decontamination, language, mixing, near_duplicates, sharding
from skyframe.llm.storage import given_ids, unique_ids, written

SHARDS = 40
#: Part of the remaining tokens that the mix takes, each document at most once.
MIX_SHARE = 0.9


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language can be told: those with letters and a language likelier than all others together."""
    model = language.fit(docs.select("lang", "text"))
    found = language.identify(docs, model, name="_language")
    return found.where((F.col("_language.lang") != language.UNKNOWN) & (F.col("_language.score") > 0.5)).select(*docs.columns)


def unique_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, also where rows repeat a doc_id or have none."""
    rows, ids = unique_ids(docs)
    classes = near_duplicates.duplicate_classes(rows)
    kept = rows.join(classes.where("doc_id <> class_id").select("doc_id"), "doc_id", "left_anti")
    return given_ids(kept, ids, "doc_id").select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return decontamination.with_leaks(docs, items, name="_leaks").where(F.size("_leaks") == 0).select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents up to their source's share of the token budget; each row counts by itself."""
    rows, ids = unique_ids(docs)
    plan = mixing.mix_plan(rows, mixing.corpus_levels(), mixing.CORPUS_WEIGHTS, MIX_SHARE, max_epochs=1, seed=17)
    kept = rows.join(plan.where("copies = 0").select("doc_id"), "doc_id", "left_anti")
    return given_ids(kept, ids, "doc_id").select(*docs.columns)


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's shard."""
    return sharding.assign_shards(docs, "doc_id", sharding.even_tree(SHARDS))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language identification", known_language),
    ("near-duplicate removal", unique_texts),
    ("benchmark decontamination", without_benchmarks),
    ("source mixing", mixed_sources),
    ("sharding", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
