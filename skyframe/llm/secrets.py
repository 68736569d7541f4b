"""Find secrets in versions of texts, scanning each distinct text once for each rule version.

A ledger holds one row per (blob, rule): the SHA-256 of a text, the rule with its
version, and the spans found.  A scan takes only the blobs with rules that the ledger
lacks, and findings reach every path and version through the blob's address.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyframe.llm.storage import written


@dataclass(frozen=True)
class Rule:
    """Matches of `pattern` whose group `group` has `least` characters or more."""

    kind: str
    version: int
    pattern: str
    group: int = 0
    least: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


#: In the order in which kinds are listed at equal starts.  Patterns of one greedy run state their least length directly.
RULES = (
    Rule("assign", 1, r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", 1, r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", 1, r"[0-9a-f]{24,}"),
    Rule("pem", 1, r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
    Rule("jwt", 1, r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("github", 1, r"gh[pousr]_[A-Za-z0-9]{36,}"),
)
LEDGER = "blob string, rule string, spans array<struct<start:int,end:int>>"


def spans(text: Column, rule: Rule) -> Column:
    """Code-point spans of the rule's leftmost non-overlapping matches, end exclusive.

    Splitting at the pattern gives the gaps between matches, so a match starts after
    all earlier gaps and matches.  Texts without a match skip that work.
    """
    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
    steps = F.zip_with(
        F.slice(F.split(text, rule.pattern, -1), F.lit(1), F.size(found)),
        F.arrays_zip(found.alias("found"), value.alias("value")),
        lambda gap, m: F.struct(F.length(gap).alias("gap"), F.length(m["found"]).alias("size"), F.length(m["value"]).alias("value")),
    )
    span = "struct<start:int,end:int>"
    empty = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{span}>").alias("spans"))

    def add(state: Column, step: Column) -> Column:
        start = state["at"] + step["gap"]
        end = start + step["size"]
        kept = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(
            end.alias("at"),
            F.when(step["value"] >= rule.least, F.concat(state["spans"], kept)).otherwise(state["spans"]).alias("spans"),
        )

    located = F.aggregate(steps, empty, add, lambda state: state["spans"])
    return F.when(text.rlike(rule.pattern), located).otherwise(F.array().cast(f"array<{span}>"))


def scan_unseen(versions: DataFrame, ledger: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """New ledger rows for `versions` (id, blob, text): the pairs of blob and rule version that `ledger` lacks.

    One version stands for all with its content.  Only its id takes part in the search
    for unseen pairs; its text crosses the network once.  Versions may share an id or
    have none; repeated rows may repeat ledger rows, which count once.
    """
    seen = ledger.groupBy("blob").agg(F.collect_set("rule").alias("seen"))
    wanted = F.array(*[F.lit(rule.key) for rule in rules])
    unseen = (
        versions.groupBy("blob")
        .agg(F.min("id").alias("id"))
        .join(seen, "blob", "left")
        .withColumn("rules", F.array_except(wanted, F.coalesce("seen", F.array().cast("array<string>"))))
        .where(F.size("rules") > 0)
        .select("id", "blob", "rules")
    )
    one = unseen.select(F.col("id").alias("_id"), F.col("blob").alias("_blob"), "rules")
    texts = versions.select("id", "blob", "text").join(one, (F.col("blob") == F.col("_blob")) & F.col("id").eqNullSafe(F.col("_id")))
    results = [
        F.when(
            F.array_contains("rules", rule.key),
            F.struct(F.lit(rule.key).alias("rule"), spans(F.col("text"), rule).alias("spans")),
        )
        for rule in rules
    ]
    found = texts.select("blob", F.explode(F.filter(F.array(*results), lambda r: r.isNotNull())).alias("r"))
    return found.select("blob", "r.rule", "r.spans")


def with_findings(versions: DataFrame, ledger: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """`versions` (id, blob) with `findings`: kind, start and end of every span of the given rules, by start, then kind as listed."""
    order = F.create_map(*[x for i, rule in enumerate(rules) for x in (F.lit(rule.key), F.lit(i))])
    kinds = F.array(*[F.lit(rule.kind) for rule in rules])
    blobs = (
        ledger.where(F.col("rule").isin([rule.key for rule in rules]) & (F.size("spans") > 0))
        .withColumn("rank", order[F.col("rule")])
        .groupBy("blob")
        .agg(F.collect_set(F.struct("rank", "spans")).alias("by_rule"))
    )
    flat = F.flatten(
        F.transform(
            "by_rule",
            lambda r: F.transform(r["spans"], lambda s: F.struct(s["start"].alias("start"), r["rank"].alias("rank"), s["end"].alias("end"))),
        )
    )
    named = F.transform(
        F.array_sort(flat),
        lambda s: F.struct(F.get(kinds, s["rank"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end")),
    )
    empty = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    return versions.join(blobs.select("blob", named.alias("findings")), "blob", "left").withColumn(
        "findings", F.coalesce("findings", empty)
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets per document: counts of the three base kinds, a digest of their spans, and all spans.  NULL texts are empty."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    text = F.coalesce("text", F.lit(""))
    versions = documents.select(F.col("doc_id").alias("id"), F.sha2(text, 256).alias("blob"), text.alias("text"))
    addressed = written(versions.select("id", "blob"), "blobs")
    ledger = written(scan_unseen(versions, spark.createDataFrame([], LEDGER)), "ledger")
    found = with_findings(addressed, ledger)
    base = F.filter("findings", lambda f: f["kind"].isin("assign", "access", "hex"))

    def joined(findings: Column) -> Column:
        return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        F.col("id").alias("doc_id"),
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(joined(base), 256).alias("base_sha256"),
        joined(F.col("findings")).alias("spans"),
    )
