"""A manifest of a corpus: one digest for all documents, and a proof for each that it belongs to them.

Every document is a leaf.  Per group (language), runs of eight neighbouring nodes
become the digest of their digests until one is left, and so do the groups' own
digests.  The manifest stores what each digest stands for: digest -> children.  A
request names a leaf by its place.  All requests go down from the root together, each
node on their ways once: the place's digits, in base eight, tell which child to follow,
and the children left aside are the proof.  Seen from the leaf, the last come first.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyframe.llm.storage import written

FANOUT = 8
_DIGIT = 3  # bits of a place that choose among eight children
_ROW = 33  # bits of monotonically_increasing_id that number the rows of one partition
PATH = "array<struct<left:string,right:string>>"


def fields_digest(*values: Column) -> Column:
    """Digest of several values: `-` for NULL, else the size in bytes, a colon and the value as text."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def numbered(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """`df`, written in that order, with `number`: 0, 1, 2 and so on over the whole table.

    The numbers of earlier rows come from a table with one row for each written partition.
    """
    rows = written(df.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()), name)
    sizes = rows.groupBy(F.shiftright("_at", _ROW).alias("_part")).agg(F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("_part", F.coalesce(before, F.lit(0)).alias("_before"))
    within = F.col("_at").bitwiseAND(F.lit((1 << _ROW) - 1))
    joined = rows.join(F.broadcast(starts), F.shiftright("_at", _ROW) == F.col("_part"))
    return joined.select(*df.columns, (F.col("_before") + within).alias("number"))


def grow(nodes: DataFrame) -> list[DataFrame]:
    """Levels above `nodes` (tree, place, total, digest), up to where every tree has a single node.

    `total` counts the nodes of the tree on that level.  Each level also holds the
    children of its nodes.  Trees of one node don't grow.
    """
    levels: list[DataFrame] = []
    largest = nodes.agg(F.max("total")).first()[0] or 0
    while largest > 1:
        runs = (
            nodes.where("total > 1")
            .groupBy("tree", "total", F.shiftright("place", _DIGIT).alias("above"))
            .agg(F.sort_array(F.collect_list(F.struct("place", "digest"))).alias("run"))
        )
        nodes = written(
            runs.select(
                "tree",
                F.col("above").alias("place"),
                F.shiftright(F.col("total") + (FANOUT - 1), _DIGIT).alias("total"),
                F.sha2(F.array_join("run.digest", ""), 256).alias("digest"),
                F.col("run.digest").alias("children"),
            ),
            "manifest-level",
        )
        levels.append(nodes)
        largest = -(-largest // FANOUT)
    return levels


def descend(tops: DataFrame, levels: list[DataFrame], requests: DataFrame) -> DataFrame:
    """Follow `requests` (tree, place, request) from the trees' top nodes to their leaves.

    `tops` (tree, height, digest, path) has each tree's only node on its highest level.
    Adds `leaf`, the digest found, and `path`: for each level from the root down, the
    digests of the children left aside, before and after the chosen one.
    """
    found = None
    for height in range(len(levels), 0, -1):
        here = tops.where(F.col("height") == height).select("tree", F.lit(0).cast("long").alias("place"), "digest", "path")
        here = here if found is None else here.unionByName(found)
        records = levels[height - 1].select("digest", "children").dropDuplicates(["digest"])
        opened = here.join(records, "digest").select("tree", F.col("place").alias("above"), "path", "children")
        down = _DIGIT * (height - 1)
        wanted = requests.select("tree", F.shiftright("place", down).alias("place")).distinct() if down else requests
        wanted = wanted.withColumn("above", F.shiftright("place", _DIGIT))
        digit = F.col("place").bitwiseAND(F.lit(FANOUT - 1)).cast("int")
        aside = F.struct(
            F.array_join(F.slice("children", F.lit(1), digit), "").alias("left"),
            F.array_join(F.slice("children", digit + 2, F.lit(FANOUT)), "").alias("right"),
        )
        found = wanted.join(opened, ["tree", "above"]).select(
            "tree", "place", F.get("children", digit).alias("digest"), F.concat("path", F.array(aside)).alias("path"), *([] if down else ["request"])
        )
    alone = requests.join(tops.where("height = 0").select("tree", F.col("digest").alias("leaf"), "path"), "tree")
    if found is None:
        return alone
    return found.withColumnRenamed("digest", "leaf").unionByName(alone)


@dataclass
class Manifest:
    """Root digest, the leaves with their places, and the digest-to-children records of the groups and of the table of groups."""

    root: str | None
    leaves: DataFrame
    levels: list[DataFrame]
    groups: DataFrame
    group_levels: list[DataFrame]

    def proofs(self, requests: DataFrame) -> DataFrame:
        """For rows of `leaves`: request (the row), leaf, subroot and `path` from the root down."""
        top = self.groups.agg(F.count("*").alias("n")).select(
            F.lit(0).cast("long").alias("tree"), F.lit(len(self.group_levels)).alias("height"), F.lit(self.root).alias("digest"), F.array().cast(PATH).alias("path")
        )
        asked = self.groups.select(F.lit(0).cast("long").alias("tree"), F.col("number").alias("place"), F.struct("tree", "height").alias("request"))
        tops = written(
            descend(top, self.group_levels, asked).select("request.*", F.col("leaf").alias("digest"), "path"), "manifest-groups"
        )
        packed = requests.select("tree", "place", F.struct(*requests.columns).alias("request"))
        subroots = tops.select("tree", F.col("digest").alias("subroot"))
        return descend(tops, self.levels, packed).join(subroots, "tree").select("request", "leaf", "subroot", "path")


def build(leaves: DataFrame) -> Manifest:
    """Manifest of `leaves` (group, key, digest and others): groups in order, NULL first; leaves by key, NULL first, then by digest."""
    ordered = numbered(leaves, [F.col("group").asc_nulls_first(), F.col("key").asc_nulls_first(), F.col("digest")], "manifest-leaves")
    trees = written(ordered.groupBy("group").agg(F.min("number").alias("tree"), F.count("*").alias("total")), "manifest-trees")
    # The groups' table is written, so Spark knows its size and broadcasts it only if it is small.
    same = ordered["group"].eqNullSafe(trees["group"])
    placed = ordered.join(trees, same).drop(trees["group"]).withColumn("place", F.col("number") - F.col("tree")).drop("number")
    levels = grow(placed)
    tops = [x.where("total = 1").select("tree", F.lit(i).alias("height"), "digest") for i, x in enumerate([placed, *levels])]
    groups = tops[0]
    for more in tops[1:]:
        groups = groups.unionByName(more)
    groups = numbered(groups, [F.col("tree")], "manifest-groups")
    nodes = groups.select(F.lit(0).cast("long").alias("tree"), F.col("number").alias("place"), F.lit(groups.count()).cast("long").alias("total"), "digest")
    group_levels = grow(nodes)
    root = (group_levels[-1] if group_levels else nodes).first()
    return Manifest(root["digest"] if root else None, placed.drop("total"), levels, groups, group_levels)


def proof_digest(path: Column) -> Column:
    """Digest of all siblings, from the leaf's up to the root's."""
    return F.sha2(F.array_join(F.transform(F.reverse(path), lambda s: F.concat(s["left"], s["right"])), ""), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its siblings."""
    return F.aggregate(F.reverse(path), leaf, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its digest, its language's, the root, its proof, and whether a copy found elsewhere proves to be the same.

    The copies of documents whose crc32(doc_id) is a multiple of 3 had their letters A-Z
    lower-cased; those with such letters must fail.  NULL counts as a value of its own in
    every column.  Rows that repeat a doc_id, or have none, are leaves of their own.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    rest = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    changed = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    leaves = documents.select(
        F.col("lang").alias("group"),
        F.col("doc_id").alias("key"),
        fields_digest(*rest, F.col("text")).alias("digest"),
        F.when(changed, fields_digest(*rest, lowered)).alias("copy"),
    )
    manifest = build(written(leaves, "manifest-documents"))
    proofs = manifest.proofs(manifest.leaves.select("tree", "place", "key", "copy"))
    root = F.lit(manifest.root).cast("string")
    return proofs.select(
        F.col("request.key").alias("doc_id"),
        "leaf",
        "subroot",
        root.alias("root"),
        proof_digest(F.col("path")).alias("proof_sha256"),
        folded(F.coalesce("request.copy", "leaf"), F.col("path")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
