"""Merkle manifest of a document table: one digest for everything, and a proof for each document.

Documents are leaves.  Those of a group (by default a language) stand in the
order of their ids; every ``arity`` neighbours are hashed into a parent until
one digest is left for the group, and the groups' digests are hashed the same
way into the root.  A document can later be checked against the root with the
digests of its siblings alone, without the other documents.

Each level is a self-join.  A node's index gives its run and its slot there;
the nodes at slots 1, 2, ... are joined with the node at slot 0 whose index
lies that far below theirs, and the slot-0 rows become the parents.  All those
joins use the same key, so each node moves once.  Runs never hold more than
``arity`` nodes, however large a group is.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketflow.llm.storage import saved

LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

_STEPS = "array<struct<before:string,after:string>>"


def leaf_digest(*columns: Column) -> Column:
    """SHA-256 of the values, each as its length in bytes, a colon and its text, or ``-`` for null."""
    def field(c: Column) -> Column:
        value = c.cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*[field(c) for c in columns]), 256)


def _leaves(docs: DataFrame, group: str, columns: tuple[str, ...]) -> DataFrame:
    """``(tree, doc_id, digest)``; the key of the null group sorts before all others."""
    tree = F.coalesce(F.concat(F.lit("="), docs[group].cast("string")), F.lit(""))
    return docs.select(tree.alias("tree"), docs["doc_id"].cast("long").alias("doc_id"),
                       leaf_digest(*[docs[c] for c in columns]).alias("digest"))


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Adds each row's index in its ``tree`` and the tree's size ``n``, without bringing a tree to one task.

    Rows are sorted over all tasks; how many rows of a tree lie before a task
    follows from one count for each task and tree.
    """
    placed = saved(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                   .withColumn("at", F.monotonically_increasing_id()))
    placed = placed.withColumn("task", F.shiftright("at", 33))
    tree = Window.partitionBy("tree")
    before = tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    parts = (placed.groupBy("tree", "task").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("rows"))
             .withColumn("shift", F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first"))
             .withColumn("n", F.sum("rows").over(tree)).drop("first", "rows"))
    return placed.join(parts, ["tree", "task"]).withColumn("idx", F.col("at") + F.col("shift")).drop("at", "task", "shift")


def _runs(nodes: DataFrame, arity: int) -> DataFrame:
    """``(tree, idx, n, digests, digest)``: the parents of ``nodes (tree, idx, n, digest)`` with their children.

    A tree that is down to one node keeps it unchanged.
    """
    nodes = nodes.withColumn("slot", F.col("idx") % arity).withColumn("first", F.col("idx") - F.col("slot"))
    run = nodes.where("slot = 0").select("tree", "first", "n", F.col("digest").alias("d0"))
    for slot in range(1, arity):
        sibling = nodes.where(F.col("slot") == slot).select("tree", "first", F.col("digest").alias(f"d{slot}"))
        run = run.join(sibling, ["tree", "first"], "left")
    digests = F.array_compact(F.array(*[f"d{slot}" for slot in range(arity)]))
    parent = F.when(F.col("n") > 1, F.sha2(F.array_join("digests", ""), 256)).otherwise(F.col("d0"))
    return (run.withColumn("digests", digests)
            .select("tree", (F.col("first") / arity).cast("long").alias("idx"),
                    F.ceil(F.col("n") / arity).alias("n"), (F.col("n") > 1).alias("hashed"), "digests",
                    parent.alias("digest")))


def _levels(leaves: DataFrame, arity: int) -> list[DataFrame]:
    """The runs of every level, from the leaves up, until each tree has one node."""
    most = leaves.agg(F.max("n")).first()[0] or 0
    levels = [saved(_runs(leaves, arity))]
    while most > arity:
        most = -(-most // arity)
        levels.append(saved(_runs(levels[-1], arity)))
    return levels


def _with_steps(nodes: DataFrame, runs: DataFrame, arity: int) -> DataFrame:
    """Adds ``steps``, the way from each node to the root, and the other columns of its run.

    A step holds what stands before and after the node in its run; the steps
    of the run (``above``) follow.
    """
    slot = (F.col("idx") % arity).cast("int")
    step = F.struct(F.array_join(F.slice("digests", F.lit(1), slot), "").alias("before"),
                    F.array_join(F.slice("digests", slot + 2, F.lit(arity)), "").alias("after"))
    runs = runs.withColumnRenamed("idx", "run").drop("n", "digest")
    return (nodes.withColumn("run", F.floor(F.col("idx") / arity)).join(runs, ["tree", "run"])
            .withColumn("steps", F.when(F.col("hashed"), F.concat(F.array(step), "above")).otherwise(F.col("above")))
            .drop("run", "hashed", "digests", "above"))


def _downwards(levels: list[DataFrame], tops: DataFrame, arity: int) -> DataFrame:
    """The lowest runs with the steps above them; ``tops (tree, idx, above, ...)`` are the trees' last nodes."""
    for below, runs in zip(levels[-2::-1], levels[:0:-1], strict=True):
        runs = runs.join(tops, ["tree", "idx"])
        tops = _with_steps(below.select("tree", "idx"), runs, arity).withColumnRenamed("steps", "above")
    return levels[0].join(tops, ["tree", "idx"])


@dataclass(frozen=True)
class Manifest:
    """Digests of a document table, kept as two tables.

    ``leaves (tree, idx, doc_id, digest)`` has a row for each document,
    ``runs (tree, idx, digests, above, subroot, root)`` one for each run of
    neighbours, with the digests that lead from there to the root.
    """

    leaves: DataFrame
    runs: DataFrame
    arity: int
    group: str
    columns: tuple[str, ...]

    def root(self) -> str | None:
        """The digest of the whole table, None for an empty one."""
        row = self.runs.select("root").first()
        return row and row[0]

    def verify(self, docs: DataFrame) -> DataFrame:
        """Checks ``docs`` against the root: one row for each document of the manifest.

        ``folded_root`` is the root that follows from the document as it is
        now and the stored digests of its siblings; ``verified`` tells
        whether it is the root of the manifest.  For a document that is
        missing now it is null, and ``verified`` false.  Rows that repeat an
        id are compared with the row of that id that has the least digest,
        so only equal ones all pass.  Documents that the manifest lacks are
        not reported.
        """
        now = _leaves(docs, self.group, self.columns).groupBy("doc_id").agg(F.min("digest").alias("now"))
        now = now.withColumnRenamed("doc_id", "id")
        found = self.leaves.join(now, F.col("doc_id").eqNullSafe(F.col("id")), "left").drop("id", "n")
        siblings = F.transform("steps", lambda s: F.concat(s.before, s.after))
        folded = F.aggregate("steps", F.col("now"), lambda node, s: F.sha2(F.concat(s.before, node, s.after), 256))
        return (_with_steps(found, self.runs, self.arity)
                .select("doc_id", F.col("digest").alias("leaf"), "subroot", "root",
                        F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256"), folded.alias("folded_root"))
                .withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))))


def build_manifest(docs: DataFrame, group: str = "lang", columns: tuple[str, ...] = LEAF_COLUMNS,
                   arity: int = 8) -> Manifest:
    """The manifest of ``docs (doc_id, ...)``.

    Nulls are told apart from empty values, and a null ``group`` is a group
    of its own.  Rows without an id come first in their group; rows that
    repeat an id stand in the order of their digests.  An empty table has an
    empty manifest.  Columns other than ``columns`` and ``group`` are ignored.
    """
    leaves = saved(_numbered(_leaves(docs, group, columns), "doc_id", "digest"))
    levels = _levels(leaves, arity)
    # The groups' last digests are the leaves of one more tree.
    subroots = levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("member"), "digest")
    subroots = saved(_numbered(subroots, "member"))
    upper = _levels(subroots, arity)
    top = upper[-1].select("tree", "idx", F.array().cast(_STEPS).alias("above"), F.col("digest").alias("root"))
    tops = _with_steps(subroots, _downwards(upper, top, arity), arity).select(
        F.col("member").alias("tree"), F.lit(0).cast("long").alias("idx"), F.col("steps").alias("above"),
        F.col("digest").alias("subroot"), "root")
    return Manifest(leaves, saved(_downwards(levels, saved(tops), arity)), arity, group, tuple(columns))
