"""Merkle manifest of a table: one digest that vouches for every row, and the proof of each row.

Rows are the leaves of one tree per group. Every node is labelled with the interval of leaf ranks below
it, so a node's ancestors are those whose intervals contain its own, and the rest of a parent's interval
belongs to its siblings. Levels are built from below and proofs handed down from above, so a row meets
only the children of its own parent. The groups' top digests are the leaves of a last tree, whose top is
the root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.ranking import global_row_number
from ledgerlens.sources.storage import materialise

#: Children of a node.
FAN = 16
#: What stands on either side of a node among its parent's children, from the leaf's level up to the root's.
_PATH = "array<struct<before:string,after:string>>"


def row_digest(*columns: Column | str) -> Column:
    """SHA-256 of the columns' values, each with its length in bytes, so that no two rows read alike; null is ``-``."""
    parts = []
    for column in columns:
        value = (F.col(column) if isinstance(column, str) else column).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def _joined(children: Column | str) -> Column:
    return F.array_join(F.transform(children, lambda child: child["digest"]), "")


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """All nodes by level, leaves first: tree, size (its leaves), low, high, digest and, above the leaves, children.

    A node covers the leaf ranks from ``low`` up to ``high``. A tree ends at the node that covers all of it.
    """
    levels, span = [leaves], FAN
    largest = leaves.agg(F.max("size")).first()[0] or 0
    while span < largest * FAN and largest > 1:
        child = F.struct("low", "high", "digest")
        nodes = (levels[-1].where("high - low < size").groupBy("tree", "size", F.expr(f"low div {span}").alias("place"))
                 .agg(F.min("low").alias("low"), F.max("high").alias("high"),
                      F.sort_array(F.collect_list(child)).alias("children")))  # never more than FAN
        levels.append(materialise(nodes.withColumn("digest", F.sha2(_joined("children"), 256)), "tree-level"))
        span *= FAN
    return levels


def _with_paths(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The leaves with the columns of ``above``, one row per tree, and their own steps ahead of its ``path``."""
    handed = [c for c in above.columns if c not in ("tree", "path")]
    found = None
    for level in range(len(levels) - 1, -1, -1):
        nodes = levels[level]
        tops = nodes.where("high - low = size").join(above, "tree")
        if found is not None:
            parents = found.select("tree", "place", F.col("low").alias("from"), F.col("high").alias("to"),
                                   F.col("children").alias("own"), "path", *handed)
            inside = nodes.where("high - low < size").withColumn("place_above", F.expr(f"low div {FAN ** (level + 1)}"))
            contained = ((inside["tree"] == parents["tree"]) & (F.col("place_above") == parents["place"])
                         & (F.col("from") <= F.col("low")) & (F.col("high") <= F.col("to")))
            step = F.struct(_joined(F.filter("own", lambda child: child["high"] <= F.col("low"))).alias("before"),
                            _joined(F.filter("own", lambda child: child["low"] >= F.col("high"))).alias("after"))
            lower = inside.join(parents, contained).withColumn("path", F.concat(F.array(step), "path"))
            tops = tops.unionByName(lower.select(*(inside[c] for c in nodes.columns), "path", *handed))
        found = tops
    return found


def _ranked(leaves: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Number the leaves within each group: tree, size, low and high; trees are numbered in order of their groups."""
    rows = global_row_number(leaves, [F.col(c).asc() for c in (group, *order)], "_number")
    trees = rows.groupBy(F.col(group).alias("_group")).agg(F.min("_number").alias("tree"), F.count("*").alias("size"))
    low = F.col("_number") - F.col("tree")
    return (rows.join(trees, F.col(group).eqNullSafe(F.col("_group")))
            .withColumns({"low": low, "high": low + 1}).drop("_number", "_group"))


def row_proofs(leaves: DataFrame) -> DataFrame:
    """Each row of ``leaves`` with the digests that lead from it to the root: subroot, root and path.

    ``leaves`` has ``group``, ``id``, ``digest`` and ``received``. Within a group rows stand by id, nulls first, and
    rows of one id by digest; groups stand by name, the null group first. Repeated rows are leaves of their own.
    Every 16 neighbours, or what is left of them, make the node above, until one is left, the subroot; the subroots
    make the root in the same way. ``path`` has, from the leaf upwards, what stands before and after the node among
    its siblings.
    """
    written = materialise(leaves, "leaves")  # ranking samples its input first, and texts should be read once
    rows = materialise(_ranked(written, "group", ["id", "digest", "received"]), "ranked-leaves")
    levels = _levels(rows)
    is_top = "high - low = size"
    subroots = [level.where(is_top).select("tree", "digest") for level in levels]
    every = subroots[0]
    for more in subroots[1:]:
        every = every.union(more)
    one_tree = every.select(F.lit(0).alias("group"), F.col("tree").alias("group_tree"), "digest")
    upper = _levels(materialise(_ranked(one_tree, "group", ["group_tree"]), "subroots"))
    root = upper[-1].where(is_top).select("tree", F.col("digest").alias("root"), F.array().cast(_PATH).alias("path"))
    above = _with_paths(upper, root).select(F.col("group_tree").alias("tree"), F.col("digest").alias("subroot"), "root", "path")
    return _with_paths(levels, materialise(above, "subroot-paths"))


def fold(digest: Column, path: Column) -> Column:
    """The root that a row's digest leads to along its path."""
    return F.aggregate(path, digest, lambda own, step: F.sha2(F.concat(step["before"], own, step["after"]), 256))


def verified_rows(leaves: DataFrame) -> DataFrame:
    """Check each row as received against the root of the rows as recorded.

    ``leaves`` has group, id, ``digest`` (of the recorded row) and ``received`` (of the row that came back). Returns
    id, leaf, subroot, root, proof_sha256 (of all siblings' digests on the way up), folded_root and verified. An
    empty table gives no rows.
    """
    siblings = F.array_join(F.transform("path", lambda step: F.concat(step["before"], step["after"])), "")
    return (row_proofs(leaves)
            .select("id", F.col("digest").alias("leaf"), "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                    fold(F.col("received"), F.col("path")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
