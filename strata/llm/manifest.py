"""A Merkle manifest of a dataset: one digest that vouches for every row.

Rows are hashed to leaves.  Within a group (such as a language) leaves are ordered by key, and
while several nodes remain, every ``ARITY`` consecutive ones are hashed to their parent.  The
groups' last nodes, ordered by group, are hashed to the dataset's root in the same way.  A
row's proof is the siblings on its way up: with them, anyone can tell whether a row they hold
is the one that the root vouches for.

Each level is a window over nodes in order.  Lag and lead columns at fixed offsets, masked by
the node's slot and the length of its run, give a node its siblings, and the first node of a
run its parent.  Positions come from ranges of sorted rows, and windows span blocks of
``BLOCK`` nodes, so a group of any size is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import stash

ARITY = 8
# Nodes in one window: a multiple of the arity.
BLOCK = ARITY**3
SIBLINGS = "array<struct<before:string,after:string>>"


def sha256(*parts: Column) -> Column:
    """Hexadecimal SHA-256 of the parts one after another, as UTF-8."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def leaf_hash(*values: str | Column) -> Column:
    """Digest of a row's values: each is its length in bytes, a colon and its text; null is ``-``."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return sha256(*parts)


def fold(leaf: str | Column, proof: str | Column) -> Column:
    """The root that a leaf and its proof lead to."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, start, lambda node, level: sha256(level["before"], node, level["after"]))


def _numbered(rows: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """``rows`` with each one's ``position`` in its group and the group's ``size``.

    Rows are sorted into ranges.  A small table says how many rows of a group lie in earlier
    ranges, so no group is numbered by one task.
    """
    keys = [group, *order]
    rows = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_at", F.monotonically_increasing_id())
    rows = stash(rows, "leaves").withColumn("_range", F.shiftright("_at", 33))
    ranges = rows.groupBy(group, "_range").agg(F.min("_at").alias("_first"), F.count("_at").alias("_rows"))
    whole = Window.partitionBy(group)
    earlier = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(
        F.col(group).alias("_group"),
        F.col("_range").alias("_part"),
        (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
        F.sum("_rows").over(whole).alias("size"),
    )
    same = rows[group].eqNullSafe(ranges["_group"]) & (rows["_range"] == ranges["_part"])
    joined = rows.join(ranges, same).withColumn("position", F.col("_at") + F.col("_shift"))
    return joined.drop("_at", "_range", "_group", "_part", "_shift")


def _with_siblings(nodes: DataFrame, group: str) -> tuple[DataFrame, Column]:
    """Nodes with ``siblings`` before and after them in their run, and the hash of a first node's parent."""
    position, node = F.col("position"), F.col("node")
    slot = position % ARITY
    length = F.least(F.lit(ARITY), F.col("size") - position + slot)
    window = Window.partitionBy(group, F.floor(position / BLOCK)).orderBy("position")
    near = {f"_lag{n}": F.lag("node", n).over(window) for n in range(1, ARITY)}
    near |= {f"_lead{n}": F.lead("node", n).over(window) for n in range(1, ARITY)}
    nodes = nodes.withColumns(near)
    nothing = F.lit("")
    before = F.concat(*[F.when(slot >= n, F.col(f"_lag{n}")).otherwise(nothing) for n in range(ARITY - 1, 0, -1)])
    after = F.concat(*[F.when(slot + n < length, F.col(f"_lead{n}")).otherwise(nothing) for n in range(1, ARITY)])
    nodes = nodes.withColumn("siblings", F.struct(before.alias("before"), after.alias("after"))).drop(*near)
    return nodes, sha256(node, F.col("siblings.after"))


def _tree(leaves: DataFrame, group: str, label: str) -> tuple[DataFrame, DataFrame]:
    """Trees over numbered leaves, one for each group.

    Takes ``group``, ``position``, ``size`` and ``node`` beside other columns.  Returns the
    leaves with their ``proof``, and each group's last ``node``.
    """
    largest = leaves.agg(F.max("size")).first()[0] or 0
    levels, nodes = [], leaves
    while largest > 1:
        nodes, parent = _with_siblings(nodes, group)
        levels.append(nodes)
        # Groups that are down to one node keep it as it is.
        first = nodes.where(F.col("position") % ARITY == 0)
        nodes = first.select(
            group,
            (F.col("position") / ARITY).cast("long").alias("position"),
            F.ceil(F.col("size") / ARITY).alias("size"),
            F.when(F.col("size") > 1, parent).otherwise(F.col("node")).alias("node"),
        )
        nodes = stash(nodes, label)
        largest = -(-largest // ARITY)
    top = nodes.select(group, "node")
    nothing = F.array().cast(SIBLINGS)
    if not levels:
        return leaves.withColumn("proof", nothing), top
    proofs = nodes.select(group, "position", nothing.alias("proof"))
    for level in reversed(levels):
        above = proofs.select(
            F.col(group).alias("_group"), F.col("position").alias("_parent"), F.col("proof").alias("_above")
        )
        same = level[group].eqNullSafe(above["_group"]) & (F.floor(level["position"] / ARITY) == above["_parent"])
        own = F.when(F.col("size") > 1, F.array("siblings")).otherwise(nothing)
        proofs = level.join(above, same).withColumn("proof", F.concat(own, "_above"))
        proofs = proofs.drop("_group", "_parent", "_above", "siblings")
    return proofs, top


def build(rows: DataFrame, group: str, key: str, leaf: str = "leaf") -> DataFrame:
    """``rows`` with their ``subroot``, the dataset's ``root`` and their ``proof``.

    ``leaf`` names a column of digests (see ``leaf_hash``).  Leaves are ordered by ``key``,
    rows that repeat a key by their leaf; null keys and the null group come first.  ``proof``
    holds, level by level, the siblings before and after the row's node.  Further columns pass
    through, an empty table gives an empty one, and existing columns of the new names are
    replaced.
    """
    kept = [c for c in rows.columns if c not in ("subroot", "root", "proof")]
    packed = rows.select(
        F.col(group).alias("_of"), F.col(key).alias("_key"), F.col(leaf).alias("node"), F.struct(*kept).alias("_row")
    )
    leaves, tops = _tree(_numbered(packed, "_of", ["_key", "node"]), "_of", "nodes")
    # The groups' last nodes are the leaves of one more tree.
    tops = tops.select(F.lit(0).alias("_all"), F.col("_of").alias("_name"), "node")
    groups, root = _tree(_numbered(tops, "_all", ["_name"]), "_all", "subroots")
    # The root is one row.
    groups = groups.join(F.broadcast(root.withColumnRenamed("node", "root")), "_all")
    groups = groups.select("_name", F.col("node").alias("subroot"), "root", F.col("proof").alias("_above"))
    found = leaves.join(groups, leaves["_of"].eqNullSafe(groups["_name"]))
    return found.select("_row.*", "subroot", "root", F.concat("proof", "_above").alias("proof"))


def siblings_hash(proof: str | Column) -> Column:
    """Digest of all siblings of a proof, level by level and left to right."""
    each = F.transform(proof, lambda level: F.concat(level["before"], level["after"]))
    return sha256(F.array_join(each, ""))
