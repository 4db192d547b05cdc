"""A hash tree over the rows of a dataset, with a proof for every row.

Rows are leaves. Within each group (a language, a day) they are joined in
runs of eight until one node is left, and the groups' nodes are joined in the
same way to the root. Whoever holds the root can check a single row with its
proof: the other nodes of each run on its way up.

Only every third level is stored. A proof needs the levels between them as
well; each aligned subtree makes them anew from its stored lowest level, hands
out the siblings and forgets them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdant.llm.tables import stored
from verdant.operators.ordering import with_position

FANOUT = 8
# Levels from one stored level to the next, and the nodes of a stored level below one of the next.
STORED_EVERY = 3
SUBTREE = FANOUT**STORED_EVERY
STEPS = "array<struct<place:int,others:array<string>>>"


def record_digest(*values: Column) -> Column:
    """SHA-256 of a row. Each value is preceded by its length, so that no two different rows look alike."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _joined(nodes: Column) -> Column:
    return F.sha2(F.array_join(nodes, ""), 256)


def _above(nodes: Column) -> Column:
    """The next level of a subtree: one node for each run."""
    return F.transform(F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / FANOUT).cast("int")),
                       lambda i: _joined(F.slice(nodes, i * FANOUT + 1, FANOUT)))


def _subtrees(nodes: DataFrame) -> DataFrame:
    """(tree, block, members, level0 to level3): aligned subtrees of ``nodes`` (tree, at, size, node, row).

    ``size`` is the number of the tree's nodes at this level. Levels above a tree's single last node are null.
    """
    member = F.struct("at", "node", "row")
    out = (nodes.groupBy("tree", F.floor(F.col("at") / SUBTREE).alias("block"))
           .agg(F.array_sort(F.collect_list(member), lambda a, b: (a["at"] - b["at"]).cast("int")).alias("members"),
                F.first("size").alias("size"))
           .withColumn("level0", F.col("members.node")))
    for k in range(1, STORED_EVERY + 1):
        out = out.withColumn(f"level{k}", F.when(F.col("size") > FANOUT**(k - 1), _above(F.col(f"level{k - 1}"))))
    return out


def build(leaves: DataFrame) -> list[DataFrame]:
    """Stored levels of all trees of ``leaves`` (tree, at, size, node, row), lowest first; the last has just their roots."""
    levels = [leaves]
    largest = leaves.agg(F.max("size")).first()[0] or 1
    while largest > 1:
        top = F.coalesce(*[F.col(f"level{k}") for k in range(STORED_EVERY, -1, -1)])[0]
        size = F.ceil(F.col("size") / SUBTREE).cast("long")
        levels.append(stored(_subtrees(levels[-1]).select(
            "tree", F.col("block").alias("at"), size.alias("size"), top.alias("node"), F.lit(None).cast("int").alias("row")), "hash-tree"))
        largest = -(-largest // SUBTREE)
    return levels


def _step(level: Column, at: Column) -> Column:
    """The run around place ``at`` of a level: the node's place in it and the others."""
    place = (at % FANOUT).cast("int")
    others = F.filter(F.slice(level, at - place + 1, FANOUT), lambda _, i: i != place)
    return F.struct(place.alias("place"), others.alias("others"))


def proofs(levels: list[DataFrame], upper: DataFrame) -> DataFrame:
    """(tree, at, node, row, subroot, root, proof) of every leaf of the trees in ``levels``.

    ``upper`` (tree, root, proof) tells how each tree's own root goes on. ``proof`` has a step (place, others) for each
    level from the leaf up.
    """
    known = levels[-1].join(upper, "tree").select("tree", "at", "node", "row", F.col("node").alias("subroot"), "root", "proof")
    for nodes in reversed(levels[:-1]):
        above = stored(known.select("tree", F.col("at").alias("block"), "subroot", "root", "proof"), "upper-proofs")

        def leaf(i: Column) -> Column:
            place, steps = i, []
            for k in range(STORED_EVERY):
                steps.append(F.when(F.col(f"level{k + 1}").isNotNull(), _step(F.col(f"level{k}"), place)))
                place = F.floor(place / FANOUT).cast("int")
            own = F.filter(F.array(*steps), lambda s: s.isNotNull())
            member = F.get("members", i)
            return F.struct(F.col("tree"), member["at"].alias("at"), member["node"].alias("node"), member["row"].alias("row"),
                            F.col("subroot"), F.col("root"), F.concat(own, F.col("proof")).alias("proof"))

        joined = _subtrees(nodes).join(above, ["tree", "block"])
        known = joined.select(F.inline(F.transform(F.sequence(F.lit(0), F.size("members") - 1), leaf)))
    return known


def fold(node: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, node, lambda below, step: _joined(F.concat(
        F.slice(step["others"], 1, step["place"]), F.array(below), F.slice(step["others"], step["place"] + 1, FANOUT))))


def prove_rows(rows: DataFrame, group: str, order: list[str], digest: Column) -> DataFrame:
    """``rows`` with ``leaf``, ``subroot`` (of its group), ``root`` and ``proof`` (from the leaf to the root).

    Leaves ascend by ``order``, then by ``digest``, nulls first; groups ascend
    as well, a null group first. Equal rows are leaves of their own. Columns of
    the added names are replaced. Without rows the result is empty.
    """
    row = F.struct(*[F.col(c) for c in rows.columns])
    leaves = rows.select(F.col(group).alias("group"), F.struct(*order).alias("key"), digest.alias("node"), row.alias("row"))
    # Equal rows may be many; the last key spreads them over ranges.
    leaves = leaves.withColumn("same", F.monotonically_increasing_id())
    ranked = with_position(leaves, [F.col(c) for c in ("group", "key", "node", "same")], "at", "bigint")
    # A tree is known by the place of its first leaf. Spark broadcasts this table only if it is small.
    trees = stored(ranked.groupBy("group").agg(F.min("at").alias("tree"), F.count("*").alias("size")), "trees")
    placed = ranked.alias("r").join(trees.alias("t"), F.col("r.group").eqNullSafe(F.col("t.group"))).select(
        "tree", (F.col("at") - F.col("tree")).alias("at"), "size", "node", "row")
    levels = build(placed)
    roots = with_position(levels[-1].select("tree", "node"), [F.col("tree")], "at", "bigint")
    whole = build(roots.select(F.lit(0).cast("long").alias("tree"), (F.col("at") - 1).alias("at"), F.lit(trees.count()).alias("size"),
                               "node", F.col("tree").alias("row")))
    end = whole[-1].select("tree", F.col("node").alias("root"), F.array().cast(STEPS).alias("proof"))
    upper = stored(proofs(whole, end).select(F.col("row").alias("tree"), "root", "proof"), "root-proofs")
    kept = [F.col(f"row.{c}").alias(c) for c in rows.columns if c not in ("leaf", "subroot", "root", "proof")]
    return proofs(levels, upper).select(*kept, F.col("node").alias("leaf"), "subroot", "root", "proof")

