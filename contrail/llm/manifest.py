"""A Merkle manifest of a dataset: one root digest for all rows, and for every row the
proof that it belongs to it.

The leaves of a branch (a language, a source) form a tree in row order; the roots of the
branches form the tree above. Each block of consecutive leaves hashes its own subtree.
The levels above are a butterfly exchange: round by round, ``fanout`` neighbouring
subtrees swap their roots, lane by lane, and every block hashes the parent for itself. So
a block holds its whole upper proof when it reaches the root, and nothing is handed down.

A digest is the SHA-256 of the joined inputs, written in lower-case hexadecimal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from contrail.llm.common import stored
from contrail.operators.numbering import numbered

_STEPS = "array<struct<before:string,after:string>>"


def digest(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts), 256)


def row_digest(*values: Column) -> Column:
    """The leaf of a row: every value with its length in bytes before it, so that no two
    different rows read the same; NULL is a mark of its own."""
    texts = [v.cast("string") for v in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts])


def folded(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` leads to by ``proof``; a changed leaf leads to another one."""
    return F.aggregate(proof, leaf, lambda node, step: digest(step["before"], node, step["after"]))


def _subtree(leaves: Column, only: Column, fanout: int, levels: int) -> Column:
    """Every level of a block's subtree, the leaves first. A block that is alone in its
    branch ends with its first single node, others after ``levels`` levels."""
    def grown(tree, _):
        nodes = F.element_at(tree, -1)
        firsts = F.sequence(F.lit(1), F.size(nodes), F.lit(fanout))
        parents = F.transform(firsts, lambda first: F.sha2(F.array_join(F.slice(nodes, first, F.lit(fanout)), ""), 256))
        return F.when(only & (F.size(nodes) == 1), tree).otherwise(F.concat(tree, F.array(parents)))

    return F.aggregate(F.sequence(F.lit(1), F.lit(levels)), F.array(leaves).cast("array<array<string>>"), grown)


def _grown(leaves: DataFrame, fanout: int, levels: int) -> tuple[DataFrame, DataFrame]:
    """(blocks, tops) of ``leaves`` (branch, key, leaf, row): the rows of each block, and each
    block's path from its own subtree up to the root of its branch."""
    size = fanout ** levels
    placed = numbered(leaves, ["key", "leaf"], ["branch"], "at").withColumn("at", F.col("at") - 1)
    counts = placed.groupBy("branch").agg(F.ceil(F.count("*") / size).alias("blocks"))
    item = F.struct((F.col("at") % size).cast("int").alias("at"), "leaf", "row")
    blocks = placed.groupBy("branch", F.floor(F.col("at") / size).alias("block")).agg(F.collect_list(item).alias("items"))
    blocks = blocks.withColumn("items", F.array_sort("items", lambda a, b: a["at"] - b["at"])).join(counts, "branch")
    blocks = stored(blocks.withColumn("tree", _subtree(F.col("items.leaf"), F.col("blocks") == 1, fanout, levels)), "leaf_blocks")
    state = blocks.select("branch", "block", "blocks", F.element_at("tree", -1)[0].alias("node"), F.array().cast(_STEPS).alias("path"))
    return blocks, _exchanged(state, fanout)


def _exchanged(state: DataFrame, fanout: int) -> DataFrame:
    """Swap subtree roots until every block has its branch's root.

    In a round, subtrees of ``width`` blocks meet in teams of ``fanout``. The blocks at the
    same place of their subtrees form a lane and swap among themselves. The last subtree of
    a branch may be short; its blocks then also serve the lanes that it lacks.
    """
    width = 1
    while not state.where(F.col("blocks") > width).isEmpty():
        subtree = F.floor(F.col("block") / width)
        seated = state.withColumns({"seat": subtree % fanout, "team": F.floor(subtree / fanout), "lane": F.col("block") % width,
                                    "held": F.least(F.lit(width), F.col("blocks") - subtree * width)})
        sent = seated.where(F.col("blocks") > width).withColumn("lane", F.explode(F.sequence("lane", F.lit(width - 1).cast("long"), "held")))
        swapped = sent.groupBy("branch", "team", "lane").agg(F.sort_array(F.collect_list(F.struct("seat", "node"))).alias("nodes"))
        joined = seated.join(swapped, ["branch", "team", "lane"], "left")
        side = lambda keep: F.array_join(F.transform(F.filter("nodes", keep), lambda n: n["node"]), "")
        joined = joined.withColumns({"before": side(lambda n: n["seat"] < F.col("seat")), "after": side(lambda n: n["seat"] > F.col("seat"))})
        open_ = F.col("blocks") > width
        state = stored(joined.select(
            "branch", "block", "blocks", F.when(open_, digest(F.col("before"), F.col("node"), F.col("after"))).otherwise(F.col("node")).alias("node"),
            F.when(open_, F.concat("path", F.array(F.struct("before", "after")))).otherwise(F.col("path")).alias("path")), "subtrees")
        width *= fanout
    return state


def _proved(blocks: DataFrame, tops: DataFrame, fanout: int) -> DataFrame:
    """(row, leaf, node, root, proof) of every leaf; ``tops`` has each block's ``path`` to its
    branch's ``node`` and the path ``above`` from there to the ``root``."""
    def step(item, nodes, level):
        own = F.floor(item["at"] / F.pow(F.lit(fanout), level)).cast("int")
        first = own - own % fanout
        joined = lambda start, many: F.array_join(F.slice(nodes, start, many), "")
        return F.struct(joined(first + 1, own - first).alias("before"), joined(own + 2, first + fanout - own - 1).alias("after"))

    below = F.slice("tree", F.lit(1), F.size("tree") - 1)
    each = F.transform("items", lambda item: F.struct(item["row"].alias("row"), item["leaf"].alias("leaf"), F.transform(
        below, lambda nodes, level: step(item, nodes, level)).alias("own")))
    rows = blocks.join(tops.drop("blocks"), ["branch", "block"]).select("node", "root", "path", "above", F.inline(each))
    return rows.select("row", "leaf", "node", "root", F.concat("own", "path", "above").alias("proof"))


def dataset_manifest(rows: DataFrame, leaf: Column, branch_col: str, id_col: str, fanout: int = 2, levels: int = 10) -> DataFrame:
    """``rows`` with ``leaf``, ``subroot`` (of the row's branch), ``root`` and ``proof``, the
    digests beside the row's path, from the leaf up. Columns of those names are replaced.

    Branches go by their value as text, NULL first, and leaves by id, NULL first, then by
    digest. So the order of the stored rows does not matter, and repeated rows are leaves of
    their own. A node of fewer than ``fanout`` children is hashed like any other. A table
    without rows has no root. ``fanout ** levels`` leaves are hashed together.
    """
    branch = F.coalesce(F.concat(F.lit("="), F.col(branch_col).cast("string")), F.lit(""))
    leaves = stored(rows.select(branch.alias("branch"), F.col(id_col).alias("key"), leaf.alias("leaf"), F.struct(*rows.columns).alias("row")), "leaves")
    blocks, tops = _grown(leaves, fanout, levels)
    subroots = tops.where("block = 0").select(F.lit("").alias("branch"), F.col("branch").alias("key"), F.col("node").alias("leaf"), F.struct("branch").alias("row"))
    upper, peak = _grown(subroots, fanout, levels)
    upper = _proved(upper, peak.withColumns({"above": F.array().cast(_STEPS), "root": F.col("node")}), fanout)
    proved = _proved(blocks, tops.join(stored(upper.select("row.branch", "root", F.col("proof").alias("above")), "branch_proofs"), "branch"), fanout)
    kept = [F.col("row")[c].alias(c) for c in rows.columns if c not in ("leaf", "subroot", "root", "proof")]
    return proved.select(*kept, "leaf", F.col("node").alias("subroot"), "root", "proof")
