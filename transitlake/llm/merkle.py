"""Merkle manifest of a table, with a proof for every row, built by pointer jumping.

Rows are the leaves of one tree for each group, three nodes to a parent, and the roots
of the groups are the leaves of a last tree. Whoever holds the root alone can check a
single row with the row's proof: the digests of the siblings on the way up.

1. Leaves are numbered in order, each range partition on its own and then by the sizes
   of those before it. Every level is one grouping of three neighbours.
2. At first, each node points to its parent and holds its siblings. Then the nodes join
   themselves: a node takes over the pointer and the siblings of the node it points to,
   which doubles the distance, until every leaf points to the root.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlake.llm.tables import Workspace, join_groups

#: Nodes below one parent.
RUN = 3
#: The tree whose leaves are the roots of all groups.
TOP = -1
#: Most nodes with their siblings that a join sends to every executor (about 20 MB).
BROADCAST_NODES = 100_000
#: Bits that number the rows within a partition in Spark's increasing ids.
ROW_BITS = 33


def leaf_digest(*fields: Column) -> Column:
    """SHA-256 of a row as lower-case hex: each value with its length in bytes ahead, or ``-`` for null."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def hex_text(digests: Column) -> Column:
    """Binary digests as lower-case hex."""
    return F.lower(F.hex(digests))


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf (hex) leads to, given its ``path``."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(hex_text(step["before"]), node, hex_text(step["after"])), 256))


def numbered(rows: DataFrame, order: Sequence[Column], work: Workspace) -> DataFrame:
    """``rows`` with their ``position`` in a sort order, from 0."""
    placed = work.store(rows.orderBy(*order).withColumn("place", F.monotonically_increasing_id()), "numbered")
    placed = placed.withColumn("part", F.shiftright("place", ROW_BITS))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))  # one row for each partition
    offsets = placed.groupBy("part").agg(F.count("*").alias("n")).select("part", F.coalesce(before, F.lit(0)).alias("before"))
    position = F.col("before") + F.col("place").bitwiseAND(F.lit(2**ROW_BITS - 1))
    return placed.join(F.broadcast(offsets), "part").withColumn("position", position).drop("part", "place", "before")


def node_id(tree: Column, level: Column, position: Column) -> Column:
    return F.struct(tree.cast("long").alias("tree"), level.cast("int").alias("level"), position.cast("long").alias("position"))


def grown(leaves: DataFrame, work: Workspace) -> tuple[list[DataFrame], DataFrame, int]:
    """All levels of the trees over ``leaves``: the nodes below parents, the trees' roots, and the greatest height.

    Leaves have the columns tree, position, size (nodes of the tree on this level), digest and own.
    """
    level, nodes, roots, height = leaves, [], leaves.where("size = 1"), 0
    biggest = leaves.agg(F.max("size")).first()[0] or 0
    while biggest > 1:
        run = F.sort_array(F.collect_list(F.struct("position", "digest", "own"))).alias("run")
        up = F.floor(F.col("position") / RUN).alias("up")
        runs = work.store(level.where("size > 1").groupBy("tree", up).agg(run, F.ceil(F.first("size") / RUN).alias("size")), "runs")
        join = lambda digests: F.unhex(F.concat_ws("", F.transform(digests, lambda x: F.hex(x["digest"]))))
        parent = F.when((F.col("size") == 1) & (F.col("tree") != TOP), node_id(F.lit(TOP), F.lit(0), F.col("tree"))).otherwise(
            node_id(F.col("tree"), F.lit(height + 1), F.col("up")))
        nodes.append(runs.select("tree", "run", parent.alias("parent"), F.posexplode("run").alias("k", "node")).select(
            node_id(F.col("tree"), F.lit(height), F.col("node.position")).alias("node"), "parent", "node.own",
            F.array(F.struct(join(F.expr("slice(run, 1, k)")).alias("before"), join(F.expr(f"slice(run, k + 2, {RUN})")).alias("after"))).alias("path"),
        ))
        digest = F.unhex(F.sha2(F.concat_ws("", F.transform("run", lambda x: hex_text(x["digest"]))), 256))
        own = F.lit(None).cast(leaves.schema["own"].dataType)
        level = runs.select("tree", F.col("up").alias("position"), "size", digest.alias("digest"), own.alias("own"))
        roots = roots.unionByName(level.where("size = 1"))
        biggest, height = -(-biggest // RUN), height + 1
    return nodes, roots, height


def manifest(
    docs: DataFrame, fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"),
    group_col: str = "source", id_col: str = "doc_id", keep: Sequence[str] = (),
) -> DataFrame:
    """Leaf digest, roots and proof of every row of ``docs``.

    Columns: the id, those in ``keep``, ``leaf``, ``subroot`` (of the row's group),
    ``root`` (hex), and ``path``: for each level, the siblings before and after. Rows
    are ordered by id within a group, groups by name, nulls first; rows that repeat
    an id follow each other by digest and have their own proofs. Columns outside
    ``fields`` do not count. An empty table has no rows and no root.
    """
    work = Workspace(docs.sparkSession, "manifest")
    group = F.coalesce(F.concat(F.lit("="), docs[group_col].cast("string")), F.lit(""))  # sorts null first
    kept = F.struct(F.lit(0).alias("none"), *[docs[name] for name in keep])
    leaf = leaf_digest(*[docs[name] for name in fields])
    rows = numbered(docs.select(group.alias("group"), docs[id_col].alias("id"), leaf.alias("leaf"), kept.alias("kept")), [
        F.col("group"), F.col("id"), F.col("leaf")], work)
    groups = rows.groupBy("group").agg(F.min("position").alias("start"), F.count("*").alias("n"))
    groups = work.store(numbered(groups, [F.col("group")], work).withColumnRenamed("position", "tree"), "groups")
    own = F.struct("tree", "id", "leaf", "kept").alias("own")
    leaves = join_groups(rows, groups, "group").select(
        "tree", (F.col("position") - F.col("start")).alias("position"), F.col("n").alias("size"), F.unhex("leaf").alias("digest"), own)

    nodes, roots, height = grown(work.store(leaves, "leaves"), work)
    roots = work.store(roots, "roots")
    top = roots.select(F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("position"), F.lit(groups.count()).alias("size"), "digest", "own")
    above, last, more = grown(top, work)
    root = node_id(F.lit(TOP), F.lit(more), F.lit(0))
    single = last.where("own is not null").select(root.alias("node"), root.alias("parent"), "own", no_steps())
    for level in [*nodes, *above]:
        single = single.unionByName(level)

    nodes, distance = work.store(single, "nodes"), 1
    while distance < height + more:
        going = nodes.where(F.col("parent") != root)
        met = going.groupBy("parent").agg(F.count("*").alias("n"))
        ahead = nodes.select(F.col("node").alias("parent"), F.col("parent").alias("further"), F.col("path").alias("rest"))
        ahead = work.store(ahead.join(met, "parent"), "ahead")
        moved = join_groups(going, ahead, "parent", BROADCAST_NODES).select(
            "node", F.col("further").alias("parent"), "own", F.concat("path", "rest").alias("path"))
        nodes, distance = work.store(nodes.where(F.col("parent") == root).unionByName(moved), "nodes"), 2 * distance

    subroots = work.store(roots.select("tree", hex_text(F.col("digest")).alias("subroot")).join(groups.select("tree", "n"), "tree"), "subroots")
    whole = last.select(hex_text(F.col("digest"))).first()
    proofs = join_groups(nodes.where("own is not null").select("own.*", "path"), subroots, "tree")
    return proofs.select(F.col("id").alias(id_col), *[F.col("kept")[name].alias(name) for name in keep],
                         "leaf", "subroot", F.lit(whole and whole[0]).alias("root"), "path")


def no_steps() -> Column:
    """The path of a node that is the root itself."""
    return F.expr("cast(array() as array<struct<before: binary, after: binary>>)").alias("path")


def proof_digest(path: Column) -> Column:
    """SHA-256 of all sibling digests on a path, as hex."""
    return F.sha2(F.concat_ws("", F.transform(path, lambda step: F.concat(hex_text(step["before"]), hex_text(step["after"])))), 256)
