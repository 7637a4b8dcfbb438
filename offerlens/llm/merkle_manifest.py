"""A Merkle manifest of a dataset: one digest stands for all rows, and a short proof ties any row to it.

Every row is a leaf.  The rows of a group, in order of their ids, form a tree in which each node is the digest of up to
three nodes below it.  The groups' top nodes, in order of the groups' names, form a tree of the same kind.

Only every fourth level of a tree is written out.  A written node and the up to 81 nodes of the written level below it
are a small tree of their own.  Proofs are made by computing the levels between from the lower nodes again, one such
small tree at a time; they are dropped as soon as the siblings on the way up are known.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from offerlens.llm.stored import stored

FANOUT = 3
STORED_EVERY = 4
SPAN = FANOUT ** STORED_EVERY
NODE = ["tree", "height", "position", "hash"]


def digest(text: Column) -> Column:
    return F.sha2(text, 256)


def row_digest(*values: Column) -> Column:
    """The leaf of a row: each value with its length in bytes before it, so that no two rows read the same; NULL is a dash."""
    texts = [value.cast("string") for value in values]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-")) for text in texts]))


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to along a path of siblings."""
    return F.aggregate(path, leaf, lambda node, level: digest(F.concat(level["before"], node, level["after"])))


def siblings(path: Column) -> Column:
    """All siblings of a path in one text, level by level and left to right."""
    return F.array_join(F.transform(path, lambda level: F.concat(level["before"], level["after"])), "")


def _parents(nodes: Column) -> Column:
    runs = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / FANOUT).cast("int"))
    return F.transform(runs, lambda run: digest(F.array_join(F.slice(nodes, run * FANOUT + 1, FANOUT), "")))


def _steps(band: int) -> Column:
    """The levels that a tree still has above the band's nodes, up to the next written ones, as an array to go through."""
    left = F.least(F.lit(STORED_EVERY), F.greatest(F.lit(0), F.col("height") - STORED_EVERY * band))
    return F.slice(F.array(*[F.lit(step) for step in range(STORED_EVERY)]), F.lit(1), left)


def _subtrees(nodes: DataFrame, *kept: str) -> DataFrame:
    """The nodes under each node of the next written level, in order."""
    above = F.floor(F.col("position") / SPAN).alias("above")
    return nodes.groupBy("tree", "height", above).agg(F.sort_array(F.collect_list(F.struct("position", "hash", *kept))).alias("nodes"))


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """The rows with their place in their ``tree`` and its height, without sorting any tree in one task.

    Rows are sorted over all tasks once.  A row's place is its place among the rows of its tree in its task, after those
    of the tasks before.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = stored(rows.repartitionByRange(parts, "tree", *order).withColumn("part", F.spark_partition_id()), "sorted")
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    powers = F.array(*[F.lit(FANOUT ** level) for level in range(40)])
    counts = spread.groupBy("tree", "part").agg(F.count(F.lit(1)).alias("n")).select(
        "tree", "part", F.coalesce(before, F.lit(0)).alias("start"), F.sum("n").over(tree).alias("size"))
    counts = counts.select("tree", "part", "start", F.size(F.filter(powers, lambda power: power < F.col("size"))).alias("height"))
    place = F.row_number().over(Window.partitionBy("tree", "part").orderBy(*order)) - 1
    return stored(spread.withColumn("place", place).join(counts, ["tree", "part"])
                  .withColumn("position", F.col("start") + F.col("place")).drop("part", "start", "place"), "leaves")


def _written_levels(leaves: DataFrame) -> list[DataFrame]:
    """The leaves and every fourth level above them; the last one has the top node of each tree."""
    levels = [leaves]
    height = leaves.agg(F.coalesce(F.max("height"), F.lit(0))).first()[0]
    for band in range(-(-height // STORED_EVERY)):
        top = F.aggregate(_steps(band), F.transform("nodes", lambda node: node["hash"]), lambda nodes, _: _parents(nodes))
        levels.append(stored(_subtrees(levels[-1].select(NODE)).select(
            "tree", "height", F.col("above").alias("position"), F.get(top, F.lit(0)).alias("hash")), "nodes"))
    return levels


def _proved(levels: list[DataFrame], tops: DataFrame, *kept: str) -> DataFrame:
    """The leaves with their ``path`` of siblings up to the root.

    ``tops`` has for each tree the path from its top node on, and any other columns to hand down.
    """
    above = tops.withColumn("above", F.lit(0).cast("long"))
    handed = [c for c in tops.columns if c not in ("tree", "path")]
    for band in range(len(levels) - 2, -1, -1):
        own = kept if band == 0 else ()
        hashes = F.array(F.transform("nodes", lambda node: node["hash"])).cast("array<array<string>>")
        rebuilt = F.aggregate(_steps(band), hashes, lambda made, _: F.concat(made, F.array(_parents(F.element_at(made, -1)))))
        trees = _subtrees(levels[band], *own).join(above, ["tree", "above"]).select(
            "tree", "path", *handed, _steps(band).alias("steps"), rebuilt.alias("rebuilt"), "nodes")
        trees = trees.select("*", F.posexplode("nodes").alias("place", "node"))

        def beside(step: Column) -> Column:
            nodes, place = F.get("rebuilt", step), F.floor(F.col("place") / F.pow(F.lit(FANOUT), step)).cast("int")
            left = place % FANOUT
            return F.struct(F.array_join(F.slice(nodes, place - left + 1, left), "").alias("before"),
                            F.array_join(F.slice(nodes, place + 2, FANOUT - 1 - left), "").alias("after"))

        above = trees.select("tree", F.col("node.position").alias("above"), F.col("node.hash").alias("hash"), *[f"node.{c}" for c in own],
                             F.concat(F.transform("steps", beside), "path").alias("path"), *handed)
        above = above if band == 0 else above.drop("hash")
    return above if len(levels) > 1 else levels[0].join(above.drop("above"), "tree")


def prove_rows(rows: DataFrame, leaf: Column, group_col: str = "source", id_col: str = "doc_id") -> DataFrame:
    """All rows and columns, with ``leaf``, ``subroot`` (top node of the row's group), ``root`` and ``path``.

    ``path`` lists the siblings on the way up, ``before`` and ``after`` the row's own node: ``folded(leaf, path)`` is the root.
    Rows of a group stand in order of their ids, a NULL id first; rows that share an id stand in order of their leaves.
    Groups stand in order of the bytes of their names; a NULL group is the first one.  Columns that have one of the four
    names are replaced.  An empty table gives no rows.
    """
    group = F.col(group_col).cast("string")
    leaves = rows.select(F.coalesce(F.concat(F.lit("="), group), F.lit("")).alias("tree"), F.col(id_col).alias("id"), leaf.alias("hash"),
                         F.struct(*rows.columns).alias("row"))
    levels = _written_levels(_numbered(stored(leaves, "digests"), ["id", "hash"]))
    groups = levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("group"), "hash")
    tops = _written_levels(_numbered(groups, ["group"]))
    nothing = F.array().cast("array<struct<before: string, after: string>>")
    known = _proved(tops, tops[-1].select("tree", F.col("hash").alias("root"), nothing.alias("path")), "group")
    known = stored(known.select(F.col("group").alias("tree"), F.col("hash").alias("subroot"), "root", "path"), "groups")
    added = {"leaf": F.col("hash"), "subroot": F.col("subroot"), "root": F.col("root"), "path": F.col("path")}
    return _proved(levels, known, "row").select(*[F.col("row")[c].alias(c) for c in rows.columns if c not in added],
                                                *[value.alias(name) for name, value in added.items()])
