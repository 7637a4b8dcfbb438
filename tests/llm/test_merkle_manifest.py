"""The Merkle manifest against trees built directly from small made-up rows."""

import hashlib
import itertools

from pyspark.sql import functions as F

from offerlens.llm.merkle_manifest import folded, prove_rows, row_digest, siblings


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """The root, and each node's siblings from the bottom up."""
    paths, groups = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, joined = [], []
        for start in range(0, len(nodes), 3):
            run = range(start, min(start + 3, len(nodes)))
            for own, below in itertools.product(run, run):
                for i in groups[own] if own != below else ():
                    paths[i].append(nodes[below])
            above.append(digest(*[nodes[k] for k in run]))
            joined.append([i for k in run for i in groups[k]])
        nodes, groups = above, joined
    return nodes[0], paths


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def test_proofs_match_trees_built_directly(spark):
    sizes = {None: 1, "": 2, "a": 3, "B": 4, "é": 81, "z": 82, "hot": 1000, **{f"s{k}": 1 for k in range(90)}}
    names = [name for name, size in sizes.items() for _ in range(size)]
    rows = [((i * 7919) % 100_003, name, None if i % 50 == 0 else f"té\n{i}") for i, name in enumerate(names)]
    rows += [(None, "a", "no id"), (5, "B", "same id"), (5, "B", "same id, too")]
    table = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("root", F.lit("old"))
    leaf = row_digest(F.col("doc_id"), F.col("source"), F.col("text"))
    got = {r["leaf"]: r for r in prove_rows(table, leaf).select(
        "*", siblings(F.col("path")).alias("proof"), folded(F.col("leaf"), F.col("path")).alias("folded"),
        folded(F.lit("0"), F.col("path")).alias("false")).collect()}

    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((-1 if row[0] is None else row[0], digest(*map(field, row))))
    ordered = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    built = {name: tree([leaf for _, leaf in sorted(groups[name])]) for name in ordered}
    root, tops = tree([built[name][0] for name in ordered])
    expected = {leaf: (built[name][0], "".join(path + tops[k])) for k, name in enumerate(ordered)
                for (_, leaf), path in zip(sorted(groups[name]), built[name][1], strict=True)}
    assert {k: (r["subroot"], r["proof"]) for k, r in got.items()} == expected and len(got) == len(rows)
    assert all(r["root"] == r["folded"] == root != r["false"] for r in got.values())


def test_one_row_and_no_row(spark):
    one = spark.createDataFrame([(1, None)], "doc_id long, source string")
    row = prove_rows(one, F.lit("ab")).first()
    assert (row["leaf"], row["subroot"], row["root"], row["path"]) == ("ab", "ab", "ab", [])
    assert prove_rows(one.limit(0), F.lit("ab")).count() == 0
