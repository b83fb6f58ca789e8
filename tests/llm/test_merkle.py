"""The dataset manifest against a plain recursive version, on small tables made up for the tests."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from tickstream.llm.merkle import dataset_manifest, fold_proof, record_digest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(*values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(nodes, width=3):
    """The root of the nodes, and for each of them its siblings as (before, after), level by level."""
    proofs, members = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        parents, merged = [], []
        for first in range(0, len(nodes), width):
            run = nodes[first : first + width]
            for k in range(len(run)):
                for leaf in members[first + k]:
                    proofs[leaf].append(("".join(run[:k]), "".join(run[k + 1 :])))
            parents.append(digest(*run))
            merged.append([leaf for group in members[first : first + width] for leaf in group])
        nodes, members = parents, merged
    return nodes[0], proofs


def records(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, root string, tree string")
    return docs.withColumn("leaf", record_digest("doc_id", "source", "text"))


def test_manifest_equals_a_plain_tree_for_sources_of_every_size(spark):
    pick = random.Random(5)
    sizes = {None: 5, "": 1, "-": 2, "a": 9, "é": 10, "B": 28, "one": 1}
    rows = [(pick.randrange(10**6), source, pick.choice([None, "", "x\ny", "ß" * 9]), "r", "t") for source, size in sizes.items() for _ in range(size)]
    rows.append((None, "a", "no id", "r", "t"))
    pick.shuffle(rows)
    found = dataset_manifest(spark, records(spark, rows)).withColumn("folded", fold_proof("leaf", "proof")).collect()
    assert len(found) == len(rows)
    by_source = {source: sorted((row[0] is not None, row[0] or 0, plain_leaf(*row[:3])) for row in rows if row[1] == source) for source in sizes}
    order = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    trees = {source: plain_tree([leaf for *_, leaf in by_source[source]]) for source in order}
    root, tops = plain_tree([trees[source][0] for source in order])
    expected = {
        leaf: (trees[source][0], trees[source][1][k] + tops[order.index(source)])
        for source in order for k, (*_, leaf) in enumerate(by_source[source])
    }
    for row in found:
        subroot, proof = expected[row["leaf"]]
        assert (row["subroot"], row["root"], row["folded"], row["tree"]) == (subroot, root, root, "t")
        assert [tuple(step) for step in row["proof"]] == proof


def test_a_changed_record_leads_to_another_root(spark):
    docs = records(spark, [(k, "s", f"text {k}", "", "") for k in range(7)])
    found = dataset_manifest(spark, docs).withColumn("copy", F.when(F.col("doc_id") == 4, record_digest("doc_id", "source", F.lit("changed"))).otherwise(F.col("leaf")))
    same = {row["doc_id"]: row["same"] for row in found.select("doc_id", (fold_proof("copy", "proof") == F.col("root")).alias("same")).collect()}
    assert same == {k: k != 4 for k in range(7)}


def test_repeated_rows_and_an_empty_table(spark):
    found = dataset_manifest(spark, records(spark, [(1, "s", "same", "", "")] * 4)).collect()
    assert len(found) == 4 and len({row["root"] for row in found}) == 1
    assert dataset_manifest(spark, records(spark, [])).count() == 0
    alone = dataset_manifest(spark, records(spark, [(1, None, None, "", "")])).first()
    assert alone["root"] == alone["subroot"] == alone["leaf"] and alone["proof"] == []
