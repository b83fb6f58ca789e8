"""Merkle manifest of a dataset: one digest for all records, and a proof for each of them.

Records are hashed to leaves.  The leaves of each source form a tree of their
own, the roots of these trees form a last one.  A level is built by joining its
nodes with themselves, at the places of their siblings; the first node of each
run then gives the parent.  Whoever holds the root can check a single record
with its proof, without the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickstream.session import new_work_dir

#: Nodes that form one parent.
WIDTH = 3

_PROOF = "array<struct<before:string,after:string>>"


def _field(value: Column) -> Column:
    """A value with its length in bytes ahead, so that no two records read alike; null is a dash."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def record_digest(*values: Column | str) -> Column:
    """The leaf of a record: the SHA-256 of its values in this order, in lower-case hex."""
    return F.sha2(F.concat(*(_field(F.col(v) if isinstance(v, str) else v) for v in values)), 256)


def fold_proof(leaf: Column | str, proof: Column | str) -> Column:
    """The root that ``leaf`` and the siblings in ``proof`` lead to."""
    first = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, first, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proof_digest(proof: Column | str) -> Column:
    """The SHA-256 of all siblings in a proof, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def dataset_manifest(spark: SparkSession, leaves: DataFrame, width: int = WIDTH) -> DataFrame:
    """``leaves`` (``doc_id``, ``source``, ``leaf``) with ``subroot``, ``root`` and ``proof``.

    The leaves of a source are ordered by ``doc_id`` (null first, equal ids by
    their leaf), the sources bytewise (null first).  While a tree has several
    nodes, each run of ``width`` consecutive ones is hashed to a parent; the last
    run may be shorter.  A lone leaf is its tree's root.  ``proof`` holds for
    each level the siblings ``before`` and ``after`` the node, up to ``root``.
    Other columns are kept, but for those named like the results.  An empty table gives
    no rows.
    """
    work = new_work_dir(spark, "manifest")
    record = F.struct(*(c for c in leaves.columns if c not in ("subroot", "root", "proof")))
    rows = leaves.select(_field(F.col("source")).alias("tree"), "doc_id", F.col("leaf").alias("digest"), record.alias("record"))
    # written first: dealing rows by range reads them twice, and hashing whole texts is the dear part
    rows = _stored(rows, f"{work}/leaves")
    levels = _levels(_placed(rows, ["doc_id", "digest"], f"{work}/order").drop("doc_id"), width, f"{work}/sources")
    sources = None
    for level in levels:
        done = level.where("size = 1").select("tree", "digest")
        sources = done if sources is None else sources.unionByName(done)
    name = F.expr("substring(tree, instr(tree, ':') + 1)")
    heads = sources.select(
        F.lit("").alias("tree"), (F.col("tree") != "-").alias("named"), name.alias("name"), "digest",
        F.struct(F.col("tree").alias("source"), F.col("digest").alias("subroot")).alias("record"),
    )
    heads = _placed(_stored(heads, f"{work}/heads"), ["named", "name"], f"{work}/head-order").drop("named", "name")
    top = _levels(heads, width, f"{work}/top")
    root = top[-1].where("size = 1").select("tree", F.struct(F.col("digest").alias("root")).alias("ends"), F.array().cast(_PROOF).alias("proof"))
    ends = F.struct("record.subroot", "ends.root").alias("ends")
    tops = _stored(_proofs(top, root, width).select(F.col("record.source").alias("tree"), ends, "proof"), f"{work}/ends")
    return _proofs(levels, tops, width).select("record.*", "ends.*", "proof")


def _stored(frame: DataFrame, path: str) -> DataFrame:
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _placed(rows: DataFrame, order: list[str], path: str) -> DataFrame:
    """``rows`` with their ``place`` in the order of their ``tree``, from 0, and its ``size``.

    Sorted ranges are numbered apart and moved by what lies before them, so a
    tree may span many tasks.
    """
    dealt = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    dealt = _stored(dealt.withColumn("at", F.monotonically_increasing_id()), path)
    part = F.shiftright("at", 33).alias("part")  # the number of the task that wrote the row
    tree = Window.partitionBy("tree")
    earlier = F.sum("count").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = dealt.groupBy("tree", part).agg(F.min("at").alias("first"), F.count("*").alias("count"))
    parts = parts.select("tree", "part", (F.coalesce(earlier, F.lit(0)) - F.col("first")).alias("shift"), F.sum("count").over(tree).alias("size"))
    placed = dealt.withColumn("part", part).join(parts, ["tree", "part"])
    return placed.withColumn("place", F.col("at") + F.col("shift")).drop("at", "part", "shift")


def _levels(nodes: DataFrame, width: int, path: str) -> list[DataFrame]:
    """All levels of the trees from the leaves up, each node with the digests of its siblings."""
    levels, largest = [], nodes.agg(F.max("size")).first()[0] or 0
    while True:
        slot = F.col("place") % width
        linked = nodes.withColumn("slot", slot)
        for shift in range(1, width):
            there = nodes.select("tree", F.col("place").alias("place_"), F.col("digest").alias(f"sibling{shift}"))
            target = F.col("place") - F.col("slot") + (F.col("slot") + shift) % width
            linked = linked.withColumn("place_", target).join(there, ["tree", "place_"], "left").drop("place_")
        wraps = [(F.col("slot") + shift >= width, F.col(f"sibling{shift}")) for shift in range(1, width)]
        before = F.concat_ws("", *(F.when(wrapped, sibling) for wrapped, sibling in wraps))
        after = F.concat_ws("", *(F.when(~wrapped, sibling) for wrapped, sibling in wraps))
        level = _stored(linked.select(*nodes.columns, "slot", before.alias("before"), after.alias("after")), f"{path}-{len(levels)}")
        levels.append(level)
        if largest <= 1:
            return levels
        largest = -(-largest // width)
        nodes = level.where("slot = 0 and size > 1").select(
            "tree", F.expr(f"place div {width}").alias("place"), F.expr(f"(size + {width - 1}) div {width}").alias("size"),
            F.sha2(F.concat("digest", "after"), 256).alias("digest"),
        )


def _proofs(levels: list[DataFrame], tops: DataFrame, width: int) -> DataFrame:
    """The leaves with the ``ends`` of their tree and their ``proof``: their siblings, then the proof of their parent.

    ``tops`` holds ``ends`` and ``proof`` of the root of each ``tree``.
    """
    above = None
    for level in reversed(levels):
        own = [c for c in ("record",) if c in level.columns]
        found = level.where("size = 1").join(tops, "tree").select("tree", "place", *own, "ends", "proof")
        if above is not None:
            step = F.array(F.struct("before", "after"))
            children = level.where("size > 1").select("tree", "place", F.expr(f"place div {width}").alias("parent"), step.alias("step"), *own)
            joined = children.join(above.withColumnRenamed("place", "parent"), ["tree", "parent"])
            found = joined.select("tree", "place", *own, "ends", F.concat("step", "proof").alias("proof")).unionByName(found)
        above = found
    return above
