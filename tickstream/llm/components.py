"""Connected components of an edge table, as rounds of Spark joins and aggregates."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Links from which a node may count as a hub, and about how many hubs there can be.
HUB_LINKS, HUBS = 500, 2_000


def connected_components(spark: SparkSession, edges: DataFrame, work_dir: str) -> DataFrame:
    """Each node of ``edges`` (``a``, ``b`` long) with the smallest node that it reaches: ``node``, ``component``.

    Alternates the large-star and small-star steps until every component is a
    star around its smallest node; the number of rounds grows with the
    logarithm of the longest path.  Each round is written below ``work_dir``,
    so a lost executor costs one round at most.  The few nodes with very many
    links are sent to all tasks, so no task gets all links of one.  Loops and
    repeated edges have no effect, null ends are ignored, no edges give no rows.
    """
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    seen = None
    for turn in itertools.count():
        path = f"{work_dir}/links-{turn}"
        links.write.parquet(path)
        links = spark.read.schema("a long, b long").parquet(path)
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen:
            break
        seen = state
        hub_links = max(HUB_LINKS, state[0] // HUBS)
        # written between the two steps too, which keeps the plans small
        _large_star(links, hub_links).write.parquet(f"{path}-large")
        links = _small_star(spark.read.schema("a long, b long").parquet(f"{path}-large"), hub_links)
    hubs = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(hubs)


def _with_low(links: DataFrame, least: DataFrame, hub_links: int) -> DataFrame:
    """``links`` with the column ``low`` that ``least`` has for ``a``, besides the number of its ``links``."""
    # at most 2 * HUBS nodes, as all links have two ends
    hubs = F.broadcast(least.where(F.col("links") > hub_links).select("a", F.col("low").alias("hub_low")))
    marked = links.join(hubs, "a", "left").withColumn("done", F.col("hub_low").isNotNull())
    # links of a hub have their value already: dealt by their other end, they match nothing
    key = F.when(F.col("done"), F.col("b")).otherwise(F.col("a"))
    others = least.select(F.col("a").alias("key"), F.lit(False).alias("done"), "low")
    found = marked.withColumn("key", key).join(others, ["key", "done"], "left")
    return found.select("a", "b", F.coalesce("hub_low", "low").alias("low"))


def _large_star(links: DataFrame, hub_links: int) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"), F.count("*").alias("links"))
    return _with_low(both, least, hub_links).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(links: DataFrame, hub_links: int) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("low"), F.count("*").alias("links"))
    others = _with_low(links, least, hub_links).where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return others.unionByName(least.select("a", F.col("low").alias("b"))).distinct()
