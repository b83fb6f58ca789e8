"""Bounded samples of labelled rows to learn from, the same ones on every run."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _reach(count: Column | float, limit: int) -> Column:
    """A hash below which ``limit`` of ``count`` rows lie, and a few more against chance."""
    share = F.lit(limit + 7 * math.sqrt(limit) + 50) / F.greatest(F.lit(count) if isinstance(count, (int, float)) else count, F.lit(1))
    return F.lit(2.0**64) * share - F.lit(2.0**63)


def few_rows(rows: DataFrame, key: str, limit: int) -> DataFrame:
    """The ``limit`` rows with the smallest hashes of ``key``; only about so many are sorted."""
    hashed = F.xxhash64(key)
    return rows.where(hashed.cast("double") <= _reach(rows.count(), limit)).orderBy(hashed, key).limit(limit)


def few_of_each(rows: DataFrame, group: str, key: str, limit: int) -> DataFrame:
    """At most ``limit`` rows for each value of ``group``, by the smallest hashes of ``key``.

    ``group`` is a label to learn: its values are few enough to be sent to every task.
    """
    hashed = F.xxhash64(key)
    counts = rows.groupBy(group).agg(F.count("*").alias("rows_"))
    near = rows.join(F.broadcast(counts), group).where(hashed.cast("double") <= _reach(F.col("rows_"), limit)).drop("rows_")
    order = F.row_number().over(Window.partitionBy(group).orderBy(hashed, key))
    return near.withColumn("rank_", order).where(F.col("rank_") <= limit).drop("rank_")
