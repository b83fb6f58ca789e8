"""Keep-first deduplication.

Each operator keeps, per key, the record that comes first in a stated order.
The winner is chosen with a grouped ``min_by``: every map task first reduces
its own rows to one per key, so a key that carries a large share of the input
(a hot URL, a value retried many times) never lands in one task whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per distinct ``keys``: the row with the least ``order`` tuple.

    Columns and their order are kept.  ``order`` should end in a unique
    identity so that the winner is deterministic.
    """
    payload = [c for c in df.columns if c not in keys]
    return (
        df.groupBy(*keys)
        .agg(F.min_by(F.struct(*payload), F.struct(*order)).alias("_first"))
        .select(*keys, *[F.col(f"_first.{c}").alias(c) for c in payload])
        .select(*df.columns)
    )


def arrival_order(received_col: str = "received_at") -> list[Column]:
    """Arrival order of a record: receipt time (null last), then partition and offset."""
    return [F.col(received_col).isNull(), F.col(received_col), F.col("partition"), F.col("offset")]


def valid_url(url: Column | str = "url") -> Column:
    """A URL that is neither null nor empty; spaces are not trimmed."""
    u = F.col(url) if isinstance(url, str) else url
    return u.isNotNull() & (u != "")


def dedup_news_by_url(news: DataFrame) -> DataFrame:
    """One article per exact URL across all tickers, the first to arrive."""
    return first_per_key(news.where(valid_url()), ["url"], arrival_order())


def dedup_news_by_ticker_url(news: DataFrame) -> DataFrame:
    """One article per ticker and exact URL, the first to arrive under that ticker."""
    kept = news.where(valid_url() & F.col("ticker").isNotNull())
    return first_per_key(kept, ["ticker", "url"], arrival_order())


def topic_order() -> list[Column]:
    """Order of records in a topic: broker timestamp, then partition and offset."""
    return [F.col("timestamp"), F.col("partition"), F.col("offset")]


def dedup_records_by_value(records: DataFrame) -> DataFrame:
    """Drop records whose value bytes repeat an earlier record's, keeping the first.

    Records with a null value are dropped.
    """
    return first_per_key(records.where(F.col("value").isNotNull()), ["value"], topic_order())


def retried_records(records: DataFrame) -> DataFrame:
    """Each record that repeats an earlier record's exact value, with that original.

    Only values seen more than once reach the join, and the join is on the
    value itself, so adaptive execution can split a heavily retried value.
    """
    valued = records.where(F.col("value").isNotNull())
    originals = (
        valued.groupBy("value")
        .agg(F.min(F.struct(*topic_order())).alias("_orig"), F.count(F.lit(1)).alias("_copies"))
        .where(F.col("_copies") > 1)
        .select("value", F.col("_orig.partition").alias("original_partition"), F.col("_orig.offset").alias("original_offset"))
    )
    return (
        valued.join(originals, "value")
        .where((F.col("partition") != F.col("original_partition")) | (F.col("offset") != F.col("original_offset")))
        .select("partition", "offset", "original_partition", "original_offset")
    )
