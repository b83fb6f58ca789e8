"""OHLCV bars over trades.

Bars group trades by ticker and an epoch-aligned tumbling window of event
time.  Open and close are the prices of the first and last trade in
(event_time, partition, offset) order, so a bar does not depend on the order
in which trades arrive.  The same operator runs on batch tables and, with a
watermark on ``event_time``, as a stateful streaming aggregate.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstream.functions.time import MICROS_PER_SECOND

BAR_OUTPUT = (
    "ticker",
    "window_start",
    "window_end",
    "open",
    "high",
    "low",
    "close",
    "total_volume",
    "trade_count",
)

# Widths up to this many seconds keep the in-window offset in nine decimal
# digits of microseconds, so the arrival rank packs into one decimal(38, 0).
_PACKABLE_WIDTH_SECONDS = 999


def arrival_rank(
    time_col: str = "event_time",
    width_seconds: int = 60,
    partition_col: str = "partition",
    offset_col: str = "offset",
) -> Column:
    """Rank of a trade inside its window: (event time, partition, offset).

    For windows up to 999 seconds the rank is packed into a ``decimal(38,0)``
    (9 digits of in-window microseconds, 10 of partition, 19 of offset).  A
    numeric rank keeps ``min_by``/``max_by`` in a hash aggregate; a struct
    rank, used for wider windows, plans as a sort aggregate.
    """
    part = F.coalesce(F.col(partition_col).cast("long"), F.lit(0))
    off = F.coalesce(F.col(offset_col), F.lit(0))
    if width_seconds > _PACKABLE_WIDTH_SECONDS:
        return F.struct(F.col(time_col), part, off)
    in_window = F.pmod(F.unix_micros(F.col(time_col)), F.lit(width_seconds * MICROS_PER_SECOND))
    digits = F.concat(
        F.lpad(in_window.cast("string"), 9, "0"),
        F.lpad(part.cast("string"), 10, "0"),
        F.lpad(off.cast("string"), 19, "0"),
    )
    # try_cast: a negative partition or offset (never produced by Kafka) gives a null rank, not a failed job
    return digits.try_cast("decimal(38,0)")


def ohlcv_bars(
    trades: DataFrame,
    width: str = "1 minute",
    width_seconds: int = 60,
    time_col: str = "event_time",
    counts: Mapping[str, Column] | None = None,
) -> DataFrame:
    """One bar per ticker and window holding at least one trade.

    ``trades`` needs ticker, price, volume, ``time_col``, partition and offset.
    Trades with a null ticker or time are left out.  ``high``/``low`` ignore
    null prices, ``total_volume`` sums non-null volumes (null if none, and
    null rather than a failed job if corrupt volumes overflow 64 bits), and
    ``trade_count`` counts every trade, null price or volume included.
    ``counts`` adds columns: the number of the bar's trades that meet each condition.
    """
    counts = counts or {}
    rank = arrival_rank(time_col, width_seconds)
    return (
        trades.where(F.col("ticker").isNotNull() & F.col(time_col).isNotNull())
        .withColumn("_rank", rank)
        .groupBy(F.window(time_col, width).alias("w"), F.col("ticker"))
        .agg(
            F.min_by("price", "_rank").alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max_by("price", "_rank").alias("close"),
            F.try_sum("volume").alias("total_volume"),
            F.count(F.lit(1)).alias("trade_count"),
            *(F.count_if(condition).alias(name) for name, condition in counts.items()),
        )
        .select(
            "ticker",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "open",
            "high",
            "low",
            "close",
            "total_volume",
            "trade_count",
            *counts,
        )
    )


def bar_volatility(trades: DataFrame, width: str = "1 minute", time_col: str = "event_time") -> DataFrame:
    """Sample standard deviation of trade prices per ticker and window."""
    return (
        trades.where(F.col("ticker").isNotNull() & F.col(time_col).isNotNull())
        .groupBy(F.window(time_col, width).alias("w"), F.col("ticker"))
        .agg(F.count("price").alias("n_prices"), F.stddev_samp("price").alias("price_stddev"))
        .select("ticker", F.col("w.start").alias("window_start"), "n_prices", "price_stddev")
    )
