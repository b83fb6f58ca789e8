"""Feed health reports: lateness against a watermark, latency, volumes, URL counts.

The lateness audits replay a stream's event-time watermark over a table in
arrival order.  The watermark before a record is the greatest event time of
all earlier records minus the allowed delay: a prefix maximum over the whole
feed.  No task sees the whole feed: arrival order is cut into ranges of
similar row count, a grouped aggregate finds each range's maximum, a running
maximum over the few ranges gives each the maximum of all before it, and a
window inside each range finishes the prefix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickstream.sources.decode import is_json_object
from tickstream.functions.time import MICROS_PER_SECOND, floor_div, in_market_hours, utc_date, utc_floor
from tickstream.session import new_work_dir

ARRIVAL_ORDER = ("timestamp", "partition", "offset")


def arrival_ranges(df: DataFrame, order: Sequence[str] = ARRIVAL_ORDER, ranges: int | None = None) -> DataFrame:
    """Add ``_range``: rising numbers of ranges of similar row count that follow ``order``.

    A burst of records with one timestamp is cut too, by the later columns of
    ``order``.  ``ranges`` defaults to the session's shuffle partitions, of
    which adaptive execution joins small neighbours.  Rows are written to the
    work folder before and after the cut: the first time so that sampling for
    the bounds does not compute ``df`` again, the second so that every reader
    sees the same numbers.
    """
    spark, work = df.sparkSession, new_work_dir(df.sparkSession, "arrival-ranges")
    df.write.parquet(f"{work}/rows")
    rows = spark.read.schema(df.schema).parquet(f"{work}/rows")
    cut = rows.repartitionByRange(*([ranges] if ranges else []), *order).withColumn("_range", F.spark_partition_id())
    cut.write.parquet(f"{work}/cut")
    return spark.read.schema(cut.schema).parquet(f"{work}/cut")


def prior_max(
    df: DataFrame,
    value_col: str,
    order: Sequence[str] = ARRIVAL_ORDER,
    out_col: str = "prior_max",
    ranges: int | None = None,
) -> DataFrame:
    """Add ``out_col``: the greatest ``value_col`` over all rows strictly before each row by ``order``.

    Null before the first row.  Pass only the columns that are needed: the
    rows are written on the way (see ``arrival_ranges``).
    """
    cut = arrival_ranges(df, order, ranges)
    earlier = (Window.unboundedPreceding, -1)
    # one row per range, so a single window over them stays small at any size of the feed
    before = (
        cut.groupBy("_range").agg(F.max(value_col).alias("_range_max"))
        .select("_range", F.max("_range_max").over(Window.orderBy("_range").rowsBetween(*earlier)).alias("_before_range"))
    )
    inside = Window.partitionBy("_range").orderBy(*order).rowsBetween(*earlier)
    return (
        cut.withColumn("_inside", F.max(value_col).over(inside))
        .join(before, "_range")
        .withColumn(out_col, F.greatest("_inside", "_before_range"))
        .drop("_range", "_inside", "_before_range")
    )


def late_trade_audit(trades: DataFrame, delay_seconds: int = 120, width_seconds: int = 60) -> DataFrame:
    """Per ticker: trades, those a watermark would drop (their bar closed), and the worst lag.

    A trade is late when its window end is at or before the watermark
    (greatest earlier event time minus ``delay_seconds``).
    """
    kept = trades.where(F.col("ticker").isNotNull() & F.col("event_time").isNotNull())
    watermarked = prior_max(kept.select("ticker", "event_time", *ARRIVAL_ORDER), "event_time", out_col="_max_before")
    width = width_seconds * MICROS_PER_SECOND
    ev = F.unix_micros("event_time")
    window_end = ev - F.pmod(ev, F.lit(width)) + width
    mark = F.unix_micros("_max_before") - delay_seconds * MICROS_PER_SECOND
    lag_ms = F.when(window_end <= mark, floor_div(mark - window_end, 1000))
    return (
        watermarked.withColumn("_lag_ms", lag_ms)
        .groupBy("ticker")
        .agg(
            F.count(F.lit(1)).alias("trades"),
            F.count("_lag_ms").alias("late_trades"),
            F.max("_lag_ms").cast("long").alias("max_delay_ms"),
        )
    )


def late_news_audit(news: DataFrame, delay_seconds: int = 1200) -> DataFrame:
    """Per source: records, and those published before the watermark at their arrival."""
    kept = news.where(F.col("news_time").isNotNull())
    watermarked = prior_max(kept.select("source", "news_time", *ARRIVAL_ORDER), "news_time", out_col="_max_before")
    mark = F.unix_micros("_max_before") - delay_seconds * MICROS_PER_SECOND
    late = F.unix_micros("news_time") < mark
    return watermarked.groupBy("source").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(late, F.lit(1))).alias("late_records"),
    )


def ingest_latency_quantiles(trades: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per ticker: exact count and approximate 50th/95th/99th percentile of receipt delay.

    ``percentile_approx`` keeps a mergeable sketch per task, so a busy ticker
    is summarised without gathering its delays; rank error is ``1/accuracy``.
    """
    kept = trades.where(
        F.col("ticker").isNotNull() & F.col("trade_timestamp").isNotNull() & F.col("received_at").isNotNull()
    ).withColumn("_delay", F.try_subtract(F.col("received_at"), F.col("trade_timestamp")))
    q = F.percentile_approx("_delay", [0.5, 0.95, 0.99], accuracy)
    return (
        kept.groupBy("ticker")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "ticker",
            "n",
            F.col("_q")[0].cast("long").alias("p50_ms"),
            F.col("_q")[1].cast("long").alias("p95_ms"),
            F.col("_q")[2].cast("long").alias("p99_ms"),
        )
    )


def approx_distinct_urls(news: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per source and UTC publication day: exact records and estimated distinct URLs."""
    kept = news.where(F.col("url").isNotNull() & F.col("news_time").isNotNull())
    return (
        kept.withColumn("day", utc_date("news_time"))
        .groupBy("source", "day")
        .agg(F.count(F.lit(1)).alias("records"), F.approx_count_distinct("url", rsd).alias("distinct_urls"))
    )


def market_hours_summary(trades: DataFrame) -> DataFrame:
    """Per ticker and UTC day: trades, those outside market hours, volume inside hours."""
    inside = in_market_hours("event_time")
    return (
        trades.where(F.col("ticker").isNotNull() & F.col("event_time").isNotNull())
        .withColumn("day", utc_date("event_time"))
        .groupBy("ticker", "day")
        .agg(
            F.count(F.lit(1)).alias("trades"),
            F.count(F.when(~inside, F.lit(1))).alias("outside_hours"),
            F.try_sum(F.when(inside, F.col("volume"))).alias("volume"),
        )
    )


def counts_per_window(df: DataFrame, time_col: Column, seconds: int, count_col: str = "trades") -> DataFrame:
    """Rows per epoch-aligned window of ``seconds`` on ``time_col``; empty windows give no row."""
    start = utc_floor(time_col, seconds)
    return (
        df.where(time_col.isNotNull())
        .groupBy(start.alias("window_start"))
        .agg(F.count(F.lit(1)).alias(count_col))
        .select(
            "window_start",
            F.timestamp_micros(F.unix_micros("window_start") + seconds * MICROS_PER_SECOND).alias("window_end"),
            count_col,
        )
    )


def news_per_ticker_hour(articles: DataFrame) -> DataFrame:
    """Articles per ticker and UTC publication hour."""
    return (
        articles.where(F.col("news_time").isNotNull())
        .groupBy("ticker", utc_floor("news_time", 3600).alias("hour"))
        .agg(F.count(F.lit(1)).alias("articles"))
    )


def quarantine_reason(value: Column, decoded_fields: Sequence[Column]) -> Column:
    """Why a record cannot be used: null_value, unparseable, null_field; null when valid."""
    any_null = F.lit(False)
    for c in decoded_fields:
        any_null = any_null | c.isNull()
    is_object = is_json_object(value)
    return (
        F.when(value.isNull(), F.lit("null_value"))
        .when(~is_object, F.lit("unparseable"))
        .when(any_null, F.lit("null_field"))
    )
