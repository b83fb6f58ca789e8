"""Jobs that build bars from the trade feed or read and score the stored bar table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickstream import schemas
from tickstream.operators import anomaly, bars, filters
from tickstream.session import new_work_dir
from tickstream.sinks.tables import batch_folder, read_batches, write_batch
from tickstream.plans.feeds import trades
from tickstream.sources.tables import read_bars, read_watchlist
from tickstream.streaming.jobs import append_anomalies

#: An alert of the every-minute check, with the bar that it concerns.
PERIODIC_ALERT = StructType([schemas.BAR["ticker"], schemas.BAR["window_start"], *schemas.ALERT.fields[1:]])

# Default evaluation time of the anomaly check and window of the bar snapshot.
DEFAULT_AS_OF = "2026-03-02T13:40:00"
DEFAULT_SNAPSHOT = ("2026-03-02T13:05:00", "2026-03-02T13:40:00")


def ohlcv_minute_bars(spark: SparkSession, root: str) -> DataFrame:
    """One-minute OHLCV bars per ticker over the whole trade feed."""
    return bars.ohlcv_bars(trades(spark, root))


def ohlcv_five_minute_bars(spark: SparkSession, root: str) -> DataFrame:
    """Five-minute OHLCV bars per ticker over the whole trade feed."""
    return bars.ohlcv_bars(trades(spark, root), "5 minutes", 300)


def regular_session_bars(spark: SparkSession, root: str) -> DataFrame:
    """One-minute bars from trades made during regular market hours only."""
    return bars.ohlcv_bars(filters.filter_market_hours(trades(spark, root)))


def watchlist_minute_bars(spark: SparkSession, root: str) -> DataFrame:
    """One-minute bars of the watchlist tickers; other tickers are dropped before grouping."""
    basket = filters.filter_basket(trades(spark, root), read_watchlist(spark, root))
    return bars.ohlcv_bars(basket)


def bar_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Sample standard deviation of trade prices within each ticker's one-minute bar."""
    return bars.bar_volatility(trades(spark, root))


def bar_pct_moves(spark: SparkSession, root: str) -> DataFrame:
    """Each stored bar's move from open to close, in percent of the open."""
    return anomaly.bar_pct_moves(read_bars(spark, root))


def latest_bar_per_ticker(spark: SparkSession, root: str) -> DataFrame:
    """Each ticker's most recent stored bar with its close and move."""
    return anomaly.latest_bar_per_ticker(read_bars(spark, root))


def bar_table_snapshot(
    spark: SparkSession,
    root: str,
    start: dt.datetime | str = DEFAULT_SNAPSHOT[0],
    end: dt.datetime | str = DEFAULT_SNAPSHOT[1],
) -> DataFrame:
    """Stored bars with ``start <= window_start < end``; the range is pushed into the scan."""
    b = read_bars(spark, root)
    return b.where((F.col("window_start") >= anomaly.as_timestamp(start)) & (F.col("window_start") < anomaly.as_timestamp(end)))


def five_minute_price_change(spark: SparkSession, root: str) -> DataFrame:
    """Each bar's close against the same ticker's close exactly five minutes earlier.

    An equi-join on (ticker, window_start) with the earlier side shifted by
    five minutes; keys are spread by time, so a busy ticker is not one task.
    """
    b = read_bars(spark, root)
    prior = (
        b.select(
            "ticker",
            F.timestamp_micros(F.unix_micros("window_start") + 300_000_000).alias("window_start"),
            F.col("close").alias("prior_close"),
        )
        .dropDuplicates(["ticker", "window_start"])
    )
    joined = b.select("ticker", "window_start", "close").join(prior, ["ticker", "window_start"], "left")
    change = F.when(F.col("prior_close") != 0, (F.col("close") - F.col("prior_close")) / F.col("prior_close") * 100)
    return joined.select("ticker", "window_start", "close", "prior_close", change.alias("pct_change"))


def move_baseline(spark: SparkSession, root: str, as_of: dt.datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """Per ticker, count, mean and sample deviation of the trailing moves at ``as_of``."""
    return anomaly.move_baseline(read_bars(spark, root), as_of)


def latest_bar_zscores(spark: SparkSession, root: str, as_of: dt.datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """Every ticker's latest bar scored against its trailing baseline at ``as_of``, anomalous or not."""
    return anomaly.latest_bar_zscores(read_bars(spark, root), as_of)


def anomaly_alerts_at(
    spark: SparkSession, root: str, as_of: dt.datetime | str = DEFAULT_AS_OF, alerts_path: str | None = None
) -> DataFrame:
    """Statistical alerts at ``as_of``, appended to the alert table at ``alerts_path``.

    Only the look-back of the bar table is read (the range reaches the
    scan).  The append is keyed by ``as_of``, so running the
    check again for the same ``as_of`` adds nothing.  Returns the alerts of
    this evaluation.
    """
    found = anomaly.anomaly_alerts(read_bars(spark, root), as_of)
    path = alerts_path or f"{new_work_dir(spark, 'anomaly-alerts')}/alerts"
    moment = int(spark.range(1).select(F.unix_micros(anomaly.as_timestamp(as_of))).first()[0])
    write_batch(found, path, moment, writer="anomaly-check")
    return spark.read.schema(schemas.ALERT).parquet(batch_folder(path, moment, "anomaly-check"))


def anomaly_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Every stored bar scored against the 34 minutes of bars before it."""
    return anomaly.anomaly_backfill(read_bars(spark, root)).select(
        "ticker", "window_start", "close", "pct_move", "avg_move", "stddev_move", "z_score", "is_anomaly"
    )


def feed_anomaly_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Bars built from the trade feed, then every anomalous bar against its 34 minutes before."""
    scored = anomaly.anomaly_backfill(bars.ohlcv_bars(trades(spark, root)))
    return scored.where("is_anomaly").select(
        "ticker", "window_start", "close", "pct_move", "avg_move", "stddev_move", "z_score"
    )


def periodic_anomaly_alerts(spark: SparkSession, root: str, alerts_path: str | None = None) -> DataFrame:
    """The check at every whole minute of the bar table's span, each bar alerting once.

    The alerts are appended to the alert table at ``alerts_path``; bars that
    an earlier run alerted there are left out.  Returns the anomaly alerts of all runs.
    """
    path = alerts_path or f"{new_work_dir(spark, 'periodic-anomalies')}/alerts"
    append_anomalies(read_bars(spark, root), path)
    found = read_batches(spark, path, PERIODIC_ALERT).where(F.col("writer") == schemas.STATISTICAL_ANOMALY)
    return found.select(PERIODIC_ALERT.names)
