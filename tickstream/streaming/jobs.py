"""Streaming jobs of the monitor.

Each job reads one or two topics (Kafka, or a folder of captured records),
decodes them with the fixed schemas, and writes through a replay-safe sink
in ``foreachBatch``.  Offsets and operator state live in the checkpoint, so
a stopped job resumes where it left off.

* bars: 2-minute watermark, one-minute OHLCV aggregate in update mode,
  each changed bar upserted by (ticker, window_start);
* news-correlated alerts: stream-stream join of trades (2-minute watermark)
  and news (20-minute watermark) on ticker and a time bucket, with bundles of
  trades in the join state and a range on the watermarked columns that evicts it;
* URL dedup: ``dropDuplicates`` on the URL with its keys in the state store;
* scored news: lexicon scores computed per micro-batch and appended;
* alert feed: new rows of the alert table rendered and delivered once.
"""

from __future__ import annotations

import contextlib
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickstream.operators import bars as bar_ops
from tickstream.operators import correlate
from tickstream.operators.anomaly import anomaly_alerts, latest_bar_zscores, periodic_anomaly_alerts
from tickstream.operators.filters import filter_basket
from tickstream.schemas import STATISTICAL_ANOMALY
from tickstream.sinks.notify import deliver
from tickstream.sinks.tables import (
    batch_folder,
    is_committed,
    query_name,
    read_batches,
    read_table_rows,
    with_alert_ids,
    write_batch,
)
from tickstream.sinks.upsert import UpsertTable
from tickstream.sources.decode import decode_news_records, decode_trade_records

TRADE_DELAY = "2 minutes"
NEWS_DELAY = "20 minutes"

#: The session setting for the number of state partitions of new checkpoints.
STATE_PARTITIONS = "tickstream.state.partitions"


ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

#: Whether the state store counts its rows: each write then looks its key up first.
COUNT_STATE_ROWS = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"


def _writer(stream: DataFrame, checkpoint: str, trigger: dict | None, output_mode: str = "append"):
    w = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).queryName(checkpoint)
    return w.trigger(**(trigger or {"availableNow": True}))


def _catching_up(trigger: dict | None) -> bool:
    return trigger is None or bool(trigger.get("availableNow") or trigger.get("once"))


@contextlib.contextmanager
def _query_conf(spark, settings: dict[str, str]):
    """Session settings in force while a query starts, restored afterwards.

    A streaming query copies the session's settings when it starts and
    records the state layout in its checkpoint, so these hold for its life.
    """
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def kept_progress(spark, updates: int):
    """Queries started inside keep their last ``updates`` progress reports; Spark's default is 100."""
    return _query_conf(spark, {"spark.sql.streaming.numRecentProgressUpdates": str(updates)})


def counted_state(spark):
    """Queries started inside report how many rows their state holds; others leave the costly count out."""
    return _query_conf(spark, {COUNT_STATE_ROWS: "true"})


#: The trigger of a query that keeps running and takes up new files as soon as they are there.
AT_ONCE = {"processingTime": "0 seconds"}


def one_batch_per_arrival(spark):
    """Queries started inside run one micro-batch for each arrival of new files, and none without new files."""
    # the folders of a long replay are listed directly: a Spark job for each listing takes longer
    return _query_conf(spark, {"spark.sql.streaming.noDataMicroBatches.enabled": "false", "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000"})


def _start(stream: DataFrame, writer, checkpoint: str, state_partitions: int | None, catch_up: bool = False) -> StreamingQuery:
    """Start ``writer`` with its state spread over ``state_partitions`` partitions in RocksDB.

    The default is the session's ``tickstream.state.partitions``, else one state
    partition per core of the cluster: each micro-batch then updates every state
    partition in one wave of tasks.  A checkpoint keeps its number for good.
    A catch-up run (process what is available, then stop) skips the extra
    batch that only advances the watermark: it emits nothing in these jobs
    (update mode, inner join, dedup), and the next run's first batch evicts
    the expired state instead.  A query that is running from this checkpoint
    already is returned as it is.
    """
    spark = stream.sparkSession
    for query in spark.streams.active:
        if query.name == checkpoint:
            return query
    parts = state_partitions or spark.conf.get(STATE_PARTITIONS, None) or spark.sparkContext.defaultParallelism
    settings = {
        "spark.sql.shuffle.partitions": str(parts),
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        COUNT_STATE_ROWS: spark.conf.get(COUNT_STATE_ROWS, "false"),
    }
    if catch_up:
        settings["spark.sql.streaming.noDataMicroBatches.enabled"] = "false"
    with _query_conf(spark, settings):
        return writer.start()


def minute_bar_stream(trade_records: DataFrame, delay: str = TRADE_DELAY) -> DataFrame:
    """Trade records to one-minute bars, watermarked on event time."""
    trades = decode_trade_records(trade_records).withWatermark("event_time", delay)
    return bar_ops.ohlcv_bars(trades)


def start_bar_upsert(
    bars: DataFrame,
    table: UpsertTable,
    checkpoint: str,
    trigger: dict | None = None,
    after_upsert: Callable[[DataFrame, int], None] | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Upsert every changed bar (update mode) into ``table``; ``after_upsert`` runs next."""

    identity = cache(lambda: query_name(table.spark, checkpoint))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        name = identity()
        if after_upsert is None:
            table.upsert(batch, batch_id, name)
            return
        batch = batch.persist()
        try:
            table.upsert(batch, batch_id, name)
            after_upsert(batch, batch_id)
        finally:
            batch.unpersist()

    writer = _writer(bars, checkpoint, trigger, "update").foreachBatch(each_batch)
    return _start(bars, writer, checkpoint, state_partitions, _catching_up(trigger))


def news_alert_stream(
    trade_records: DataFrame,
    news_records: DataFrame,
    trade_delay: str = TRADE_DELAY,
    news_delay: str = NEWS_DELAY,
    spread: int = 4,
) -> DataFrame:
    """News-correlated alert rows from a trade stream and a news stream.

    The trades of a busy ticker are dealt over ``spread`` join keys.
    """
    trades = decode_trade_records(trade_records).select("ticker", "price", "event_time")
    news = decode_news_records(news_records).select("ticker", "headline", "news_time")
    return correlate.news_alert_rows(correlate.streamed_trade_news_pairs(trades, news, trade_delay, news_delay, spread=spread))


def start_append(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    trigger: dict | None = None,
    skip_empty: bool = False,
    transform: Callable[[DataFrame], DataFrame] | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Append each micro-batch (after ``transform``) to the batch-keyed table at ``path``."""

    identity = cache(lambda: query_name(stream.sparkSession, checkpoint))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform is not None else batch
        name = identity()
        if not skip_empty:
            write_batch(out, path, batch_id, writer=name)
            return
        # the emptiness check and the write share one evaluation of the batch
        out = out.persist()
        try:
            write_batch(out, path, batch_id, skip_empty=True, writer=name)
        finally:
            out.unpersist()

    writer = _writer(stream, checkpoint, trigger).foreachBatch(each_batch)
    return _start(stream, writer, checkpoint, state_partitions, _catching_up(trigger))


def url_dedup_stream(news_records: DataFrame, horizon: str | None = None, keys: tuple[str, ...] = ("url",)) -> DataFrame:
    """Decoded news with a usable URL, each key emitted once across batches and restarts.

    Without ``horizon`` every key is remembered for good; with it, keys older
    than the watermark on publication time are evicted from state.
    """
    news = decode_news_records(news_records).where(F.col("url").isNotNull() & (F.col("url") != ""))
    if horizon:
        return news.withWatermark("news_time", horizon).dropDuplicatesWithinWatermark(list(keys))
    return news.dropDuplicates(list(keys))


def start_alert_feed(
    alerts: DataFrame,
    path: str,
    checkpoint: str,
    render: Callable[[DataFrame], DataFrame],
    start_after: int = 0,
    sender: Callable[[str], None] | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Deliver every alert with ``alert_id > start_after``, and record what was delivered.

    The checkpoint holds the delivery position.  A batch is recorded after its
    notifications went out, and a recorded batch is not sent again.  A stop in
    between repeats notifications but loses none; receivers can drop repeats
    by ``alert_id``.
    """

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        name = query_name(batch.sparkSession, checkpoint)
        if is_committed(batch.sparkSession, path, batch_id, name):
            return
        rendered = render(batch.where(F.col("alert_id") > start_after)).persist()
        try:
            deliver(rendered, sender)
            write_batch(rendered, path, batch_id, writer=name)
        finally:
            rendered.unpersist()

    return _start(alerts, _writer(alerts, checkpoint, trigger).foreachBatch(each_batch), checkpoint, None)


def anomaly_tick(
    bars: DataFrame, as_of, alerts_path: str, tick_id: int, lookback_minutes: int = 35, writer: str = "job"
) -> DataFrame:
    """One run of the scheduled anomaly check: alert each (ticker, bar) at most once.

    ``bars`` is the stored bar table; the check runs at ``as_of`` and its
    alerts are kept only for bars not alerted by an earlier tick (an anti
    join on (ticker, window_start) against the committed alerts).  The tick's
    alerts are numbered and appended as batch ``tick_id``; a repeated tick is
    skipped.  The table may hold the alerts of other detectors too.  Returns
    the alerts written.
    """
    spark = bars.sparkSession
    scored = latest_bar_zscores(bars, as_of, lookback_minutes).where("is_anomaly")
    found = anomaly_alerts(bars, as_of, lookback_minutes).join(
        scored.select("ticker", "window_start"), "ticker"
    )
    seen = read_table_rows(spark, alerts_path, scored.select("ticker", "window_start").schema)
    found = with_alert_ids(found.join(seen, ["ticker", "window_start"], "left_anti"), alerts_path, STATISTICAL_ANOMALY).persist()
    try:
        written = write_batch(found, alerts_path, tick_id, skip_empty=True, writer=writer)
    finally:
        found.unpersist()
    if not written:
        return spark.createDataFrame([], found.schema)
    return spark.read.schema(found.schema).parquet(batch_folder(alerts_path, tick_id, writer))


def append_anomalies(bars: DataFrame, alerts_path: str) -> bool:
    """Append the alerts of the every-minute check over ``bars`` for bars that have none yet in the alert table.

    Returns whether there were any.  A run that was cut short is repeated whole by the next.
    """
    spark, writer = bars.sparkSession, STATISTICAL_ANOMALY
    keys = bars.select("ticker", "window_start")
    done = read_batches(spark, alerts_path, keys.schema).where(F.col("writer") == writer).select(keys.columns)
    number = 0
    while is_committed(spark, alerts_path, number, writer):
        number += 1
    fresh = periodic_anomaly_alerts(bars).join(done, keys.columns, "left_anti")
    return write_batch(with_alert_ids(fresh, alerts_path, writer), alerts_path, number, skip_empty=True, writer=writer)


def start_periodic_anomaly_check(
    spark,
    read_bars: Callable[[], DataFrame],
    alerts_path: str,
    checkpoint: str,
    every: str = "60 seconds",
) -> StreamingQuery:
    """Run ``anomaly_tick`` on a processing-time schedule.

    A rate source is the clock: each trigger is one tick, evaluated at the
    start of the current minute; the checkpoint numbers the ticks, so a
    restarted checker neither repeats nor re-alerts.
    """
    clock = spark.readStream.format("rate").option("rowsPerSecond", 1).load()

    def tick(batch: DataFrame, batch_id: int) -> None:
        now = F.date_trunc("minute", F.current_timestamp())
        anomaly_tick(read_bars(), now, alerts_path, batch_id, writer=query_name(spark, checkpoint))

    return (
        clock.writeStream.option("checkpointLocation", checkpoint)
        .trigger(processingTime=every)
        .foreachBatch(tick)
        .start()
    )


def start_news_poll_ingest(
    replies: DataFrame,
    seen_path: str,
    topic_path: str,
    checkpoint: str,
    first_new: Callable[[DataFrame], DataFrame],
    fields: tuple[str, ...] = ("ticker", "headline", "summary", "source", "url", "published_at", "received_at"),
    trigger: dict | None = None,
) -> StreamingQuery:
    """Publish each new article of a stream of news replies once, remembering seen URLs.

    ``first_new`` turns a batch of replies into fresh articles, one per URL
    (the first poll of each URL within the batch).  URLs published by earlier
    batches are removed with an anti join against the seen-URL table, so an
    article is published once across batches and restarts.  The batch's
    records are published before its URLs are recorded; a replay finds the
    published folder committed and only completes the record of seen URLs.
    """
    from tickstream.sinks.topic import keyed_records

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        name = query_name(spark, checkpoint)
        fresh = first_new(batch)
        seen = read_table_rows(spark, seen_path, fresh.select("url").schema)
        fresh = fresh.join(seen, "url", "left_anti").persist()
        try:
            write_batch(keyed_records(fresh, fields), topic_path, batch_id, writer=name)
            write_batch(fresh.select("url"), seen_path, batch_id, writer=name)
        finally:
            fresh.unpersist()

    return _start(replies, _writer(replies, checkpoint, trigger).foreachBatch(each_batch), checkpoint, None)


def first_captures(frames: DataFrame, seen: DataFrame, horizon: str = "10 minutes") -> DataFrame:
    """The frames whose ``frame_id`` did not come within ``horizon`` before them, in ``frames`` or in ``seen``."""
    known = seen.select("frame_id", "received_at", F.lit(0).alias("_new"))
    both = known.unionByName(frames.withColumn("_new", F.lit(1)), allowMissingColumns=True)
    before = F.lag("received_at").over(Window.partitionBy("frame_id").orderBy("received_at", "_new"))
    marked = both.withColumn("_before", before).where(F.col("_new") == 1)
    fresh = F.col("_before").isNull() | (F.col("received_at") > F.col("_before") + F.expr(f"INTERVAL {horizon}"))
    return marked.where(fresh).select(frames.columns)


def start_trade_frame_ingest(
    frames: DataFrame,
    basket: DataFrame,
    topic_path: str,
    checkpoint: str,
    horizon: str = "10 minutes",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Publish the watchlist trades of a stream of captured frames, keyed by ticker.

    A frame whose ``frame_id`` came up to ``horizon`` earlier is a repeated
    capture and dropped.  Each batch leaves the ids of the last ``horizon`` in the
    checkpoint folder for the next one, so that frames in capture order give the same
    records however the stream is cut.  Trades are kept when their symbol equals
    a basket ticker exactly, and written as key and JSON value, null fields kept.
    A batch that is repeated after a stop publishes nothing again.
    """
    from tickstream.sinks.topic import keyed_records
    from tickstream.sources.vendor import normalize_trade_frames

    seen_path = f"{checkpoint.rstrip('/')}/seen-frames"

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        name = query_name(spark, checkpoint)
        ids = batch.select("frame_id", "received_at")
        earlier = [batch_folder(seen_path, batch_id - 1, name)] if batch_id else []
        seen = read_batches(spark, seen_path, ids.schema, earlier).select(ids.columns)
        flat = normalize_trade_frames(first_captures(batch, seen, horizon), dedup=False)
        kept = filter_basket(flat.withColumn("received_at", F.unix_millis("received_at")), basket)
        records = keyed_records(kept, ("ticker", "price", "volume", "trade_timestamp", "received_at"))
        write_batch(records, topic_path, batch_id, writer=name)
        latest = seen.unionByName(ids).groupBy("frame_id").agg(F.max("received_at").alias("received_at")).persist()
        try:
            newest = latest.agg(F.max("received_at")).first()[0]
            write_batch(latest.where(F.col("received_at") >= F.lit(newest) - F.expr(f"INTERVAL {horizon}")), seen_path, batch_id, writer=name)
        finally:
            latest.unpersist()

    return _start(frames, _writer(frames, checkpoint, trigger).foreachBatch(each_batch), checkpoint, None, _catching_up(trigger))
