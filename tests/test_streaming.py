"""Streaming jobs over a folder that receives one file per micro-batch."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

from pyspark.sql import functions as F

from tickstream import schemas
from tickstream.sinks.tables import batch_folder, read_batches, read_table_rows, write_batch
from tickstream.sources.tables import stream_table
from tickstream.streaming import jobs

UTC = dt.timezone.utc


def _records(spark, values, first_offset):
    rows = [
        (b"A", None if v is None else json.dumps(v).encode(), "topic", 0, first_offset + i,
         dt.datetime(2026, 3, 2, tzinfo=UTC), 0)
        for i, v in enumerate(values)
    ]
    return spark.createDataFrame(rows, schemas.FEED_RECORD)


def _stream(spark, folder):
    return spark.readStream.schema(schemas.FEED_RECORD).parquet(folder)


def _run(query):
    query.awaitTermination()
    return query


def test_url_dedup_survives_restart(spark):
    # made-up articles and URLs for the test
    work = tempfile.mkdtemp(prefix="urls-")
    topic = f"{work}/topic"

    def article(url, ticker):
        return {"ticker": ticker, "url": url, "published_at": 1772458800}

    out = f"{work}/out"
    first = [article("u1", "A"), article("u2", "A"), article("u1", "B"), article("", "A"), article(None, "A")]
    _records(spark, first, 0).coalesce(1).write.mode("append").parquet(topic)
    stream = jobs.url_dedup_stream(_stream(spark, topic)).select("url", "offset", "ticker")
    _run(jobs.start_append(stream, out, f"{work}/ck"))
    _records(spark, [article("u1", "C"), article("u3", "C")], 10).coalesce(1).write.mode("append").parquet(topic)
    stream = jobs.url_dedup_stream(_stream(spark, topic)).select("url", "offset", "ticker")
    _run(jobs.start_append(stream, out, f"{work}/ck"))
    rows = spark.read.parquet(out).collect()
    assert sorted(r["url"] for r in rows) == ["u1", "u2", "u3"]
    u1 = [r for r in rows if r["url"] == "u1"][0]
    assert (u1["offset"], u1["ticker"]) in ((0, "A"), (2, "B"))


def test_append_table_skips_committed_and_empty_batches(spark):
    work = tempfile.mkdtemp(prefix="append-")
    df = spark.createDataFrame([("A", 1.0)], "ticker STRING, price DOUBLE")
    assert write_batch(df, f"{work}/t", 0) is True
    assert write_batch(df, f"{work}/t", 0) is False
    assert write_batch(df.limit(0), f"{work}/t", 1, skip_empty=True) is False
    assert read_table_rows(spark, f"{work}/t", df.schema).count() == 1


def test_scheduled_check_alerts_each_bar_once(spark):
    from tickstream.streaming.jobs import anomaly_tick

    work = tempfile.mkdtemp(prefix="tick-")
    start = dt.datetime(2026, 3, 2, 10, 0, tzinfo=UTC)
    closes = [101, 99, 101, 99, 100, 103]
    rows = [
        ("A", start + dt.timedelta(minutes=i), start + dt.timedelta(minutes=i + 1), 100.0, 101.0, 99.0, float(c), 1, 1, start)
        for i, c in enumerate(closes)
    ]
    bars_df = spark.createDataFrame(rows, schemas.BAR)
    first = anomaly_tick(bars_df, "2026-03-02T10:06:00", f"{work}/alerts", 0).count()
    second = anomaly_tick(bars_df, "2026-03-02T10:07:00", f"{work}/alerts", 1).count()
    assert (first, second) == (1, 0)
    assert spark.read.parquet(f"{work}/alerts").count() == 1


def test_command_line_runs_a_job_once(spark, sf0001):
    import os

    from tickstream.cli import run

    work = tempfile.mkdtemp(prefix="cli-")
    topic = f"{work}/trades"
    spark.read.parquet(os.path.join(sf0001, "trade_feed.parquet")).write.parquet(topic)
    run(["bars", "--trades-folder", topic, "--bars", f"{work}/bars", "--checkpoint", f"{work}/ck", "--once"], spark)
    rows = read_batches(spark, f"{work}/bars/log", schemas.BAR).count()
    from tickstream.plans.bars import ohlcv_minute_bars

    assert rows == ohlcv_minute_bars(spark, sf0001).count()


def test_quarantine_writes_clean_and_held_tables(spark, sf001):
    from tickstream.plans import feeds

    work = tempfile.mkdtemp(prefix="quarantine-")
    judged = feeds.trade_record_quarantine(spark, sf001, f"{work}/clean", f"{work}/held")
    valid = judged.where("valid").count()
    clean = spark.read.parquet(f"{work}/clean")
    held = spark.read.parquet(f"{work}/held")
    assert clean.count() == valid and held.count() == judged.count() - valid
    assert clean.where(F.col("ticker").isNull() | F.col("price").isNull()).count() == 0
    raw = spark.read.parquet(f"{sf001}/trade_feed.parquet").select("partition", "offset", "value")
    assert held.select("partition", "offset", "value").exceptAll(raw).count() == 0


def test_anomaly_alerts_append_once_per_evaluation(spark, sf001):
    from tickstream.plans import bars

    path = tempfile.mkdtemp(prefix="alerts-") + "/alerts"
    first = bars.anomaly_alerts_at(spark, sf001, alerts_path=path).count()
    bars.anomaly_alerts_at(spark, sf001, alerts_path=path)
    assert spark.read.parquet(path).count() == first


def test_url_dedup_with_horizon_forgets_old_urls(spark):
    # made-up articles and URLs for the test
    work = tempfile.mkdtemp(prefix="horizon-")
    topic = f"{work}/topic"
    base = 1_772_458_800

    def article(url, minutes):
        return {"ticker": "A", "url": url, "published_at": base + 60 * minutes}

    def run():
        stream = jobs.url_dedup_stream(_stream(spark, topic), horizon="10 minutes").select("url", "offset")
        _run(jobs.start_append(stream, f"{work}/out", f"{work}/ck"))

    batches = [
        [article("u1", 0), article("u1", 1), article("u2", 0)],
        [article("u3", 300), article("u2", 300)],
        [article("u4", 301)],
        # hours later u1 and u2 have left the state (evicted once the watermark passed them)
        [article("u1", 302), article("u2", 302), article("u3", 302)],
    ]
    for i, rows in enumerate(batches):
        _records(spark, rows, 10 * i).coalesce(1).write.mode("append").parquet(topic)
        run()
    got = sorted(r["url"] for r in spark.read.parquet(f"{work}/out").collect())
    # u2 inside the horizon of batch 0's copy is dropped in batch 1; u3 is still in state in batch 3
    assert got == ["u1", "u1", "u2", "u2", "u3", "u4"]


def test_command_line_sentiment_with_either_scorer(spark, sf0001):
    import os

    from tickstream.cli import run

    work = tempfile.mkdtemp(prefix="cli-sentiment-")
    topic = f"{work}/news"
    spark.read.parquet(os.path.join(sf0001, "news_feed.parquet")).write.parquet(topic)
    lexicon = os.path.join(sf0001, "lexicon.parquet")
    for scorer in ("rules", "lexicon"):
        out = f"{work}/scored-{scorer}"
        run(
            ["sentiment", "--news-folder", topic, "--lexicon", lexicon, "--scorer", scorer,
             "--scored", out, "--checkpoint", f"{work}/ck-{scorer}", "--once"],
            spark,
        )
        scored = spark.read.parquet(out)
        assert scored.count() == spark.read.parquet(topic).count()
        assert scored.where("sentiment_score <= -1 OR sentiment_score >= 1").count() == 0


def test_scheduled_check_ticks_and_stops(spark, sf0001):
    import time

    from tickstream.sources.tables import read_bars
    from tickstream.streaming.jobs import start_periodic_anomaly_check

    work = tempfile.mkdtemp(prefix="ticks-")
    query = start_periodic_anomaly_check(
        spark, lambda: read_bars(spark, sf0001), f"{work}/alerts", f"{work}/ck", every="1 second"
    )
    try:
        deadline = time.time() + 60
        while len(query.recentProgress) < 2 and time.time() < deadline:
            time.sleep(0.5)
        assert query.exception() is None
        assert len(query.recentProgress) >= 2
    finally:
        query.stop()


def test_command_line_alert_feed(spark, sf0001):
    import os

    from tickstream.cli import run

    work = tempfile.mkdtemp(prefix="cli-alerts-")
    table = f"{work}/alerts"
    spark.read.parquet(os.path.join(sf0001, "market_alerts.parquet")).write.parquet(table)
    run(["alerts", "--alert-table", table, "--delivered", f"{work}/sent", "--start-after", "5",
         "--checkpoint", f"{work}/ck", "--once"], spark)
    sent = spark.read.parquet(f"{work}/sent")
    assert sent.count() == spark.read.parquet(table).where("alert_id > 5").count()


def test_command_line_anomaly_checker_runs_once(spark, sf0001):
    import os

    from tickstream.cli import run

    work = tempfile.mkdtemp(prefix="cli-anomalies-")
    now = dt.datetime.now(UTC).replace(second=0, microsecond=0)
    # made-up bars up to the present minute: small moves, then a jump
    rows = [
        ("A", now - dt.timedelta(minutes=k + 1), now - dt.timedelta(minutes=k), 100.0, 109.0, 99.0, 108.0 if k == 1 else 100.0 + k % 2, 1, 1, now)
        for k in range(1, 20)
    ]
    spark.createDataFrame(rows, schemas.BAR).write.parquet(f"{work}/base")
    found = run(
        ["anomalies", "--bars", f"{work}/bars", "--base", f"{work}/base", "--alerts", f"{work}/alerts", "--checkpoint", f"{work}/ck", "--once"],
        spark,
    )
    assert [r["ticker"] for r in found.collect()] == ["A"]
    assert os.path.isdir(f"{work}/alerts")


def test_state_rows_are_counted_on_request_only(spark, sf0001):
    def held() -> int:
        work = tempfile.mkdtemp(prefix="state-rows-")
        stream = jobs.minute_bar_stream(stream_table(spark, sf0001, "trade_feed", schemas.FEED_RECORD))
        query = jobs.start_append(stream, f"{work}/bars", f"{work}/checkpoint")
        query.awaitTermination()
        return sum(int(o["numRowsTotal"]) for o in query.recentProgress[-1]["stateOperators"])

    assert held() <= 0
    with jobs.counted_state(spark):
        assert held() > 0


def test_two_queries_write_one_table_and_half_written_batches_stay_hidden(spark):
    work = tempfile.mkdtemp(prefix="writers-")
    df = spark.createDataFrame([("A", 1.0)], "ticker STRING, price DOUBLE")
    assert write_batch(df, f"{work}/t", 0, writer="one") and write_batch(df, f"{work}/t", 0, writer="two")
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(batch_folder(f"{work}/t", 1, "one"))
    assert read_table_rows(spark, f"{work}/t", df.schema).count() == 2
    assert write_batch(df, f"{work}/t", 1, writer="one")
    assert read_table_rows(spark, f"{work}/t", df.schema).count() == 3


def test_half_written_tick_is_repeated_whole(spark):
    work = tempfile.mkdtemp(prefix="half-tick-")
    start = dt.datetime(2026, 3, 2, 10, 0, tzinfo=UTC)
    rows = [
        (ticker, start + dt.timedelta(minutes=i), start + dt.timedelta(minutes=i + 1), 100.0, 101.0, 99.0, float(c), 1, 1, start)
        for ticker in "AB" for i, c in enumerate([101, 99, 101, 99, 100, 103])
    ]
    bars_df = spark.createDataFrame(rows, schemas.BAR)
    whole = jobs.anomaly_tick(bars_df, "2026-03-02T10:06:00", f"{work}/other", 0)
    half = whole.where("ticker = 'A'").write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    half.parquet(batch_folder(f"{work}/alerts", 0))
    again = jobs.anomaly_tick(bars_df, "2026-03-02T10:06:00", f"{work}/alerts", 0)
    assert sorted(r["ticker"] for r in again.collect()) == ["A", "B"]


def test_both_detectors_feed_one_table_and_every_alert_arrives(spark, sf0001, monkeypatch):
    import os

    from tickstream import cli
    from tickstream.streaming import jobs as live

    work = tempfile.mkdtemp(prefix="monitor-")
    for name in ("trade_feed", "news_feed"):
        spark.read.parquet(os.path.join(sf0001, f"{name}.parquet")).write.parquet(f"{work}/{name}")
    table = f"{work}/alerts"
    cli.run(["correlate", "--trades-folder", f"{work}/trade_feed", "--news-folder", f"{work}/news_feed", "--alerts", table,
             "--checkpoint", f"{work}/ck-join", "--once"], spark)
    bars_df = spark.read.parquet(os.path.join(sf0001, "minute_bars.parquet"))
    as_of = bars_df.where("abs(close - open) > 0").agg(F.max("window_end")).first()[0]
    for minutes in range(0, 60, 10):
        live.anomaly_tick(bars_df, as_of - dt.timedelta(minutes=minutes), table, minutes, writer="checker")
    stored = read_table_rows(spark, table, schemas.STORED_ALERT)
    ids = sorted(r["alert_id"] for r in stored.select("alert_id").collect())
    assert len(set(ids)) == len(ids) > 0
    feed = ["alerts", "--alert-table", table, "--delivered", f"{work}/sent", "--checkpoint", f"{work}/ck-feed", "--once"]
    sent, write = [], live.write_batch

    def deliver(rows, sender):
        sent.append(sorted(r["alert_id"] for r in rows.collect()))

    def stop(*args, **kwargs):
        raise RuntimeError("stopped between sending and recording")

    monkeypatch.setattr(live, "deliver", deliver)
    monkeypatch.setattr(live, "write_batch", stop)
    try:
        cli.run(feed, spark)
    except Exception as error:
        assert "stopped between" in str(error)
    monkeypatch.setattr(live, "write_batch", write)
    cli.run(feed, spark)
    cli.run(feed, spark)
    assert sent == [ids, ids]


def test_join_forgets_news_beyond_the_look_back(spark):
    # made-up trades and articles, hours apart
    work, base = tempfile.mkdtemp(prefix="news-state-"), 1_772_458_800
    for k, hours in enumerate((0, 5, 10, 10)):
        at = base + 3600 * hours + k
        trade = {"ticker": "A", "price": 1.0, "volume": 1, "trade_timestamp": at * 1000, "received_at": 0}
        _records(spark, [trade], k).coalesce(1).write.mode("append").parquet(f"{work}/trades")
        article = {"ticker": "A", "headline": f"h{hours}", "url": f"u{k}", "published_at": at - 60}
        _records(spark, [article], k).coalesce(1).write.mode("append").parquet(f"{work}/news")
        stream = jobs.news_alert_stream(_stream(spark, f"{work}/trades"), _stream(spark, f"{work}/news"))
        _run(jobs.start_append(stream, f"{work}/alerts", f"{work}/ck"))
    state = spark.read.format("statestore").option("joinSide", "right").load(f"{work}/ck")
    held = {r[0] for r in state.select("value.n_headline").distinct().collect()}
    assert held == {"h10"}
    assert read_table_rows(spark, f"{work}/alerts", schemas.ALERT).count() == 6


def test_join_state_holds_bundles_of_trades(spark):
    # made-up trades of one ticker, one a second, and an article before them; one trade is an hour behind
    work, base = tempfile.mkdtemp(prefix="bundles-"), 1_772_458_800
    times = [base + k for k in range(600)]
    times.insert(300, base - 3600)
    trades = [{"ticker": "A", "price": float(k), "volume": 1, "trade_timestamp": t * 1000, "received_at": 0} for k, t in enumerate(times)]
    _records(spark, trades, 0).coalesce(1).write.parquet(f"{work}/trades")
    article = {"ticker": "A", "headline": "h", "url": "u", "published_at": base + 100}
    _records(spark, [article], 0).coalesce(1).write.parquet(f"{work}/news")
    stream = jobs.news_alert_stream(_stream(spark, f"{work}/trades"), _stream(spark, f"{work}/news"))
    _run(jobs.start_append(stream, f"{work}/alerts", f"{work}/ck"))
    held = spark.read.format("statestore").option("joinSide", "left").load(f"{work}/ck").select("value.trades")
    assert sorted(r[0] for r in held.select(F.size("trades")).collect()) == [1, 300, 300]
    alerts = read_table_rows(spark, f"{work}/alerts", schemas.ALERT)
    assert sorted(r["price"] for r in alerts.collect()) == [float(k) for k, t in enumerate(times) if t >= base + 100]
