"""Hand-made cases for the operators: boundaries, nulls, odd records."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from tickstream.functions.text import alert_message, anomaly_headline, article_text, python_fixed2, python_utc_text
from tickstream.functions.time import in_market_hours
from tickstream.functions.math import pct_move
from tickstream.operators import  bars, dedup
from tickstream.sources.decode import decode_news_records, decode_trade_records

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def feed(spark, values: list[str | None]):
    rows = [
        (None if v is None else v.encode("utf-8"), i % 2, i, dt.datetime(2026, 3, 2, tzinfo=UTC) + dt.timedelta(seconds=i))
        for i, v in enumerate(values)
    ]
    return spark.createDataFrame(rows, "value BINARY, partition INT, offset BIGINT, timestamp TIMESTAMP")


# --- decoding -------------------------------------------------------------


def test_decode_malformed_and_mistyped(spark):
    # made-up records for the test, some deliberately broken (not JSON, an array, mistyped fields)
    values = [
        '{"ticker": "AAA", "price": 1.5, "volume": 10, "trade_timestamp": 1772458800000, "received_at": 1}',
        "not json at all",
        '{"ticker": "AAA", "price": 1.5, "volume": 1.5, "trade_timestamp": 1, "received_at": 2}',
        '{"ticker": "AAA", "price": "1.5", "volume": "3", "trade_timestamp": 1, "received_at": 2}',
        '[{"ticker": "AAA"}]',
        None,
        '{"ticker": " aa ", "volume": 3000000000}',
    ]
    out = {r["offset"]: r for r in decode_trade_records(feed(spark, values)).collect()}
    assert out[0]["event_time"] == dt.datetime(2026, 3, 2, 13, 40)
    for off in (1, 4, 5):
        assert all(out[off][f] is None for f in ("ticker", "price", "volume", "trade_timestamp", "received_at"))
    assert out[2]["volume"] is None and out[2]["price"] == 1.5 and out[2]["received_at"] == 2
    assert out[3]["price"] is None and out[3]["volume"] is None and out[3]["ticker"] == "AAA"
    assert out[6]["ticker"] == " aa " and out[6]["volume"] == 3_000_000_000 and out[6]["event_time"] is None


def test_decode_news_unicode_escapes(spark):
    # made-up headlines for the test, the same text escaped and raw
    values = ['{"headline": "caf\\u00e9 \\u2014 x", "published_at": 0}', '{"headline": "café — x"}']
    out = decode_news_records(feed(spark, values)).orderBy("offset").collect()
    assert out[0]["headline"] == out[1]["headline"] == "café — x"
    assert out[0]["news_time"] == dt.datetime(1970, 1, 1)


# --- filters and scalar functions ----------------------------------------


def test_market_hours_boundaries(spark):
    cases = [
        ("2024-01-02T13:29:59", False),
        ("2024-01-02T13:30:00", True),
        ("2024-01-02T20:00:00", True),
        ("2024-01-02T20:00:00.001", False),
        ("2024-01-06T15:00:00", False),
    ]
    df = spark.createDataFrame([(ts(t),) for t, _ in cases] + [(None,)], "t TIMESTAMP")
    got = [r[0] for r in df.select(in_market_hours("t")).collect()]
    assert got == [want for _, want in cases] + [None]


def test_number_and_time_text(spark):
    df = spark.createDataFrame(
        [(2.675, ts("2026-03-02T13:40:00")), (0.125, ts("2026-03-02T13:40:00.000120")), (None, ts("1999-12-31T23:59:59"))],
        "x DOUBLE, t TIMESTAMP",
    )
    got = df.select(python_fixed2("x").alias("p"), python_utc_text("t").alias("e")).collect()
    assert [r["p"] for r in got] == ["2.67", "0.12", "None"]
    assert [r["e"] for r in got] == [
        "2026-03-02 13:40:00+00:00",
        "2026-03-02 13:40:00.000120+00:00",
        "1999-12-31 23:59:59+00:00",
    ]


def test_alert_message_and_headline(spark):
    # a made-up alert for the test
    df = spark.createDataFrame(
        [("NVDA", 101.5, 'Chip "boom"', ts("2026-03-02T14:00:00"), -1.005, 2.675)],
        "ticker STRING, price DOUBLE, headline STRING, event_time TIMESTAMP, m DOUBLE, z DOUBLE",
    )
    row = df.select(
        alert_message("ticker", "price", "headline", "event_time").alias("msg"), anomaly_headline("m", "z").alias("h")
    ).first()
    assert row["msg"] == '\U0001F6A8 NVDA @ $101.50 - possible news-driven move: "Chip "boom"" (2026-03-02 14:00:00+00:00)'
    assert row["h"] == f"Statistical anomaly: {-1.005:.2f}% move (z-score {2.675:.2f})"


def test_article_text_and_pct_move(spark):
    df = spark.createDataFrame([(None, None, 0.0, 1.0), ("H", None, 2.0, 3.0)], "h STRING, s STRING, o DOUBLE, c DOUBLE")
    got = df.select(article_text("h", "s").alias("t"), pct_move("o", "c").alias("m")).collect()
    assert got[0]["t"] == ". " and got[0]["m"] is None
    assert got[1]["t"] == "H. " and got[1]["m"] == 50.0


# --- dedup ----------------------------------------------------------------


def _news(spark, rows):
    return spark.createDataFrame(rows, "url STRING, ticker STRING, received_at BIGINT, partition INT, offset BIGINT")


def test_dedup_by_url_cases(spark):
    # made-up URLs for the test
    one = _news(spark, [("https://e.com/1", "A", 1, 0, 0)])
    assert dedup.dedup_news_by_url(one).count() == 1
    twice = _news(spark, [("https://e.com/1", "A", 1, 0, 0), ("https://e.com/1", "A", 2, 0, 1)])
    assert dedup.dedup_news_by_url(twice).count() == 1
    empty = _news(spark, [(None, "A", 1, 0, 0), ("", "A", 2, 0, 1)])
    assert dedup.dedup_news_by_url(empty).count() == 0
    two_tickers = _news(spark, [("u", "B", 5, 0, 3), ("u", "A", 4, 1, 9), ("u", "C", None, 0, 0)])
    kept = dedup.dedup_news_by_url(two_tickers).collect()
    assert [(r["ticker"], r["offset"]) for r in kept] == [("A", 9)]
    again = dedup.dedup_news_by_url(dedup.dedup_news_by_url(two_tickers)).collect()
    assert again == kept


def test_dedup_by_ticker_url_keeps_each_ticker(spark):
    rows = _news(spark, [("u", "B", 5, 0, 3), ("u", "A", 4, 1, 9), ("u", "A", 7, 0, 1), ("u", None, 1, 0, 2)])
    kept = sorted((r["ticker"], r["offset"]) for r in dedup.dedup_news_by_ticker_url(rows).collect())
    assert kept == [("A", 9), ("B", 3)]


def test_retried_records_name_the_first(spark):
    t0 = dt.datetime(2026, 3, 2, tzinfo=UTC)
    rows = [
        (b"x", 1, 5, t0 + dt.timedelta(seconds=2)),
        (b"x", 0, 7, t0 + dt.timedelta(seconds=1)),
        (b"x", 2, 1, t0 + dt.timedelta(seconds=1)),
        (b"y", 0, 8, t0),
        (None, 0, 9, t0),
        (None, 0, 10, t0),
    ]
    df = spark.createDataFrame(rows, "value BINARY, partition INT, offset BIGINT, timestamp TIMESTAMP")
    got = sorted(tuple(r) for r in dedup.retried_records(df).collect())
    assert got == [(1, 5, 0, 7), (2, 1, 0, 7)]
    firsts = sorted((r["partition"], r["offset"]) for r in dedup.dedup_records_by_value(df).collect())
    assert firsts == [(0, 7), (0, 8)]


# --- bars -----------------------------------------------------------------


def _trades(spark, rows):
    return spark.createDataFrame(
        rows, "ticker STRING, price DOUBLE, volume BIGINT, event_time TIMESTAMP, partition INT, offset BIGINT"
    )


def test_bars_open_close_follow_event_time_then_offset(spark):
    rows = [
        ("A", 2.0, 1, ts("2026-03-02T13:00:30"), 0, 5),
        ("A", 1.0, None, ts("2026-03-02T13:00:10"), 0, 9),
        ("A", None, 4, ts("2026-03-02T13:00:10"), 0, 8),
        ("A", 9.0, 2, ts("2026-03-02T13:00:30"), 1, 1),
        ("A", 7.0, 3, None, 0, 1),
        (None, 7.0, 3, ts("2026-03-02T13:00:30"), 0, 2),
    ]
    out = bars.ohlcv_bars(_trades(spark, rows)).collect()
    assert len(out) == 1
    b = out[0]
    assert b["open"] is None  # the first trade's price is null and is kept
    assert (b["high"], b["low"], b["close"], b["total_volume"], b["trade_count"]) == (9.0, 1.0, 9.0, 7, 4)
    assert b["window_start"] == dt.datetime(2026, 3, 2, 13, 0) and b["window_end"] == dt.datetime(2026, 3, 2, 13, 1)


def test_five_minute_bars_use_struct_rank_free_width(spark):
    rows = [("A", float(i), 1, ts("2026-03-02T13:00:00") + dt.timedelta(seconds=50 * i), 0, i) for i in range(8)]
    out = bars.ohlcv_bars(_trades(spark, rows), "5 minutes", 300).orderBy("window_start").collect()
    assert [(r["open"], r["close"], r["trade_count"]) for r in out] == [(0.0, 5.0, 6), (6.0, 7.0, 2)]
    wide = bars.ohlcv_bars(_trades(spark, rows), "30 minutes", 1800).collect()
    assert [(r["open"], r["close"], r["trade_count"]) for r in wide] == [(0.0, 7.0, 8)]


# --- anomalies -------------------------------------------------------------


ANOMALY_CASES = [
    ([101, 99, 101, 99, 100, 103], "10:05", 3.0, True),
    ([101, 99, 101, 99, 100, 97], "10:05", -3.0, True),
    ([101, 99, 101, 99, 100, 102], "10:05", 2.0, False),
    ([100, 100, 100, 105], "10:05", None, False),
    ([101, 105], "10:05", None, False),
    ([100, 100, 100, 100, 105], "10:04", 1.7889, False),
    ([100, 100, 100, 100, 100, 105], "10:04", 2.0412, True),
]


# --- correlation -----------------------------------------------------------


# --- alerts ----------------------------------------------------------------


# --- sentiment ---------------------------------------------------------------


SIGN_CASES = [
    ("Company beats earnings, investors love the results", 1),
    ("Company posts terrible losses, investors are furious", -1),
    ("Company realeases quarterly report", 0),
]


# --- vendor payloads -------------------------------------------------------


# --- rule-based sentiment ----------------------------------------------------


def test_payload_delivery_logs_failures(spark, sf0001, tmp_path):
    from tickstream.plans import alerts as alert_jobs

    sent = tmp_path / "sent"
    sent.mkdir()

    def sender(payload):
        # writes each payload to a file; every third one fails on purpose
        text = json.loads(payload)["text"]
        if hash(text) % 3 == 0:
            raise RuntimeError("webhook down")
        (sent / f"{abs(hash(text))}.txt").write_text(text)

    payloads = alert_jobs.notification_payloads(spark, sf0001, sender=sender)
    assert payloads.count() > 0
    assert 0 < len(list(sent.iterdir())) <= payloads.count()


def test_market_hours_in_exchange_zone_follows_daylight_saving(spark):
    # 14:00 UTC is 09:00 in New York in winter (closed) and 10:00 in summer (open)
    df = spark.createDataFrame([(ts("2026-01-06T14:00:00"),), (ts("2026-07-07T14:00:00"),)], "t TIMESTAMP")
    got = [r[0] for r in df.select(in_market_hours("t", "09:30:00", "16:00:00", zone="America/New_York")).collect()]
    assert got == [False, True]


def test_quarantine_reasons(spark):
    from tickstream.operators.audits import quarantine_reason
    from tickstream.sources.decode import TRADE_FIELDS

    # made-up records for the test, some deliberately broken
    values = [
        None,
        "[1, 2]",
        '{"ticker": "A", "pri',
        '{"ticker": "A", "price": 1.0, "volume": 2.5, "trade_timestamp": 1, "received_at": 2}',
        '{"ticker": "A", "price": 1.0, "volume": 2, "trade_timestamp": 1, "received_at": 2}',
        "{}",
    ]
    decoded = decode_trade_records(feed(spark, values), keep=("offset", "value"))
    reason = quarantine_reason(F.col("value"), [F.col(c) for c in TRADE_FIELDS])
    got = [r[0] for r in decoded.orderBy("offset").select(reason).collect()]
    assert got == ["null_value", "unparseable", "unparseable", "null_field", None, "null_field"]


def test_decoding_is_strict_about_json(spark):
    from tickstream.operators.audits import quarantine_reason
    from tickstream.sources.decode import decode_trade_records

    good = {"ticker": "A", "price": 1.5, "volume": 3, "trade_timestamp": 1, "received_at": 2}
    cases = [
        (json.dumps(good), ("A", 1.5, 3), True),
        ("{'ticker':'A'}", (None, None, None), False),
        ('{"ticker":"A"} trailing', (None, None, None), False),
        ('{"ticker":"A"},{"ticker":"B"}', (None, None, None), False),
        ('{"ticker":"A","price":NaN}', (None, None, None), False),
        ('{"ticker":"A","price":"NaN","volume":2}', ("A", None, 2), True),
        ('{"ticker":12,"price":2}', (None, 2.0, None), True),
        ('{"ticker":{"a":1},"price":2}', (None, 2.0, None), True),
        ("[1]", (None, None, None), False),
        ("[]", (None, None, None), False),
        ("5", (None, None, None), False),
        ("null", (None, None, None), False),
        ("{}", (None, None, None), True),
        (None, (None, None, None), False),
    ]
    records = spark.createDataFrame([(0, k, v) for k, (v, _, _) in enumerate(cases)], "partition INT, offset LONG, value STRING")
    decoded = decode_trade_records(records, keep=("offset", "value"))
    reason = quarantine_reason(F.col("value"), [F.col(c) for c in ("ticker", "price", "volume", "trade_timestamp", "received_at")])
    got = {r["offset"]: r for r in decoded.withColumn("reason", reason).collect()}
    assert len(got) == len(cases)
    for k, (value, fields, is_object) in enumerate(cases):
        assert (got[k]["ticker"], got[k]["price"], got[k]["volume"]) == fields, value
        assert (got[k]["reason"] in ("unparseable", "tombstone", "null_value")) != is_object, (value, got[k]["reason"])
