"""Properties of the operators on generated inputs, and tolerance checks of estimates."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import duckdb_for
from tickstream.operators import audits, bars, dedup
from tickstream.plans import feeds

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 2, 13, 0, tzinfo=UTC)

trade_rows = st.lists(
    st.tuples(
        st.sampled_from(["A", "B", "C"]),
        st.one_of(st.none(), st.floats(min_value=0.01, max_value=1000, allow_nan=False)),
        st.one_of(st.none(), st.integers(min_value=0, max_value=10**12)),
        st.integers(min_value=0, max_value=600_000),
        st.integers(min_value=0, max_value=3),
    ),
    min_size=1,
    max_size=40,
)

SLOW = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _trades(spark, rows):
    data = [
        (t, p, v, T0 + dt.timedelta(milliseconds=ms), part, i) for i, (t, p, v, ms, part) in enumerate(rows)
    ]
    return spark.createDataFrame(
        data, "ticker STRING, price DOUBLE, volume BIGINT, event_time TIMESTAMP, partition INT, offset BIGINT"
    )


@SLOW
@given(rows=trade_rows)
def test_bar_laws(spark, rows):
    df = _trades(spark, rows)
    out = bars.ohlcv_bars(df).collect()
    assert sum(r["trade_count"] for r in out) == len(rows)
    assert sum(r["total_volume"] or 0 for r in out) == sum(v or 0 for _, _, v, _, _ in rows)
    for r in out:
        if r["low"] is not None:
            assert r["low"] <= r["high"]
            for x in (r["open"], r["close"]):
                assert x is None or r["low"] <= x <= r["high"]
    # the same trades, offsets included, in another order and another partitioning
    data = [tuple(r) for r in df.collect()]
    random.Random(7).shuffle(data)
    again = spark.createDataFrame(data, df.schema).repartition(3)
    assert sorted(map(tuple, bars.ohlcv_bars(again).collect())) == sorted(map(tuple, out))


@SLOW
@given(
    rows=st.lists(
        st.tuples(
            st.sampled_from(["u1", "u2", "", None, "U1", "u1/"]),
            st.sampled_from(["A", "B"]),
            st.one_of(st.none(), st.integers(min_value=0, max_value=5)),
        ),
        min_size=1,
        max_size=25,
    )
)
def test_url_dedup_is_first_arrival_and_idempotent(spark, rows):
    data = [(u, t, r, i % 2, i) for i, (u, t, r) in enumerate(rows)]
    df = spark.createDataFrame(data, "url STRING, ticker STRING, received_at BIGINT, partition INT, offset BIGINT")
    once = sorted(map(tuple, dedup.dedup_news_by_url(df).collect()))
    expected = {}
    for row in sorted(data, key=lambda x: (x[2] is None, x[2] or 0, x[3], x[4])):
        if row[0] and row[0] not in expected:
            expected[row[0]] = row
    assert once == sorted(expected.values())
    twice = sorted(map(tuple, dedup.dedup_news_by_url(dedup.dedup_news_by_url(df)).collect()))
    assert twice == once


@SLOW
@given(values=st.lists(st.integers(min_value=0, max_value=10**6), min_size=1, max_size=60))
def test_prior_max_equals_brute_force(spark, values):
    data = [(T0 + dt.timedelta(seconds=7 * i), i % 3, i, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(data, "timestamp TIMESTAMP, partition INT, offset BIGINT, v BIGINT")
    got = {r["offset"]: r["prior_max"] for r in audits.prior_max(df, "v", ranges=5).collect()}
    running = None
    for _, _, off, v in sorted(data):
        assert got[off] == running
        running = v if running is None else max(running, v)


def test_prior_max_cuts_a_feed_stamped_at_one_instant(spark):
    data = [(T0, i % 3, i, (i * 7919) % 1009) for i in range(3000)]
    df = spark.createDataFrame(data, "timestamp TIMESTAMP, partition INT, offset BIGINT, v BIGINT")
    sizes = [r["count"] for r in audits.arrival_ranges(df, ranges=8).groupBy("_range").count().collect()]
    assert len(sizes) == 8 and max(sizes) < 3 * 3000 / 8
    got = {r["offset"]: r["prior_max"] for r in audits.prior_max(df, "v", ranges=8).collect()}
    running = None
    for _, _, off, v in sorted(data):
        assert got[off] == running
        running = v if running is None else max(running, v)


def test_latency_quantiles_within_rank_tolerance(spark, sf001):
    got = {r["ticker"]: r for r in feeds.ingest_latency_quantiles(spark, sf001).collect()}
    con = duckdb_for(sf001)
    from tickstream.plans.feed_sql import TRADE_CTES

    delays = con.execute(
        f"""WITH {TRADE_CTES}
        SELECT ticker, list(received_at - trade_timestamp ORDER BY received_at - trade_timestamp) AS d
        FROM decoded_trades
        WHERE ticker IS NOT NULL AND trade_timestamp IS NOT NULL AND received_at IS NOT NULL GROUP BY ticker"""
    ).fetchall()
    assert len(got) == len(delays)
    for ticker, d in delays:
        n = len(d)
        row = got[ticker]
        assert row["n"] == n
        slack = max(1, math.floor(0.01 * n))
        for q, col in ((0.5, "p50_ms"), (0.95, "p95_ms"), (0.99, "p99_ms")):
            rank = math.ceil(q * n)
            lo, hi = max(1, rank - slack), min(n, rank + slack)
            assert d[lo - 1] <= row[col] <= d[hi - 1], (ticker, col)


def test_distinct_url_estimates(spark, sf001):
    got = {(r["source"], r["day"]): r for r in feeds.approx_distinct_urls(spark, sf001).collect()}
    exact = feeds.news(spark, sf001).where(F.col("url").isNotNull() & F.col("news_time").isNotNull())
    exact = exact.groupBy("source", F.to_date("news_time").alias("day")).agg(
        F.count(F.lit(1)).alias("records"), F.countDistinct("url").alias("n")
    )
    rows = exact.collect()
    assert len(rows) == len(got)
    for r in rows:
        g = got[(r["source"], r["day"])]
        assert g["records"] == r["records"]
        assert abs(g["distinct_urls"] - r["n"]) <= (1 if r["n"] < 20 else 0.05 * r["n"])


def test_encode_decode_round_trip_on_feed(spark, sf001):
    from tickstream.sources.decode import decode_trade_records

    encoded = feeds.encode_trade_records(spark, sf001)
    back = decode_trade_records(encoded.select(F.col("value").cast("binary").alias("value"), "partition", "offset"))
    original = feeds.trades(spark, sf001)
    cols = ["partition", "offset", "ticker", "price", "volume", "trade_timestamp", "received_at"]
    assert back.select(cols).exceptAll(original.select(cols)).count() == 0
    assert original.select(cols).exceptAll(back.select(cols)).count() == 0


def _reference_trade(text):
    """What a trade value decodes to, written out in plain Python for the comparison."""
    import json as _json

    names = ("ticker", "price", "volume", "trade_timestamp", "received_at")
    try:
        obj = _json.loads(text)
    except ValueError:
        return (None,) * 5
    if not isinstance(obj, dict):
        return (None,) * 5

    def whole(v):
        ok = isinstance(v, int) and not isinstance(v, bool) and -(2**63) <= v < 2**63
        return v if ok else None

    def number(v):
        return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None

    def text_(v):
        return v if isinstance(v, str) else None

    kinds = (text_, number, whole, whole, whole)
    return tuple(kind(obj.get(name)) for kind, name in zip(kinds, names))


json_scalars = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(min_value=-(2**64), max_value=2**64),
    st.floats(allow_nan=False, allow_infinity=False),
    st.text(max_size=5),
)


@SLOW
@given(
    objects=st.lists(
        st.one_of(
            st.fixed_dictionaries(
                {},
                optional={
                    "ticker": st.one_of(st.none(), st.text(max_size=6)),
                    "price": json_scalars,
                    "volume": json_scalars,
                    "trade_timestamp": json_scalars,
                    "received_at": json_scalars,
                    "extra": json_scalars,
                },
            ),
            st.lists(st.integers(), max_size=2),
            st.text(max_size=8),
        ),
        min_size=1,
        max_size=12,
    ),
    cut=st.integers(min_value=0, max_value=3),
)
def test_decode_matches_plain_python(spark, objects, cut):
    import json as _json

    from tickstream.sources.decode import decode_trade_records

    texts = []
    for i, o in enumerate(objects):
        t = o if isinstance(o, str) else _json.dumps(o)
        # made-up payloads for the test; every fourth one is truncated on purpose
        texts.append(t[: max(1, len(t) - cut)] if i % 4 == 3 else t)
    rows = [(t.encode("utf-8"), 0, i) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "value BINARY, partition INT, offset BIGINT")
    fields = ("ticker", "price", "volume", "trade_timestamp", "received_at")
    decoded = decode_trade_records(df).select("offset", *fields, F.unix_millis("event_time").alias("ms"))
    got = {r["offset"]: r for r in decoded.collect()}
    for i, t in enumerate(texts):
        want = _reference_trade(t)
        assert tuple(got[i][c] for c in fields) == want, t
        ts_ms = want[3]
        in_range = ts_ms is not None and -62135596800000 <= ts_ms <= 253402300799999
        assert got[i]["ms"] == (ts_ms if in_range else None), t


def test_market_hours_summary_adds_up(spark, sf001):
    summary = feeds.market_hours_summary(spark, sf001).agg(F.sum("trades"), F.sum("outside_hours")).first()
    flagged = feeds.market_hours_flag(spark, sf001).where(F.col("event_time").isNotNull())
    kept = flagged.join(
        feeds.trades(spark, sf001).where(F.col("ticker").isNotNull()).select("partition", "offset"),
        ["partition", "offset"],
    )
    assert summary[0] == kept.count()
    assert summary[1] == kept.where(~F.col("in_market_hours")).count()
