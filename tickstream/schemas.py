"""Fixed schemas of the feeds and stored tables.

Schemas are declared, never inferred: a feed whose payloads drift must not
change the shape of the jobs that read it.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Columns of a Kafka topic record, as the Kafka source returns them.
FEED_RECORD = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)

# JSON value of a trade record: epoch milliseconds for both times.
TRADE_VALUE = StructType(
    [
        StructField("ticker", StringType()),
        StructField("price", DoubleType()),
        StructField("volume", LongType()),
        StructField("trade_timestamp", LongType()),
        StructField("received_at", LongType()),
    ]
)

# JSON value of a news record: published_at in epoch seconds, received_at in ms.
NEWS_VALUE = StructType(
    [
        StructField("ticker", StringType()),
        StructField("headline", StringType()),
        StructField("summary", StringType()),
        StructField("source", StringType()),
        StructField("url", StringType()),
        StructField("published_at", LongType()),
        StructField("received_at", LongType()),
    ]
)

# One element of the vendor's trade frame ``data`` array.  ``v`` stays a
# double so that a fractional volume can be told apart from a whole one.
VENDOR_TRADE = StructType(
    [
        StructField("s", StringType()),
        StructField("p", DoubleType()),
        StructField("v", DoubleType()),
        StructField("t", LongType()),
        StructField("c", ArrayType(StringType())),
    ]
)

VENDOR_FRAME = StructType(
    [
        StructField("type", StringType()),
        StructField("data", ArrayType(VENDOR_TRADE)),
    ]
)

# One article of the vendor's company-news reply.
VENDOR_ARTICLE = StructType(
    [
        StructField("category", StringType()),
        StructField("datetime", LongType()),
        StructField("headline", StringType()),
        StructField("id", LongType()),
        StructField("image", StringType()),
        StructField("related", StringType()),
        StructField("source", StringType()),
        StructField("summary", StringType()),
        StructField("url", StringType()),
    ]
)

# The stored one-minute bar table, keyed by (ticker, window_start).
BAR = StructType(
    [
        StructField("ticker", StringType()),
        StructField("window_start", TimestampType()),
        StructField("window_end", TimestampType()),
        StructField("open", DoubleType()),
        StructField("high", DoubleType()),
        StructField("low", DoubleType()),
        StructField("close", DoubleType()),
        StructField("total_volume", LongType()),
        StructField("trade_count", LongType()),
        StructField("updated_at", TimestampType()),
    ]
)

BAR_KEY = ("ticker", "window_start")
BAR_COLUMNS = tuple(f.name for f in BAR.fields)

# An alert row, as both detectors append it to the alert table.
ALERT = StructType(
    [
        StructField("ticker", StringType()),
        StructField("price", DoubleType()),
        StructField("headline", StringType()),
        StructField("event_time", TimestampType()),
        StructField("alert_type", StringType()),
    ]
)

ALERT_COLUMNS = tuple(f.name for f in ALERT.fields)

# The stored alert table adds an insertion-order id.
STORED_ALERT = StructType([StructField("alert_id", LongType())] + list(ALERT.fields))

NEWS_RESPONSE = StructType(
    [
        StructField("response_id", LongType()),
        StructField("ticker", StringType()),
        StructField("requested_at", TimestampType()),
        StructField("status", IntegerType()),
        StructField("body", StringType()),
    ]
)

CAPTURED_FRAME = StructType(
    [
        StructField("frame_id", LongType()),
        StructField("received_at", TimestampType()),
        StructField("payload", StringType()),
    ]
)

WATCHLIST = StructType(
    [
        StructField("ticker", StringType()),
        StructField("slot", IntegerType()),
        StructField("company", StringType()),
    ]
)

LEXICON = StructType([StructField("word", StringType()), StructField("valence", DoubleType())])

# The full sentiment list: words with a valence, intensifiers with a step, negations with a factor.
SENTIMENT_TERMS = StructType(
    [StructField("term", StringType()), StructField("kind", StringType()), StructField("weight", DoubleType())]
)

# Alert types written by the two detectors.
NEWS_CORRELATED = "news_correlated"
STATISTICAL_ANOMALY = "statistical_anomaly"
