"""tickstream: Spark jobs for a trade-and-news market monitor.

The package turns raw market feeds (Kafka-style trade and news records, captured
vendor frames and news replies) into clean records, one-minute OHLCV bars,
sentiment scores, news-correlated and statistical alerts, and notification
text. Every operator is a ``DataFrame -> DataFrame`` function that works on
batch tables and on Structured Streaming DataFrames alike; the ``streaming``
package wires them into checkpointed, replay-safe streaming jobs.
"""

__version__ = "0.1.0"
