"""Batch and streaming readers for the feeds and stored tables.

Every reader takes the folder that holds the tables (``root``) and reads
``<root>/<name>.parquet`` with the table's declared schema, so column types
never depend on what a file happens to contain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickstream import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read one stored table; with ``schema`` the file's own schema is not consulted."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


RECORD_ID = ("partition", "offset")


def spread(df: DataFrame, keys: tuple[str, ...] = RECORD_ID) -> DataFrame:
    """Spread a scan that arrives in fewer splits than the cluster has cores.

    JSON decoding is the costly step of every feed job.  A capture written
    as one large row group is read by one task; it is then hash-distributed
    on the record id (deterministic, so a retried task sees the same rows)
    and every core decodes a share.  Scans that already have enough splits,
    the normal case for large feeds, are left alone: no shuffle is added
    where the scan is parallel.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:  # sessions without RDD access (Spark Connect): leave the scan as it is
        return df
    if splits < cores:
        return df.repartition(cores, *keys)
    return df


def spread_stream(df: DataFrame, keys: tuple[str, ...] = RECORD_ID) -> DataFrame:
    """Hash-distribute each micro-batch of a record stream over the cluster's cores.

    A file or topic source yields one task per file or topic partition; the
    exchange lets every core decode a share of each batch.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)


def read_feed(spark: SparkSession, root: str, topic_table: str) -> DataFrame:
    """A topic captured as a table of Kafka records (key, value, partition, offset, ...)."""
    return spread(read_table(spark, root, topic_table, schemas.FEED_RECORD))


def stream_feed(
    spark: SparkSession,
    path: str | None = None,
    *,
    bootstrap_servers: str | None = None,
    topic: str | None = None,
    starting_offsets: str = "latest",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A topic as a stream of Kafka records.

    With ``bootstrap_servers`` and ``topic`` this subscribes through the Kafka
    source (which needs the Kafka connector on the classpath); otherwise it
    follows a folder (or file) of Parquet files holding the same columns.
    """
    if bootstrap_servers:
        return (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic)
            .option("startingOffsets", starting_offsets)
            .load()
        )
    reader = spark.readStream.schema(schemas.FEED_RECORD)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def stream_path(root: str, name: str) -> str:
    """Path under which the file stream source finds a table, file or folder.

    The file source needs a folder or a glob; the last character of the table
    path is written as a one-character class, which matches only that table
    whether it is a single Parquet file or a folder of them.
    """
    path = table_path(root, name)
    return f"{path[:-1]}[{path[-1]}]"


def stream_table(spark: SparkSession, root: str, name: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored table followed as a stream of its files, with a fixed schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(root, name))


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """A stored table read over JDBC, split into ``partitions`` ranges of ``column``.

    Connection settings (user, password, driver) come from the caller.  With
    a numeric or time column and its bounds, each task reads one range, so
    the scan is parallel; filters on the result are pushed into the query.
    Needs the database's JDBC driver on the classpath.
    """
    if column is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(
        url, table, column=column, lowerBound=lower, upperBound=upper, numPartitions=partitions, properties=properties
    )


def read_bars(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "minute_bars", schemas.BAR)


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "market_alerts", schemas.STORED_ALERT)


def read_watchlist(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "watchlist", schemas.WATCHLIST)


def read_lexicon(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "lexicon", schemas.LEXICON)


def read_news_responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "news_responses", schemas.NEWS_RESPONSE)


def read_vendor_frames(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "vendor_frames", schemas.CAPTURED_FRAME)
