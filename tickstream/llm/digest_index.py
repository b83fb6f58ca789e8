"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest, so new documents
meet it in a sort-merge join that leaves the index where it lies: only the
digests of the new batch are shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.session import new_work_dir

#: Buckets of an index, and so the tasks that read it: 25 billion digests give buckets of about 4 GB.
INDEX_BUCKETS = 256


def text_digests(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the SHA-256 ``digest`` of the UTF-8 text with A-Z lower-cased; null counts as empty."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.large_binary())
            sums = [hashlib.sha256((text.as_py() or b"").lower()).digest() for text in texts]  # of bytes: ASCII letters only
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sums, pa.binary())], ["doc_id", "digest"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(digest, "doc_id long, digest binary")


def open_index(spark: SparkSession, name: str, folder: str, buckets: int = INDEX_BUCKETS) -> str:
    """Register the index kept in ``folder`` as table ``name``, new or with what earlier runs left; returns the name.

    Choose ``buckets`` once, for the size that the index will reach.
    """
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} (digest BINARY, keep_id BIGINT) USING parquet "
        f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{folder}'"
    )
    return name


def add_documents(spark: SparkSession, index: str, docs: DataFrame, buckets: int = INDEX_BUCKETS) -> DataFrame:
    """Deduplicate ``docs`` (``doc_id``, ``text``) against ``index`` and add their new texts to it.

    Of equal texts, a document already in the index stays, else the largest
    ``doc_id`` of the batch.  Returns one row per document: ``doc_id``,
    ``keep_id``, ``group_size`` (equal texts in this batch), ``kept`` and
    ``text_sha256``.  A batch that is added again, say after a lost driver,
    gives the same rows and leaves the index as it is.
    """
    work = new_work_dir(spark, "digests")
    text_digests(docs).write.parquet(f"{work}/batch")
    batch = spark.read.schema("doc_id long, digest binary").parquet(f"{work}/batch")
    groups = batch.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    # written, as the optimiser would otherwise join every copy before it counts them
    groups.write.parquet(f"{work}/groups")
    groups = spark.read.schema(groups.schema).parquet(f"{work}/groups")
    fresh = groups.join(spark.table(index).hint("merge"), "digest", "left_anti")
    fresh.select("digest", "keep_id").repartition(buckets, "digest").write.insertInto(index)
    classes = groups.drop("keep_id").join(spark.table(index).hint("merge"), "digest")
    # written, as a join straight from the buckets cannot be split where one text has very many copies
    classes.write.parquet(f"{work}/classes")
    found = batch.join(spark.read.schema(classes.schema).parquet(f"{work}/classes"), "digest")
    return found.select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256")
    )
