"""Token ids in ORC files, sorted by document.

ORC writes integers run-length encoded, keeps the range of ``doc_id`` for every
group of rows and, on request, a Bloom filter of them.  A reader opens stripes
side by side and skips those that cannot hold the documents it wants.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickstream.llm.tokens import batch_encoder

#: Writer settings: Bloom filters and row indexes on document ids, and stripes small enough to be read side by side.
ORC_OPTIONS = {
    "compression": "zstd",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.stripe.size": str(32 << 20),
}

TOKEN_FILE = "doc_id long, part int, part_start long, n_tokens long, ids array<int>"


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> None:
    """Encode ``text`` and write each document's ids and ``end_id`` to ``folder``, in ascending order of ``doc_id``.

    ``part`` numbers the files and ``part_start`` counts the ids before the
    document in its file.  Null text counts as empty; documents without an id
    come first; documents that share an id all stay.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = batch_encoder(tokenizer), TaskContext.get().partitionId(), 0
        for batch in batches:
            ids, ends = encoder.encode(batch.column(1))
            ids = np.insert(ids, ends[1:], np.uint32(end_id)).view(np.int32)
            ends = ends + np.arange(len(ends))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(np.full(batch.num_rows, part, np.int32)),
                    pa.array(ends[:-1] + before),
                    pa.array(np.diff(ends)),
                    pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids)),
                ],
                ["doc_id", "part", "part_start", "n_tokens", "ids"],
            )
            before += int(ends[-1])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, TOKEN_FILE).write.options(**ORC_OPTIONS).orc(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of ``folder`` with ``start``, the number of ids of all documents before them."""
    rows = spark.read.schema(TOKEN_FILE).orc(folder)
    # one row for each file: the window and the broadcast hold a list of files, not documents
    files = rows.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = F.sum("total").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    bases = files.select("part", F.coalesce(before, F.lit(0)).alias("base"))
    return rows.join(F.broadcast(bases), "part").select("doc_id", (F.col("base") + F.col("part_start")).alias("start"), "ids")


def token_digests(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` (of the ids as little-endian 32-bit integers)."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            ends, ids = lists.offsets.to_numpy(), lists.values.to_numpy().astype("<i4", copy=False)
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends, ends[1:], strict=False)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(np.diff(ends).astype(np.int64)), pa.array(sums, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"],
            )

    return documents.select("doc_id", "start", "ids").mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long")
