"""Documents cut into token pieces and packed into training sequences of fixed size."""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.llm.tokens import batch_encoder
from tickstream.session import new_work_dir

#: Sequences that take pieces at the same time in one task.
OPEN_BINS = 8192
#: Pieces that one task packs; each task leaves a few sequences part empty.
PIECES_PER_TASK = 200_000

_PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, keep_ids: bool = True) -> DataFrame:
    """Each document's ids and ``end_id``, cut into pieces of at most ``capacity`` ids.

    Only longer documents are cut; all pieces but the first are then full.
    Returns ``doc_id``, ``piece`` (from 0), ``start`` (the document's ids
    before the piece), ``length``, ``ids_crc32`` (of the ids as little-endian
    32-bit integers) and, with ``keep_ids``, ``ids``.  Null text counts as
    empty: one piece with ``end_id`` alone.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = batch_encoder(tokenizer)
        for batch in batches:
            ids, ends = encoder.encode(batch.column(1))
            rows, numbers, starts, lengths, sums, pieces = [], [], [], [], [], []
            for row in range(batch.num_rows):
                own = np.append(ids[ends[row] : ends[row + 1]], np.uint32(end_id)).astype("<u4", copy=False)
                bounds = [0, *range(len(own) % capacity or capacity, len(own) + 1, capacity)] if len(own) > capacity else [0, len(own)]
                for number, (first, last) in enumerate(zip(bounds, bounds[1:], strict=False)):
                    rows.append(row)
                    numbers.append(number)
                    starts.append(first)
                    lengths.append(last - first)
                    sums.append(zlib.crc32(own[first:last].tobytes()))
                    if keep_ids:
                        pieces.append(own[first:last].view(np.int32))
            columns = [
                batch.column(0).take(pa.array(rows, pa.int64())),
                pa.array(numbers, pa.int32()),
                pa.array(starts, pa.int64()),
                pa.array(lengths, pa.int64()),
                pa.array(sums, pa.int64()),
            ]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if keep_ids:
                columns.append(pa.array(pieces, pa.list_(pa.int32())))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = _PIECE + ", ids array<int>" * keep_ids
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, schema)


class BestFit:
    """Online best fit with a bounded number of open bins.

    The open bins lie in stacks by free space; bit ``n`` of one integer says
    whether some bin has ``n`` free places, so the tightest bin that takes a
    piece is the lowest set bit from its size on.  When too many bins are
    open, the fullest closes.
    """

    def __init__(self, capacity: int, open_bins: int) -> None:
        self.capacity, self.open_bins = capacity, open_bins
        self._bins: list[list[int]] = [[] for _ in range(capacity + 1)]
        self._free, self._open, self.used = 0, 0, 0

    def _take(self, free: int) -> int:
        stack = self._bins[free]
        number = stack.pop()
        if not stack:
            self._free ^= 1 << free
        self._open -= 1
        return number

    def place(self, size: int) -> tuple[int, int]:
        """The bin that takes a piece of ``size``, and the piece's offset in it."""
        fitting = self._free >> size
        if fitting:
            free = size + (fitting & -fitting).bit_length() - 1
            number = self._take(free)
        else:
            free, number = self.capacity, self.used
            self.used += 1
        left = free - size
        if left:
            self._bins[left].append(number)
            self._free |= 1 << left
            self._open += 1
            if self._open > self.open_bins:
                self._take((self._free & -self._free).bit_length() - 1)
        return number, self.capacity - free


def pack_pieces(spark: SparkSession, pieces: DataFrame, capacity: int, open_bins: int = OPEN_BINS) -> DataFrame:
    """Assign pieces (``doc_id``, ``piece``, ``length`` from 1 to ``capacity``) to sequences of at most ``capacity`` ids.

    Returns the rows with ``sequence_id`` and ``offset`` added; the pieces of
    a sequence lie gapless from offset 0.  Only these columns and the numeric
    ones beside them pass through Python: join token lists back by ``doc_id``
    and ``piece``.  Repeated rows are packed one by one; no rows give none.
    """
    path = f"{new_work_dir(spark, 'packing')}/pieces"
    pieces.write.parquet(path)
    stored = spark.read.schema(pieces.schema).parquet(path)
    tasks = max(1, math.ceil(stored.count() / PIECES_PER_TASK))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = BestFit(capacity, open_bins)
        base = TaskContext.get().partitionId() << 40
        for batch in batches:
            # the larger pieces of a batch first: the smaller ones then fill the gaps
            order = np.argsort(-batch.column("length").to_numpy(), kind="stable")
            placed = [bins.place(size) for size in batch.column("length").to_numpy()[order].tolist()]
            numbers, offsets = np.empty(len(order), np.int64), np.empty(len(order), np.int64)
            numbers[order] = [number + base for number, _ in placed]
            offsets[order] = [offset for _, offset in placed]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(numbers), pa.array(offsets)], [*batch.schema.names, "sequence_id", "offset"])

    mixed = stored.repartition(tasks, "doc_id", "piece").sortWithinPartitions(F.xxhash64("doc_id", "piece"), "doc_id", "piece")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in stored.schema)
    return mixed.mapInArrow(pack, f"{schema}, sequence_id long, offset long")


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Training sequences of whole documents: one row per piece with its ``ids``, ``sequence_id`` and ``offset``."""
    path = f"{new_work_dir(spark, 'packing')}/tokens"
    # ids may be null or repeated, so the token lists are found again by a number
    pieces = token_pieces(docs, tokenizer, capacity, end_id).withColumn("number", F.monotonically_increasing_id())
    pieces.write.parquet(path)
    pieces = spark.read.schema(pieces.schema).parquet(path)
    return pack_pieces(spark, pieces.drop("ids"), capacity).join(pieces.select("number", "ids"), "number").drop("number")
