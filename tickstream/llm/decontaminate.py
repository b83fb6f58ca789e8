"""Benchmark passages in training texts, found by spaced-seed hashing.

A seed hashes the words of a window at fixed places and ignores the others, so
a passage with a few words exchanged still shares seeds with the original.
Seeds of texts and benchmark meet in a join; each hit is then verified by
comparing the words around it, place by place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.llm.words import hash_words, mix, row_blocks, text_bytes, word_starts
from tickstream.session import new_work_dir

#: A hit is real if this many places in a row have at least this share of equal words.
OVERLAP, EQUAL = 12, 0.8

#: Places of a window that count.  Whichever two of ``OVERLAP`` words in a row are exchanged, one of the masks still fits between them.
MASKS = ("111111", "111000111", "111000000111")

#: The same for benchmark items of fewer than ``OVERLAP`` words: two of 10 or 11 may be exchanged, one of 8 or 9.
SHORT_MASKS = ("11111", "110111", "11001011")

#: Benchmark items of fewer words than the first number are sought whole, down to the second.
WHOLE_WORDS, LEAST_WORDS = 8, 5

#: Bits of the filter that spares texts without any benchmark seed the join; its size is fixed.
FILTER_BITS = 24

_ITEM = "item_id long, words array<long>"
_SEED = "seed long, item_id long, place int"
_RUN = "run long, doc_id long, first int, words array<long>, seeds array<long>, places array<int>"
_FACTORS = np.random.default_rng(11).integers(1, 1 << 62, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _caseless(text: bytes | None) -> bytes:
    """UTF-8 text without regard to capitals in any script ("ß" as "ss"); bytes that are no UTF-8 stay."""
    return (text or b"").decode(errors="surrogateescape").casefold().encode(errors="surrogateescape")


def _hashed(batch: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Word hashes of a batch in blocks: first and last row, hashes, index of each row's first word."""
    texts = batch.column(1).cast(pa.large_binary())
    for first, last in row_blocks(text_bytes(texts)[1]):
        part, offsets = text_bytes(pa.array([_caseless(text.as_py()) for text in texts.slice(first, last - first)], pa.large_binary()))
        starts, bounds = word_starts(part, offsets)
        yield first, last, hash_words(part, starts), bounds


def _seeds(words: np.ndarray, mask: str) -> np.ndarray:
    """The seed of each window of ``words``."""
    places = [k for k, sign in enumerate(mask) if sign == "1"]
    count = len(words) - len(mask) + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = np.full(count, len(mask), np.uint64)
    for factor, k in zip(_FACTORS, places, strict=False):
        total += words[k : k + count] * factor
    return mix(total)


def _masks(words: int) -> tuple[str, ...]:
    """The masks for a benchmark item of so many words."""
    if words >= OVERLAP:
        return MASKS
    return SHORT_MASKS if words >= WHOLE_WORDS else ("1" * words,)


def _bits(seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two bits that a seed sets in the filter."""
    low = np.uint64((1 << FILTER_BITS) - 1)
    return (seeds & low).astype(np.int64), (seeds >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def _benchmark_items(benchmark: DataFrame) -> DataFrame:
    """The distinct texts of the benchmark as word hashes, named by their smallest ``item_id``."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, words, bounds in _hashed(batch):
                texts = [words[a:b].view(np.int64) for a, b in zip(bounds, bounds[1:], strict=False)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, last - first), pa.array(texts, pa.list_(pa.int64()))], ["item_id", "words"])

    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).mapInArrow(split, _ITEM)
    return items.where(F.size("words") >= LEAST_WORDS).groupBy("words").agg(F.min("item_id").alias("item_id")).select("item_id", "words")


def _item_seeds(items: DataFrame) -> DataFrame:
    def sow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, words in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                own = words.values.to_numpy().view(np.uint64)
                for mask in _masks(len(own)):
                    seeds = _seeds(own, mask)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(seeds.view(np.int64)), pa.array([item] * len(seeds), pa.int64()), pa.array(np.arange(len(seeds), dtype=np.int32))],
                        ["seed", "item_id", "place"],
                    )

    return items.mapInArrow(sow, _SEED)


def _seed_filter(seeds: DataFrame) -> np.ndarray:
    """A Bloom filter of the benchmark's seeds: ``2 ** FILTER_BITS`` bits, whatever the benchmark's size."""
    low, high = F.col("seed").bitwiseAND((1 << FILTER_BITS) - 1), F.shiftrightunsigned("seed", 64 - FILTER_BITS)
    bit = seeds.select(F.explode(F.array(low, high)).alias("bit")).select((F.col("bit") + 1).alias("bit"))
    parts = bit.groupBy(F.bitmap_bucket_number("bit").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    whole = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for bucket, bits in parts.collect():
        start = (bucket - 1) * len(bits)
        whole[start : start + len(bits)] = np.frombuffer(bits, np.uint8)
    return whole


def _runs(docs: DataFrame, known: np.ndarray, masks: tuple[str, ...]) -> DataFrame:
    """Stretches of the texts with seeds that the benchmark may have, and the words around them."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 40
        for batch in batches:
            for first, _, words, bounds in _hashed(batch):
                seeds, places = [], []
                ends = np.repeat(bounds[1:], np.diff(bounds))
                for mask in masks:
                    own = _seeds(words, mask)
                    one, other = _bits(own)
                    maybe = (known[one >> 3] >> (one & 7)) & (known[other >> 3] >> (other & 7)) & 1
                    at = np.flatnonzero(maybe)
                    at = at[at + len(mask) <= ends[at]]  # windows within one text
                    seeds.append(own[at])
                    places.append(at)
                seeds, places = np.concatenate(seeds), np.concatenate(places)
                if len(places) == 0:
                    continue
                order = np.argsort(places, kind="stable")
                seeds, places = seeds[order], places[order]
                rows = np.searchsorted(bounds, places, "right") - 1
                cuts = np.flatnonzero((np.diff(places) > OVERLAP) | (np.diff(rows) > 0)) + 1
                found = []
                for a, b in zip([0, *cuts], [*cuts, len(places)], strict=True):
                    row, reach = rows[a], 2 * OVERLAP
                    start, end = max(bounds[row], places[a] - reach), min(bounds[row + 1], places[b - 1] + reach)
                    found.append({
                        "run": number, "doc_id": batch.column(0)[first + int(row)].as_py(), "first": int(start - bounds[row]),
                        "words": words[start:end].view(np.int64), "seeds": seeds[a:b].view(np.int64), "places": (places[a:b] - start).astype(np.int32),
                    })
                    number += 1
                kinds = {"run": pa.int64(), "doc_id": pa.int64(), "first": pa.int32(), "words": pa.list_(pa.int64()), "seeds": pa.list_(pa.int64()), "places": pa.list_(pa.int32())}
                yield from pa.Table.from_pylist(found, pa.schema(kinds)).to_batches()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(search, _RUN)


def equal_words(text: np.ndarray, item: np.ndarray, shift: int) -> int:
    """Most equal words in ``OVERLAP`` places in a row, or in the whole item if it is shorter; 0 if too few.

    ``shift`` is the place of the item's first word in the text.
    """
    start, end = max(0, -shift), min(len(item), len(text) - shift)
    width = min(OVERLAP, len(item))
    if end - start < width:
        return 0
    same = np.concatenate([[0], np.cumsum(text[start + shift : end + shift] == item[start:end])])
    best = int((same[width:] - same[:-width]).max())
    return best if best >= EQUAL * width else 0


def benchmark_overlaps(spark: SparkSession, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a passage of a benchmark item: one row per ``doc_id`` and ``item_id``.

    ``place`` is the first word of the passage's surroundings in the text and
    ``equal`` the most equal words in a row of ``OVERLAP`` places.  Whole texts
    are searched, split at white space and without regard to capitals in any
    script.  Items with the same words count as the smallest of them; items of
    fewer than ``LEAST_WORDS`` words, and null and empty texts, match nothing.
    """
    work = new_work_dir(spark, "decontaminate")
    _benchmark_items(benchmark).write.parquet(f"{work}/items")
    items = spark.read.schema(_ITEM).parquet(f"{work}/items")
    _item_seeds(items).write.parquet(f"{work}/seeds")
    seeds = spark.read.schema(_SEED).parquet(f"{work}/seeds")
    short = [n for (n,) in items.select(F.size("words")).where(F.size("words") < OVERLAP).distinct().collect()]
    masks = tuple(dict.fromkeys([*MASKS, *(mask for n in short for mask in _masks(n))]))
    _runs(docs, _seed_filter(seeds), masks).write.parquet(f"{work}/runs")
    runs = spark.read.schema(_RUN).parquet(f"{work}/runs")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = zip(batch.column(2), batch.column(3), batch.column(4).to_pylist(), strict=True)
            equal = [equal_words(text.values.to_numpy(), item.values.to_numpy(), shift) for text, item, shift in columns]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), batch.column(5), pa.array(equal, pa.int32())], ["doc_id", "item_id", "place", "equal"])

    pairs = runs.select("run", F.explode(F.arrays_zip("seeds", "places")).alias("s")).select("run", F.col("s.seeds").alias("seed"), F.col("s.places").alias("at"))
    hits = pairs.join(seeds, "seed").select("run", "item_id", (F.col("at") - F.col("place")).alias("shift")).distinct()
    around = hits.join(runs.select("run", "doc_id", "first", "words"), "run").join(items.withColumnRenamed("words", "item"), "item_id")
    verified = around.select("doc_id", "item_id", "words", "item", "shift", "first").mapInArrow(verify, "doc_id long, item_id long, place int, equal int")
    return verified.where("equal > 0").groupBy("doc_id", "item_id").agg(F.min("place").alias("place"), F.max("equal").alias("equal"))
