"""Near-duplicate documents by b-bit MinHash.

Every text becomes a MinHash signature.  Bands of the signature propose
candidates; the low bits of the minima, packed into a few integers, estimate
their similarity by counting bits; what passes is confirmed on the full
shingle sets.  Texts with equal sets count as one text throughout.

A group of similar texts is not compared pair by pair.  Each text first meets
only the smallest and the largest text in each of its bands: these differ from band
to band, so a group hangs together even if some of them are like few others.
Texts found to hang together are then one component.  Only pairs across components
are still compared, so every link that can join two components is looked at.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache, reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.llm.components import connected_components
from tickstream.llm.words import hash_words, lower_ascii, row_blocks, shingle_hashes, text_bytes, word_starts
from tickstream.session import new_work_dir

#: Minima that form one band.
BAND_ROWS = 6
#: Hashes in the packed signature, those of them for a first look, and the low bits kept of each.
PACKED_HASHES, FIRST_HASHES, PACKED_BITS = 4096, 1024, 2
#: Chance that two texts just at the threshold share no band.
MISS = 1e-5
#: Standard deviations below the threshold at which an estimate still counts as a candidate.
SLACK = 4.5

_SIGNATURE = "doc_id long, n_shingles long, set_key binary, bands array<long>"
_PACKED = "node long, n long, p array<long>"


def band_count(percent: int) -> int:
    """Bands needed so that a pair at ``percent`` similarity is missed with probability ``MISS`` at most."""
    return math.ceil(math.log(MISS) / math.log(1 - (percent / 100) ** BAND_ROWS))


def _factors(count: int, seed: int) -> np.ndarray:
    """Odd multipliers, each of which orders the shingle hashes anew."""
    return np.random.default_rng(seed).integers(1, 1 << 63, (count, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _minima(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    low = np.full(len(factors), np.iinfo(np.uint64).max)
    for first in range(0, len(shingles), 512):
        np.minimum(low, (factors * shingles[first : first + 512]).min(axis=1), out=low)
    return low


def _shingled(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    """The ids and shingle sets of the texts, in blocks of bounded size."""
    for batch in batches:
        data, offsets = text_bytes(batch.column(1))
        for first, last in row_blocks(offsets):
            part = lower_ascii(data[offsets[first] : offsets[last]])
            starts, bounds = word_starts(part, offsets[first : last + 1] - offsets[first])
            hashed = hash_words(part, starts)
            sets = [shingle_hashes(hashed[a:b], words) for a, b in zip(bounds, bounds[1:], strict=False)]
            yield batch.column(0).slice(first, last - first), sets


def signatures(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Shingle count, set digest and band hashes of each text."""
    bands = band_count(percent)
    factors, weights = _factors(bands * BAND_ROWS, 7), _factors(BAND_ROWS, 8).ravel()
    numbers = np.arange(bands, dtype=np.uint64) * weights[0]

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sets in _shingled(batches, words):
            keys = [blake2b(own.tobytes(), digest_size=16).digest() for own in sets]
            hashes = [
                ((_minima(own, factors).reshape(bands, BAND_ROWS) >> np.uint64(7)) * weights).sum(axis=1, dtype=np.uint64) + numbers if len(own) else own
                for own in sets
            ]
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(map(len, sets), pa.int64()), pa.array(keys, pa.binary()), pa.array([h.view(np.int64) for h in hashes], pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_key", "bands"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(sign, _SIGNATURE)


def packed_minima(texts: DataFrame, words: int) -> DataFrame:
    """Set size ``n`` and packed signature ``p`` of each text: the low bits of its minima, one bit of 64 minima to an integer."""
    factors, places = _factors(PACKED_HASHES, 9), (np.arange(PACKED_HASHES) % 64).astype(np.uint64)

    def pack(own: np.ndarray) -> np.ndarray:
        low = _minima(own, factors) >> np.uint64(20)
        bits = [((low >> np.uint64(b)) & np.uint64(1)) << places for b in range(PACKED_BITS)]
        return np.concatenate([np.bitwise_or.reduceat(row, range(0, PACKED_HASHES, 64)) for row in bits]).view(np.int64)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sets in _shingled(batches, words):
            packed = pa.array([pack(own) for own in sets], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([ids, pa.array(map(len, sets), pa.int64()), packed], ["node", "n", "p"])

    return texts.select("doc_id", "text").mapInArrow(sign, _PACKED)


def _most_differences(hashes: int, percent: int) -> int:
    """Of ``hashes`` minima, how many may differ in their low bits at this similarity, chance agreement included."""
    chance = 2.0**-PACKED_BITS
    agree = percent / 100 * (1 - chance) + chance
    return math.ceil(hashes * (1 - agree) + SLACK * math.sqrt(hashes * agree * (1 - agree)))


def _may_link(percent: int) -> F.Column:
    """Whether the packed signatures ``p`` and ``q`` and the set sizes ``n`` and ``m`` allow the similarity."""
    groups = PACKED_HASHES // 64

    def differ(group: F.Column | int) -> F.Column:
        bits = [F.col("p")[group + b * groups].bitwiseXOR(F.col("q")[group + b * groups]) for b in range(PACKED_BITS)]
        return F.bit_count(reduce(F.Column.bitwiseOR, bits))

    # the first hashes settle most pairs in compiled code
    first = reduce(F.Column.__add__, map(differ, range(FIRST_HASHES // 64)))
    every = F.aggregate(F.sequence(F.lit(0), F.lit(groups - 1)), F.lit(0), lambda total, group: total + differ(group))
    sizes = F.least("n", "m") * 100 >= F.greatest("n", "m") * percent
    return sizes & (first <= _most_differences(FIRST_HASHES, percent)) & (every <= _most_differences(PACKED_HASHES, percent))


def _confirmed(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose full shingle sets reach the similarity."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @lru_cache(maxsize=256)
        def shingles(text: str) -> np.ndarray:
            data = lower_ascii(np.frombuffer(text.encode(), np.uint8))
            return shingle_hashes(hash_words(data, word_starts(data, np.array([0, len(data)]))[0]), words)

        for batch in batches:
            keep = []
            for one, other in zip(batch.column(2), batch.column(3), strict=True):
                x, y = shingles(one.as_py()), shingles(other.as_py())
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    first = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    second = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    joined = pairs.join(first, "a").join(second, "b").select("a", "b", "text_a", "text_b")
    return joined.mapInArrow(confirm, "a long, b long")


def near_duplicates(spark: SparkSession, docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word shingles overlap by ``percent`` of their union or more, directly or through others.

    ``docs`` has ``doc_id`` (unique, not null) and ``text``; other columns are
    ignored.  Texts are compared with A-Z lower-cased, split at ASCII white
    space.  Returns one row per document: ``doc_id``, ``n_shingles`` (distinct
    shingles), ``component_id`` (smallest doc_id of the group) and ``kept``
    (true for that document).  A text of fewer than ``words`` words is one
    shingle; null, empty and blank texts have none and stay alone.
    """
    work = new_work_dir(spark, "near-dedup")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{work}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{work}/{name}")

    signed = stored(signatures(docs, words, percent), "signatures")
    # one node for each distinct set, named by its smallest document
    nodes = stored(
        signed.where("n_shingles > 0").groupBy("set_key")
        .agg(F.min("doc_id").alias("node"), F.min_by("bands", "doc_id").alias("bands")),
        "nodes",
    )
    spread = nodes.select("node", F.explode("bands").alias("band"))
    shared = spread.groupBy("band").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    members = stored(spread.join(shared, "band"), "members")
    # stored, so that its size is known: only texts that share a bucket are looked at closely
    sharing = stored(members.select(F.col("node").alias("doc_id")).distinct(), "sharing")
    texts = stored(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(sharing, "doc_id", "left_semi"), "texts")

    ends = F.array(F.struct(F.col("node").alias("a"), F.col("low").alias("b")), F.struct(F.col("high").alias("a"), F.col("node").alias("b")))
    met = stored(members.select(F.inline(ends)).where("a > b").distinct(), "met")
    links = stored(_confirmed(met, texts, words, percent), "links")
    groups = stored(connected_components(spark, links, f"{work}/first-groups"), "groups")

    # what is left to compare: pairs of one bucket in different groups
    placed = members.select("band", "node").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    sizes = placed.groupBy("band", "component").agg(F.count("*").alias("size"))
    largest = sizes.groupBy("band").agg(F.max_by("component", F.struct("size", "component")).alias("main"), F.count("*").alias("parts"))
    mixed = stored(placed.join(largest.where("parts > 1"), "band"), "mixed")
    left = stored(mixed.select(F.col("node").alias("doc_id")).distinct(), "left")
    looks = stored(packed_minima(texts.join(left, "doc_id", "left_semi"), words), "packed").join(nodes.drop("set_key"), "node")
    mixed = mixed.join(looks, "node")
    small = mixed.where("component <> main").select("band", F.col("node").alias("a"), F.col("component").alias("c"), "n", "p", "bands")
    every = mixed.select(
        "band", F.col("node").alias("b"), F.col("component").alias("d"), "main", F.col("n").alias("m"), F.col("p").alias("q"),
        F.col("bands").alias("others"),
    )
    across = (F.col("c") < F.col("d")) | (F.col("d") == F.col("main")) & (F.col("c") != F.col("d"))
    # a pair that shares several buckets is met in one of them only
    once = F.col("band") == F.array_min(F.array_intersect("bands", "others"))
    rest = small.join(every, "band").where(across & _may_link(percent) & once)
    rest = rest.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    more = stored(_confirmed(stored(rest, "rest"), texts, words, percent), "more-links")
    stars = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
    final = connected_components(spark, stars.unionByName(more), f"{work}/groups-of-groups")

    classes = nodes.select("set_key", "node").join(final, "node", "left")
    classes = classes.select("set_key", F.coalesce("component", "node").alias("component_id"))
    grouped = signed.select("doc_id", "n_shingles", "set_key").join(classes, "set_key", "left")
    alone = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return grouped.select("doc_id", "n_shingles", alone.alias("component_id")).withColumn("kept", F.expr("doc_id <=> component_id"))
