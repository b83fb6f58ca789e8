"""Toxic texts, learnt from confirmed examples and unlabelled text.

Nothing is known to be clean: the classifier is trained by non-negative
positive-unlabelled learning.  The risk on clean text is estimated from
unlabelled text minus its expected share of toxic text (the class prior), and
kept from turning negative, where the model would only learn its examples by
heart.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.llm.sampling import few_rows
from tickstream.llm.words import hash_words, lower_ascii, row_blocks, text_bytes, word_starts
from tickstream.session import new_work_dir

#: Confirmed toxic and unlabelled texts learnt from at most: those with the smallest hashes of their ids.
TOXIC_ROWS, UNLABELLED_ROWS = 6_000, 12_000

#: Marks are word hashes of this many bits, of whole words and of their first bytes.
MARK_BITS = 22
PREFIXES = (None, 5, 7)
#: Toxic texts that must have a mark for it to count.
LEAST_TOXIC = 3

#: A-Z to lower case, ASCII punctuation to spaces.
_PLAIN = lower_ascii(np.arange(256, dtype=np.uint8))
_PLAIN[[ord(c) for c in string.punctuation]] = ord(" ")


def _marks(part: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One row for each word: the marks of the word and of its prefixes (short words are their own)."""
    return np.column_stack([hash_words(part, starts, prefix) >> np.uint64(64 - MARK_BITS) for prefix in PREFIXES]).astype(np.int32)


def _per_text(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    """The ids and the marks of each text, in blocks of bounded size."""
    for batch in batches:
        data, offsets = text_bytes(batch.column(1))
        for first, last in row_blocks(offsets):
            part = _PLAIN[data[offsets[first] : offsets[last]]]
            starts, bounds = word_starts(part, offsets[first : last + 1] - offsets[first])
            marks = _marks(part, starts)
            yield batch.column(0).slice(first, last - first), [marks[a:b] for a, b in zip(bounds, bounds[1:], strict=False)]


def _mark_counts(rows: DataFrame, toxic: list[np.ndarray]) -> tuple[np.ndarray, int]:
    """In how many of all texts each mark occurs, for marks that several ``toxic`` ones have, and the number of texts."""
    asked = np.flatnonzero(np.bincount(np.concatenate(toxic), minlength=1 << MARK_BITS) >= LEAST_TOXIC)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = np.full(1 << MARK_BITS, -1, np.int32)
        place[asked] = np.arange(len(asked))
        found, texts_seen = np.zeros(len(asked) + 1, np.int64), 0
        for _, texts in _per_text(batches):
            for text in texts:
                own = np.unique(place[text.ravel()])
                found[own[own >= 0]] += 1
            texts_seen += len(texts)
        found[-1] = texts_seen
        yield pa.RecordBatch.from_arrays([pa.array(np.append(asked, -1)), pa.array(found)], ["mark", "texts"])

    # each task counts its own texts, so a mark has one row from each
    totals = rows.mapInArrow(count, "mark long, texts long").groupBy("mark").agg(F.sum("texts").alias("texts")).toArrow().to_pydict()
    counts = dict(zip(totals["mark"], totals["texts"], strict=True))
    common = np.zeros(1 << MARK_BITS)
    common[asked] = [counts.get(mark, 0) for mark in asked.tolist()]
    return common, max(1, counts.get(-1, 0))


def suspect_marks(toxic: list[np.ndarray], common: np.ndarray, texts: int) -> np.ndarray:
    """Marks that toxic texts have more often than chance explains; others could only add noise to long texts.

    ``common`` says how many of all ``texts`` have each mark.
    """
    seen = np.bincount(np.concatenate(toxic), minlength=1 << MARK_BITS)
    excess = (seen / len(toxic) - common / texts) / np.sqrt((common + 1) / texts / len(toxic))
    return np.flatnonzero((excess > 4) & (seen >= LEAST_TOXIC))


def train(
    toxic: list[np.ndarray], unlabelled: list[np.ndarray], useful: np.ndarray, prior: float, steps: int = 600, rate: float = 0.1, decay: float = 3e-5
) -> tuple[np.ndarray, float]:
    """Weights of the ``useful`` marks and a constant, by the non-negative risk with the logistic loss.

    Each text is the sorted set of its marks; ``prior`` is the toxic share of unlabelled text.
    """
    weights = np.zeros(1 << MARK_BITS, np.float32)
    if not toxic or not unlabelled:
        return weights, float(np.log(prior / (1 - prior)))
    place = np.full(1 << MARK_BITS, -1)
    place[useful] = np.arange(len(useful))
    texts = [place[t] for t in toxic + unlabelled]
    texts = [t[t >= 0] for t in texts]
    row = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    column = np.concatenate(texts)
    positive = np.arange(len(texts)) < len(toxic)
    w, constant = np.zeros(len(useful) + 1), float(np.log(prior / (1 - prior)))
    w[-1] = constant
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        margin = w[-1] + np.bincount(row, w[column], len(texts))
        chance = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
        clean_loss = np.logaddexp(0, margin)
        clean_risk = clean_loss[~positive].mean() - prior * clean_loss[positive].mean()
        # slopes of the loss by the margin: as toxic, chance - 1; as clean, chance
        as_toxic = np.where(positive, prior * (chance - 1) / len(toxic), 0)
        as_clean = np.where(positive, -prior * chance / len(toxic), chance / len(unlabelled))
        slope = as_toxic + as_clean if clean_risk >= 0 else -as_clean
        gradient = np.append(np.bincount(column, slope[row], len(useful)), slope.sum())
        gradient[:-1] += decay * w[:-1]
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        w -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    weights[useful] = w[:-1]
    return weights, float(w[-1])


def score_toxicity(
    spark: SparkSession, docs: DataFrame, labels: DataFrame, toxic_rows: int = TOXIC_ROWS, unlabelled_rows: int = UNLABELLED_ROWS
) -> DataFrame:
    """``doc_id`` and toxicity ``score`` (0 to 1) of every whole text in ``docs``.

    ``labels`` (``doc_id``, ``toxic`` 0 or 1) confirms toxic documents, and its
    share of them is the class prior; nothing else is learnt from it.  Null
    labels are ignored.  Without confirmed documents all scores are low and
    equal.  Null and empty texts score as texts without any mark.
    """
    known = labels.where("toxic is not null").select("doc_id", "toxic")
    total, toxic_total = known.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    prior = min(max((toxic_total + 0.1) / (total + 1), 0.001), 0.5)
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in _per_text(batches):
            sets = [np.unique(text).astype(np.int32) for text in texts]
            yield pa.RecordBatch.from_arrays([ids, pa.array(sets, pa.list_(pa.int32()))], ["doc_id", "marks"])

    def examples(chosen: DataFrame, count: int) -> list[np.ndarray]:
        ids = few_rows(chosen.select("doc_id"), "doc_id", count)
        taken = rows.join(ids, "doc_id", "left_semi").mapInArrow(gather, "doc_id long, marks array<int>").select("marks").toArrow()
        return [text.values.to_numpy() for text in taken.column(0)]

    toxic = examples(known.where("toxic = 1"), toxic_rows)
    useful = suspect_marks(toxic, *_mark_counts(rows, toxic)) if toxic else np.empty(0, np.int64)
    weights, constant = train(toxic, examples(rows, unlabelled_rows), useful, prior)
    used = np.flatnonzero(weights)
    values = weights[used]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << MARK_BITS, np.float32)
        table[used] = values
        for ids, texts in _per_text(batches):
            margins = []
            for text in texts:
                own = text.ravel()
                own = np.unique(own[table[own] != 0])
                margins.append(constant + float(table[own].sum()))
            yield pa.RecordBatch.from_arrays([ids, pa.array(1 / (1 + np.exp(-np.clip(margins, -30, 30))), pa.float64())], ["doc_id", "score"])

    return rows.mapInArrow(score, "doc_id long, score double")
