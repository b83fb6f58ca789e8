"""Text quality: a few measures of each text, scored by an additive model learnt from labels."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.llm.gam import train
from tickstream.llm.sampling import few_rows
from tickstream.llm.words import hash_words, row_blocks, text_bytes, word_starts
from tickstream.session import new_work_dir

#: Labelled texts learnt from at most: those with the smallest hashes of their ids.
LABELLED_ROWS = 40_000

MEASURES = (
    "length", "upper_case", "digits", "white_space", "line_breaks", "stops", "shouts", "bars", "symbols", "others",
    "word_length", "repeats", "distinct_words", "commonest_word",
)

#: Kinds of bytes, in the order of the shares above; what is in none of them counts as a lower-case letter.
_KINDS = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\r\n", ".,;:", "!?", "|", "*#$%&<>{}[]\\/=+_~^@", "'\"()-`")
_KIND = np.zeros(256, np.int64)
for _k, _members in enumerate(_KINDS):
    _KIND[[ord(c) for c in _members]] = _k + 1


def text_measures(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the ``measures`` of each whole text, in the order of ``MEASURES``; all 0 for null and empty texts."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            rows = []
            for first, last in row_blocks(offsets):
                own = offsets[first : last + 1] - offsets[first]
                part = data[offsets[first] : offsets[last]]
                starts, bounds = word_starts(part, own)
                words = hash_words(part, starts)
                for i in range(last - first):
                    size, count = int(own[i + 1] - own[i]), int(bounds[i + 1] - bounds[i])
                    if count == 0:
                        rows.append(np.zeros(len(MEASURES)))
                        continue
                    shares = np.bincount(_KIND[part[own[i] : own[i + 1]]], minlength=len(_KINDS) + 1)[1:] / size
                    ours = words[bounds[i] : bounds[i + 1]]
                    _, often = np.unique(ours, return_counts=True)
                    repeats = np.count_nonzero(ours[1:] == ours[:-1]) / count
                    rows.append(np.array([np.log1p(size), *shares, size / count, repeats, len(often) / count, often.max() / count]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.float64()))], ["doc_id", "measures"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(measure, "doc_id long, measures array<double>")


def score_quality(spark: SparkSession, docs: DataFrame, labels: DataFrame, sample: int = LABELLED_ROWS) -> DataFrame:
    """``doc_id`` and quality ``score`` (0 to 1) of every text in ``docs``.

    Learns from the documents with a row in ``labels`` (``doc_id``,
    ``quality`` 0 or 1), ``sample`` of them at most; null labels are ignored.
    Without labels every score is 0.5.  Empty texts are scored like others.
    """
    path = f"{new_work_dir(spark, 'quality')}/measures"
    text_measures(docs).write.parquet(path)
    measured = spark.read.schema("doc_id long, measures array<double>").parquet(path)
    known = measured.join(labels.where("quality is not null").select("doc_id", "quality"), "doc_id")
    taken = few_rows(known, "doc_id", sample).select("measures", "quality").toPandas()
    features = np.stack(taken["measures"].to_list()) if len(taken) else np.empty((0, len(MEASURES)))
    model = train(features, taken["quality"].to_numpy(float))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(1).flatten().to_numpy().reshape(-1, len(MEASURES))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(values))], ["doc_id", "score"])

    return measured.mapInArrow(score, "doc_id long, score double")
