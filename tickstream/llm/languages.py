"""The language of each text, by a small recurrent network that labels every byte of it."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.llm.gru import ByteLabeller
from tickstream.llm.sampling import few_of_each
from tickstream.llm.words import lower_ascii, row_blocks, text_bytes

#: Labelled texts of each language learnt from at most, and the windows taken from each text.
TEXTS_PER_LANGUAGE, WINDOWS_PER_TEXT = 400, 4
#: Bytes that the network reads in one go, its cells in each direction, and its steps of training.
WINDOW, CELLS, STEPS = 64, 8, 400
#: Windows read side by side.
SIDE_BY_SIDE = 2048
#: The answer for texts without a letter.
UNKNOWN = "und"


def learn_languages(texts: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> tuple[list[str], ByteLabeller]:
    """The languages and a network trained on ``texts`` (``doc_id``, ``text``, ``lang``), at most ``per_language`` of each.

    Rows without a text, a letter or a language are left out.
    """
    known = texts.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("doc_id", "text", "lang")
    taken = few_of_each(known, "lang", "doc_id", per_language).orderBy("lang", F.xxhash64("doc_id"), "text").toPandas()
    languages = sorted(set(taken["lang"]))
    random = np.random.default_rng(3)
    windows = np.zeros((len(taken) * WINDOWS_PER_TEXT, WINDOW), np.uint8)
    lengths = np.zeros(len(windows), np.int64)
    for row, text in enumerate(np.repeat(taken["text"].to_numpy(object), WINDOWS_PER_TEXT)):
        data = lower_ascii(np.frombuffer(text.encode(), np.uint8))
        # every fourth window is a short one, as the last window of a text is
        size = min(len(data), WINDOW if row % 4 else int(random.integers(4, WINDOW + 1)))
        start = int(random.integers(0, len(data) - size + 1))
        windows[row, :size], lengths[row] = data[start : start + size], size
    model = ByteLabeller.fresh(CELLS, max(1, len(languages)))
    if len(languages) > 1:
        model.train(windows, lengths, np.repeat(np.searchsorted(languages, taken["lang"]), WINDOWS_PER_TEXT), STEPS)
    return languages, model


def text_chances(model: ByteLabeller, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The mean chance of each class over all bytes of each text; empty texts have 0 everywhere."""
    sizes = np.diff(offsets)
    counts = -(-sizes // WINDOW)
    rows = np.repeat(np.arange(len(sizes)), counts)
    inside = (np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)) * WINDOW
    starts, left = offsets[rows] + inside, sizes[rows] - inside
    padded = np.append(data, np.zeros(WINDOW, np.uint8))
    total = np.zeros((len(sizes), len(model.constant)))
    places = np.arange(WINDOW)[:, None]
    for first in range(0, len(rows), SIDE_BY_SIDE):
        part = slice(first, first + SIDE_BY_SIDE)
        counted = places < left[part]
        chances = model.label(np.where(counted, padded[starts[part] + places], 0))
        np.add.at(total, rows[part], np.einsum("scw,sw->wc", chances, counted.astype(chances.dtype)))
    return total / np.maximum(sizes, 1)[:, None]


def identify_languages(docs: DataFrame, languages: list[str], model: ByteLabeller) -> DataFrame:
    """``doc_id``, ``lang_pred`` and its ``score`` (0 to 1) for every whole text in ``docs``.

    The score is the mean chance of the language over all bytes.  Null and
    empty texts, those without a letter, and all texts if no language was
    learnt, get ``und`` and 0.  Other columns are ignored.
    """

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            letters = batch.column(2).fill_null(False).to_numpy(zero_copy_only=False)
            for first, last in row_blocks(offsets):
                own = offsets[first : last + 1] - offsets[first]
                chances = text_chances(model, lower_ascii(data[offsets[first] : offsets[last]]), own)
                known = letters[first:last] & bool(languages)
                best = np.where(known, chances.argmax(axis=1), len(languages))
                scores = np.where(known, np.minimum(chances.max(axis=1), 1), 0.0)
                named = pa.array([*languages, UNKNOWN], pa.string()).take(pa.array(best))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, last - first), named, pa.array(scores)], ["doc_id", "lang_pred", "score"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col("text").rlike(r"\p{L}"))
    return texts.mapInArrow(identify, "doc_id long, lang_pred string, score double")
