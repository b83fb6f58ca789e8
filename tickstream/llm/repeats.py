"""Periodic runs in texts: stretches that repeat the same words over and over.

All factors whose length is a power of two are named, each from the names of
its halves, so that equal factors have equal names.  Two successive occurrences
of a factor that together span at most twice its length overlap or touch:
their distance is a period there.  Neighbouring factors with the same distance
form one progression, whose ends are those of the run.  A factor that occurs
only once cannot be part of a longer one that repeats, so few are left after
the first levels of ordinary text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.llm.words import WHITESPACE, hash_words, mix, row_blocks, text_bytes, word_starts

#: Words and repetitions from which a repeated stretch counts as a run.
LEAST_WORDS, LEAST_TURNS = 24, 3

_RESULT = "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
_IS_SPACE = np.isin(np.arange(256), WHITESPACE)
_ODD = np.uint64(0x9E3779B97F4A7C15)


def periodic_runs(
    words: np.ndarray, bounds: np.ndarray, least_words: int = LEAST_WORDS, least_turns: int = LEAST_TURNS
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every run, by start, then period.

    ``words`` are the hashed words of many texts, of which text ``k`` has those
    from ``bounds[k]`` to ``bounds[k + 1]``; no run reaches beyond its text.
    ``least_turns`` is 3 or more: a shorter run need not repeat any factor as long as its period.
    """
    ends = np.repeat(bounds[1:], np.diff(bounds))  # where each word's text ends
    names, length = words.copy(), 1
    places = np.arange(len(words))
    found = []
    while len(places):
        order = places[np.argsort(names[places], kind="stable")]  # equal factors side by side, in order of place
        again = (names[order[1:]] == names[order[:-1]]) & (ends[order[1:]] == ends[order[:-1]])
        first, step = order[:-1][again], np.diff(order)[again]
        repeated = np.zeros(len(words) + 1, bool)
        repeated[first] = repeated[first + step] = True
        # each period is taken at the shortest factors that are as long as it, so no run is found twice
        fits = (step <= length) & (2 * step > length)
        first, step = first[fits], step[fits]
        by_place = np.argsort(first)
        first, step = first[by_place], step[by_place]
        if len(first):
            fresh = np.flatnonzero(np.r_[True, (np.diff(first) != 1) | (np.diff(step) != 0) | (ends[first[1:]] != ends[first[:-1]])])
            last = np.append(fresh[1:], len(first)) - 1
            start, period = first[fresh], step[fresh]
            size = first[last] + length + period - start
            long_enough = size >= np.maximum(least_words, least_turns * period)
            found.append(np.stack([start, size, period])[:, long_enough])
        # the next factors join two of these that lie side by side and both repeat
        places = np.flatnonzero(repeated)
        places = places[places + 2 * length <= ends[places]]
        places = places[repeated[places + length]]
        longer = mix(names[places] * _ODD + names[places + length] + np.uint64(length))
        names[places] = longer
        length *= 2
    start, size, period = np.concatenate(found, axis=1) if found else np.empty((3, 0), np.int64)
    order = np.lexsort((period, start))
    return start[order], size[order], period[order]


def _collapsed(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, bounds: np.ndarray, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The kept words of each text joined by single spaces, as bytes with the offsets of the texts."""
    space = _IS_SPACE[data]
    word = np.cumsum(np.bincount(starts, minlength=len(data))[: len(data)]) - 1  # the word that each byte belongs to or follows
    mine = kept[word] & (word >= 0) if len(kept) else np.zeros(len(data), bool)
    after = np.r_[False, ~space[:-1]] & space  # the white space right after a word
    last = np.zeros(len(starts), bool)  # the last kept word of a text has no space after it
    places = np.flatnonzero(kept)
    rows = np.searchsorted(bounds, places, "right")
    last[places[np.append(np.diff(rows) != 0, True)[: len(places)]]] = True
    # the white space before a text's first word follows a word of the text before it
    foreign = starts[word] < np.repeat(offsets[:-1], np.diff(offsets)) if len(starts) else space
    chosen = mine & (~space | (after & ~last[word])) & ~foreign if len(starts) else mine
    text = np.where(space, np.uint8(0x20), data)[chosen]
    return text, np.concatenate([[0], np.cumsum(chosen)])[offsets]


def find_runs(docs: DataFrame, least_words: int = LEAST_WORDS, least_turns: int = LEAST_TURNS) -> DataFrame:
    """The periodic runs of every whole text, and the text without their repetitions.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns a row
    for each one of it, repeated ones too: ``doc_id``, ``runs`` (``start`` and
    ``length`` in words, smallest ``period``; by start, then period) and
    ``collapsed``: the words joined by one space, without those that a run has
    after its first period.  Words are split at ASCII white space and equal
    only in the same case.  Null, empty and blank texts have no run and collapse to nothing.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            for first, last in row_blocks(offsets):
                part, own = data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
                starts, bounds = word_starts(part, own)
                start, size, period = periodic_runs(hash_words(part, starts), bounds, least_words, least_turns)
                edges = np.zeros(len(starts) + 1, np.int64)
                np.add.at(edges, start + period, 1)
                np.add.at(edges, start + size, -1)
                text, ends = _collapsed(part, own, starts, bounds, np.cumsum(edges)[:-1] == 0)
                rows = np.searchsorted(start, bounds)
                begins = start - bounds[np.searchsorted(bounds, start, "right") - 1]
                runs = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in (begins, size, period)], ["start", "length", "period"])
                texts = pa.Array.from_buffers(pa.large_string(), last - first, [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(text)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), pa.ListArray.from_arrays(pa.array(rows, pa.int32()), runs), texts.cast(pa.string())],
                    ["doc_id", "runs", "collapsed"],
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(search, _RESULT)
