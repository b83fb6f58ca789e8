"""Periodic runs against a search of all periods, on texts made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from tickstream.llm.repeats import find_runs, periodic_runs


def plain_runs(words, least_words=24, least_turns=3):
    """Every run, by trying each period at each place."""
    found = {}
    for period in range(1, len(words) // least_turns + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(least_words, least_turns * period):
                found.setdefault((start, end + period - start), period)  # the smallest period comes first
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def plain_collapse(words, runs):
    dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
    return " ".join(word for k, word in enumerate(words) if k not in dropped)


def repetitive(pick, size):
    """Words with nested and touching repetitions."""
    words = []
    while len(words) < size:
        block = [pick.choice("abc") for _ in range(pick.choice([1, 2, 3, 5, 8, 13]))]
        words += block * pick.choice([1, 1, 2, 3, 4, 9]) + block[: pick.randrange(len(block) + 1)]
    return words[:size]


@pytest.mark.parametrize("least", [(24, 3), (3, 3), (10, 4)])
def test_runs_equal_a_search_of_all_periods(least):
    pick = random.Random(sum(least))
    texts = [repetitive(pick, pick.randrange(200)) for _ in range(150)] + [[], ["a"] * 300, list("ab") * 40, list("aab" * 20)]
    words = np.array([ord(w) for text in texts for w in text], np.uint64)
    bounds = np.cumsum([0, *map(len, texts)])
    start, length, period = periodic_runs(words, bounds, *least)
    for k, text in enumerate(texts):
        own = (start >= bounds[k]) & (start < bounds[k + 1])
        got = list(zip(start[own] - bounds[k], length[own], period[own], strict=True))
        assert got == plain_runs(text, *least), text


def test_texts_lose_their_repetitions_only(spark):
    pick = random.Random(9)
    spaces = [" ", "\n", "\t \x0b", "  "]
    texts = [None, "", " \n ", "one", " é ß　x ", "Word word " * 30, "x y " * 40, "lone " * 20_000]
    texts += ["".join(w + pick.choice(spaces) for w in repetitive(pick, pick.randrange(120))) for _ in range(60)]
    texts += [pick.choice(spaces) + text for text in texts[8:30]]
    frame = spark.createDataFrame([(k, text, 1) for k, text in enumerate(texts)] + [(None, "a " * 30, 2)], "doc_id long, text string, runs int")
    found = {row["doc_id"]: row for row in find_runs(frame).collect()}
    assert len(found) == len(texts) + 1 and [tuple(r) for r in found[None]["runs"]] == [(0, 30, 1)]
    for k, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [tuple(run) for run in found[k]["runs"]]
        if len(words) < 10_000:
            assert runs == plain_runs(words), text
        assert found[k]["collapsed"] == plain_collapse(words, runs), text
    assert [tuple(run) for run in found[7]["runs"]] == [(0, 20_000, 1)]
    assert find_runs(frame.where("false")).count() == 0
