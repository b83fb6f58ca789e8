"""The byte network against measured slopes, and languages on held-out texts."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tests.conftest import tables_dir
from tickstream.llm.gru import ByteLabeller
from tickstream.llm.jobs import document_languages
from tickstream.llm.languages import WINDOW, identify_languages, learn_languages, text_chances


def test_slopes_equal_measured_ones():
    random = np.random.default_rng(4)
    model = ByteLabeller.fresh(3, 4, kind=np.float64)
    codes, classes = random.integers(0, 6, (7, 5)).astype(np.uint8), random.integers(0, 4, 5)
    counted = random.random((7, 5)) < 0.8
    _, slopes = model.slopes(codes, counted, classes)
    for weights, slope in zip(model.weights, slopes, strict=True):
        for at in [np.unravel_index(k, weights.shape) for k in random.integers(0, weights.size, 12)] + [np.unravel_index(np.abs(slope).argmax(), slope.shape)]:
            kept, step = weights[at], 1e-5
            weights[at] = kept + step
            above = model.slopes(codes, counted, classes)[0]
            weights[at] = kept - step
            below = model.slopes(codes, counted, classes)[0]
            weights[at] = kept
            assert abs((above - below) / (2 * step) - slope[at]) < 1e-7


def test_every_byte_counts_once():
    model = ByteLabeller.fresh(4, 3)
    texts = [b"", b"a", b"x" * WINDOW, b"some words " * 30, "é".encode() * 33]
    offsets = np.cumsum([0, *map(len, texts)])
    found = text_chances(model, np.frombuffer(b"".join(texts), np.uint8), offsets)
    assert found[0].tolist() == [0, 0, 0]
    for text, chances in zip(texts[1:], found[1:], strict=True):
        windows = [np.frombuffer(text[k : k + WINDOW].ljust(WINDOW, b"\0"), np.uint8)[:, None] for k in range(0, len(text), WINDOW)]
        plain = np.concatenate([model.label(w)[:, :, 0] for w in windows])[: len(text)].mean(axis=0)
        assert np.allclose(plain, chances, atol=1e-5)


def test_held_out_languages_and_odd_texts(spark):
    root = tables_dir("sf0.01")
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang", "text")
    found = document_languages(spark, root).join(docs, "doc_id").collect()
    held_out = [row for row in found if row["held_out"] and row["lang"]]
    assert len(held_out) > 200
    right = sum(row["lang"] == row["lang_pred"] for row in held_out)
    assert right / len(held_out) > 0.97
    assert all(0 <= row["score"] <= 1 for row in found)


def test_texts_without_letters_or_labels(spark):
    rows = [(1, None, "en"), (2, "", "en"), (3, " 12 !?", "de"), (4, "the word", None), (None, "the the", "en"), (5, "日本", "ja"), (5, "日本", "ja")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("lang_pred", F.lit(7))
    languages, model = learn_languages(docs)
    assert languages == ["en", "ja"]
    found = sorted((row["doc_id"] or 0, row["lang_pred"]) for row in identify_languages(docs, languages, model).collect())
    assert len(found) == len(rows) and found[1:4] == [(1, "und"), (2, "und"), (3, "und")]
    assert all(name in languages for _, name in [found[0], *found[4:]])
    unlabelled = identify_languages(docs, *learn_languages(docs.where("false"))).collect()
    assert {(row["lang_pred"], row["score"]) for row in unlabelled} == {("und", 0.0)}
    assert identify_languages(docs.where("false"), languages, model).count() == 0

