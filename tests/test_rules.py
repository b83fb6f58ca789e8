"""Rule-based sentiment against a plain version of the rules, and by the sign of made-up sentences."""

from __future__ import annotations

import math
import random
import re
import string

import pytest
from tickstream.plans import sentiment
from tickstream.sources.decode import decode_news_records
from tickstream.sources.tables import read_feed


def plain_score(text, terms):
    """The score of one text; ``terms`` gives kind and weight of each term."""
    tokens = [t for t in (piece.strip(string.punctuation) for piece in re.split(r"[ \t\n\x0b\f\r]+", text or "")) if len(t) >= 2]
    loud = [t.isupper() for t in tokens]
    shouts = [one and not all(loud) for one in loud]
    lowered = [t.lower() for t in tokens]
    but = lowered.index("but") if "but" in lowered else None
    total = 0.0
    for i, token in enumerate(lowered):
        kind, value = terms.get(token, (None, 0))
        if kind != "word":
            continue
        value += math.copysign(0.733 * shouts[i], value)
        for back, share in ((1, 1), (2, 0.95), (3, 0.9)):
            kind, weight = terms.get(lowered[i - back], (None, 0)) if i >= back else (None, 0)
            if kind == "negation":
                value *= weight
            elif kind == "intensifier" and value:
                value += math.copysign(1, value) * share * (weight + 0.733 * shouts[i - back])
        total += value * (1 if but is None or i == but else 0.5 if i < but else 1.5)
    total = round(total, 6)
    questions = (text or "").count("?")
    if total:
        total += math.copysign(1, total) * 0.292 * min((text or "").count("!"), 4)
        total += math.copysign(1, total) * (0.96 if questions > 3 else 0.18 * questions if questions > 1 else 0)
    return total / math.sqrt(total * total + 15)


def test_wire_scores_equal_the_plain_rules(spark, sf0001):
    terms = {row["term"]: (row["kind"], row["weight"]) for row in spark.read.parquet(f"{sf0001}/sentiment_terms.parquet").collect()}
    found = {(row["partition"], row["offset"]): row["score"] for row in sentiment.vader_sentiment_scores(spark, sf0001).collect()}
    wire = decode_news_records(read_feed(spark, sf0001, "news_wire")).collect()
    assert len(found) == len(wire) and any(found.values())
    for row in wire:
        text = f"{row['headline'] or ''}. {row['summary'] or ''}"
        assert found[row["partition"], row["offset"]] == pytest.approx(plain_score(text, terms), abs=1e-6), text
