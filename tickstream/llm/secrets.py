"""Credentials in texts, found by one automaton for all rules."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.llm.automaton import Automaton, Matcher
from tickstream.llm.spans import SPANS
from tickstream.llm.words import code_points, row_blocks, text_bytes


@dataclass(frozen=True)
class Rule:
    """A kind of secret: ``pattern`` gives the matches, of which those of ``least`` characters or more count.

    With ``value_only``, the characters are counted from the last one that the
    shortest match needs, which leaves out the name before a value.

    ``sought`` is what the automaton of all rules looks for: it must match
    within every match that counts.  It may be looser than ``pattern``, which
    keeps that automaton small.
    """

    kind: str
    pattern: str
    sought: str
    least: int = 1
    value_only: bool = False
    any_case: bool = False


_NAMES = "(password|passwd|secret|token|api_?key)[\"']?\\x20*[:=]\\x20*[\"']?"

#: Kinds in the order in which spans that start together are listed.
RULES = (
    Rule("assign", _NAMES + "([A-Za-z0-9+/_.=-]+)", _NAMES + "[A-Za-z0-9+/_.=-]", least=12, value_only=True, any_case=True),
    Rule("access", "AKIA[A-Z0-9]+", "AKIA[A-Z0-9]", least=18),
    Rule("hex", "[0-9a-f]+", "[0-9a-f]{16}", least=16),
    Rule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----", "PRIVATE KEY-----"),
)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end in code points) of the secrets in each text.

    Matches of one rule are leftmost and do not overlap; matches of different
    rules may.  Null and empty texts have no spans; every row is returned.
    """
    automaton = Automaton([(rule.sought, rule.any_case) for rule in rules])
    exact = [Matcher(rule.pattern, rule.any_case) for rule in rules]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            found: list[list[tuple[int, int, int]]] = [[] for _ in range(batch.num_rows)]
            for first, last in row_blocks(offsets):
                part = data[offsets[first] : offsets[last]]
                own = offsets[first : last + 1] - offsets[first]
                hits = automaton.hits(part, own)
                points = code_points(part) if hits else own
                for row, start, end, bits in hits:
                    stretch = part[start:end].tobytes()
                    for k, rule in enumerate(rules):
                        if bits >> k & 1:
                            for first_byte, shortest, last in exact[k].matches(stretch):
                                if last - (shortest - 1 if rule.value_only else first_byte) >= rule.least:
                                    at = int(points[start + first_byte] - points[own[row]])
                                    # matches are ASCII, one byte for each character
                                    found[first + row].append((at, k, at + last - first_byte))
            spans = [[{"kind": rules[k].kind, "start": start, "end": end} for start, k, end in sorted(row)] for row in found]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(scan, f"doc_id long, spans {SPANS}")
