"""Personal data in texts: fixed patterns, and a conditional random field that knows other ways to write them.

The patterns give mail and network addresses, payment cards and telephone
numbers in their usual forms.  The random field reads every word with its
neighbours.  It learns from a small table of labelled sentences how people
write such data otherwise (``ann at example dot com``, numbers without a
country code, cards with dots) and adds what the patterns miss, under kinds of
its own (``likely_email`` and so on).
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.llm.crf import ChainModel, train
from tickstream.llm.personal_examples import EXAMPLES
from tickstream.llm.spans import SPANS
from tickstream.llm.words import WHITESPACE, code_points, hash_words, row_blocks, text_bytes, word_starts

#: Kinds in the order in which spans that start together are listed.
KINDS = ("email", "ip", "card", "phone")

#: Words on each side that are read with a word.
AROUND = 3

#: Words that tell what stands beside them.
_CUES = (
    "at (at) [at] @",
    "dot (dot) [dot] . punkt (punkt)",
    "com org net edu io",
    "mail email e-mail write contact reach send address",
    "call phone tel telephone telefon mobile cell fax ring dial text number rufen appelez llame",
    "card visa mastercard credit debit karte pay charge",
    "ip server host ping gateway client traffic connect",
    "- / –",
    "order invoice item id isbn parcel version section page chapter room year years flight population",
)

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_EDGES = ".,;:!?()[]\"'"
_TELLING = np.isin(np.arange(256), [ord(c) for c in "0123456789@"])


def _passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right; looks at the characters around each at sign only."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            done = domain.end()
        else:
            done = at + 1
        at = text.find("@", done)


def patterned(text: str) -> list[tuple[int, int, int]]:
    """(start, number of the kind, end) of all personal data in usual forms, in order."""
    found = [(start, 0, end) for start, end in _emails(text)]
    for match in _IP.finditer(text):
        parts = [part.lstrip("0") or "0" for part in match[0].split(".")]
        if all(len(part) <= 3 and int(part) <= 255 for part in parts):
            found.append((match.start(), 1, match.end()))
    for match in _CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and _passes_luhn(digits):
            found.append((match.start(), 2, match.end()))
    for match in _PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in match[0]) <= 15:
            found.append((match.start(), 3, match.end()))
    return sorted(found)


#: How many values each feature of a word has: digits, letters, dots, dashes, colons, first character, at sign, length.
_SIZES = (7, 4, 5, 4, 4, 4, 3, 6)
_BASES = np.cumsum([0, *_SIZES]).tolist()
_CUE_OF = {word: 1 + k for k, words in enumerate(_CUES) for word in words.split()}
#: Sorts of words that neighbours are told apart by; 0 stands for none, beyond the ends of a text.
_SORTS = 1 + len(_CUES) + 15
_VALUES = _BASES[-1] + (2 * AROUND + 1) * _SORTS


def _sort(word: str, digits: int, letters: int) -> int:
    """What a word is to its neighbours."""
    cue = _CUE_OF.get(word.strip(".,;:!?\"'").lower() or word)
    if cue:
        return cue
    if "@" in word or re.search(r"[(\[]at[)\]]", word, re.IGNORECASE):
        kind = 0
    elif word.count(":") > 1 and letters + digits > 3:
        kind = 1
    elif digits and not letters:
        bare = digits == len(word)
        kind = (1 + min(digits, 5) if bare and digits < 7 else 7 if bare else 8 if digits < 7 else 9 if digits < 12 else 10)
    elif digits:
        kind = 11
    elif re.search(r"\w\.\w", word):
        kind = 12
    else:
        kind = 13 if word.isalpha() else 14
    return 1 + len(_CUES) + kind


#: Feature values of words of letters only, by length and by cue.
_LETTERS_ONLY = [
    [(*(base + 3 * (k == 1) + size * (k == 7) for k, base in enumerate(_BASES[:-1])), cue or 1 + len(_CUES) + 13) for cue in range(1 + len(_CUES))]
    for size in range(6)
]


def _look(word: bytes) -> tuple[int, ...]:
    """The feature values of a word, numbered over all features, and its sort."""
    text = word.decode()
    bare = text.strip(_EDGES[:6])
    if bare.isalpha():  # most words
        return _LETTERS_ONLY[min(len(bare) // 4, 5)][_CUE_OF.get(bare.lower(), 0)]
    digits, letters = sum("0" <= c <= "9" for c in bare), sum(c.isalpha() for c in bare)
    at = bare.find("@")
    values = (
        digits if digits < 5 else 5 if digits < 12 else 6,
        0 if not letters else 3 if letters == len(bare) else 1 if letters < digits else 2,
        min(bare.count("."), 4),
        min(bare.count("-"), 3),
        min(bare.count(":"), 3),
        1 if bare[:1] == "+" else 2 if bare[:1] in ("(", "[") else 3 if bare[:1].isdigit() else 0,
        0 if at < 0 else 2 if "." in bare[at:] and at else 1,
        min(len(bare) // 4, 5),
    )
    return (*(base + value for base, value in zip(_BASES, values, strict=False)), _sort(bare or text, digits, letters))


_known_look = lru_cache(maxsize=100_000)(_look)


class _Words:
    """All words of a block of texts: ``starts`` and ``ends``, the first of each text in ``bounds``, and feature values in ``looks``."""

    def __init__(self, part: np.ndarray, offsets: np.ndarray) -> None:
        self.part, self.offsets = part, offsets
        self.starts, self.bounds = word_starts(part, offsets)
        filled = np.flatnonzero(~np.isin(part, WHITESPACE))
        self.ends = filled[np.searchsorted(filled, np.append(self.starts[1:], len(part))[: len(self.starts)]) - 1] + 1 if len(filled) else self.starts
        self.lengths = np.diff(self.bounds)
        self.rows = np.repeat(np.arange(len(self.lengths)), self.lengths)
        if len(self.starts) == 0:
            self.looks = np.empty((0, len(_SIZES) + 2 * AROUND + 1), np.int64)
            return
        _, example, same = np.unique(hash_words(part, self.starts), return_index=True, return_inverse=True)
        raw = part.tobytes()
        words = [raw[a:b] for a, b in zip(self.starts[example].tolist(), self.ends[example].tolist(), strict=True)]
        # very long words are not kept in memory
        looks = np.array([_known_look(word) if len(word) < 100 else _look(word) for word in words], np.int64)[same]
        sorts = np.zeros(len(self.starts) + AROUND * (len(self.lengths) + 1), np.int64)
        place = np.arange(len(self.starts)) + AROUND * (self.rows + 1)
        sorts[place] = looks[:, -1]
        near = [_BASES[-1] + (AROUND + k) * _SORTS + sorts[place + k] for k in range(-AROUND, AROUND + 1)]
        self.looks = np.column_stack([looks[:, :-1], *near])


def learn_forms(examples: Iterable[str] = tuple(EXAMPLES.strip().splitlines())) -> ChainModel:
    """A model of how personal data are written, from labelled sentences.

    ``<kind text>`` marks a piece of personal data of one of the ``KINDS``.
    Without sentences, the model finds nothing.
    """
    texts, marks = [], []
    for line in examples:
        pieces = re.split(rf"<({'|'.join(KINDS)}) ([^>]*)>", line)
        text, own = pieces[0], []
        for kind, inner, after in zip(pieces[1::3], pieces[2::3], pieces[3::3], strict=True):
            own.append((len(text.encode()), len((text + inner).encode()), KINDS.index(kind) + 1))
            text += inner + after
        texts.append(text)
        marks.append(own)
    words = _Words(*text_bytes(pa.array(texts, pa.string())))
    within = words.starts - words.offsets[words.rows]
    tags = [next((tag for a, b, tag in marks[row] if a <= at < b), 0) for row, at in zip(words.rows.tolist(), within.tolist(), strict=True)]
    return train(words.looks, words.lengths[words.lengths > 0], np.array(tags, np.int64), _VALUES, len(KINDS) + 1)


#: An address in words has something for the at sign and, later, for a dot.
_SPELT = re.compile(r".(?:@|[(\[]at[)\]]|\bat\b).+?(?:\.\s?\w|\bdot\b|\bpunkt\b)", re.IGNORECASE | re.DOTALL)


def _plausible(kind: int, text: str) -> bool:
    """Whether a text that looks like personal data has the digits or the signs for it."""
    if KINDS[kind] == "email":
        return _SPELT.search(text) is not None
    digits = "".join(c for c in text if "0" <= c <= "9")
    if KINDS[kind] == "card":
        return 12 <= len(digits) <= 19 and _passes_luhn(digits)
    return KINDS[kind] != "phone" or 7 <= len(digits) <= 15


def _likely(words: _Words, model: ChainModel) -> Iterator[tuple[int, int, int, int]]:
    """(row, start, kind, end) of what the model finds in a block, in code points of the row."""
    tags = model.decode(words.looks, words.lengths)
    tagged = np.flatnonzero(tags)
    if len(tagged) == 0:
        return
    points = code_points(words.part)
    fresh = np.append(True, (np.diff(tagged) > 1) | (np.diff(tags[tagged]) != 0) | (np.diff(words.rows[tagged]) != 0))
    for first, last in zip(tagged[fresh].tolist(), tagged[np.append(fresh[1:], True)].tolist(), strict=True):
        row, start = int(words.rows[first]), int(words.starts[first])
        text = words.part[start : words.ends[last]].tobytes().decode()
        inner = text.rstrip(".,;:!?\"'").lstrip(".,;:!?\"'")
        kind = int(tags[first]) - 1
        if inner and _plausible(kind, inner):
            at = int(points[start] - points[words.offsets[row]]) + text.index(inner)
            yield row, at, kind, at + len(inner)


def find_personal_data(docs: DataFrame, model: ChainModel) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end in code points) of the personal data in each text.

    All matches of the fixed patterns, and what ``model`` finds beside them.
    Null and empty texts have no spans; every row is returned.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[list[tuple[int, int, int]]] = [[] for _ in range(batch.num_rows)]
            data, offsets = text_bytes(batch.column(1))
            for first, last in row_blocks(offsets):
                part, own = data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
                # every pattern has a digit or an at sign, so other texts have no match
                for row in np.unique(np.searchsorted(own, np.flatnonzero(_TELLING[part]), "right") - 1).tolist():
                    found[first + row] = patterned(part[own[row] : own[row + 1]].tobytes().decode())
                more: dict[int, list[tuple[int, int, int]]] = {}
                for row, *span in _likely(_Words(part, own), model):
                    more.setdefault(first + row, []).append((span[0], len(KINDS) + span[1], span[2]))
                for row, spans in more.items():
                    starts, reach = [s for s, _, _ in found[row]], [0, *accumulate((e for _, _, e in found[row]), max)]
                    found[row] += [span for span in spans if reach[bisect_left(starts, span[2])] <= span[0]]
            names = [*KINDS, *(f"likely_{kind}" for kind in KINDS)]
            spans = [[{"kind": names[k], "start": start, "end": end} for start, k, end in sorted(row)] for row in found]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(scan, f"doc_id long, spans {SPANS}")
