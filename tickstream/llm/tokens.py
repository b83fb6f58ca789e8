"""Fast tokenising of whole Arrow batches with a tokenizer file of the ``tokenizers`` library.

Byte-level BPE never merges across words, so a text's ids are those of its
pieces, one after another.  Pieces are hashed for a whole batch at once and
looked up in a cache of fixed size; the library encodes those not seen yet.
Tokenizers of another make encode whole texts.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa

from tickstream.llm.words import hash_words, row_blocks, text_bytes

#: Entries of the cache, and the ids that it holds together before it starts anew.
CACHE_SLOTS, CACHE_IDS = 1 << 20, 1 << 23

#: White space beyond the ASCII kinds that the cutting below knows.
_OTHER_SPACE = re.compile("[\x0b\x0c\x1c-\x1f\x85\xa0  -     　]")
_SPACE = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0D])
_LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])
_STOP = np.isin(np.arange(256), [ord("."), ord(",")])


def tokenizer_path(folder: str | None = None) -> str:
    """The byte-level BPE file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_letters() -> dict[int, str]:
    """The printable character by which byte-level BPE writes each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    shifted = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(shifted)}


class BatchEncoder:
    """Encodes string columns with one tokenizer file; one instance serves all batches of a worker."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs the tasks side by side already
        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        with open(path, encoding="utf-8") as file:
            parts = json.load(file)
        cutting = parts.get("pre_tokenizer") or {}
        self._by_piece = (
            cutting.get("type") == "ByteLevel"
            and not cutting.get("add_prefix_space")
            and cutting.get("use_regex", True)
            and not parts.get("normalizer")
            and not parts["model"].get("dropout")
        )
        self._added = [token["content"] for token in parts.get("added_tokens", [])]
        self._letters = _byte_letters()
        self._clear()

    def _clear(self) -> None:
        self._keys = np.zeros(CACHE_SLOTS, np.uint64)
        self._first = np.zeros(CACHE_SLOTS, np.int64)
        self._count = np.zeros(CACHE_SLOTS, np.int64)
        self._ids = np.empty(CACHE_IDS, np.uint32)
        self._used = 0

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the rows as one array, and the offsets of the rows in it; null counts as empty."""
        data, offsets = text_bytes(column)
        ids, counts = [], []
        for first, last in row_blocks(offsets):
            part = data[offsets[first] : offsets[last]]
            if self._by_piece and self._known_space(part):
                own, sizes = self._encode_block(part, offsets[first : last + 1] - offsets[first])
            else:
                texts = [part[a:b].tobytes().decode() for a, b in zip(offsets[first:last] - offsets[first], offsets[first + 1 : last + 1] - offsets[first], strict=True)]
                each = [np.array(e.ids, np.uint32) for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
                own, sizes = np.concatenate(each), np.array([len(e) for e in each])
            ids.append(own)
            counts.append(sizes)
        ends = np.concatenate([[0], *counts]).cumsum()
        return (np.concatenate(ids) if ids else np.empty(0, np.uint32)), ends.astype(np.int64)

    def _known_space(self, part: np.ndarray) -> bool:
        """Whether the text has neither rare white space nor the tokenizer's own markers."""
        text = part.tobytes().decode()
        return not _OTHER_SPACE.search(text) and not any(token in text for token in self._added)

    def _encode_block(self, part: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if len(part) == 0:
            return np.empty(0, np.uint32), np.zeros(len(offsets) - 1, np.int64)
        # a piece starts where white space follows a word, where a stop or comma follows a letter, and with each text
        space = _SPACE[part]
        fresh = np.zeros(len(part), bool)
        fresh[1:] = (space[1:] & ~space[:-1]) | (_STOP[part[1:]] & _LETTER[part[:-1]])
        fresh[offsets[:-1][offsets[:-1] < len(part)]] = True
        starts = np.flatnonzero(fresh)
        hashes = hash_words(part, starts, every_byte=True)
        known, where = np.unique(hashes, return_inverse=True)
        slots = (known >> np.uint64(40)).astype(np.int64) % CACHE_SLOTS
        missing = np.flatnonzero(self._keys[slots] != known)
        first, count = self._first[slots], self._count[slots]
        if len(missing):
            example = np.empty(len(known), np.int64)
            example[where] = np.arange(len(where))
            ends = np.append(starts[1:], len(part))
            pieces = [part[starts[k] : ends[k]].tobytes() for k in example[missing]]
            fresh_ids = self._encode_pieces(pieces)
            sizes = np.fromiter(map(len, fresh_ids), np.int64, len(fresh_ids))
            if self._used + sizes.sum() > CACHE_IDS:
                kept = np.flatnonzero(self._keys[slots] == known)
                pool = self._ids
                self._clear()
                if sizes.sum() + count[kept].sum() > CACHE_IDS:  # a block beyond the cache: pieces of its own
                    self._ids = np.empty(int(sizes.sum() + count[kept].sum()), np.uint32)
                moved = _ranges(first[kept], count[kept])
                self._ids[: len(moved)] = pool[moved]
                first[kept] = np.cumsum(count[kept]) - count[kept]
                self._used = len(moved)
            flat = np.fromiter(chain.from_iterable(fresh_ids), np.uint32, int(sizes.sum()))
            self._ids[self._used : self._used + len(flat)] = flat
            first[missing] = self._used + np.cumsum(sizes) - sizes
            count[missing] = sizes
            self._used += len(flat)
            self._keys[slots], self._first[slots], self._count[slots] = known, first, count
        sizes = count[where]
        ids = self._ids[_ranges(first[where], sizes)]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        return ids, np.diff(ends[np.searchsorted(starts, offsets)])

    def _encode_pieces(self, pieces: list[bytes]) -> list[list[int]]:
        """The ids of each piece: words go to the model at once, the rest through the whole tokenizer."""
        joined = b"\0".join(pieces)
        texts = joined.decode().split("\0")
        if len(texts) != len(pieces):  # the text itself has null characters
            return [e.ids for e in self._tokenizer.encode_batch_fast([p.decode() for p in pieces], add_special_tokens=False)]
        spelt = joined.decode("latin-1").translate(self._letters).split(self._letters[0])
        tokenize = self._model.tokenize
        found = [[t.id for t in tokenize(word)] if text.removeprefix(" ").isalpha() else None for text, word in zip(texts, spelt, strict=True)]
        rest = [k for k, ids in enumerate(found) if ids is None]
        encoded = self._tokenizer.encode_batch_fast([texts[k] for k in rest], add_special_tokens=False)
        for k, encoding in zip(rest, encoded, strict=True):
            found[k] = encoding.ids
        return found


def _ranges(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The numbers first[0], first[0] + 1, ... (count[0] of them), then those of first[1], and so on."""
    return np.arange(count.sum()) + np.repeat(first - (np.cumsum(count) - count), count)


@lru_cache(maxsize=1)
def batch_encoder(path: str) -> BatchEncoder:
    """The encoder of this worker process for ``path``, kept between tasks."""
    return BatchEncoder(path)
