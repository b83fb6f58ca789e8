"""One deterministic automaton for many regular expressions, run over bytes with numpy.

Expressions are compiled to a nondeterministic automaton, made deterministic
by subset construction and minimised.  The result is a table of transitions
over classes of bytes that no rule tells apart.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np

#: Places of a text that are advanced together.
LANES = 2048


class _Parser:
    """Literals, escapes, classes, groups, ``|``, ``?``, ``*``, ``+`` and ``{m,n}``; ASCII, optionally in either case."""

    def __init__(self, pattern: str, any_case: bool) -> None:
        self.rest, self.any_case = pattern, any_case

    def _next(self) -> str:
        first, self.rest = self.rest[0], self.rest[1:]
        return first

    def _char(self) -> int:
        char = self._next()
        if char != "\\":
            return ord(char)
        char = self._next()
        if char == "x":
            code, self.rest = self.rest[:2], self.rest[2:]
            return int(code, 16)
        return ord({"n": "\n", "t": "\t", "r": "\r"}.get(char, char))

    def _bytes(self, codes: set[int]) -> tuple:
        if self.any_case:
            codes |= {ord(c.swapcase()) for c in map(chr, codes) if c.isascii() and c.isalpha()}
        return ("bytes", frozenset(codes))

    def either(self) -> tuple:
        options = [self._row()]
        while self.rest.startswith("|"):
            self._next()
            options.append(self._row())
        return ("either", options)

    def _row(self) -> tuple:
        parts = []
        while self.rest and self.rest[0] not in "|)":
            parts.append(self._repeated(self._atom()))
        return ("row", parts)

    def _atom(self) -> tuple:
        if self.rest[0] == "(":
            self._next()
            self.rest = self.rest.removeprefix("?:")
            inner = self.either()
            self._next()
            return inner
        if self.rest[0] != "[":
            return self._bytes({self._char()})
        self._next()
        codes: set[int] = set()
        while self.rest[0] != "]":
            low = high = self._char()
            if self.rest[0] == "-" and self.rest[1] != "]":
                self._next()
                high = self._char()
            codes |= set(range(low, high + 1))
        self._next()
        return self._bytes(codes)

    def _repeated(self, atom: tuple) -> tuple:
        sign = self.rest[:1]
        if sign and sign in "?*+":
            self._next()
            return ("repeat", atom, int(sign == "+"), 1 if sign == "?" else None)
        if sign == "{":
            bounds, _, self.rest = self.rest[1:].partition("}")
            low, comma, high = bounds.partition(",")
            return ("repeat", atom, int(low), int(high) if high else None if comma else int(low))
        return atom


class _Steps:
    """A nondeterministic automaton: free moves, and moves on sets of bytes."""

    def __init__(self) -> None:
        self.free: list[list[int]] = []
        self.moves: dict[int, tuple[frozenset[int], int]] = {}

    def state(self) -> int:
        self.free.append([])
        return len(self.free) - 1

    def add(self, node: tuple, start: int) -> int:
        """Append ``node`` after ``start``; returns where it ends."""
        kind = node[0]
        if kind == "bytes":
            end, middle = self.state(), self.state()
            self.free[start].append(middle)
            self.moves[middle] = (node[1], end)
            return end
        if kind == "row":
            for part in node[1]:
                start = self.add(part, start)
            return start
        if kind == "either":
            end = self.state()
            for option in node[1]:
                first = self.state()
                self.free[start].append(first)
                self.free[self.add(option, first)].append(end)
            return end
        _, inner, low, high = node
        for _ in range(low):
            start = self.add(inner, start)
        if high is None:
            loop = self.state()
            self.free[start].append(loop)
            self.free[self.add(inner, loop)].append(loop)
            return loop
        end = self.state()
        self.free[start].append(end)
        for _ in range(high - low):
            start = self.add(inner, start)
            self.free[start].append(end)
        return end

    def reach(self, states: set[int]) -> frozenset[int]:
        todo, seen = list(states), set(states)
        while todo:
            for near in self.free[todo.pop()]:
                if near not in seen:
                    seen.add(near)
                    todo.append(near)
        return frozenset(seen)


class Automaton:
    """Finds where any of up to 32 patterns may end, in one pass over the bytes.

    ``patterns`` are (expression, whether letters match in either case).  An
    ``anchored`` automaton starts a match where it is told to, not anywhere.
    """

    def __init__(self, patterns: list[tuple[str, bool]], anchored: bool = False) -> None:
        steps = _Steps()
        start = steps.state()
        ends = []
        for pattern, any_case in patterns:
            first = steps.state()
            steps.free[start].append(first)
            ends.append(steps.add(_Parser(pattern, any_case).either(), first))
        alike: dict[tuple, list[int]] = defaultdict(list)
        sets = sorted({codes for codes, _ in steps.moves.values()}, key=sorted)
        for byte in range(256):
            alike[tuple(byte in codes for codes in sets)].append(byte)
        self.classes = np.zeros(256, np.uint8)
        for k, members in enumerate(alike.values()):
            self.classes[members] = k
        table, accepts = self._deterministic(steps, start, ends, [members[0] for members in alike.values()], anchored)
        self._minimise(table, accepts)

    @staticmethod
    def _deterministic(steps: _Steps, start: int, ends: list[int], examples: list[int], anchored: bool) -> tuple[np.ndarray, np.ndarray]:
        """Subset construction; unless ``anchored``, the start is in every subset, so a match may begin anywhere."""
        origin, again = steps.reach({start}), set() if anchored else {start}
        numbers, todo, rows, accepts = {origin: 0}, [origin], [], []
        while todo:
            subset = todo.pop(0)
            accepts.append(sum(1 << k for k, end in enumerate(ends) if end in subset))
            moves = [steps.moves[s] for s in subset if s in steps.moves]
            row = []
            for byte in examples:
                near = steps.reach(again | {to for codes, to in moves if byte in codes})
                if near not in numbers:
                    numbers[near] = len(numbers)
                    todo.append(near)
                row.append(numbers[near])
            rows.append(row)
        return np.array(rows), np.array(accepts)

    def _minimise(self, table: np.ndarray, accepts: np.ndarray) -> None:
        """Split the states by what they accept and where they lead until no split is left."""
        _, group = np.unique(accepts, return_inverse=True)
        while True:
            _, first, finer = np.unique(np.column_stack([group, group[table]]), axis=0, return_index=True, return_inverse=True)
            finer = finer.ravel()
            if finer.max() == group.max():
                break
            group = finer
        # one more class of bytes, between texts, leads back to the start
        self.start = int(finer[0])
        self.table = np.column_stack([finer[table[first]], np.full(len(first), self.start)]).astype(np.int32)
        self.accepts = accepts[first].astype(np.uint32)
        #: Classes that lead every state back to the start: no match can go across such a byte.
        self.resets = (self.table == self.start).all(axis=0)

    def hits(self, data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int, int, int]]:
        """Stretches of the texts in which patterns end: (row, start, end, bits of the patterns), in bytes of ``data``.

        A stretch runs between two bytes that no match can contain, so every
        match that touches it lies in it whole.
        """
        between = self.table.shape[1] - 1
        kinds = np.insert(self.classes[data], offsets[1:-1], between)
        if len(kinds) == 0:
            return []
        breaks = np.flatnonzero(self.resets[kinds])
        wanted = np.linspace(0, len(kinds), LANES + 1).astype(np.int64)[1:-1]
        cuts = breaks[np.minimum(np.searchsorted(breaks, wanted), len(breaks) - 1)] + 1 if len(breaks) else []
        starts = np.unique(np.concatenate([[0], cuts]).astype(np.int64))
        starts = starts[starts < len(kinds)]
        lengths = np.diff(starts, append=len(kinds))
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = starts[order], lengths[order]
        flat, width = self.table.ravel(), self.table.shape[1]
        state = np.full(len(starts), self.start, np.int32)
        active = np.searchsorted(-lengths, -np.arange(lengths[0]), "left")
        ended: dict[tuple[int, int], int] = defaultdict(int)
        accepting = self.accepts > 0
        for step, lanes in enumerate(active.tolist()):
            place = starts[:lanes] + step
            own = flat[state[:lanes] * width + kinds[place]]
            state[:lanes] = own
            found = accepting[own]
            if found.any():
                for at, bits in zip(place[found].tolist(), self.accepts[own[found]].tolist(), strict=True):
                    after = int(np.searchsorted(breaks, at))
                    ended[int(breaks[after - 1]) + 1 if after else 0, int(breaks[after]) if after < len(breaks) else len(kinds)] |= bits
        gaps = offsets[1:-1] + np.arange(len(offsets) - 2)  # the places put in between texts
        out = []
        for (first, last), bits in sorted(ended.items()):
            row = int(np.searchsorted(gaps, first))
            out.append((row, first - row, last - row, bits))
        return out


class Matcher:
    """All matches of one pattern in a stretch of bytes, by an anchored automaton; the pattern matches no empty text."""

    def __init__(self, pattern: str, any_case: bool) -> None:
        automaton = Automaton([(pattern, any_case)], anchored=True)
        self.start, self.ends = automaton.start, (automaton.accepts > 0).tolist()
        moves = automaton.table[:, automaton.classes]
        # the state that no match gets out of
        stuck = (moves == np.arange(len(moves))[:, None]).all(axis=1) & (automaton.accepts == 0)
        self.stuck = int(np.flatnonzero(stuck)[0]) if stuck.any() else -1
        self.moves = moves.tolist()

    def matches(self, text: bytes) -> Iterator[tuple[int, int, int]]:
        """(start, shortest end, longest end) from left to right; the next match is sought after the longest end."""
        at = 0
        while at < len(text):
            state, shortest, longest = self.start, 0, 0
            for place in range(at, len(text)):
                state = self.moves[state][text[place]]
                if state == self.stuck:
                    break
                if self.ends[state]:
                    longest = place + 1
                    shortest = shortest or longest
            if longest:
                yield at, shortest, longest
            at = longest or at + 1
