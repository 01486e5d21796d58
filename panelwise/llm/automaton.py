"""One deterministic automaton for many patterns, run over bytes in a single pass.

Each pattern becomes positions with the bytes they accept and the positions that may
follow.  Subset construction turns all patterns together into one table of states,
and minimisation merges states that behave alike.

Patterns may use literals, ``\\xHH`` and other escapes, classes, groups, ``(?i:...)``,
``|``, ``?``, ``*``, ``+`` and ``{n,}``.  Once a match is complete it may only grow
byte by byte, as in ``key=[a-z]+``.  Matches of a pattern are leftmost, as long as
possible and don't overlap; different patterns don't affect each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache

Node = tuple[bool, frozenset, frozenset]  # may be empty; first positions; last positions


@dataclass
class Positions:
    """The positions of one pattern: accepted bytes, possible successors, first and last ones."""

    pattern: str
    accepts: list[frozenset] = field(default_factory=list)
    follow: list[set] = field(default_factory=list)
    at: int = 0
    any_case: bool = False

    def __post_init__(self) -> None:
        _, self.first, self.last = self._either()
        self.before = [{p for p, after in enumerate(self.follow) if q in after} for q in range(len(self.follow))]

    def _peek(self, text: str) -> bool:
        return self.pattern.startswith(text, self.at)

    def _either(self) -> Node:
        empty, first, last = self._row()
        while self._peek("|"):
            self.at += 1
            more = self._row()
            empty, first, last = empty or more[0], first | more[1], last | more[2]
        return empty, first, last

    def _joined(self, a: Node, b: Node) -> Node:
        for p in a[2]:
            self.follow[p] |= b[1]
        return a[0] and b[0], a[1] | (b[1] if a[0] else frozenset()), b[2] | (a[2] if b[0] else frozenset())

    def _row(self) -> Node:
        out: Node = (True, frozenset(), frozenset())
        while self.at < len(self.pattern) and self.pattern[self.at] not in "|)":
            start = self.at
            node, sign = self._one(), self.pattern[self.at:self.at + 1]
            if sign == "{":
                end, close = self.at, self.pattern.index("}", self.at)
                for _ in range(int(self.pattern[end + 1:close].rstrip(",")) - 1):
                    out, self.at = self._joined(out, node), start
                    node = self._one()
                sign, self.at = "+" if self.pattern[close - 1] == "," else "", close + 1
            elif sign and sign in "?*+":
                self.at += 1
            else:
                sign = ""
            if sign and sign in "*+":
                self._joined(node, node)
            out = self._joined(out, (node[0] or sign in ("?", "*"), node[1], node[2]))
        return out

    def _one(self) -> Node:
        if self._peek("("):
            before, self.any_case = self.any_case, self.any_case or self._peek("(?i:")
            self.at += 4 if self._peek("(?i:") else 3 if self._peek("(?:") else 1
            node = self._either()
            self.at, self.any_case = self.at + 1, before
            return node
        if self._peek("["):
            self.at += 1
            found: set[int] = set()
            while not self._peek("]"):
                low = high = self._byte()
                if self._peek("-") and self.pattern[self.at + 1] != "]":
                    self.at += 1
                    high = self._byte()
                found |= set(range(low, high + 1))
            self.at += 1
        else:
            found = {self._byte()}
        if self.any_case:
            found |= {ord(c) for b in found if b < 128 for c in (chr(b).lower(), chr(b).upper())}
        self.accepts.append(frozenset(found))
        self.follow.append(set())
        here = frozenset([len(self.follow) - 1])
        return False, here, here

    def _byte(self) -> int:
        if self._peek("\\x"):
            self.at += 4
            return int(self.pattern[self.at - 2:self.at], 16)
        self.at += 2 if self._peek("\\") else 1
        return ord(self.pattern[self.at - 1])

    def step(self, held: frozenset, byte: int) -> frozenset:
        """The positions held after ``byte``; a new match may start wherever none is complete."""
        on = frozenset(q for p in held for q in self.follow[p] if byte in self.accepts[q])
        if held & self.last and on & self.last:
            return on
        new = frozenset(q for q in self.first if byte in self.accepts[q])
        return new if held & self.last else on | new

    def start(self, data: bytes, complete: int, least: int) -> int:
        """Where the match that is first complete at byte ``complete`` starts, not before ``least``."""
        held, found = {p for p in self.last if data[complete] in self.accepts[p]}, complete
        for at in range(complete, least - 1, -1):
            if held & self.first:
                found = at
            held = {p for q in held for p in self.before[q] if at and data[at - 1] in self.accepts[p]}
            if not held:
                break
        return found


class Automaton:
    """The minimal automaton of several patterns."""

    def __init__(self, patterns: list[str]) -> None:
        self.rules = [Positions(p) for p in patterns]
        alike: dict[tuple, list[int]] = {}
        for byte in range(256):
            alike.setdefault(tuple(byte in a for r in self.rules for a in r.accepts), []).append(byte)
        groups = list(alike.values())
        states: dict[tuple, int] = {(frozenset(),) * len(self.rules): 0}
        moves: list[list[int]] = []
        steps = [cache(rule.step) for rule in self.rules]
        for held in (queue := list(states)):
            row = []
            for group in groups:
                to = tuple(step(h, group[0]) for step, h in zip(steps, held))
                if to not in states:
                    states[to] = len(states)
                    queue.append(to)
                row.append(states[to])
            moves.append(row)
        complete = [tuple(k for k, (r, h) in enumerate(zip(self.rules, held)) if h & r.last) for held in states]

        # States start in classes by what they complete; classes split until all members move alike.
        count = 0
        names = {c: k for k, c in enumerate(sorted(set(complete), key=lambda c: (bool(c), c)))}
        kind = [names[c] for c in complete]
        while len(names) > count:
            count = len(names)
            signs = [(kind[s], *[kind[t] for t in moves[s]]) for s in range(len(moves))]
            names = {sign: k for k, sign in enumerate(sorted(set(signs)))}
            kind = [names[sign] for sign in signs]
        self.initial = kind[0] << 8
        self.complete: dict[int, tuple] = {kind[s] << 8: complete[s] for s in range(len(moves))}
        self.first_complete = min((s for s, c in self.complete.items() if c), default=len(names) << 8)
        self.table = [0] * (len(names) << 8)
        for s, row in enumerate(moves):
            for group, to in zip(groups, row):
                for byte in group:
                    self.table[kind[s] << 8 | byte] = kind[to] << 8

    def matches(self, data: bytes) -> Iterator[tuple[int, int, int, int]]:
        """(pattern, start, first byte at which the match was complete, end) of every match."""
        table, limit, state = self.table, self.first_complete, self.initial
        found: list[list[int]] = []
        latest: dict[int, list[int]] = {}
        for at, byte in enumerate(data):
            state = table[state | byte]
            if state >= limit:
                for rule in self.complete[state]:
                    if rule in latest and latest[rule][2] == at:
                        latest[rule][2] = at + 1
                    else:
                        latest[rule] = [rule, at, at + 1]
                        found.append(latest[rule])
        ends = [0] * len(self.rules)
        for rule, complete, end in found:
            yield rule, self.rules[rule].start(data, complete, ends[rule]), complete, end
            ends[rule] = end
