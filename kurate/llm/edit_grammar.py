"""Cheapest repairs of role sequences, shared over conversations by a grammar.

A message is one letter: its role's initial, upper case if its text is cut off, ``b``
if blank, ``d`` if repeated, ``o`` and ``O`` for other roles. A repaired conversation reads
``(s?(ua)+)?``. An edit keeps a message (K), gives it another role (R), deletes it (D)
or inserts an empty one (I).

Re-Pair replaces the most frequent pairs of letters by new symbols, again and again.
Each symbol has one matrix over the pattern's states: for every state before
and after it, the least cost and the edits of that cost that come first as text. Edits are ropes, so a
symbol refers to the edits of its parts. A conversation is then the product of its few symbols' matrices.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from typing import NamedTuple

#: States of the pattern: nothing yet, after s, after u, after a. It may end in the first and last.
START, SYSTEM, USER, ASSISTANT = range(4)
ENDS = (START, ASSISTANT)
STEPS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
RELABEL, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
LETTERS = "bdsuaoSUAO"


#: Text, or the length, fingerprint, first and second part of a longer rope.
Rope = str | tuple
#: Fingerprints are texts read as numbers to the base 256, modulo this prime.
PRIME = 2**61 - 1


class Edits(NamedTuple):
    cost: int
    rope: Rope


Matrix = dict[tuple[int, int], Edits]


def length(rope: Rope) -> int:
    return len(rope) if isinstance(rope, str) else rope[0]


def fingerprint(rope: Rope) -> int:
    return int.from_bytes(rope.encode()) % PRIME if isinstance(rope, str) else rope[1]


def joined(a: Rope, b: Rope) -> Rope:
    if not a or not b:
        return a or b
    return length(a) + length(b), (fingerprint(a) * pow(256, length(b), PRIME) + fingerprint(b)) % PRIME, a, b


def spelled(rope: Rope) -> str:
    letters, open_ropes = [], [rope]
    while open_ropes:
        rope = open_ropes.pop()
        if isinstance(rope, str):
            letters.append(rope)
        else:
            open_ropes += (rope[3], rope[2])
    return "".join(letters)


def comes_first(a: Rope, b: Rope) -> bool:
    """Whether ``a`` is before ``b`` as text. Parts with equal fingerprints are not opened."""
    left, right = [a], [b]
    while left and right:
        x, y = left.pop(), right.pop()
        more = length(x) - length(y)
        if more == 0 and fingerprint(x) == fingerprint(y):
            continue
        if isinstance(x, str) and isinstance(y, str):
            n = min(len(x), len(y))
            if x[:n] != y[:n]:
                return x[:n] < y[:n]
            x, y = x[n:], y[n:]
            left += [x] if x else []
            right += [y] if y else []
            continue
        # The longer one is opened, so that equal parts come up on both sides at once.
        opens = not isinstance(x, str) and (more >= 0 or isinstance(y, str))
        left += (x[3], x[2]) if opens else (x,)
        right += (y,) if opens else (y[3], y[2])
    return not left


def better(a: Edits, b: Edits | None) -> Edits:
    if b is None or a.cost < b.cost:
        return a
    return a if a.cost == b.cost and comes_first(a.rope, b.rope) else b


def product(first: Matrix, second: Matrix) -> Matrix:
    result: Matrix = {}
    for (start, middle), a in first.items():
        for (resumed, end), b in second.items():
            if middle == resumed:
                result[start, end] = better(Edits(a.cost + b.cost, joined(a.rope, b.rope)), result.get((start, end)))
    return result


def _insertions() -> Matrix:
    """No insertion, or as many as lead to another state."""
    found: Matrix = {(state, state): Edits(0, "") for state in range(4)}
    for start in range(4):
        for one in "ua":
            after = STEPS.get((start, one))
            if after is not None:
                found[start, after] = better(Edits(INSERT, "I"), found.get((start, after)))
                if one == "u":
                    found[start, ASSISTANT] = better(Edits(2 * INSERT, "II"), found.get((start, ASSISTANT)))
    return found


INSERTIONS = _insertions()


def letter_matrix(letter: str) -> Matrix:
    """Insertions before a message and the edit of the message itself."""
    edits: Matrix = {(state, state): Edits(DELETE, "D") for state in range(4)}
    if letter not in "bd":
        extra = CUT_OFF if letter.isupper() else 0
        for (state, role), after in STEPS.items():
            if role == letter.lower():
                edits[state, after] = better(Edits(extra, "K"), edits.get((state, after)))
            elif role in "ua":
                edits[state, after] = better(Edits(extra + RELABEL, "R"), edits.get((state, after)))
    return product(INSERTIONS, edits)


class Grammar:
    """Rules in order, each for a pair of symbols that one more symbol replaces."""

    def __init__(self):
        self.rounds: list[dict[str, str]] = []
        self.matrices = {letter: letter_matrix(letter) for letter in LETTERS}

    def add(self, pairs: list[tuple[str, str]]) -> None:
        """A round of rules that never overlap: no symbol ends one pair and begins another."""
        names = {}
        for a, b in pairs:
            symbol = chr(0x4E00 + len(self.matrices))
            self.matrices[symbol] = product(self.matrices[a], self.matrices[b])
            names[a + b] = symbol
        self.rounds.append(names)

    def compress(self, letters: str) -> str:
        for names in self.rounds:
            for pair, symbol in names.items():
                letters = letters.replace(pair, symbol)
        return letters

    def repair(self, letters: str) -> Edits:
        """The cheapest edits of a whole conversation."""
        parts = [self.matrices[symbol] for symbol in self.compress(letters)] + [INSERTIONS]
        while len(parts) > 1:  # neighbours first, which keeps ropes shallow
            parts = [product(*parts[i : i + 2]) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
        state = parts[0]
        best = None
        for end in ENDS:
            if (START, end) in state:
                best = better(state[START, end], best)
        return Edits(best.cost, spelled(best.rope))


def learn(count_pairs: Callable[[Grammar], Counter], rounds: int = 12) -> Grammar:
    """A grammar by Re-Pair. ``count_pairs`` counts neighbouring symbols over all
    compressed conversations; pairs that cannot overlap are replaced in one round."""
    grammar = Grammar()
    for _ in range(rounds):
        first: set[str] = set()
        second: set[str] = set()
        chosen = []
        counts = count_pairs(grammar)
        for (a, b), count in sorted(counts.items(), key=lambda item: (-item[1], item[0])):
            if count >= 2 and 100 * count >= counts.total() and a not in second and b not in first:
                chosen.append((a, b))
                first.add(a)
                second.add(b)
        if not chosen:
            break
        grammar.add(chosen)
    return grammar
