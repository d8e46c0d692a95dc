"""Counts of word sequences in weighted acyclic automata.

An automaton holds the windows of up to ``LONGEST`` words that start at each word of a
text, in sorted order, and how often each occurs. Windows with a common beginning share its path, so
only the words after it are written. The weight of a path is the number of
windows that begin with it, which is how often that phrase occurs in the text.

Words are kept as UTF-8 bytes; their order is that of the code points.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LONGEST = 5
#: Stands for the end of a piece of text; no byte of UTF-8 text has this value.
END = 0xFF
#: A-Z become lower case, . , ; : ! ? and line ends become END, tabs become spaces.
PREPARED = bytearray(range(256))
PREPARED[65:91] = range(97, 123)
for _mark in b".,;:!?\n\x0b\x0c\r":
    PREPARED[_mark] = END
PREPARED[9] = 32
PREPARED = bytes(PREPARED)


class Automaton(NamedTuple):
    """``windows``: word numbers by row, 0 after a window's end, in ascending order
    and each once; ``weights``: occurrences; ``words``: the words, by number - 1."""

    windows: np.ndarray
    weights: np.ndarray
    words: list[bytes]


def _word_numbers(raw: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
    """Numbers from 1 in sorted order for the words of ``raw``, bytes in which every
    word is followed by a space; 0 for END."""
    spaces = np.flatnonzero(raw == 32)
    lengths = np.diff(spaces, prepend=-1) - 1
    offsets = np.concatenate(([0], np.cumsum(lengths[lengths > 0]))).astype(np.int64)
    letters = raw[raw != 32]
    column = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
    coded = column.dictionary_encode()
    order = pc.sort_indices(coded.dictionary).to_numpy()
    words = coded.dictionary.take(order).to_pylist()
    if words and words[-1] == bytes([END]):  # sorts last, as it occurs in no word
        words.pop()
        order = np.roll(order, 1)
        first = 0
    else:
        first = 1
    number = np.empty(len(order), np.int64)
    number[order] = np.arange(first, first + len(order))
    return number[coded.indices.to_numpy()] if len(column) else np.zeros(0, np.int64), words


def _united(windows: np.ndarray, weights: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows of ``windows`` in order, with the sums of their weights."""
    bits = max(1, int(windows.max(initial=0)).bit_length())
    per_key = 63 // bits
    keys = []
    for at in range(0, LONGEST, per_key):
        key = windows[:, at].astype(np.int64)
        for column in range(at + 1, min(at + per_key, LONGEST)):
            key = (key << bits) | windows[:, column]
        keys.append(key)
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(order), bool)
    new[:1] = True
    for key in keys:
        ordered = key[order]
        new[1:] |= ordered[1:] != ordered[:-1]
    starts = np.flatnonzero(new)
    if weights is None:
        return windows[order[starts]], np.diff(starts, append=len(order))
    return windows[order[starts]], np.add.reduceat(weights[order], starts) if len(starts) else weights[:0]


def build(texts: Iterable[str | None]) -> Automaton:
    """The automaton of all windows of ``texts``; no window crosses a mark or text end."""
    joined = b"\xff".join((t or "").encode("utf-8", "replace") for t in texts).translate(PREPARED) + b"\xff"
    numbers, words = _word_numbers(np.frombuffer(joined.replace(b"\xff", b" \xff "), np.uint8))
    windows = np.zeros((len(numbers), LONGEST), np.int32)
    inside = np.ones(len(numbers), bool)
    for place in range(LONGEST):
        following = numbers[place:]
        inside = inside[: len(following)] & (following > 0)
        windows[: len(following), place] = np.where(inside, following, 0)
    return Automaton(*_united(windows[numbers > 0], None), words)


def _shared(windows: np.ndarray) -> np.ndarray:
    """How many words each window has in common with the one before it."""
    shared = np.zeros(len(windows), np.uint8)
    same = np.ones(max(0, len(windows) - 1), bool)
    for place in range(LONGEST):
        same &= (windows[1:, place] == windows[:-1, place]) & (windows[1:, place] > 0)
        shared[1:] += same
    return shared


def cut(automaton: Automaton, bounds: list[tuple[bytes, ...]]) -> Iterator[tuple[int, Automaton]]:
    """The automaton's parts between ascending ``bounds``, each with its number; empty ones are left out."""
    places = []
    for bound in bounds:
        low, high = 0, len(automaton.windows)
        for place, word in enumerate(bound):
            column = automaton.windows[low:high, place]
            left, right = bisect_left(automaton.words, word) + 1, bisect_right(automaton.words, word) + 1
            low, high = low + int(np.searchsorted(column, left)), low + int(np.searchsorted(column, right))
            if low == high:
                break
        places.append(low)
    for number, (low, high) in enumerate(zip([0, *places], [*places, len(automaton.windows)])):
        if low < high:
            yield number, Automaton(automaton.windows[low:high], automaton.weights[low:high], automaton.words)


def packed(automaton: Automaton) -> dict[str, bytes]:
    """The automaton as bytes: per window its shared and own number of words and its weight, and the words not shared."""
    shared = _shared(automaton.windows)
    lengths = (automaton.windows > 0).sum(axis=1).astype(np.uint8)
    new = (np.arange(LONGEST) >= shared[:, None]) & (automaton.windows > 0)
    words = automaton.words
    return {
        "shared": shared.tobytes(), "lengths": lengths.tobytes(), "weights": automaton.weights.astype("<i8").tobytes(),
        "words": b" ".join([words[i - 1] for i in automaton.windows[new].tolist()]) + b" ",
    }


def union(shared: bytes, lengths: bytes, weights: bytes, words: bytes) -> Automaton:
    """One automaton of several packed ones, whose bytes are given one after
    another; weights of equal windows are summed."""
    numbers, vocabulary = _word_numbers(np.frombuffer(words, np.uint8))
    shared, lengths = np.frombuffer(shared, np.uint8), np.frombuffer(lengths, np.uint8)
    first = np.cumsum(lengths - shared, dtype=np.int64) - (lengths - shared)  # each window's first own word
    windows = np.zeros((len(shared), LONGEST), np.int32)
    rows = np.arange(len(shared))
    for place in range(LONGEST):
        written = (shared <= place) & (place < lengths)
        source = np.maximum.accumulate(np.where(written, rows, 0))
        held = numbers[np.minimum(first[source] + place - shared[source], len(numbers) - 1)]
        windows[:, place] = np.where(place < lengths, held, 0)
    return Automaton(*_united(windows, np.frombuffer(weights, "<i8")), vocabulary)


def phrases(automaton: Automaton, least: int) -> Iterator[tuple[bytes, int, int]]:
    """(phrase, words, weight) of every path of at least ``least`` occurrences, and
    of the paths of the first and last window, which may go on in neighbouring parts."""
    windows, weights = automaton.windows, automaton.weights
    shared = _shared(windows)
    for n in range(1, LONGEST + 1):
        long = np.flatnonzero(windows[:, n - 1] > 0)
        if not len(long):
            return
        starts = np.flatnonzero(shared[long] < n)
        sums = np.add.reduceat(weights[long], starts)
        chosen = sums >= least
        chosen[0] |= long[0] == 0
        chosen[-1] |= long[-1] == len(windows) - 1
        for row, total in zip(windows[long[starts[chosen]], :n].tolist(), sums[chosen].tolist()):
            yield b" ".join([automaton.words[i - 1] for i in row]), n, total
