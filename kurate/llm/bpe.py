"""Byte-pair encoding and decoding as streaming transducers.

A merge can reach only so far: whether a token survives depends on the symbols to
its right through chains of ever earlier merges, and the longest such chain in
the merge list is the *lookahead*. Once that many symbols have been read past
a token, no later input can change it. So the encoder holds a window of
symbols, merges them, emits the tokens that are stable and goes on with the
rest: memory stays constant however long a word is. Decoding feeds the bytes
of each token to an incremental UTF-8 decoder.

The vocabulary file is a ``tokenizer.json`` with a BPE model that marks word
ends by a suffix, lower-cases, drops white space, and matches special tokens in
the raw text first. The file is read on the executors. A null text counts as an
empty one, which has no tokens.
"""

from __future__ import annotations

import codecs
import hashlib
import itertools
import json
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers, pre_tokenizers

from kurate.llm.columns import with_text_columns

#: Words and text pieces remembered by a task; each store starts anew when full.
REMEMBERED = 300_000
#: Pieces of text encoded together.
BLOCK = 200_000
NEVER = 1 << 40
CONTROL_SEPARATORS = regex.compile("[\x1c-\x1f]")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in the vocabulary:
    itself where printable in Latin-1, else the next from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = {b: chr(0x100 + i) for i, b in enumerate(b for b in range(256) if b not in set(shown))}
    return [hidden.get(b, chr(b)) for b in range(256)]


def sufficient_lookahead(merges: list[tuple[int, int, int]], sizes: dict[int, int]) -> int:
    """Symbols after a token that can still decide whether it stays.

    ``merges`` lists (left, right, result) by rank; ``sizes`` gives each token's
    length in symbols. A merge (t, c) takes t away from its left neighbour if c
    forms in time, which what follows c can prevent by an earlier merge still.
    ``open_reach[t]`` is the furthest reach beyond t of the merges seen so far;
    ``inner_reach[t]`` the furthest at which the parts at t's right end could
    have merged with what follows t before t was formed."""
    open_reach: dict[int, int] = {}
    inner_reach: dict[int, int] = {}
    for left, right, result in merges:
        beyond = sizes[right] + max(open_reach.get(right, 0), inner_reach.get(right, 0))
        inner = max(open_reach.get(right, 0), inner_reach.get(right, 0))
        inner_reach[result] = max(inner_reach.get(result, 0), inner)
        open_reach[left] = max(open_reach.get(left, 0), beyond)
    return max([0, *open_reach.values(), *inner_reach.values()])


class MergeRanks:
    """Ranks of symbol pairs, looked up for whole arrays (open addressing)."""

    BITS = 20

    def __init__(self, merges: list[tuple[int, int, int]]):
        keys = np.array([a << 32 | b for a, b, _ in merges] or [0], np.int64)
        self.keys = np.full(1 << self.BITS, -1, np.int64)
        self.ranks = np.full(1 << self.BITS, NEVER, np.int64)
        place, waiting = self._hash(keys), np.arange(len(merges))
        while len(waiting):
            free = waiting[self.keys[place[waiting]] == -1]
            put = free[np.unique(place[free], return_index=True)[1]]
            self.keys[place[put]], self.ranks[place[put]] = keys[put], put
            waiting = np.setdiff1d(waiting, put, assume_unique=True)
            place[waiting] = (place[waiting] + 1) % len(self.keys)

    def _hash(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.BITS)).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        place = self._hash(keys)
        found = np.where(self.keys[place] == keys, self.ranks[place], NEVER)
        open_ = np.flatnonzero((self.keys[place] != keys) & (self.keys[place] != -1))
        while len(open_):
            place[open_] = (place[open_] + 1) % len(self.keys)
            hit = self.keys[place[open_]] == keys[open_]
            found[open_[hit]] = self.ranks[place[open_[hit]]]
            open_ = open_[~hit & (self.keys[place[open_]] != -1)]
        return found


class Encoder:
    """Text to token ids."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, vocab = spec["model"], spec["model"]["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        pairs = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        merges = [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        self.ranks = MergeRanks(merges)
        self.result = np.array([ab for _, _, ab in merges], np.int64)
        shown = byte_symbols()
        self.inside = np.array([vocab[c] for c in shown], np.int64)
        self.last = np.array([vocab[c + suffix] for c in shown], np.int64)
        sizes = dict.fromkeys([*self.inside.tolist(), *self.last.tolist()], 1)
        for a, b, ab in merges:
            sizes[ab] = sizes[a] + sizes[b]
        self.sizes = np.zeros(max(vocab.values()) + 1, np.int64)
        self.sizes[list(sizes)] = list(sizes.values())
        self.lookahead = sufficient_lookahead(merges, sizes) + max(sizes.values())
        self.window = 4 * self.lookahead
        self.special = {t["content"]: t["id"].to_bytes(4, "little") for t in spec["added_tokens"]}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        words = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
        self.word_pattern = regex.compile(words)
        # Which characters are letters, and their lower case, differs between Unicode versions; beyond ASCII the library's own tables count.
        self.normalizer = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
        self.splitter = pre_tokenizers.Split(Regex(words), "removed", invert=True)
        self.words: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = dict(self.special)

    def merge(self, symbols: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merges many words side by side; ``owner`` numbers each symbol's word.

        Each pass merges every word's best-ranked pair wherever it stands, from
        the left; pairs that arise from it rank later, as a merge list adds them later."""
        place = np.arange(len(symbols))
        done = []
        while len(symbols):
            new_word = np.append(True, owner[1:] != owner[:-1])
            ranks = np.append(self.ranks(symbols[:-1], symbols[1:]), NEVER)
            ranks[:-1][new_word[1:]] = NEVER
            starts = np.flatnonzero(new_word)
            best = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(np.append(starts, len(symbols))))
            hit = (ranks == best) & (best != NEVER)
            at = np.flatnonzero(hit)
            run_start = np.append(True, np.diff(at) != 1)[: len(at)]
            in_run = np.arange(len(at)) - np.maximum.accumulate(np.where(run_start, np.arange(len(at)), 0))
            at = at[in_run % 2 == 0]  # of overlapping pairs the left one
            symbols[at] = self.result[ranks[at]]
            ready = best == NEVER
            done.append((symbols[ready], owner[ready], place[ready]))
            keep = ~ready
            keep[at + 1] = False
            symbols, owner, place = symbols[keep], owner[keep], place[keep]
        if not done:
            return symbols, owner
        symbols, owner, place = map(np.concatenate, zip(*done))
        order = np.argsort(place)
        return symbols[order], owner[order]

    def transduce(self, words: list[bytes]) -> list[bytes]:
        """Each word's ids. All words advance together, a window at a time; a
        word that goes on beyond its window gives up only its stable tokens."""
        raw = np.frombuffer(b"".join(words), np.uint8)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(sizes)
        at = ends - sizes
        tokens, owners = [], []
        active = np.flatnonzero(sizes)
        while len(active):
            held = np.minimum(ends[active] - at[active], self.window)
            owner = np.repeat(active, held)
            places = np.arange(len(owner)) - np.repeat(np.cumsum(held) - held, held) + at[owner]
            symbols = np.where(places == ends[owner] - 1, self.last[raw[places]], self.inside[raw[places]])
            found, owner = self.merge(symbols, owner)
            read = np.cumsum(self.sizes[found])  # symbols up to each token's end, over all words
            stop = np.zeros(len(words), np.int64)
            stop[active] = np.cumsum(held)
            going_on = np.zeros(len(words), bool)
            going_on[active] = at[active] + held < ends[active]
            stable = ~going_on[owner] | (read + self.lookahead <= stop[owner])
            tokens.append(found[stable])
            owners.append(owner[stable])
            at += np.bincount(owner[stable], self.sizes[found[stable]], len(words)).astype(np.int64)
            active = active[at[active] < ends[active]]
        if not tokens:
            return [b""] * len(words)
        owner, ids = np.concatenate(owners), np.concatenate(tokens)
        joined = ids[np.argsort(owner, kind="stable")].astype("<u4").tobytes()
        cuts = np.append(0, np.cumsum(np.bincount(owner, minlength=len(words)))) * 4
        return [joined[a:b] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]

    def split_words(self, piece: str) -> list[str]:
        """Normalised words of a text without white space."""
        if not piece.isascii():
            return [word for word, _ in self.splitter.pre_tokenize_str(self.normalizer.normalize_str(piece))]
        piece = piece.lower()
        return [piece] if piece.isalpha() else self.word_pattern.findall(piece)

    def learn(self, pieces: set[str]) -> None:
        """Encodes ``pieces`` that are not remembered."""
        if len(self.words) > REMEMBERED:
            self.words.clear()
        split = {piece: self.split_words(piece) for piece in pieces}
        new = [w for w in set(itertools.chain.from_iterable(split.values())) if w not in self.words]
        self.words.update(zip(new, self.transduce([w.encode("utf-8", "replace") for w in new])))
        known = self.words.__getitem__
        for piece, words in split.items():
            self.pieces[piece] = known(words[0]) if len(words) == 1 else b"".join(map(known, words))

    def separate(self, text: str) -> list[str]:
        """The text's pieces between white space, special tokens by themselves."""
        if "<" in text and len(parts := self.special_pattern.split(text)) > 1:
            return [x for part in parts for x in ([part] if part in self.special else self.separate(part))]
        # str.split() also separates at four control characters that are no white space.
        return [x for x in regex.split(r"\s+", text) if x] if CONTROL_SEPARATORS.search(text) else text.split()

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Ids of whole texts, as little-endian unsigned 32-bit integers."""
        texts = iter(texts)
        while True:
            block, size = [], 0
            for text in texts:
                block.append(self.separate(text or ""))
                size += len(block[-1])
                if size >= BLOCK:
                    break
            if not block:
                return
            if len(self.pieces) > REMEMBERED:
                self.pieces = dict(self.special)
            looked_up = [list(map(self.pieces.get, pieces)) for pieces in block]
            self.learn({p for pieces, ids in zip(block, looked_up) for p, i in zip(pieces, ids) if i is None})
            for pieces, ids in zip(block, looked_up):
                yield b"".join([self.pieces[p] if i is None else i for p, i in zip(pieces, ids)])


class Decoder:
    """Token ids to text, the way the vocabulary file's decoder writes it:
    without one, the vocabulary entries themselves, one space apart."""

    BLOCK = 65_536

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        if spec.get("decoder"):
            raise ValueError("the vocabulary file names a decoder; only plain entries are supported")
        entries = {**spec["model"]["vocab"], **{t["content"]: t["id"] for t in spec["added_tokens"]}}
        self.entries = [b""] * (max(entries.values()) + 1)
        for entry, token in entries.items():
            self.entries[token] = entry.encode("utf-8")

    def decode(self, ids: bytes) -> Iterator[str]:
        """The text in blocks; bytes of a character cut off by a block wait for the next."""
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        tokens = np.frombuffer(ids, "<u4")
        entries = self.entries
        for at in range(0, len(tokens), self.BLOCK):
            joined = b" ".join([entries[i] for i in tokens[at : at + self.BLOCK].tolist()])
            yield machine.decode(b" " + joined if at else joined)
        yield machine.decode(b"", final=True)


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default that of TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def with_tokens(docs: DataFrame, vocabulary: str, folder: str | None = None, text_col: str = "text") -> DataFrame:
    """``docs`` with ``token_ids``: each text's ids as little-endian unsigned
    32-bit integers in one binary value."""

    def start():
        encoder = Encoder(vocabulary_path(vocabulary, folder))

        def compute(texts: pd.Series) -> dict[str, list]:
            return {"token_ids": list(encoder.encode(texts))}

        return compute

    return with_text_columns(docs, [text_col], "token_ids binary", start)


def with_decoded_text(rows: DataFrame, vocabulary: str, folder: str | None = None) -> DataFrame:
    """``rows`` with ``decoded``, the text of their ``token_ids`` (null: empty)."""

    def start():
        decoder = Decoder(vocabulary_path(vocabulary, folder))

        def compute(ids: pd.Series) -> dict[str, list]:
            return {"decoded": ["".join(decoder.decode(i or b"")) for i in ids]}

        return compute

    return with_text_columns(rows, ["token_ids"], "decoded string", start)


def with_digests(docs: DataFrame, vocabulary: str, folder: str | None = None, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``: digests of
    the token ids (little-endian unsigned 32-bit integers) and of the text they
    decode to (UTF-8), for checking a corpus without keeping either."""

    def start():
        encoder, decoder = Encoder(vocabulary_path(vocabulary, folder)), Decoder(vocabulary_path(vocabulary, folder))

        def compute(texts: pd.Series) -> dict[str, list]:
            out: dict[str, list] = {"n_tokens": [], "ids_sha256": [], "decoded_sha256": []}
            for ids in encoder.encode(texts):
                digest = hashlib.sha256()
                for block in decoder.decode(ids):
                    digest.update(block.encode("utf-8"))
                out["n_tokens"].append(len(ids) // 4)
                out["ids_sha256"].append(hashlib.sha256(ids).hexdigest())
                out["decoded_sha256"].append(digest.hexdigest())
            return out

        return compute

    return with_text_columns(docs, [text_col], "n_tokens long, ids_sha256 string, decoded_sha256 string", start)
