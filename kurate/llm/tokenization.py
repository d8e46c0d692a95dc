"""Encoding with the tokenizers library inside Spark tasks."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator

import numpy as np

from kurate.llm.bpe import byte_symbols

#: Parts remembered by a task, and the longest of them; the store starts anew when full.
REMEMBERED, LONGEST = 500_000, 64
#: Characters split at a time, which bounds memory for very long texts.
SLICE = 1_000_000
BEFORE_WORD = re.compile(r" (?=\S)")
#: ASCII, Latin letters and common punctuation: their kinds are the same in every Unicode version.
PLAIN = re.compile("[\t\n\r -~¡-ɏ‐-‧‰-⁞€]*")
LETTERS, NUMBERS = "A-Za-zªµºÀ-ÖØ-öø-ɏ", "0-9²³¹¼-¾"
#: Byte-level splitting of plain text into the parts that are merged on their own.
PARTS = re.compile(
    rf"'(?:[stmd]|re|ve|ll)| ?[{LETTERS}]+| ?[{NUMBERS}]+| ?[^{LETTERS}{NUMBERS}\s]+|\s+(?!\S)|\s+"
)


class PartIds(dict):
    """The ids of a part of text, from the library's BPE model when first asked for."""

    def __init__(self, tokenizer):
        self.tokenize = tokenizer.model.tokenize
        self.symbols = "".join(byte_symbols())
        self.ids = [i.to_bytes(4, "little") for i in range(tokenizer.get_vocab_size())]

    def __missing__(self, part: str) -> bytes:
        shown = part.encode("utf-8").decode("latin-1").translate(self.symbols)
        found = b"".join([self.ids[token.id] for token in self.tokenize(shown)])
        if len(part) <= LONGEST:
            if len(self) >= REMEMBERED:
                self.clear()
            self[part] = found
        return found


class LibraryEncoder:
    """Text to token ids by a byte-level BPE ``tokenizer.json``, without special
    tokens being added, truncation or padding.

    Plain texts are split here and each distinct part goes to the library's BPE
    model once, which saves most of the library's cost for a text. Texts with
    other characters or special tokens go through all of the library's steps."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses all cores
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(path)
        splitter = self.tokenizer.pre_tokenizer
        if self.tokenizer.normalizer or not isinstance(splitter, ByteLevel) or splitter.add_prefix_space or not splitter.use_regex:
            raise ValueError(f"{path} does more than plain byte-level splitting before the merges")
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.parts = PartIds(self.tokenizer)

    def _plain(self, text: str) -> Iterator[bytes]:
        """Ids of a plain text, in slices that end before a word's space, where a part always ends."""
        at = 0
        while at < len(text):
            cut = BEFORE_WORD.search(text, at + SLICE)
            end = cut.start() if cut else len(text)
            yield b"".join(map(self.parts.__getitem__, PARTS.findall(text, at, end)))
            at = end

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Ids as little-endian unsigned 32-bit integers; a null text counts as an empty one."""
        for text in texts:
            text = text or ""
            if PLAIN.fullmatch(text) and not any(token in text for token in self.added):
                yield b"".join(self._plain(text))
            else:
                found = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
                yield np.array(found.ids, "<u4").tobytes()
