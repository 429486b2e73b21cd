"""Token ids of whole texts, with the ids of repeated words kept instead of computed again.

Both kinds of vocabulary split a text before they merge its characters, and never join text across
a single space. The ids of a text are therefore the ids of its words one after the other. Texts for
which that doesn't hold are encoded in one piece: those that spell out a special token of the
tokenizer or hold control separators and, where white space itself gets ids, those with runs of white space.
"""

from __future__ import annotations

import json
import os
import struct
from functools import lru_cache

import regex
import tiktoken
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

ID_BYTES = 4

# How a byte-level vocabulary without a pattern of its own splits a text.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Below this character nothing depends on composition or on a letter's place in its word.
_PLAIN_END = "\u0250"


def _byte_characters() -> dict[int, int]:
    """The character that stands for each byte: itself if visible, else the next one from U+0100."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: 0x100 + k for k, b in enumerate(hidden)}


def _little_endian(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class _Runs(Exception):
    """The text has white space that doesn't stand alone between two words."""


class WordEncoder(dict):
    """Little-endian unsigned 32-bit ids by word; holds at most ``kept_words`` words."""

    def __init__(self, path: str, kept_words: int = 500_000):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        # Python takes the four ASCII separators for white space, the vocabularies don't.
        self.whole = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()] + list("\x1c\x1d\x1e\x1f")
        self.spaces_count = isinstance(self.tokenizer.pre_tokenizer, ByteLevel)
        self.kept_words = kept_words
        self.characters = _byte_characters()
        if self.spaces_count:
            # Its ids are in order of its merges, so they are ranks for the faster byte-pair library.
            codes = {chr(c): b for b, c in ({b: b for b in range(256)} | self.characters).items()}
            ranks = {bytes(codes[c] for c in token): i for token, i in self.tokenizer.get_vocab(with_added_tokens=False).items()
                     if token not in self.whole}
            self.merge = tiktoken.Encoding(path, pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        else:
            pattern = json.loads(self.tokenizer.to_str())["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
            self.pieces = regex.compile(pattern).findall
            self.model = self.tokenizer.model

    def _ids(self, text: str) -> bytes:
        """The ids of a text without special tokens; plain words skip the tokenizer's first steps."""
        if self.spaces_count:
            return _little_endian(self.merge(text))
        if len(text) < 50 and max(text) < _PLAIN_END:
            if text.isascii():  # every visible character stands for itself
                pieces = self.pieces(text.lower()) if not text.isalpha() else (text.lower(),)
            else:
                pieces = [p.encode().decode("latin-1").translate(self.characters) for p in self.pieces(text.lower())]
            if text.isprintable():
                return _little_endian([token.id for piece in pieces for token in self.model.tokenize(piece)])
        return self._whole(text)

    def _whole(self, text: str) -> bytes:
        return _little_endian(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def __missing__(self, word: str) -> bytes:
        if self.spaces_count:
            if not word or word[0].isspace() or word[-1].isspace():
                raise _Runs
            ids = self._ids(f" {word}")
        else:
            ids = self._ids(word)
        if len(self) < self.kept_words:
            self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """The ids of one text; a null text has none."""
        if not text:
            return b""
        if any(s in text for s in self.whole):
            return self._whole(text)
        try:
            if not self.spaces_count:
                return b"".join(map(self.__getitem__, text.split()))
            first, *words = text.split(" ")
            if not first or first[-1].isspace():
                raise _Runs
            return self._ids(first) + b"".join(map(self.__getitem__, words))
        except _Runs:
            return self._ids(text)


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """One encoder for each vocabulary file and worker process, kept from task to task."""
    return WordEncoder(path)
