"""Byte-pair encoding of whole texts and decoding of token ids.

The vocabulary comes from a tokenizer's JSON file of the kind that lowers
case, drops white space and marks word ends with a suffix.  No token spans
white space there, so each distinct run of non-white characters is encoded
once per worker and remembered in a table of bounded size.
"""

from __future__ import annotations

import json
import struct
import unicodedata
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import regex
from pyspark.sql import DataFrame

from shelfwise.llm.arrow import add_columns

REMEMBERED_WORDS = 600_000
# str.split() also splits at these, which are not white space in Unicode.
SEPARATORS = regex.compile(r"[\x1c-\x1f]")
WHITE_SPACE = regex.compile(r"\s+")


def byte_characters() -> list[str]:
    """The printable character that stands for each byte value in byte-level vocabularies."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(rest)) for b in range(256)]


class TextEncoder(dict):
    """Cuts whole texts into words and remembers the words' ids.

    Maps white-space-free text to its token ids, packed as little-endian
    32-bit integers; subclasses say how new words are encoded.
    """

    def __init__(self, definition: str, remembered: int = REMEMBERED_WORDS):
        super().__init__()
        self.spec = json.loads(definition)
        if not self.spec["model"].get("end_of_word_suffix") or self.spec["decoder"]:
            raise ValueError("only vocabularies with a word-end suffix and no decoder are supported")
        self.remembered = remembered
        self.pieces = regex.compile(self.spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special = {t["content"]: t["id"] for t in self.spec["added_tokens"]}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.restart()

    def restart(self) -> None:
        """Forget all words; special tokens stay, with a blank before them that no word has."""
        self.clear()
        self.update((f" {name}", struct.pack("<I", i)) for name, i in self.special.items())

    def remember(self, word: str, packed: bytes) -> None:
        """Keep a word's ids; when the table is full it starts anew."""
        if len(self) >= self.remembered:
            self.restart()
        self[word] = packed

    def plain_words(self, text: str) -> list[str]:
        """Words of a text without special tokens."""
        if not text.isascii():
            text = unicodedata.normalize("NFC", text)
            if "Σ" in text:  # lower case is taken character by character, without the final form
                text = text.replace("Σ", "σ")
        text = text.lower()
        return [*filter(None, WHITE_SPACE.split(text))] if SEPARATORS.search(text) else text.split()

    def words_of(self, text: str | None) -> list[str]:
        """Keys of a whole text's words; special tokens written out in it keep their own ids."""
        if not text:
            return []
        if not self.special_pattern or not self.special_pattern.search(text):
            return self.plain_words(text)
        return [word for part in self.special_pattern.split(text)
                for word in ([f" {part}"] if part in self.special else self.plain_words(part))]


class WordPairEncoder(TextEncoder):
    """Byte-pair encoding of words by a queue of merges, and decoding."""

    def __init__(self, definition: str, remembered: int = REMEMBERED_WORDS):
        super().__init__(definition, remembered)
        model = self.spec["model"]
        ids, suffix = model["vocab"], model["end_of_word_suffix"]
        self.inner = [ids[c] for c in byte_characters()]
        self.last = [ids[c + suffix] for c in byte_characters()]
        self.words = {i: w for w, i in ids.items()} | {i: w for w, i in self.special.items()}
        self.base = max(ids.values()) + 1
        self.merges = {ids[a] * self.base + ids[b]: rank for rank, (a, b) in enumerate(model["merges"])}
        self.products = [ids[a + b] for a, b in model["merges"]]

    def merged(self, symbols: list[int]) -> list[int]:
        """``symbols`` after all merges, lowest rank first and leftmost among equals.

        The symbols form a doubly linked list.  The queue holds candidate
        merges as one number each, the rank above the position; an entry
        whose two symbols have changed meanwhile is stale and skipped.
        """
        rank_of, base, end = self.merges.get, self.base, len(symbols)
        following, previous = [*range(1, end + 1)], [*range(-1, end - 1)]
        queue = [rank << 32 | at for at, (left, right) in enumerate(pairwise(symbols))
                 if (rank := rank_of(left * base + right)) is not None]
        heapify(queue)
        while queue:
            first = heappop(queue)
            at = first & 0xFFFFFFFF
            right = following[at]
            if right == end or symbols[at] < 0 or rank_of(symbols[at] * base + symbols[right]) != first >> 32:
                continue
            symbol = symbols[at] = self.products[first >> 32]
            symbols[right] = -1
            after = following[at] = following[right]
            if after < end:
                previous[after] = at
                if (rank := rank_of(symbol * base + symbols[after])) is not None:
                    heappush(queue, rank << 32 | at)
            before = previous[at]
            if before >= 0 and (rank := rank_of(symbols[before] * base + symbol)) is not None:
                heappush(queue, rank << 32 | before)
        return [s for s in symbols if s >= 0]

    def __missing__(self, word: str) -> bytes:
        pieces = [word] if word.isalpha() else self.pieces.findall(word)
        if pieces == [word]:
            *inner, last = word.encode()
            ids = self.merged([*map(self.inner.__getitem__, inner), self.last[last]])
            packed = struct.pack(f"<{len(ids)}I", *ids)
        else:
            packed = b"".join([self[piece] for piece in pieces])
        self.remember(word, packed)
        return packed

    def encode(self, text: str | None) -> bytes:
        """Packed ids of a whole text."""
        return b"".join(map(self.__getitem__, self.words_of(text)))

    def decode(self, packed: bytes) -> str:
        """The tokens' vocabulary strings one after another, separated by spaces."""
        return " ".join(map(self.words.__getitem__, np.frombuffer(packed, "<u4").tolist()))


@lru_cache(maxsize=2)
def load(definition: str) -> WordPairEncoder:
    """The worker's encoder for a tokenizer definition."""
    return WordPairEncoder(definition)


def encode(docs: DataFrame, definition: str, text: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` (packed little-endian 32-bit integers) and ``n_tokens``.

    ``definition`` is the content of the tokenizer's JSON file.  A null or
    empty text has no tokens.  Rows are independent of each other, so
    repeated rows and repeated ids need no care; columns named like the
    added ones are replaced.
    """
    def compute(texts):
        packed = [*map(load(definition).encode, texts)]
        return packed, [len(p) // 4 for p in packed]

    return add_columns(docs, [text], "token_ids binary, n_tokens bigint", compute)


def decode(tokens: DataFrame, definition: str, ids: str = "token_ids") -> DataFrame:
    """``tokens`` with ``decoded``, the text of its packed ids; null ids give an empty text."""
    return add_columns(tokens, [ids], "decoded string", lambda packed: ([load(definition).decode(p or b"") for p in packed],))


def round_trip(docs: DataFrame, definition: str, text: str = "text") -> DataFrame:
    """``docs`` with its text replaced by ``token_ids``, ``n_tokens`` and ``decoded``.

    The same as :func:`encode` and then :func:`decode`, in one Python worker
    for each task instead of two at once.
    """
    def compute(texts):
        packed = [*map(load(definition).encode, texts)]
        return packed, [len(p) // 4 for p in packed], [*map(load(definition).decode, packed)]

    return add_columns(docs, [text], "token_ids binary, n_tokens bigint, decoded string", compute, drop=(text,))
