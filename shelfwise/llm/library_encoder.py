"""Token ids of whole texts by the tokenizers library, each different word encoded once per worker."""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfwise.llm.bpe import REMEMBERED_WORDS, TextEncoder

WORDS_AT_ONCE = 2000


class LibraryEncoder(TextEncoder):
    """Encodes the words that it doesn't remember together, many with one call.

    Texts arrive here in normal form and cut into words, so the library is
    left with the merges alone.
    """

    def __init__(self, definition: str, remembered: int = REMEMBERED_WORDS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for each core already
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        super().__init__(definition, remembered)
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = True  # special tokens are already cut out of the text
        self.tokenizer.normalizer = normalizers.Sequence([])
        self.tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        # A token's characters stand for one byte each, so lengths tell which tokens make up a word.
        ids, suffix = self.spec["model"]["vocab"], self.spec["model"]["end_of_word_suffix"]
        self.token_bytes = np.zeros(max(ids.values()) + 1, "i8")
        self.token_bytes[[*ids.values()]] = [len(token.removesuffix(suffix)) for token in ids]

    def learn(self, words: list[str]) -> None:
        """Remember the ids of new words; those of more than letters are put together from their pieces."""
        mixed = {w: self.pieces.findall(w) for w in words if not w.isalpha()}
        new = [*{w for w in words if w not in mixed}.union(*mixed.values()).difference(self)]
        for first in range(0, len(new), WORDS_AT_ONCE):
            part = new[first:first + WORDS_AT_ONCE]
            ids = np.array(self.tokenizer.encode_batch_fast([" ".join(part)], add_special_tokens=False)[0].ids, "<u4")
            ends = np.searchsorted(np.cumsum(self.token_bytes[ids]), np.cumsum([len(w.encode()) for w in part])) + 1
            packed, ends = ids.tobytes(), (4 * ends).tolist()
            self.update((w, packed[s:e]) for w, s, e in zip(part, [0, *ends], ends))
        self.update((w, b"".join(map(self.__getitem__, pieces))) for w, pieces in mixed.items())

    def encode_all(self, texts: list[str | None]) -> list[bytes]:
        """Packed ids of whole texts."""
        words = [*map(self.words_of, texts)]
        found = pa.array([*chain.from_iterable(words)], pa.string()).dictionary_encode()
        different = found.dictionary.to_pylist()
        if len(self) >= self.remembered:
            self.restart()
        self.learn([w for w in different if w not in self])
        packed = pa.array([*map(self.__getitem__, different)], pa.binary()).take(found.indices)
        ends = np.cumsum([0, *map(len, words)], dtype="i4")
        return pc.binary_join(pa.ListArray.from_arrays(ends, packed), b"").to_pylist()


@lru_cache(maxsize=2)
def load(definition: str) -> LibraryEncoder:
    """The worker's encoder for a tokenizer definition."""
    return LibraryEncoder(definition)
