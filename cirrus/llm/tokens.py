"""Token ids of whole texts by a tokenizer file, with a memory for words that come again."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

# Words remembered by one Python worker, at most (about 170 bytes each); then it starts anew.
MAX_WORDS = 1_000_000
# Texts with these characters are encoded whole: word splitting and lower case may differ there
# between libraries, or depend on the neighbours.
UNCOMMON = r"[\x1c-\x1f\x{130}]|[^\x{0}-\x{24f}\x{2000}-\x{2bff}]"
# A full stop or comma next to another mark is cut off together with it.
JOINED_MARKS = r"[.,][^\s\x85\xa0A-Za-zÀ-ÖØ-öø-ÿ0-9]|[^\s\x85\xa0A-Za-zÀ-ÖØ-öø-ÿ0-9][.,]"
LETTERS = re.compile("[a-zß-öø-ÿ]+")
# Characters encoded in one go.
BLOCK = 4_000_000


def byte_alphabet() -> dict[int, int]:
    """The character that stands for each byte in byte-level vocabularies: itself where it can be seen, else 256 and up."""
    seen = {*range(33, 127), *range(161, 173), *range(174, 256)}
    return {byte: 256 + i for i, byte in enumerate(b for b in range(256) if b not in seen)}


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, as ``Tokenizer.encode`` does without special tokens.

    Where a tokenizer drops white space, words are encoded on their own, and most words of a
    corpus come many times: each is encoded once and remembered, in small letters if the
    tokenizer ignores case. Other tokenizers, and texts in which a special token may occur, are
    encoded whole.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.specials = tuple(t.content for t in self.tokenizer.get_added_tokens_decoder().values())
        self.words = _Words(self.whole, self.tokenizer)
        self.by_word = self.whole(" Some\n\nwords, IT'S\t12 ") == b"".join(map(self.whole, ("some", "words", ",", "it's", "12")))

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, texts: Sequence[str | None]) -> list[bytes]:
        """The ids of each text; NULL counts as empty."""
        texts = ["" if text is None else text for text in texts]
        out, first, size = [], 0, 0
        for at, text in enumerate(texts):
            size += len(text)
            if size >= BLOCK or at + 1 == len(texts):
                out += self._encode_block(texts[first:at + 1])
                first, size = at + 1, 0
        return out

    def _encode_block(self, texts: list[str]) -> list[bytes]:
        column = pa.array(texts, pa.large_string())
        whole = pc.match_substring_regex(column, UNCOMMON).to_numpy(zero_copy_only=False) | (not self.by_word)
        for special in self.specials:
            whole |= pc.match_substring(column, special).to_numpy(zero_copy_only=False)
        column = pc.utf8_lower(pc.if_else(pa.array(whole), "", column))
        apart = column
        for mark in ".,":
            apart = pc.replace_substring(apart, mark, f" {mark} ")
        words = pc.utf8_split_whitespace(pc.if_else(pc.match_substring_regex(column, JOINED_MARKS), column, apart))
        # Look up each different word once, then copy its ids to all its places.
        places = words.flatten().dictionary_encode()
        if len(self.words) > MAX_WORDS:
            self.words.clear()
        found = [self.words[word] for word in places.dictionary.to_pylist()]
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        starts, at = np.cumsum(sizes) - sizes, places.indices.to_numpy()
        ends = np.concatenate(([0], np.cumsum(sizes[at])))
        ids = np.frombuffer(b"".join(found), "<u4")[np.repeat(starts[at] - ends[:-1], sizes[at]) + np.arange(ends[-1])].tobytes()
        bounds = (4 * ends[words.offsets.to_numpy()]).tolist()
        return [self.whole(text) if odd else ids[a:b] for text, odd, a, b in zip(texts, whole, bounds, bounds[1:])]


class _Words(dict):
    """Ids by word, encoded when first asked for."""

    def __init__(self, whole: Callable[[str], bytes], tokenizer: Tokenizer):
        super().__init__()
        self.whole, self.model, self.alphabet = whole, tokenizer.model, byte_alphabet()
        # A word of small letters is a single piece for a byte-level model, if that agrees.
        self.plain = all(self._piece(word) == whole(word) for word in ("counterexamples", "größere", "à"))

    def _piece(self, word: str) -> bytes:
        symbols = word.encode().decode("latin-1").translate(self.alphabet)
        return np.array([t.id for t in self.model.tokenize(symbols)], "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if not word:
            return b""
        ids = self[word] = self._piece(word) if self.plain and LETTERS.fullmatch(word) else self.whole(word)
        return ids


@lru_cache(maxsize=2)
def text_encoder(definition: str) -> TextEncoder:
    """The encoder of a tokenizer definition, kept by a Python worker from task to task."""
    return TextEncoder(definition)


def shared_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast[str]:
    """The definition in the tokenizer file ``path``, sent to all executors once.

    Without ``path``: word_bpe_49k.json in the folder that TOKENIZER_DIR names.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())
