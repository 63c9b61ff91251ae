"""Cached word-by-word tokenization, which is fast because most words are cache hits."""

import string
import struct

import numpy as np
from tokenizers import Tokenizer

REMEMBERED_WORDS = 520_000
MAX_CACHED_WORD_LENGTH = 32

# Normalization never composes two Latin letters, but may compose one with a combining accent.
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x250))))
_ACCENT_FIRST_BYTES = (b"\xcc", b"\xcd")
_LETTER, _MARK = 1, 4


def serialize_token_ids(token_ids: list[int]) -> bytes:
    """Serialize token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


class WordEncoder(dict):
    """An encoder that caches token ids per word, for tokenizers that split on and drop whitespace.

    To avoid separate cache entries for "Word," and "word", it probes whether the tokenizer is
    case-insensitive, which punctuation it splits off a word, and which letters it keeps together.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._tokenize = tokenizer.model.tokenize
        added_tokens = [
            token.content.lower()
            for token in tokenizer.get_added_tokens_decoder().values()
        ]
        normalized = {
            char: "".join(self._units(char))
            for char in _LATIN_LETTERS + string.punctuation
        }
        probe = normalized["a"]
        if self._units(" a\na") != [probe, probe] or any(
            " " in token or token.isalpha() for token in added_tokens
        ):
            raise ValueError("this tokenizer cannot encode word by word")

        self._spellings = str.maketrans(normalized)
        self._letters = {
            c
            for c in _LATIN_LETTERS
            if self._units(f"a{c}a") == [probe + normalized[c] + probe]
        }
        punctuation = set(string.punctuation).difference("'", *added_tokens)
        byte_classes = {
            ord(c): _MARK
            for c in punctuation
            if self._units(f"a{c}a") == [probe, normalized[c], probe]
        }
        byte_classes |= {
            ord(c): _LETTER for c in self._letters.intersection(string.ascii_letters)
        }
        self._byte_kinds = bytes(byte_classes.get(byte, 0) for byte in range(256))
        self._ignores_case = all(
            normalized[c] == normalized[c.lower()] for c in string.ascii_uppercase
        )
        self._case_matters_near = [*_ACCENT_FIRST_BYTES, *map(str.encode, added_tokens)]

    def encode(self, text: bytes) -> bytes:
        """Encode UTF-8 text as token ids in the :func:`serialize_token_ids` format."""
        lowered = text.lower()
        if self._ignores_case and not any(
            pattern in lowered for pattern in self._case_matters_near
        ):
            text = lowered
        byte_classes = np.frombuffer(text.translate(self._byte_kinds), np.int8)
        word_ends = (
            np.flatnonzero(byte_classes[1:] - byte_classes[:-1] == _MARK - _LETTER) + 1
        )
        spaced_text = np.insert(
            np.frombuffer(text, np.uint8), word_ends, ord(" ")
        ).tobytes()
        return b"".join(map(self.__getitem__, spaced_text.split()))

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if self._letters.issuperset(text):
            # Skip the normalizer and pre-tokenizer: they dominate runtime and would yield one unit.
            token_ids = serialize_token_ids(
                [token.id for token in self._tokenize(text.translate(self._spellings))]
            )
        else:
            token_ids = serialize_token_ids(
                self._tokenizer.encode(text, add_special_tokens=False).ids
            )
        if len(self) >= REMEMBERED_WORDS:
            # Evict the newest entries, since frequent words tend to be cached first.
            for _ in range(REMEMBERED_WORDS // 8):
                self.popitem()
        if len(word) <= MAX_CACHED_WORD_LENGTH:
            self[word] = token_ids
        return token_ids

    def _units(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return (
            [unit for unit, _ in pre_tokenizer.pre_tokenize_str(text)]
            if pre_tokenizer
            else [text]
        )
