"""A common interface for ``tokenizers`` (.json) and ``sentencepiece`` (.model) tokenizer files."""

import os
from abc import ABC, abstractmethod
from collections.abc import Iterator
from functools import cached_property
from itertools import groupby
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillhouse.llm.word_encoder import WordEncoder

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


class Vocabulary(ABC):
    """A tokenizer that encodes without adding special tokens, truncating or padding.

    It is serialized as the raw file contents, which each Python worker loads once.
    """

    def __init__(self, content: bytes):
        self.content = content

    @abstractmethod
    def ids(self, text: str) -> list[int]:
        """Return the token ids of the text."""

    @abstractmethod
    def units(self, text: str) -> Iterator[tuple[int, int, int]]:
        """Yield ``(start, end, n_tokens)`` for each unit in order, with offsets in code points.

        If the encodings of two overlapping chunks share an interior unit, concatenating the first
        up to that unit with the second from that unit on gives the encoding of the combined text.
        """


class SentencePieceVocabulary(Vocabulary):
    """A SentencePiece BPE model, where each token is a unit.

    A token sequence is a valid BPE encoding if and only if every adjacent pair re-encodes to itself
    in isolation: the first merge across the pair's boundary would also occur without any context.
    After splicing at a shared token, every adjacent pair comes from one of the two encodings.
    """

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.content)

    def ids(self, text: str) -> list[int]:
        return self._processor.encode(text)

    def units(self, text: str) -> Iterator[tuple[int, int, int]]:
        offsets = self._processor.encode(text, out_type="offset_mapping")["offsets"]
        return ((start, end, 1) for start, end in offsets)


class JsonVocabulary(Vocabulary):
    """A ``tokenizers`` JSON tokenizer, where each pre-tokenized word is a unit.

    It splits from left to right and encodes each word independently, so once two encodings agree
    on a word, they agree on all subsequent words.
    """

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def units(self, text: str) -> Iterator[tuple[int, int, int]]:
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        for _, tokens in groupby(
            zip(encoding.word_ids, encoding.offsets), lambda token: token[0]
        ):
            offsets = [offset for _, offset in tokens]
            yield offsets[0][0], offsets[-1][1], len(offsets)

    @cached_property
    def by_words(self) -> WordEncoder:
        """A word-level encoder whose cache lasts for the lifetime of the Python worker."""
        return WordEncoder(self._tokenizer)


def broadcast_vocabulary(spark: SparkSession, tokenizer_file: str) -> Broadcast:
    """Broadcast a tokenizer to the executors. Relative paths resolve against ``$TOKENIZER_DIR``."""
    path = Path(os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), tokenizer_file)
    class_by_suffix = {".model": SentencePieceVocabulary, ".json": JsonVocabulary}
    if path.suffix not in class_by_suffix:
        raise ValueError(f"{tokenizer_file} is neither a .model nor a .json tokenizer")
    return spark.sparkContext.broadcast(class_by_suffix[path.suffix](path.read_bytes()))
