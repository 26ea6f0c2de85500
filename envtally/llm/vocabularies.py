"""Pretrained tokenizer vocabularies for encoding individual words."""

from __future__ import annotations

import base64
import os
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import numpy as np
import sentencepiece
import tiktoken

DEFAULT_VOCABULARY_FILE = "piece_bpe_32k.model"
# Standard pre-tokenization pattern, applied before the byte-level BPE merges.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class Tokenizer(NamedTuple):
    """``encode`` tokenizes each word with a leading space; ``is_fallback`` flags raw-byte ids."""

    encode: Callable[[list[str]], list[list[int]]]
    is_fallback: np.ndarray


def _load_sentencepiece(contents: bytes) -> Tokenizer:
    model = sentencepiece.SentencePieceProcessor(model_proto=contents)
    token_ids = list(range(model.vocab_size()))
    is_fallback = np.logical_or(model.is_byte(token_ids), model.is_unknown(token_ids))
    return Tokenizer(lambda words: model.encode(words, num_threads=1), is_fallback)


def _load_tiktoken(contents: bytes) -> Tokenizer:
    """Load a byte-level vocabulary, treating tokens that are not valid UTF-8 as fallback tokens."""
    lines = map(bytes.split, contents.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    model = tiktoken.Encoding(
        "ranks", pat_str=_PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    is_fallback = np.zeros(max(ranks.values()) + 1, bool)
    for token, rank in ranks.items():
        is_fallback[rank] = token.decode(errors="ignore").encode() != token
    return Tokenizer(
        lambda words: [model.encode_ordinary(f" {w}") for w in words], is_fallback
    )


_LOADERS = {".model": _load_sentencepiece, ".tiktoken": _load_tiktoken}


@dataclass(frozen=True)
class Vocabulary:
    """Vocabulary file contents, serialized with each task so executors do not need the file."""

    suffix: str
    contents: bytes

    @classmethod
    def read(cls, path: str | None = None) -> Vocabulary:
        """Read a SentencePiece ``.model`` file or a ``.tiktoken`` rank file.

        Defaults to ``DEFAULT_VOCABULARY_FILE`` in the ``$TOKENIZER_DIR`` directory.
        """
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY_FILE)
        )
        if file.suffix not in _LOADERS:
            raise ValueError(
                f"{file} is none of the vocabulary formats {', '.join(_LOADERS)}"
            )
        return cls(file.suffix, file.read_bytes())

    def load(self) -> Tokenizer:
        return _LOADERS[self.suffix](self.contents)
