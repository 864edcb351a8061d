"""Public tokenizers read from a folder that every executor has."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import tiktoken
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

#: How the byte-level tokenizer cuts a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BYTE_LEVEL, PIECES = "byte_bpe_50k", "piece_bpe_32k"
END_TEXT = "<|endoftext|>"
#: Longer runs of white space overflow the stack of the faster library.
LONG_SPACE = re.compile(r"\s{100000}")


@lru_cache(maxsize=1)
def byte_tokens(folder: str) -> list[bytes]:
    """The bytes of every id of the byte-level tokenizer, special ones excluded."""
    with open(os.path.join(folder, f"{BYTE_LEVEL}.tiktoken"), "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines]


@lru_cache(maxsize=2)
def byte_encoder(folder: str, special: bool = False) -> Callable[[str], list[int]]:
    """Text to ids of the byte-level tokenizer; with ``special``, the end mark's string counts as its id.

    Most texts go through tiktoken, which gives the same ids several times as fast.
    """
    tokens = byte_tokens(folder)
    fast = tiktoken.Encoding(
        BYTE_LEVEL, pat_str=PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={END_TEXT: len(tokens)}
    )
    slow = Tokenizer.from_file(os.path.join(folder, f"{BYTE_LEVEL}.json"))
    slow.encode_special_tokens = not special

    def encode(text: str) -> list[int]:
        if LONG_SPACE.search(text):
            return slow.encode(text, add_special_tokens=False).ids
        return fast.encode(text, allowed_special="all") if special else fast.encode_ordinary(text)

    return encode


@lru_cache(maxsize=1)
def piece_encoder(folder: str) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=os.path.join(folder, f"{PIECES}.model"))


@lru_cache(maxsize=1)
def piece_tokens(folder: str) -> list[bytes]:
    """The bytes that every piece id stands for; control ids stand for none."""
    model = piece_encoder(folder)

    def content(i: int) -> bytes:
        if model.is_byte(i):
            return bytes([int(model.id_to_piece(i)[1:-1], 16)])
        return b"" if model.is_control(i) or model.is_unknown(i) else model.id_to_piece(i).replace("▁", " ").encode()

    return [content(i) for i in range(model.get_piece_size())]


class Strings:
    """Byte strings by number, joined without a Python object for each."""

    def __init__(self, strings: list[bytes]):
        self.data = np.frombuffer(b"".join(strings), np.uint8)
        self.lengths = np.array([len(s) for s in strings])
        self.starts = np.cumsum(self.lengths) - self.lengths

    def joined(self, numbers: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The strings with these numbers as one, and where each ends in it."""
        lengths = self.lengths[numbers]
        ends = np.cumsum(lengths)
        return self.data[np.repeat(self.starts[numbers] - ends + lengths, lengths) + np.arange(lengths.sum())].tobytes(), ends
