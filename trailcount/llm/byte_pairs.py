"""Byte-pair ids of texts with the 50k vocabulary of a tokenizer folder."""

from __future__ import annotations

import base64
import os

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: The vocabulary's split pattern, and its one special token.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}


class BytePairs:
    """Gives the ids of ``byte_bpe_50k.json``, found with the faster reader of its rank file.

    That reader gives up on white space of many thousand characters in a row; such
    texts go through the first one.
    """

    _loaded: dict[str, BytePairs] = {}

    def __init__(self, folder: str):
        self._folder = folder
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self._fast = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)

    @classmethod
    def load(cls, folder: str) -> BytePairs:
        """The tokenizer of a folder, read once by each Python worker."""
        if folder not in cls._loaded:
            cls._loaded[folder] = cls(folder)
        return cls._loaded[folder]

    def encode(self, text: str) -> np.ndarray:
        try:
            return self._fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            return self._encode_slowly(text, plain=False)

    def encode_plain(self, text: str) -> np.ndarray:
        """As ``encode``, with the special token's own string taken as text."""
        try:
            return self._fast.encode_to_numpy(text, disallowed_special=())
        except ValueError:
            return self._encode_slowly(text, plain=True)

    def _encode_slowly(self, text: str, plain: bool) -> np.ndarray:
        slow = Tokenizer.from_file(os.path.join(self._folder, "byte_bpe_50k.json"))
        slow.encode_special_tokens = plain
        return np.array(slow.encode(text, add_special_tokens=False).ids, np.uint32)

    @property
    def token_bytes(self) -> list[bytes]:
        """Each id's bytes."""
        return [self._fast.decode_single_token_bytes(i) for i in range(self._fast.n_vocab)]
