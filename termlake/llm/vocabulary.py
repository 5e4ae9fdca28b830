"""Byte-level vocabularies as the tokenizers library stores them, and encoders over them."""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np

from termlake.llm.pieces import PieceEncoder

FILE = "byte_bpe_50k.json"


def vocabulary_file(folder: str | None = None) -> str:
    """The vocabulary's path in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], FILE)


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in such a file.

    Printable Latin-1 characters stand for themselves; the other bytes, in order, have the
    characters from U+0100 on.
    """
    own = [b for b in range(256) if chr(b).isprintable() and b not in (0x20, 0xA0, 0xAD)]
    others = [b for b in range(256) if b not in set(own)]
    return {chr(b): b for b in own} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """The tokens' bytes, the merges, and the special tokens of a vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            held = json.load(file)
        letters = byte_letters()
        self.special = {t["content"].encode(): t["id"] for t in held["added_tokens"]}
        ids = held["model"]["vocab"]
        size = max([*ids.values(), *self.special.values()]) + 1
        self.tokens = [b""] * size
        for token, i in ids.items():
            self.tokens[i] = bytes(letters[c] for c in token) if token.encode() not in self.special else token.encode()
        for token, i in self.special.items():
            self.tokens[i] = token
        self.size = np.array([len(t) for t in self.tokens], np.int64)
        self.merges = [m.split(" ") if isinstance(m, str) else m for m in held["model"]["merges"]]
        self.ids = ids
        self.letters = letters


@lru_cache(maxsize=2)
def library_encoder(path: str) -> PieceEncoder:
    """Encodes texts with the tokenizers library; one for each Python process."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    vocabulary = Vocabulary(path)
    apart = next(iter(vocabulary.special))
    visible = set(range(0x21, 0x7F)) | set(range(0xC3, 0xE1)) | set(range(0xE4, 0xF5))

    def encode(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        # A piece that starts with a space and a visible character is split off from whatever
        # stands before it; a special token keeps the others apart.
        joined, size = [], np.zeros(2 * len(pieces), np.int64)
        for i, piece in enumerate(pieces):
            if not (len(piece) > 1 and piece[0] == 0x20 and piece[1] in visible):
                joined.append(apart)
                size[2 * i] = len(apart)
            joined.append(piece)
            size[2 * i + 1] = len(piece)
        text = b"".join(joined).decode("utf-8")
        ids = np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.int64)
        token_ends = np.concatenate([[0], np.cumsum(vocabulary.size[ids])])
        at = np.searchsorted(token_ends, np.concatenate([[0], np.cumsum(size)]))
        own = np.repeat(np.arange(2 * len(pieces)) % 2 == 1, np.diff(at))
        return ids[own], np.diff(at)[1::2]

    return PieceEncoder(encode)
