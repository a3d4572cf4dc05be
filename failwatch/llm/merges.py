"""Byte-pair merge tables, read from a tokenizer's JSON file."""

from __future__ import annotations

import json
import os
from dataclasses import dataclass

import numpy as np

NONE = np.int32(2**31 - 1)  # rank of a pair that never merges

# Unicode White_Space, the meaning of \s in tokenizer patterns, as the inside of a character class.
SPACES = r"\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte value in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class MergeTable:
    """Pairs of token ids with their merge rank, sorted by pair, and the ids of single bytes."""

    keys: np.ndarray        # left id * size + right id, ascending
    ranks: np.ndarray
    merged: np.ndarray      # id that each merge rank makes
    size: int
    byte_ids: np.ndarray    # id of each byte value
    last_byte_ids: np.ndarray  # id of each byte value at a word's end
    token_bytes: list[bytes]
    specials: dict[str, int]

    @classmethod
    def load(cls, path: str) -> MergeTable:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        vocab, end = model["vocab"], model.get("end_of_word_suffix") or ""
        specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = max([*vocab.values(), *specials.values()]) + 1
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([vocab[a] * size + vocab[b] for a, b in pairs], np.int64)
        merged = np.array([vocab[a + b] for a, b in pairs], np.int32)
        order = np.argsort(keys, kind="stable")
        alphabet = byte_alphabet()
        value = {c: b for b, c in enumerate(alphabet)}
        text = [b""] * size
        for token, i in vocab.items():
            bare = token.removesuffix(end) if end else token
            text[i] = bytes(value[c] for c in bare) if all(c in value for c in bare) else token.encode()
        for token, i in specials.items():
            text[i] = token.encode()
        return cls(keys[order], order.astype(np.int32), merged, size,
                   np.array([vocab[c] for c in alphabet], np.int32),
                   np.array([vocab[c + end] for c in alphabet], np.int32), text, specials)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of ids; negative ids pair with nothing."""
        key = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[at] == key) & (left >= 0) & (right >= 0), self.ranks[at], NONE)

    def pairs(self) -> dict[int, int]:
        """Rank by pair key, for code that looks up one pair at a time."""
        return dict(zip(self.keys.tolist(), self.ranks.tolist()))
