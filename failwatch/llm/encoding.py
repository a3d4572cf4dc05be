"""Byte-pair encoding and decoding with contiguous rank arrays.

A short word keeps its parts and the merge ranks of adjacent parts in two
contiguous arrays. The smallest rank is found by a scan, the boundary between
its two parts is deleted, and only the ranks beside it are looked up again. Many
words are merged at once, one row each. Words beyond ``SHORT`` bytes would make
the scans slow and take the heap of :mod:`token_counts` instead.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from failwatch.llm.frames import map_slices
from failwatch.llm.merges import NONE, SPACES, MergeTable, tokenizer_path
from failwatch.llm.token_counts import merge_all

PIECE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
ENDINGS = (".", ",", "!", "?", ":", ";")
SHORT = 48
# Distinct words remembered by one task before it starts afresh.
CACHED_WORDS = 300_000


def merge_rows(parts: np.ndarray, table: MergeTable) -> np.ndarray:
    """Merge every row of ids (padded with -1) until no adjacent pair has a rank."""
    done = parts.copy()
    rows = np.arange(len(parts))
    ranks = table.rank(parts[:, :-1], parts[:, 1:])
    columns = np.arange(parts.shape[1])
    while True:
        best = ranks.argmin(1)
        low = ranks[np.arange(len(ranks)), best]
        live = low < NONE
        if not live.all():
            done[rows[~live]] = parts[~live]
            rows, parts, ranks, best, low = rows[live], parts[live], ranks[live], best[live], low[live]
            if not len(rows):
                return done
        at = np.arange(len(rows))
        # Delete the boundary after ``best``: what lies behind it moves up by one.
        shift = np.minimum(columns + (columns > best[:, None]), len(columns) - 1)
        parts = np.take_along_axis(parts, shift, 1)
        parts[:, -1] = -1
        parts[at, best] = table.merged[low]
        ranks = np.take_along_axis(ranks, np.minimum(columns[:-1] + (columns[:-1] >= best[:, None]), len(columns) - 2), 1)
        ranks[:, -1] = NONE
        right = np.minimum(best + 1, len(columns) - 1)
        ranks[at, np.minimum(best, len(columns) - 2)] = table.rank(parts[at, best], np.where(right > best, parts[at, right], -1))
        has_left = best > 0
        ranks[at[has_left], best[has_left] - 1] = table.rank(parts[at[has_left], best[has_left] - 1], parts[at[has_left], best[has_left]])


def encode_words(words: list[bytes], table: MergeTable) -> list[bytes]:
    """Ids of each word, as packed unsigned 32-bit little-endian integers."""
    out: list[bytes] = [b""] * len(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    low = 0
    for high in (2, 4, 6, 8, 11, 15, 22, SHORT):
        chosen = np.flatnonzero((sizes > low) & (sizes <= high))
        low = high
        if not len(chosen):
            continue
        n = sizes[chosen]
        filled = np.arange(high) < n[:, None]
        parts = np.full((len(chosen), high), -1, np.int32)
        parts[filled] = table.byte_ids[np.frombuffer(b"".join([words[i] for i in chosen]), np.uint8)]
        parts = merge_rows(parts, table)
        kept = parts >= 0
        packed = parts[kept].astype("<u4").tobytes()
        ends = (np.cumsum(kept.sum(1)) * 4).tolist()
        start = 0
        for i, end in zip(chosen.tolist(), ends):
            out[i] = packed[start:end]
            start = end
    if (sizes > SHORT).any():
        ranks, merged = table.pairs(), table.merged.tolist()
        for i in np.flatnonzero(sizes > SHORT):
            symbols = table.byte_ids[np.frombuffer(words[i], np.uint8)].tolist()
            merge_all(symbols, ranks, merged, table.size)
            out[i] = np.array([s for s in symbols if s >= 0], "<u4").tobytes()
    return out


class Encoder:
    """Byte-level encoder for many texts at a time, with a bounded cache of words."""

    def __init__(self, table: MergeTable):
        import regex

        self.table = table
        self.find = regex.compile(PIECE_PATTERN.replace(r"[^\s", f"[^{SPACES}").replace(r"\S", f"[^{SPACES}]").replace(r"\s", f"[{SPACES}]")).findall
        # A text splits into words at single spaces between other characters. Where all its
        # spaces are such, plain splitting gives the same words faster.
        self.uneven = re.compile(rf" (?:[{SPACES}]|\Z)|\A ").search
        self.words_of = re.compile(f"(?<=[^{SPACES}]) (?=[^{SPACES}])").split
        self.special = re.compile("(" + "|".join(map(re.escape, table.specials)) + ")")
        self.known: dict[str, bytes] = {}  # ids of a word with the space before it
        self.pieces: dict[str, bytes] = dict(zip(ENDINGS, encode_words([m.encode() for m in ENDINGS], table)))

    def _learn(self, words: set[str], before: str, known: dict[str, bytes]) -> None:
        """Add the ids of each word, written after ``before``, to ``known``."""
        whole, ended, mixed = [], [], []
        for word in words:  # most words are letters, or letters and one mark
            if word.isalpha():
                whole.append(word)
            elif word[-1:] in ENDINGS and word[:-1].isalpha():
                ended.append(word)
            else:
                mixed.append((word, self.find(before + word)))
        pieces = {before + w for w in whole}
        pieces.update([before + w[:-1] for w in ended], *[found for _, found in mixed])
        if len(self.pieces) > CACHED_WORDS:
            self.pieces = dict(zip(ENDINGS, encode_words([m.encode() for m in ENDINGS], self.table)))
        ids = self.pieces
        new = list(pieces.difference(ids))
        ids.update(zip(new, encode_words([p.encode("utf-8", "surrogatepass") for p in new], self.table)))
        known.update([(w, ids[before + w]) for w in whole])
        known.update([(w, ids[before + w[:-1]] + ids[w[-1]]) for w in ended])
        known.update([(w, b"".join([ids[p] for p in found])) for w, found in mixed])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text; the strings of special tokens give their own ids."""
        plan: list[list] = []
        for text in texts:
            sections = self.special.split(text) if "<|" in text else [text]
            plan.append([self.table.specials[s] if k % 2 else self.words_of(s) if self.uneven(s) else s.split(" ")
                         for k, s in enumerate(sections)])
        if len(self.known) > CACHED_WORDS:
            self.known = {}
        known, heads = self.known, {}
        lists = [w for sections in plan for w in sections if isinstance(w, list)]
        self._learn({w[0] for w in lists}, "", heads)
        self._learn(set().union(*[w[1:] for w in lists]).difference(known), " ", known)
        out = []
        for sections in plan:
            parts = []
            for words in sections:
                if isinstance(words, int):
                    parts.append(words.to_bytes(4, "little"))
                else:
                    parts.append(heads[words[0]])
                    parts.extend(map(known.__getitem__, words[1:]))
            out.append(np.frombuffer(b"".join(parts), "<u4"))
        return out

    def decode(self, ids: np.ndarray) -> str:
        """Text of token ids; bytes that form no character become U+FFFD."""
        return b"".join(map(self.table.token_bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")


def encode_texts(docs: DataFrame, path: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text: id and ``token_ids`` (array of int).

    ``path`` names a byte-level tokenizer's JSON file, by default
    byte_bpe_50k.json in TOKENIZER_DIR. NULL and empty texts give empty arrays.
    """
    table = docs.sparkSession.sparkContext.broadcast(MergeTable.load(path or tokenizer_path("byte_bpe_50k.json")))

    def make():
        encode = Encoder(table.value).encode
        return lambda ids, texts: {"id": ids, "token_ids": [x.astype(np.int32) for x in encode([t or "" for t in texts])]}

    return map_slices(docs, [id_col, text_col], make, "id long, token_ids array<int>").withColumnRenamed("id", id_col)


def decode_texts(encoded: DataFrame, path: str | None = None, id_col: str = "doc_id", ids_col: str = "token_ids") -> DataFrame:
    """Text of every array of token ids: id and ``text``. A NULL array gives the empty text."""
    table = encoded.sparkSession.sparkContext.broadcast(MergeTable.load(path or tokenizer_path("byte_bpe_50k.json")))

    def make():
        decode = Encoder(table.value).decode
        return lambda ids, arrays: {"id": ids, "text": [decode(np.array(a or [], np.int64)) for a in arrays]}

    return map_slices(encoded, [id_col, ids_col], make, "id long, text string").withColumnRenamed("id", id_col)


def encoding_digests(docs: DataFrame, path: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode and decode every whole text and return digests of both results.

    Columns: id, n_tokens, ids_sha256 (decimal ids joined by commas) and
    decoded_sha256 (decoded text in UTF-8), without storing the ids. A NULL
    text counts as empty: 0 tokens and digests of the empty string. Repeated
    rows get equal results; an empty table gives an empty result.
    """
    table = docs.sparkSession.sparkContext.broadcast(MergeTable.load(path or tokenizer_path("byte_bpe_50k.json")))

    def make():
        coder = Encoder(table.value)
        decimal = [b"%d" % i for i in range(table.value.size)]
        sha = lambda raw: hashlib.sha256(raw).hexdigest()

        def work(ids, texts):
            codes = coder.encode([t or "" for t in texts])
            return {"id": ids, "n_tokens": [len(c) for c in codes],
                    "ids_sha256": [sha(b",".join(map(decimal.__getitem__, c.tolist()))) for c in codes],
                    "decoded_sha256": [sha(coder.decode(c).encode()) for c in codes]}
        return work

    schema = "id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return map_slices(docs, [id_col, text_col], make, schema).withColumnRenamed("id", id_col)
