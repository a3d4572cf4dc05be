"""Token counts by heap-and-linked-list byte-pair merging.

Each distinct word is a linked list of symbols; a heap holds its adjacent
pairs by merge rank. Popping the lowest pair joins two symbols and adds the
pairs with the new neighbours. The count is the number of initial symbols minus
the merges made; no identifiers are produced.
"""

from __future__ import annotations

import heapq
import re
import unicodedata

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from failwatch.llm.frames import map_slices
from failwatch.llm.merges import SPACES, MergeTable, tokenizer_path

WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Distinct words remembered by one task before it starts afresh.
CACHED_WORDS = 400_000


def merge_all(symbols: list[int], ranks: dict[int, int], merged: list[int], size: int) -> tuple[int, list[int]]:
    """Merge a word to the end; return the number of merges and, per place, the next place left.

    ``symbols`` is changed in place: places still linked hold the final ids.
    """
    n = len(symbols)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(r, i, symbols[i], symbols[i + 1]) for i in range(n - 1)
            if (r := ranks.get(symbols[i] * size + symbols[i + 1])) is not None]
    heapq.heapify(heap)
    merges = 0
    while heap:
        rank, i, left, right = heapq.heappop(heap)
        j = after[i]
        if symbols[i] != left or j >= n or symbols[j] != right:
            continue  # one of the two has merged since
        symbols[i], symbols[j] = merged[rank], -1
        after[i] = k = after[j]
        merges += 1
        if k < n:
            before[k] = i
            if (r := ranks.get(symbols[i] * size + symbols[k])) is not None:
                heapq.heappush(heap, (r, i, symbols[i], symbols[k]))
        if (h := before[i]) >= 0 and (r := ranks.get(symbols[h] * size + symbols[i])) is not None:
            heapq.heappush(heap, (r, h, symbols[h], symbols[i]))
    return merges, after


class TokenCounter:
    """Counts tokens as a lower-casing word-end byte-pair tokenizer does."""

    def __init__(self, table: MergeTable):
        import regex

        self.find = regex.compile(WORD_PATTERN.replace(r"\s", SPACES)).findall
        self.ranks, self.merged, self.size = table.pairs(), table.merged.tolist(), table.size
        self.inner, self.last = table.byte_ids.tolist(), table.last_byte_ids.tolist()
        self.split = re.compile(f"[{SPACES}]+").split
        # Python's str.split also splits at these separators, the tokenizer does not.
        self.odd = re.compile("[\x1c-\x1f]").search
        self.special = re.compile("|".join(map(re.escape, sorted(table.specials, key=len, reverse=True))))
        self.pieces: dict[str, int] = {}
        self.words: dict[str, int] = {}

    def _piece(self, piece: str) -> int:
        count = self.pieces.get(piece)
        if count is None:
            raw = piece.encode("utf-8", "surrogatepass")
            symbols = [self.inner[b] for b in raw]
            symbols[-1] = self.last[raw[-1]]
            count = self.pieces[piece] = len(raw) - merge_all(symbols, self.ranks, self.merged, self.size)[0]
        return count

    def _word(self, word: str) -> int:
        if word.isascii() and word.isalpha():
            return self._piece(word.lower())
        # Lower-casing goes letter by letter: a final capital sigma is no exception.
        folded = unicodedata.normalize("NFC", word).replace("Σ", "σ").lower()
        return sum(map(self._piece, self.find(folded)))

    def count(self, text: str) -> int:
        """Number of tokens; the strings of special tokens count as one each."""
        total = 0
        parts = [text]
        if "<|" in text:
            parts = self.special.split(text)
            total = len(parts) - 1
        if len(self.words) > CACHED_WORDS or len(self.pieces) > CACHED_WORDS:
            self.words, self.pieces = {}, {}
        known = self.words
        for part in parts:
            words = self.split(part) if self.odd(part) else part.split()
            for word in set(words).difference(known):
                known[word] = self._word(word)
            total += sum(map(known.__getitem__, words))
        return total


def count_tokens(docs: DataFrame, path: str | None = None, limit: int = 2048, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """id, n_bytes, n_tokens and over_limit (more than ``limit`` tokens) of every row.

    ``path`` names the tokenizer's JSON file, by default word_bpe_49k.json in
    TOKENIZER_DIR; it is read once on the driver. Whole texts are counted,
    without begin or end tokens. A NULL text counts as empty, with 0 tokens. Rows are
    counted one by one, so repeats get equal counts; no row is dropped.
    """
    table = docs.sparkSession.sparkContext.broadcast(MergeTable.load(path or tokenizer_path("word_bpe_49k.json")))

    def make():
        count = TokenCounter(table.value).count

        def work(ids, texts):
            return {"id": ids, "n_tokens": [count(t) if t else 0 for t in texts],
                    "n_bytes": [len(t.encode("utf-8", "surrogatepass")) if t else 0 for t in texts]}
        return work

    counted = map_slices(docs, [id_col, text_col], make, "id long, n_bytes long, n_tokens long")
    return counted.select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
