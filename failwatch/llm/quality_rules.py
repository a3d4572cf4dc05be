"""Quality rules with compression bands.

Word and line statistics reject very short and very repetitive texts. Then
zstandard ratios (compressed size / size) of the whole text and of its chunks, the
shorter last one included, must lie inside a band: a ratio below it means repetition, one above it
means noise. Short texts compress less, so each length class has its own band. Letters of
other alphabets are compressed as one byte each, like Latin ones, so that a text passes or fails
in any of them alike.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from failwatch.llm.frames import map_slices
from failwatch.session import ship_package

SYMBOLS = re.compile(r"[#*$%&|<>]")
MIN_WORDS = 50
CHUNK_BYTES = 4096
# Bytes that a text's last chunk has at least; a shorter rest is judged with the bytes before it.
MIN_TAIL = 1024


@dataclass(frozen=True)
class Band:
    """Allowed ratios of texts (or chunks) of up to ``max_bytes`` bytes."""

    max_bytes: float
    low: float
    high: float


# Bands of natural-language prose by length in bytes.
TEXT_BANDS = (Band(512, 0.50, 0.85), Band(1024, 0.485, 0.80), Band(2048, 0.455, 0.72), Band(4096, 0.44, 0.65),
              Band(16384, 0.36, 0.62), Band(float("inf"), 0.28, 0.60))
CHUNK_BAND = Band(CHUNK_BYTES, 0.43, 0.62)
# Characters of alphabets beyond Latin and of kana. Each fills at most half a block of 256 code points.
ALPHABETS = re.compile("([\u0370-\u2e7f\u3040-\u30ff]+)")
UPPER_HALF = bytes(128 | b & 127 for b in range(256))
# Share of a text's chunks that may lie outside the chunk band.
MAX_ODD_CHUNKS = 0.34


def repeated_words(words: list[str]) -> int:
    """Words lying in 3-word windows that occur twice or more, first occurrences included."""
    if len(words) < 4:
        return 0
    known: dict[str, int] = {}
    ids = np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words))
    n = len(known)
    if n < 2_000_000:
        windows = (ids[:-2] * n + ids[1:-1]) * n + ids[2:]
    else:  # the product would leave 64 bits: number the pairs first
        pairs = np.unique(ids[:-1] * n + ids[1:], return_inverse=True)[1]
        windows = pairs[:-1] * n + ids[2:]
    _, which, counts = np.unique(windows, return_inverse=True, return_counts=True)
    hit = counts[which] > 1
    covered = np.zeros(len(words), bool)
    for k in range(3):
        covered[k:len(words) - 2 + k] |= hit
    return int(covered.sum())


def text_statistics(text: str) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of one text."""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()  # splits at the six ASCII white-space bytes only
    lines = [x for x in raw.split(b"\n") if x and not x.isspace()]
    blanks = sum(map(raw.count, (b" ", b"\t", b"\n", b"\v", b"\f", b"\r")))
    return len(words), len(text) - blanks, len(SYMBOLS.findall(text)), len(lines) - len(set(lines)), repeated_words(words)


def even_bytes(text: str) -> bytes:
    """UTF-8 of a text, but with one byte for each character of ``ALPHABETS``, so its length says as much as that of Latin text.

    Ideographs keep their three bytes, about as many as the letters of the word that each stands for.
    """
    if text.isascii() or not ALPHABETS.search(text):
        return text.encode("utf-8", "surrogatepass")
    low_bytes = lambda letters: letters.encode("utf-16-le")[::2].translate(UPPER_HALF)
    return b"".join(low_bytes(part) if at % 2 else part.encode("utf-8", "surrogatepass") for at, part in enumerate(ALPHABETS.split(text)))


def compression_verdict(raw: bytes, compress) -> tuple[float, float, bool]:
    """Ratio of the whole text, share of chunks outside their band, and whether both pass."""
    ratio = len(compress(raw)) / max(1, len(raw))
    band_of = lambda size: next(b for b in TEXT_BANDS if size <= b.max_bytes)
    band = band_of(len(raw))
    chunks = [(raw[i:i + CHUNK_BYTES], CHUNK_BAND) for i in range(0, len(raw) - CHUNK_BYTES + 1, CHUNK_BYTES)]
    if chunks and len(raw) % CHUNK_BYTES:
        tail = raw[-max(MIN_TAIL, len(raw) % CHUNK_BYTES):]
        chunks.append((tail, band_of(len(tail))))
    odd = sum(not b.low <= len(compress(c)) / len(c) <= b.high for c, b in chunks)
    share = odd / len(chunks) if chunks else 0.0
    return ratio, share, band.low <= ratio <= band.high and share <= MAX_ODD_CHUNKS


def _judge():
    import zstandard

    compress = zstandard.ZstdCompressor(level=3, write_content_size=False, write_checksum=False).compress
    names = ["id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "zstd_ratio", "odd_chunk_share",
             "base_failed", "kept"]

    def work(ids, texts):
        rows = []
        for i, text in zip(ids, texts):
            text = text or ""
            stats = text_statistics(text)
            failed = stats[0] < MIN_WORDS or 100 * stats[4] > 50 * stats[0]
            ratio, share, fits = compression_verdict(even_bytes(text), compress)
            rows.append((i, *stats, ratio, share, failed, not failed and fits))
        return dict(zip(names, zip(*rows))) if rows else {n: [] for n in names}
    return work


def keep_good(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The input rows whose text passes the rules of :func:`judge_quality`, all columns as they were."""
    ship_package(docs.sparkSession)

    @pandas_udf("boolean")
    def passes(texts: pd.Series) -> pd.Series:
        return pd.Series(_judge()([None] * len(texts), texts.tolist())["kept"], dtype=bool)

    return docs.where(passes(F.col(f"`{text_col}`")))


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Statistics and verdict for every row, without a shuffle.

    A NULL or empty text has no words and is not kept. Rows are judged one by
    one, so repeated rows and ids get equal verdicts; an empty table gives an
    empty result. ``zstd_ratio`` of an empty text is that of its empty frame.
    """
    schema = ("id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
              "zstd_ratio double, odd_chunk_share double, base_failed boolean, kept boolean")
    return map_slices(docs, [id_col, text_col], _judge, schema).withColumnRenamed("id", id_col)
