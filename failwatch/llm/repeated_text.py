"""Removal of long repeated passages by prefix-free parsing.

A rolling hash over the text triggers phrase boundaries, so equal text is cut
alike wherever it stands. A window is the shortest passage that counts, measured in
bytes or in words (:class:`Passage`). All windows that start in one phrase share the
core behind the phrase's end. That settles most text without looking at single
positions:

1. Each phrase gives one entry: the hash of its core and that of its context, the
   phrase with everything its windows reach. A core found once in the corpus
   means that no window of the phrase repeats; a context found twice means that
   all of them do.
2. Only where a core recurs in different contexts, at the edges of repeats, are
   the phrase's suffixes compared one by one, once per distinct context.

Suffixes are compared by fingerprints of one window instead of by their rank
in a suffix array: which of them are equal is all that matters here, and that
needs one shuffle where ranks need several sorts of the whole corpus.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from failwatch.llm.frames import map_slices, stored
from failwatch.llm.shingles import mix
from failwatch.session import ship_package

MULTIPLIER = 0x5851F42D4C957F2D
# Positions (of about 40 bytes) that are sent to every executor; with more, the texts shuffle to them.
BROADCAST_POSITIONS = 1_000_000
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


@dataclass(frozen=True)
class Passage:
    """The shortest passage that counts as repeated, in units of bytes or of words between white space."""

    length: int
    core: int  # units behind a phrase's end that all its windows share
    trigger: int  # one position in so many ends a phrase
    gram: int  # units that decide whether a phrase ends before them
    words: bool = False

    @property
    def least_bytes(self) -> int:
        return 2 * self.length - 1 if self.words else self.length

    def units(self, raw: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Value, first byte and end of each unit of a text."""
        if not self.words:
            at = np.arange(len(raw) + 1)
            return raw, at[:-1], at[1:]
        inside = np.r_[False, ~SPACE[raw], False]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        return Fingerprints(raw).of(edges[::2], edges[1::2]), edges[::2], edges[1::2]


LONG_STRING = Passage(length=400, core=160, trigger=48, gram=8)
OVER_50_WORDS = Passage(length=51, core=15, trigger=8, gram=2, words=True)


class Fingerprints:
    """Hashes of any run of bytes, or of hashed words, in constant time, from running sums modulo 2**64."""

    weights = mix(np.arange(1, 257, dtype=np.uint64))
    powers = np.ones(1, np.uint64)
    inverses = np.ones(1, np.uint64)

    def __init__(self, raw: np.ndarray):
        if len(self.powers) <= len(raw):
            n = 1 << (len(raw) + 1).bit_length()
            for name, base in (("powers", MULTIPLIER), ("inverses", pow(MULTIPLIER, -1, 1 << 64))):
                steps = np.full(n, base, np.uint64)
                steps[0] = 1
                setattr(Fingerprints, name, np.multiply.accumulate(steps))
        self.sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum((self.weights[raw] if raw.dtype == np.uint8 else raw) * self.powers[:len(raw)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverses[start] + (end - start).astype(np.uint64))


def boundaries(values: np.ndarray, passage: Passage = LONG_STRING) -> np.ndarray:
    """Positions after the first whose next units trigger a phrase boundary."""
    n = len(values) - passage.gram + 1
    if n < 2:
        return np.zeros(0, np.int64)
    gram = np.zeros(n, np.uint64)
    for k in range(passage.gram):
        gram = (gram << np.uint64(8)) ^ values[k:n + k]
    found = np.flatnonzero(mix(gram) % np.uint64(passage.trigger) == 0)
    return found[found > 0]


def phrase_entries(raw: np.ndarray, passage: Passage = LONG_STRING) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Core hash, context hash, and first byte and end of the context of each phrase's windows.

    A window without a boundary in reach of its core stands for itself.
    """
    values, first, end = passage.units(raw)
    last = len(values) - passage.length  # the last window
    if last < 0:
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 2
    hashes = Fingerprints(values)
    ends = boundaries(values, passage)
    starts = np.r_[0, ends[:-1]] if len(ends) else ends
    near = np.maximum(starts, ends - (passage.length - passage.core))
    stop = np.minimum(ends, last + 1)
    some = near < stop
    near, stop, ends = near[some], stop[some], ends[some]
    core = hashes.of(ends, ends + passage.core)
    context = hashes.of(near, stop - 1 + passage.length)
    alone = np.ones(last + 1, bool)
    for a, b in zip(near.tolist(), stop.tolist()):
        alone[a:b] = False
    lone = np.flatnonzero(alone)
    own = hashes.of(lone, lone + passage.length)
    return np.r_[core, own], np.r_[context, own], first[np.r_[near, lone]], end[np.r_[stop - 1, lone] + passage.length - 1]


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)


def _phrases(passages: tuple[Passage, ...]):
    """Entries of a slice of texts. An entry repeated in the slice moves on once, with its count."""
    def work(keys, texts):
        parts = [(key, kind, phrase_entries(raw, p)) for key, raw in zip(keys, map(_bytes, texts)) for kind, p in enumerate(passages)]
        sizes = [len(p[0]) for _, _, p in parts]
        owner, kind = (np.repeat(np.array([p[k] for p in parts], np.int64), sizes) for k in range(2))
        core, context, start, end = (np.concatenate([p[k] for _, _, p in parts]) if parts else np.zeros(0, np.int64) for k in range(4))
        order = np.lexsort((context, core))
        core, context, start, end, owner, kind = (x[order] for x in (core, context, start, end, owner, kind))
        new = np.r_[True, (core[1:] != core[:-1]) | (context[1:] != context[:-1])][:len(core)]
        count = np.diff(np.r_[np.flatnonzero(new), len(core)])
        weight = np.full(len(core), 2, np.int64)
        weight[new] = count
        # The others are known to repeat; each travels under a core of its own.
        core = np.where(new, core, mix(core ^ mix(owner.astype(np.uint64) + start.astype(np.uint64) * np.uint64(MULTIPLIER))))
        return {"core": core.astype(np.uint64).view(np.int64), "context": context.astype(np.uint64).view(np.int64), "key": owner,
                "kind": kind, "start": start, "end": end, "weight": np.minimum(weight, 2)}
    return work


def _suffixes(passages: tuple[Passage, ...]):
    """Fingerprints of the single windows in question, for a slice of texts."""
    def work(keys, texts, probes):
        out = {"print": [], "key": [], "start": [], "end": [], "weight": []}
        for key, text, asked in zip(keys, texts, probes):
            for kind, passage in enumerate(passages):
                wanted = [p for p in asked if p["kind"] == kind]
                if not wanted:
                    continue
                values, first, end = passage.units(_bytes(text))
                near = np.searchsorted(first, [p["start"] for p in wanted])
                stop = np.searchsorted(end, [p["end"] for p in wanted]) - passage.length + 2
                at = np.concatenate([np.arange(a, b) for a, b in zip(near, stop)])
                out["print"].append(Fingerprints(values).of(at, at + passage.length).view(np.int64))
                out["key"].append(np.full(len(at), key, np.int64))
                out["start"].append(first[at])
                out["end"].append(end[at + passage.length - 1])
                out["weight"].append(np.repeat([p["weight"] for p in wanted], stop - near))
        return {k: np.concatenate(v) if v else [] for k, v in out.items()}
    return work


def _key(id_col: str, text_col: str) -> Column:
    """Rows that share id and text share a key: they are copies of each other, with equal results."""
    return F.xxhash64(F.col(f"`{id_col}`"), F.col(f"`{text_col}`")).alias("_key")


def _with_lists(rows: DataFrame, lists: DataFrame, column: str, how: str) -> DataFrame:
    positions = lists.agg(F.sum(F.size(column) + 1)).first()[0] or 0
    return rows.join(F.broadcast(lists) if positions <= BROADCAST_POSITIONS else lists, "_key", how)


def _byte_ranges():
    """Maximal runs of bytes under the repeated windows of each text."""
    def work(keys, starts, ends):
        out = {"_key": keys, "from": [], "to": []}
        for start, end in zip(starts, ends):
            start, end = np.array(start, np.int64), np.array(end, np.int64)
            order = np.argsort(start, kind="stable")
            start, reach = start[order], np.maximum.accumulate(end[order])
            new = np.r_[True, start[1:] > reach[:-1]]
            out["from"].append(start[new])
            out["to"].append(reach[np.r_[new[1:], True]])
        return out
    return work


def repeated_ranges(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    passages: tuple[Passage, ...] = (LONG_STRING,)) -> DataFrame:
    """Bytes covered by any of the ``passages`` that occur elsewhere: _key and the arrays ``from`` and ``to``."""
    texts = docs.select(_key(id_col, text_col), F.col(f"`{text_col}`").alias("_text"))
    schema = "core long, context long, key long, kind int, start int, end int, weight int"
    entries = map_slices(texts.where(F.octet_length("_text") >= min(p.least_bytes for p in passages)), ["_key", "_text"],
                         lambda: _phrases(passages), schema, rows=2048)
    by_core, by_context = Window.partitionBy("core"), Window.partitionBy("core", "context")
    judged = stored(entries.withColumns({"n": F.sum("weight").over(by_context), "low": F.min("context").over(by_core),
                                   "high": F.max("context").over(by_core),
                                   "place": F.row_number().over(by_context.orderBy("key", "start"))})
              .select(F.col("key").alias("_key"), "kind", "start", "end", (F.col("n") > 1).alias("repeats"),
                      ((F.col("low") != F.col("high")) & (F.col("place") == 1)).alias("unsettled"))
              .where("repeats or unsettled"))
    probes = stored(judged.where("unsettled").groupBy("_key")
              .agg(F.collect_list(F.struct("kind", "start", "end", F.when(F.col("repeats"), 2).otherwise(1).alias("weight"))).alias("probes")))
    singles = map_slices(_with_lists(texts, probes, "probes", "inner"), ["_key", "_text", "probes"], lambda: _suffixes(passages),
                         "print long, key long, start int, end int, weight int")
    edges = (singles.withColumn("n", F.sum("weight").over(Window.partitionBy("print"))).where("n > 1 and weight = 1")
             .select(F.col("key").alias("_key"), "start", "end"))
    windows = (judged.where("repeats").select("_key", "start", "end").unionByName(edges)
               .groupBy("_key").agg(F.collect_list(F.struct("start", "end")).alias("windows")))
    return map_slices(windows, ["_key", F.col("windows.start"), F.col("windows.end")], _byte_ranges,
                      "_key long, from array<int>, to array<int>")


def cut_ranges(raw: bytes, starts: list[int], ends: list[int]) -> bytes:
    """The bytes outside the given ranges, which are ascending and apart."""
    return b"".join(raw[a:b] for a, b in zip([0, *ends], [*starts, len(raw)]))


def cut_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                passages: tuple[Passage, ...] = (LONG_STRING, OVER_50_WORDS)) -> DataFrame:
    """The input rows with repeated passages cut from their text, all other columns as they were.

    Cuts what :func:`remove_repeats` removes, and shorter passages of more than 50
    words, whatever white space stands between the words. Every row stays, if with
    an empty text.
    """
    ship_package(docs.sparkSession)
    ranges = stored(repeated_ranges(docs, id_col, text_col, passages))

    @pandas_udf("string")
    def cut(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
        return pd.Series([t if a is None else cut_ranges(t.encode("utf-8", "surrogatepass"), a, b).decode("utf-8", "ignore")
                          for t, a, b in zip(texts, starts, ends)], dtype=object)

    # Packed into one column, the row's own names cannot clash with those of the ranges.
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), _key(id_col, text_col))
    shortened = cut(F.col("row")[text_col], F.col("from"), F.col("to")).alias(text_col)
    return _with_lists(packed, ranges, "from", "left").select(*[shortened if c == text_col else F.col("row")[c].alias(c) for c in docs.columns])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row without the passages that also stand elsewhere.

    Removes each byte covered by a string of 400 bytes (``LONG_STRING``) that also starts
    anywhere else in the corpus, in the same text or another; matches do not cross
    rows, and all are judged on the input. Returns id, n_bytes, n_removed, n_spans,
    kept_sha256 and ``kept_text``, in which characters cut in half are dropped.
    NULL counts as empty and texts under 400 bytes stay whole. Rows that
    repeat a text lose all of it. An empty table gives an empty result.
    """
    ranges = stored(repeated_ranges(docs, id_col, text_col))

    def make():
        def work(ids, texts, starts, ends):
            out = {"id": ids, "n_bytes": [], "n_removed": [], "n_spans": [], "kept_sha256": [], "kept_text": []}
            for text, start, end in zip(texts, starts, ends):
                raw = (text or "").encode("utf-8", "surrogatepass")
                kept = cut_ranges(raw, start, end) if start else raw
                for name, value in (("n_bytes", len(raw)), ("n_removed", len(raw) - len(kept)), ("n_spans", len(start or ())),
                                    ("kept_sha256", hashlib.sha256(kept).hexdigest()),
                                    ("kept_text", kept.decode("utf-8", "ignore") if start else text or "")):
                    out[name].append(value)
            return out
        return work

    rows = _with_lists(docs.select(F.col(f"`{id_col}`").alias("_id"), F.col(f"`{text_col}`").alias("_text"), _key(id_col, text_col)), ranges, "from", "left")
    schema = "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text string"
    return map_slices(rows, ["_id", "_text", "from", "to"], make, schema).withColumnRenamed("id", id_col)


def remove_all_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The result of :func:`remove_repeats` and the text without shorter repeated passages as well.

    The text column holds ``kept_text`` less the passages of more than 50 words that
    still stand in several places there. Counts and digest describe ``kept_text``.
    """
    rows = stored(remove_repeats(docs, id_col, text_col)).withColumn(text_col, F.col("kept_text"))
    return cut_repeats(rows, id_col, text_col, passages=(OVER_50_WORDS,))
