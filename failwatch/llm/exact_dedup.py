"""Exact de-duplication with a two-pass Bloom filter.

The first pass counts, for every bit of a blocked Bloom filter, how many rows
set it, and keeps the bits set more than once. The second pass tests each row
against them: a row with a bit that only it set has no copy anywhere and passes
straight through; only the others shuffle. A false positive costs a shuffle of
one row and never changes a result.

The filter takes ``BITS_PER_ROW`` bits a row up to ``max_filter_bytes``. On
inputs beyond that it fills up and more digests shuffle, with the same result.
Texts are tested against a second filter that holds only the digests found to
repeat, so unique texts stay where they are on inputs of any size.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from failwatch.llm.frames import join_groups, map_slices, stored

BITS_PER_ROW = 16
BLOCK_BITS = 32768  # bits in one bitmap of bitmap_construct_agg
MAX_FILTER_BYTES = 128 * 1024 * 1024


def _digests():
    def work(ids, texts):
        raw = [hashlib.sha256((t or "").encode("utf-8", "surrogatepass").lower()).digest() for t in texts]
        return {"id": ids, "digest": raw}
    return work


def _places(digest, blocks: int):
    """Block of a digest and its two bits there, from separate bytes of the digest."""
    number = lambda at, n: F.conv(F.hex(F.substring(digest, at, n)), 16, 10).cast("long")
    return number(1, 6) % blocks, number(7, 4) % BLOCK_BITS, number(11, 4) % BLOCK_BITS


def _bits(digests: DataFrame, rows: int, max_filter_bytes: int) -> tuple[DataFrame, int]:
    """The filter bits (block, bit) that each digest sets, and the number of blocks."""
    blocks = max(1, min(rows * BITS_PER_ROW, max_filter_bytes * 8) // BLOCK_BITS)
    block, one, two = _places(F.col("digest"), blocks)
    return digests.select(block.alias("block"), F.explode(F.array_distinct(F.array(one, two))).alias("bit")), blocks


def _bitmaps(bits: DataFrame) -> DataFrame:
    return bits.groupBy("block").agg(F.expr("bitmap_construct_agg(bit)").alias("bits"))


def repeated_bits(digests: DataFrame, rows: int, max_filter_bytes: int = MAX_FILTER_BYTES) -> tuple[DataFrame, int]:
    """Bitmaps (block, bits) of the filter bits that more than one row set, and the number of blocks."""
    bits, blocks = _bits(digests, rows, max_filter_bytes)
    return _bitmaps(bits.groupBy("block", "bit").agg(F.count(F.lit(1)).alias("n")).where("n > 1")), blocks


def _may_repeat(rows: DataFrame, bitmaps: DataFrame, blocks: int) -> DataFrame:
    """Add ``may_repeat``: whether every bit of the row's digest was set more than once."""
    block, one, two = _places(F.col("digest"), blocks)
    is_set = lambda bit: F.expr(
        f"(shiftright(cast(conv(hex(substring(bits, cast({bit} div 8 as int) + 1, 1)), 16, 10) as int), cast({bit} % 8 as int)) & 1) = 1")
    placed = rows.withColumns({"block": block, "_one": one, "_two": two})
    found = placed.join(F.broadcast(bitmaps), "block", "left")
    return (found.withColumn("may_repeat", F.col("bits").isNotNull() & is_set("_one") & is_set("_two"))
            .drop("block", "_one", "_two", "bits"))


def _digest_table(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return stored(map_slices(docs, [F.col(f"`{id_col}`").cast("long"), text_col], _digests, "id long, digest binary"))


def repeated_digest_filter(digests: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES) -> tuple[DataFrame, int]:
    """Bitmaps (block, bits) of the digests that more than one row has, and the number of blocks."""
    bitmaps, blocks = repeated_bits(digests, digests.count(), max_filter_bytes)
    groups = _may_repeat(digests, bitmaps, blocks).where("may_repeat").groupBy("digest").agg(F.count(F.lit(1)).alias("n"))
    repeated = stored(groups.where("n > 1").select("digest"))
    bits, blocks = _bits(repeated, repeated.count(), max_filter_bytes)
    return stored(_bitmaps(bits)), blocks


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                max_filter_bytes: int = MAX_FILTER_BYTES) -> DataFrame:
    """One row per input row: id, keep_id, group_size, kept and text_sha256.

    Texts are equal when identical after lower-casing A-Z only; NULL counts as
    empty. Of each group the row with the largest id stays; a NULL id never
    wins over another, and rows that share both text and id are marked alike.
    An empty table gives an empty result.
    """
    digests = _digest_table(docs, id_col, text_col)
    total = digests.count()
    bitmaps, blocks = repeated_bits(digests, total, max_filter_bytes)
    flagged = stored(_may_repeat(digests, bitmaps, blocks))
    alone = flagged.where("not may_repeat").withColumns({"keep_id": F.col("id"), "group_size": F.lit(1).cast("long")})
    suspects = flagged.where("may_repeat")
    groups = suspects.groupBy("digest").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    groups = stored(groups)
    marked = alone.unionByName(join_groups(suspects, groups, "digest", "group_size", total))
    return marked.select(F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
                         F.lower(F.hex("digest")).alias("text_sha256"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                max_filter_bytes: int = MAX_FILTER_BYTES) -> DataFrame:
    """The input rows with one row per distinct text, all columns as they were.

    Rows that the filter clears are returned without a shuffle. The others are
    reduced map-side to one row per text and task before they move, so a text
    with millions of copies moves only a few. Texts are compared and the
    survivor chosen as in :func:`mark_copies`; of rows with the same text and
    id one stays.
    """
    bitmaps, blocks = repeated_digest_filter(_digest_table(docs, id_col, text_col), max_filter_bytes)
    folded = F.translate(F.coalesce(F.col(f"`{text_col}`"), F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    rows = docs.select(F.struct(F.col(f"`{id_col}`").cast("long").alias("id"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")).alias("pick"),
                       F.unhex(F.sha2(folded, 256)).alias("digest"))
    flagged = _may_repeat(rows, bitmaps, blocks)
    survivors = (flagged.where("may_repeat").groupBy("digest").agg(F.max("pick").alias("pick")).select("pick"))
    return flagged.where("not may_repeat").select("pick").unionByName(survivors).select("pick.row.*")
