"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from failwatch.session import scratch_path, ship_package

# Groups holding at least this share of all rows are joined by broadcast; there
# can be no more than its inverse of them, whatever the size of the input.
HOT_SHARE = 0.001


def map_slices(df: DataFrame, columns: list, make: Callable[[], Callable[..., dict]], schema: str,
               rows: int = 512) -> DataFrame:
    """Apply a function to slices of the chosen columns, inside the tasks.

    ``make`` runs once per task and returns the function, so caches live as
    long as the task. The function gets one Python list per column and returns
    a dict of equally long lists for ``schema``. If the function has an attribute
    ``finish``, it is called after the task's last slice for rows still to come.
    Only the chosen columns reach Python, so other columns and their names do not
    matter.
    """
    ship_package(df.sparkSession)
    chosen = df.select(*[(F.col(f"`{c}`") if isinstance(c, str) else c).alias(f"c{i}") for i, c in enumerate(columns)])
    empty = df.sparkSession.createDataFrame([], schema).schema
    names = empty.fieldNames()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow = to_arrow_schema(empty)
        work = make()
        packed = lambda out: pa.record_batch([pa.array(out[n], arrow.field(n).type) for n in names], schema=arrow)
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                yield packed(work(*[c.to_pylist() for c in batch.slice(at, rows).columns]))
        if hasattr(work, "finish"):
            yield packed(work.finish())

    return chosen.mapInArrow(run, schema)


def stored(df: DataFrame) -> DataFrame:
    """Write a frame to the shared checkpoint folder and read it back.

    Later steps start from the files, also after an executor is lost. Unlike
    ``checkpoint()``, it computes the frame once.
    """
    path = scratch_path(df.sparkSession, "text-step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, total: int) -> DataFrame:
    """Inner join of rows with one result row per group, safe for very large groups.

    A group with ``HOT_SHARE`` of all rows or more would land in one task of a
    shuffled join. Those few groups are broadcast instead (at most
    ``1 / HOT_SHARE`` rows); the rest join by shuffle. ``rows`` is read twice.
    """
    hot = groups.where(F.col(size) >= F.lit(max(2.0, total * HOT_SHARE)))
    cool = groups.where(F.col(size) < F.lit(max(2.0, total * HOT_SHARE)))
    few = F.broadcast(hot)
    return (rows.join(few, key, "inner")
            .unionByName(rows.join(F.broadcast(hot.select(key)), key, "left_anti").join(cool, key, "inner")))
