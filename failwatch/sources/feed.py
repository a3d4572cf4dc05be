"""The regulator's public fail feed: ZIP archives of pipe-delimited text.

Spark's text readers cannot open ZIP archives, so each archive is unpacked in
a Python worker (``mapInPandas``), which only splits members into lines.
Fields, typing, date validation and everything after it run in the JVM.
An archive is not splittable and must fit in one task's memory.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from failwatch.schema import FEED_SCHEMA
from failwatch.session import ship_package

FEED_FIELDS = ["settlement_date", "cusip", "ticker", "quantity_failed", "description", "price_usd"]

# Lines handed to the JVM at a time, so a large archive never becomes one frame.
CHUNK_LINES = 50_000


def _unzip_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Lines of every member of every archive, decoded as Latin-1, without the members' header lines."""
    for pdf in batches:
        for content in pdf["content"]:
            with zipfile.ZipFile(io.BytesIO(bytes(content))) as zf:
                for name in zf.namelist():
                    if name.endswith("/"):
                        continue
                    lines = zf.read(name).decode("latin-1").split("\n")[1:]
                    for at in range(0, len(lines), CHUNK_LINES):
                        yield pd.DataFrame({"line": lines[at:at + CHUNK_LINES]}, dtype=object)


def parse_feed_archives(archives: DataFrame) -> DataFrame:
    """Feed rows of every member of every archive in ``archives.content``.

    Lines whose first field is not exactly eight digits forming a valid
    yyyyMMdd date (headers, trailers, truncated dates) are dropped. Text
    fields stay verbatim; quantity is a whole number or NULL, and price is a
    number or NULL ('.' marks a missing price). Repeated lines are kept.
    """
    spark = archives.sparkSession
    ship_package(spark)
    # Many archives can lie in one file split; dealing them out unpacks them in parallel.
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    lines = archives.select("content").repartition(tasks).mapInPandas(_unzip_batches, "line string")
    parts = F.split(F.regexp_replace("line", r"\r\z", ""), r"\|")
    raw = lines.select(*[F.get(parts, F.lit(i)).alias(name) for i, name in enumerate(FEED_FIELDS)])
    d = F.col("settlement_date")
    parsed = raw.select(
        F.when(d.rlike("^[0-9]{8}$"), F.try_to_date(d, "yyyyMMdd")).alias("settlement_date"),
        "cusip", "ticker",
        F.when(F.col("quantity_failed").rlike("^[+-]?[0-9]+$"),
               F.col("quantity_failed").try_cast("bigint")).alias("quantity_failed"),
        "description",
        F.col("price_usd").try_cast("double").alias("price_usd"),
    )
    return parsed.where(F.col("settlement_date").isNotNull()).select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in FEED_SCHEMA.fields])


def read_archive_files(spark: SparkSession, path: str, glob: str = "cnsfails*.zip") -> DataFrame:
    """Archives straight from a landing folder, in the shape of a stored archive table."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path)
            .withColumnRenamed("modificationTime", "modification_time"))


def require_columns(df: DataFrame, needed: list[str], report: str) -> None:
    """Refuse to run ``report`` on a table that lacks some of its input columns."""
    missing = [c for c in needed if c not in df.columns]
    if missing:
        raise ValueError(f"{report} needs columns missing from the input: {', '.join(missing)}")
