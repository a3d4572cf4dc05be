"""Writers: stored tables and exported CSV reports."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Folders of a partitioned table that a task writes side by side. Rows of further ones are sorted first.
OPEN_FOLDERS = 40


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the Parquet table at ``path`` and return it read back.

    Reading the written table back cuts the lineage, so later stages start
    from stored files instead of recomputing (and survive lost executors).
    """
    spark, writer = df.sparkSession, df.write.mode("overwrite")
    if partition_by:
        # Without this, each task holds and sorts all its rows to write one folder after the other.
        setting = "spark.sql.maxConcurrentOutputFileWriters"
        before = spark.conf.get(setting)
        spark.conf.set(setting, OPEN_FOLDERS)
        try:
            writer.partitionBy(*partition_by).parquet(path)
        finally:
            spark.conf.set(setting, before)
    else:
        writer.parquet(path)
    return spark.read.parquet(path)


def write_csv(df: DataFrame, path: str, single_file: bool = False, order_by: list | None = None,
              compression: str | None = None) -> None:
    """Export ``df`` as header CSV, replacing earlier output.

    ``single_file`` writes one sorted file and is meant for small reports;
    the fact table is exported as many files in parallel. ``compression``, such as
    ``gzip``, is for large exports; CSV readers unpack it by the file name.
    """
    out = df
    if single_file:
        out = out.coalesce(1)
        if order_by:
            out = out.sortWithinPartitions(*order_by)
    elif order_by:
        out = out.orderBy(*order_by)
    # Text is exported exactly as stored: Spark's CSV writer trims spaces unless told not to.
    # Quotes inside a field are doubled, as other CSV readers expect.
    (out.write.mode("overwrite").option("header", True).option("compression", compression or "none").option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
