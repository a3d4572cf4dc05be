"""Readers for the stored input tables.

Each table is a Parquet dataset named ``<table>.parquet`` inside a data
folder. Fail records are always read with the declared schema, never inferred.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from failwatch.schema import (COUNTERPARTIES_SCHEMA, FAIL_RECORD_SCHEMA, HOLIDAYS_SCHEMA,
                              REGIMES_SCHEMA, SECURITIES_SCHEMA)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_fail_records(spark: SparkSession, path: str) -> DataFrame:
    """Fail records from Parquet with the declared 21-column schema."""
    return spark.read.schema(FAIL_RECORD_SCHEMA).parquet(path)


def read_fails_csv(spark: SparkSession, path: str, infer_schema: bool = False, line_breaks: bool = False) -> DataFrame:
    """Fail records from header CSV files, typed by the declared schema.

    A large file is split over many tasks. Set ``line_breaks`` if quoted fields may hold line breaks;
    a file can then only be read as a whole, by one task. ``infer_schema`` lets Spark sniff the types instead, for ad-hoc files.
    """
    # Quotes inside a field are doubled.
    reader = spark.read.option("header", True).option("escape", '"').option("multiLine", line_breaks)
    if infer_schema:
        return reader.option("inferSchema", True).csv(path)
    return reader.schema(FAIL_RECORD_SCHEMA).csv(path)


class Tables:
    """Lazy access to the input tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def fails(self) -> DataFrame:
        return read_fail_records(self.spark, table_path(self.data_dir, "fail_records"))

    def securities(self) -> DataFrame:
        return self.spark.read.schema(SECURITIES_SCHEMA).parquet(table_path(self.data_dir, "securities"))

    def counterparties(self) -> DataFrame:
        return self.spark.read.schema(COUNTERPARTIES_SCHEMA).parquet(
            table_path(self.data_dir, "counterparties"))

    def holidays(self) -> DataFrame:
        return self.spark.read.schema(HOLIDAYS_SCHEMA).parquet(table_path(self.data_dir, "market_holidays"))

    def regimes(self) -> DataFrame:
        return self.spark.read.schema(REGIMES_SCHEMA).parquet(table_path(self.data_dir, "market_regimes"))

    def feed_archives(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "feed_archives")
