"""Regulator-feed refresh: unpack archives, then rebuild the feed reports.

The feed has no counterparty, lag or reason, so fail-record reports cannot
run on it; they raise an error naming what is missing rather than inventing
values.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame

from failwatch.operators.feed_reports import feed_daily_value, feed_missing_trading_days
from failwatch.operators.threshold import feed_threshold_securities
from failwatch.sources.feed import parse_feed_archives
from failwatch.sources.sinks import write_table


def regulator_feed_refresh(archives: DataFrame, calendar: DataFrame, out_dir: str) -> DataFrame:
    """Write the feed and its three reports; return (table_name, row_count)."""
    spark = archives.sparkSession
    feed = write_table(parse_feed_archives(archives), os.path.join(out_dir, "feed"))
    tables = {
        "feed": feed,
        "feed_missing_trading_days": write_table(feed_missing_trading_days(feed, calendar),
                                                 os.path.join(out_dir, "feed_missing_trading_days")),
        "feed_daily_value": write_table(feed_daily_value(feed), os.path.join(out_dir, "feed_daily_value")),
        "feed_threshold_securities": write_table(feed_threshold_securities(feed, calendar),
                                                 os.path.join(out_dir, "feed_threshold_securities")),
    }
    counts = [(name, df.count()) for name, df in tables.items()]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")
