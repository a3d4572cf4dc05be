"""Run that rebuilds the trusted current fail table and its quarantine."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame

from failwatch.operators.conform import current_fails, unmatched_fails, with_matched_keys
from failwatch.sources.sinks import write_table


@dataclass
class ConformRun:
    current: DataFrame
    quarantine: DataFrame


def conform_fails(raw: DataFrame, securities: DataFrame, counterparties: DataFrame, out_dir: str) -> ConformRun:
    """Write ``current_fails`` and ``unmatched_fails`` below ``out_dir``, replacing those of the previous run.

    Every valid record ends up in exactly one of them: deliveries and quarantined rows add up to the valid rows.
    """
    matched = with_matched_keys(raw, securities, counterparties)
    quarantine = write_table(unmatched_fails(matched), os.path.join(out_dir, "unmatched_fails"))
    current = write_table(current_fails(matched, securities, counterparties), os.path.join(out_dir, "current_fails"))
    return ConformRun(current, quarantine)
