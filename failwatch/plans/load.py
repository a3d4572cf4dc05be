"""Load path: audit the raw rows, store the clean fact, check its integrity."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame

from failwatch.operators.clean import build_clean
from failwatch.operators.quality import integrity_checks, quality_audit
from failwatch.sources.sinks import write_table


@dataclass
class LoadResult:
    clean: DataFrame
    audit: DataFrame
    integrity: DataFrame


def load_clean_fails(raw: DataFrame, out_dir: str) -> LoadResult:
    """Audit ``raw``, write the clean fact (partitioned by month), check it.

    The audit runs on the raw rows before filtering, and the integrity checks
    on the stored clean rows; both are stored and returned, never enforced.
    Partitioning the clean fact by ``month_start`` lets month-bounded reports
    prune whole folders.
    """
    audit = write_table(quality_audit(raw), os.path.join(out_dir, "quality_audit"))
    built = build_clean(raw)
    columns = built.columns
    stored = write_table(built, os.path.join(out_dir, "clean_fails"), partition_by=["month_start"])
    clean = stored.select(*columns)
    integrity = write_table(integrity_checks(clean), os.path.join(out_dir, "integrity_checks"))
    return LoadResult(clean=clean, audit=audit, integrity=integrity)
