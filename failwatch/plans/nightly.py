"""Nightly refresh: raw and clean tables, every stored report, and CSV exports.

Each table replaces the previous run's, so a rerun on the same input gives
the same tables. The reports all read the stored clean fact (partition
pruned and column pruned at the scan) instead of recomputing it. Audit and
integrity results are stored and returned; a failed check does not stop the
run.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from failwatch.operators import quality, reports
from failwatch.plans.load import load_clean_fails
from failwatch.session import checkpoint_root
from failwatch.sources.sinks import write_csv, write_table

# Report jobs in flight at once.
REPORT_THREADS = 4

# Reports written as tables.
REPORTS = {
    "slo_summary": quality.slo_summary,
    "daily_portfolio_health": reports.daily_portfolio_health,
    "counterparty_risk_ranking": reports.counterparty_risk_ranking,
    "sector_fail_analysis": reports.sector_fail_analysis,
    "threshold_watch_list": reports.threshold_watch_list,
    "regime_comparison": reports.regime_comparison,
    "fail_reason_analysis": reports.fail_reason_analysis,
    "fail_reason_rollup": reports.fail_reason_rollup,
    "fail_reason_monthly_trend": reports.fail_reason_monthly_trend,
    "slo_breach_attribution": reports.slo_breach_attribution,
    "counterparty_efficiency": reports.counterparty_efficiency,
}

def csv_exports() -> dict:
    """Reports users read as CSV, with the sort order of each file."""
    return {
        "daily_portfolio_health": [F.col("settlement_date")],
        "counterparty_risk_ranking": [F.col("composite_risk_score").desc()],
        "sector_fail_analysis": [F.col("is_post_t1"), F.col("fail_value_M").desc()],
        "fail_reason_analysis": [F.col("counterparty_type"), F.col("fail_value_M").desc()],
    }


def nightly_report_refresh(raw_input: DataFrame, out_dir: str, register_views: bool = True) -> DataFrame:
    """Run the whole refresh; return (table_name, row_count) for every table written.

    With ``register_views`` every stored table is also registered as a
    temporary view of its name, so it can be queried with Spark SQL.
    """
    spark = raw_input.sparkSession
    counts: list[tuple[str, int]] = []

    raw = write_table(raw_input, os.path.join(out_dir, "raw_fails"))
    counts.append(("raw_fails", raw.count()))
    load = load_clean_fails(raw, out_dir)
    counts.append(("clean_fails", load.clean.count()))
    counts.append(("quality_audit", load.audit.count()))
    counts.append(("integrity_checks", load.integrity.count()))

    # The reports are independent jobs over the stored clean fact; submitting
    # them from a few threads lets Spark run them side by side when one alone
    # would not fill the cluster.
    checkpoint_root(spark)

    def build_one(item):
        name, build = item
        df = write_table(build(load.clean), os.path.join(out_dir, name))
        return name, df, df.count()

    with ThreadPoolExecutor(max_workers=REPORT_THREADS) as pool:
        results = list(pool.map(build_one, REPORTS.items()))
    stored = {name: df for name, df, _ in results}
    counts.extend((name, n) for name, _, n in results)

    if register_views:
        tables = {"raw_fails": raw, "clean_fails": load.clean, "quality_audit": load.audit,
                  "integrity_checks": load.integrity, **stored}
        for name, df in tables.items():
            df.createOrReplaceTempView(name)

    exports = os.path.join(out_dir, "csv")
    # As plain text the fact would take more space than everything else of the run together.
    write_csv(load.clean, os.path.join(exports, "clean_fails"), compression="gzip")
    for name, order in csv_exports().items():
        # Reasons include free-text notes, so their report grows with the data.
        write_csv(stored[name], os.path.join(exports, name), single_file=name != "fail_reason_analysis", order_by=order)
    return spark.createDataFrame(counts, "table_name string, row_count bigint")
