"""Every job with reference SQL returns the same rows as DuckDB does.

Runs on the smallest scale and on the copy with NULLs, repeats and odd keys.
"""

import pytest

from failwatch import jobs
from failwatch.oracle import oracle_queries

from compare import assert_same_rows, duck

SQL = oracle_queries()


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_sql(spark, sf001, odd_dir, which, name):
    data_dir = sf001 if which == "sf0.001" else odd_dir
    df = getattr(jobs, name)(spark, data_dir)
    expected = duck(data_dir).execute(SQL[name]).fetchall()
    actual = [tuple(r) for r in df.collect()]
    assert_same_rows(actual, expected)
