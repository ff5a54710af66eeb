"""Spark jobs agree with independent DuckDB statements of the same queries."""

import os

import pytest

from commitlake import jobs
from commitlake.operators.duckdb_reports import REPORTS_SQL
from commitlake.operators.duckdb_sql import ORACLE_SQL
from compare import duckdb_rows, rows_multiset, spark_rows

STATEMENTS = ORACLE_SQL | REPORTS_SQL

# Multi-step jobs (streams, repeated landing runs) are slower; they run on one folder only.
SLOW = {name for name in STATEMENTS if name.startswith("stream_")} | {
    "restart_landing_after_stop", "incremental_build", "cluster_layout", "partition_layout",
    "full_build", "test_suite",
}
CASES = [(name, "sf0.001") for name in sorted(STATEMENTS)] + [
    (name, "odd") for name in sorted(STATEMENTS) if name not in SLOW
]


@pytest.mark.parametrize("name,folder", CASES)
def test_matches_duckdb(spark, name, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    s_cols, s_rows = spark_rows(getattr(jobs, name)(spark, data_dir))
    d_cols, d_rows = duckdb_rows(STATEMENTS[name], data_dir)
    assert s_cols == d_cols
    assert rows_multiset(s_rows) == rows_multiset(d_rows)
