"""Every job with a SQL statement of its result matches DuckDB on the tables."""

import os

import pytest

from ridelens.plans.statements import sql_statements

from helpers import as_multiset, duckdb_over, job

STATEMENTS = sql_statements()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_sql(spark, data_dir, folder, name):
    root = os.path.join(data_dir, folder)
    if not os.path.isdir(root):
        pytest.skip(f"no {folder} tables")
    con = duckdb_over(root)
    want = con.execute(STATEMENTS[name]).fetchall()
    want_cols = [d[0] for d in con.description]
    df = job(name)(spark, root)
    assert df.columns == want_cols
    assert as_multiset(df.collect()) == as_multiset(want)
