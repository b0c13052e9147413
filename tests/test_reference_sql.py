"""Every job with reference SQL returns exactly the SQL's rows."""

from __future__ import annotations

import os

import pytest

from cellscope.oracles import ORACLE_SQL
from cellscope.plans import dataset_jobs, evaluation_jobs, history_jobs

from .conftest import data_dir
from .helpers import duckdb_rows, rows_of

JOBS = {}
for module in (dataset_jobs, evaluation_jobs, history_jobs):
    for name in ORACLE_SQL:
        if hasattr(module, name):
            JOBS[name] = getattr(module, name)


def folders():
    out = [data_dir("sf0.01")]
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("tables_dir", folders())
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_reference_sql(spark, name, tables_dir):
    df = JOBS[name](spark, tables_dir)
    got = rows_of(df.collect())
    want = duckdb_rows(tables_dir, ORACLE_SQL[name])
    assert got == want
