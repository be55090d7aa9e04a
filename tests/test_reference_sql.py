"""Every job with reference SQL returns exactly the rows the SQL states."""

from __future__ import annotations

import os

import duckdb
import pytest

from kpiloom.plans.sql import reference_sql

from .compare import assert_same_rows, duck
from .conftest import data_dir
from .jobs import JOBS

SQL = reference_sql()
DATASETS = tuple(os.environ.get("SQL_TEST_DATASETS", "sf0.001,odd").split(","))


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, name, dataset):
    base = data_dir(dataset)
    if not os.path.isdir(base):
        pytest.skip(f"no {dataset} data")
    con = duck(base)
    try:
        con.sql(SQL[name]).fetchall()
    except duckdb.InvalidInputException:
        # When the SQL refuses the input (such as an ambiguous leader name), so must the job.
        with pytest.raises(Exception):
            JOBS[name](spark, base).collect()
        return
    assert_same_rows(JOBS[name](spark, base), con, SQL[name])
