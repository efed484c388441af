"""Each job against its independent DuckDB statement.

Run on the sf0.01 tables and on the small folder of odd rows (NULLs,
blanks, repeated rows and keys, malformed text dates).
"""

import os

import pytest

from ledgerline.plans.catalog import JOBS, REFERENCE_SQL

from .compare import assert_same
from .conftest import data_root


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, sf001, name):
    assert_same(JOBS[name](spark, sf001), sf001, REFERENCE_SQL[name])


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql_on_odd_rows(spark, name):
    folder = os.path.join(data_root(), "odd")
    assert_same(JOBS[name](spark, folder), folder, REFERENCE_SQL[name])
