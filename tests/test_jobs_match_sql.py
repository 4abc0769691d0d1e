"""Every job with a SQL statement of its result matches DuckDB, on regular and odd tables."""

import pytest

from compare import same_rows
from folders import data_dir
from dimledger.oracle import statements
from dimledger.plans import runs

STATEMENTS = statements()
FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_sql(spark, name, folder):
    path = data_dir() / folder
    job = getattr(runs, name)
    same_rows(job(spark, str(path)), path, STATEMENTS[name])
