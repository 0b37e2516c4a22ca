"""Every job with expected-result SQL returns the same rows as that SQL, on each table folder."""

import pytest

from pricebook import jobs
from pricebook.result_sql import all_sql
from tests.comparison import assert_same_rows, duckdb_result, tables_dir

FOLDERS = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(all_sql()))
def test_job_matches_expected_sql(spark, name, folder):
    path = tables_dir(folder)
    job = getattr(jobs, name)
    assert_same_rows(job(spark, path), duckdb_result(path, all_sql()[name]))
