"""Compare every report and job with its reference SQL query in DuckDB."""

import pytest

from haulometer.cli import discover_commands
from tests.support import SQL_FILES, assert_matches_sql

JOBS = discover_commands()


@pytest.mark.parametrize("name", sorted(SQL_FILES))
def test_job_matches_reference_sql(spark, compared_dir, name):
    row_count = assert_matches_sql(
        JOBS[name](spark, compared_dir), SQL_FILES[name], compared_dir
    )
    assert row_count > 0
