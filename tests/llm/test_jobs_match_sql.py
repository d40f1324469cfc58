"""Test that corpus reports expressible in SQL match their DuckDB reference queries."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from latewing.llm import jobs, jobs_sql
from tests.comparing import assert_same_table

SQL_BY_JOB = {
    jobs.repeated_passages: jobs_sql.REPEATED_PASSAGES,
    jobs.repeated_lines: jobs_sql.REPEATED_LINES,
}


@pytest.mark.parametrize("tables", ["small_dir", "corpus_dir"])
@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_sql(spark, request, job, tables):
    data_dir = request.getfixturevalue(tables)
    with duckdb.connect() as connection:
        connection.register("documents", pq.read_table(f"{data_dir}/documents.parquet"))
        expected = pa.table(connection.sql(SQL_BY_JOB[job]))
    assert_same_table(job(spark, data_dir).toArrow(), expected)
