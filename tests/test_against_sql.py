"""Tests that compare job output with its reference SQL definition, where one exists."""

import inspect

import pytest

from shelfcast import sql_definitions
from shelfcast.jobs import JOBS
from tests.comparing import assert_same_rows, run_sql_definition

JOBS_WITH_SQL = sorted(sql_definitions.names() & set(JOBS))


def test_stored_sales_quarantine_matches_sql_definition(spark, chain_dir, chain_output):
    assert_same_rows(
        spark.read.parquet(f"{chain_output}/sales_quarantine"),
        run_sql_definition(chain_dir, "sales_quarantine"),
    )
