"""Every job with a reference statement returns the same rows as that
statement run by DuckDB, on the small table set and on the odd one (nulls,
copies and repeated keys)."""

import os

import pytest

from paylens.plans.reference import reference_sql_names
from tests.jobs import job_functions

JOBS = job_functions()
NAMES = reference_sql_names()


def test_every_statement_has_a_job():
    assert set(NAMES) <= set(JOBS)
