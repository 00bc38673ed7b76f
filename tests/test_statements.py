"""Tests that every query with a reference SQL statement returns the same results as that statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from clicksieve.plans.catalogue import discover_queries
from clicksieve.plans.statements import list_statement_names
from tests.compare import assert_matches_reference_sql

DATASET_FIXTURES = ("sample_dir", "awkward_dir", "empty_dir")


@pytest.fixture(scope="module")
def sessions(spark):
    return [spark.newSession() for _ in DATASET_FIXTURES]


@pytest.mark.usefixtures("many_slices")
@pytest.mark.parametrize("name", list_statement_names())
def test_query_matches_reference_sql(sessions, request, subtests, name):
    data_dirs = [
        request.getfixturevalue(fixture_name) for fixture_name in DATASET_FIXTURES
    ]
    # Small datasets leave most cores idle, so query them concurrently, each in its own Spark session.
    with ThreadPoolExecutor(len(DATASET_FIXTURES)) as pool:
        futures = [
            pool.submit(run, name, session, data_dir)
            for session, data_dir in zip(sessions, data_dirs)
        ]
    for fixture_name, data_dir, future in zip(DATASET_FIXTURES, data_dirs, futures):
        with subtests.test(fixture_name):
            assert_matches_reference_sql(future.result(), name, data_dir)


def run(name, session, folder):
    return discover_queries()[name](session, folder).toArrow()
