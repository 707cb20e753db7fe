"""Check that each deterministic named query matches its plain SQL statement on sample, edge-case and empty tables."""

import threading
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from brackish.catalog import discover_queries
from brackish.plain_sql import has_plain_sql
from brackish.session import session_settings
from tests.support import assert_matches_sql

QUERIES = discover_queries()


@pytest.fixture(scope="module")
def row_counts(request, spark, sample_dir, awkward_dir, empty_dir):
    """Run the selected comparisons concurrently, since each is a chain of tiny jobs that leaves most cores idle."""
    data_dirs = {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}
    # All sessions share one catalog, so serialize the runs that publish under the same names.
    locks = {"publish_catalog": threading.Lock()}

    def compare(name: str, tables: str, settings: dict[str, str] | None = None) -> int:
        session = spark.newSession()
        data_dir = data_dirs[tables]
        with session_settings(session, settings or {}), locks.get(name, nullcontext()):
            result = QUERIES[name](session, data_dir)
            return (
                assert_matches_sql(result, data_dir, name)
                if has_plain_sql(name)
                else len(result.collect())
            )

    selected = [
        item for item in request.session.items if "row_counts" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {item.name: pool.submit(compare, **item.callspec.params) for item in selected}
    pool.shutdown(cancel_futures=True)


def test_every_query_has_a_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []
