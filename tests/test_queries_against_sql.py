"""Compare each named query with its reference SQL, where one exists, row by row."""

from __future__ import annotations

import importlib
import importlib.util
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from scorelake.cli import discover_queries
from tests.support.comparison import assert_matches_sql
from tests.support.settings import LARGE_SCALE_CONF

QUERIES = discover_queries()


def _get_expected_sql(name: str) -> str | None:
    """Return the constant named after the query from its sibling ``expected_sql`` module, if any."""
    module_name = QUERIES[name].__module__.replace(".queries", ".expected_sql")
    return importlib.util.find_spec(module_name) and getattr(
        importlib.import_module(module_name), name.upper(), None
    )


@pytest.fixture(scope="module")
def comparisons(
    request, spark, data_root, awkward_data, empty_data
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected comparisons in a thread pool, since a single comparison leaves most cores idle."""
    large_scale_session = spark.newSession()
    for key, value in LARGE_SCALE_CONF.items():
        large_scale_session.conf.set(key, value)
    setups = {
        "sample": (spark, data_root / "sf0.01"),
        "awkward": (large_scale_session, awkward_data),
        "empty": (spark, empty_data),
    }

    def compare(data: str, name: str) -> None:
        session, data_dir = setups[data]
        assert_matches_sql(
            QUERIES[name](session, str(data_dir)), _get_expected_sql(name), data_dir
        )

    selected = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["data"], case["name"]): pool.submit(compare, **case) for case in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in QUERIES if _get_expected_sql(name)])
@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
def test_query_matches_reference_sql(comparisons, data, name):
    comparisons[data, name].result()


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if not _get_expected_sql(name)]
)
def test_query_without_reference_sql_handles_empty_tables(spark, empty_data, name):
    expected_count = 1 if name == "approx_distinct_matchups" else 0
    assert QUERIES[name](spark, str(empty_data)).count() == expected_count
