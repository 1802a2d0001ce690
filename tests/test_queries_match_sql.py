"""Every query that has a twin in SQL returns what DuckDB does, on sample, awkward and empty tables."""

import importlib
import inspect
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from ringledger import plans
from ringledger.operators.running import SLICE_ROWS_SETTING
from tests.builders import write_tables
from tests.comparison import assert_matches_sql, settings

ORDERED_QUERIES = {
    "connect_rate_by_language",
    "top_callback_hours",
    "duration_profile",
    "top_agents",
    "daily_volume_trend",
    "report_csv",
    "rejection_breakdown",
    "reject_log",
}


def _discover_queries():
    names = {module.name for module in pkgutil.iter_modules(plans.__path__)}
    for name in sorted(
        name for name in names if name != "inputs" and not name.endswith("_sql")
    ):
        module = importlib.import_module(f"ringledger.plans.{name}")
        twin = (
            importlib.import_module(f"{module.__name__}_sql")
            if f"{name}_sql" in names
            else None
        )
        for label, query in inspect.getmembers(module, inspect.isfunction):
            if query.__module__ == module.__name__ and not label.startswith("_"):
                yield pytest.param(query, getattr(twin, label.upper(), None), id=label)


QUERIES = list(_discover_queries())

# A query without SQL is checked elsewhere. Here it only has to cope with empty tables.
CASES = [
    pytest.param(tables, *entry.values, id=f"{tables}-{entry.id}")
    for tables in ("sample", "awkward", "empty")
    for entry in QUERIES
    if entry.values[1] or tables == "empty"
]

# The awkward tables get the plans of large ones: sliced groups, and no automatic broadcasts.
LARGE_DATA_CONF = {
    SLICE_ROWS_SETTING: "7",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_tables, awkward, tmp_path_factory):
    """Small queries leave most cores idle, so the selected cases run four at a time, in their own sessions."""
    folders = {
        "sample": sample_tables,
        "awkward": awkward,
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }

    def compare(tables, query, statement):
        session = spark.newSession()
        folder = folders[tables]
        with settings(session, LARGE_DATA_CONF if tables == "awkward" else {}):
            if statement:
                assert_matches_sql(
                    query(session, folder),
                    folder,
                    statement,
                    query.__name__ in ORDERED_QUERIES,
                )
            else:
                assert query(session, folder).collect() == []

    selected = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["tables"], case["query"]): pool.submit(compare, **case)
            for case in selected
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("tables", "query", "statement"), CASES)
def test_query_matches_its_sql(comparisons, tables, query, statement):
    comparisons[tables, query].result()
