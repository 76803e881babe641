"""Compare every query with an independent reference: SQL where possible, otherwise a brute-force model."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from importlib import resources

import pytest

from feedweir.queries import load_query_sql
from feedweir.queries.catalog import QUERIES
from tests.model import expected
from tests.model.payloads import comparable, parse
from tests.model.store import Store
from tests.support import assert_same_rows, collect_rows, run_sql

SQL_REFERENCE_QUERIES = [
    name
    for name in QUERIES
    if resources.files("feedweir.queries").joinpath("sql", f"{name}.sql").is_file()
]
MODEL_REFERENCE_QUERIES = [name for name in QUERIES if hasattr(expected, name)]

# Columns whose exact text is implementation-defined are checked in other tests.
IMPLEMENTATION_DEFINED_COLUMNS = {
    "payload_fingerprints": ["fingerprint"],
    "quarantine_append": ["row_payload", "payload_hash"],
    "scheduler_stream": ["table_growth"],
}
TRAILING_JSON_QUERIES = ("explode_payloads", "archive_payloads")

# End-to-end loads run against the randomized dataset in test_load.py, which also checks everything they write.
END_TO_END_LOAD_QUERIES = (
    "daily_load",
    "backfill_week",
    "scheduled_cycle",
    "scheduler_stream",
)

# Together, these queries cover every join and window that uses a different plan for large inputs.
LARGE_INPUT_PLAN_QUERIES = (
    "apply_changes change_history changed_rows stale_overwrites classify_deliveries payload_fingerprints "
    "replay_conflicts idempotency_gate failure_streaks feed_outages volume_anomalies merge_counts"
).split()


def check_against_sql(spark, data_dir, name):
    expected_columns, expected_rows = run_sql(data_dir, load_query_sql(name))
    result_df = QUERIES[name](spark, data_dir)
    assert result_df.columns == expected_columns
    if name == "run_duration_model":
        expected_fits = {
            feed: pytest.approx(fit, rel=1e-9, abs=1e-9) for feed, *fit in expected_rows
        }
        assert {feed: fit for feed, *fit in collect_rows(result_df)} == expected_fits
    else:
        assert_same_rows(result_df, expected_rows)


def check_against_brute_force(spark, data_dir, name):
    rows = collect_rows(
        QUERIES[name](spark, data_dir).drop(
            *IMPLEMENTATION_DEFINED_COLUMNS.get(name, [])
        )
    )
    if name in TRAILING_JSON_QUERIES:
        rows = [(*row[:-1], comparable(parse(row[-1]))) for row in rows]
    assert_same_rows(rows, getattr(expected, name)(Store(data_dir)))


def check(spark, data_dir, name):
    (check_against_sql if name in SQL_REFERENCE_QUERIES else check_against_brute_force)(
        spark, data_dir, name
    )


@pytest.fixture(scope="class")
def checks(request, spark):
    """Yield futures for the class's selected checks. Spark is mostly idle on tiny tables, so four run concurrently."""
    test_params = [
        item.callspec.params
        for item in request.session.items
        if item.cls is request.cls
    ]
    data_dirs = {
        fixture_name: request.getfixturevalue(fixture_name)
        for fixture_name in {p["tables"] for p in test_params}
    }
    pool = ThreadPoolExecutor(4)
    yield {
        (p["tables"], p["name"]): pool.submit(
            check, spark, data_dirs[p["tables"]], p["name"]
        )
        for p in test_params
    }
    pool.shutdown(cancel_futures=True)


class TestQueries:
    @pytest.mark.parametrize(
        ("tables", "name"),
        [("data_dir", name) for name in MODEL_REFERENCE_QUERIES + SQL_REFERENCE_QUERIES]
        + [
            ("odd_dir", name)
            for name in MODEL_REFERENCE_QUERIES + SQL_REFERENCE_QUERIES
            if name not in END_TO_END_LOAD_QUERIES
        ],
    )
    def test_result_matches_reference(self, checks, tables, name):
        checks[tables, name].result()


@pytest.mark.parametrize("name", LARGE_INPUT_PLAN_QUERIES)
def test_result_matches_reference_with_large_input_plans(
    spark, odd_dir, as_if_huge, name
):
    check(spark, odd_dir, name)
