"""Every job that has reference SQL against DuckDB, on sf0.01 and on the odd tables."""

from __future__ import annotations

import os

import pytest

from retail_analytics.plans import  inventory, logs, values
from retail_analytics.streaming import documents as document_streams
from retail_analytics.streaming import logs as log_streams
from retail_analytics.streaming import orders as order_streams
from tests.compare import assert_same, duck_rows, rows_of
from tests.conftest import duck_connection
STREAM_CASES = [
    (log_streams.log_requests_per_hour_stream, logs.LOG_REQUESTS_PER_HOUR_SQL),
    (log_streams.log_summary_stream, logs.LOG_SUMMARY_SQL),
    (log_streams.log_requests_by_browser_stream, logs.LOG_REQUESTS_BY_BROWSER_SQL),
    (log_streams.log_rejects_stream, logs.LOG_REJECTS_SQL),
    (document_streams.overdue_documents_stream, document_streams.OVERDUE_DOCUMENTS_SQL),
    (order_streams.reserved_quantity_stream, inventory.RESERVED_QUANTITY_SQL),
]


@pytest.fixture(params=["sf0.01", "odd"], scope="module")
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def con(folder):
    return duck_connection(folder)


@pytest.mark.parametrize("job, sql", STREAM_CASES, ids=lambda x: getattr(x, "__name__", "sql"))
def test_stream_matches_sql(spark, folder, con, job, sql):
    assert_same(rows_of(job(spark, folder)), duck_rows(con, sql))


def test_approximate_distinct_counts_within_bound(spark, folder, con):
    approx = logs.log_distinct_counts_approx(spark, folder).first()
    exact = con.execute(logs.LOG_SUMMARY_SQL).fetchone()
    assert approx["requests"] == exact[0]
    for estimate, truth in [(approx["approx_addresses"], exact[1]), (approx["approx_browsers"], exact[2])]:
        assert abs(estimate - truth) <= 0.05 * truth
