"""SQL statements that state what a job returns, kept as ``.sql`` files beside the jobs.

Each statement reads the store's datasets by name (``shop_orders``,
``order_feed``, ...) and is written for DuckDB; the test suite runs it over the
same Parquet files and compares the result with the Spark job's.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

# Jobs whose final result equals another job's: the stream loads end where
# the loads of the whole feed end, and the running counters where the reports do.
SAME_RESULT_AS = {
    "stream_load_customers": "load_customers",
    "stream_load_orders": "load_orders",
    "stream_load_payments": "load_payments",
    "stream_order_status_counts": "orders_by_status",
}


def statement_names() -> list[str]:
    """Names of all statements (the job each one describes)."""
    return sorted([p.stem for p in _HERE.glob("*.sql")] + list(SAME_RESULT_AS))


def statement(name: str) -> str:
    """The SQL text of one statement."""
    return (_HERE / f"{SAME_RESULT_AS.get(name, name)}.sql").read_text()
