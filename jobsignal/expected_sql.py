"""SQL statements of what some queries return, used to check them.

Each statement is plain SQL over the tables by name (DuckDB dialect) and
lives in a ``.sql`` file beside the operator it describes.
"""

from __future__ import annotations

from importlib import resources

EXPECTED_SQL = {
    "posting_recurrence": ("jobsignal.operators", "posting_recurrence.sql"),
    "daily_posting_flow": ("jobsignal.operators", "daily_posting_flow.sql"),
    "posting_content_changes": ("jobsignal.operators", "posting_content_changes.sql"),
    "review_consensus": ("jobsignal.operators", "review_consensus.sql"),
    "discover_landing_keys": ("jobsignal.sources", "discover_landing_keys.sql"),
}


def expected_sql(name: str) -> str:
    package, filename = EXPECTED_SQL[name]
    return resources.files(package).joinpath(filename).read_text(encoding="utf-8")
