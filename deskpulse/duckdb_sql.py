"""SQL statements, in DuckDB's dialect, that state what queries return.

Each ``<query>.sql`` file lies beside the module implementing the query and
reads the tables as views named ``tickets``, ``users``, ``user_emails``,
``roster`` and ``report_requests``. They are written independently of the
Spark plans (often row by row where the plan aggregates first) and serve
as the tests' second opinion.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def statements() -> dict[str, str]:
    """Every statement by query name."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(_ROOT.rglob("*.sql"))}
