"""Load the reference SQL queries stored alongside the corpus jobs."""

from __future__ import annotations

from pathlib import Path


def get_reference_query(name: str) -> str:
    """Return the DuckDB query that defines a job's expected result from its input tables."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")
