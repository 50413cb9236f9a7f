"""DuckDB SQL stating what the deterministic jobs return, for testing them.

Each file is named for the job it describes and runs over the landed tables
registered as views under their own names, with the standard report's
parameters (default watchlist, week to 2026-03-29, 20 articles).
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text of every bundled reference query (batch and streaming jobs)."""
    found = {}
    for package in (__name__, "tickertone.streaming"):
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql"):
                found[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return found
