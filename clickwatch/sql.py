"""Reference SQL kept beside each query's code.

Each ``<query>.sql`` file states in plain SQL what a query returns, over tables
registered as views under their own names. It documents the query and serves as
an independent check of the Spark plan in the test suite.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def reference_sql() -> dict[str, str]:
    """Query name -> reference SQL text, for every ``.sql`` file in the package."""
    out = {}
    for p in sorted(_ROOT.rglob("*.sql")):
        out[p.stem] = p.read_text()
    return out
