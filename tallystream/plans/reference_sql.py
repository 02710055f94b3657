"""Reference SQL for queries whose result plain SQL can state.

Each ``sql/<query>.sql`` file computes, over the raw tables registered as
views under their own names, the rows the query of that name returns.  The
tests run them with DuckDB and compare.  Files starting with ``_`` hold
shared common table expressions, pulled in by a ``{name}`` placeholder
(``{decoded_records}`` decodes the rating log by the same rules as the jobs).
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _shared() -> dict[str, str]:
    return {p.stem[1:]: "\n".join(line for line in p.read_text().splitlines()
                                   if not line.startswith("--"))
            for p in sorted(SQL_DIR.glob("_*.sql"))}


def reference_sql() -> dict[str, str]:
    shared = _shared()
    out = {}
    for p in sorted(SQL_DIR.glob("*.sql")):
        if p.name.startswith("_"):
            continue
        text = p.read_text()
        for name, body in shared.items():
            text = text.replace("{" + name + "}", body)
        out[p.stem] = text
    return out
