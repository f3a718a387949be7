"""Reference SQL that states what a query returns, as an independent check.

Each ``<query>.sql`` file beside the job modules is one DuckDB SELECT over the
tables of a data folder registered under their own names. Files that read the
lifecycle table refer to a relation named ``lifecycle``, defined once in
``lifecycle.sql`` and prepended as a common table expression. A line
``-- include: <name>`` stands for the text of another file.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent


def _read(name: str) -> str | None:
    path = _HERE / f"{name}.sql"
    if not path.exists():
        return None
    text = path.read_text().strip().rstrip(";")
    return re.sub(r"^-- include: (\w+)$", lambda found: _read(found[1]), text, flags=re.MULTILINE)


def reference_sql(name: str) -> str | None:
    """The reference SQL of a query, or None when it has none."""
    body = _read(name)
    if body is None:
        return None
    if "-- uses: lifecycle" in body:
        lines = [ln for ln in body.splitlines() if not ln.lstrip().startswith("--")]
        query = "\n".join(lines).strip()
        head = f"WITH lifecycle AS ({_read('lifecycle')})"
        if query[:4].upper() == "WITH":
            body = f"{head},\n{query[4:].lstrip()}"
        else:
            body = f"{head}\n{query}"
    return body


def load_reference_sql(names: list[str]) -> dict[str, str]:
    out = {}
    for name in names:
        sql = reference_sql(name)
        if sql is not None:
            out[name] = sql
    return out
