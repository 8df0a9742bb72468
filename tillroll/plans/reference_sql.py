"""DuckDB reference SQL for the queries whose result is exactly defined.

Each ``<query>.sql`` file beside this module states, in plain SQL over the raw tables (``receipts``,
``users``, ``brands``, ``brand_parents``), what the Spark job of the same name returns. They share
the model relations of ``model_views.sql`` (typed lines, users, brands, summaries, detail). The
tests run both sides on the same Parquet files and compare the results; the SQL is a statement of
the expected answer, not a second implementation to run in production.
"""

from __future__ import annotations

import re
from pathlib import Path

HERE = Path(__file__).parent
PRELUDE = "model_views"


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--")).strip()


def names() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql") if p.stem != PRELUDE)


def load(name: str) -> str:
    """The complete SQL of one query: the shared model views followed by the query body."""
    prelude = _strip_comments((HERE / f"{PRELUDE}.sql").read_text())
    body = _strip_comments((HERE / f"{name}.sql").read_text())
    ctes = re.sub(r"^WITH\s+", "", prelude, count=1)
    m = re.match(r"^WITH\s+(RECURSIVE\s+)?", body)
    if m:
        recursive = "RECURSIVE " if m.group(1) else ""
        return f"WITH {recursive}{ctes},\n{body[m.end():]}"
    return f"WITH {ctes}\n{body}"


def all_queries() -> dict[str, str]:
    return {name: load(name) for name in names()}
