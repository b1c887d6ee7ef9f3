"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``<job>.sql`` file computes one job's output from the raw page tables,
registered as views under their table names, using DuckDB's own JSON
functions.  Shared subqueries live in fragment files and are spliced in by
name with ``{{fragment}}`` placeholders.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent
FRAGMENTS = ("landed_pages", "accepted_page_rows", "history_message_rows",
             "history_message_facts", "user_records", "channel_records", "current_channels",
             "legacy_records")
_PLACEHOLDER = re.compile(r"\{\{(\w+)\}\}")


def _raw(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    lines = [ln for ln in text.splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip()


def reference_sql(name: str) -> str:
    """The complete statement for ``name`` with every fragment expanded."""
    return _PLACEHOLDER.sub(lambda m: reference_sql(m.group(1)), _raw(name))


def reference_queries() -> dict[str, str]:
    """Every job that has reference SQL, by job name."""
    names = sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in FRAGMENTS)
    return {n: reference_sql(n) for n in names}
