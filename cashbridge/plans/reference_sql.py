"""Plain-SQL statements of what the reports compute, for cross-checking.

Each ``sql/<name>.sql`` file states one report in standard SQL over the raw
tables ``raw_orders``, ``raw_payments``, ``raw_refunds``, ``raw_shipping`` and
``fx_rates``.  The shared staging, settlement and ledger definitions live in
``sql/ledger_relations.sql`` as common table expressions; a report file may
start with its own ``WITH`` list, which is appended to the shared one.  A file
whose first line reads ``-- uses: a, b`` may select from reports ``a`` and
``b`` as ``rpt_a`` and ``rpt_b``.  The
statements are written independently of the DataFrame code and are used by
the tests to compare results on a second engine.
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
SHARED = "ledger_relations"


@lru_cache(maxsize=None)
def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != SHARED)


def _uses(body: str) -> list[str]:
    first = body.lstrip().splitlines()[0] if body.strip() else ""
    if first.startswith("-- uses:"):
        return [n.strip() for n in first[len("-- uses:"):].split(",") if n.strip()]
    return []


def _body(name: str) -> str:
    return _read(name).strip().rstrip(";")


def _without_leading_comments(body: str) -> str:
    lines = body.splitlines()
    while lines and (not lines[0].strip() or lines[0].lstrip().startswith("--")):
        lines.pop(0)
    return "\n".join(lines).strip()


def statement(name: str) -> str:
    """The complete statement for report ``name``."""
    shared = _read(SHARED).rstrip().rstrip(";")
    body = _body(name)
    used = "".join(
        f",\nrpt_{u} AS (\n{_without_leading_comments(_body(u))}\n)" for u in _uses(body)
    )
    body = _without_leading_comments(body)
    if body[:4].upper() == "WITH":
        return f"{shared}{used},\n{body[4:].lstrip()}"
    return f"{shared}{used}\n{body}"
