"""Reference SQL of the reports, for DuckDB over the same tables.

Each ``<name>.sql`` file beside this module states in plain SQL what the
operator of that name returns, over views named after the tables.  The
tests run both and compare.  A file may use another file's query as a
subquery by writing ``@other@``.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).resolve().parent
_INCLUDE = re.compile(r"@([a-z_]+)@")


def available() -> list[str]:
    """Names that have a reference query."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def load(name: str) -> str:
    """The reference query ``name`` with its ``@other@`` subqueries expanded."""
    text = (_HERE / f"{name}.sql").read_text()
    return _INCLUDE.sub(lambda m: "(" + load(m.group(1)) + ")", text)
