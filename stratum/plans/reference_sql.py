"""Reference SQL (DuckDB dialect) stating what each view returns.

Each ``<name>.sql`` file beside the view code is one SELECT over the warehouse
layers of ``warehouse_layers.sql``.  A file may embed another view's result as
``{{name}}``.  ``statement(name)`` returns the complete statement over the
landed and reference tables, registered under their own names; the tests run
it next to the Spark job and compare the rows.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

HERE = Path(__file__).parent
_EMBED = re.compile(r"\{\{(\w+)\}\}")


@cache
def _text(name: str) -> str:
    return (HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql") if p.stem != "warehouse_layers")


def _expand(name: str, depth: int = 0) -> str:
    if depth > 10:
        raise RecursionError(name)
    body = _text(name).strip().rstrip(";")
    return _EMBED.sub(lambda m: "(" + _expand(m.group(1), depth + 1) + ")", body)


def layers() -> str:
    """The warehouse layers as common table expressions."""
    return _text("warehouse_layers").strip()


def statement(name: str) -> str:
    """Full DuckDB statement for view ``name``."""
    return "WITH " + layers() + "\nSELECT * FROM (\n" + _expand(name) + "\n) AS q"
