"""Reference SQL (DuckDB dialect) stating what several queries return.

Each ``NAME.sql`` computes query NAME over the raw tables registered as views
under their own names. The test suite runs them next to the Spark queries and
compares the results row for row.
"""

from __future__ import annotations

import re
from importlib import resources


def names() -> list[str]:
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__name__).iterdir()
        if p.name.endswith(".sql")
    )


def load(name: str) -> str:
    """The SQL of a query. It may read the results of others by their names."""
    text = resources.files(__name__).joinpath(f"{name}.sql").read_text()
    others = [x for x in names() if x != name and re.search(rf"\b(FROM|JOIN) {x}\b", text)]
    if not others:
        return text
    return "WITH " + ",\n".join(f"{x} AS (\n{load(x)}\n)" for x in others) + f"\nSELECT * FROM (\n{text}\n)"
