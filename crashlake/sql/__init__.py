"""Reference SQL for queries whose result plain SQL can state.

Each ``<query>.sql`` file here is one DuckDB SELECT over the landed tables,
registered as views under their own names (crash_cells, party_cells,
person_cells, landed_files, ...). The SQL is written from the definition of
each query, independently of its Spark plan, and the tests compare the two.
A line ``@name@`` stands for the whole SELECT of the query ``name``, so a
report over a typed table reuses that table's statement.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def names() -> list[str]:
    """Queries that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def load(name: str) -> str:
    """The reference SQL of one query, with included queries written out."""
    text = (_HERE / f"{name}.sql").read_text()
    for other in names():
        marker = f"@{other}@"
        if marker in text:
            text = text.replace(marker, load(other).strip())
    return text
