"""DuckDB SQL stating what each report returns, used to test the Spark plans.

Each ``sql/<query>.sql`` file reads the raw tables as views named
``epi_deaths``, ``epi_vaccinations`` and ``parcel_sales``. A ``{step}``
placeholder stands for another file's query, so the report files build on
the same chain of cleaning steps.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_PLACEHOLDER = re.compile(r"\{([a-z_]+)\}")


def names() -> list[str]:
    """Queries that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def reference_sql(name: str) -> str:
    """The self-contained SQL for ``name``, with every ``{step}`` expanded."""
    text = (SQL_DIR / f"{name}.sql").read_text().strip()
    return _PLACEHOLDER.sub(lambda m: reference_sql(m.group(1)), text)
