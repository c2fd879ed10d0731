"""Reference SQL definitions of the tables that this library computes.

Each package stores them in its ``sql`` directory, one file per table, in the DuckDB dialect. They
define each table without optimizing for scale, so they serve as both documentation and an
independent check on the Spark code. A file declares its dependencies in a ``-- uses:`` line.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from pathlib import Path

SQL_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def build_definition_sql(table_name: str, roots: Sequence[Path] = (SQL_DIR,)) -> str:
    """Build a single query that computes ``table_name`` from the seven input tables."""
    sql_files = {path.stem: path for root in roots for path in root.glob("*/sql/*.sql")}
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name not in ctes:
            sql = sql_files[cte_name].read_text(encoding="utf-8")
            for dependency in re.findall(r"\w+", " ".join(_USES_PATTERN.findall(sql))):
                add_cte(dependency)
            ctes[cte_name] = sql

    add_cte(table_name)
    clauses = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {clauses}\nSELECT * FROM {table_name}"
