"""Reference SQL for validating query results with DuckDB on data that fits on one machine.

Each package stores its statements in its `sql` folder, one file per result. A file declares its dependencies on the
first line, for example `-- uses: sales_clean, customers_clean`.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def names() -> list[str]:
    """Return the sorted names of the results that have reference SQL."""
    return sorted(path.stem for path in _PACKAGE_DIR.glob("*/sql/*.sql"))


def build_statement(name: str) -> str:
    """Build a statement that reads only the dealer's source tables, with all dependencies included as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        (path,) = _PACKAGE_DIR.glob(f"*/sql/{cte_name}.sql")
        sql = path.read_text(encoding="utf-8")
        if uses_match := re.match(r"-- uses: (.+)", sql):
            for dependency in uses_match[1].split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    clauses = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
    return f"WITH {clauses}\nSELECT * FROM {name}"
