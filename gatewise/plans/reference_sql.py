"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each file in ``sql/`` is named after the job it describes. A first line
``-- with: <name>`` prefixes the shared common-table expressions of
``sql/<name>.sql``. Tests run these over the same tables and compare.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str, folder: Path = SQL_DIR) -> str:
    """The full statement for ``name``, shared expressions resolved recursively."""
    body = (folder / f"{name}.sql").read_text()
    first = body.splitlines()[0] if body else ""
    if first.startswith("-- with:"):
        body = reference_sql(first.split(":", 1)[1].strip()) + "\n" + body
    return body


def all_reference_sql(folder: Path = SQL_DIR) -> dict[str, str]:
    return {p.stem: reference_sql(p.stem, folder) for p in sorted(folder.glob("*.sql")) if not p.stem.startswith("_")}
