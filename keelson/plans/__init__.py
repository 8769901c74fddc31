"""Complete jobs. Each module holds DataFrame-level functions plus
``*_job(spark, tables_root)`` entry points that read the named tables.

``sql/`` holds DuckDB SQL stating what several jobs return; the test suite
runs it over the same tables and compares results.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """Text of ``sql/<name>.sql``."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of all bundled SQL statements."""
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
