"""Column names with spaces, brackets, dots or ``@`` must always be quoted."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote(name: str) -> str:
    """Backtick-quote a column name for use in ``F.col`` or SQL text."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    """A column reference that is never split on dots."""
    return F.col(quote(name))
