"""Column expressions shared by the jobs. All of them run inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Resolve a Column or column name to a Column, as Spark's built-in functions do."""
    return F.col(value) if isinstance(value, str) else value
