"""Column expressions shared by all jobs. Everything here runs inside the JVM."""

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning Column inputs unchanged."""
    return col(value) if isinstance(value, str) else value


def prevent_filter_pushdown(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so downstream filters don't re-evaluate it.

    Spark pushes a filter below a projection by inlining the expression into the predicate, but
    cannot push it below the generator that produces the column.
    """
    return explode(array(expr))
