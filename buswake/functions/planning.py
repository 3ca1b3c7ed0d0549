"""Query planning helpers that avoid repeated evaluation of expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def with_pushdown_barrier(expr: Column) -> Column:
    """Block predicate pushdown so ``expr`` is evaluated once per row. Use it as a top-level column in a select.

    Spark pushes a filter on a derived column below the projection by inlining the column's expression
    into the filter. It cannot do so with generator output.
    """
    return explode(array(expr))


def let(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"
