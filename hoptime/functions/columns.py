"""General-purpose column expression helpers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def blank_if_null(*names: str) -> dict[str, Column]:
    """Return a `withColumns` mapping that fills null ids with '' for use as group and join keys."""
    blank = F.lit("")
    return {name: F.coalesce(name, blank) for name in names}


def null_if_blank(col: ColumnOrName) -> Column:
    """Replace '' with null so that aggregates and `coalesce` ignore it."""
    return F.nullif(col, F.lit(""))


def bind_once(col: ColumnOrName, func: Callable[[Column], Column]) -> Column:
    """Evaluate `col` once and pass the result to `func`.

    Spark does not eliminate common subexpressions inside higher-order functions, so an expression
    used in a lambda may otherwise be recomputed for every element.
    """
    return F.transform(F.array(col), func)[0]


def prevent_pushdown(col: Column) -> Column:
    """Block predicate pushdown so that downstream filters do not recompute an expensive `col`.

    Spark pushes a filter below a projection by inlining the projected expression, but it does not
    push down filters on a generator's output.
    """
    return F.explode(F.array(col))


def first_match(cases: dict[str, Column], otherwise: str | None = None) -> Column:
    """Return the key of the first true condition in `cases`, or `otherwise` if none is true."""
    (name, condition), *remaining_cases = cases.items()
    label = F.when(condition, name)
    for name, condition in remaining_cases:
        label = label.when(condition, name)
    return label.otherwise(otherwise)
