"""Small helpers for building column expressions.

Expressions are not bound to a DataFrame or session, and every step of building one is a JVM call.
Large, frequently reused expressions are therefore cached throughout the library.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote_identifier(name: str) -> str:
    """A column name as Spark must be given it if it may hold dots, as ``list_price.1`` does."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its exact name. ``F.col`` would treat a dot as struct field access."""
    return F.col(quote_identifier(name))


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key, for use in ``select`` or ``agg``."""
    return [expr.alias(name) for name, expr in columns.items()]


def double_lit(value: float | None) -> Column:
    """Return a double literal, or a null of type double for ``None``."""
    return F.lit(None).cast("double") if value is None else F.lit(float(value))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND; true if there are none."""
    return reduce(and_, list(conditions) or [F.lit(True)])


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR; false if there are none."""
    return reduce(or_, list(conditions) or [F.lit(False)])


def null_as_false(condition: Column) -> Column:
    """Coalesce null to false so that the condition can be stored or negated safely."""
    return F.coalesce(condition, F.lit(False))


def first_matching_name(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first true condition, or null if none is true."""
    return F.coalesce(
        *(F.when(condition, name) for name, condition in conditions.items())
    )


def explode_rows(rows: Sequence[Mapping[str, Column | str]]) -> Column:
    """Build a ``stack`` expression that expands each input row into one row per column mapping."""
    values = [value for row in rows for value in row.values()]
    return F.stack(F.lit(len(rows)), *values).alias(*rows[0])
