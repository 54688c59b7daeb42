"""Small helpers for building column lists."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def explode_rows(rows: Iterable[Mapping[str, Column]]) -> Column:
    """Explode each input row into the given rows, which must all have the same column names."""
    return F.inline(F.array(*[F.struct(*alias_columns(row)) for row in rows]))


def unpivot_columns(
    columns: Mapping[str, Column], name_col: str, value_col: str
) -> Column:
    """Return a generator expression that emits one (`name_col`, `value_col`) row per column."""
    return explode_rows(
        {name_col: F.lit(name), value_col: column} for name, column in columns.items()
    )


def optimizer_barrier(column: Column) -> Column:
    """Wrap a column in a no-op generator expression so the optimizer cannot inline it.

    Spark inlines a derived column's full expression into filter and join conditions. For a complex expression, this
    repeats the computation and inflates the generated code.
    """
    return F.explode(F.array(column))
