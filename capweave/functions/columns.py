"""Helpers for building and combining Column expressions."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote a Spark identifier that may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def sql_text(text: str) -> str:
    """Escape and quote ``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def alias_columns(columns: Mapping[str, ColumnOrName]) -> list[Column]:
    """Alias each column with its key."""
    return [as_column(column).alias(name) for name, column in columns.items()]


def record(**fields: ColumnOrName) -> Column:
    """Build a struct with one named field per keyword argument."""
    return F.struct(*alias_columns(fields))


def explode_structs(structs: Iterable[Column]) -> Column:
    """Explode the structs into one row each, with their fields as columns."""
    return F.inline(F.array(*structs))


def double_array(columns: Iterable[ColumnOrName]) -> Column:
    """Build an array from numeric columns, casting each to double."""
    return F.array(*(as_column(column).cast("double") for column in columns))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def all_not_null(names: Iterable[str]) -> Column:
    """Return true if none of the columns is null, or if no columns are given."""
    return all_of([F.lit(True), *map(F.isnotnull, names)])
