"""Helpers for building and combining column expressions."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

Order = Sequence[Column | str]


def quoted(name: str) -> str:
    """Quote a column or table name as an SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return the column with this literal name, without treating dots as nested field access."""
    return F.col(quoted(name))


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key."""
    return [column.alias(name) for name, column in columns.items()]


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine any number of conditions with AND."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine any number of conditions with OR."""
    return reduce(operator.or_, conditions, F.lit(False))


def null_as_false(condition: Column) -> Column:
    """Coalesce a null condition to false."""
    return F.coalesce(condition, F.lit(False))


def first_failed_check(checks: Mapping[str, Column]) -> Column:
    """Return the name of the first check that is false or null, or null if all pass."""
    return F.coalesce(
        *(F.when(~null_as_false(condition), name) for name, condition in checks.items())
    )


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array with the names of the true conditions, in input order."""
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )


def map_lookup(key: Column, mapping: Mapping[object, object]) -> Column:
    """Look up ``key`` in a small literal map, returning null for a null or missing key."""
    if not mapping:
        return F.lit(None)
    return F.try_element_at(
        F.create_map(*map(F.lit, chain.from_iterable(mapping.items()))), key
    )


def category_position(value: Column, categories: Sequence[object]) -> Column:
    """Return the 1-based position of ``value`` in ``categories``, or null if it is not listed."""
    return map_lookup(
        value,
        {category: position for position, category in enumerate(categories, start=1)},
    )


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap an expensive expression so that downstream filters reuse its result instead of recomputing it.

    Spark pushes a filter below a plain projection by inlining the expression wherever the filter references
    it. A generator blocks this predicate pushdown. Use the result directly in ``select`` or ``withColumn``.
    """
    return F.explode_outer(F.array(expr))
