"""Multi-column predicates."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from annals.specs import Domains


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def any_null(columns: Iterable[str]) -> Column:
    return any_of(F.col(name).isNull() for name in columns)


def differs(left: Column, right: Column) -> Column:
    """Test null-safe inequality: null equals null and differs from any non-null value."""
    return ~left.eqNullSafe(right)


def differs_from_previous(columns: Iterable[str], window: WindowSpec) -> Column:
    """Return true where any of the columns differs from the previous row in the window."""
    return any_of(differs(F.col(name), F.lag(name).over(window)) for name in columns)


def violates_domains(domains: Domains) -> Column:
    """Return true where any constrained column has a non-null value outside its allowed set."""
    return any_of(
        F.col(name).isNotNull() & ~F.col(name).isin(*labels)
        for name, labels in domains.items()
    )


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose conditions are true, in input order."""
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )
