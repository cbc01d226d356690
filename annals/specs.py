"""Configuration objects that define the role of each column in a table.

Time is an integer period with step 1, such as a season, year or day number. Period ranges and
dimension intervals are inclusive at both ends.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import pairwise

Domains = Mapping[str, Sequence[str]]
"""The allowed values for each constrained column. Null is always allowed."""


@dataclass(frozen=True)
class TierSpec:
    """Buckets a measure into tiers, using the label of the first threshold it strictly exceeds."""

    measure: str
    thresholds: tuple[tuple[float, str], ...]
    default: str
    column: str = "tier"

    def __post_init__(self) -> None:
        bounds = [bound for bound, _ in self.thresholds]
        if not bounds or any(higher <= lower for higher, lower in pairwise(bounds)):
            raise ValueError(
                f"thresholds must be given in descending order, got {bounds}"
            )

    @property
    def labels(self) -> tuple[str, ...]:
        return (*(label for _, label in self.thresholds), self.default)

    @property
    def domains(self) -> Domains:
        return {self.column: self.labels}


@dataclass(frozen=True)
class CumulativeSpec:
    """Describes a fact table (one row per entity and period) and its cumulative snapshots.

    A snapshot has one row per entity seen so far, with its last known ``attributes`` and a
    history array of (period, measures) from its facts, oldest first. The tier, idle period count
    and active flag columns are each included only if configured here.
    """

    keys: tuple[str, ...]
    period: str
    measures: tuple[str, ...]
    attributes: tuple[str, ...] = ()
    history_col: str = "history"
    snapshot_col: str = "current_period"
    tier: TierSpec | None = None
    idle_col: str | None = None
    active_col: str | None = None

    def __post_init__(self) -> None:
        _validate_column_roles(
            self.keys, (*self.snapshot_columns, *self.element_fields)
        )
        if self.tier and self.tier.measure not in self.measures:
            raise ValueError(
                f"tier measure {self.tier.measure!r} is not among {self.measures}"
            )

    @property
    def fact_key(self) -> tuple[str, ...]:
        return (*self.keys, self.period)

    @property
    def snapshot_key(self) -> tuple[str, ...]:
        return (*self.keys, self.snapshot_col)

    @property
    def element_fields(self) -> tuple[str, ...]:
        return (self.period, *self.measures)

    @property
    def snapshot_columns(self) -> tuple[str, ...]:
        tier_col = self.tier.column if self.tier else None
        state_cols = (
            self.history_col,
            tier_col,
            self.idle_col,
            self.snapshot_col,
            self.active_col,
        )
        return (*self.keys, *self.attributes, *(name for name in state_cols if name))


@dataclass(frozen=True)
class ScdSpec:
    """Describes an SCD Type 2 dimension: one row per entity and interval of unchanged state.

    The ``period`` column holds the state's period in the input, and the table version in the
    dimension. An interval is open when its end period equals that version.
    """

    keys: tuple[str, ...]
    tracked: tuple[str, ...]
    period: str = "current_period"
    start_col: str = "start_period"
    end_col: str = "end_period"
    domains: Domains = field(default_factory=dict)

    def __post_init__(self) -> None:
        _validate_column_roles(self.keys, self.columns)
        if not self.tracked:
            raise ValueError("a dimension must track at least one column")

    @property
    def state_key(self) -> tuple[str, ...]:
        return (*self.keys, self.period)

    @property
    def interval_key(self) -> tuple[str, ...]:
        return (*self.keys, self.start_col)

    @property
    def interval_columns(self) -> tuple[str, ...]:
        return (*self.keys, *self.tracked, self.start_col, self.end_col)

    @property
    def columns(self) -> tuple[str, ...]:
        return (*self.interval_columns, self.period)


@dataclass(frozen=True)
class FeedSpec:
    """Describes a CDC feed. For each key, the change with the highest ``sequence`` is applied.

    ``metadata`` columns describe the change rather than the row, so deletes preserve them.
    """

    key: tuple[str, ...]
    sequence: str
    kind: str
    metadata: tuple[str, ...] = ()
    upsert: str = "upsert"
    delete: str = "delete"
    deleted_col: str = "is_deleted"

    def __post_init__(self) -> None:
        columns = (
            *self.key,
            self.sequence,
            self.kind,
            *self.metadata,
            self.deleted_col,
        )
        _validate_column_roles(self.key, columns)


def _validate_column_roles(keys: Sequence[str], columns: Sequence[str]) -> None:
    if not keys or isinstance(keys, str):
        raise ValueError(
            f"the key must be a non-empty tuple of column names, got {keys!r}"
        )
    duplicates = sorted({name for name in columns if columns.count(name) > 1})
    if duplicates:
        raise ValueError(f"columns {duplicates} are given more than one role")
