"""A staging table for states, with all-or-nothing writes per period."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from annals.operators.constraints import ConstraintError
from annals.plans.warehouse import Warehouse
from annals.sources.tables import TableSpec, Table
from annals.specs import ScdSpec

log = logging.getLogger(__name__)

STATES = "states"


@dataclass(frozen=True)
class WriteOutcome:
    """The input row count and, if the write was rejected, the violated constraint."""

    rows_offered: int
    broken_rule: str | None = None

    @property
    def accepted(self) -> bool:
        return self.broken_rule is None


def recreate_states(warehouse: Warehouse, schema: StructType, scd: ScdSpec) -> Table:
    """Create an empty states table with key and domain constraints, dropping any existing one."""
    table_spec = TableSpec(schema, scd.period, scd.state_key, scd.domains)
    return warehouse.table(STATES).create(table_spec, replace=True)


def write_states(warehouse: Warehouse, df: DataFrame, period: int) -> WriteOutcome:
    """Overwrite a period's partition. Nothing is written if any row violates a constraint."""
    row_count = df.count()
    try:
        warehouse.table(STATES).replace(df, [period], check_first=True)
    except ConstraintError as exc:
        log.warning("states of %s refused: %s", period, exc)
        return WriteOutcome(row_count, exc.rule)
    return WriteOutcome(row_count)
