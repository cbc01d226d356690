"""A star schema whose facts reference SCD Type 2 dimension rows by surrogate key."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from annals.operators.constraints import ConstraintError
from annals.operators.intervals import (
    INTERVAL_ID_COL,
    overlay_states,
    with_interval_ids,
)
from annals.operators.sieve import build_key_filter, split_by_key_filter
from annals.operators.skew import lookup_join
from annals.plans.warehouse import Warehouse
from annals.sources.scratch import ScratchSpace
from annals.sources.tables import TableSpec, Table
from annals.specs import ScdSpec

UNKNOWN_MEMBER = 0


@dataclass(frozen=True)
class Star:
    """A fact table keyed by ``fact_id``, linked to a dimension on ``scd.keys`` and ``period``.

    Facts with no matching interval reference ``UNKNOWN_MEMBER``, whose other columns are null.
    """

    warehouse: Warehouse
    scd: ScdSpec
    fact_id: str
    period: str

    @property
    def members(self) -> Table:
        return self.warehouse.table("star/members")

    @property
    def facts(self) -> Table:
        return self.warehouse.table("star/facts")

    def build(self, intervals: DataFrame, facts: DataFrame) -> None:
        """Write the dimension and fact tables with surrogate keys. Intervals must not overlap."""
        members = self._as_members(intervals, given=None)
        self.members.overwrite(
            members, TableSpec(members.schema, key=(INTERVAL_ID_COL,))
        )
        keyed_facts = self._linked(facts)
        self.facts.overwrite(
            keyed_facts, TableSpec(keyed_facts.schema, key=(self.fact_id,))
        )

    def refresh(self, states: DataFrame, first: int, last: int) -> None:
        """Apply new and late-arriving states to the dimension and re-key the affected facts.

        An interval keeps its surrogate key as long as its start is unchanged. Only changes are
        written, so a rerun completes an interrupted refresh and further reruns write nothing.
        """
        stored = self.members.read()
        known_members = stored.filter(F.col(INTERVAL_ID_COL) != UNKNOWN_MEMBER)
        with ScratchSpace(self.warehouse.spark) as scratch:
            intervals = overlay_states(known_members, states, self.scd, first, last)
            members = scratch.keep(self._as_members(intervals, given=known_members))
            upserts = scratch.keep(members.subtract(stored))
            deletes = scratch.keep(stored.join(members, INTERVAL_ID_COL, "left_anti"))
            if not (upserts.isEmpty() and deletes.isEmpty()):
                self.members.upsert(upserts, [INTERVAL_ID_COL], deletes)
            self._repoint(scratch)
        self.check_references()

    def check_references(self) -> None:
        """Raise ``ConstraintError`` on an orphaned foreign key. Member keys are already unique."""
        foreign_keys = self.facts.read().select(INTERVAL_ID_COL).distinct()
        if orphan := foreign_keys.join(
            self.members.read(), INTERVAL_ID_COL, "left_anti"
        ).first():
            raise ConstraintError(
                "reference", f"no member has the id {orphan[INTERVAL_ID_COL]}"
            )

    def joined(self) -> DataFrame:
        """Join each stored fact to the state and validity range of its dimension member."""
        attributes = self.members.read().drop(*self.scd.keys)
        return lookup_join(self.facts.read(), attributes, [INTERVAL_ID_COL])

    def _as_members(self, intervals: DataFrame, given: DataFrame | None) -> DataFrame:
        members = with_interval_ids(
            intervals.select(*self.scd.interval_columns), self.scd, given
        )
        unknown = self.warehouse.spark.range(
            UNKNOWN_MEMBER, UNKNOWN_MEMBER + 1, numPartitions=1
        )
        return members.unionByName(
            unknown.toDF(INTERVAL_ID_COL), allowMissingColumns=True
        )

    def _repoint(self, scratch: ScratchSpace) -> None:
        """Re-key facts, looking up each distinct reference once and shuffling only stale rows."""
        facts = self.facts.read().withColumnRenamed(INTERVAL_ID_COL, "_former")
        join_keys = [*self.scd.keys, self.period, "_former"]
        key_mapping = self._linked(scratch.keep(facts.select(*join_keys).distinct()))
        key_changes = scratch.keep(
            key_mapping.filter(F.col(INTERVAL_ID_COL) != F.col("_former"))
        )
        if not key_changes.isEmpty():
            _, candidates = split_by_key_filter(
                facts, build_key_filter(key_changes, join_keys), join_keys
            )
            rekeyed_facts = lookup_join(candidates, key_changes, join_keys, "inner")
            self.facts.upsert(rekeyed_facts.drop("_former"), [self.fact_id])

    def _linked(self, facts: DataFrame) -> DataFrame:
        members, keys = self.members.read(), self.scd.keys
        _, members = split_by_key_filter(
            members, build_key_filter(facts, keys, like=members), keys
        )
        periods = F.explode(F.sequence(self.scd.start_col, self.scd.end_col)).alias(
            self.period
        )
        key_lookup = members.select(*keys, periods, INTERVAL_ID_COL)
        keyed_facts = lookup_join(facts, key_lookup, [*keys, self.period])
        return keyed_facts.fillna({INTERVAL_ID_COL: UNKNOWN_MEMBER})
