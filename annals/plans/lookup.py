"""A period-partitioned dimension for streaming lookups that touch only a few periods at a time."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from annals.operators.intervals import expand_intervals
from annals.sources.tables import TableSpec, Table
from annals.specs import ScdSpec


@dataclass(frozen=True)
class PeriodLookup:
    """Lookup table partitioned by period from ``first`` to ``last``.

    All earlier periods share one additional partition.
    """

    table: Table
    scd: ScdSpec
    first: int
    last: int

    def prepare(self, intervals: DataFrame) -> None:
        """Write intervals that end by ``last``, split into single periods from ``first`` onward."""
        scd = self.scd
        prior_period = F.lit(self.first - 1)
        single_period_bounds = dict.fromkeys(
            (scd.start_col, scd.end_col), F.col(scd.period)
        )
        states = expand_intervals(intervals, scd, self.first, self.last).withColumns(
            single_period_bounds
        )
        prior_intervals = intervals.filter(
            F.col(scd.start_col) <= prior_period
        ).withColumns(
            {scd.end_col: F.least(scd.end_col, prior_period), scd.period: prior_period}
        )
        lookup_df = states.select(*scd.columns).union(
            prior_intervals.select(*scd.columns)
        )
        self.table.overwrite(
            lookup_df.hint("rebalance", scd.period),
            TableSpec(lookup_df.schema, scd.period),
        )

    def intervals_for(self, facts: DataFrame, period_col: str) -> DataFrame:
        """Read only the partitions ``facts`` needs. Lookup results match the full dimension."""
        covered_facts = facts.filter(F.col(period_col) <= self.last)
        partition_values = covered_facts.select(
            F.greatest(period_col, F.lit(self.first - 1))
        ).distinct()
        return self.table.read(value for (value,) in partition_values.collect())
