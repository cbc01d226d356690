"""Validate the input of every load: accept valid rows, quarantine the rest and report counts."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import asdict, dataclass, fields
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from annals.functions.measures import total
from annals.operators.cleaning import (
    N_CHOSEN_COL,
    N_ROWS_COL,
    REASON_COL,
    TIMES_DELIVERED_COL,
    get_accepted_rows,
    validate_keys,
    get_rejected_rows,
    build_duplicate_key_filter,
    split_valid_and_suspect,
)
from annals.operators.skew import fits_broadcast
from annals.plans.erasure import ERASED, exclude_erased
from annals.plans.warehouse import LOAD, Warehouse
from annals.session import one_file_per_task
from annals.sources.folders import Directory
from annals.sources.scratch import ScratchSpace
from annals.sources.tables import create_empty_df
from annals.specs import CumulativeSpec, Domains, ScdSpec

log = logging.getLogger(__name__)

REPORTS = "reports/intake"
UNDATED = "undated"


@dataclass(frozen=True)
class IngestionReport:
    """Row counts by ingestion outcome, which sum to the total number of input rows."""

    accepted: int = 0
    quarantined: int = 0
    copies_removed: int = 0
    out_of_range: int = 0
    erased: int = 0


@dataclass(frozen=True)
class ValidatedBatch:
    """A load's accepted rows and report. The rows are readable only inside its ``with`` block."""

    rows: DataFrame
    report: IngestionReport


def validate_facts(
    warehouse: Warehouse,
    delivered: DataFrame,
    spec: CumulativeSpec,
    first: int,
    last: int,
    full_load: bool = False,
) -> AbstractContextManager[ValidatedBatch]:
    """Validate the raw facts in a period range.

    Set ``full_load`` when the range covers most of the input. This saves one scan at the cost of
    also reading the keys of out-of-range rows. The result is the same either way.
    """
    return _validate_range(
        warehouse, "facts", delivered, spec.fact_key, {}, first, last, full_load
    )


def validate_states(
    warehouse: Warehouse, delivered: DataFrame, scd: ScdSpec, first: int, last: int
) -> AbstractContextManager[ValidatedBatch]:
    """Validate the raw states in a period range, including their labels."""
    return _validate_range(
        warehouse, "states", delivered, scd.state_key, scd.domains, first, last
    )


def read_ingestion_reports(warehouse: Warehouse) -> DataFrame:
    """Read all ingestion reports, each with its sequence ``number``, source and period range."""
    count_fields_ddl = ", ".join(
        f"{field.name} bigint" for field in fields(IngestionReport)
    )
    schema = StructType.fromDDL(
        f"number int, source string, first int, last int, {count_fields_ddl}"
    )
    reports_dir = Directory(warehouse.spark, warehouse.path(REPORTS))
    if not reports_dir.names():
        return create_empty_df(warehouse.spark, schema)
    return warehouse.spark.read.schema(schema).json(reports_dir.path)


def filter_load_range(
    delivered: DataFrame, period: str, first: int, last: int
) -> DataFrame:
    """Return in-range rows, plus null-period rows since no other load would pick them up."""
    return delivered.filter(_is_in_load_range(period, first, last))


@contextmanager
def screened(
    rows: DataFrame,
    key: Sequence[str],
    set_aside: Callable[[DataFrame], DataFrame],
    domains: Domains | None = None,
    census: DataFrame | None = None,
    some_erased: bool = False,
) -> Iterator[ValidatedBatch]:
    """Validate and deduplicate ``rows``. ``set_aside`` must store and return the rejected rows.

    If ``rows`` is a subset of a larger input, pass as ``census`` the result of
    ``build_duplicate_key_filter`` for that input and the subset's predicate, so the report covers
    the full input. Set ``some_erased`` if erasure may have removed rows from the subset.

    Keys are counted first. Only rows that match the duplicate key filter are materialized and
    compared; all others pass through without a shuffle.
    """
    with ScratchSpace(rows.sparkSession) as scratch:
        census = scratch.keep(
            build_duplicate_key_filter(rows, key, F.lit(True))
            if census is None
            else census
        )
        valid_df, suspect_df = split_valid_and_suspect(
            rows, census.drop(N_ROWS_COL, N_CHOSEN_COL), key, domains
        )
        suspect_df = scratch.keep(suspect_df)
        # Avoid having a single task sort the suspect rows from many input splits.
        with one_file_per_task(rows.sparkSession):
            validation_results = scratch.keep(validate_keys(suspect_df, key, domains))
            flagged_keys = find_rejected_or_duplicate_keys(
                validation_results, key, scratch
            )
            rejected_df = set_aside(get_rejected_rows(suspect_df, flagged_keys, key))
        report = _build_ingestion_report(
            census,
            validation_results,
            rejected_df,
            rows.count() if some_erased else None,
        )
        log.info("screened by %s: %s", ", ".join(key), report)
        yield ValidatedBatch(
            valid_df.unionByName(get_accepted_rows(validation_results)), report
        )


def find_rejected_or_duplicate_keys(
    validation_results: DataFrame, key: Sequence[str], scratch: ScratchSpace
) -> DataFrame:
    """Return the results for rejected or duplicate keys, which is all ``get_rejected_rows`` needs.

    They are usually small enough to broadcast, but Spark only knows their size once materialized.
    """
    flagged_keys = validation_results.filter(
        F.col(REASON_COL).isNotNull() | (F.col(TIMES_DELIVERED_COL) > 1)
    )
    flagged_keys = flagged_keys.select(*key, TIMES_DELIVERED_COL, REASON_COL)
    return flagged_keys if fits_broadcast(flagged_keys) else scratch.keep(flagged_keys)


@contextmanager
def _validate_range(
    warehouse: Warehouse,
    source: str,
    delivered: DataFrame,
    key: Sequence[str],
    domains: Domains,
    first: int,
    last: int,
    full_load: bool = False,
) -> Iterator[ValidatedBatch]:
    *entity_keys, period = key
    in_range_df = filter_load_range(delivered, period, first, last)
    is_in_range = _is_in_load_range(period, first, last)
    retained_df = exclude_erased(warehouse, in_range_df, entity_keys)
    quarantine_rejected = partial(
        _quarantine_by_period, warehouse, source, period, first, last
    )
    if not full_load:
        # Out-of-range rows may make up most of the input, so read only their period column.
        out_of_range_df = delivered.filter(~is_in_range).select(period)
        delivered = in_range_df.unionByName(out_of_range_df, allowMissingColumns=True)
    duplicate_key_filter = build_duplicate_key_filter(delivered, key, is_in_range)
    has_erasures = warehouse.table(ERASED).exists()
    with screened(
        retained_df,
        key,
        quarantine_rejected,
        domains,
        duplicate_key_filter,
        has_erasures,
    ) as batch:
        reports_dir = Directory(warehouse.spark, warehouse.path(REPORTS))
        entry = {
            "number": len(reports_dir.names()) + 1,
            "source": source,
            "first": first,
            "last": last,
        }
        reports_dir.add_text(
            f"{entry['number']:09d}.json", json.dumps(entry | asdict(batch.report))
        )
        yield batch


def _is_in_load_range(period: str, first: int, last: int) -> Column:
    return F.col(period).between(first, last) | F.col(period).isNull()


def _quarantine_by_period(
    warehouse: Warehouse,
    source: str,
    period: str,
    first: int,
    last: int,
    rows: DataFrame,
) -> DataFrame:
    """Quarantine each period as a separate load, so partial reruns create no duplicates.

    Null-period rows are included in every range, so they are deduplicated into one shared load.
    """
    quarantine_table = warehouse.quarantined(source)
    load_names = [*map(str, range(first, last + 1)), UNDATED]
    rows = rows.withColumn(
        LOAD, F.coalesce(F.col(period).cast("string"), F.lit(UNDATED))
    )
    if UNDATED not in quarantine_table.partitions():
        return warehouse.quarantine_loads(source, load_names, rows)
    grouped_rows = rows.unionByName(quarantine_table.read([UNDATED])).groupBy(
        *rows.drop(TIMES_DELIVERED_COL).columns
    )
    merged_df = grouped_rows.agg(F.max(TIMES_DELIVERED_COL).alias(TIMES_DELIVERED_COL))
    warehouse.quarantine_loads(source, load_names, merged_df)
    return rows


def _build_ingestion_report(
    census: DataFrame,
    validation_results: DataFrame,
    rejected_df: DataFrame,
    n_not_erased: int | None,
) -> IngestionReport:
    """Count rows by outcome, deriving the accepted count by subtraction to avoid a scan."""
    outcome_dfs = (validation_results.filter(F.col(REASON_COL).isNull()), rejected_df)
    accepted_outcomes, rejected_outcomes = (
        df.select(REASON_COL, TIMES_DELIVERED_COL) for df in outcome_dfs
    )
    counts_df = accepted_outcomes.union(rejected_outcomes).unionByName(
        census, allowMissingColumns=True
    )
    n_quarantined, n_duplicates, n_input, n_in_range = counts_df.agg(
        F.count(REASON_COL),
        total(F.col(TIMES_DELIVERED_COL) - 1),
        total(N_ROWS_COL),
        total(N_CHOSEN_COL),
    ).first()
    n_validated = n_in_range if n_not_erased is None else n_not_erased
    return IngestionReport(
        accepted=n_validated - n_quarantined - n_duplicates,
        quarantined=n_quarantined,
        copies_removed=n_duplicates,
        out_of_range=n_input - n_in_range,
        erased=n_in_range - n_validated,
    )
