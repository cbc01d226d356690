"""Entity resolution for people who share a name.

Rows are first matched on traits that are constant over a career, such as college and draft.
Traits may be null, so a person is identified by a maximal profile: a set of traits that no other
row with that name extends. Each resulting career is then split if it has conflicting origins or
sizes within a period, or an implausibly long gap.

Rows are matched to people by equi-joins on their non-null attributes. There are no pairwise
comparisons, so a placeholder name shared by millions of people costs no more per row than any
other name. Most names have few rows and no conflicts; they skip matching and need one shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from annals.functions.predicates import any_of
from annals.operators.sieve import KEY_HASH, build_hash_filter, split_by_key_filter
from annals.operators.skew import estimated_bytes, lookup_join
from annals.sources.scratch import ScratchSpace, materialize

PERSON_ID_COL = "person_id"
MATCHED_BY_COL = "matched_by"

MAX_ROWS_OF_PLAIN_NAME = 1_000
STORED_BYTES_PER_TASK = 2**20

# An observation consists of all the attributes of a row that are used to identify its person.
_OBSERVATION_COLUMNS = ["_name", "_period", "_traits", "_origin", "_size"]
_CAREER_COLUMNS = ["_sighting", "_period", "_origin", "_size"]


@dataclass(frozen=True)
class MatchAttributes:
    """Attributes and thresholds used to distinguish people. Any attribute may be null in a row.

    ``traits`` are constant for a person. ``origin``, such as a country, rarely changes, and never
    across a gap of more than ``longest_move`` periods. ``size`` is a small integer, such as a
    height, that changes by at most ``size_drift`` at a time. A gap of more than
    ``longest_break`` periods indicates a different person.
    """

    traits: Sequence[Column]
    origin: Column
    size: Column
    size_drift: int = 1
    longest_break: int = 12
    longest_move: int = 3


def disambiguate_names(
    df: DataFrame,
    name_col: str,
    period_col: str,
    attributes: MatchAttributes,
    completeness: Column,
) -> DataFrame:
    """Return the distinct rows with a non-null name and period, each assigned a ``person_id``.

    ``matched_by`` records the deciding rule:

    - ``name``: the rows with this name have no conflicts, so they belong to one person;
    - ``traits``: only one person with this name matches the row's traits;
    - ``origin``: several people match the traits, but only one also matches the origin;
    - ``period``: only one was active in that period, or in adjacent periods with equal attributes;
    - ``clash``: people with equal traits differ in origin or size within one period;
    - ``gap``: people with equal traits are too many periods apart;
    - ``unresolved``: consecutive rows with equal attributes are treated as a separate person.

    Rows that still share a person and period are revisions of one record and are flagged
    ``is_revision``. Exactly one row per person and period is flagged ``is_preferred``: the one
    with the highest ``completeness``.
    """
    profile = F.array(*(trait.cast("string") for trait in attributes.traits))
    observation_values = (
        F.col(name_col),
        F.col(period_col),
        profile,
        attributes.origin,
        attributes.size,
    )

    def with_observation_columns(input_df: DataFrame) -> DataFrame:
        annotated = input_df.withColumns(
            dict(zip(_OBSERVATION_COLUMNS, observation_values, strict=True))
        )
        return annotated.withColumn(
            "_sighting", F.unhex(_hash_columns(*_OBSERVATION_COLUMNS))
        )

    valid_rows = df.dropna(subset=[name_col, period_col])
    unambiguous, ambiguous = split_by_key_filter(
        valid_rows,
        materialize(
            _ambiguous_name_filter(with_observation_columns(valid_rows), attributes)
        ),
        [name_col],
    )
    unambiguous = with_observation_columns(
        unambiguous.repartition(
            _estimate_partition_count(valid_rows), name_col
        ).distinct()
    )
    with ScratchSpace(df.sparkSession) as scratch:
        rows_to_match = scratch.keep(with_observation_columns(ambiguous.distinct()))
        observations = scratch.keep(
            rows_to_match.select("_sighting", *_OBSERVATION_COLUMNS).distinct()
        )
        trait_matches = _match_by_traits(observations, attributes, scratch)
        person_ids = scratch.keep(
            _split_careers(trait_matches, attributes, ["_sighting"])
        )
        rows_with_ids = lookup_join(rows_to_match, person_ids, ["_sighting"]).select(
            PERSON_ID_COL, MATCHED_BY_COL, *df.columns
        )
        matched = _label_revisions(materialize(rows_with_ids), period_col, completeness)
    name_matches = _split_careers(
        _assign_id_by_name(unambiguous), attributes, df.columns, within=[name_col]
    )
    name_matches = _label_revisions_within_partitions(
        name_matches.select(*rows_with_ids.columns), name_col, period_col, completeness
    )
    return matched.unionByName(name_matches)


def _ambiguous_name_filter(df: DataFrame, attributes: MatchAttributes) -> DataFrame:
    """Build a hash filter of names with conflicting rows or too many for one window partition."""
    traits = [F.get("_traits", index) for index in range(len(attributes.traits))]
    # Hash the traits: numeric columns can be aggregated without a sort, unlike strings.
    trait_hashes = [F.when(trait.isNotNull(), F.xxhash64(trait)) for trait in traits]
    is_ambiguous = _has_conflicts(trait_hashes, attributes) | (
        F.count("*") > MAX_ROWS_OF_PLAIN_NAME
    )
    names = df.groupBy(F.xxhash64("_name").alias(KEY_HASH)).agg(
        is_ambiguous.alias("_is_doubtful")
    )
    return build_hash_filter(names.filter("_is_doubtful"))


def _has_conflicts(traits: Sequence[Column], attributes: MatchAttributes) -> Column:
    exceeds_size_drift = F.max("_size") - F.min("_size") > attributes.size_drift
    return any_of(F.min(trait) != F.max(trait) for trait in traits) | exceeds_size_drift


def _estimate_partition_count(df: DataFrame) -> int:
    """Estimate the shuffle partition count from the input size.

    The window functions widen rows several times over, which adaptive execution cannot predict.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    target_partitions = estimated_bytes(df) // STORED_BYTES_PER_TASK
    return max(
        min(target_partitions, shuffle_partitions),
        spark.sparkContext.defaultParallelism,
    )


def _assign_id_by_name(observations: DataFrame) -> DataFrame:
    return observations.withColumns(
        {PERSON_ID_COL: _hash_columns("_name"), MATCHED_BY_COL: F.lit("name")}
    )


def _match_by_traits(
    observations: DataFrame, attributes: MatchAttributes, scratch: ScratchSpace
) -> DataFrame:
    ambiguous_names = scratch.keep(_find_ambiguous_names(observations, attributes))
    unambiguous = lookup_join(
        observations, ambiguous_names.select("_name"), ["_name"], "left_anti"
    )
    unambiguous = _assign_id_by_name(unambiguous).select(
        *_CAREER_COLUMNS, PERSON_ID_COL, MATCHED_BY_COL
    )
    profile = F.array_append("_traits", _size_band(attributes).cast("string")).alias(
        "_profile"
    )
    ambiguous = lookup_join(
        observations, ambiguous_names.drop("_periods"), ["_name"], "inner"
    )
    ambiguous = scratch.keep(ambiguous.select(*_CAREER_COLUMNS, "_name", profile))
    projections = scratch.keep(
        _project_by_null_pattern(ambiguous, ambiguous_names.drop("_sizes"))
    )
    return unambiguous.unionByName(
        _assign_person_ids(ambiguous, scratch.keep(_find_unique_matches(projections)))
    )


def _find_ambiguous_names(
    observations: DataFrame, attributes: MatchAttributes
) -> DataFrame:
    """Return names that have conflicting rows, with their distinct sizes and periods."""
    traits = [F.get("_traits", index) for index in range(len(attributes.traits))]
    return (
        observations.groupBy("_name")
        .agg(
            _has_conflicts(traits, attributes).alias("_is_shared"),
            F.sort_array(F.collect_set("_size")).alias("_sizes"),
            F.collect_set("_period").alias("_periods"),
        )
        .filter("_is_shared")
        .drop("_is_shared")
    )


def _size_band(attributes: MatchAttributes) -> Column:
    """Return the smallest of ``_sizes`` reachable from ``_size`` in steps up to ``size_drift``."""

    def is_candidate_band_start(size: Column, index: Column) -> Column:
        is_band_start = (index == 0) | (
            size - F.get("_sizes", index - 1) > attributes.size_drift
        )
        return is_band_start & (size <= F.col("_size"))

    return F.array_max(F.filter("_sizes", is_candidate_band_start))


def _project_by_null_pattern(
    observations: DataFrame, ambiguous_names: DataFrame
) -> DataFrame:
    """Mask each profile with every null pattern seen for its name, and attach its periods."""
    profiles = observations.groupBy("_name", "_profile", "_origin").agg(
        (F.min("_period") - 1).alias("_from"), (F.max("_period") + 1).alias("_to")
    )
    null_patterns = F.collect_set(F.transform("_profile", F.isnull)).alias("_patterns")
    names = (
        observations.groupBy("_name").agg(null_patterns).join(ambiguous_names, "_name")
    )
    career_periods = F.filter(
        "_periods", lambda period: period.between(F.col("_from"), F.col("_to"))
    )
    masked_profile = F.zip_with(
        "_profile", "_pattern", lambda trait, is_null: F.when(~is_null, trait)
    )
    return (
        lookup_join(profiles, names, ["_name"], "inner")
        .withColumn("_periods", career_periods)
        .withColumn("_pattern", F.explode("_patterns"))
        .select(
            "_name", "_profile", "_origin", masked_profile.alias("_view"), "_periods"
        )
    )


def _find_unique_matches(projections: DataFrame) -> DataFrame:
    """Return the match keys (``_question``) that identify exactly one ``_person``."""
    partial_profiles = (
        projections.filter(F.col("_view") != F.col("_profile"))
        .select("_name", "_view")
        .distinct()
    )
    maximal_profiles = projections.join(
        partial_profiles.toDF("_name", "_profile"), ["_name", "_profile"], "left_anti"
    )
    return (
        maximal_profiles.withColumn("_person", _hash_columns("_name", "_profile"))
        .withColumn("_period", F.explode(F.concat("_periods", F.array(F.lit(None)))))
        .withColumn("_origin", F.explode(F.array("_origin", F.lit(None))))
        .groupBy(
            _question(F.col("_view"), F.col("_origin"), F.col("_period")).alias(
                "_question"
            )
        )
        .agg(
            F.when(F.min("_person") == F.max("_person"), F.min("_person")).alias(
                "_person"
            )
        )
        .filter(F.col("_person").isNotNull())
    )


def _assign_person_ids(observations: DataFrame, matches: DataFrame) -> DataFrame:
    """Apply match rules in priority order, then propagate IDs within runs of equal observations."""
    origin = F.col("_origin")
    period = F.col("_period")
    wildcard = F.lit(None)
    match_rules = [
        ("traits", wildcard, wildcard),
        ("origin", origin, wildcard),
        ("period", origin, period),
        ("period", wildcard, period),
    ]
    match_keys = [
        F.struct(
            F.lit(priority).alias("_turn"),
            F.lit(rule_name).alias(MATCHED_BY_COL),
            _question(F.col("_profile"), *criteria).alias("_question"),
        )
        for priority, (rule_name, *criteria) in enumerate(match_rules)
    ]
    candidate_match = F.when(
        F.col("_person").isNotNull(), F.struct("_turn", MATCHED_BY_COL, "_person")
    )
    group_cols = ["_name", "_profile", "_origin"]
    run_number = period - F.dense_rank().over(
        Window.partitionBy(*group_cols).orderBy(period)
    )
    matched_id = F.col("_answer._person")
    filled_id = _fill_forward_backward(
        matched_id, Window.partitionBy(*group_cols, "_run").orderBy(period, "_sighting")
    )
    fallback_rule = F.when(filled_id.isNotNull(), "period").otherwise("unresolved")
    return (
        lookup_join(
            observations.select("*", F.inline(F.array(*match_keys))),
            matches,
            ["_question"],
        )
        .groupBy(*observations.columns)
        .agg(F.min(candidate_match).alias("_answer"))
        .withColumn("_run", run_number)
        .select(
            *_CAREER_COLUMNS,
            F.coalesce(filled_id, _hash_columns(*group_cols, "_run")).alias(
                PERSON_ID_COL
            ),
            F.coalesce(F.col("_answer")[MATCHED_BY_COL], fallback_rule).alias(
                MATCHED_BY_COL
            ),
        )
    )


def _split_careers(
    observations: DataFrame,
    attributes: MatchAttributes,
    passthrough_cols: Sequence[str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Split careers with conflicting attributes or long gaps into separate person IDs.

    Window size is bounded by the distinct periods, origins and sizes. Input already partitioned
    by ``within`` is not shuffled again; a career must not span multiple ``within`` values.
    """
    career_window = Window.partitionBy(*within, PERSON_ID_COL)
    period_window = Window.partitionBy(*within, PERSON_ID_COL, "_period")
    ordered_career_window = career_window.orderBy("_period", "_sighting")
    df = observations.withColumn(
        "_sizes", F.sort_array(F.collect_set("_size").over(career_window))
    )
    df = df.withColumn("_band", _size_band(attributes))
    for col_name in ("_origin", "_band"):
        df = (
            df.withColumn(
                "_clash",
                F.min(col_name).over(period_window)
                != F.max(col_name).over(period_window),
            )
            .withColumn(
                col_name, _fill_forward_backward(F.col(col_name), ordered_career_window)
            )
            .withColumn(
                f"{col_name}_side",
                F.when(F.bool_or("_clash").over(career_window), F.col(col_name)),
            )
        )
    split_keys = [PERSON_ID_COL, "_origin_side", "_band_side"]
    split_window = Window.partitionBy(*within, *split_keys)
    ordered_split_window = split_window.orderBy("_period", "_sighting")
    gap_length = F.col("_period") - F.lag("_period").over(ordered_split_window) - 1
    origin_changed = F.col("_origin") != F.lag("_origin").over(ordered_split_window)
    starts_new_career = (gap_length > attributes.longest_break) | (
        origin_changed & (gap_length > attributes.longest_move)
    )
    matched_by = (
        F.when(
            F.col("_origin_side").isNotNull() | F.col("_band_side").isNotNull(), "clash"
        )
        .when(F.bool_or("_breaks").over(split_window), "gap")
        .otherwise(F.col(MATCHED_BY_COL))
    )
    return (
        df.withColumn("_breaks", starts_new_career)
        .withColumn("_stint", F.count_if("_breaks").over(ordered_split_window))
        .select(
            *passthrough_cols,
            _hash_columns(*split_keys, "_stint").alias("_id"),
            matched_by.alias(MATCHED_BY_COL),
        )
        .withColumnRenamed("_id", PERSON_ID_COL)
    )


def _label_revisions(df: DataFrame, period_col: str, completeness: Column) -> DataFrame:
    priority = _revision_priority(df, completeness)
    revision_groups = (
        df.groupBy(PERSON_ID_COL, period_col)
        .agg(F.count("*").alias("_versions"), F.max(priority).alias("_best"))
        .filter(F.col("_versions") > 1)
    )
    return lookup_join(
        df, materialize(revision_groups), [PERSON_ID_COL, period_col]
    ).select(
        *df.columns,
        F.col("_best").isNotNull().alias("is_revision"),
        F.coalesce(F.col("_best") == priority, F.lit(True)).alias("is_preferred"),
    )


def _label_revisions_within_partitions(
    df: DataFrame, name_col: str, period_col: str, completeness: Column
) -> DataFrame:
    """Label revisions like ``_label_revisions``, without shuffling input partitioned by name."""
    record_window = Window.partitionBy(name_col, period_col, PERSON_ID_COL)
    priority = _revision_priority(df, completeness)
    return df.withColumns(
        {
            "is_revision": F.count("*").over(record_window) > 1,
            "is_preferred": F.coalesce(
                F.max(priority).over(record_window) == priority, F.lit(True)
            ),
        }
    )


def _revision_priority(df: DataFrame, completeness: Column) -> Column:
    return F.struct(
        completeness.alias("completeness"), F.xxhash64(*df.columns).alias("draw")
    )


def _fill_forward_backward(value: Column, window: WindowSpec) -> Column:
    """Forward-fill nulls over the window, then backward-fill any leading nulls."""
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return F.coalesce(
        F.last(value, True).over(window), F.first(value, True).over(unbounded_window)
    )


def _question(profile: Column, origin: Column, period: Column) -> Column:
    """Hash the name, profile, origin and period into a match key.

    A null origin or period acts as a wildcard.
    """
    key_fields = (profile.alias("is"), origin.alias("from"), period.alias("in"))
    return F.unhex(_hash_columns("_name", *key_fields))


def _hash_columns(*columns: Column | str) -> Column:
    return F.md5(F.to_json(F.struct(*columns)))
