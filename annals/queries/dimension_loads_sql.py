"""DuckDB reference queries for ``dimension_loads``."""

from annals.queries.inputs_sql import (
    COVERED_SEASONS,
    FLAT_PLAYERS,
    INTERVALS,
    MERGED_SEASON_STATES,
    SEASONS,
    STATES,
    state_runs_sql,
    snapshots,
)
from annals.queries.snapshot_loads_sql import SNAPSHOT_2023

_THROUGH_2021 = "(SELECT * FROM players WHERE current_season <= 2021)"
_THROUGH_2022 = f"(SELECT * FROM {FLAT_PLAYERS} WHERE current_season <= 2022)"
_SAME_STATE = """s.player_name = i.player_name
    AND s.scoring_class IS NOT DISTINCT FROM i.scoring_class
    AND s.isactive IS NOT DISTINCT FROM i.isactive"""


def _advance_scd2_sql(intervals: str, season: int) -> str:
    is_extended = (
        f"{_SAME_STATE} AND s.current_season = {season} AND i.end_season = {season - 1}"
    )
    return f"""(
        SELECT player_name, scoring_class, isactive, start_season,
            if(EXISTS (FROM {STATES} s WHERE {is_extended}), {season}, end_season) AS end_season,
            {season} AS current_season
        FROM {intervals} i
        UNION ALL
        SELECT player_name, scoring_class, isactive, {season}, {season}, {season} FROM {STATES} s
        WHERE current_season = {season} AND NOT EXISTS (FROM {intervals} i WHERE {is_extended}))"""


def _if_changed(column: str) -> str:
    return f"CASE WHEN {column} IS DISTINCT FROM lag({column}) OVER career THEN '{column}' END"


SEASONS_TO_DIMENSION = (
    f"SELECT *, 2022 AS current_season FROM {state_runs_sql(snapshots(SEASONS, 2022))}"
)

SCD2_BUILD = f"SELECT *, 2021 AS current_season FROM {state_runs_sql(_THROUGH_2021)}"

SCD2_INCREMENTAL = f"SELECT * FROM {_advance_scd2_sql(INTERVALS, 2022)}"

SCD2_CATCH_UP = f"""
    WITH a AS {_advance_scd2_sql(INTERVALS, 2022)}, b AS {_advance_scd2_sql("a", 2023)}, c AS {_advance_scd2_sql("b", 2024)}
    FROM a UNION ALL FROM b UNION ALL FROM c"""

SEASON_CLOSE = f"""
    WITH states AS (FROM {_THROUGH_2022} UNION ALL FROM {SNAPSHOT_2023})
    SELECT *, 2023 AS current_season FROM {state_runs_sql("states")}"""

SCD2_UPSERT_CHANGES = f"""
    WITH running AS (FROM {INTERVALS} WHERE end_season = 2021),
    staged AS (FROM {STATES} WHERE current_season = 2022)
    SELECT i.* REPLACE (if({_SAME_STATE}, 2022, 2021) AS end_season),
        CASE WHEN s.player_name IS NULL THEN 'missing' WHEN {_SAME_STATE} THEN 'unchanged'
            ELSE 'changed_old' END AS branch
    FROM running i LEFT JOIN staged s ON s.player_name = i.player_name
    UNION ALL
    SELECT player_name, scoring_class, isactive, 2022, 2022,
        if(player_name IN (SELECT player_name FROM running), 'changed_new', 'new')
    FROM staged s WHERE NOT EXISTS (FROM running i WHERE {_SAME_STATE})"""

_CHANGES = f"SELECT * EXCLUDE (branch) FROM ({SCD2_UPSERT_CHANGES})"

SCD2_UNCHANGED = f"{_CHANGES} WHERE branch = 'unchanged'"

SCD2_CHANGED = f"{_CHANGES} WHERE branch LIKE 'changed%'"

SCD2_NEW = f"{_CHANGES} WHERE branch = 'new'"

SCD2_LATE_STATES = f"""
    WITH states AS (
        FROM {MERGED_SEASON_STATES} WHERE current_season <= 2021 AND player_name IN (
            SELECT player_name FROM {STATES} WHERE current_season BETWEEN 1996 AND 2021))
    SELECT *, 2021 AS current_season FROM {state_runs_sql("states")}"""

SCD2_COMPACT = (
    f"SELECT *, 2021 AS current_season FROM {state_runs_sql(COVERED_SEASONS)}"
)

SCD2_ROLLBACK = f"""
    SELECT * REPLACE (least(end_season, 2015) AS end_season), 2015 AS current_season
    FROM {INTERVALS} WHERE start_season <= 2015"""

PUBLISHED_WITHOUT_IDS = f"""
    SELECT *, CAST(row_number() OVER forwards AS INTEGER) AS interval_no,
        lag(scoring_class) OVER forwards AS previous_class,
        first_value(scoring_class) OVER backwards AS latest_class,
        row_number() OVER backwards = 1 AND end_season = 2021 AS is_current
    FROM {INTERVALS}
    WINDOW forwards AS (PARTITION BY player_name ORDER BY start_season),
        backwards AS (PARTITION BY player_name ORDER BY start_season DESC)"""

SCD2_BRIDGE_GAPS = f"""
    SELECT player_name, scoring_class, isactive, min(season) AS start_season,
        max(season) AS end_season, 2021 AS current_season
    FROM (
        SELECT player_name, scoring_class, isactive, current_season AS season,
            row_number() OVER (PARTITION BY player_name ORDER BY current_season) - row_number()
            OVER (PARTITION BY player_name, scoring_class, isactive ORDER BY current_season)
                AS island
        FROM {_THROUGH_2021})
    GROUP BY player_name, scoring_class, isactive, island"""

SCD2_ATTRIBUTES = f"""
    SELECT *, 2022 AS current_season,
        CASE WHEN row_number() OVER career > 1 THEN concat_ws(
            ',', {_if_changed("height")}, {_if_changed("college")}, {_if_changed("country")})
        END AS changed_columns
    FROM {state_runs_sql(_THROUGH_2022, "height, college, country")}
    WINDOW career AS (PARTITION BY player_name ORDER BY start_season)"""

SCD_PREVIOUS_STATE = f"""
    SELECT s.player_name, s.current_season, s.scoring_class, s.isactive,
        e.current_season AS previous_season, e.scoring_class AS previous_scoring_class,
        e.isactive AS previous_isactive
    FROM {_THROUGH_2021} s
    ASOF LEFT JOIN players e
        ON e.player_name = s.player_name AND e.current_season < s.current_season"""

SCD_STREAKS = f"""
    WITH numbered AS (
        SELECT *, row_number() OVER (PARTITION BY player_name ORDER BY start_season) - 1 AS run
        FROM {state_runs_sql(_THROUGH_2021)})
    SELECT s.*, CAST(run > 0 AND current_season = start_season AS INTEGER) AS change_indicator,
        run AS streak_identifier
    FROM ({SCD_PREVIOUS_STATE}) s JOIN numbered n
        ON n.player_name = s.player_name AND current_season BETWEEN start_season AND end_season"""

SCD_CHANGE_INDICATOR = f"SELECT * EXCLUDE (streak_identifier) FROM ({SCD_STREAKS})"
