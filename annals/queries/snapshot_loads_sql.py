"""DuckDB SQL equivalents of the queries in ``snapshot_loads``."""

from annals.queries.inputs_sql import (
    ATTRIBUTES,
    HISTORY_ELEMENTS,
    FLAT_PLAYERS,
    NUMBERED_SEASONS,
    SEASONS,
    scoring_class_sql,
    clean_rows_sql,
    percent,
    snapshots,
)


def _step(previous_snapshot: str, season: int) -> str:
    attributes = ", ".join(
        f"coalesce(fact.{name}, known.{name}) AS {name}" for name in ATTRIBUTES
    )
    return f"""(
        SELECT player_name, {attributes},
            coalesce(known.history_length, 0) + CAST(played IS TRUE AS INTEGER) AS history_length,
            if(known.history_length > 0, known.first_pts, fact.pts) AS first_pts,
            if(played, fact.pts, known.latest_pts) AS latest_pts,
            if(played, {scoring_class_sql("fact.pts")}, known.scoring_class) AS scoring_class,
            if(played, 0, known.years_since_last_played + 1) AS years_since_last_played,
            {season} AS current_season, played IS TRUE AS isactive
        FROM {previous_snapshot} known
        FULL JOIN (SELECT *, true AS played FROM {clean_rows_sql("new_seasons")} WHERE season = {season})
            fact USING (player_name))"""


_SNAPSHOT_2022 = f"(SELECT * FROM {FLAT_PLAYERS} WHERE current_season = 2022)"
SNAPSHOT_2023 = _step(_SNAPSHOT_2022, 2023)

CUMULATIVE_BACKFILL = f"""
    SELECT player_name, {", ".join(ATTRIBUTES)}, history_seasons, first_pts, latest_pts,
        scoring_class, years_since_last_played, current_season, isactive
    FROM {snapshots(SEASONS, 2022)}"""

CUMULATE_HISTORY = f"""
    SELECT player_name, {", ".join(f"s.{name}" for name in ATTRIBUTES)}, current_season,
        CAST(row_number() OVER (PARTITION BY player_name ORDER BY season) AS INTEGER)
            AS history_pos,
        season, gp, pts, reb, ast
    FROM {snapshots(NUMBERED_SEASONS, 2000)} s JOIN {SEASONS} USING (player_name)
    WHERE current_season = 2000 AND season <= 2000"""

CUMULATE_TIERED = f"""
    SELECT player_name, {", ".join(ATTRIBUTES)}, history_seasons, latest_pts, scoring_class,
        years_since_last_played, current_season
    FROM {snapshots(SEASONS, 1998)} WHERE current_season = 1998"""

CUMULATE_FULL = f"SELECT * FROM {SNAPSHOT_2023}"

CUMULATE_CATCH_UP = f"""
    WITH a AS {SNAPSHOT_2023}, b AS {_step("a", 2024)}, c AS {_step("b", 2025)}
    SELECT * EXCLUDE (first_pts, latest_pts) FROM (FROM a UNION ALL FROM b UNION ALL FROM c)"""

SEASONS_TO_PERFORMANCE = f"""
    SELECT player_name, scoring_class, years_since_last_played, first_pts, latest_pts,
        {percent("latest_pts", "first_pts")} AS performance
    FROM {snapshots(SEASONS, 1998)} WHERE current_season = 1998"""

FIRST_PERIOD = (
    "SELECT min(season) AS first_season, max(season) AS last_season FROM player_seasons"
)

ALIGN_PERIODS = rf"""
    SELECT *
    FROM (SELECT COLUMNS('(.*)') AS "t_\1" FROM new_seasons WHERE season = 2023)
    FULL JOIN (
        SELECT COLUMNS('(.*)') AS "y_\1"
        FROM (SELECT * EXCLUDE (first_pts, latest_pts) FROM {_SNAPSHOT_2022})
    ) ON t_player_name = y_player_name"""

CARRY_ATTRIBUTES = f"SELECT player_name, {', '.join(ATTRIBUTES)} FROM {SNAPSHOT_2023}"

APPEND_HISTORY = f"""
    SELECT * EXCLUDE (current_season) FROM {HISTORY_ELEMENTS} WHERE current_season = 2022
    UNION ALL
    SELECT player_name, history_length, season, gp, pts, reb, ast
    FROM {SNAPSHOT_2023} JOIN {clean_rows_sql("new_seasons")} USING (player_name) WHERE season = 2023"""

CLASSIFY_TIER = f"SELECT player_name, scoring_class FROM {SNAPSHOT_2023}"

IDLE_PERIODS = f"SELECT player_name, years_since_last_played FROM {SNAPSHOT_2023}"

ADVANCE_PERIOD = f"SELECT player_name, current_season FROM {SNAPSHOT_2023}"

ACTIVE_FLAG = f"SELECT player_name, isactive FROM {SNAPSHOT_2023}"
