"""DuckDB SQL equivalents of the queries in ``snapshot_reads``."""

from annals.queries.inputs_sql import (
    HISTORY_ELEMENTS,
    FLAT_PLAYERS,
    percent,
    state_runs_sql,
)

_LATEST_ELEMENTS = f"""(
    SELECT * EXCLUDE (current_season) FROM {HISTORY_ELEMENTS} WHERE current_season = 2022)"""
_LATEST_NAMES = "(SELECT player_name FROM players WHERE current_season = 2022)"


def _per_game_average_sql(measure: str) -> str:
    filter_clause = f"FILTER (gp > 0 AND {measure} IS NOT NULL)"
    return f"sum(CAST({measure} AS DOUBLE) * gp) {filter_clause} / sum(gp) {filter_clause} AS career_{measure}"


SNAPSHOT_AT = f"SELECT * FROM {FLAT_PLAYERS} WHERE current_season = 2000"

CURRENT_STATE = f"""
    SELECT player_name, scoring_class, isactive FROM {FLAT_PLAYERS}
    WHERE current_season = 2022 ORDER BY encode(player_name)"""

FLATTEN_HISTORY = f"""
    SELECT * EXCLUDE (current_season, history_pos) FROM {HISTORY_ELEMENTS} WHERE current_season = 2000"""

PLAYER_HISTORY_LOOKUP = f"""
    SELECT * FROM {_LATEST_ELEMENTS}
    WHERE player_name IN (SELECT player_name FROM new_seasons WHERE season = 2023)"""

FIRST_VS_LATEST = f"""
    SELECT player_name, scoring_class, {percent("latest_pts", "first_pts")} AS performance
    FROM {FLAT_PLAYERS} WHERE current_season = 1998"""

CAREER_TOTALS = f"""
    SELECT player_name, CAST(count(season) AS INTEGER) AS n_seasons,
        CAST(coalesce(sum(gp) FILTER (gp > 0), 0) AS BIGINT) AS total_gp,
        {_per_game_average_sql("pts")}, {_per_game_average_sql("reb")}, {_per_game_average_sql("ast")}, max(pts) AS peak_pts,
        first(season ORDER BY pts DESC, season) FILTER (pts IS NOT NULL) AS peak_season
    FROM {_LATEST_NAMES}
    LEFT JOIN (SELECT * FROM {_LATEST_ELEMENTS} WHERE season IS NOT NULL) USING (player_name)
    GROUP BY player_name"""

HISTORY_TREND = f"""
    SELECT player_name, history_pos, season, pts,
        {percent("pts", "first_value(pts) OVER career")} AS vs_first,
        {percent("pts", "lag(pts) OVER career")} AS vs_previous,
        avg(pts) OVER (career ROWS 2 PRECEDING) AS rolling_pts,
        max(pts) OVER career AS best_pts
    FROM {_LATEST_ELEMENTS} WINDOW career AS (PARTITION BY player_name ORDER BY history_pos)"""

ACTIVITY_BITMASK = f"""
    WITH played AS (
        SELECT DISTINCT player_name, season AS current_season, true AS isactive
        FROM {_LATEST_ELEMENTS} WHERE season BETWEEN 1996 AND 2022),
    longest AS (
        SELECT player_name, max(end_season - start_season + 1) AS run
        FROM {state_runs_sql("played", "isactive")} GROUP BY player_name)
    SELECT player_name,
        CAST(coalesce(sum(power(2, 2022 - current_season)), 0) AS BIGINT) AS played_bits,
        CAST(count(current_season) AS INTEGER) AS n_played,
        CAST(count(*) FILTER (current_season >= 2018) AS INTEGER) AS n_last_five,
        coalesce(max(run), 0) AS longest_run
    FROM {_LATEST_NAMES} LEFT JOIN played USING (player_name) LEFT JOIN longest USING (player_name)
    GROUP BY player_name"""
