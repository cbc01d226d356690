"""DuckDB SQL batch queries that reproduce the final results of ``streams``."""

from annals.queries.inputs_sql import (
    ATTRIBUTES,
    CLASSIFIED_LINES,
    LINES,
    MERGED_SEASON_STATES,
    SEASONS,
    LATEST_UPDATES,
    scoring_class_sql,
    state_runs_sql,
    snapshots,
)

_VALUES = (*ATTRIBUTES, "gp", "pts", "reb", "ast")

STREAM_CUMULATIVE_SNAPSHOT = f"""
    SELECT * EXCLUDE (current_season, history_length, first_pts)
    FROM {snapshots(SEASONS, 2022)} WHERE current_season = 2022"""

STREAM_SCD2_UPKEEP = f"""
    WITH states AS (FROM {MERGED_SEASON_STATES} WHERE current_season <= 2024)
    SELECT *, 2024 AS current_season FROM {state_runs_sql("states")}"""

STREAM_LATEST_UPDATES = f"""
    SELECT player_name, season, update_id, issued_at, change_kind = 'delete' AS is_deleted,
        {", ".join(f"if(is_deleted, NULL, u.{name}) AS {name}" for name in _VALUES)}
    FROM {LATEST_UPDATES} u"""

STREAM_SEASON_TO_DATE = f"""
    SELECT player_name, season, count(*) AS n_lines,
        CAST(sum(coalesce(pts, 0)) AS BIGINT) AS total_pts,
        CAST(sum(coalesce(reb, 0)) AS BIGINT) AS total_reb,
        CAST(sum(coalesce(ast, 0)) AS BIGINT) AS total_ast,
        avg(pts) AS mean_pts, {scoring_class_sql("mean_pts")} AS scoring_class,
        max(played_at) AS last_played_at
    FROM {LINES} WHERE player_name IS NOT NULL AND season IS NOT NULL
    GROUP BY player_name, season"""

STREAM_WEEKLY_CLASS_SCORING = f"""
    SELECT CAST(date_trunc('week', played_at) AS DATE) AS week_start,
        coalesce(scoring_class, 'unknown') AS scoring_class, count(*) AS n_lines,
        CAST(sum(coalesce(pts, 0)) AS BIGINT) AS total_pts
    FROM {CLASSIFIED_LINES} WHERE played_at IS NOT NULL GROUP BY 1, 2"""

STREAM_PLAYING_SPELLS = f"""
    WITH timed AS (FROM {LINES} WHERE player_name IS NOT NULL AND played_at IS NOT NULL),
    starts AS (
        SELECT player_name, played_at AS started_at FROM timed
        QUALIFY (played_at <= INTERVAL 336 HOURS + lag(played_at) OVER (
            PARTITION BY player_name ORDER BY played_at)) IS NOT TRUE)
    SELECT t.player_name, started_at, max(played_at) AS ended_at, count(*) AS n_lines,
        CAST(sum(coalesce(pts, 0)) AS BIGINT) AS total_pts
    FROM timed t ASOF JOIN starts s ON s.player_name = t.player_name AND started_at <= played_at
    GROUP BY t.player_name, started_at"""
