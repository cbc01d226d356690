"""DuckDB SQL equivalents of the ``records`` queries."""

from annals.queries.inputs_sql import (
    ATTRIBUTES,
    COVERED_SEASONS,
    LINES,
    MERGED_SEASON_STATES,
    SEASONS,
    clean_rows_sql,
    state_runs_sql,
    snapshots,
)

_FACT = f"player_name, {', '.join(ATTRIBUTES)}, season, gp, pts, reb, ast"

SEASON_FACT_VERSIONS = f"""
    WITH events AS (
        SELECT *, 'upsert' AS change_kind FROM {clean_rows_sql("player_seasons")}
        UNION ALL BY NAME
        SELECT DISTINCT * FROM season_updates
        WHERE player_name IS NOT NULL AND season IS NOT NULL
            AND change_kind IN ('upsert', 'delete')),
    effective AS (
        SELECT *, if(change_kind = 'upsert', struct_pack({_FACT}), NULL) AS state FROM events
        QUALIFY state IS DISTINCT FROM lag(state) OVER (
            PARTITION BY player_name, season ORDER BY update_id NULLS FIRST))
    SELECT {_FACT}, CAST(count(state) OVER in_turn AS INTEGER) AS version_no,
        update_id AS from_update, lead(update_id) OVER in_turn AS to_update,
        issued_at AS valid_from, lead(issued_at) OVER in_turn AS valid_to,
        CASE lead(change_kind) OVER in_turn WHEN 'delete' THEN 'deleted'
            WHEN 'upsert' THEN 'replaced' ELSE 'current' END AS status
    FROM effective
    WINDOW in_turn AS (PARTITION BY player_name, season ORDER BY update_id NULLS FIRST)
    QUALIFY change_kind = 'upsert'"""

STAR_SCHEMA_REFRESH = f"""
    WITH states AS (FROM {MERGED_SEASON_STATES} WHERE current_season <= 2024)
    SELECT line_id, l.player_name, season, o.start_season AS old_start, n.start_season AS new_start,
        n.scoring_class, n.isactive,
        CASE WHEN new_start IS NULL THEN 'waiting' WHEN old_start IS NULL THEN 'resolved'
            WHEN old_start = new_start THEN 'kept' ELSE 'moved' END AS action
    FROM {LINES} l
    LEFT JOIN {state_runs_sql(COVERED_SEASONS)} o
        ON o.player_name = l.player_name AND season BETWEEN o.start_season AND o.end_season
    LEFT JOIN {state_runs_sql("states")} n
        ON n.player_name = l.player_name AND season BETWEEN n.start_season AND n.end_season"""

PLAYER_ERASURE = f"""
    WITH RECURSIVE links AS (
        SELECT unnest([old_name, new_name]) AS one, unnest([new_name, old_name]) AS other
        FROM name_links WHERE old_name <> 'Unknown Player' AND new_name <> 'Unknown Player'),
    erased(name) AS (
        SELECT player_name FROM season_updates
        WHERE change_kind = 'delete' AND player_name <> 'Unknown Player'
        UNION SELECT other FROM erased JOIN links ON one = name),
    everything AS (
        SELECT 'raw' AS table_name, season, player_name FROM player_seasons
        UNION ALL SELECT 'snapshots', current_season, player_name FROM {snapshots(SEASONS, 2022)}
        UNION ALL SELECT 'dimension', start_season, player_name
        FROM {state_runs_sql(snapshots(SEASONS, 2022))})
    SELECT table_name, season, count(name) AS n_erased, count(*) - count(name) AS n_kept
    FROM everything LEFT JOIN erased ON name = player_name GROUP BY table_name, season"""
