"""DuckDB SQL equivalents of the ``quality`` queries that return exact results."""

from annals.queries.inputs_sql import (
    ATTRIBUTES,
    COVERED_SEASONS,
    HISTORY_ELEMENTS,
    INTERVALS,
    STATES,
    scoring_class_sql,
    state_runs_sql,
)


def _compression_sql(label: str, tracked_cols: str) -> str:
    return f"""
        SELECT '{label}' AS tracked, CAST(coalesce(sum(seasons), 0) AS BIGINT) AS n_rows,
            count(*) AS n_intervals, count(*) FILTER (seasons = 1) AS n_single,
            max(seasons) AS longest, avg(seasons) AS rows_per_interval
        FROM (
            SELECT end_season - start_season + 1 AS seasons
            FROM {state_runs_sql("(FROM players WHERE current_season <= 2021)", tracked_cols)})"""


KEY_VIOLATIONS = """
    SELECT player_name, season, count(*) AS n_rows, count(DISTINCT s) AS n_variants,
        CASE WHEN player_name IS NULL OR season IS NULL THEN 'null_key'
            WHEN n_variants = 1 THEN 'exact_copy' ELSE 'conflict' END AS reason
    FROM player_seasons s GROUP BY player_name, season
    HAVING count(*) > 1 OR player_name IS NULL OR season IS NULL"""

DOMAIN_VIOLATIONS = """
    SELECT * FROM player_states WHERE scoring_class NOT IN ('star', 'good', 'average', 'bad')"""

SEASON_LOAD_PROFILE = """
    WITH variants AS (
        SELECT *, CASE WHEN player_name IS NULL OR season IS NULL THEN 'keyless'
            WHEN count(*) OVER (PARTITION BY player_name, season) > 1 THEN 'conflicting'
            ELSE 'usable' END AS kind
        FROM (SELECT *, count(*) AS n FROM player_seasons GROUP BY ALL))
    SELECT season, (season BETWEEN 1996 AND 2022) IS TRUE AS in_range,
        CAST(sum(n) AS BIGINT) AS n_rows, count(DISTINCT player_name) AS n_players,
        CAST(sum(n) - count(*) AS BIGINT) AS n_copies,
        count(*) FILTER (kind = 'keyless') AS n_keyless,
        count(*) FILTER (kind = 'conflicting') AS n_conflicting,
        count(*) FILTER (kind = 'usable') AS n_usable,
        count(*) FILTER (kind = 'usable' AND pts IS NULL) AS n_null_pts
    FROM variants GROUP BY season"""

SNAPSHOT_ROW_AUDIT = f"""
    WITH broken AS (
        SELECT DISTINCT player_name, current_season FROM {HISTORY_ELEMENTS}
        QUALIFY season IS NULL OR season > current_season OR season <= lag(season) OVER (
            PARTITION BY player_name, current_season ORDER BY history_pos)),
    sound AS (
        SELECT *, season_stats[-1].season AS season, season_stats[-1].pts AS pts
        FROM players ANTI JOIN broken USING (player_name, current_season)
        WHERE len(season_stats) > 0)
    SELECT *, 'bad_history' AS problem FROM broken
    UNION ALL SELECT player_name, current_season, 'no_history' FROM players
        WHERE coalesce(len(season_stats), 0) = 0
    UNION ALL SELECT player_name, current_season, 'wrong_class' FROM sound
        WHERE scoring_class IS DISTINCT FROM {scoring_class_sql("pts")}
    UNION ALL SELECT player_name, current_season, 'wrong_idle' FROM sound
        WHERE years_since_last_played IS DISTINCT FROM current_season - season
    UNION ALL SELECT player_name, current_season, 'wrong_flag' FROM sound
        WHERE isactive IS DISTINCT FROM (season = current_season)"""

SNAPSHOT_CONTINUITY_AUDIT = f"""
    WITH expected AS (
        SELECT * REPLACE (current_season + 1 AS current_season) FROM players
        WHERE current_season < 2022),
    lost_elements AS (
        SELECT * REPLACE (current_season + 1 AS current_season) FROM {HISTORY_ELEMENTS}
        WHERE current_season < 2022
        EXCEPT FROM {HISTORY_ELEMENTS})
    SELECT player_name, current_season, 'missing_row' AS problem
    FROM expected ANTI JOIN players USING (player_name, current_season)
    UNION ALL
    SELECT player_name, current_season, 'history_rewritten'
    FROM players SEMI JOIN lost_elements USING (player_name, current_season)
    UNION ALL
    SELECT player_name, current_season, 'attribute_erased'
    FROM expected e JOIN players p USING (player_name, current_season)
    WHERE {" OR ".join(f"e.{name} IS NOT NULL AND p.{name} IS NULL" for name in ATTRIBUTES)}
    UNION ALL
    SELECT player_name, current_season, 'idle_class_changed'
    FROM expected e JOIN players p USING (player_name, current_season)
    WHERE NOT p.isactive AND p.scoring_class IS DISTINCT FROM e.scoring_class"""

SCD2_INTERVAL_AUDIT = f"""
    WITH usable AS {INTERVALS},
    later AS (
        SELECT i.*, max(e.end_season) AS reach, arg_max(e, e.start_season) AS neighbour
        FROM usable i JOIN usable e
            ON e.player_name = i.player_name AND e.start_season < i.start_season
        GROUP BY ALL)
    SELECT player_name, start_season,
        if(current_season = 2021, 'bad_range', 'stale_version') AS problem
    FROM players_scd ANTI JOIN usable USING (player_name, start_season)
    UNION ALL SELECT player_name, start_season, 'overlap' FROM later WHERE start_season <= reach
    UNION ALL SELECT player_name, start_season, 'gap' FROM later WHERE start_season > reach + 1
    UNION ALL SELECT player_name, start_season, 'unmerged' FROM later
        WHERE (neighbour.end_season + 1, neighbour.scoring_class, neighbour.isactive)
            IS NOT DISTINCT FROM (start_season, scoring_class, isactive)
    UNION ALL SELECT player_name, max(start_season), 'no_open_row' FROM usable
        GROUP BY player_name HAVING max(end_season) < 2021"""

SCD2_RECONCILIATION = f"""
    SELECT player_name, current_season, s.scoring_class, s.isactive,
        c.scoring_class AS stored_scoring_class, c.isactive AS stored_isactive,
        if(n_covering IS NULL, 'uncovered', 'differs') AS problem
    FROM {STATES} s LEFT JOIN {COVERED_SEASONS} c USING (player_name, current_season)
    WHERE current_season BETWEEN 1996 AND 2021 AND (n_covering IS NULL
        OR (s.scoring_class, s.isactive) IS DISTINCT FROM (c.scoring_class, c.isactive))"""

SCD2_COMPRESSION = f"""
    {_compression_sql("scoring_class", "scoring_class")}
    UNION ALL {_compression_sql("isactive", "isactive")}
    UNION ALL {_compression_sql("both", "scoring_class, isactive")}"""
