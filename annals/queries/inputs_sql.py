"""DuckDB SQL fragments shared by the other ``_sql`` modules.

The Spark jobs use running windows and change flags. These fragments instead join a period spine
to the facts and find consecutive runs with gaps-and-islands logic (``period - row_number()``).
"""

from __future__ import annotations

ATTRIBUTES = ("height", "college", "country", "draft_year", "draft_number")


def scoring_class_sql(
    points: str, thresholds: tuple[int, int, int] = (20, 15, 10)
) -> str:
    star, good, average = thresholds
    return f"""CASE WHEN {points} > {star} THEN 'star' WHEN {points} > {good} THEN 'good'
        WHEN {points} > {average} THEN 'average' ELSE 'bad' END"""


def percent(numerator: str, denominator: str) -> str:
    return f"CAST({numerator} AS DOUBLE) / (CASE {denominator} WHEN 0 THEN 1 ELSE {denominator} END) * 100"


def latest_known(column: str) -> str:
    return f"arg_max({column}, season) FILTER ({column} IS NOT NULL) AS {column}"


def clean_rows_sql(table: str, period_col: str = "season") -> str:
    return f"""(
        SELECT * FROM (SELECT DISTINCT * FROM {table})
        WHERE player_name IS NOT NULL AND {period_col} IS NOT NULL
        QUALIFY count(*) OVER (PARTITION BY player_name, {period_col}) = 1)"""


def periods(first_period: int, last_period: int, alias: str = "current_season") -> str:
    return f"(SELECT CAST(range AS INTEGER) AS {alias} FROM range({first_period}, {last_period + 1}))"


def snapshots(facts: str, last_season: int) -> str:
    """Return SQL for all snapshots from 1996 to ``last_season``, with flattened history columns."""
    return f"""(
        SELECT player_name, current_season, {", ".join(map(latest_known, ATTRIBUTES))},
            string_agg(CAST(season AS VARCHAR), ',' ORDER BY season) AS history_seasons,
            CAST(count(*) AS INTEGER) AS history_length,
            arg_min_null(pts, season) AS first_pts,
            arg_max_null(pts, season) AS latest_pts,
            {scoring_class_sql("arg_max_null(pts, season)")} AS scoring_class,
            current_season - max(season) AS years_since_last_played,
            current_season = max(season) AS isactive
        FROM {facts} JOIN {periods(1996, last_season)} ON season BETWEEN 1996 AND current_season
        GROUP BY player_name, current_season)"""


def state_runs_sql(
    states: str, tracked_cols: str = "scoring_class, isactive", key: str = "player_name"
) -> str:
    """Return SQL that collapses consecutive seasons with equal tracked values into intervals."""
    return f"""(
        SELECT {key}, {tracked_cols},
            min(current_season) AS start_season, max(current_season) AS end_season
        FROM (
            SELECT *, current_season - row_number() OVER (
                PARTITION BY {key}, {tracked_cols} ORDER BY current_season) AS island
            FROM {states})
        GROUP BY {key}, {tracked_cols}, island)"""


SEASONS = f"(SELECT * FROM {clean_rows_sql('player_seasons')} WHERE season BETWEEN 1996 AND 2022)"

NUMBERED_SEASONS = f"""(
    SELECT * REPLACE (CASE WHEN regexp_full_match(draft_number, '[0-9]{{1,9}}')
        THEN TRY_CAST(draft_number AS INTEGER) END AS draft_number)
    FROM {SEASONS})"""

STATES = f"""(
    SELECT * FROM {clean_rows_sql("player_states", "current_season")}
    WHERE coalesce(scoring_class, 'bad') IN ('star', 'good', 'average', 'bad'))"""

INTERVALS = """(
    SELECT * EXCLUDE (current_season) FROM players_scd
    WHERE current_season = 2021 AND start_season <= end_season AND end_season <= 2021)"""

COVERED_SEASONS = f"""(
    SELECT *, CAST(count(*) OVER same_season AS INTEGER) AS n_covering
    FROM {INTERVALS} JOIN {periods(1996, 2021)}
        ON current_season BETWEEN start_season AND end_season
    WINDOW same_season AS (PARTITION BY player_name, current_season)
    QUALIFY start_season = max(start_season) OVER same_season)"""

MERGED_SEASON_STATES = f"""(
    SELECT * FROM {STATES} WHERE current_season >= 1996
    UNION ALL BY NAME
    SELECT player_name, scoring_class, isactive, current_season
    FROM {COVERED_SEASONS} ANTI JOIN {STATES} USING (player_name, current_season))"""

HISTORY_ELEMENTS = """(
    SELECT player_name, current_season, CAST(history_pos AS INTEGER) AS history_pos,
        item.season AS season, item.gp AS gp, item.pts AS pts, item.reb AS reb, item.ast AS ast
    FROM (
        SELECT player_name, current_season, unnest(season_stats) AS item,
            generate_subscripts(season_stats, 1) AS history_pos
        FROM players))"""

FLAT_PLAYERS = """(
    SELECT player_name, height, college, country, draft_year, draft_number,
        CAST(coalesce(len(season_stats), 0) AS INTEGER) AS history_length,
        season_stats[1].pts AS first_pts, season_stats[-1].pts AS latest_pts,
        scoring_class, years_since_last_played, current_season, isactive
    FROM players)"""

LINES = "(SELECT DISTINCT ON (line_id) * FROM box_scores)"

CLASSIFIED_LINES = f"""(
    SELECT l.*, i.scoring_class, i.isactive, i.start_season
    FROM {LINES} l LEFT JOIN {INTERVALS} i
        ON i.player_name = l.player_name AND l.season BETWEEN i.start_season AND i.end_season
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY i.start_season DESC) = 1)"""

LATEST_UPDATES = """(
    SELECT * FROM season_updates
    WHERE player_name IS NOT NULL AND season IS NOT NULL AND change_kind IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY player_name, season ORDER BY update_id DESC) = 1)"""
