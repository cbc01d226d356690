"""DuckDB reference queries for ``game_lines``."""

from annals.queries.inputs_sql import LINES, scoring_class_sql, periods

BOX_SCORES_TO_SEASONS = f"""
    SELECT *, {scoring_class_sql("pts")} AS scoring_class
    FROM (
        SELECT player_name, season, count(*) AS n_lines, count(DISTINCT game_id) AS gp,
            avg(pts) AS pts, avg(reb) AS reb, avg(ast) AS ast
        FROM {LINES} WHERE player_name IS NOT NULL AND season IS NOT NULL GROUP BY ALL)"""

PLAYER_TEAM_SNAPSHOTS = f"""
    SELECT player_name, team, current_season,
        array_to_string(list_sort(list(DISTINCT season)), ',') AS history_seasons,
        count(*) AS total_lines, CAST(sum(coalesce(pts, 0)) AS BIGINT) AS total_pts,
        current_season - max(season) AS years_since_last_played,
        current_season = max(season) AS isactive
    FROM {LINES} JOIN {periods(1996, 2022)} ON season BETWEEN 1996 AND current_season
    WHERE player_name IS NOT NULL AND team IS NOT NULL
    GROUP BY player_name, team, current_season"""

DAILY_RUNNING_TOTALS = f"""
    SELECT DISTINCT player_name, season, game_day,
        count(*) OVER (PARTITION BY player_name, season, game_day) AS day_lines,
        count(*) OVER in_season AS season_lines,
        CAST(sum(coalesce(pts, 0)) OVER in_season AS BIGINT) AS season_pts,
        CAST(sum(coalesce(pts, 0)) OVER in_career AS BIGINT) AS career_pts,
        {scoring_class_sql("avg(pts) OVER in_season")} AS scoring_class
    FROM (SELECT *, CAST(played_at AS DATE) AS game_day FROM {LINES})
    WHERE player_name IS NOT NULL AND season IS NOT NULL AND played_at IS NOT NULL
    WINDOW in_season AS (PARTITION BY player_name, season ORDER BY game_day),
        in_career AS (PARTITION BY player_name ORDER BY season, game_day)"""

GAME_CLASS_STREAKS = f"""
    WITH ordered AS (
        SELECT player_name, played_at, {scoring_class_sql("pts")} AS scoring_class,
            row_number() OVER (PARTITION BY player_name ORDER BY played_at, line_id) AS n
        FROM {LINES} WHERE player_name IS NOT NULL AND played_at IS NOT NULL)
    SELECT player_name,
        row_number() OVER (PARTITION BY player_name ORDER BY min(n)) - 1 AS streak_identifier,
        scoring_class, min(played_at) AS started_at, max(played_at) AS ended_at, count(*) AS n_lines
    FROM (
        SELECT *, n - row_number() OVER (PARTITION BY player_name, scoring_class ORDER BY n)
            AS island
        FROM ordered)
    GROUP BY player_name, scoring_class, island"""

TEAM_STINTS = """
    WITH counted AS (
        SELECT player_name, team, played_at FROM box_scores
        WHERE player_name IS NOT NULL AND team IS NOT NULL AND played_at IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY player_name, played_at ORDER BY line_id DESC) = 1)
    SELECT player_name, team, min(played_at) AS valid_from,
        lead(min(played_at)) OVER (PARTITION BY player_name ORDER BY min(played_at)) AS valid_to,
        count(*) AS n_lines
    FROM (
        SELECT *, row_number() OVER (PARTITION BY player_name ORDER BY played_at)
            - row_number() OVER (PARTITION BY player_name, team ORDER BY played_at) AS island
        FROM counted)
    GROUP BY player_name, team, island"""
