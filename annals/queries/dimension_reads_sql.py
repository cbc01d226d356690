"""DuckDB reference queries for ``dimension_reads``."""

from annals.queries.inputs_sql import (
    CLASSIFIED_LINES,
    COVERED_SEASONS,
    INTERVALS,
    LINES,
    state_runs_sql,
)

SCD2_OPEN = (
    "FROM players_scd WHERE current_season = 2021 AND end_season = current_season"
)

SCD2_CLOSED = (
    "FROM players_scd WHERE current_season = 2021 AND end_season < current_season"
)

SCD2_AS_OF = f"""
    SELECT * EXCLUDE (current_season, n_covering), 2011 - start_season AS seasons_in_state
    FROM {COVERED_SEASONS} WHERE current_season = 2010"""

SCD2_EXPAND = f"""
    SELECT player_name, current_season AS season, scoring_class, isactive, n_covering
    FROM {COVERED_SEASONS}"""

CLASS_HEADCOUNT = f"""
    SELECT current_season AS season, scoring_class, isactive, count(*) AS n_players,
        count(*) FILTER (start_season = current_season) AS n_entered,
        avg(current_season - start_season + 1) AS mean_seasons_in_state
    FROM {COVERED_SEASONS} GROUP BY ALL"""

SCD2_FACT_LOOKUP = f"""
    SELECT line_id, player_name, season, pts, scoring_class, isactive, start_season,
        start_season IS NOT NULL AS matched
    FROM {CLASSIFIED_LINES}"""

SCD2_TIMELINE_JOIN = f"""
    WITH teams AS (
        SELECT player_name, season AS current_season, team FROM {LINES}
        WHERE player_name IS NOT NULL AND team IS NOT NULL AND season IS NOT NULL
        GROUP BY player_name, season, team
        QUALIFY row_number() OVER (
            PARTITION BY player_name, season ORDER BY count(*) DESC, team) = 1)
    SELECT t.player_name, t.start_season AS team_start, i.start_season AS state_start, team,
        scoring_class, isactive, greatest(t.start_season, i.start_season) AS start_season,
        least(t.end_season, i.end_season) AS end_season
    FROM {state_runs_sql("teams", "team")} t JOIN {INTERVALS} i ON i.player_name = t.player_name
        AND i.start_season <= t.end_season AND t.start_season <= i.end_season"""
