"""DuckDB SQL equivalents of the queries in ``reports``."""

from annals.queries.inputs_sql import (
    HISTORY_ELEMENTS,
    FLAT_PLAYERS,
    SEASONS,
    scoring_class_sql,
    periods,
    state_runs_sql,
)

_TRANSITIONS = """(
    SELECT a.scoring_class AS from_class, a.isactive AS from_active,
        b.scoring_class AS to_class, b.isactive AS to_active, b.current_season
    FROM players a JOIN players b
        ON b.player_name = a.player_name AND b.current_season = a.current_season + 1
    WHERE a.scoring_class IS NOT NULL AND a.isactive IS NOT NULL
        AND b.scoring_class IS NOT NULL AND b.isactive IS NOT NULL)"""

MOST_IMPROVED = f"""
    SELECT current_season, scoring_class,
        CAST(row_number() OVER (PARTITION BY current_season, scoring_class
            ORDER BY performance DESC, player_name) AS INTEGER) AS place,
        player_name, performance
    FROM (
        SELECT *, CAST(latest_pts / if(first_pts = 0, 1, first_pts) AS DOUBLE) * 100 AS performance
        FROM {FLAT_PLAYERS})
    WHERE isactive AND scoring_class IS NOT NULL AND history_length > 1 AND performance IS NOT NULL
    QUALIFY place <= 10"""

LONGEST_STAR_RUNS = f"""
    SELECT CAST(row_number() OVER (
            ORDER BY end_season - start_season DESC, start_season, player_name) AS INTEGER)
            AS place,
        player_name, start_season, end_season, end_season - start_season + 1 AS n_seasons,
        end_season = 2022 AS ongoing
    FROM {state_runs_sql("(FROM players WHERE current_season <= 2022)")}
    WHERE scoring_class = 'star' AND isactive QUALIFY place <= 100"""

GROWTH_ACCOUNTING = """
    SELECT current_season, status, count(*) AS n_players
    FROM (
        SELECT b.current_season, CASE
            WHEN b.current_season = min(b.current_season) OVER (PARTITION BY b.player_name)
                THEN 'new'
            WHEN a.isactive IS NULL OR b.isactive IS NULL THEN 'unknown'
            WHEN a.isactive THEN if(b.isactive, 'retained', 'retired')
            ELSE if(b.isactive, 'returned', 'stayed_retired') END AS status
        FROM players b LEFT JOIN players a
            ON a.player_name = b.player_name AND a.current_season = b.current_season - 1)
    GROUP BY ALL"""

COHORT_RETENTION = """
    WITH cohorts AS (
        SELECT player_name, min(current_season) AS cohort_season,
            count(*) OVER (PARTITION BY min(current_season)) AS cohort_size
        FROM players GROUP BY player_name)
    SELECT *, n_active / cohort_size AS retention
    FROM (
        SELECT cohort_season, current_season - cohort_season AS seasons_since, cohort_size,
            count(*) FILTER (isactive) AS n_active
        FROM players JOIN cohorts USING (player_name) GROUP BY ALL)"""

CLASS_TRANSITIONS = f"""
    SELECT from_class, from_active, to_class, to_active, count(*) AS n_moves,
        count(*) / sum(count(*)) OVER (PARTITION BY from_class, from_active) AS share
    FROM {_TRANSITIONS} GROUP BY from_class, from_active, to_class, to_active"""

CLASS_MIX_FORECAST = f"""
    WITH RECURSIVE states AS (
        SELECT scoring_class, unnest([true, false]) AS isactive
        FROM (SELECT unnest(['star', 'good', 'average', 'bad']) AS scoring_class)),
    chances AS (
        SELECT from_class, from_active, to_class, to_active,
            count(*) / sum(count(*)) OVER (PARTITION BY from_class, from_active) AS chance
        FROM {_TRANSITIONS}
        WHERE current_season <= 2022 AND from_class IN (SELECT scoring_class FROM states)
            AND to_class IN (SELECT scoring_class FROM states)
        GROUP BY from_class, from_active, to_class, to_active),
    mix(season, scoring_class, isactive, expected) AS (
        SELECT 2022, scoring_class, isactive, CAST(count(*) AS DOUBLE) FROM players
        WHERE current_season = 2022 GROUP BY ALL
        UNION ALL
        SELECT season + 1, coalesce(to_class, scoring_class), coalesce(to_active, isactive),
            sum(expected * coalesce(chance, 1))
        FROM mix LEFT JOIN chances ON from_class = scoring_class AND from_active = isactive
        WHERE season < 2032 GROUP BY ALL)
    SELECT season, scoring_class, isactive, coalesce(expected, 0) AS expected_players
    FROM (SELECT *, CAST(unnest(range(2023, 2033)) AS INTEGER) AS season FROM states)
    LEFT JOIN mix USING (season, scoring_class, isactive)"""

ROSTER_CUBE = """
    SELECT grouping(current_season) = 0 AS by_season, grouping(country) = 0 AS by_country,
        grouping(scoring_class) = 0 AS by_class, current_season, country, scoring_class,
        count(*) AS n_rows, count(*) FILTER (isactive) AS n_active,
        count(DISTINCT player_name) AS n_players, avg(years_since_last_played) AS mean_idle
    FROM players GROUP BY CUBE (current_season, country, scoring_class) HAVING count(*) > 0"""

COMEBACKS = f"""
    WITH seasons AS {SEASONS}
    SELECT b.player_name, b.season AS return_season, b.season - a.season - 1 AS seasons_away,
        a.pts AS pts_before, b.pts AS pts_after, {scoring_class_sql("a.pts")} AS class_before,
        {scoring_class_sql("b.pts")} AS class_after,
        CAST(row_number() OVER (PARTITION BY b.player_name ORDER BY b.season) AS INTEGER)
            AS comeback_no
    FROM seasons b ASOF JOIN seasons a ON a.player_name = b.player_name AND a.season < b.season
    WHERE seasons_away > 0"""

CAREER_SURVIVAL = f"""
    WITH careers AS (
        SELECT {scoring_class_sql("arg_min_null(pts, season)")} AS first_class,
            max(season) - min(season) + 1 AS years, max(season) < 2022 AS ended
        FROM {SEASONS} GROUP BY player_name HAVING min(season) > 1996)
    SELECT *, product(1 - n_ended / n_at_risk) OVER (
        PARTITION BY first_class ORDER BY career_year) AS survival
    FROM (
        SELECT first_class, career_year, count(*) AS n_at_risk,
            count(*) FILTER (ended AND years = career_year) AS n_ended
        FROM careers JOIN {periods(1, 27, "career_year")} ON career_year <= years GROUP BY ALL)"""

_RANKS = ", ".join(
    f"if({stat} IS NULL, NULL, rank() OVER (PARTITION BY season ORDER BY {stat} DESC NULLS LAST))"
    f" AS {stat}_rank"
    for stat in ("pts", "reb", "ast")
)

LEAGUE_STANDING_REPORT = f"""
    SELECT player_name, season, gp, pts, reb, ast,
        count(*) OVER (PARTITION BY season) AS n_players, {_RANKS}
    FROM (
        FROM {HISTORY_ELEMENTS} WHERE current_season = 2022 AND season IS NOT NULL
        QUALIFY history_pos = max(history_pos) OVER (PARTITION BY player_name, season))"""
