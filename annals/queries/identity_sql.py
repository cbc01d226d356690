"""DuckDB reference queries for exact ``identity`` results. Chains are resolved hop by hop."""

from annals.queries.inputs_sql import clean_rows_sql, state_runs_sql, snapshots

NAME_VARIANTS = r"""
    SELECT *, first_value(player_name) OVER (
        PARTITION BY folded_name ORDER BY n_rows DESC, player_name) AS usual_name
    FROM (
        SELECT player_name,
            trim(regexp_replace(lower(nfc_normalize(player_name)), '[ \t\x{a0}]+', ' ', 'g'), ' ')
                AS folded_name,
            count(*) AS n_rows
        FROM player_seasons WHERE player_name IS NOT NULL GROUP BY player_name)
    QUALIFY count(*) OVER (PARTITION BY folded_name) > 1"""

NAME_IDENTITY_GROUPS = """
    WITH RECURSIVE edges AS (
        SELECT unnest([old_name, new_name]) AS here, unnest([new_name, old_name]) AS there
        FROM name_links WHERE old_name IS NOT NULL AND new_name IS NOT NULL),
    reachable(player_name, other) AS (
        SELECT here, here FROM edges
        UNION SELECT player_name, there FROM reachable JOIN edges ON here = other)
    SELECT player_name, min(other) AS identity_name, count(DISTINCT other) AS group_size
    FROM reachable GROUP BY player_name"""

RENAME_CHAIN_RESOLUTION = """
    WITH RECURSIVE steps AS (
        SELECT old_name, new_name FROM name_links WHERE old_name <> new_name
        QUALIFY row_number() OVER (
            PARTITION BY old_name ORDER BY season DESC NULLS LAST, link_id DESC) = 1),
    resolved(old_name, current_name, hops) AS (
        SELECT old_name, new_name, 1 FROM steps WHERE new_name NOT IN (SELECT old_name FROM steps)
        UNION ALL
        SELECT s.old_name, current_name, hops + 1
        FROM resolved r JOIN steps s ON s.new_name = r.old_name)
    SELECT old_name, current_name, hops, hops IS NULL AS in_loop
    FROM steps LEFT JOIN resolved USING (old_name)"""

MERGED_IDENTITY_DIMENSION = f"""
    WITH merged AS (
        SELECT s.* REPLACE (coalesce(identity_name, s.player_name) AS player_name)
        FROM player_seasons s
        LEFT JOIN ({NAME_IDENTITY_GROUPS}) g ON g.player_name = s.player_name)
    SELECT *, 2022 AS current_season FROM {state_runs_sql(snapshots(clean_rows_sql("merged"), 2022))}"""
