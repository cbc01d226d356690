"""DuckDB SQL equivalents of the ``maintenance`` queries."""

from annals.queries.inputs_sql import (
    ATTRIBUTES,
    HISTORY_ELEMENTS,
    FLAT_PLAYERS,
    SEASONS,
    LATEST_UPDATES,
    scoring_class_sql,
    clean_rows_sql,
    state_runs_sql,
    snapshots,
)

_FIELDS = dict.fromkeys(("player_name", *ATTRIBUTES), "VARCHAR") | {
    "season": "INTEGER",
    "gp": "INTEGER",
    "pts": "FLOAT",
    "reb": "FLOAT",
    "ast": "FLOAT",
}
_FIELD_PATTERNS = {
    "VARCHAR": '"(?:[^"]|"")*"|[^",]*',
    "INTEGER": '"[0-9]{0,9}"|[0-9]{0,9}',
    "FLOAT": r'"[0-9]{1,9}(?:\.[0-9]+)?"|[0-9]{1,9}(?:\.[0-9]+)?|""|',
}
_RECORD = ",".join(f"({_FIELD_PATTERNS[sql_type]})" for sql_type in _FIELDS.values())


def _field(name: str) -> str:
    return f"""nullif(replace(regexp_replace(fields.{name}, '^"|"$', '', 'g'), '""', '"'), '')"""


def _if_loaded(name: str) -> str:
    return f"if(status = 'loaded', TRY_CAST({_field(name)} AS {_FIELDS[name]}), NULL) AS {name}"


SEASON_FILES_LOAD = f"""
    SELECT export_line_id, file_name, status, {", ".join(map(_if_loaded, _FIELDS))}
    FROM (
        SELECT *, CASE
            WHEN coalesce(raw_line, '') = '' THEN 'blank'
            WHEN raw_line = '{",".join(_FIELDS)}' THEN 'header'
            WHEN NOT regexp_full_match(raw_line, '{_RECORD}') THEN 'malformed'
            WHEN {_field("player_name")} IS NULL OR {_field("season")} IS NULL THEN 'no_key'
            ELSE 'loaded' END AS status
        FROM (
            SELECT *, regexp_extract(raw_line, '^{_RECORD}$', {list(_FIELDS)}) AS fields
            FROM season_exports))"""

SEASON_UPDATES_MERGE = f"""
    SELECT *, CAST(NULL AS BIGINT) AS update_id
    FROM {clean_rows_sql("player_seasons")} ANTI JOIN {LATEST_UPDATES} USING (player_name, season)
    UNION ALL BY NAME
    SELECT * EXCLUDE (issued_at, change_kind) FROM {LATEST_UPDATES} WHERE change_kind = 'upsert'"""

_CORRECTED = f"""(
    SELECT * EXCLUDE (update_id) FROM ({SEASON_UPDATES_MERGE})
    WHERE season BETWEEN 1996 AND 2022)"""

SNAPSHOT_RESTATEMENT = f"""
    WITH was AS (SELECT player_name, season, gp, pts, reb, ast FROM {SEASONS}),
    now AS (SELECT player_name, season, gp, pts, reb, ast FROM {_CORRECTED}),
    first_difference AS (
        SELECT player_name, min(season) AS since
        FROM ((FROM was EXCEPT FROM now) UNION ALL (FROM now EXCEPT FROM was)) GROUP BY player_name)
    SELECT player_name, current_season,
        CASE WHEN o.history_length IS NULL THEN 'added' WHEN n.history_length IS NULL
            THEN 'removed' ELSE 'changed' END AS change_type,
        n.history_length, n.years_since_last_played, n.scoring_class
    FROM {snapshots(SEASONS, 2022)} o
    FULL JOIN {snapshots(_CORRECTED, 2022)} n USING (player_name, current_season)
    JOIN first_difference USING (player_name)
    WHERE current_season >= since"""

SCD2_RESTATEMENT_DIFF = f"""
    SELECT player_name, start_season,
        CASE WHEN o.end_season IS NULL THEN 'added' WHEN n.end_season IS NULL THEN 'removed'
            ELSE 'changed' END AS change_type,
        o.scoring_class AS old_class, o.isactive AS old_active, o.end_season AS old_end,
        n.scoring_class AS new_class, n.isactive AS new_active, n.end_season AS new_end
    FROM {state_runs_sql(snapshots(SEASONS, 2022))} o
    FULL JOIN {state_runs_sql(snapshots(_CORRECTED, 2022))} n USING (player_name, start_season)
    WHERE (old_class, old_active, old_end) IS DISTINCT FROM (new_class, new_active, new_end)"""

LATE_HISTORY_PATCH = f"""
    WITH late AS (
        SELECT *, true AS is_late FROM {clean_rows_sql("new_seasons")} WHERE season BETWEEN 1996 AND 2022),
    patched AS (
        FROM (
            SELECT *, false AS is_late FROM {HISTORY_ELEMENTS} SEMI JOIN late USING (player_name)
            WHERE current_season = 2022 AND season IS NOT NULL
            UNION ALL BY NAME FROM late)
        QUALIFY row_number() OVER (
            PARTITION BY player_name, season ORDER BY is_late DESC, history_pos DESC) = 1)
    SELECT player_name,
        CAST(row_number() OVER (PARTITION BY player_name ORDER BY season) AS INTEGER)
            AS history_pos,
        season, gp, pts, reb, ast, is_late,
        2022 - first_value(season) OVER backwards AS years_since_last_played,
        {scoring_class_sql("first_value(pts) OVER backwards")} AS scoring_class
    FROM patched WINDOW backwards AS (PARTITION BY player_name ORDER BY season DESC)"""

_FORWARD_FILLED_ATTRIBUTES = ", ".join(
    f"last({name} IGNORE NULLS) OVER career AS {name}" for name in ATTRIBUTES
)

SNAPSHOT_REPAIR = f"""
    WITH kept AS (FROM {FLAT_PLAYERS} WHERE current_season <= 2022),
    steps AS (
        SELECT *, season <= current_season AND (history_pos = 1 OR season > lag(season) OVER (
            PARTITION BY player_name, current_season ORDER BY history_pos)) AS rises
        FROM {HISTORY_ELEMENTS} WHERE current_season <= 2022),
    judged AS (
        SELECT *, bool_and(rises IS TRUE) OVER (PARTITION BY player_name, current_season) AS sound
        FROM steps),
    votes AS (
        SELECT *, count(*) OVER (PARTITION BY player_name, season, gp, pts, reb, ast) AS n
        FROM judged WHERE season <= current_season),
    facts AS (
        SELECT player_name, season, pts FROM votes
        QUALIFY row_number() OVER (PARTITION BY player_name, season
            ORDER BY sound DESC, if(sound, 0, n) DESC, current_season DESC, history_pos DESC) = 1),
    grid AS (
        SELECT CAST(unnest(range(min(current_season), 2023)) AS INTEGER) AS current_season
        FROM kept),
    rebuilt AS (
        SELECT player_name, current_season, CAST(count(*) AS INTEGER) AS history_length,
            arg_min_null(pts, season) AS first_pts, arg_max_null(pts, season) AS latest_pts,
            {scoring_class_sql("latest_pts")} AS scoring_class,
            current_season - max(season) AS years_since_last_played,
            current_season = max(season) AS isactive
        FROM facts JOIN grid ON season <= current_season GROUP BY player_name, current_season),
    states AS (
        FROM rebuilt
        UNION ALL BY NAME FROM kept ANTI JOIN rebuilt USING (player_name, current_season))
    SELECT player_name, {_FORWARD_FILLED_ATTRIBUTES}, s.history_length, s.first_pts, s.latest_pts, s.scoring_class,
        s.years_since_last_played, current_season, s.isactive
    FROM (SELECT * EXCLUDE ({", ".join(ATTRIBUTES)}) FROM states) s
    LEFT JOIN kept USING (player_name, current_season)
    WINDOW career AS (PARTITION BY player_name ORDER BY current_season)
    UNION ALL FROM {FLAT_PLAYERS} WHERE current_season > 2022"""

SNAPSHOT_RETENTION = f"""
    SELECT current_season, count(*) FILTER (live) AS n_live,
        count(*) FILTER (NOT live) AS n_archived,
        CAST(sum(if(live, history_length, 0)) AS BIGINT) AS live_elements,
        CAST(sum(if(live, 0, history_length)) AS BIGINT) AS archived_elements
    FROM (
        SELECT *, current_season >= least(2018, max(current_season) OVER (PARTITION BY player_name))
            AS live
        FROM {FLAT_PLAYERS})
    GROUP BY current_season"""

SNAPSHOT_RECLASSIFY = f"""
    SELECT current_season, scoring_class AS old_class,
        if(history_length = 0, scoring_class, {scoring_class_sql("latest_pts", (24, 16, 8))}) AS new_class,
        count(*) AS n_rows
    FROM {FLAT_PLAYERS} GROUP BY ALL"""

TABLE_WRITE_ROUNDTRIP = f"SELECT * FROM {FLAT_PLAYERS}"

TABLE_RECREATE = f"SELECT * FROM {FLAT_PLAYERS} WHERE current_season = 2022"
