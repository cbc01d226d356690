"""DuckDB reference queries for ``commerce``."""

from annals.queries.inputs_sql import scoring_class_sql, periods, state_runs_sql

CUSTOMER_TIER_HISTORY = f"""
    WITH spending AS (
        SELECT o_custkey AS custkey, year(o_orderdate) AS order_year,
            sum(CAST(round(o_totalprice * 100) AS BIGINT)) AS cents
        FROM orders WHERE o_custkey IN (SELECT c_custkey FROM customer) GROUP BY ALL),
    states AS (
        SELECT custkey, current_season, max(order_year) = current_season AS isactive,
            {scoring_class_sql("arg_max_null(cents, order_year)", (65000000, 40000000, 25000000))} AS tier
        FROM spending JOIN {periods(1995, 2001)} ON order_year BETWEEN 1995 AND current_season
        GROUP BY custkey, current_season)
    SELECT custkey, tier, isactive, start_season AS start_year, end_season AS end_year,
        2001 AS current_year
    FROM {state_runs_sql("states", "tier, isactive", "custkey")}"""

USER_DAY_SNAPSHOTS = f"""
    WITH purchases AS (
        SELECT user_id, CAST(CAST(ts AS DATE) - DATE '2023-12-31' AS INTEGER) AS day_no,
            count(*) AS n, sum(CAST(round(coalesce(value, 0) * 100) AS BIGINT)) AS cents
        FROM events WHERE event_type = 'purchase' AND user_id IS NOT NULL GROUP BY ALL)
    SELECT user_id, current_day,
        string_agg(CAST(day_no AS VARCHAR), ',' ORDER BY day_no) AS history_days,
        CAST(sum(n) AS BIGINT) AS total_events, CAST(sum(cents) AS BIGINT) AS total_cents,
        CAST(arg_max(cents, day_no) AS BIGINT) AS latest_cents,
        {scoring_class_sql("latest_cents", (8000, 4000, 2000))} AS tier,
        current_day - max(day_no) AS idle_days, idle_days = 0 AS isactive
    FROM purchases JOIN {periods(1, 30, "current_day")} ON day_no BETWEEN 1 AND current_day
    GROUP BY user_id, current_day"""
