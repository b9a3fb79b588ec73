"""DuckDB reference queries that the tests use to verify the output of the browser jobs."""

from tidetable.sources.records_sql import accepted_feed_sql, parsed_feed_sql
from tidetable.sources.tables import BROWSER_FIELDS

_FEED = ("browser_file_lines", "line_text", BROWSER_FIELDS)
_USER_EVENT_WINDOW = "(PARTITION BY user_name ORDER BY event_ms, event_id, action_name)"
_HISTORY = f"""(
    SELECT *, lag(action_name) OVER {_USER_EVENT_WINDOW} AS previous_action,
           event_ms - lag(event_ms) OVER {_USER_EVENT_WINDOW} AS duration_ms
    FROM (
        SELECT DISTINCT * FROM browser_events
        WHERE COLUMNS(*) IS NOT NULL AND event_ms BETWEEN 0 AND 4000000000000
    )
)"""
_CONTINUES_VISIT = "(previous_action <> 'Logout' AND action_name <> 'Login')"

BROWSER_STEPS = f"SELECT * FROM {_HISTORY} WHERE {_CONTINUES_VISIT}"

BROWSER_VISITS = f"""
    SELECT user_name, visit_no, min(event_ms) AS start_ms, max(event_ms) AS end_ms,
           count(*) AS event_count,
           first(action_name ORDER BY event_ms, event_id, action_name) = 'Login' AS has_login,
           last(action_name ORDER BY event_ms, event_id, action_name) = 'Logout' AS has_logout
    FROM (
        SELECT *, count(*) FILTER ({_CONTINUES_VISIT} IS NOT TRUE) OVER {_USER_EVENT_WINDOW} AS visit_no
        FROM {_HISTORY}
    )
    GROUP BY user_name, visit_no
"""

CONCURRENT_VISITS = f"""
    WITH visits AS MATERIALIZED (
        SELECT min(event_ms) AS start_ms, max(event_ms) AS end_ms
        FROM (
            SELECT *, count(*) FILTER (({_CONTINUES_VISIT} AND duration_ms <= 21600000) IS NOT TRUE)
                          OVER {_USER_EVENT_WINDOW} AS visit_no
            FROM {_HISTORY}
        )
        GROUP BY user_name, visit_no
    ), instants AS (
        SELECT start_ms AS ms FROM visits
        UNION SELECT unnest(range(start_ms // 3600000 * 3600000, end_ms + 1, 3600000)) FROM visits
    ), levels AS (
        SELECT ms, count(*) AS open, count(*) FILTER (start_ms = ms) AS begun
        FROM instants JOIN visits ON ms BETWEEN start_ms AND end_ms GROUP BY ms
    )
    SELECT epoch_ms(ms // 3600000 * 3600000) AS window_start, sum(begun)::BIGINT AS visits_begun,
           max(open) AS peak_open_visits
    FROM levels GROUP BY ALL
"""

_STAGES = "['Login', 'ViewVideo', 'ViewLink', 'ViewReview', 'Logout']"

BROWSER_FUNNEL = f"""
    WITH visits AS (
        SELECT user_name, string_agg(list_position({_STAGES}, action_name), ''
                                     ORDER BY event_ms, event_id, action_name) AS path
        FROM (
            SELECT *, count(*) FILTER ({_CONTINUES_VISIT} IS NOT TRUE) OVER {_USER_EVENT_WINDOW} AS visit_no
            FROM {_HISTORY}
        )
        GROUP BY user_name, visit_no
    )
    SELECT n::INT AS stage_no, {_STAGES}[n] AS action_name, count(user_name) AS visit_count,
           count(DISTINCT user_name) AS user_count,
           visit_count / nullif(lag(visit_count) OVER (ORDER BY n), 0) AS conversion_share
    FROM range(1, 6) AS stages (n)
    LEFT JOIN visits ON regexp_matches(path, array_to_string(generate_series(1, n), '.*'))
    GROUP BY n
"""

ACTION_TRANSITIONS = f"""
    SELECT previous_action AS from_action, action_name AS to_action, count(*) AS step_count,
           count(*) / sum(count(*)) OVER (PARTITION BY previous_action) AS step_share
    FROM ({BROWSER_STEPS}) GROUP BY previous_action, action_name
"""

ACTION_DURATION_SUMMARY = f"""
    SELECT previous_action AS action_name, count(*) AS step_count, avg(duration_ms) AS avg_ms,
           min(duration_ms) AS min_ms,
           list_sort(list(duration_ms))[(count(*) + 1) // 2] AS median_ms,
           max(duration_ms) AS max_ms
    FROM ({BROWSER_STEPS}) GROUP BY previous_action
"""

LOGOUT_CHANCE_BY_ACTION = f"""
    WITH RECURSIVE shares AS MATERIALIZED ({ACTION_TRANSITIONS}),
    chances(action_name, round_no, logout_chance) AS (
        SELECT from_action, 1, coalesce(sum(step_share) FILTER (to_action = 'Logout'), 0)
        FROM shares GROUP BY from_action
        UNION ALL
        SELECT from_action, round_no + 1, sum(step_share * chance)
        FROM (
            SELECT from_action, round_no, step_share, logout_chance AS chance
            FROM shares JOIN chances ON to_action = action_name
            UNION ALL
            SELECT from_action, round_no, step_share, (to_action = 'Logout')::DOUBLE
            FROM shares JOIN chances ON from_action = action_name
        )
        WHERE round_no < 10 GROUP BY from_action, round_no
    )
    SELECT * FROM chances
"""

BROWSER_FILE_INGEST = f"SELECT * EXCLUDE (arrived_at) FROM {parsed_feed_sql(*_FEED)}"

BROWSER_ACTION_COUNTS = f"""
    SELECT epoch_ms(epoch_us(arrived_at) // 10000000 * 10000) AS window_start, user_name,
           action_name, count(*) AS event_count
    FROM {accepted_feed_sql(*_FEED)} GROUP BY ALL
"""

BROWSER_ACTION_DURATIONS = f"""
    WITH linked AS (
        SELECT *, lag(action_name) OVER arrivals AS previous_action,
               lag(event_ms) OVER arrivals AS previous_ms
        FROM {accepted_feed_sql(*_FEED)}
        WINDOW arrivals AS (PARTITION BY user_name ORDER BY arrived_at, line_id)
    )
    SELECT line_id, user_name,
           CASE WHEN {_CONTINUES_VISIT} THEN previous_action ELSE 'None' END AS previous_action,
           CASE WHEN {_CONTINUES_VISIT} THEN TRY(event_ms - previous_ms) ELSE 0 END AS duration_ms
    FROM linked
"""
