"""DuckDB reference queries for the audit jobs. Tests compare each job's output with its query."""

from tidetable.sources.records_sql import accepted_feed_sql, parsed_feed_sql
from tidetable.sources.tables import AUDIT_FIELDS

_FOLDER_FEED = ("audit_file_lines", "line_text", AUDIT_FIELDS)
_TOPIC_FEED = ("audit_messages", "payload", AUDIT_FIELDS)
_VALID_LINES = accepted_feed_sql(*_FOLDER_FEED)
_VALID_MESSAGES = accepted_feed_sql(*_TOPIC_FEED)
_CUSTOMER_RECORDS = "(SELECT * FROM audit_trail WHERE entity = 'Customer')"
_ARRIVED_MS = "(epoch_us(arrived_at) // 1000)"
_HAS_VALID_EVENT_TIME = "event_ms BETWEEN 0 AND 4000000000000"


def _window_start_sql(epoch_ms: str, width_seconds: int) -> str:
    return f"epoch_ms({epoch_ms} // {width_seconds}000 * {width_seconds}000)"


_SLIDING_WINDOW_START = (
    f"{_window_start_sql(_ARRIVED_MS, 5)} - to_seconds(unnest([0, 5]))"
)

AUDIT_FILE_INGEST = (
    f"SELECT * EXCLUDE (arrived_at) FROM {parsed_feed_sql(*_FOLDER_FEED)}"
)

AUDIT_TOPIC_INGEST = (
    f"SELECT * EXCLUDE (arrived_at) FROM {parsed_feed_sql(*_TOPIC_FEED)}"
)

AUDIT_FILES_TO_TOPIC = f"""
    SELECT line_id, event_ms::VARCHAR AS msg_key,
           concat_ws(',', audit_id, user_name, entity, operation_name, event_ms, duration,
                     change_count) AS payload
    FROM {_VALID_LINES}
"""

AUDIT_DROP_REDELIVERIES = """
    SELECT * REPLACE (make_timestamp(epoch_us(arrived_at)) AS arrived_at) FROM audit_trail
    QUALIFY 1 = row_number() OVER (
        PARTITION BY audit_id, user_name, entity, operation_name, event_ms, duration, change_count
        ORDER BY arrived_at, msg_id
    )
"""

AUDIT_COUNTS_TO_FILES = f"""
    SELECT {_window_start_sql(_ARRIVED_MS, 5)} AS window_start, count(*) AS record_count,
           '(' || min({_ARRIVED_MS}) || ',' || count(*) || ')' AS summary_line
    FROM {_VALID_LINES} GROUP BY window_start
"""

AUDIT_BRANCH_COUNTS = f"""
    SELECT {_window_start_sql(_ARRIVED_MS, 5)} AS window_start,
           if(entity = 'Customer', 'Customer', 'Sales Rep') || ' Records in Trail : Last 5 secs'
               AS branch_label,
           count(*) AS record_count
    FROM {_VALID_LINES} GROUP BY ALL
"""

AUDIT_SPLIT_AND_MERGE = f"""
    SELECT line_id, if(entity = 'Customer', 'Stream-1', 'Stream-2') AS source_stream, user_name,
           1 AS record_count
    FROM {_VALID_LINES}
"""

AUDIT_SLIDING_SUMMARY = f"""
    SELECT window_start, count(*) AS record_count,
           min(event_ms) AS min_event_ms, max(event_ms) AS max_event_ms,
           strftime(epoch_ms(min_event_ms % 86400000 + 86400000), '%H:%M:%S') AS min_time,
           strftime(epoch_ms(max_event_ms % 86400000 + 86400000), '%H:%M:%S') AS max_time
    FROM (SELECT event_ms, {_SLIDING_WINDOW_START} AS window_start FROM {_VALID_MESSAGES})
    GROUP BY window_start
"""

AUDIT_USER_SESSIONS = f"""
    WITH marked AS (
        SELECT *, epoch_us(arrived_at) AS us,
               us - lag(us) OVER (PARTITION BY user_name ORDER BY us, msg_id) > 5000000 AS opens
        FROM {_VALID_MESSAGES}
    ), numbered AS (
        SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_name ORDER BY us, msg_id) AS n
        FROM marked
    )
    SELECT user_name, make_timestamp(min(us)) AS session_start,
           make_timestamp(max(us) + 5000000) AS session_end, count(*) AS record_count,
           min(event_ms) AS min_event_ms, max(event_ms) AS max_event_ms
    FROM numbered GROUP BY user_name, n
"""

USER_COUNTS_BY_ARRIVAL = f"""
    SELECT {_window_start_sql(_ARRIVED_MS, 5)} AS window_start, user_name, count(*) AS record_count
    FROM {_VALID_MESSAGES} GROUP BY ALL
"""

USER_CHANGES_TUMBLING = f"""
    SELECT {_window_start_sql(_ARRIVED_MS, 5)} AS window_start, window_start + INTERVAL 5 SECOND AS window_end,
           user_name, sum(change_count)::BIGINT AS total_changes
    FROM audit_trail GROUP BY window_start, user_name
"""

USER_CHANGES_SLIDING_TO_TOPIC = f"""
    SELECT window_start, window_start + INTERVAL 10 SECOND AS window_end, user_name,
           sum(change_count)::BIGINT AS total_changes,
           window_start || '.0,' || window_end || '.0,' || coalesce(user_name, 'null') || ','
               || coalesce(total_changes::VARCHAR, 'null') AS message
    FROM (SELECT user_name, change_count, {_SLIDING_WINDOW_START} AS window_start FROM audit_trail)
    GROUP BY window_start, user_name
"""

BUSIEST_USER_PER_MINUTE = f"""
    SELECT window_start, user_name, count(*) AS record_count,
           (sum(count(*)) OVER (PARTITION BY window_start))::BIGINT AS window_records
    FROM (SELECT user_name, {_window_start_sql(_ARRIVED_MS, 60)} AS window_start FROM audit_trail)
    WHERE user_name IS NOT NULL GROUP BY window_start, user_name
    QUALIFY row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, user_name) = 1
"""

_WATERMARKED_LINES = f"""(
    SELECT *, {_window_start_sql("event_ms", 1)} AS window_start,
           {_window_start_sql(_ARRIVED_MS, 10)} - INTERVAL 2 SECOND AS watermark_at,
           event_ms // 1000 + 1 <= {_ARRIVED_MS} // 10000 * 10 - 2 AS is_late
    FROM {_VALID_LINES} WHERE {_HAS_VALID_EVENT_TIME}
)"""

AUDIT_LATE_RECORDS = f"""
    SELECT line_id, user_name, event_ms, window_start, watermark_at
    FROM {_WATERMARKED_LINES} WHERE is_late
"""

AUDIT_EVENT_COUNTS_TO_TOPIC = f"""
    SELECT window_start, count(*) AS record_count,
           first(event_ms ORDER BY arrived_at, line_id) || ' = ' || count(*) AS message
    FROM {_WATERMARKED_LINES} WHERE NOT is_late GROUP BY window_start
"""

AUDIT_COUNT_CORRECTIONS = f"""
    SELECT window_start, coalesce(published.record_count, 0) AS published_count, late_count,
           published_count + late_count AS record_count
    FROM (SELECT window_start, count(*) AS late_count FROM ({AUDIT_LATE_RECORDS}) GROUP BY ALL)
    LEFT JOIN ({AUDIT_EVENT_COUNTS_TO_TOPIC}) published USING (window_start)
"""

USER_COUNTS_BY_EVENT_TIME = f"""
    SELECT {_window_start_sql("event_ms", 5)} AS window_start, window_start + INTERVAL 5 SECOND AS window_end,
           user_name, count(*) AS record_count
    FROM {_VALID_MESSAGES}
    WHERE {_HAS_VALID_EVENT_TIME} AND event_ms // 5000 * 5 + 5 > {_ARRIVED_MS} // 5000 * 5 - 2
    GROUP BY window_start, user_name
"""

AUDIT_COUNTS_BY_OBSERVED_WATERMARK = f"""
    WITH judged AS (
        SELECT {_window_start_sql("event_ms", 1)} AS window_start,
               event_ms // 1000 * 1000 + 1000 <= -2000 + max(least(event_ms, {_ARRIVED_MS})) OVER (
                   ORDER BY epoch_us(arrived_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
               ) AS is_late
        FROM audit_trail WHERE {_HAS_VALID_EVENT_TIME}
    )
    SELECT window_start, count(*) FILTER (is_late IS NOT TRUE) AS on_time_count,
           count(*) FILTER (is_late) AS late_count
    FROM judged GROUP BY ALL
"""

AUDIT_LATENESS_PROFILE = " UNION ALL ".join(f"""
    SELECT {delay} AS delay_seconds, count(*) AS record_count,
           count(*) FILTER (event_ms // 1000 + 1 <= {_ARRIVED_MS} // 1000 - {delay}) AS late_count,
           late_count / nullif(record_count, 0) AS late_share
    FROM audit_trail WHERE {_HAS_VALID_EVENT_TIME}
    """ for delay in (0, 2, 5, 10, 60, 600))

AUDIT_DAILY_ROLLUP = f"""
    SELECT epoch_ms(CASE WHEN {_HAS_VALID_EVENT_TIME} THEN event_ms END)::DATE AS event_day,
           user_name, entity, operation_name, count(*) AS record_count,
           sum(duration)::BIGINT AS total_duration, sum(change_count)::BIGINT AS total_changes
    FROM audit_trail GROUP BY ALL
"""

AUDIT_EVENT_TIME_SESSIONS = f"""
    WITH marked AS (
        SELECT *, 5000 < event_ms - lag(event_ms) OVER (
                      PARTITION BY user_name ORDER BY event_ms, msg_id
                  ) AS opens
        FROM audit_trail WHERE user_name IS NOT NULL AND {_HAS_VALID_EVENT_TIME}
    ), numbered AS (
        SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_name ORDER BY event_ms) AS n
        FROM marked
    )
    SELECT user_name, min(event_ms) AS first_event_ms, max(event_ms) AS last_event_ms,
           count(*) AS record_count, sum(change_count)::BIGINT AS total_changes
    FROM numbered GROUP BY user_name, n
"""

AUDIT_RUNNING_DURATION = f"""
    SELECT line_id, user_name,
           (sum(duration) OVER (PARTITION BY user_name ORDER BY arrived_at, line_id))::BIGINT
               AS running_duration
    FROM {_VALID_LINES}
"""

CUSTOMER_ACTIVITY_TOTALS = f"""
    SELECT user_name, count(*) AS record_count, sum(duration)::BIGINT AS total_duration
    FROM {_CUSTOMER_RECORDS} GROUP BY ALL
"""

CUSTOMER_ACTIVITY_CHANGELOG = f"""
    WITH additions AS (
        SELECT msg_id, true AS is_add, user_name, count(*) OVER so_far AS record_count,
               (sum(duration) OVER so_far)::BIGINT AS total_duration
        FROM {_CUSTOMER_RECORDS}
        WINDOW so_far AS (PARTITION BY user_name ORDER BY arrived_at, msg_id)
    )
    SELECT * FROM additions
    UNION ALL
    SELECT lead(msg_id) OVER (PARTITION BY user_name ORDER BY record_count) AS retracted_by,
           false, user_name, record_count, total_duration
    FROM additions QUALIFY retracted_by IS NOT NULL
"""

CUSTOMER_ACTIVITY_NETTED_CHANGELOG = f"""
    WITH additions AS (
        SELECT DISTINCT window_start, user_name, true AS is_add,
               count(*) OVER so_far AS record_count,
               (sum(duration) OVER so_far)::BIGINT AS total_duration
        FROM (SELECT *, {_window_start_sql(_ARRIVED_MS, 60)} AS window_start FROM {_CUSTOMER_RECORDS})
        WINDOW so_far AS (PARTITION BY user_name ORDER BY window_start)
    )
    SELECT * FROM additions
    UNION ALL
    SELECT lead(window_start) OVER (PARTITION BY user_name ORDER BY record_count) AS retracted_in,
           user_name, false, record_count, total_duration
    FROM additions QUALIFY retracted_in IS NOT NULL
"""

USER_ACTIVITY_HISTOGRAM = f"""
    SELECT record_count, count(*) AS user_count FROM ({CUSTOMER_ACTIVITY_TOTALS}) GROUP BY ALL
"""

AUDIT_DELETE_ALERTS = f"""
    SELECT line_id, user_name, TRY_CAST(gap AS BIGINT) AS gap_ms
    FROM (
        SELECT *, event_ms::HUGEINT
                  - lag(event_ms) OVER (PARTITION BY user_name ORDER BY arrived_at, line_id) AS gap
        FROM {_VALID_LINES} WHERE operation_name = 'Delete'
    )
    WHERE gap < 10000
"""

DELETE_ALERTS_IN_EVENT_ORDER = f"""
    WITH deletes AS (
        SELECT * FROM audit_trail
        WHERE operation_name = 'Delete' AND user_name IS NOT NULL AND {_HAS_VALID_EVENT_TIME}
        QUALIFY 1 = row_number() OVER (
            PARTITION BY user_name, event_ms, audit_id ORDER BY arrived_at, msg_id
        )
    )
    SELECT msg_id, user_name, event_ms,
           event_ms - lag(event_ms) OVER (PARTITION BY user_name ORDER BY event_ms, msg_id)
               AS gap_ms
    FROM deletes QUALIFY gap_ms < 10000
"""

DELETE_BROWSER_CONTEXT = """
    SELECT msg_id, d.user_name, d.event_ms, action_name AS last_action, b.event_ms AS last_action_ms
    FROM audit_trail d LEFT JOIN browser_events b
      ON b.user_name = d.user_name AND action_name IS NOT NULL
     AND b.event_ms BETWEEN d.event_ms::HUGEINT - 60000 AND d.event_ms
    WHERE operation_name = 'Delete'
    QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY b.event_ms DESC, action_name) = 1
"""

AUDIT_FEED_WINDOW_JOIN = f"""
    SELECT line_id, msg_id, user_name, window_start
    FROM (SELECT line_id, user_name, {_window_start_sql(_ARRIVED_MS, 5)} AS window_start FROM {_VALID_LINES})
    JOIN (SELECT msg_id, user_name, {_window_start_sql(_ARRIVED_MS, 5)} AS window_start FROM {_VALID_MESSAGES})
    USING (user_name, window_start)
"""

AUDIT_FEEDS_USER_TOTALS = f"""
    SELECT user_name, count(line_id) AS file_records, count(msg_id) AS topic_records,
           sum(duration)::BIGINT AS total_duration
    FROM (SELECT * FROM {_VALID_LINES} UNION ALL BY NAME SELECT * FROM {_VALID_MESSAGES}) GROUP BY ALL
"""

_USER_WINDOWS = f"""
    SELECT {_window_start_sql("event_ms", 5)} AS window_start, user_name, count(*) AS n
    FROM {{table}} WHERE {_HAS_VALID_EVENT_TIME} GROUP BY ALL
"""

BROWSER_AUDIT_WINDOW_ACTIVITY = f"""
    SELECT window_start, user_name, a.n AS audit_count, b.n AS browser_count,
           a.n * b.n AS pair_count
    FROM ({_USER_WINDOWS.format(table="audit_trail")}) a
    JOIN ({_USER_WINDOWS.format(table="browser_events")}) b USING (window_start, user_name)
"""
