"""DuckDB reference queries that the tests use to verify the output of the feed jobs."""

from tidetable.sources.records_sql import parsed_feed_sql
from tidetable.sources.tables import AUDIT_FIELDS, BROWSER_FIELDS

_PARSE_RESULTS = " UNION ALL ".join(
    f"SELECT '{table}' AS feed, arrived_at, reject_reason FROM {parsed_feed_sql(table, text_col, fields)}"
    for table, text_col, fields in [
        ("audit_file_lines", "line_text", AUDIT_FIELDS),
        ("audit_messages", "payload", AUDIT_FIELDS),
        ("browser_file_lines", "line_text", BROWSER_FIELDS),
    ]
)

FEED_REJECT_SUMMARY = f"""
    SELECT feed, arrival_day, reject_reason, count(*) AS line_count, day_lines,
           count(*) / day_lines AS line_share
    FROM (
        SELECT *, make_timestamp(epoch_us(arrived_at))::DATE AS arrival_day,
               count(*) OVER (PARTITION BY feed, arrival_day) AS day_lines
        FROM ({_PARSE_RESULTS})
    )
    WHERE reject_reason IS NOT NULL GROUP BY feed, arrival_day, reject_reason, day_lines
"""

_ARRIVALS = " UNION ALL ".join(
    f"SELECT '{table}' AS feed, epoch_us(arrived_at) AS us FROM {table}"
    for table in [
        "audit_trail",
        "audit_file_lines",
        "audit_messages",
        "browser_file_lines",
    ]
)

FEED_SILENCES = f"""
    SELECT feed, make_timestamp(previous_us) AS silent_from, make_timestamp(us) AS silent_until,
           us // 1000 - previous_us // 1000 AS silence_ms
    FROM (SELECT *, lag(us) OVER (PARTITION BY feed ORDER BY us) AS previous_us FROM ({_ARRIVALS}))
    WHERE silence_ms > 60000
"""
