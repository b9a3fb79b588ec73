"""The rules of ``records.parse_feed`` in DuckDB SQL, for use in the jobs' SQL statements."""

from tidetable.sources.tables import parse_field_types


def parsed_feed_sql(table: str, text: str, schema: str) -> str:
    """Return a subquery of all of a table's rows with ``reject_reason`` and the typed fields."""
    fields = list(enumerate(parse_field_types(schema).items(), start=1))
    numbers_valid = " AND ".join(
        f"regexp_full_match(f[{i}], '[+-]?[0-9]+') AND TRY_CAST(f[{i}] AS {sql_type}) IS NOT NULL"
        for i, (_, sql_type) in fields
        if sql_type != "string"
    )
    cast_exprs = ", ".join(
        f"CASE WHEN reject_reason IS NULL THEN TRY_CAST(f[{i}] AS {sql_type}) END AS {name}"
        for i, (name, sql_type) in fields
    )
    return f"""(
        SELECT * EXCLUDE (f, {text}),
               CASE WHEN {text} IS NULL THEN 'no_payload'
                    WHEN len(f) < {len(fields)} THEN 'missing_fields'
                    WHEN NOT ({numbers_valid}) THEN 'bad_number' END AS reject_reason,
               {cast_exprs}
        FROM (SELECT *, string_split(replace({text}, '"', ''), ',') AS f FROM {table})
    )"""


def accepted_feed_sql(table: str, text: str, schema: str) -> str:
    """Return a subquery of a table's valid records."""
    return f"(SELECT * FROM {parsed_feed_sql(table, text, schema)} WHERE reject_reason IS NULL)"
