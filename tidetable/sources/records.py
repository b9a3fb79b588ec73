"""Parse text lines into typed records, tagging each invalid line with a reject reason.

Both parsers keep every input row and column, and support streaming. They add ``reject_reason``,
which is null for valid lines, and the typed fields, which are undefined for invalid lines.

Parsing dominates the cost of a text job, so a fast-path regex accepts typical lines and only the
rest are validated field by field. Fields that a job does not use are never extracted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, isnotnull, isnull, when

from tidetable.sources.tables import parse_field_types

REJECT_REASON = "reject_reason"

# Numbers in input text: ASCII digits with an optional sign and no surrounding characters. A plain
# cast is too permissive: it trims spaces and accepts exponents and literals like "NaN".
_INTEGER_PATTERN = "[+-]?[0-9]+"
_NUMBER_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "double": rf"{_INTEGER_PATTERN}(?:\.[0-9]+)?",
}
# Numbers with too few digits to overflow their type.
_BOUNDED_NUMBER_PATTERNS = {
    "int": "[+-]?[0-9]{1,9}+",
    "bigint": "[+-]?[0-9]{1,18}+",
    "double": r"[+-]?[0-9]{1,300}+(?:\.[0-9]++)?",
}

# One CSV field: either double-quoted (may contain commas) or unquoted (cannot start with a quote).
_CSV_FIELD_PATTERN = '(?:"[^"]*+"|(?!")[^,]*+)'
# Captures the next field of a well-formed line, without its quotes, up to its trailing comma.
_CSV_FIELD_CAPTURE_PATTERN = r'\G"?+((?<=")[^"]*+|[^,]*+)"?,'


def parse_feed(lines: DataFrame, text: str, schema: str) -> DataFrame:
    """Parse an event feed whose fields are optionally quoted and never contain commas.

    All double quotes are dropped, nothing is trimmed, and fields beyond the schema are ignored.
    Reject reasons: ``no_payload``, ``missing_fields``, ``bad_number``.
    """
    types = parse_field_types(schema)
    fields = [
        f"""replace(substring_index(substring_index({text}, ',', {position}), ',', -1), '"')"""
        for position in range(1, len(types) + 1)
    ]
    fast_path_pattern = ",".join(
        (
            f'"?{_BOUNDED_NUMBER_PATTERNS[dtype]}"?'
            if dtype in _NUMBER_PATTERNS
            else "[^,]*+"
        )
        for dtype in types.values()
    )
    reason = rf"""
        CASE WHEN {text} IS NULL THEN 'no_payload'
             WHEN {text} RLIKE r'\A{fast_path_pattern}(?:\z|,)' THEN NULL
             WHEN size(split({text}, ',')) < {len(types)} THEN 'missing_fields'
             WHEN {_has_invalid_number(fields, types)} THEN 'bad_number'
        END AS {REJECT_REASON}
    """
    return lines.selectExpr("*", reason, *_build_cast_exprs(fields, types))


def parse_csv(lines: DataFrame, text: str, schema: str) -> DataFrame:
    """Parse CSV lines with exactly the schema's fields; quoted fields may contain commas.

    Spark's own CSV parser repairs stray quotes and short lines instead of reporting them.
    Reject reasons: ``no_payload``, ``bad_shape``, ``bad_number``.
    """
    types = parse_field_types(schema)
    split_expr = f"regexp_extract_all({text} || ',', r'{_CSV_FIELD_CAPTURE_PATTERN}')"
    fast_path_pattern = ",".join(
        (
            f'(?:{_BOUNDED_NUMBER_PATTERNS[dtype]}|"{_BOUNDED_NUMBER_PATTERNS[dtype]}")'
            if dtype in _NUMBER_PATTERNS
            else _CSV_FIELD_PATTERN
        )
        for dtype in types.values()
    )
    shape_pattern = ",".join(_CSV_FIELD_PATTERN for _ in types)

    def build_element_exprs(array_expr: str) -> list[str]:
        return [f"get({array_expr}, {position})" for position in range(len(types))]

    reason = rf"""
        CASE WHEN {text} IS NULL THEN 'no_payload'
             WHEN {text} RLIKE r'\A{fast_path_pattern}\z' THEN NULL
             WHEN {text} NOT RLIKE r'\A{shape_pattern}\z' THEN 'bad_shape'
             WHEN {_has_invalid_number(build_element_exprs(split_expr), types)} THEN 'bad_number'
        END AS {REJECT_REASON}
    """
    validated = lines.selectExpr("*", reason, f"{split_expr} AS _fields")
    return validated.selectExpr(
        "* EXCEPT (_fields)", *_build_cast_exprs(build_element_exprs("_fields"), types)
    )


def reject_unless(parsed: DataFrame, is_valid: Column, reason: str) -> DataFrame:
    """Reject well-formed records that fail a job-specific validation rule."""
    return parsed.withColumn(
        REJECT_REASON, coalesce(REJECT_REASON, when(~is_valid, reason))
    )


def filter_accepted(parsed: DataFrame) -> DataFrame:
    """Return the valid records."""
    return parsed.where(isnull(REJECT_REASON)).drop(REJECT_REASON)


def filter_rejected(parsed: DataFrame, raw_columns: list[str]) -> DataFrame:
    """Return the rejected lines with their raw columns and reject reason."""
    return parsed.where(isnotnull(REJECT_REASON)).select(*raw_columns, REJECT_REASON)


def _build_cast_exprs(fields: Sequence[str], types: Mapping[str, str]) -> list[str]:
    return [
        f"try_cast({field} AS {dtype}) AS {name}"
        for field, (name, dtype) in zip(fields, types.items(), strict=True)
    ]


def _has_invalid_number(fields: Sequence[str], types: Mapping[str, str]) -> str:
    conditions = []
    for field, dtype in zip(fields, types.values(), strict=True):
        if dtype in _NUMBER_PATTERNS:
            value = f"try_cast({field} AS {dtype})"
            overflows = (
                f"abs({value}) = double('inf')"
                if dtype == "double"
                else f"{value} IS NULL"
            )
            conditions += [
                rf"{field} NOT RLIKE r'\A{_NUMBER_PATTERNS[dtype]}\z'",
                overflows,
            ]
    return " OR ".join(conditions)
