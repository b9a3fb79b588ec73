"""Normalize chat records of different layouts to canonical turns using built-in Spark functions.

A record's schema fingerprint is the hash of its nested field paths. It selects one of the
declared layouts, which defines the role and text paths, so one table can mix all layouts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    flatten,
    is_variant_null,
    lit,
    map_entries,
    sort_array,
    struct,
    to_variant_object,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, VariantType

TURNS_PER_RECORD = 256


@dataclass(frozen=True)
class SingleTurn:
    """A turn with a fixed role, whose text joins the non-empty fields at ``paths`` as paragraphs."""

    role: str
    paths: tuple[str, ...]

    def turns(self, record: Column) -> Column:
        """Return a single-turn array, or an empty array if the record has none of the fields."""
        texts = array_compact(
            array(*(_extract_text(record, path) for path in self.paths))
        )
        turn = _make_turn(lit(self.role), array_join(array_remove(texts, ""), "\n\n"))
        return when(F.size(texts) > 0, array(turn)).otherwise(array())


@dataclass(frozen=True)
class TurnList:
    """Turns stored in the array at ``path``. Text may be an array of parts with a ``part_text`` field."""

    path: str
    role: str
    text: str
    part_text: str | None = None
    role_names: Mapping[str, str] = field(default_factory=dict)

    @property
    def paths(self) -> tuple[str, ...]:
        """The paths of the role and text fields."""
        part_paths = [f"{self.text}[].{self.part_text}"] if self.part_text else []
        return tuple(
            f"{self.path}[].{name}" for name in (self.role, self.text, *part_paths)
        )

    def turns(self, record: Column) -> Column:
        """Extract the array of turns from a record."""

        def parse_message(message: Column) -> Column:
            role = _extract_text(message, self.role)
            text = _extract_text(message, self.text)
            if self.part_text:
                parts = _extract_list(message, self.text)
                texts = transform(
                    parts, lambda part: _extract_text(part, self.part_text)
                )
                text = coalesce(array_join(texts, ""), text)
            role_cases = (
                when(role == alias, canonical)
                for alias, canonical in self.role_names.items()
            )
            return _make_turn(coalesce(*role_cases, role), text)

        return coalesce(
            transform(_extract_list(record, self.path), parse_message), array()
        )


Layouts = Mapping[str, Sequence[SingleTurn | TurnList]]

_SYSTEM = SingleTurn("system", ("system",))
LAYOUTS: Layouts = {
    "messages": (_SYSTEM, TurnList("messages", "role", "content")),
    "message_parts": (
        _SYSTEM,
        TurnList("messages", "role", "content", part_text="text"),
    ),
    "from_value": (
        _SYSTEM,
        TurnList(
            "conversations",
            "from",
            "value",
            role_names={"human": "user", "gpt": "assistant"},
        ),
    ),
    "prompt": (
        _SYSTEM,
        SingleTurn("user", ("prompt",)),
        SingleTurn("assistant", ("completion", "response")),
    ),
    "instruction": (
        _SYSTEM,
        SingleTurn("user", ("instruction", "input")),
        SingleTurn("assistant", ("output",)),
    ),
    "question": (
        SingleTurn("user", ("question.text",)),
        SingleTurn("assistant", ("answer.text",)),
    ),
}


def normalize_turns(
    records: DataFrame, column: str, layouts: Layouts = LAYOUTS
) -> DataFrame:
    """Add ``schema_fingerprint``, ``layout`` and ``turns`` for a JSON, variant or struct column.

    A record matches the first layout that contains all of its fields; nulls and fields that no
    layout declares are ignored. Unmatched, null and invalid JSON records are kept, with a null
    layout and null turns. Within a turn list, a missing role or text becomes an empty string.
    """
    record = col(column)
    data_type = records.schema[column].dataType
    if not isinstance(data_type, VariantType):
        record = (
            try_parse_json if isinstance(data_type, StringType) else to_variant_object
        )(record)
    layout_paths = {
        name: sorted(p for part in layouts[name] for p in part.paths)
        for name in layouts
    }
    known_paths = sorted(set().union(*layout_paths.values()))
    depth = max(path.count(".") + path.count("[]") + 1 for path in known_paths)

    # The ``turns`` column temporarily holds the parsed record until the last step.
    parsed = col("turns")
    present_paths = array_sort(
        array_intersect(field_paths(parsed, depth), lit(known_paths))
    )
    layout_cases = (when(_is_subset_of(layout_paths[name]), name) for name in layouts)
    turn_cases = (
        when(col("layout") == name, concat(*(part.turns(parsed) for part in parts)))
        for name, parts in layouts.items()
    )
    return (
        records.withColumn("turns", record)
        .withColumn("schema_fingerprint", xxhash64(present_paths))
        .withColumn("layout", coalesce(*layout_cases))
        .withColumn("turns", coalesce(*turn_cases))
    )


def field_paths(record: Column, depth: int) -> Column:
    """List the paths of a variant's non-null values, such as ``messages[].role``, down to ``depth``."""

    def make_node(path: Column, value: Column) -> Column:
        return struct(path.alias("path"), value.alias("value"))

    def expand_node(parent: Column) -> Column:
        fields = map_entries(parent.value.try_cast("map<string, variant>"))
        items = parent.value.try_cast("array<variant>")
        return coalesce(
            transform(
                fields, lambda x: make_node(concat_ws(".", parent.path, x.key), x.value)
            ),
            transform(
                items, lambda item: make_node(concat(parent.path, lit("[]")), item)
            ),
            array(parent),
        )

    nodes = array(make_node(lit(None).cast("string"), record))
    for _ in range(depth):
        nodes = flatten(transform(nodes, expand_node))
    return array_distinct(
        F.filter(nodes, lambda leaf: ~is_variant_null(leaf.value)).path
    )


def group_turns(df: DataFrame, turns_per_record: int = TURNS_PER_RECORD) -> DataFrame:
    """Group rows of ``conv_id``, ``turn``, ``role`` and ``text`` into ``part`` and ``turns``.

    Long conversations are split into parts spanning ``turns_per_record`` turn numbers each. Turns are
    sorted by number, nulls first, then by role and text. Duplicate rows are kept, a null role or text
    becomes an empty string, and all rows with a null ``conv_id`` form one conversation.
    """
    numbered_turn = struct("turn", _make_turn(col("role"), col("text")).alias("said"))
    grouped = df.groupBy("conv_id", expr(f"turn DIV {turns_per_record} AS part"))
    return grouped.agg(sort_array(collect_list(numbered_turn)).said.alias("turns"))


def _is_subset_of(paths: Sequence[str]) -> Column:
    """Check whether ``schema_fingerprint`` matches any non-empty subset of the sorted paths."""
    subsets = (
        subset for size in range(len(paths)) for subset in combinations(paths, size + 1)
    )
    hashes = (f"xxhash64(array({', '.join(map(repr, subset))}))" for subset in subsets)
    return expr(f"schema_fingerprint IN ({', '.join(hashes)})")


def _make_turn(role: Column, text: Column) -> Column:
    empty = lit("")
    return struct(
        coalesce(role, empty).alias("role"), coalesce(text, empty).alias("text")
    )


def _extract_text(value: Column, path: str) -> Column:
    return try_variant_get(value, f"$.{path}", "string")


def _extract_list(value: Column, path: str) -> Column:
    return try_variant_get(value, f"$.{path}", "array<variant>")
