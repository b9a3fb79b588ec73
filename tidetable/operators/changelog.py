"""Changelogs that represent aggregate updates as additions and retractions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct


def to_changelog(
    updates: DataFrame, label_cols: Sequence[str], total_cols: Sequence[str]
) -> DataFrame:
    """Emit a retraction of the previous running totals and an addition of the new ones per update.

    ``updates`` has ``NAME`` and ``NAME_before`` for each total, as from ``KeyedOrder.running``.
    The first total must be null only before a key's first update, which emits no retraction.
    Output columns: ``label_cols``, ``is_add`` and ``total_cols``.
    """
    addition = struct(lit(True).alias("is_add"), *total_cols)
    retraction = struct(
        lit(False).alias("is_add"),
        *(col(f"{name}_before").alias(name) for name in total_cols),
    )
    changes = updates.select(*label_cols, inline(array(retraction, addition)))
    return changes.where(col(total_cols[0]).isNotNull())
