"""Connected components by alternating small-star and large-star steps (Kiveris et al., SoCC 2014)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest, least

from tidetable.llm.ragged import as_structs
from tidetable.llm.tasks import map_batches
from tidetable.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the minimum node in its component.

    ``edges`` has two bigint columns. Each batch of edges is first contracted to stars locally, so
    only components that span several batches need further iterations.
    """
    edges = edges.select(greatest(*edges.columns), least(*edges.columns)).toDF(
        "node", "root"
    )
    edges = map_batches(
        edges.hint("rebalance", "root"), _contract_to_stars, "node bigint, root bigint"
    )
    edges = materialize(edges)
    while not _is_star_forest(edges):
        edges = materialize(_large_star(materialize(_small_star(edges))))
    return edges


def _contract_to_stars(batch: pa.RecordBatch) -> Iterator[pa.StructArray]:
    nodes, endpoints = np.unique([batch["node"], batch["root"]], return_inverse=True)
    roots = np.arange(len(nodes))
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    is_leaf = nodes != nodes[roots]
    yield as_structs(node=nodes[is_leaf], root=nodes[roots[is_leaf]])


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    return edges.join(materialize(_find_min_neighbours(edges)), "node").selectExpr(
        "IF(root = least, node, root) AS node", "least AS root"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = materialize(_find_min_neighbours(edges)).toDF("root", "least")
    new_edges = edges.join(min_neighbours, "root", "left").selectExpr(
        "node", "nvl(least, root) AS root"
    )
    return new_edges.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, is_leaf)")
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("n"), F.max("is_leaf").alias("is_leaf")
    )
    return degrees.where("is_leaf AND n > 1").count() == 0
