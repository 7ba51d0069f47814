"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
iteration count is logarithmic in path length and the edge count never grows. A node's neighbours
are only aggregated with ``min``, so a high-degree node's edges are not collected in one task.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from alicerce.functions.expressions import aliased_columns
from alicerce.operators.joins import broadcast_if_small
from alicerce.sources.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_passes,
)


def connected_components(input_edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, the minimum reachable node; root nodes are omitted.

    ``input_edges_df`` has two columns of the same type; direction, duplicates and self-loops are
    ignored. Partitioning does not affect the result, but co-locating related edges saves iterations.
    """
    with scratch_passes() as discard_earlier_passes:
        edges_df = materialize(
            _contract_edges_per_batch(
                input_edges_df.toDF("node", "lower").where("node <> lower")
            )
        )
        while True:
            edges_df, large_star_metrics = materialize_with_metrics(
                _large_star(edges_df), moves="count_if(moved)"
            )
            edges_df, small_star_metrics = materialize_with_metrics(
                _small_star(edges_df), moves="count_if(moved)"
            )
            discard_earlier_passes()
            if not large_star_metrics["moves"] and not small_star_metrics["moves"]:
                return edges_df.select("node", *aliased_columns(component="lower"))


def _contract_edges_per_batch(edges_df: DataFrame) -> DataFrame:
    """Replace each Arrow batch's edges with edges to the minimum node of each local component."""

    def contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            endpoints = pa.concat_arrays(batch.columns).to_numpy(zero_copy_only=False)
            nodes, node_indices = np.unique(endpoints, return_inverse=True)
            pairs = node_indices.reshape(2, -1)
            root = np.arange(len(nodes))
            while (root[pairs[0]] != root[pairs[1]]).any():
                np.minimum.at(root, root[pairs].max(axis=0), root[pairs].min(axis=0))
                while (root != root[root]).any():
                    root = root[root]
            has_parent = root != np.arange(len(nodes))
            yield pa.record_batch(
                [nodes[has_parent], nodes[root[has_parent]]], schema=batch.schema
            )

    return edges_df.mapInArrow(contract_batches, edges_df.schema)


def _with_min_neighbour(edges_df: DataFrame, endpoint_col: str) -> DataFrame:
    """Add ``least``, the minimum lower neighbour of ``endpoint_col``, or null if it has none."""
    min_neighbours_df = (
        edges_df.groupBy("node")
        .agg(*aliased_columns(least="min(lower)"))
        .withColumnRenamed("node", endpoint_col)
    )
    return edges_df.join(broadcast_if_small(min_neighbours_df), endpoint_col, "left")


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum lower neighbour, if any."""
    return _with_min_neighbour(edges_df, "lower").select(
        "node",
        *aliased_columns(lower="coalesce(least, lower)", moved="least IS NOT NULL")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its other lower neighbours to the node's minimum neighbour."""
    rewired_cols = aliased_columns(
        node="if(lower = least, node, lower)", lower="least", moved="lower <> least"
    )
    return _with_min_neighbour(edges_df, "node").select(*rewired_cols).distinct()
