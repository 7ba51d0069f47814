"""Find the nearest preceding rows within a lookback window, for groups of any size."""

from collections.abc import Mapping, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    lead,
    lit,
    spark_partition_id,
)
from pyspark.sql.types import StructType

from alicerce.functions.expressions import aliased_columns
from alicerce.sources.scratch import materialize

# Target rows per range partition. Each task sorts one partition, and its Python worker holds that
# partition and all of its pairs in memory.
SLICE_ROWS = 50_000


def pair_with_recent_predecessors(
    rows: DataFrame,
    keys: Sequence[str],
    order: Mapping[str, str],
    day: str,
    max_age_days: int,
    count: int,
) -> DataFrame:
    """Pair each row (struct ``own``) with up to ``count`` rows of its group (struct ``other``).

    Matches are the nearest preceding rows dated 1 to ``max_age_days`` days earlier. ``order`` maps
    columns to ``ascending`` or ``descending`` and must be unique within a group. Key, order and
    date columns must not contain nulls.

    The input is range-partitioned into at most roughly :data:`SLICE_ROWS` rows per partition. Each
    partition needs only the last ``count`` rows per day from earlier partitions, so the overlap
    copied across a boundary is bounded by the number of dates. ``rows`` is read more than once and
    should be materialized.
    """
    sort_cols = [
        asc(name) if direction == "ascending" else desc(name)
        for name, direction in order.items()
    ]
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(ceil(rows.count() / SLICE_ROWS), parallelism)
    partitioned_df = rows.repartitionByRange(num_partitions, *keys, *sort_cols)
    materialized_df = materialize(
        partitioned_df.withColumn("_slice", spark_partition_id())
    )
    # At most one group spans each partition boundary.
    spans_df = materialized_df.groupBy(*keys).agg(
        *aliased_columns(_first="min(_slice)", _last="max(_slice)")
    )
    cross_partition_df = materialized_df.join(
        broadcast(spans_df.where("_first < _last")), list(keys)
    )
    partition_window = Window.partitionBy("_slice", *keys, day).orderBy(*sort_cols)
    group_window = Window.partitionBy(*keys, day).orderBy(*sort_cols)
    overlap_df = (
        cross_partition_df.where("_slice < _last")
        .withColumn("_until", lead("_slice", count).over(partition_window))
        .where("_until IS NULL")
        .withColumn(
            "_until", coalesce(lead("_slice", count).over(group_window), "_last")
        )
        .select(
            *rows.columns,
            *aliased_columns(_slice="explode(sequence(_slice + 1, _until))"),
        )
        .withColumn("_asks", lit(False))
    )
    columns = rows.columns
    sort_keys = [*((key, "ascending") for key in keys), *order.items()]

    def build_pairs(table: pa.Table) -> pa.Table:
        table = table.sort_by(sort_keys)
        days = table[day].cast(pa.int32()).to_numpy()
        is_probe = table["_asks"].to_numpy()
        pairs = [np.empty((2, 0), int)]
        for probe_day in np.unique(days[is_probe]):
            candidate_idx = np.flatnonzero(
                (probe_day - max_age_days <= days) & (days < probe_day)
            )
            probe_idx = np.flatnonzero(is_probe & (days == probe_day))
            nearest = np.searchsorted(candidate_idx, probe_idx)[:, None] - np.arange(
                1, count + 1
            )
            pairs.append(
                [
                    probe_idx[np.nonzero(nearest >= 0)[0]],
                    candidate_idx[nearest[nearest >= 0]],
                ]
            )
        pairs = np.concatenate(pairs, axis=1)
        for key in keys:
            group_ids = (
                table[key].combine_chunks().dictionary_encode().indices.to_numpy()
            )
            pairs = pairs[:, group_ids[pairs[0]] == group_ids[pairs[1]]]
        records = table.select(columns).to_struct_array()
        return pa.table([records.take(indices) for indices in pairs], ["own", "other"])

    combined_df = materialized_df.withColumn("_asks", lit(True)).unionByName(overlap_df)
    partitions = combined_df.repartitionById(num_partitions, col("_slice")).groupBy(
        "_slice"
    )
    row_schema = materialized_df.drop("_slice").schema
    return partitions.applyInArrow(
        build_pairs, StructType().add("own", row_schema).add("other", row_schema)
    )
