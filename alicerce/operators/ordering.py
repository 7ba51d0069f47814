"""Skew-resistant sorting, running totals and lag/lead for groups of any size.

A window function sends each group to a single task, which becomes a straggler when one city or
proposal holds a third of the rows. These operators range-partition the rows evenly, so a large
group spans many partitions, identified by ``_slice``. Windows run within each partition, and a
small lookup table, with at most two rows per partition, supplies the offsets and boundary values
from other partitions.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from alicerce.functions.expressions import aliased_columns
from alicerce.operators.joins import join_groups
from alicerce.operators.sizing import compute_partition_count
from alicerce.sources.scratch import materialize_with_metrics


def sort_with_salting(
    df: DataFrame, order: Sequence[Column | str], row_count: int = 0
) -> DataFrame:
    """Sort globally, salting the sort key so that tied rows can spread across partitions.

    For a large ``row_count``, partitions are sized by row count instead of compressed bytes.
    """
    salted_df = df.withColumn("_row", monotonically_increasing_id())
    if (num_partitions := compute_partition_count(df.sparkSession, row_count)) == 1:
        return salted_df.orderBy(*order, "_row").drop("_row")
    partitioned_df = salted_df.repartitionByRange(num_partitions, *order, "_row")
    return partitioned_df.sortWithinPartitions(*order, "_row").drop("_row")


def _partition_by_clause(columns: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(columns)}" if columns else ""


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order``, which must be unique within a group.

    ``stored`` holds the materialized rows with their partition ID, and is used to compute offsets
    and boundary values. ``extended`` holds the same rows, one range partition per task, plus any
    derived columns.
    """

    keys: Sequence[str]
    order: Sequence[str]
    stored: DataFrame
    extended: DataFrame

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "OrderedGroups":
        """Range-partition ``df`` and materialize it, since the range boundaries are sampled."""
        partitioned_df = df.repartitionByRange(*keys, *order)
        return cls._store(
            partitioned_df.withColumn("_slice", spark_partition_id()), keys, order
        )

    @property
    def rows(self) -> DataFrame:
        return self.extended.drop("_slice")

    def where(self, condition: str) -> "OrderedGroups":
        """Filter rows by ``condition`` and drop the derived columns."""
        filtered_df = self.extended.where(condition).select(*self.stored.columns)
        return self._store(filtered_df, self.keys, self.order)

    def with_totals(self, *amount_cols: str) -> "OrderedGroups":
        """Add running and overall totals per group for each non-null amount column.

        ``<amount>_running`` includes the current row; ``<amount>_total`` covers the whole group.
        """
        partition_by = _partition_by_clause(self.keys)
        preceding_window = f"{partition_by} ORDER BY _slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        following_window = f"{partition_by} ORDER BY _slice DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        running_window = f"{self._in_slice} ROWS UNBOUNDED PRECEDING"
        full_window = (
            f"{self._in_slice} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
        )
        offset_exprs, total_exprs = {}, {}
        for amount in amount_cols:
            offset_exprs[f"_earlier_{amount}"] = (
                f"sum({amount}) OVER ({preceding_window})"
            )
            offset_exprs[f"_later_{amount}"] = (
                f"sum({amount}) OVER ({following_window})"
            )
            sum_before = f"coalesce(_earlier_{amount}, 0)"
            sum_after = f"coalesce(_later_{amount}, 0)"
            total_exprs[f"{amount}_running"] = (
                f"{sum_before} + sum({amount}) OVER ({running_window})"
            )
            total_exprs[f"{amount}_total"] = (
                f"{sum_before} + sum({amount}) OVER ({full_window}) + {sum_after}"
            )

        offsets_df = (
            self.stored.groupBy("_slice", *self.keys)
            .agg(
                *aliased_columns(**{amount: f"sum({amount})" for amount in amount_cols})
            )
            .select(
                "_slice",
                *self.keys,
                *aliased_columns(
                    _slices=f"count(*) OVER ({partition_by})", **offset_exprs
                ),
            )
            .where("_slices > 1")
            .drop("_slices")
        )
        joined_df = join_groups(
            self.extended, broadcast(offsets_df), ["_slice", *self.keys], "left"
        )
        return replace(
            self,
            extended=joined_df.select(
                *self.extended.columns, *aliased_columns(**total_exprs)
            ),
        )

    def with_previous(self, column: str) -> "OrderedGroups":
        """Add ``previous_<column>``, the lag of ``column``; null for each group's first row."""
        return self._with_neighbour(
            f"previous_{column}", column, shift="lag", edge="max_by"
        )

    def with_next(self, column: str) -> "OrderedGroups":
        """Add ``next_<column>``, the lead of ``column``; null for each group's last row."""
        return self._with_neighbour(
            f"next_{column}", column, shift="lead", edge="min_by"
        )

    @classmethod
    def _store(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "OrderedGroups":
        stored_df, metrics = materialize_with_metrics(
            df, count="coalesce(max(_slice), 0) + 1"
        )
        return cls(
            keys,
            order,
            stored_df,
            stored_df.repartitionById(metrics["count"], col("_slice")),
        )

    @property
    def _in_slice(self) -> str:
        return f"{_partition_by_clause(['_slice', *self.keys])} ORDER BY {', '.join(self.order)}"

    def _with_neighbour(
        self, output_col: str, column: str, shift: str, edge: str
    ) -> "OrderedGroups":
        group_key = f"struct({', '.join(self.keys)})"
        sort_key = f"struct({', '.join([*self.keys, *self.order])})"
        boundaries_df = (
            self.stored.groupBy("_slice")
            .agg(
                *aliased_columns(
                    _edge=f"{edge}(struct({group_key} AS keys, {column} AS value), {sort_key})"
                )
            )
            .select(
                "_slice",
                *aliased_columns(_beyond=f"{shift}(_edge) OVER (ORDER BY _slice)"),
            )
        )
        neighbour_expr = f"""CASE
            WHEN {shift}(_slice) OVER ({self._in_slice}) IS NOT NULL
                THEN {shift}({column}) OVER ({self._in_slice})
            WHEN _beyond.keys = {group_key} THEN _beyond.value END"""
        joined_df = self.extended.join(broadcast(boundaries_df), "_slice")
        return replace(
            self,
            extended=joined_df.withColumn(output_col, expr(neighbour_expr)).drop(
                "_beyond"
            ),
        )


def with_cumulative_sums(df: DataFrame, order_col: str, *amount_cols: str) -> DataFrame:
    """Add cumulative sums of each amount column, ordered by the non-null ``order_col``.

    ``<amount>_below`` sums rows with a smaller value, ``<amount>_through`` also includes ties, and
    ``<amount>_total`` sums all rows. Ties may span many partitions, but only a partition's minimum
    and maximum can appear in another. Each partition therefore has at most three segments, with
    one row of offsets per segment.
    """
    salted_df = df.withColumn("_row", monotonically_increasing_id())
    ordered = OrderedGroups.of(salted_df, [], [order_col, "_row"])
    bounds_df = ordered.stored.groupBy("_slice").agg(
        *aliased_columns(_low=f"min({order_col})", _high=f"max({order_col})")
    )
    segment_expr = f"CASE {order_col} WHEN _low THEN 'low' WHEN _high THEN 'high' ELSE 'middle' END"
    stored_df, extended_df = (
        source_df.join(broadcast(bounds_df), "_slice").select(
            "*", *aliased_columns(_piece=segment_expr)
        )
        for source_df in (ordered.stored, ordered.extended)
    )

    # Boundary segments use only the offsets, so tied rows get identical sums despite rounding.
    segment_window = f"PARTITION BY _slice, _piece ORDER BY {order_col}"
    offset_exprs, total_exprs = {}, {}
    for amount in amount_cols:
        inclusive_sum = f"sum({amount}) OVER (ORDER BY {order_col})"
        tied_sum = f"sum({amount}) OVER (ORDER BY {order_col} RANGE CURRENT ROW)"
        full_window = f"ORDER BY {order_col} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
        offset_exprs[f"_{amount}_below"] = f"{inclusive_sum} - {tied_sum}"
        offset_exprs[f"_{amount}_through"] = inclusive_sum
        offset_exprs[f"{amount}_total"] = f"sum({amount}) OVER ({full_window})"
        running_sum = f"_{amount}_below + sum({amount}) OVER ({segment_window})"
        exclusive_sum = (
            f"{running_sum} - sum({amount}) OVER ({segment_window} RANGE CURRENT ROW)"
        )
        total_exprs[f"{amount}_below"] = (
            f"if(_piece = 'middle', {exclusive_sum}, _{amount}_below)"
        )
        total_exprs[f"{amount}_through"] = (
            f"if(_piece = 'middle', {running_sum}, _{amount}_through)"
        )
    offsets_df = (
        stored_df.groupBy("_slice", "_piece")
        .agg(
            *aliased_columns(
                **{order_col: f"min({order_col})"},
                **{name: f"sum({name})" for name in amount_cols},
            )
        )
        .select("_slice", "_piece", *aliased_columns(**offset_exprs))
    )
    joined_df = extended_df.join(broadcast(offsets_df), ["_slice", "_piece"])
    return joined_df.select(
        *df.columns,
        *aliased_columns(**total_exprs),
        *(f"{name}_total" for name in amount_cols),
    )
