"""As-of joins and period sums for large fact tables, without range joins.

Both operators compute one result per distinct key and date, so the timeline's size per key is
bounded by the number of dates. The results are then equi-joined back to the facts.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, last, struct

from alicerce.functions.expressions import aliased_columns
from alicerce.operators.joins import broadcast_if_small


def _prepare_timeline_for_join(
    timeline_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Broadcast the timeline if it is small enough, or always if unkeyed (one row per date)."""
    return broadcast_if_small(timeline_df) if keys else broadcast(timeline_df)


def as_of_join(
    facts_df: DataFrame, history_df: DataFrame, keys: Sequence[str], on: str, since: str
) -> DataFrame:
    """Join each fact to the history row with the latest ``since`` at or before its ``on`` date.

    Facts with no match, a null key or a null date are kept, with null history columns.
    """
    history_struct = struct(
        *[column for column in history_df.columns if column not in keys]
    )
    entries_df = history_df.select(
        *keys, *aliased_columns(**{on: since}), history_struct.alias("_entry")
    )
    fact_dates_df = facts_df.select(*keys, on).distinct()
    latest_entry = last("_entry", ignorenulls=True).over(
        Window.partitionBy(*keys).orderBy(on)
    )
    timeline_df = (
        fact_dates_df.unionByName(entries_df, allowMissingColumns=True)
        .dropna(subset=[*keys, on])
        .groupBy(*keys, on)
        .agg(*aliased_columns(_entry="max(_entry)"))
        .withColumn("_entry", latest_entry)
        .select(*keys, on, "_entry.*")
    )
    return facts_df.join(
        _prepare_timeline_for_join(timeline_df, keys), [*keys, on], "left"
    )


def with_period_sums(
    facts_df: DataFrame,
    monthly_df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    into: str,
) -> DataFrame:
    """Add a struct column ``into`` with each monthly amount summed over the fact's period.

    ``monthly_df`` contains ``keys``, a ``month`` number and the amount columns. The period runs
    from ``start_col`` (inclusive) to ``end_col`` (exclusive). Null or reversed bounds and unmatched
    keys produce zeros. Each period costs two prefix-sum lookups, regardless of its length.
    """
    amount_cols = [
        column for column in monthly_df.columns if column not in (*keys, "month")
    ]
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bounds_df = facts_df.select(
        *keys, *aliased_columns(month=f"explode(array({start_col}, {end_col}))")
    ).distinct()
    timeline_df = (
        bounds_df.unionByName(monthly_df, allowMissingColumns=True)
        .dropna(subset=[*keys, "month"])
        .groupBy(*keys, "month")
        .agg(*aliased_columns(**{amount: f"sum({amount})" for amount in amount_cols}))
        .withColumns(
            {amount: F.sum(amount).over(preceding_window) for amount in amount_cols}
        )
        .select(*keys, "month", struct(*amount_cols).alias("sums"))
    )
    prefix_sums_df = _prepare_timeline_for_join(timeline_df, keys)
    for bound_col, sums_col in ((start_col, "_at_first"), (end_col, "_at_stop")):
        facts_df = facts_df.join(
            prefix_sums_df.toDF(*keys, bound_col, sums_col), [*keys, bound_col], "left"
        )
    period_sum_exprs = {
        amount: f"if({start_col} < {end_col}, nvl(_at_stop.{amount}, 0) - nvl(_at_first.{amount}, 0), 0)"
        for amount in amount_cols
    }
    return facts_df.withColumn(into, struct(*aliased_columns(**period_sum_exprs))).drop(
        "_at_first", "_at_stop"
    )
