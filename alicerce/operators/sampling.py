"""Deterministic stratified and weighted sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from alicerce.functions.draws import KeyedRandom
from alicerce.functions.expressions import aliased_columns
from alicerce.operators.joins import broadcast_if_small, join_groups
from alicerce.sources.scratch import materialize

_HASH_BUCKETS = 16384
_LOOKUP_SLOTS = 1024


def stratified_sample(
    df: DataFrame, strata: Sequence[str], member_col: str, one_in: int, seed: int
) -> DataFrame:
    """Sample exactly one in ``one_in`` of each stratum's distinct members, rounding up.

    Selects the members with the lowest seeded hashes. Hashes are counted in equal-width buckets, so
    whole buckets are included or excluded without sorting, and only the bucket containing a
    stratum's cutoff is ranked. Returns the strata columns, ``member_col`` and ``stratum_size``.
    """
    strata_sql = ", ".join(strata)
    hash_expr = KeyedRandom(seed, f"{strata_sql}, {member_col}").fraction("ticket")
    members_df = materialize(df.select(*strata, member_col).distinct()).select(
        "*",
        *aliased_columns(ticket=hash_expr, lot=f"floor({hash_expr} * {_HASH_BUCKETS})"),
    )
    buckets_df = (
        members_df.groupBy(*strata, "lot")
        .agg(*aliased_columns(lot_size="count(*)"))
        .select(
            "*",
            *aliased_columns(
                stratum_size=f"sum(lot_size) OVER (PARTITION BY {strata_sql})",
                ahead=f"sum(lot_size) OVER (PARTITION BY {strata_sql} ORDER BY lot) - lot_size",
            ),
        )
        .select(
            "*",
            *aliased_columns(
                places=f"(stratum_size + {one_in - 1}) DIV {one_in} - ahead"
            ),
        )
        .where("places > 0")
    )
    candidates_df = join_groups(
        members_df, broadcast_if_small(buckets_df), [*strata, "lot"]
    )
    rank_expr = f"row_number() OVER (PARTITION BY {strata_sql}, lot ORDER BY ticket, {member_col})"
    cutoff_bucket_df = candidates_df.where("lot_size > places").select(
        "*", *aliased_columns(rank=rank_expr)
    )
    sampled_df = candidates_df.where("lot_size <= places").unionByName(
        cutoff_bucket_df.where("rank <= places").drop("rank")
    )
    return sampled_df.select(*strata, member_col, "stratum_size")


def build_weighted_lookup(
    options_df: DataFrame, name_col: str, weight_col: str
) -> DataFrame:
    """Assign each dimension row a subinterval of [0, 1) proportional to its weight.

    Each row is repeated for every slot its interval overlaps, so :func:`join_weighted_choice` can
    use an equi-join.
    """
    window_prefix = f"ORDER BY {name_col} ROWS BETWEEN UNBOUNDED PRECEDING AND"
    total_weight = f"sum({weight_col}) OVER ({window_prefix} UNBOUNDED FOLLOWING)"
    intervals_df = options_df.select(
        "*",
        *aliased_columns(
            _from=f"coalesce(sum({weight_col}) OVER ({window_prefix} 1 PRECEDING), 0) / {total_weight}",
            _until=f"sum({weight_col}) OVER ({window_prefix} CURRENT ROW) / {total_weight}",
        ),
    )
    slots_expr = f"explode(sequence(floor(_from * {_LOOKUP_SLOTS}), floor(_until * {_LOOKUP_SLOTS})))"
    return intervals_df.select("*", *aliased_columns(_slot=slots_expr))


def join_weighted_choice(
    df: DataFrame, lookup_df: DataFrame, fraction: str
) -> DataFrame:
    """Join each row to the :func:`build_weighted_lookup` interval containing its ``fraction``."""
    return (
        df.select(
            "*",
            *aliased_columns(
                _spin=fraction, _slot=f"floor({fraction} * {_LOOKUP_SLOTS})"
            ),
        )
        .join(broadcast_if_small(lookup_df), "_slot")
        .where("_spin >= _from AND _spin < _until")
        .drop("_spin", "_slot", "_from", "_until")
    )
