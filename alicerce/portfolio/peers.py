"""Compare proposals with their peers using exact ranks and medians."""

from pyspark.sql import DataFrame

from alicerce.functions.credit import (
    CITY,
    ID,
    MARGIN,
    SCENARIO,
    STANDARD,
    scenario_from_margin,
)
from alicerce.functions.expressions import aliased_columns
from alicerce.operators.joins import broadcast_if_small, join_groups
from alicerce.operators.ordering import OrderedGroups
from alicerce.operators.quantiles import compute_medians
from alicerce.sources.scratch import materialize

# Upper quartile of the standard normal distribution, used to scale the median absolute deviation
# (MAD) to a standard deviation.
_NORMAL_QUARTILE = 0.6745


def compute_margin_percentile_ranks(processed: DataFrame) -> DataFrame:
    """For each proposal, compute the share of margins in its city that are at or below its own."""
    margin_counts = processed.groupBy(CITY, MARGIN).agg(
        *aliased_columns(peers=f"count({MARGIN})")
    )
    cumulative_counts = (
        OrderedGroups.of(margin_counts, [CITY], [MARGIN]).with_totals("peers").rows
    )
    return join_groups(
        processed, broadcast_if_small(cumulative_counts), [CITY, MARGIN]
    ).selectExpr(
        ID,
        CITY,
        MARGIN,
        "peers_total AS peer_count",
        f"if({MARGIN} IS NULL, NULL, peers_running / peers_total) AS share_at_or_below",
    )


def compare_labels_to_margins(processed: DataFrame) -> DataFrame:
    """Compute the count, share and median margin per analyst label and margin-implied scenario."""
    classified = processed.select(
        "*", *aliased_columns(implied_scenario=scenario_from_margin(MARGIN))
    )
    group_keys = [SCENARIO, "implied_scenario"]
    return compute_medians(classified, group_keys, MARGIN).selectExpr(
        *group_keys,
        "size AS proposal_count",
        f"size / sum(size) OVER (PARTITION BY {SCENARIO}) AS label_share",
        "median AS median_margin",
    )


def find_price_outliers(
    processed: DataFrame, min_peers: int = 10, max_z: float = 3.5
) -> DataFrame:
    """Find proposals whose price per square metre is an outlier for their city and standard.

    Uses the modified z-score of Iglewicz and Hoaglin (1993), which is based on medians and is
    therefore robust to outliers.
    """
    peer_keys = [CITY, STANDARD]
    prices = (
        processed.where("area_construida_m2 > 0")
        .dropna(subset=peer_keys)
        .select(ID, *peer_keys, *aliased_columns(price_m2="vgv / area_construida_m2"))
    )
    peer_medians = materialize(
        compute_medians(prices, peer_keys, "price_m2")
        .where(f"size >= {min_peers}")
        .selectExpr(*peer_keys, "median AS peer_median")
    )
    mad_keys = [*peer_keys, "peer_median"]
    peer_mads = compute_medians(
        join_groups(prices, peer_medians, peer_keys),
        mad_keys,
        "abs(price_m2 - peer_median)",
    )
    peer_stats = peer_mads.selectExpr(*mad_keys, "median AS spread")
    robust_z = f"try_divide({_NORMAL_QUARTILE} * (price_m2 - peer_median), spread)"
    return (
        prices.join(broadcast_if_small(peer_stats), peer_keys)
        .select(
            ID,
            *peer_keys,
            "price_m2",
            "peer_median",
            *aliased_columns(robust_z=robust_z),
        )
        .where(f"abs(robust_z) > {max_z}")
    )
