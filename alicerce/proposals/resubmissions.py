"""Detect projects that were resubmitted under new ids.

Two proposals match if they share a postcode and finish standard and are close in area and date.
Pairwise comparison within a high-volume postcode would be quadratic, so proposals are assigned to
grid cells small enough that all proposals in a cell match. Each cell is represented by its minimum
id (``leader``): only summaries of neighbouring cells are compared, and only leaders are graph nodes.
"""

import math

from pyspark.sql import DataFrame

from alicerce.functions.credit import ID, STANDARD
from alicerce.functions.expressions import (
    aliased_columns,
    struct_expr,
    with_columns_evaluated_once,
)
from alicerce.functions.parsing import parse_postcode
from alicerce.operators.components import connected_components
from alicerce.operators.joins import broadcast_if_small
from alicerce.sources.scratch import materialize

_BLOCKING_KEY = ["site", STANDARD]
_CELL_KEY = [*_BLOCKING_KEY, "band", "period"]

# (area band, period) offsets of the cells that may contain a match. Each pair is visited once.
_NEIGHBOUR_OFFSETS = [(0, 1), (1, -1), (1, 0), (1, 1), (2, -1), (2, 0), (2, 1)]


def cluster_resubmissions(
    proposals: DataFrame, area_ratio: float = 0.98, max_days: int = 90
) -> DataFrame:
    """Return each matched id with its cluster's minimum id and size, linking matches transitively."""
    points = materialize(
        _assign_grid_cells(_drop_singleton_blocks(proposals), area_ratio, max_days)
    )
    cells = materialize(_summarize_cells(points))
    cell_members = materialize(points.join(cells, _CELL_KEY).select(ID, "leader"))
    leaders_by_id = materialize(
        cell_members.groupBy(ID).agg(
            *aliased_columns(home="min(leader)", last="max(leader)")
        )
    )

    # An id with rows in multiple cells also connects those cells.
    shared_id_edges = cell_members.join(leaders_by_id.where("home <> last"), ID).select(
        "leader", "home"
    )
    components = connected_components(
        shared_id_edges.union(_link_neighbouring_cells(cells, area_ratio, max_days))
    )
    assignments = leaders_by_id.join(
        components.withColumnRenamed("node", "home"), "home", "left"
    ).select(ID, *aliased_columns(cluster_id="coalesce(component, home)"))
    cluster_sizes = assignments.groupBy("cluster_id").agg(
        *aliased_columns(cluster_size="count(*)")
    )
    clustered = assignments.join(
        broadcast_if_small(cluster_sizes.where("cluster_size > 1")), "cluster_id"
    )
    return clustered.select(ID, "cluster_id", "cluster_size")


def _drop_singleton_blocks(proposals: DataFrame) -> DataFrame:
    """Keep comparable proposals, dropping the many whose postcode and standard pair is unique."""
    comparable = proposals.where("area_construida_m2 > 0 AND data_proposta IS NOT NULL")
    keyed = with_columns_evaluated_once(comparable, site=parse_postcode("cep")).dropna(
        subset=_BLOCKING_KEY
    )
    shared_keys = (
        keyed.groupBy(*_BLOCKING_KEY).count().where("count > 1").select(*_BLOCKING_KEY)
    )
    return keyed.join(broadcast_if_small(shared_keys), _BLOCKING_KEY, "left_semi")


def _assign_grid_cells(
    candidates: DataFrame, area_ratio: float, max_days: int
) -> DataFrame:
    # Bands are slightly narrower than the ratio allows, so floating-point error cannot put two
    # non-matching areas in the same band. As a result, matches can be up to two bands apart.
    band_width = -math.log(area_ratio) * 0.999
    return candidates.select(
        ID,
        *_BLOCKING_KEY,
        *aliased_columns(
            area="area_construida_m2",
            day="unix_date(data_proposta)",
            band=f"floor(ln(area_construida_m2) / {band_width}d)",
            period=f"floor(unix_date(data_proposta) / {max_days + 1})",
        ),
    )


def _summarize_cells(points: DataFrame) -> DataFrame:
    """Return each cell's leader and daily min/max areas, in a list bounded by the period length."""
    return (
        points.groupBy(*_CELL_KEY, "day")
        .agg(
            *aliased_columns(
                leader=f"min({ID})", smallest="min(area)", largest="max(area)"
            )
        )
        .groupBy(*_CELL_KEY)
        .agg(
            *aliased_columns(
                leader="min(leader)",
                days="collect_list(struct(day, smallest, largest))",
            )
        )
    )


def _link_neighbouring_cells(
    cells: DataFrame, area_ratio: float, max_days: int
) -> DataFrame:
    """Return edges between the leaders of neighbouring cells that contain matching proposals.

    Edges are partitioned by postcode so that most clusters are found in the first pass.
    """
    offsets = ", ".join(
        struct_expr(up=str(band), on=str(period)) for band, period in _NEIGHBOUR_OFFSETS
    )
    probes = cells.selectExpr("*", f"inline(array({offsets}))").selectExpr(
        *_BLOCKING_KEY,
        "band + up AS band",
        "period + on AS period",
        "leader AS prober",
        "days AS below",
    )
    match_condition = (
        f"abs(a.day - b.day) <= {max_days} AND a.largest >= {area_ratio}d * b.smallest"
    )
    return (
        probes.join(cells, _CELL_KEY)
        .where(f"exists(below, a -> exists(days, b -> {match_condition}))")
        .hint("rebalance", "site")
        .sortWithinPartitions(*_CELL_KEY)
        .select("prober", "leader")
    )
