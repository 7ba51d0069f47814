"""Find recent comparable projects to support the appraisal of each proposal."""

from math import ceil

from pyspark.sql import DataFrame

from alicerce.functions.credit import CITY, IS_ELIGIBLE, ID, STANDARD
from alicerce.functions.expressions import aliased_columns, struct_expr
from alicerce.operators.neighbours import pair_with_recent_predecessors
from alicerce.sources.scratch import materialize_with_metrics

# Limits the sort size per task: ranking sorts all of a task's pairs, each containing two ids.
PAIRS_PER_TASK = 200_000


def find_comparables(
    raw: DataFrame, count: int = 5, max_age_days: int = 365
) -> DataFrame:
    """For each project, find the earlier projects closest in area in the same city and standard.

    Uses the latest eligible row per id. Ties are broken by most recent date, then lowest id. The
    best matches are among the nearest recent neighbours on either side when sorted by area, so at
    most ``2 * count`` candidates are compared per project.
    """
    version_struct = (
        f"struct(data_proposta, vgv, area_construida_m2 AS area, {CITY}, {STANDARD})"
    )
    projects, metrics = materialize_with_metrics(
        raw.where(f"{IS_ELIGIBLE} AND area_construida_m2 > 0")
        .dropna(subset=["data_proposta", CITY, STANDARD])
        .groupBy(ID)
        .agg(*aliased_columns(last=f"max({version_struct})"))
        .select(ID, "last.*")
        .select(
            ID,
            CITY,
            STANDARD,
            "area",
            *aliased_columns(day="date(data_proposta)", price="vgv / area"),
        ),
        projects="count(*)",
    )
    smaller_neighbours, larger_neighbours = (
        pair_with_recent_predecessors(
            projects,
            [CITY, STANDARD],
            {"area": direction, "day": "ascending", ID: "descending"},
            "day",
            max_age_days,
            count,
        )
        for direction in ("ascending", "descending")
    )
    candidate = struct_expr(
        area_ratio="greatest(own.area, other.area) / least(own.area, other.area)",
        age="datediff(own.day, other.day)",
        comparable_id=f"other.{ID}",
        comparable_price_m2="other.price",
    )
    parallelism = raw.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        ceil(2 * count * metrics["projects"] / PAIRS_PER_TASK), parallelism
    )
    rank_window = f"OVER (PARTITION BY {ID} ORDER BY area_ratio, age, comparable_id)"
    # A candidate with the same area appears in both sort directions, so flag the duplicate.
    rank_columns = aliased_columns(
        comparable_rank=f"dense_rank() {rank_window}",
        is_repeat=f"row_number() {rank_window} > rank() {rank_window}",
    )
    return (
        smaller_neighbours.union(larger_neighbours)
        .repartition(num_partitions, f"own.{ID}")
        .select(
            f"own.{ID}", *aliased_columns(price_m2="own.price", candidate=candidate)
        )
        .select(ID, "price_m2", "candidate.*")
        .select("*", *rank_columns)
        .where(f"comparable_rank <= {count} AND NOT is_repeat")
        .select(
            ID,
            "comparable_rank",
            "comparable_id",
            "area_ratio",
            "price_m2",
            "comparable_price_m2",
        )
    )
