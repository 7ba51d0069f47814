"""Raking: weight a contingency table to match target marginal proportions on several dimensions.

The log factors are solved with Newton's method (Deville, Särndal and Sautory, 1993), which
converges quickly even when some weights must be tiny. The cells stay in Spark: each iteration
collects only the sums per label and per pair of labels.
"""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame

from alicerce.errors import JobError
from alicerce.functions.expressions import aliased_columns, quoted
from alicerce.sources.scratch import materialize

_TOLERANCE = 1e-10


def rake(
    cells_df: DataFrame,
    count_col: str,
    target_cols: Mapping[str, str],
    max_steps: int = 200,
) -> DataFrame:
    """Add ``weight``, the product of one factor per dimension, or null if provably infeasible.

    ``cells_df`` is a materialized aggregate with one row per combination of string labels.
    ``target_cols`` maps each dimension to the column holding the relative target for the cell's
    label. Weighting preserves the total count. Raises ``JobError`` if the solver neither converges
    nor proves infeasibility within ``max_steps`` iterations.
    """
    stack_args = ", ".join(
        f"{quoted(name)}, {name}, double({target})"
        for name, target in target_cols.items()
    )
    labels = sorted(
        cells_df.selectExpr(f"stack({len(target_cols)}, {stack_args})")
        .distinct()
        .collect()
    )
    if not labels:
        return cells_df.select("*", *aliased_columns(weight="CAST(NULL AS DOUBLE)"))
    target_totals = {
        name: sum(target for dim, _, target in labels if dim == name)
        for name in target_cols
    }
    target_shares = np.array(
        [target / target_totals[name] for name, _, target in labels]
    )

    def build_label_index_expr(dimension: str) -> str:
        entries = [
            f"{quoted(label)}, {i}"
            for i, (dim, label, _) in enumerate(labels)
            if dim == dimension
        ]
        return f"map({', '.join(entries)})[{dimension}]"

    indexed_df = cells_df.select(
        "*",
        *aliased_columns(
            _labels=f"array({', '.join(map(build_label_index_expr, target_cols))})"
        ),
    )
    log_factors = _solve_log_factors(
        materialize(indexed_df.select("_labels", *aliased_columns(size=count_col))),
        target_shares,
        max_steps,
    )
    weight_expr = (
        "CAST(NULL AS DOUBLE)"
        if log_factors is None
        else f"exp({_label_sum_expr(log_factors)})"
    )
    return indexed_df.select(*cells_df.columns, *aliased_columns(weight=weight_expr))


def _label_sum_expr(values: np.ndarray) -> str:
    """Build a SQL expression that sums ``values`` at a cell's label indices."""
    literals = ", ".join(f"{value!r}d" for value in values.tolist())
    return f"aggregate(_labels, 0d, (total, label) -> total + array({literals})[label])"


def _solve_log_factors(
    cells_df: DataFrame, target_shares: np.ndarray, max_steps: int
) -> np.ndarray | None:
    log_factors, (total,) = (
        np.zeros(len(target_shares)),
        cells_df.selectExpr("sum(size)").first(),
    )
    for _ in range(max_steps):
        hessian = _compute_pairwise_marginals(cells_df, log_factors) / total
        residual = target_shares - hessian.diagonal()
        if np.max(np.abs(residual / target_shares)) < _TOLERANCE:
            return log_factors
        step = np.linalg.lstsq(hessian, residual, rcond=1e-14)[0]
        directions = step, residual - hessian @ step
        score_exprs = [_label_sum_expr(direction) for direction in directions]
        max_exprs = [
            f"max({expr})" for expr in (f"abs({score_exprs[0]})", *score_exprs)
        ]
        max_log_change, *max_scores = cells_df.selectExpr(*max_exprs).first()
        # Farkas' lemma: infeasible if the targets score higher than every cell in some direction.
        for direction, max_score in zip(directions, max_scores):
            if target_shares @ direction - max_score > _TOLERANCE * (
                target_shares @ np.abs(direction)
            ):
                return None
        log_factors += step / max(1.0, max_log_change)
    raise JobError(f"raking has not met its targets after {max_steps} steps")


def _compute_pairwise_marginals(
    cells_df: DataFrame, log_factors: np.ndarray
) -> np.ndarray:
    """Return a matrix of weighted co-occurrence counts for each pair of labels."""
    pairs = (
        cells_df.select(
            "_labels",
            *aliased_columns(weighted=f"size * exp({_label_sum_expr(log_factors)})"),
        )
        .select("*", *aliased_columns(one="explode(_labels)"))
        .select("*", *aliased_columns(other="explode(_labels)"))
        .groupBy("one", "other")
        .agg(*aliased_columns(weighted="sum(weighted)"))
        .toArrow()
    )
    marginals = np.zeros((len(log_factors), len(log_factors)))
    marginals[pairs["one"].to_numpy(), pairs["other"].to_numpy()] = pairs[
        "weighted"
    ].to_numpy()
    return marginals
