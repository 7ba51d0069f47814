"""Risk segments found in the KPIs themselves, whatever the analysts' labels say."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array

from alicerce.functions.credit import COVERAGE, DURATION, ID, LTV, MARGIN
from alicerce.functions.expressions import named, record
from alicerce.functions.numeric import varies
from alicerce.operators.quantiles import percentiles

_KPIS = (MARGIN, COVERAGE, LTV, DURATION)
_IS_COMPLETE = " AND ".join(f"{kpi} IS NOT NULL" for kpi in _KPIS)

# Segments are settled when this share of the proposals is nearest to its own segment's mean.
_SETTLED_SHARE = 0.96
# A squared distance that rounding alone can put between equal points and their mean.
_SAME_POINT = 1e-20


class _Grouping(NamedTuple):
    """The groups' centres, and the summed squared distance of points from their group's mean."""

    centres: list[list[float]]
    scatter: float


def segment_proposals(
    processed: DataFrame, count: int = 5, seed: int = 42
) -> DataFrame:
    """Each proposal's k-means ``segment`` over four standardised KPIs; null if it lacks one.

    K-means can stop in a poor local optimum. If simply cutting the margin into equal bands is
    tighter, the search continues from those bands instead.
    """
    rows = processed.select(ID, *_KPIS)
    scales = {
        kpi: record(
            mean=f"avg({kpi})", deviation=f"stddev_pop({kpi})", varies=varies(kpi)
        )
        for kpi in _KPIS
    }
    found = rows.where(_IS_COMPLETE).agg(*named(**scales)).first()
    standardised = {
        f"z_{kpi}": f"({kpi} - {found[kpi].mean!r}d) / {found[kpi].deviation!r}d"
        for kpi in _KPIS
        if found[kpi].varies
    }
    segment = "0"
    if axes := list(standardised):
        rows = rows.select("*", *named(**standardised))
        points = rows.where(_IS_COMPLETE)
        best = _settle(points, axes, _fit_kmeans(points, axes, count, seed), count)
        cuts = (
            percentiles(points, [], MARGIN, range(1, count), count)
            .select("value")
            .collect()
        )
        bands = _measure(
            points, axes, " + ".join(f"int({MARGIN} > {cut!r}d)" for (cut,) in cuts)
        )
        if bands.scatter < best.scatter:
            best = _settle(points, axes, bands.centres, count)
        segment = _nearest(axes, best.centres)
    return rows.select(
        ID, *_KPIS, *named(segment=f"if({_IS_COMPLETE}, {segment}, NULL)")
    )


def _fit_kmeans(
    points: DataFrame, axes: Sequence[str], count: int, seed: int
) -> list[list[float]]:
    """Centres to start from; whether they are good enough is left to :func:`_settle`."""
    # One seeding step per segment finds enough distinct seeds even when most points coincide.
    kmeans = KMeans(k=count, seed=seed, initSteps=count, tol=0.02)
    fit = kmeans.fit(points.select(array_to_vector(array(*axes)).alias("features")))
    return [centre.tolist() for centre in fit.clusterCenters()]


def _distances(axes: Sequence[str], centres: Sequence[Sequence[float]]) -> str:
    """Formula: the array of a point's squared distances from the centres."""
    each = (
        " + ".join(
            f"pow({axis} - {position!r}d, 2)" for axis, position in zip(axes, centre)
        )
        for centre in centres
    )
    return f"array({', '.join(each)})"


def _nearest(axes: Sequence[str], centres: Sequence[Sequence[float]]) -> str:
    """Formula: the number of the centre that is nearest to a point."""
    distances = _distances(axes, centres)
    return f"int(array_position({distances}, array_min({distances})) - 1)"


def _measure(points: DataFrame, axes: Sequence[str], group: str) -> _Grouping:
    """The grouping that the formula ``group``, which has only a few values, makes."""
    centre = f"array({', '.join(f'avg({axis})' for axis in axes)})"
    scatter = f"count(*) * ({' + '.join(f'var_pop({axis})' for axis in axes)})"
    grouped = points.groupBy(*named(number=group)).agg(
        *named(centre=centre, scatter=scatter)
    )
    groups = sorted(grouped.collect())
    return _Grouping(
        [each.centre for each in groups], sum(each.scatter for each in groups)
    )


def _settle(
    points: DataFrame, axes: Sequence[str], centres: list[list[float]], count: int
) -> _Grouping:
    """Lloyd's steps until the groups are settled; each step lowers the scatter, so they end.

    While there are too few groups, the point farthest from all means starts another.
    """
    while True:
        own = _nearest(axes, centres)
        means, scatter = _measure(points, axes, own)
        farthest = f"max(struct(array_min({_distances(axes, means)}), array({', '.join(axes)})))"
        staying = f"avg(int({own} = {_nearest(axes, means)}))"
        share, (distance, outlier) = points.selectExpr(staying, farthest).first()
        if len(means) < count and distance > _SAME_POINT:
            centres = [*means, outlier]
        elif share < _SETTLED_SHARE:
            centres = means
        else:
            return _Grouping(centres, scatter)
