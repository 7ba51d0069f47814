"""Incrementally maintained portfolio aggregates."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from alicerce.amendments.changes import (
    CHANGE_COLUMNS,
    IS_UPSERT,
    to_initial_versions,
    get_superseding_changes,
)
from alicerce.functions.credit import IS_ELIGIBLE, ID, LOAN, REGION, SCENARIO
from alicerce.functions.dates import truncate_to_month
from alicerce.functions.expressions import aliased_columns
from alicerce.functions.numeric import to_decimal
from alicerce.sources.scratch import materialize
from alicerce.sources.warehouse import Warehouse

_MEASURE_COLUMNS = ("proposal_count", "vgv_total", "loan_total")


@dataclass(frozen=True)
class IncrementalTotals:
    """Maintains the count, sales value and loan total of eligible proposals per group.

    A separate positions table tracks each proposal's current group and contribution. Each batch
    subtracts the superseded positions and adds the new ones, so it reads and writes only the
    buckets of the affected proposals. ``groups`` maps grouping column names to SQL expressions.
    """

    warehouse: Warehouse
    table: str
    groups: Mapping[str, str]

    def start(self, proposals: DataFrame) -> None:
        """Initialize the totals from the raw ``proposals`` if not already initialized."""
        if not self.warehouse.exists(self._positions):
            initial_positions = self._as_positions(
                to_initial_versions(proposals.where(IS_ELIGIBLE))
            )
            self.warehouse.upsert(self._positions, initial_positions, [ID])
        self._catch_up()

    def apply(self, changes: DataFrame) -> None:
        """Apply a batch of changes. Batches may be replayed or out of order."""
        self._catch_up()
        existing = materialize(self.warehouse.lookup(self._positions, changes, [ID]))
        updates = materialize(
            get_superseding_changes(self._as_positions(changes), existing)
        )
        superseded = existing.join(updates, ID, "left_semi")
        movements = self._movements(updates, sign=1).union(
            self._movements(superseded, sign=-1)
        )
        self.warehouse.upsert(self._positions, updates, [ID])
        self._store(movements.unionByName(self.warehouse.read(self.table)))

    def read(self) -> DataFrame:
        """Read the stored totals for groups with at least one proposal."""
        return self.warehouse.read(self.table).selectExpr(
            *self.groups, "proposal_count", "double(vgv_total)", "double(loan_total)"
        )

    @property
    def _positions(self) -> str:
        return f"{self.table}_positions"

    def _as_positions(self, changes: DataFrame) -> DataFrame:
        is_counted = f"{IS_UPSERT} AND {IS_ELIGIBLE}"
        return changes.select(
            ID,
            *CHANGE_COLUMNS,
            "vgv",
            *aliased_columns(loan=LOAN, counted=is_counted, **self.groups),
        )

    def _movements(self, positions: DataFrame, sign: int) -> DataFrame:
        return positions.where("counted").select(
            *self.groups,
            *aliased_columns(
                proposal_count=f"{sign}L",
                vgv_total=to_decimal(f"{sign} * vgv"),
                loan_total=to_decimal(f"{sign} * coalesce(loan, 0)"),
            ),
        )

    def _store(self, movements: DataFrame) -> None:
        sums = aliased_columns(
            **{measure: f"sum({measure})" for measure in _MEASURE_COLUMNS}
        )
        totals = movements.groupBy(*self.groups).agg(*sums).where("proposal_count > 0")
        self.warehouse.replace(
            self.table, totals, label=self.warehouse.origin(self._positions)
        )

    def _catch_up(self) -> None:
        """Recompute stale totals from the positions, e.g. after a failure between the two writes."""
        if self.warehouse.version(self.table).label != self.warehouse.origin(
            self._positions
        ):
            self._store(self._movements(self.warehouse.read(self._positions), sign=1))


def create_monthly_totals(warehouse: Warehouse) -> IncrementalTotals:
    """Create incremental totals grouped by proposal month."""
    groups = {"mes_proposta": truncate_to_month("data_proposta")}
    return IncrementalTotals(warehouse, "monthly_origination_totals", groups)


def create_exposure_totals(warehouse: Warehouse) -> IncrementalTotals:
    """Create incremental totals grouped by region and scenario."""
    return IncrementalTotals(
        warehouse, "live_exposure", {REGION: REGION, SCENARIO: SCENARIO}
    )
