"""Generate any number of financially consistent synthetic proposals for models and stress tests."""

from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame

from alicerce import schemas
from alicerce.functions.credit import (
    PLANNED_SCENARIO_MIX,
    SCENARIO,
    STANDARD,
    TIGHT,
    UNVIABLE,
    VIABLE,
)
from alicerce.functions.draws import KeyedRandom
from alicerce.functions.expressions import aliased_columns, quoted
from alicerce.operators.joins import fits_broadcast
from alicerce.operators.sampling import build_weighted_lookup, join_weighted_choice

DEFAULT_SEED = 42
DEFAULT_ANCHOR_DATE = date(2024, 12, 31)

# Inclusive bounds for uniform sampling.
CONSTRUCTION_SHARE_OF_VGV = {
    VIABLE: (0.40, 0.50),
    TIGHT: (0.55, 0.65),
    UNVIABLE: (0.75, 0.90),
}
LOAN_SHARE_OF_CONSTRUCTION = (0.60, 0.80)
BUILT_AREA_M2 = (1000, 10000)
DAYS_UNTIL_CONSTRUCTION = (30, 180)
CONSTRUCTION_DURATION_MONTHS = (18, 48)

PROPOSAL_DAYS = 365
MIN_UNITS = 4
MIN_FLOORS = 2

_ROWS_PER_TASK = 2_000_000


def generate_synthetic_proposals(
    cities: DataFrame,
    standards: DataFrame,
    row_count: int,
    seed: int = DEFAULT_SEED,
    anchor_date: date = DEFAULT_ANCHOR_DATE,
) -> DataFrame:
    """Generate raw proposals for the year ending on ``anchor_date``, ordered by date.

    Every value is determined by the seed and the row id. Dates increase evenly with the row id,
    so the output is ordered without a sort.
    """
    spark = cities.sparkSession
    rng = KeyedRandom(seed, "id")
    num_partitions = max(
        spark.sparkContext.defaultParallelism, row_count // _ROWS_PER_TASK
    )
    df = spark.range(0, row_count, numPartitions=num_partitions)
    lookups = {
        "city": build_weighted_lookup(cities, "cidade", "peso"),
        "standard": build_weighted_lookup(standards, STANDARD, "1"),
    }
    for name, lookup in lookups.items():
        df = join_weighted_choice(df, lookup, rng.fraction(name))
    projections = [
        _labels(rng),
        *_building_size_exprs(rng),
        *_financial_exprs(rng),
        *_date_exprs(rng, row_count, anchor_date),
    ]
    for projection in projections:
        df = df.select("*", *aliased_columns(**projection))
    proposals = df.selectExpr(*schemas.PROPOSALS.names)
    is_order_preserved = all(map(fits_broadcast, lookups.values()))
    return proposals if is_order_preserved else proposals.orderBy("data_proposta")


def _get_standard_draw_args(name: str) -> tuple[str, str, str]:
    """Return the arguments for sampling ``name`` within the finish standard's range."""
    return name, f"{name}_min", f"{name}_max"


def _round_to_cents(amount: str) -> str:
    """Round to cents with ``rint``, which keeps the generated code small enough to JIT-compile.

    Tie-breaking does not matter because sampled amounts never tie.
    """
    return f"rint(({amount}) * 100) / 100"


def _labels(rng: KeyedRandom) -> dict[str, str]:
    scenario_draw = rng.whole("scenario", 1, sum(PLANNED_SCENARIO_MIX.values()))
    bounds = zip(PLANNED_SCENARIO_MIX, accumulate(PLANNED_SCENARIO_MIX.values()))
    cases = " ".join(
        f"WHEN {scenario_draw} <= {bound} THEN {quoted(label)}"
        for label, bound in bounds
    )
    prefix = rng.whole("prefix", "cep_start", "cep_end")
    suffix = rng.whole("suffix", 0, 999)
    return {
        "id_proposta": rng.uuid(),
        "cep": f"concat(lpad(string({prefix}), 5, '0'), '-', lpad(string({suffix}), 3, '0'))",
        "cidade_obra": "cidade",
        "uf_obra": "uf",
        SCENARIO: f"CASE {cases} END",
    }


def _building_size_exprs(rng: KeyedRandom) -> list[dict[str, str]]:
    """Return the building size projections in dependency order."""
    units = "floor(try_divide(area_construida_m2, unit_area) + 0.5d)"
    floors = "floor(try_divide(qtd_unidades, units_per_floor) + 0.5d)"
    return [
        {
            "area_construida_m2": f"rint({rng.between('area', *BUILT_AREA_M2)} * 10) / 10",
            "unit_area": rng.whole(*_get_standard_draw_args("unit_area")),
            "units_per_floor": rng.whole(*_get_standard_draw_args("units_per_floor")),
            "num_subsolos": f"bigint({rng.whole(*_get_standard_draw_args('basements'))})",
        },
        {"qtd_unidades": f"greatest({units}, {MIN_UNITS})"},
        {"total_pavimentos": f"greatest(least({floors}, max_floors), {MIN_FLOORS})"},
    ]


def _financial_exprs(rng: KeyedRandom) -> list[dict[str, str]]:
    """Return the sales value, cost and loan projections. Margin is the residual, so totals reconcile."""
    construction_cases = " ".join(
        f"WHEN {quoted(label)} THEN {rng.between('construction', *share_range)}"
        for label, share_range in CONSTRUCTION_SHARE_OF_VGV.items()
    )
    costs = {
        "custo_terreno": _round_to_cents("vgv * land_share"),
        "custo_construcao": _round_to_cents("vgv * construction_share"),
        "outras_despesas": _round_to_cents("vgv * expense_share"),
        "imposto_estimado": _round_to_cents("vgv * tax_share"),
    }
    return [
        {
            "vgv": f"double(qtd_unidades) * unit_area * {rng.whole(*_get_standard_draw_args('price_m2'))}",
            "land_share": rng.between(*_get_standard_draw_args("land_share")),
            "construction_share": f"CASE {SCENARIO} {construction_cases} END",
            "expense_share": rng.between(*_get_standard_draw_args("expense_share")),
            "tax_share": rng.between(*_get_standard_draw_args("tax_share")),
            "loan_share": rng.between("loan", *LOAN_SHARE_OF_CONSTRUCTION),
        },
        costs,
        {
            "valor_financiamento_pretendido": _round_to_cents(
                "custo_construcao * loan_share"
            ),
            "margem_inicial": _round_to_cents(" - ".join(["vgv", *costs])),
        },
    ]


def _date_exprs(
    rng: KeyedRandom, row_count: int, anchor_date: date
) -> list[dict[str, str]]:
    position = f"try_divide(id + {rng.fraction('day')}, {row_count})"
    days_back = f"greatest({PROPOSAL_DAYS - 1} - int({position} * {PROPOSAL_DAYS}), 0)"
    construction_days = f"30 * {rng.whole('duration', *CONSTRUCTION_DURATION_MONTHS)}"
    return [
        {"data_proposta": f"date_sub(DATE'{anchor_date}', {days_back})"},
        {
            "data_inicio_obra": f"date_add(data_proposta, {rng.whole('start', *DAYS_UNTIL_CONSTRUCTION)})"
        },
        {"data_conclusao_obra": f"date_add(data_inicio_obra, {construction_days})"},
    ]
