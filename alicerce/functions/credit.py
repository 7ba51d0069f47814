"""Credit domain definitions: labels, eligibility, the five KPIs and the accounting identity."""

from alicerce.functions.dates import calendar_month_diff
from alicerce.functions.numeric import rounded

ID = "id_proposta"
REGION = "regiao_incc"
STATE = "uf_obra"
CITY = "cidade_obra"
STANDARD = "padrao_acabamento"
SCENARIO = "cenario_viabilidade"
LOAN = "valor_financiamento_pretendido"

TOTAL_COST = "custo_total"
DURATION = "prazo_obra_meses"
MARGIN = "margem_pct_vgv"
COVERAGE = "indice_cobertura"
LTV = "ltv_sobre_custo_construcao"

# Viability scenarios with their percentage of the planned portfolio, and the finish standards.
VIABLE = "Viável"
TIGHT = "Apertado"
UNVIABLE = "Inviável"
PLANNED_SCENARIO_MIX = {VIABLE: 70, TIGHT: 20, UNVIABLE: 10}
SCENARIOS = tuple(PLANNED_SCENARIO_MIX)
STANDARDS = ("Alto", "Médio", "Econômico")

# Maximum loan amount, as a fraction of construction cost.
LTV_LIMIT = 0.80
# Minimum margin for the viable scenario, as a fraction of sales value.
VIABLE_MARGIN = 0.15
# Maximum allowed difference, in reais, between costs plus margin and the sales value.
IDENTITY_TOLERANCE = 0.10

IS_ELIGIBLE = f"({ID} IS NOT NULL AND vgv > 0 AND custo_construcao > 0)"

_COSTS = "(custo_terreno + custo_construcao + outras_despesas + imposto_estimado)"

KPIS = {
    TOTAL_COST: rounded(_COSTS, 2),
    DURATION: calendar_month_diff("data_inicio_obra", "data_conclusao_obra"),
    MARGIN: rounded("try_divide(margem_inicial, vgv)", 4),
    COVERAGE: rounded(f"try_divide(vgv, {_COSTS})", 4),
    LTV: rounded(f"try_divide({LOAN}, custo_construcao)", 4),
}

# Round to cents so that a gap equal to the tolerance passes despite floating-point error.
IDENTITY_GAP = rounded(f"abs({_COSTS} + margem_inicial - vgv)", 2)
VIOLATES_IDENTITY = f"({IDENTITY_GAP} > {IDENTITY_TOLERANCE})"

# The publish check is stricter: it uses the unrounded gap from the stored total cost, and allows
# only floating-point error on top of the tolerance.
_FLOAT_ERROR_BOUND = f"{2**-51!r}d * (abs({TOTAL_COST}) + abs(margem_inicial))"
FAILS_PUBLISH_CHECK = f"(abs({TOTAL_COST} + margem_inicial - vgv) > {IDENTITY_TOLERANCE} + {_FLOAT_ERROR_BOUND})"


def scenario_from_margin(margin: str) -> str:
    """Return SQL that maps a margin to a scenario using the lender's heuristic, preserving nulls."""
    return f"""CASE WHEN {margin} >= {VIABLE_MARGIN} THEN '{VIABLE}'
                    WHEN {margin} >= 0 THEN '{TIGHT}'
                    WHEN {margin} < 0 THEN '{UNVIABLE}' END"""
