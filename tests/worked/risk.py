"""Worked examples for scorecard statistics, using proposals where margin is the only non-null KPI."""

from datetime import date, datetime
from math import log

from tests.rows import make_simple_proposal

MARGIN_COLUMN = "margem_pct_vgv"
OTHER_KPIS = ("prazo_obra_meses", "indice_cobertura", "ltv_sobre_custo_construcao")


def _make_margin_only_proposal(
    proposal_id: str, margin: float | None, **fields
) -> dict:
    return make_simple_proposal(
        proposal_id,
        margin=margin,
        loan=None,
        custo_terreno=None,
        data_inicio_obra=None,
        **fields
    )


def _make_loan_tables(*loans: tuple[float | None, int | None]) -> dict:
    proposals = [
        _make_margin_only_proposal(str(i), margin)
        for i, (margin, _) in enumerate(loans)
    ]
    outcomes = [
        {"id_proposta": str(i), "defaulted": defaulted}
        for i, (_, defaulted) in enumerate(loans)
    ]
    return {"proposals": proposals, "loan_outcomes": outcomes}


def kpi_weight_of_evidence():
    """Bins are rank-based: the four margins have 0, 1, 1 and 3 strictly smaller values."""
    return _make_loan_tables(
        (10, 1), (20, 0), (20, 1), (30, 0), (None, 0), (5, None)
    ), [
        (MARGIN_COLUMN, 0, None, None, 1, 0, log(1.5 / 3.5) - log(0.5 / 2.5)),
        (MARGIN_COLUMN, 1, 0.1, 0.1, 0, 1, log(0.5 / 3.5) - log(1.5 / 2.5)),
        (MARGIN_COLUMN, 3, 0.2, 0.2, 1, 1, log(1.5 / 3.5) - log(1.5 / 2.5)),
        (MARGIN_COLUMN, 8, 0.3, 0.3, 1, 0, log(1.5 / 3.5) - log(0.5 / 2.5)),
        *((kpi, 0, None, None, 3, 2, 0.0) for kpi in OTHER_KPIS),
    ]


def kpi_discrimination():
    """Expect an AUC of 1/12 and a KS statistic of 2/3.

    Of the six good/bad loan pairs, the bad loan's margin is tied in one and higher in none.
    A cutoff of 20 captures all bad loans and a third of the good loans.
    """
    tables = _make_loan_tables(
        (10, 1), (20, 1), (20, 0), (30, 0), (40, 0), (None, 1), (5, None)
    )
    return tables, [
        (MARGIN_COLUMN, 3, 2, 1 / 12, 2 / 3),
        *((kpi, 0, 0, None, None) for kpi in OTHER_KPIS),
    ]


def kpi_population_drift():
    """Baseline values fall in bins 0 and 5; the next quarter's in 5 (a tie) and 9 (above the baseline max)."""
    baseline_ts = datetime(2023, 12, 31, 23)
    next_quarter_ts = datetime(2024, 1, 1)
    observations = [
        (10, baseline_ts),
        (20, baseline_ts),
        (None, baseline_ts),
        (20, next_quarter_ts),
        (99, next_quarter_ts),
        (1, None),
    ]
    return {
        "proposals": [
            _make_margin_only_proposal("a", margin, day=day)
            for margin, day in observations
        ]
    }, [
        (MARGIN_COLUMN, date(2023, 10, 1), 2, 0.0),
        (MARGIN_COLUMN, date(2024, 1, 1), 2, 2 / 7 * log(3)),
    ]


def default_rate_by_vintage():
    """Wilson score bounds: z^2/(1 + z^2) (upper) for 0/1 defaults, (1 +/- z/sqrt(2 + z^2))/2 for 1/2."""
    proposals = [
        make_simple_proposal("a", day=datetime(2023, 1, 1)),
        make_simple_proposal("b", day=datetime(2023, 3, 31)),
    ]
    proposals += [
        make_simple_proposal("b", day=None, scenario=None),
        make_simple_proposal("c"),
        make_simple_proposal("d"),
    ]
    outcomes = [
        {"id_proposta": proposal_id, "defaulted": defaulted}
        for proposal_id, defaulted in zip("abc", (1, 0, None))
    ]
    half_width = 0.98 / 5.8416**0.5
    return {"proposals": proposals, "loan_outcomes": outcomes}, [
        (date(2023, 1, 1), "Viável", 2, 1, 0.5, 0.5 - half_width, 0.5 + half_width),
        (None, None, 1, 0, 0.0, 0.0, 3.8416 / 4.8416),
    ]
