"""Hand-computed test cases for the portfolio reports.

By default, ``make_simple_proposal`` has a sales value of 100, a total cost of 80 and a loan of 25
against a construction cost of 50.
"""

from datetime import date, datetime

from alicerce import schemas
from tests.rows import make_simple_proposal, series, snapshot


def _make_rate_tables(interest: list = (), inflation: list = ()) -> dict:
    timestamp = "20250101_000000"
    snapshot_rows = snapshot(11, timestamp, interest) + snapshot(
        433, timestamp, inflation
    )
    return {
        "series_config": [series(11, "daily"), series(433)],
        "series_snapshots": snapshot_rows,
    }


def scenario_kpi_summary():
    """Margins of -20.1% and -20.0% average to exactly -20.05%, which rounds away from zero."""
    proposals = [
        make_simple_proposal(
            margin=-20.1, loan=40.0, data_conclusao_obra=datetime(2024, 2, 1)
        ),
        make_simple_proposal(
            margin=-20.0, loan=None, data_conclusao_obra=datetime(2023, 11, 30)
        ),
        *[make_simple_proposal(scenario=None, margin=None, custo_terreno=-70.0)] * 2,
        make_simple_proposal(vgv=0.0),
    ]
    expected = [
        ("Viável", 2, -20.1, 1.25, 80.0, -0.5),
        (None, 2, None, None, 50.0, 19.0),
    ]
    return {"proposals": proposals}, expected


def cost_overrun_stress():
    """Each cost overrun or price drop step cuts the margins of 10 and 20 by 5; zero is not a loss."""
    proposals = [
        make_simple_proposal(margin=10.0),
        make_simple_proposal(margin=20.0, loan=None),
        make_simple_proposal(margin=None, region="Sul"),
    ]
    metrics_by_step_count = [(0, 0.0, 0.0)] * 3 + [
        (1, 25.0, 5.0),
        (1, 25.0, 10.0),
        (2, 25.0, 20.0),
    ]
    return {"proposals": proposals}, [
        (
            "Sudeste",
            10 * overrun_steps,
            5 * drop_steps,
            2,
            *metrics_by_step_count[overrun_steps + drop_steps],
        )
        for overrun_steps in range(4)
        for drop_steps in range(3)
    ]


def regional_concentration():
    vgv_by_city = {None: 30.0, "b": 30.0, "c": 10.0, "d": 10.0, "e": 10.0, "f": 10.0}
    proposals = [
        make_simple_proposal(city=city, vgv=vgv) for city, vgv in vgv_by_city.items()
    ]
    proposals += [
        make_simple_proposal(region=None, city=city, vgv=75.0) for city in "aZaZ"
    ]
    expected = [
        ("Sudeste", 0.25, 0.22, "b", 0.3, 0.9),
        (None, 0.75, 0.5, "Z", 0.5, 1.0),
    ]
    return {"proposals": proposals}, expected


def geographic_drilldown():
    proposals = [make_simple_proposal("a", city="X")] * 2 + [
        make_simple_proposal("a", city=None, vgv=200.0, margin=10.0)
    ]
    proposals.append(
        make_simple_proposal("b", region=None, city="X", margin=None, loan=None)
    )
    return {"proposals": proposals}, [
        (0, None, None, None, 4, 2, 500.0, 75.0, 0.125),
        (1, "Sudeste", None, None, 3, 1, 400.0, 75.0, 0.125),
        (2, "Sudeste", "SP", None, 3, 1, 400.0, 75.0, 0.125),
        (3, "Sudeste", "SP", "X", 2, 1, 200.0, 50.0, 0.2),
        (3, "Sudeste", "SP", None, 1, 1, 200.0, 25.0, 0.05),
        (1, None, None, None, 1, 1, 100.0, None, None),
        (2, None, "SP", None, 1, 1, 100.0, None, None),
        (3, None, "SP", "X", 1, 1, 100.0, None, None),
    ]


def scorecard_matrix():
    proposals = [
        make_simple_proposal(margin=margin) for margin in (10.004, 10.004, 10.03, None)
    ]
    proposals += [
        make_simple_proposal(scenario=None, margin=1.0),
        make_simple_proposal(scenario="apertado", margin=2.0),
    ]
    proposals.append(
        make_simple_proposal(standard=None, scenario="Inviável", margin=None)
    )
    return {"proposals": proposals}, [
        ("Médio", 4, 0, 0, 2, 10.01, None, None, 1.5),
        (None, 0, 0, 1, 0, None, None, None, None),
    ]


def margin_rank_among_peers():
    margins = {"a": -5.0, "b": 10.001, "c": 10.004, "d": 10.01, "e": None}
    proposals = [
        make_simple_proposal(proposal_id, city=None, margin=margin)
        for proposal_id, margin in margins.items()
    ]
    return {
        "proposals": [*proposals, make_simple_proposal("f", city="X", margin=None)]
    }, [
        *[
            ("a", None, -0.05, 4, 0.25),
            ("b", None, 0.1, 4, 0.75),
            ("c", None, 0.1, 4, 0.75),
        ],
        *[
            ("d", None, 0.1001, 4, 1.0),
            ("e", None, None, 4, None),
            ("f", "X", None, 0, None),
        ],
    ]


def exposure_concentration_curve():
    loans = {"a": 10.0, "b": 20.0, "c": 20.0, "d": 50.0, "e": 0.0, "f": None}
    return {
        "proposals": [
            make_simple_proposal(proposal_id, loan=loan)
            for proposal_id, loan in loans.items()
        ]
    }, [
        *[("d", 50.0, 1, 0.25, 0.5), ("b", 20.0, 2, 0.75, 0.9)],
        *[("c", 20.0, 2, 0.75, 0.9), ("a", 10.0, 4, 1.0, 1.0)],
    ]


def scenario_label_audit():
    margins = [14.996, 15.0, 40.0, 0.0, 14.99, -0.01, None, None]
    proposals = [
        *(make_simple_proposal(margin=margin) for margin in margins),
        make_simple_proposal(scenario=None),
    ]
    return {"proposals": proposals}, [
        ("Viável", "Viável", 3, 0.375, 0.15),
        ("Viável", "Apertado", 2, 0.25, 0.07495),
        ("Viável", "Inviável", 1, 0.125, -0.0001),
        ("Viável", None, 2, 0.25, None),
        (None, "Viável", 1, 1.0, 0.2),
    ]


def price_outliers():
    """With median 100 and median absolute deviation 2, 110 is just within the threshold and 89 just outside."""
    prices = [89.0, 98.0, 98.0, 99.0, 99.0, 101.0, 102.0, 102.0, 110.0, 300.0]
    prices_by_city = {
        "ten": prices,
        "nine": prices[1:],
        None: prices,
        "level": [100.0] * 9 + [300.0],
    }
    proposals = [
        make_simple_proposal(city=city, vgv=price, area=1.0)
        for city in prices_by_city
        for price in prices_by_city[city]
    ]
    return {"proposals": [*proposals, make_simple_proposal(city="nine", area=0.0)]}, [
        ("a", "ten", "Médio", 89.0, 100.0, -3.70975),
        ("a", "ten", "Médio", 300.0, 100.0, 67.45),
    ]


def selic_at_proposal_date():
    proposal_dates = [
        datetime(*parts)
        for parts in [(2023, 1, 1, 23), (2023, 1, 2), (2023, 1, 3), (2030, 1, 1)]
    ]
    interest = [
        ("2/1/2023", "50"),
        ("2/1/2023", "150"),
        ("3/1/2023", None),
        ("4/1/2023", "0"),
    ]
    return {
        "proposals": [make_simple_proposal(day=day) for day in (*proposal_dates, None)],
        **_make_rate_tables(interest),
    }, [
        ("a", date(2023, 1, 1), None, None, None),
        ("a", date(2023, 1, 2), date(2023, 1, 2), 100.0, 100 * 2.0**252),
        ("a", date(2023, 1, 3), date(2023, 1, 2), 100.0, 100 * 2.0**252),
        ("a", date(2030, 1, 1), date(2023, 1, 4), 0.0, 0.0),
        ("a", None, None, None, None),
    ]


def rate_impact_over_works():
    """Construction starts on 31 January. Inflation is missing for February and is -100% in April."""
    interest = [("1/1/2024", "10")] * 2 + [
        (f"1/{month}/2024", "100") for month in (2, 3, 4)
    ]
    inflation = [
        ("1/1/2024", "20"),
        ("9/1/2024", "30"),
        ("1/3/2024", "0"),
        ("1/4/2024", "-100"),
    ]
    end_dates = {"a": (2024, 4, 30), "b": (2024, 5, 1), "c": (2023, 1, 1)}
    proposals = [
        make_simple_proposal(proposal_id, data_conclusao_obra=datetime(*end))
        for proposal_id, end in end_dates.items()
    ]
    proposals.append(make_simple_proposal("d", data_conclusao_obra=None, loan=None))
    return {"proposals": proposals, **_make_rate_tables(interest, inflation)}, [
        ("a", 2, 2.42, 1.25, 35.5, -12.4),
        ("b", 3, 4.84, 0.0, 96.0, None),
        ("c", 0, 1.0, 1.0, 0.0, 20.0),
        ("d", 0, 1.0, 1.0, None, None),
    ]


def real_origination_by_region():
    inflation = [
        ("1/1/2023", "99"),
        ("1/6/2023", "50"),
        ("2/6/2023", "150"),
        ("1/1/2024", "25"),
    ]
    proposals = [
        make_simple_proposal(day=datetime(2023, 1, 31)),
        *[make_simple_proposal(day=datetime(2024, 1, 1))] * 2,
    ]
    proposals += [
        make_simple_proposal(region=None, day=datetime(2023, 12, 1)),
        make_simple_proposal(day=None),
    ]
    return {
        "proposals": proposals,
        **_make_rate_tables(inflation=[*inflation, ("1/2/2024", None)]),
    }, [
        ("Sudeste", date(2023, 1, 1), 100.0, 250.0, None),
        ("Sudeste", date(2024, 1, 1), 200.0, 200.0, 0.8),
        (None, date(2023, 12, 1), 100.0, 125.0, None),
    ]


def cost_benchmark_gap():
    monthly_costs = [(1, 4.0), (1, 4.0), (2, None), (3, 0.0), (4, 10.0)]
    cost_rows = [
        ("SP", "Médio", date(2023, month, 1), cost) for month, cost in monthly_costs
    ]
    proposals = [
        make_simple_proposal("a", day=datetime(2023, 3, 31, 23), area=10.0),
        make_simple_proposal("b", day=datetime(2023, 4, 1), area=0.0),
        *[
            make_simple_proposal("c", day=datetime(2022, 12, 31)),
            make_simple_proposal("d", standard=None),
        ],
    ]
    unit_costs = [dict(zip(schemas.UNIT_COSTS.names, row)) for row in cost_rows]
    return {"proposals": proposals, "unit_costs": unit_costs}, [
        ("a", date(2023, 1, 1), 4.0, 40.0, 1.25),
        ("b", date(2023, 4, 1), 10.0, None, None),
        *[("c", None, None, None, None), ("d", None, None, None, None)],
    ]


def frequent_postcode_areas():
    """Three of 1,500 postcodes are exactly 0.2%; one is under 0.1%."""
    postcodes = (
        ["01310-100"] * 1493
        + ["00001 000", "80.010-000"] * 3
        + ["99999-999", "1234", None]
    )
    expected = [("01310", 1493, 1500), ("00001", 3, 1500), ("80010", 3, 1500)]
    return {
        "proposals": [make_simple_proposal(cep=postcode) for postcode in postcodes]
    }, expected


def allocate_credit_budget():
    """Eligible loans total 200, so the budget is 100 and each region is capped at 40."""
    requests = [
        ("a", "N", 50, 30),
        ("b", "N", 40, 30),
        ("c", None, 30, 25),
        ("c", "S", 30, 99),
    ]
    requests += [
        ("d", "S", 20, 35),
        ("e", "W", 10, 40),
        ("f", "W", 0, 9),
        ("g", "W", 9, None),
    ]
    proposals = [
        make_simple_proposal(proposal_id, region=region, margin=margin, loan=loan)
        for proposal_id, region, margin, loan in requests
    ]
    return {"proposals": proposals}, [
        *[
            (1, "a", "N", 30.0, 30.0),
            (2, "b", "N", 30.0, 10.0),
            (3, "c", "S", 40.0, 40.0),
        ],
        *[
            (4, "c", None, 25.0, 20.0),
            (5, "d", "S", 35.0, 0.0),
            (6, "e", "W", 40.0, 0.0),
        ],
    ]


def comparable_projects():
    proposals = [
        make_simple_proposal("old", day=datetime(2022, 12, 31), area=20.0),
        make_simple_proposal("half", day=datetime(2023, 1, 1, 23), area=10.0),
        make_simple_proposal("double", day=datetime(2023, 12, 31), area=40.0),
        make_simple_proposal("new", day=datetime(2024, 1, 1), area=40.0, vgv=900.0),
        make_simple_proposal("new", day=datetime(2024, 1, 1, 8), area=20.0),
        make_simple_proposal("new", day=datetime(2024, 6, 1), city=None),
    ]
    return {"proposals": proposals}, [
        ("half", 1, "old", 2.0, 10.0, 5.0),
        *[("double", 1, "old", 2.0, 2.5, 5.0), ("double", 2, "half", 4.0, 2.5, 10.0)],
        *[("new", 1, "double", 2.0, 5.0, 2.5), ("new", 2, "half", 2.0, 5.0, 10.0)],
    ]
