"""Schema-valid edge-case data for every input table.

All data is synthetic, including the malformed text and JSON. Values are sampled from short lists,
so ties, duplicates and boundary values are common, and one hot key holds a third of each table.
"""

import json
import random
import re
from datetime import date, datetime, timedelta
from pathlib import Path

from alicerce import defaults, schemas
from tests import rows

PLACES = [
    ("São Paulo", "SP", "Sudeste"),
    ("São Paulo", "SP", "Sudeste"),
    ("Campinas", "SP", "Sudeste"),
    ("Olho d'Água", "PB", "Nordeste"),
    ("Curitiba", "PR", "Sul"),
    ("curitiba ", "PR", "SUL"),
]
LOAN_SHARES = [0, 0.6, 0.8, 0.81, 1.1]
POSTCODES = [
    "01310-100",
    "01310100",
    " 01.310-100",
    "13010-000",
    "58760-000",
    "80010-000",
]
BAD_POSTCODES = ["1310-100", "a definir", "", "99999-999", "٠١٣١٠-١٠٠", "01310-1000"]
BAD_DATES = [
    "31/02/2023",
    "2023-01-05",
    "",
    "1/1/23",
    "01/01/0000",
    "5/1/2023\n",
    "\t5/1/2023",
]
BAD_VALUES = ["1.234,56", "n/d", "", "-", ".5", "5.", "1e3", "NaN", "0,5%", "١", "1d"]
BAD_BODIES = [
    "",
    "[]",
    " [\n] ",
    "null",
    "<html>",
    '{"erro": 1}',
    "[1]",
    "[null]",
    "[[]]",
    None,
]


def _make_proposal(rng: random.Random, id_proposta: str | None) -> dict:
    city, state, region = rng.choice(PLACES)
    proposed_at = datetime(2022, 11, 1) + timedelta(
        days=rng.randrange(600), hours=rng.choice([0, 23])
    )
    start = proposed_at + timedelta(days=rng.choice([-3, 0, 31, 180]))
    vgv = rng.choice([1e7, 2e7, rng.randrange(10**8, 10**10) / 100])
    construction_cost = round(
        vgv * rng.choice([0.4, 0.5, 0.55, 0.7, 0.85, rng.uniform(0.3, 0.9)]), 2
    )
    row = rows.proposal(
        id_proposta,
        data_proposta=proposed_at,
        cep=rng.choice(POSTCODES * 3 + BAD_POSTCODES),
        cidade_obra=city,
        uf_obra=state,
        regiao_incc=region,
        padrao_acabamento=rng.choice(["Alto", "Médio", "Médio", "Econômico", "MEDIO"]),
        cenario_viabilidade=rng.choice(
            ["Viável"] * 4 + ["Apertado", "Inviável", "Viável"]
        ),
        area_construida_m2=rng.choice(
            [1960.0, 2000.0, 0.0, round(rng.uniform(1500, 2500), 1)]
        ),
        qtd_unidades=rng.choice([0, 4, 25, 301]),
        total_pavimentos=rng.randrange(2, 30),
        data_inicio_obra=start,
        data_conclusao_obra=start
        + timedelta(days=rng.choice([-400, 0, 20, 540, 900, 11000])),
        vgv=vgv,
        custo_terreno=round(vgv * 0.15, 2),
        custo_construcao=construction_cost,
        outras_despesas=round(vgv * 0.1, 2),
        imposto_estimado=round(vgv * 0.05, 2),
        valor_financiamento_pretendido=round(
            construction_cost * rng.choice(LOAN_SHARES), 2
        ),
    )
    return {name: None if rng.random() < 0.03 else value for name, value in row.items()}


def _make_proposals(rng: random.Random) -> list[dict]:
    random_proposals = [
        _make_proposal(rng, f"p{rng.randrange(380):03d}") for _ in range(400)
    ]
    edge_cases = [
        rows.proposal("", vgv=0.01),
        rows.proposal("é", vgv=4e12, area_construida_m2=0.5),
        rows.proposal("zero vgv", vgv=0.0),
        rows.proposal("negative cost", custo_construcao=-1.0),
        rows.proposal("costs cancel", custo_terreno=-5_900_000.0),
        rows.proposal("negative loan", valor_financiamento_pretendido=-5.0),
        rows.proposal("before 1970", data_proposta=datetime(1969, 12, 31, 23, 59, 59)),
        rows.proposal("before 1678", data_proposta=datetime(1600, 2, 29)),
        rows.proposal("after 2261", data_conclusao_obra=datetime(2300, 1, 1)),
        rows.proposal("long note", cidade_obra="ver anexo; " * 300),
    ]
    return random_proposals + edge_cases + [rows.proposal("p007")] * 200


def _make_changes(rng: random.Random) -> list[dict]:
    changes = []
    for update_id in rng.sample(range(10_000), 400):
        id_proposta = rng.choice(
            ["p007", f"p{rng.randrange(30):03d}", f"n{rng.randrange(30)}"]
        )
        # Day 67 includes the hour skipped by New York's daylight saving transition.
        day = rng.choice([0, 40, 67])
        minute = day * 1440 + rng.randrange(60) * 30 + rng.choice([0, 0, 1 / 60])
        row = {
            **rows.make_change(update_id, minute=minute),
            **_make_proposal(rng, id_proposta),
            "change_type": rng.choice(["upsert"] * 5 + ["delete"]),
            "batch_id": rng.randrange(25),
        }
        if rng.random() < 0.4:
            row.update(
                rows.proposal(
                    id_proposta, cenario_viabilidade=rng.choice(["Viável", None])
                )
            )
        if row["margem_inicial"] is not None:
            row["margem_inicial"] += rng.choice([0] * 20 + [0.1, -0.1, 0.11])
        row["received_at"] += timedelta(days=rng.choice([0, 0, 20]))
        changes.append(row)
    return rng.sample(changes + changes[:60], 460)


def _make_records(rng: random.Random, code: int) -> list[tuple]:
    if code in (11, 12):
        days = [
            date(2022, 12, 20) + timedelta(n) for n in range(560) if rng.random() < 0.4
        ]
    else:
        days = [
            date(2022 + n // 12, n % 12 + 1, 1)
            for n in range(34)
            if rng.random() < 0.95
        ]
    days += [day + timedelta(rng.choice([0, 14])) for day in rng.sample(days, 3)]
    records = []
    for day in days:
        value = {
            11: rng.choice(["0,05", "0.050", " +0.04 "]),
            20: "0.1",
            21: f"{(day.year - 2022) * 12 + day.month},0",
            22: rng.choice(["0,5"] * 8 + ["-100", "-150"]),
        }.get(code, f"{rng.choice([-30, 0, 20, 45, 80]) / 100}")
        date_str = rng.choice(
            [f"{day:%d/%m/%Y}", f" {day.day}/{day.month}/{day.year} "]
        )
        records.append((date_str, value))
    records += [(bad_date, "0,5") for bad_date in [*BAD_DATES, None]]
    records += [("09/03/2023", bad_value) for bad_value in [*BAD_VALUES, None]]
    if code in (433, 192):
        # Make prices zero or negative to cover division by zero and undefined logarithms.
        records = [
            record
            for record in records
            if not re.search("5/2023|2/2024", record[0] or "")
        ]
        records += [("01/05/2023", "-100"), ("01/02/2024", "-150")]
    return records + [("x", "y"), (None, None), ("01/01/2020", None)]


def _make_snapshots(rng: random.Random) -> list[dict]:
    timestamps = [
        "20240301_020000",
        "20240331_235959",
        "20240601_000000",
        "20240915_120000",
    ]
    snapshots = []
    for code in (11, 433, 192, 12, 20, 21, 22, 23, 900):
        for timestamp in (
            timestamps
            if code in (11, 433)
            else rng.sample(timestamps, rng.randrange(1, 4))
        ):
            snapshots += rows.snapshot(code, timestamp, _make_records(rng, code))
    restored_metadata = {"file_modified_at": datetime(2025, 1, 1)}
    snapshots += rows.snapshot(
        23, "20240101_000000", _make_records(rng, 23), **restored_metadata
    )
    snapshots += rows.snapshot(
        23, "20240102_000000", _make_records(rng, 23), **restored_metadata
    )
    snapshots += rows.snapshot(
        11, "20241001_000000", _make_records(rng, 11), series_name="earlier_name"
    )
    return snapshots + rows.snapshot(24, timestamps[0], [("x", "y")])


def _make_responses(rng: random.Random) -> list[dict]:
    timestamps = iter(
        f"202502{day:02d}_{hour:02d}0000" for day in range(1, 29) for hour in range(24)
    )
    cases = [
        (code, rows.body(_make_records(rng, code)), 200)
        for code in (11, 11, 433, 433, 20, 900)
    ]
    valid_body = rows.body([("01/01/2023", "1")])
    cases += [(rng.choice([11, 21, 25]), bad_body, 200) for bad_body in BAD_BODIES]
    cases += [
        (22, valid_body[:-1], 200),
        (22, valid_body + "]", 200),
        (22, f"{valid_body},{valid_body}", 200),
    ]
    cases += [(433, valid_body, 500), (433, valid_body, None), (24, valid_body, 200)]
    irregular_records = [
        {"data": "01/01/2023", "extra": [1]},
        {"valor": 2},
        {},
        {"data": None, "valor": "ç"},
    ]
    cases += [(23, json.dumps(irregular_records, indent=2), 200)]
    rng.shuffle(cases)
    cases += [(24, rows.body([("x", "y")]), 200)]
    responses = [
        rows.make_response(code, next(timestamps), body, status)
        for code, body, status in cases
    ]
    return rng.sample(responses * 2, 2 * len(responses))


def _make_cost_indices(rng: random.Random) -> list[dict]:
    return 2 * [
        {
            "regiao_incc": region,
            "reference_month": date(2023 + month // 12, month % 12 + 1, 1),
            "published_on": date(2026, 1, revision),
            "variation_percent": rng.choice([None, 0.3, 0.7, -0.2] * 9 + [-100.0]),
        }
        for region in ("Sudeste", "Sul")
        for month in rng.sample(range(30), 20)
        for revision in (1, 2)
    ]


def _make_unit_costs(rng: random.Random) -> list[dict]:
    return 2 * [
        {
            "uf": state,
            "padrao_acabamento": standard,
            "valid_from": date(2023, 1, 1) + timedelta(day),
            "custo_m2": rng.choice([None, 0.0, 1800.0, 2100.5, 2500.0]),
        }
        for state in ("SP", "PR")
        for standard in ("Alto", "Médio")
        for day in rng.sample(range(400), 30)
    ]


def tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every input table. The output is deterministic for a given seed."""
    rng = random.Random(seed)
    overlapping_cities = [
        ("Bela Vista", "SP", "Sudeste", 13010, 13019, 0.5),
        ("Aurora", "SP", "Sul", 13001, 13010, 1.0),
    ]
    lookup_tables = {
        "cities": defaults.CITIES + overlapping_cities,
        "finish_standards": defaults.FINISH_STANDARDS,
    }
    configured_codes = (11, 433, 192, 12, 20, 21, 22, 23, 24, 25)
    return {
        "proposals": _make_proposals(rng),
        "proposal_updates": _make_changes(rng),
        "loan_outcomes": [
            {
                "id_proposta": f"p{number:03d}",
                "defaulted": rng.choice([0, 0, 0, 1, None]),
            }
            for number in range(0, 420)
        ],
        "series_config": [
            rows.series(c, "daily" if c < 20 else "monthly") for c in configured_codes
        ],
        "series_snapshots": _make_snapshots(rng),
        "series_payloads": _make_responses(rng),
        "regional_incc": _make_cost_indices(rng),
        "unit_costs": _make_unit_costs(rng),
        **{
            name: [
                dict(zip(schemas.INPUT_TABLES[name].names, row)) for row in lookup_rows
            ]
            for name, lookup_rows in lookup_tables.items()
        },
    }


def write_tables(output_dir: Path) -> None:
    for name, table in tables().items():
        rows.write_table(output_dir, name, table)
