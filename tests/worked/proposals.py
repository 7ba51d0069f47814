"""Worked examples for proposal-level audits and proposal updates."""

from datetime import date

from alicerce import schemas
from tests.rows import (
    make_change,
    make_simple_proposal,
    proposal,
    resolve_column_aliases,
)


def _make_cities(*cities: tuple) -> list[dict]:
    return [dict(zip(schemas.CITIES.names, (*city, 1.0))) for city in cities]


def _make_reference_tables() -> dict:
    locations = [
        ("São Paulo", "SP", "Sudeste"),
        ("Pará", "PA", "Norte"),
        ("Para", "PA", "Norte"),
    ]
    cities = _make_cities(*((*location, 0, 0) for location in locations))
    return {"cities": cities, "finish_standards": [{"padrao_acabamento": "Médio"}]}


def raw_proposal_profile():
    """0.125 and 0.375 are exact ties at two decimal places, so they exercise half-even rounding."""
    proposals = [
        *[
            make_simple_proposal(None, vgv=0.125, margin=-0.375),
            make_simple_proposal(None, vgv=0.125, margin=0.0),
        ],
        *[
            make_simple_proposal(vgv=None, margin=3.375),
            make_simple_proposal(scenario="viável", vgv=-1.0, margin=None),
        ],
        make_simple_proposal(scenario=None),
    ]
    return {"proposals": proposals}, [
        ("Viável", 3, 2, 0.12, 0.12, 0.12, 3, 1.0, -0.38, 3.38),
        ("viável", 1, 1, -1.0, -1.0, -1.0, 0, None, None, None),
    ]


def postcode_location_audit():
    cities = _make_cities(
        ("São Paulo", "SP", "Sudeste", 1000, 1999),
        ("B", "PR", "Sul", 1500, 1509),
        ("A", "SC", "Sul", 1509, 1518),
    )
    postcodes = [
        "01000-000",
        "01.999 999",
        "02000-000",
        "01500-000",
        "01509-000",
        "1310-100",
        None,
    ]
    proposals = [
        *(make_simple_proposal(cep=postcode) for postcode in postcodes),
        make_simple_proposal("b", region=None),
    ]
    return {"proposals": proposals, "cities": cities}, [
        ("a", "02000-000", "unassigned", None, None, None),
        ("a", "01500-000", "mismatch", "B", "PR", "Sul"),
        ("a", "01509-000", "mismatch", "A", "SC", "Sul"),
        ("a", "1310-100", "malformed", None, None, None),
        ("a", None, "malformed", None, None, None),
        ("b", "01310-100", "mismatch", "São Paulo", "SP", "Sudeste"),
    ]


def unknown_proposal_labels():
    proposals = [
        make_simple_proposal(city=city)
        for city in (" SAO  PAULO", " SAO  PAULO", "PARA", "Lima", None)
    ]
    proposals += [
        make_simple_proposal(scenario="Via\N{COMBINING ACUTE ACCENT}vel"),
        make_simple_proposal(None, standard="Luxo"),
    ]
    return {"proposals": proposals, **_make_reference_tables()}, [
        ("cidade_obra", " SAO  PAULO", 2, "São Paulo"),
        ("cidade_obra", "PARA", 1, None),
        ("cidade_obra", "Lima", 1, None),
        ("cenario_viabilidade", "Via\N{COMBINING ACUTE ACCENT}vel", 1, "Viável"),
    ]


def clean_proposals():
    unrepairable = proposal("b", cep="1310-100", cidade_obra="PARA", uf_obra=None)
    proposals = [
        *[proposal("a"), proposal("a", cep="01310100", padrao_acabamento="MEDIO ")],
        *[proposal("a", vgv=0.0), unrepairable, unrepairable],
        *[proposal("c"), proposal("c", num_subsolos=None)],
    ]
    return {"proposals": proposals, **_make_reference_tables()}, [
        (*map(proposal("a").get, schemas.PROPOSALS.names), 2, True),
        (*map(unrepairable.get, schemas.PROPOSALS.names), 2, False),
    ]


def scenario_migration_matrix():
    proposals = [
        make_simple_proposal("a", loan=1.0),
        make_simple_proposal("a", loan=2.0),
        make_simple_proposal("b", loan=4.0),
        make_simple_proposal("c", loan=None),
    ]
    changes = [
        make_change(1, "a", **resolve_column_aliases(scenario="Inviável")),
        *[
            make_change(
                2,
                "a",
                **resolve_column_aliases(scenario="Apertado", loan=10.0, vgv=0.0)
            )
        ]
        * 2,
        *[make_change(4, "b"), make_change(3, "b", 1, "delete"), make_change(5, "new")],
    ]
    proposals.append(make_simple_proposal("d", scenario=None, loan=8.0))
    return {"proposals": proposals, "proposal_updates": changes}, [
        ("Viável", "amended", "Apertado", 2, 0.5, 3.0, 20.0),
        ("Viável", "withdrawn", None, 1, 0.25, 4.0, 0.0),
        ("Viável", "untouched", "Viável", 1, 0.25, 0.0, 0.0),
        (None, "untouched", None, 1, 1.0, 8.0, 8.0),
    ]


def exposure_roll_forward():
    proposals = [make_simple_proposal("a", region="Sul", loan=10.0)] * 2 + [
        make_simple_proposal("a", region=None, loan=5.0)
    ]
    proposals += [
        make_simple_proposal("b", region="Norte", loan=None),
        make_simple_proposal(None, region="Sul"),
    ]
    changes = [
        make_change(1, "a", 1439.9, **resolve_column_aliases(region="Sul", loan=99.0)),
        *[
            make_change(
                2, "a", 1439.9, **resolve_column_aliases(region="Sul", loan=12.0)
            )
        ]
        * 2,
        make_change(3, "a", 1440, **resolve_column_aliases(region="Norte", loan=7.0)),
        make_change(
            4, "a", 4 * 1440, **resolve_column_aliases(region="Norte", vgv=0.0)
        ),
        make_change(5, "b", 4 * 1440, "delete"),
        make_change(6, "unknown", 5 * 1440, "delete"),
    ]
    return {"proposals": proposals, "proposal_updates": changes}, [
        (date(2025, 1, 1), "Sul", 20.0, 0.0, 0.0, -8.0, 12.0),
        (date(2025, 1, 1), None, 5.0, 0.0, 5.0, 0.0, 0.0),
        (date(2025, 1, 1), "Norte", 0.0, 0.0, 0.0, 0.0, 0.0),
        (date(2025, 1, 2), "Sul", 12.0, 0.0, 12.0, 0.0, 0.0),
        (date(2025, 1, 2), "Norte", 0.0, 7.0, 0.0, 0.0, 7.0),
        (date(2025, 1, 5), "Norte", 7.0, 0.0, 7.0, 0.0, 0.0),
    ]
