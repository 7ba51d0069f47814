"""Default reference data for the CLI: series, cities and finish standards."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from alicerce import schemas

# Code, name, description, start and end date, frequency.
SERIES_CONFIG = [
    (11, "selic_diaria", "Daily interest rate", "01/01/2023", "31/12/2024", "daily"),
    (433, "ipca_mensal", "Consumer inflation", "01/01/2023", "31/12/2024", "monthly"),
    (
        192,
        "incc_mensal",
        "Construction-cost inflation",
        "01/01/2023",
        "31/12/2024",
        "monthly",
    ),
]

# City, state, region, min and max postcode prefix, weight in the planned portfolio.
CITIES = [
    ("Manaus", "AM", "Norte", 69000, 69299, 1.0),
    ("Belém", "PA", "Norte", 66000, 66999, 1.0),
    ("Salvador", "BA", "Nordeste", 40000, 45999, 1.5),
    ("Fortaleza", "CE", "Nordeste", 60000, 63999, 1.5),
    ("Recife", "PE", "Nordeste", 50000, 56999, 1.5),
    ("Brasília", "DF", "Centro-Oeste", 70000, 73699, 1.5),
    ("Goiânia", "GO", "Centro-Oeste", 74000, 76999, 1.0),
    ("Cuiabá", "MT", "Centro-Oeste", 78000, 78899, 1.0),
    ("São Paulo", "SP", "Sudeste", 1000, 9999, 4.0),
    ("Campinas", "SP", "Sudeste", 13000, 13999, 2.0),
    ("Rio de Janeiro", "RJ", "Sudeste", 20000, 28999, 3.0),
    ("Belo Horizonte", "MG", "Sudeste", 30000, 34999, 1.5),
    ("Vitória", "ES", "Sudeste", 29000, 29299, 1.0),
    ("Curitiba", "PR", "Sul", 80000, 83999, 2.0),
    ("Porto Alegre", "RS", "Sul", 90000, 91999, 2.0),
    ("Florianópolis", "SC", "Sul", 88000, 88099, 1.5),
]

# Standard and max floors, followed by min/max pairs for price per square metre, unit area, units
# per floor, basements, and the fractions of sales value for land, other expenses and tax.
FINISH_STANDARDS = [
    ("Alto", 30, 9000, 16000, 80, 200, 2, 4, 1, 3, 0.12, 0.20, 0.07, 0.12, 0.05, 0.08),
    ("Médio", 20, 5000, 9000, 50, 95, 4, 8, 0, 1, 0.10, 0.18, 0.06, 0.10, 0.05, 0.07),
    (
        "Econômico",
        10,
        2800,
        5000,
        35,
        65,
        6,
        12,
        0,
        0,
        0.08,
        0.15,
        0.05,
        0.08,
        0.04,
        0.06,
    ),
]

_TABLES: dict[str, Sequence[tuple]] = {
    "series_config": SERIES_CONFIG,
    "cities": CITIES,
    "finish_standards": FINISH_STANDARDS,
}


def load_default_table(spark: SparkSession, table: str) -> DataFrame:
    """Load the built-in ``series_config``, ``cities`` or ``finish_standards`` table."""
    schema = schemas.INPUT_TABLES[table]
    columns = dict(zip(schema.names, zip(*_TABLES[table])))
    return spark.createDataFrame(pa.table(columns), schema)
