"""Builders for small input tables. All generated data is synthetic."""

import json
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from alicerce import schemas
from alicerce.series.catalog import parse_catalog

COST_COLUMNS = (
    "custo_terreno",
    "custo_construcao",
    "outras_despesas",
    "imposto_estimado",
)
SERIES_NAMES = {11: "selic_diaria", 433: "ipca_mensal", 192: "incc_mensal"}
BASE_TIMESTAMP = datetime(2025, 1, 1)

_COLUMN_ALIASES = {
    "area": "area_construida_m2",
    "city": "cidade_obra",
    "day": "data_proposta",
    "loan": "valor_financiamento_pretendido",
    "margin": "margem_inicial",
    "region": "regiao_incc",
    "scenario": "cenario_viabilidade",
    "standard": "padrao_acabamento",
}


def proposal(id_proposta="a", **fields) -> dict:
    """Build a valid proposal row. The margin defaults to sales value (VGV) minus total costs."""
    row = {
        "id_proposta": id_proposta,
        "data_proposta": datetime(2023, 12, 5),
        "cep": "01310-100",
        "cidade_obra": "São Paulo",
        "uf_obra": "SP",
        "regiao_incc": "Sudeste",
        "padrao_acabamento": "Médio",
        "cenario_viabilidade": "Viável",
        "area_construida_m2": 2000.0,
        "qtd_unidades": 25,
        "total_pavimentos": 5,
        "num_subsolos": 1,
        "data_inicio_obra": datetime(2024, 1, 31),
        "data_conclusao_obra": datetime(2025, 8, 1),
        "vgv": 10_000_000.0,
        "custo_terreno": 1_500_000.0,
        "custo_construcao": 4_500_000.0,
        "outras_despesas": 800_000.0,
        "imposto_estimado": 600_000.0,
        "valor_financiamento_pretendido": 3_150_000.0,
        **fields,
    }
    margin = (row["vgv"] or 0) - sum(row[column] or 0 for column in COST_COLUMNS)
    return {"margem_inicial": round(margin, 2), **row}


def resolve_column_aliases(**fields) -> dict:
    """Replace short English aliases in ``fields`` with the proposal column names."""
    return {_COLUMN_ALIASES.get(name, name): value for name, value in fields.items()}


def make_simple_proposal(id_proposta="a", **fields) -> dict:
    """Build a proposal with round amounts: VGV 100, total cost 80 (construction 50), loan 25."""
    amounts = {
        "vgv": 100.0,
        "loan": 25.0,
        **dict(zip(COST_COLUMNS, (10.0, 50.0, 10.0, 10.0))),
    }
    return proposal(id_proposta, **resolve_column_aliases(**amounts | fields))


def make_change(
    update_id, id_proposta="a", minute=0.0, change_type="upsert", **fields
) -> dict:
    """Build a change record timestamped ``minute`` minutes after ``BASE_TIMESTAMP``."""
    changed_at = BASE_TIMESTAMP + timedelta(minutes=minute)
    header = {"update_id": update_id, "batch_id": 1, "change_type": change_type}
    timestamps = {"changed_at": changed_at, "received_at": changed_at}
    return {**header, **timestamps, **proposal(id_proposta, **fields)}


def series_name(code: int) -> str:
    return SERIES_NAMES.get(code, f"serie_{code}")


def series(code, frequency="monthly", start="01/01/2023", end="31/12/2024") -> dict:
    window = {"start_date": start, "end_date": end, "frequency": frequency}
    return {"code": code, "name": series_name(code), "description": "", **window}


def snapshot(code, stamp, records, **fields) -> list[dict]:
    """Build the rows of one snapshot from (date, value) string pairs."""
    metadata = {
        "series_code": code,
        "series_name": series_name(code),
        "source": "BACEN_SGS",
        "extraction_timestamp": stamp,
        "file_modified_at": datetime.strptime(stamp, "%Y%m%d_%H%M%S"),
        **fields,
    }
    return [{"data": date, "valor": value, **metadata} for date, value in records]


def body(records) -> str:
    return json.dumps([{"data": date, "valor": value} for date, value in records])


def make_response(code, stamp, payload, status=200) -> dict:
    metadata = {"series_code": code, "extraction_timestamp": stamp}
    return {**metadata, "http_status": status, "payload": payload}


def make_arrow_table(table: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schemas.INPUT_TABLES[table]))


def make_df(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from ``rows`` using the input table's declared schema."""
    return spark.createDataFrame(
        make_arrow_table(table, rows), schemas.INPUT_TABLES[table]
    )


def catalog(spark: SparkSession, *series_configs: dict) -> DataFrame:
    return parse_catalog(make_df(spark, "series_config", list(series_configs)))


def write_table(
    folder: Path, table: str, rows: list[dict], file_name: str | None = None
) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    path = folder / f"{file_name or table}.parquet"
    pq.write_table(make_arrow_table(table, rows), path)
    return str(path)
