"""Process raw proposals: cast columns, filter by eligibility and compute the five KPIs.

All transformations are narrow and run in one stage, and the eligibility filter is pushed down to
the Parquet scan.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from alicerce.functions.credit import IS_ELIGIBLE, ID, KPIS

# Schema of the processed table in column order, excluding the appended KPIs.
COLUMN_TYPES = {
    "id_proposta": "STRING",
    "cep": "STRING",
    "cidade_obra": "STRING",
    "uf_obra": "STRING",
    "regiao_incc": "STRING",
    "padrao_acabamento": "STRING",
    "cenario_viabilidade": "STRING",
    "area_construida_m2": "DOUBLE",
    "qtd_unidades": "INT",
    "total_pavimentos": "INT",
    "num_subsolos": "INT",
    "data_proposta": "DATE",
    "data_inicio_obra": "DATE",
    "data_conclusao_obra": "DATE",
    "vgv": "DOUBLE",
    "custo_terreno": "DOUBLE",
    "custo_construcao": "DOUBLE",
    "outras_despesas": "DOUBLE",
    "imposto_estimado": "DOUBLE",
    "valor_financiamento_pretendido": "DOUBLE",
    "margem_inicial": "DOUBLE",
}


def cast_proposals(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the ``keep`` columns, then the 21 proposal columns cast to the processed schema."""
    cast_exprs = [
        f"CAST({name} AS {data_type}) AS {name}"
        for name, data_type in COLUMN_TYPES.items()
    ]
    return raw.selectExpr(*keep, *cast_exprs)


def with_kpis(proposals: DataFrame) -> DataFrame:
    """Add total cost, duration, margin, coverage and loan-to-cost."""
    return proposals.selectExpr(
        "*", *(f"{formula} AS {name}" for name, formula in KPIS.items())
    )


def process_raw_proposals(raw: DataFrame) -> DataFrame:
    """Cast proposals, keep the eligible ones and add KPIs. Duplicate rows and ids are retained."""
    return with_kpis(cast_proposals(raw).where(IS_ELIGIBLE))


def get_rejected_proposals(raw: DataFrame) -> DataFrame:
    """Return the rows rejected by :func:`process_raw_proposals`, with a flag for each reason."""
    return (
        cast_proposals(raw)
        .selectExpr(
            ID,
            "data_proposta",
            "vgv",
            "custo_construcao",
            f"{ID} IS NULL AS missing_id",
            "vgv IS NULL OR vgv <= 0 AS bad_vgv",
            "custo_construcao IS NULL OR custo_construcao <= 0 AS bad_construction_cost",
        )
        .where("missing_id OR bad_vgv OR bad_construction_cost")
    )
