"""Declared schemas of the input tables.

Column names and labels are Portuguese because they are shared with the systems that send
proposals and with the dashboard that reads the results.
"""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()


def build_schema(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


PROPOSALS = build_schema(
    id_proposta=STRING,
    data_proposta=TIMESTAMP_NTZ,
    cep=STRING,
    cidade_obra=STRING,
    uf_obra=STRING,
    regiao_incc=STRING,
    padrao_acabamento=STRING,
    cenario_viabilidade=STRING,
    area_construida_m2=DOUBLE,
    qtd_unidades=BIGINT,
    total_pavimentos=BIGINT,
    num_subsolos=BIGINT,
    data_inicio_obra=TIMESTAMP_NTZ,
    data_conclusao_obra=TIMESTAMP_NTZ,
    vgv=DOUBLE,
    custo_terreno=DOUBLE,
    custo_construcao=DOUBLE,
    outras_despesas=DOUBLE,
    imposto_estimado=DOUBLE,
    valor_financiamento_pretendido=DOUBLE,
    margem_inicial=DOUBLE,
)

PROPOSAL_UPDATES = build_schema(
    update_id=BIGINT,
    batch_id=BIGINT,
    change_type=STRING,
    changed_at=TIMESTAMP_NTZ,
    received_at=TIMESTAMP_NTZ,
    **{field.name: field.dataType for field in PROPOSALS},
)

LOAN_OUTCOMES = build_schema(id_proposta=STRING, defaulted=INT)

SERIES_CONFIG = build_schema(
    code=BIGINT,
    name=STRING,
    description=STRING,
    start_date=STRING,
    end_date=STRING,
    frequency=STRING,
)

SERIES_SNAPSHOTS = build_schema(
    data=STRING,
    valor=STRING,
    series_code=BIGINT,
    series_name=STRING,
    source=STRING,
    extraction_timestamp=STRING,
    file_modified_at=TIMESTAMP_NTZ,
)

SERIES_PAYLOADS = build_schema(
    series_code=BIGINT, extraction_timestamp=STRING, http_status=INT, payload=STRING
)

CITIES = build_schema(
    cidade=STRING,
    uf=STRING,
    regiao_incc=STRING,
    cep_start=INT,
    cep_end=INT,
    peso=DOUBLE,
)

FINISH_STANDARDS = build_schema(
    padrao_acabamento=STRING,
    max_floors=INT,
    price_m2_min=INT,
    price_m2_max=INT,
    unit_area_min=INT,
    unit_area_max=INT,
    units_per_floor_min=INT,
    units_per_floor_max=INT,
    basements_min=INT,
    basements_max=INT,
    land_share_min=DOUBLE,
    land_share_max=DOUBLE,
    expense_share_min=DOUBLE,
    expense_share_max=DOUBLE,
    tax_share_min=DOUBLE,
    tax_share_max=DOUBLE,
)

REGIONAL_INCC = build_schema(
    regiao_incc=STRING,
    reference_month=DATE,
    published_on=DATE,
    variation_percent=DOUBLE,
)

UNIT_COSTS = build_schema(
    uf=STRING, padrao_acabamento=STRING, valid_from=DATE, custo_m2=DOUBLE
)

INPUT_TABLES = {
    "proposals": PROPOSALS,
    "proposal_updates": PROPOSAL_UPDATES,
    "loan_outcomes": LOAN_OUTCOMES,
    "series_config": SERIES_CONFIG,
    "series_snapshots": SERIES_SNAPSHOTS,
    "series_payloads": SERIES_PAYLOADS,
    "cities": CITIES,
    "finish_standards": FINISH_STANDARDS,
    "regional_incc": REGIONAL_INCC,
    "unit_costs": UNIT_COSTS,
}
