"""Names of the warehouse tables that the batch jobs write."""

# Landing zone.
RESPONSE_ARCHIVE = "series_response_archive"
LANDED_SNAPSHOTS = "series_snapshots"
LANDED_FETCHES = "series_fetches"

# Rate pipeline.
RAW_SERIES = "raw_bacen_series"
PROCESSED_SERIES = "processed_bacen_series"
MACRO_INDICATORS = "analytics_macro_indicators"

# Proposal pipeline. The dashboard depends on these five table names.
PROCESSED_PROPOSALS = "processed_empreendimentos"
PORTFOLIO_BY_SCENARIO = "analytics_carteira_cenario"
PORTFOLIO_BY_REGION = "analytics_carteira_regiao"
PORTFOLIO_BY_STANDARD = "analytics_carteira_padrao"
PIPELINE_BY_MONTH = "analytics_pipeline_mensal"
PORTFOLIO_TABLES = (
    PORTFOLIO_BY_SCENARIO,
    PORTFOLIO_BY_REGION,
    PORTFOLIO_BY_STANDARD,
    PIPELINE_BY_MONTH,
)
SERVING_TABLES = (PROCESSED_PROPOSALS, *PORTFOLIO_TABLES)

# Per-scenario KPIs reported by the processing job.
KPI_SUMMARY = "scenario_kpi_summary"

# Cleaned, deduplicated proposals, and the rows for ids with conflicting records.
CLEAN_PROPOSALS = "clean_proposals"
DISPUTED_PROPOSALS = "disputed_proposals"

# Table versions at the start of the latest full build.
BUILD_START = "build_start"

# Data quality findings.
CATALOG_VIOLATIONS = "catalog_violations"
FAILED_RESPONSES = "failed_responses"
MISSING_SERIES = "missing_series"
UNANSWERED_SERIES = "unanswered_series"
UNREADABLE_OBSERVATIONS = "unreadable_observations"
QUARANTINED_OBSERVATIONS = "quarantined_observations"
RATE_CHECKS = "rate_quality_report"
