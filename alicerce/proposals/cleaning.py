"""Clean proposals: correct misspellings, deduplicate and separate out conflicting records."""

from pyspark.sql import DataFrame

from alicerce import schemas
from alicerce.functions.credit import IS_ELIGIBLE, ID
from alicerce.functions.expressions import aliased_columns, quoted, struct_expr
from alicerce.operators.joins import broadcast_if_small
from alicerce.proposals.audits import LABELS, unknown_labels
from alicerce.sources.scratch import materialize


def clean_raw_proposals(
    raw: DataFrame, cities: DataFrame, standards: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the clean proposals and the original eligible rows for ids with conflicting records.

    Unknown labels are corrected to their likely spelling, and eight-digit postcodes are formatted
    as ``NNNNN-NNN``. Ids whose rows are then identical are deduplicated to one row, with
    ``source_rows`` counting the input rows and ``repaired`` flagging whether any were corrected.
    """
    eligible = raw.where(IS_ELIGIBLE).select(*schemas.PROPOSALS.names)
    corrections = unknown_labels(eligible, cities, standards).where(
        "likely_label IS NOT NULL"
    )
    corrections = broadcast_if_small(materialize(corrections))

    digits = "regexp_replace(cep, '[^0-9]+', '')"
    repair_exprs = {name: name for name in eligible.columns}
    repair_exprs["cep"] = (
        f"if(length({digits}) = 8, overlay({digits} PLACING '-' FROM 6 FOR 0), cep)"
    )
    joined = eligible
    for label in LABELS:
        label_corrections = corrections.where(f"field = {quoted(label)}").select(
            "label", "likely_label"
        )
        joined = joined.join(
            label_corrections.toDF(label, f"likely_{label}"), label, "left"
        )
        repair_exprs[label] = f"coalesce(likely_{label}, {label})"

    proposals_by_id = materialize(
        joined.select(
            ID,
            *aliased_columns(
                before=f"struct({', '.join(repair_exprs)})",
                after=struct_expr(**repair_exprs),
            ),
        )
        .groupBy(ID)
        .agg(
            *aliased_columns(
                proposal="if(min(after) = max(after), min(after), NULL)",
                source_rows="count(*)",
                repaired="bool_or(before <> after)",
            )
        )
    )
    deduplicated = proposals_by_id.where("proposal IS NOT NULL").select(
        "proposal.*", "source_rows", "repaired"
    )
    conflicting_ids = broadcast_if_small(
        proposals_by_id.where("proposal IS NULL").select(ID)
    )
    return deduplicated, eligible.join(conflicting_ids, ID, "left_semi")
