"""Near-duplicate clustering with MinHash LSH, odd sketches and exact Jaccard verification.

Documents that share a band hash are candidates. Candidate pairs are filtered by odd sketch
distance, then verified on their full shingle sets. No step materializes all pairs in a bucket:

1. Documents with identical shingle sets are collapsed to one representative.
2. The smallest node in a bucket is its leader, and buckets with the same leader form a candidate
   group. Each member is compared with the leader, which connects most of a duplicate cluster in
   linear time.
3. Candidate groups that still span multiple components are searched for the remaining edges, in
   ``tiles`` of bounded size.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from alicerce.functions.expressions import aliased_columns
from alicerce.llm.corpus import (
    DOCUMENT_KEY,
    Documents,
    make_block_udf,
    with_struct_fields,
)
from alicerce.llm.minhash import SKETCH_FIELDS, MinHashScheme
from alicerce.llm.tiles import find_edges_in_tiles
from alicerce.operators.components import connected_components
from alicerce.operators.joins import join_groups
from alicerce.sources.scratch import materialize


def mark_near_duplicates(
    docs: DataFrame,
    scheme: MinHashScheme = MinHashScheme(),
    block_shingles: int = 1 << 19,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the connected component's smallest id) and ``kept``.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size
    forms a single shingle; a null or blank text has none and matches nothing. The document with the
    smallest id in each component is kept (nulls last). Rows with the same id and text are treated
    as one document and get the same result. Empty input produces empty output. ``block_shingles``
    limits per-task memory and does not affect the result.
    """
    documents = Documents.of(docs)
    joined_df, match_col = documents.attach(
        materialize(_classify_near_duplicates(documents, scheme, block_shingles))
    )
    return with_struct_fields(
        joined_df, col(match_col).dropFields(*DOCUMENT_KEY), replacing=match_col
    )


def drop_near_duplicates(
    docs: DataFrame,
    scheme: MinHashScheme = MinHashScheme(),
    block_shingles: int = 1 << 19,
) -> DataFrame:
    """Return the rows that :func:`mark_near_duplicates` keeps, with their columns unchanged."""
    documents = Documents.of(docs)
    dropped_df = (
        _classify_near_duplicates(documents, scheme, block_shingles)
        .where("NOT kept")
        .select(*DOCUMENT_KEY)
    )
    joined_df, match_col = documents.attach(materialize(dropped_df))
    return joined_df.where(col(match_col).isNull()).drop(match_col)


def _classify_near_duplicates(
    documents: Documents, scheme: MinHashScheme, block_shingles: int
) -> DataFrame:
    sketch = make_block_udf(scheme.sketch, SKETCH_FIELDS)("text").alias("sketch")
    nodes_df = materialize(
        documents.texts.select(*DOCUMENT_KEY, "doc_id", sketch).select(
            *aliased_columns(node="monotonically_increasing_id()"),
            *DOCUMENT_KEY,
            "doc_id",
            "sketch.*",
        )
    )
    identical_df = _find_identical_shingle_sets(nodes_df)
    candidates_df = _build_candidate_groups(
        nodes_df.join(identical_df, "node", "left_anti")
    )
    profiles_df = _build_shingle_profiles(documents, nodes_df, candidates_df, scheme)
    leader_components_df = connected_components(
        _find_leader_edges(candidates_df, profiles_df, scheme)
    )
    assigned_df = materialize(_resolve_components(candidates_df, leader_components_df))
    merged_components_df = connected_components(
        materialize(
            find_edges_in_tiles(assigned_df, profiles_df, scheme, block_shingles)
        )
    )

    labelled_df = materialize(
        _resolve_components(
            nodes_df, identical_df, leader_components_df, merged_components_df
        ).select(
            "component",
            "n_shingles",
            *aliased_columns(own="struct(doc_order, variant, doc_id)"),
        )
    )
    canonical_df = labelled_df.groupBy("component").agg(
        *aliased_columns(keeper="min(own)", size="count(*)")
    )
    return (
        join_groups(labelled_df, canonical_df.where("size > 1"), ["component"], "left")
        .withColumn("keeper", coalesce("keeper", "own"))
        .select(
            "own.doc_order",
            "own.variant",
            "n_shingles",
            *aliased_columns(component_id="keeper.doc_id", kept="own = keeper"),
        )
    )


def _resolve_components(df: DataFrame, *mappings: DataFrame) -> DataFrame:
    """Add ``component`` by applying materialized old-to-new label mappings to ``node``, in order."""
    df = df.withColumn("component", col("node"))
    for mapping_df in mappings:
        joined_df = df.join(mapping_df.toDF("component", "label"), "component", "left")
        df = joined_df.withColumn("component", coalesce("label", "component")).drop(
            "label"
        )
    return df


def _with_leaders(df: DataFrame, keys: list[str]) -> DataFrame:
    """Drop single-row groups and add each remaining group's smallest node as ``leader``."""
    groups_df = df.groupBy(*keys).agg(
        *aliased_columns(leader="min(node)", held="count(*)")
    )
    return join_groups(df, groups_df.where("held > 1"), keys)


def _find_identical_shingle_sets(nodes_df: DataFrame) -> DataFrame:
    grouped_df = _with_leaders(
        nodes_df.where("n_shingles > 0"), ["digest_low", "digest_high"]
    )
    return materialize(grouped_df.where("node <> leader").select("node", "leader"))


def _build_candidate_groups(nodes_df: DataFrame) -> DataFrame:
    buckets_df = nodes_df.select(
        "node", *aliased_columns(size="n_shingles", bucket="explode(bands)")
    )
    grouped_df = _with_leaders(buckets_df, ["bucket"])
    return materialize(grouped_df.select("node", "leader", "size").distinct())


def _build_shingle_profiles(
    documents: Documents,
    nodes_df: DataFrame,
    candidates_df: DataFrame,
    scheme: MinHashScheme,
) -> DataFrame:
    """Return the odd sketch and full shingle set of each candidate document."""
    candidate_nodes_df = nodes_df.join(
        candidates_df.select("node"), "node", "left_semi"
    )
    texts_df = documents.texts_of(
        materialize(candidate_nodes_df.select(*DOCUMENT_KEY, "node", "parity"))
    )
    shingles = make_block_udf(scheme.shingle_sets, "ARRAY<BIGINT>")("text").alias(
        "shingles"
    )
    return materialize(texts_df.select("node", "parity", shingles))


def _find_leader_edges(
    candidates_df: DataFrame, profiles_df: DataFrame, scheme: MinHashScheme
) -> DataFrame:
    """Return the ``(node, leader)`` pairs that meet the Jaccard threshold.

    Pairs are filtered by odd sketch distance before the node's full shingle set is joined.
    """
    bit_diffs_expr = (
        "zip_with(parity, leader_parity, (own, other) -> bit_count(own ^ other))"
    )
    overlap_expr = "size(array_intersect(shingles, leader_shingles))"
    percent = scheme.percent
    total_size_expr = "(size(shingles) + size(leader_shingles))"
    return materialize(
        candidates_df.where("node <> leader")
        .join(profiles_df.select("node", "parity"), "node")
        .join(profiles_df.toDF("leader", "leader_parity", "leader_shingles"), "leader")
        .where(
            f"aggregate({bit_diffs_expr}, 0, (total, bits) -> total + bits) <= {scheme.max_distance}"
        )
        .join(profiles_df.select("node", "shingles"), "node")
        .where(f"{100 + percent}L * {overlap_expr} >= {percent}L * {total_size_expr}")
        .select("node", "leader")
    )
