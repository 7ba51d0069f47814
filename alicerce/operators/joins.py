"""Helpers for joining aggregates back to their large source tables."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from alicerce.functions.expressions import aliased_columns, unique_column_name
from alicerce.sources.scratch import materialize

# A prime just below 2^26, which limits a key bitmap to 2^20 rows of two longs each.
_BITMAP_BITS = 67_108_859


def _parse_size_bytes(size: str) -> float:
    """Parse a Spark size string, such as ``256k``, ``10485760b`` or ``1.5 MiB``, into bytes."""
    number, unit = re.match(
        r"(-?[\d.]+(?:e\+\d+)?) ?([kmgtpe]?)", size.strip().lower()
    ).groups()
    return float(number) * 1024 ** " kmgtpe".index(unit)


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows``, which is the file size for a plain scan."""
    (plan,) = rows.sparkSession.sql("EXPLAIN COST TABLE {rows}", rows=rows).first()
    return int(_parse_size_bytes(plan.partition("Statistics(sizeInBytes=")[2]))


def get_scan_size_bytes(rows: DataFrame) -> int:
    """Return the size of the input files if ``rows`` is a plain full scan, otherwise 0."""
    if not rows.inputFiles():
        return 0
    (plan,) = rows.sparkSession.sql("EXPLAIN COST TABLE {rows}", rows=rows).first()
    nodes, sizes = zip(
        *re.findall(r"^\W*(\w+).*Statistics\(sizeInBytes=(.*)", plan, re.MULTILINE)
    )
    if set(nodes) - {"Project", "Relation"}:
        return 0
    projected_bytes = _parse_size_bytes(sizes[0])
    scanned_bytes = _parse_size_bytes(sizes[-1])
    return int(scanned_bytes) if projected_bytes >= scanned_bytes else 0


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = _parse_size_bytes(
        rows.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    )
    return threshold >= 0 and estimate_size_bytes(rows) <= threshold


def prepare_join_side(rows: DataFrame) -> tuple[DataFrame, bool]:
    """Return a join input, materialized if needed, and whether it is small enough to broadcast.

    Spark estimates an aggregate to be about as large as its input, and would shuffle the entire
    other side before learning the actual size. Inputs with a large estimate are therefore
    materialized and measured. If they really are large, materializing also lets adaptive query
    execution (AQE) split skewed join keys, which it does not do when a join reads directly from an
    aggregate.
    """
    if fits_broadcast(rows):
        return rows, True
    materialized_df = materialize(rows)
    return materialized_df, fits_broadcast(materialized_df)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Prepare a join input, adding a broadcast hint if it is small enough to avoid a shuffle."""
    rows, can_broadcast = prepare_join_side(rows)
    return broadcast(rows) if can_broadcast else rows


def join_groups(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, as in ``groupBy``, keeping the left key columns.

    Downstream operators cannot reuse this join's output partitioning, so AQE remains free to split
    skewed keys. Prefer it when an aggregation or a regular join on the same keys follows.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    joined_df = left.join(right.withColumnsRenamed(aliases), F.expr(condition), how)
    return joined_df.drop(*aliases.values())


def split_by_bitmap(
    rows: DataFrame, key_expr: str, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose integer ``key_expr`` may be in ``keys_df`` and the rest.

    The single column of ``keys_df`` is encoded as a fixed-size bitmap and broadcast, so ``rows`` is
    not shuffled. As with a Bloom filter, bit collisions can cause false positives, but there are no
    false negatives.
    """
    word_col = unique_column_name(rows, "_word")
    bits_col = unique_column_name(rows, "_bits")

    def get_word_and_mask(expr: str) -> tuple[str, str]:
        bit_index = f"pmod({expr}, {_BITMAP_BITS})"
        return f"({bit_index} DIV 64)", f"shiftleft(1L, CAST({bit_index} % 64 AS INT))"

    (build_word, build_mask), (probe_word, probe_mask) = get_word_and_mask(
        "key"
    ), get_word_and_mask(key_expr)
    keys_by_word = keys_df.toDF("key").groupBy(
        *aliased_columns(**{word_col: build_word})
    )
    bitmap_df = keys_by_word.agg(
        *aliased_columns(**{bits_col: f"bit_or({build_mask})"})
    )
    joined_df = rows.join(
        broadcast(bitmap_df), F.expr(f"{probe_word} = {word_col}"), "left"
    )
    may_match = F.expr(f"coalesce({bits_col}, 0) & {probe_mask} <> 0")
    return joined_df.where(may_match).drop(word_col, bits_col), joined_df.where(
        ~may_match
    ).drop(word_col, bits_col)
