"""Find similarity edges within groups of candidate documents, using tasks of bounded size.

A shingle unique to one member cannot be in any intersection. This gives each document an upper
bound, its ``reach``, on the size of a shingle set it can match. Documents that cannot match any
set, such as a text that only quotes a common passage, are pruned.

A group that fits in one task is searched directly. A larger group is stratified by size, reach and
membership of its largest component. Two strata are compared only if each is within the other's
reach and they do not both belong to that component. Each pair of their blocks forms a tile.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode

from alicerce.functions.expressions import aliased_columns
from alicerce.llm.arrays import factorize, sizes_to_offsets, ranges
from alicerce.llm.minhash import MinHashScheme
from alicerce.operators.joins import join_groups
from alicerce.sources.scratch import materialize

# A document's weight is its shingle count plus this overhead, which also bounds the rows per block.
_ROW_WEIGHT = 1024
# Sizes within about 10% share a bin; finer bins would replicate each document to more tiles than
# they prune. The low 32 bits of a stratum id are reserved for the block index.
_STRATUM = """shiftleft(bigint(major), 62) | shiftleft(floor(10 * ln(size)), 47)
    | shiftleft(floor(10 * ln(reach)), 32)"""


def find_edges_in_tiles(
    members: DataFrame, profiles: DataFrame, scheme: MinHashScheme, block_weight: int
) -> DataFrame:
    """Return enough edges to merge all components that can be connected within a candidate group.

    ``members`` is a materialized table of ``leader``, ``node``, ``component`` and ``size``.
    ``profiles`` holds each node's ``parity`` and ``shingles``.
    """
    members = members.select("*", *aliased_columns(weight=f"size + {_ROW_WEIGHT}"))
    unresolved_groups = materialize(_find_unresolved_groups(members))
    members = materialize(
        _with_reach(members.join(unresolved_groups, "leader"), profiles, scheme.percent)
        .select(
            "*",
            *aliased_columns(major=f"total > {block_weight} AND component = largest"),
        )
        .select(
            "*", *aliased_columns(stratum=f"if(total > {block_weight}, {_STRATUM}, 0)")
        )
    )
    percent = scheme.percent
    max_distance = scheme.max_distance

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        edges = np.array(
            list(_Tile(tile, percent).links(max_distance)), np.int64
        ).reshape(-1, 2)
        return pa.table(
            [tile["component"].take(endpoints) for endpoints in edges.T],
            ["one", "other"],
        )

    block_columns = aliased_columns(
        block="stratum + pmod(xxhash64(node), blocks)", partner="explode(partners)"
    )
    partners_expr = "flatten(transform(reached, s -> sequence(s.stratum, s.stratum + s.blocks - 1)))"
    return (
        join_groups(members, _pair_strata(members, block_weight), ["leader", "stratum"])
        .select("*", *aliased_columns(partners=partners_expr))
        .select("leader", "node", "component", *block_columns)
        .join(profiles, "node")
        .select(
            "*",
            *aliased_columns(
                low="least(block, partner)", high="greatest(block, partner)"
            ),
        )
        .groupBy("leader", "low", "high")
        .applyInArrow(find_tile_edges, "one BIGINT, other BIGINT")
    )


def _find_unresolved_groups(members: DataFrame) -> DataFrame:
    """Return the ``total`` weight and ``largest`` component of each group with unchecked pairs."""
    return (
        members.groupBy("leader", "component")
        .agg(*aliased_columns(weight="sum(weight)", held="count(*)"))
        .groupBy("leader")
        .agg(
            *aliased_columns(
                total="sum(weight)",
                largest="max(struct(weight, component)).component",
                mixed="count(*) > 1 AND sum(held) > 2",
            )
        )
        .where("mixed")
    )


def _with_reach(members: DataFrame, profiles: DataFrame, percent: int) -> DataFrame:
    """Add the ``reach`` column and drop members that cannot meet the similarity threshold."""
    unshared_counts = (
        profiles.join(members.select("node"), "node", "left_semi")
        .select("node", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(*aliased_columns(node="min(node)", holders="count(*)"))
        .where("holders = 1")
        .groupBy("node")
        .agg(*aliased_columns(unshared="count(*)"))
    )
    reach_expr = (
        f"{100 + percent} * (size - coalesce(unshared, 0)) DIV {percent} - size"
    )
    reach_df = members.join(unshared_counts, "node", "left").select(
        "*", *aliased_columns(reach=reach_expr)
    )
    return reach_df.where(f"100 * reach >= {percent} * size")


def _pair_strata(members: DataFrame, block_weight: int) -> DataFrame:
    """Return each stratum's number of ``blocks`` and the strata to compare it with (``reached``)."""
    aggregates = aliased_columns(
        blocks=f"ceil(sum(weight) / {block_weight})",
        size="min(size)",
        reach="max(reach)",
        sole="if(min(component) = max(component), min(component), NULL)",
    )
    condition = "(sole = s.sole) IS NOT TRUE AND size <= s.reach AND s.size <= reach"
    return (
        members.groupBy("leader", "stratum")
        .agg(*aggregates)
        .groupBy("leader")
        .agg(
            *aliased_columns(
                strata="collect_list(struct(stratum, blocks, size, reach, sole))"
            )
        )
        .selectExpr("*", "inline(strata)")
        .select(
            "leader",
            "stratum",
            "blocks",
            *aliased_columns(reached=f"filter(strata, s -> {condition})"),
        )
        .where("size(reached) > 0")
    )


class _Tile:
    """The documents in one block, or a pair of blocks, of a candidate group."""

    def __init__(self, rows: pa.Table, percent: int):
        self._rows = rows.combine_chunks().to_batches()[0]
        self._percent = percent
        self._components = self._rows["component"].to_numpy().copy()
        self._sizes = self._rows["shingles"].value_lengths().to_numpy().astype(np.int64)
        self._offsets = sizes_to_offsets(self._sizes)
        self._shingles = factorize(self._rows["shingles"].flatten())[0]
        self._held = np.zeros(len(self._shingles), bool)

    def links(self, max_distance: int) -> Iterator[tuple[int, int]]:
        """Yield enough verified row pairs to merge all components connected within this tile."""
        block = self._rows["block"].to_numpy()
        partner = self._rows["partner"].to_numpy()
        parity = (
            self._rows["parity"]
            .flatten()
            .to_numpy()
            .view(np.uint64)
            .reshape(len(block), -1)
        )
        components = self._components
        right_rows = np.flatnonzero(block >= partner)
        for row in np.flatnonzero(block <= partner):
            candidates = (
                right_rows[right_rows > row]
                if block[row] == partner[row]
                else right_rows
            )
            candidates = candidates[components[candidates] != components[row]]
            distances = np.bitwise_count(parity[candidates] ^ parity[row]).sum(axis=1)
            candidates = candidates[
                np.argsort(distances)[: (distances <= max_distance).sum()]
            ]
            # Verify the closest candidates first: one match lets us skip the rest of its component.
            batch_size = 1
            while len(
                candidates := candidates[components[candidates] != components[row]]
            ):
                batch = candidates[:batch_size]
                candidates = candidates[batch_size:]
                batch_size = 16 * batch_size
                for other in batch[self._confirm(row, batch)]:
                    if components[other] != components[row]:
                        components[components == components[other]] = components[row]
                        yield row, other

    def _confirm(self, row: int, candidates: np.ndarray) -> np.ndarray:
        row_shingles = self._shingles[self._offsets[row] : self._offsets[row + 1]]
        sizes = self._sizes[candidates]
        self._held[row_shingles] = True
        is_shared = self._held[self._shingles[ranges(self._offsets[candidates], sizes)]]
        self._held[row_shingles] = False
        intersection_sizes = np.add.reduceat(
            is_shared, sizes_to_offsets(sizes)[:-1], dtype=np.int64
        )
        return 100 * intersection_sizes >= self._percent * (
            len(row_shingles) + sizes - intersection_sizes
        )
