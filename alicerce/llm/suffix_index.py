"""An incremental index of sparse suffix arrays, organised in LSM-style levels.

A level is a table of anchored suffixes, bucketed and sorted by their leading bytes. Each new batch
is written as a new level and joined against every existing one. All levels use the same bucketing,
so this is a sort-merge join without a shuffle. Levels of similar size are merged, as in Bentley and
Saxe's logarithmic method, which keeps the level count low and rewrites each suffix only a
logarithmic number of times.

Prefixes are deduplicated within a level, which avoids bucket skew and limits each join to one pair
per prefix. Every occurrence of a duplicated prefix is written to the match list.
"""

import json
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, struct

from alicerce.functions.expressions import aliased_columns, quoted
from alicerce.llm.anchors import AnchorScheme, extract_substrings
from alicerce.llm.arrays import Block, iter_block_slices, factorize, merge_ranges
from alicerce.llm.corpus import DOCUMENT_KEY, TEXT_BYTES, settings
from alicerce.sources.files import Location
from alicerce.sources.scratch import create_scratch_folder

# A location in a document: the ``size`` windows starting at bytes ``start``, ``start + 1``, ...
LOCATION_COLUMNS = [*DOCUMENT_KEY, "start", "size"]
LOCATION_FIELDS = "doc_order BIGINT, variant BIGINT, start INT, size INT"

LEVEL_SETTINGS = {
    # Lets joins reuse the sort order within buckets instead of sorting again.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    # Every result is written to a table, so its shuffle files can be deleted immediately.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}
_LEVEL_SIZE_RATIO = 1.5
_COMBINE_BYTES = 16 << 20


@dataclass(frozen=True)
class Level:
    """A stored suffix array, registered in the session catalog as ``table``.

    Rows that are not ``indexed`` are stored only to report a match.
    """

    spark: SparkSession
    table: str
    suffixes: int

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)

    def entries(self, alias: str) -> DataFrame:
        """Return each indexed ``prefix`` with its location in a struct column named ``alias``."""
        return (
            self.rows()
            .where("indexed")
            .select("prefix", struct(*LOCATION_COLUMNS).alias(alias))
        )

    def scan_with(self, older: "Level", how: str) -> DataFrame:
        return (
            self.entries("newer")
            .hint("merge")
            .join(older.entries("older"), "prefix", how)
        )


class SuffixIndex:
    """Finds windows that share an anchored prefix, across all batches added so far.

    The matches include every duplicated window. ``buckets`` defaults to the session's number of
    shuffle partitions. If ``folder`` is set, the index persists across applications: a batch is
    committed once its manifest is written, and a later run resumes from the latest manifest, using
    its scheme and bucket count. Otherwise the levels are temporary and :meth:`close` deletes them.
    """

    def __init__(
        self,
        spark: SparkSession,
        scheme: AnchorScheme = AnchorScheme(),
        buckets: int | None = None,
        folder: str | None = None,
    ):
        self.scheme = scheme
        self.levels: list[Level] = []
        self._spark = spark
        self._lasting = folder is not None
        self._folder = Location(
            spark, folder or create_scratch_folder(spark, "suffix-index")
        ).absolute()
        self._buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._match_lists: list[str] = []
        self._written: set[str] = set()
        if manifest_path := Location(
            spark, f"{self._folder}/manifest-*.json"
        ).last_match():
            self._resume(json.loads(Location(spark, manifest_path).read_text()))

    def add(self, texts: DataFrame) -> DataFrame:
        """Index new rows of ``Documents.texts`` and return the new and old locations they match."""
        match_list = f"matches_{uuid.uuid4().hex}"
        with settings(self._spark, LEVEL_SETTINGS):
            self._merge_equal_levels()
            level = self._write_level(self._suffix_array(texts))
            match_dfs = [level.rows().where("matched").select(*LOCATION_COLUMNS)] + [
                level.scan_with(older, "inner").selectExpr(
                    "inline(array(newer, older))"
                )
                for older in self.levels
            ]
            reduce(DataFrame.unionByName, match_dfs).write.parquet(
                f"{self._folder}/{match_list}"
            )
        self.levels.append(level)
        self._match_lists.append(match_list)
        self._write_manifest()
        return self._read_matches([match_list])

    def matches(self) -> DataFrame:
        """Return the matched locations from all batches, which may overlap or contain duplicates."""
        return self._read_matches(self._match_lists)

    def close(self) -> None:
        """Drop the level tables from the session catalog. :meth:`matches` remains usable."""
        while self.levels:
            self._release(self.levels.pop(), is_needed=self._lasting)

    def _merge_equal_levels(self) -> None:
        """Merge levels of similar size. Deferred to the next batch, as only later scans benefit."""
        levels = self.levels
        while (
            len(levels) > 1
            and levels[-2].suffixes <= _LEVEL_SIZE_RATIO * levels[-1].suffixes
        ):
            older, newer = levels[-2:]
            joined_df = newer.scan_with(older, "full").withColumn(
                "place", coalesce("older", "newer")
            )
            merged_df = joined_df.select(
                "prefix", "place.*", *aliased_columns(indexed="true")
            )
            levels[-2:] = [self._write_level(merged_df)]
            self._write_manifest()
            for level in older, newer:
                self._release(level, is_needed=False)

    def _write_level(self, df: DataFrame) -> Level:
        table = f"suffix_level_{uuid.uuid4().hex}"
        observation = Observation()
        writer = df.observe(
            observation, *aliased_columns(suffixes="count_if(indexed)")
        ).write
        writer = writer.bucketBy(self._buckets, "prefix").sortBy("prefix")
        writer.saveAsTable(table, "parquet", path=f"{self._folder}/{table}")
        self._written.add(table)
        return Level(self._spark, table, observation.get["suffixes"])

    def _release(self, level: Level, is_needed: bool) -> None:
        """Drop a level's table. Files from earlier runs are kept even if no manifest lists them."""
        self._spark.sql(f"DROP TABLE {level.table}")
        if level.table in self._written and not is_needed:
            Location(self._spark, f"{self._folder}/{level.table}").remove()

    def _read_matches(self, match_lists: list[str]) -> DataFrame:
        paths = [f"{self._folder}/{name}" for name in match_lists]
        return self._spark.read.schema(LOCATION_FIELDS).parquet(*paths)

    def _write_manifest(self) -> None:
        manifest = {
            "scheme": asdict(self.scheme),
            "buckets": self._buckets,
            "levels": {level.table: level.suffixes for level in self.levels},
            "match_lists": self._match_lists,
        }
        num_batches = len(self._match_lists)
        filename = (
            f"manifest-{num_batches:08d}-{num_batches - len(self.levels):08d}.json"
        )
        Location(self._spark, f"{self._folder}/{filename}").create_whole(
            json.dumps(manifest)
        )

    def _resume(self, manifest: dict) -> None:
        self.scheme, self._buckets = (
            AnchorScheme(**manifest["scheme"]),
            manifest["buckets"],
        )
        self._match_lists = manifest["match_lists"]
        for table, num_suffixes in manifest["levels"].items():
            self._spark.sql(f"""
                CREATE TABLE IF NOT EXISTS {table} (prefix BINARY, {LOCATION_FIELDS}, indexed BOOLEAN)
                USING parquet CLUSTERED BY (prefix) SORTED BY (prefix) INTO {self._buckets} BUCKETS
                LOCATION {quoted(f"{self._folder}/{table}")}""")
            self.levels.append(Level(self._spark, table, num_suffixes))

    def _suffix_array(self, texts: DataFrame) -> DataFrame:
        # Salt null prefixes to avoid skew. The salt differs in length from any real prefix.
        salt_length = self.scheme.prefix_bytes + 1
        salt = f"rpad(unhex(hex(hash({', '.join(LOCATION_COLUMNS)}))), {salt_length}, X'00')"
        window = "OVER (PARTITION BY prefix ORDER BY prefix)"
        return (
            texts.select(*DOCUMENT_KEY, *aliased_columns(text=TEXT_BYTES))
            .mapInArrow(
                partial(_extract_suffixes, self.scheme),
                f"{LOCATION_FIELDS}, prefix BINARY",
            )
            .select(
                *LOCATION_COLUMNS,
                *aliased_columns(
                    real="prefix IS NOT NULL", prefix=f"coalesce(prefix, {salt})"
                ),
            )
            .repartition(self._buckets, "prefix")
            .select(
                "prefix",
                *LOCATION_COLUMNS,
                *aliased_columns(
                    indexed=f"real AND lag(real) {window} IS NULL",
                    matched=f"coalesce(lag(true) {window}, lead(true) {window}, NOT real)",
                ),
            )
        )


def _extract_suffixes(
    scheme: AnchorScheme, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each block of texts, yield one suffix per distinct prefix, then the block's own matches."""
    for batch in batches:
        for block_slice in iter_block_slices(batch["text"], _COMBINE_BYTES):
            texts = batch[block_slice]
            block = Block.of(texts["text"])
            anchors = scheme.anchors(texts["text"])
            prefixes = extract_substrings(block, anchors.positions, scheme.prefix_bytes)
            codes, is_first = factorize(prefixes)
            distinct = places(
                texts, block, anchors.starts[is_first], anchors.sizes[is_first]
            )
            yield pa.record_batch(
                {**distinct, "prefix": prefixes.filter(is_first).cast(pa.binary())}
            )

            is_duplicate = np.bincount(codes)[codes] > 1
            starts = anchors.starts[is_duplicate]
            starts, ends = merge_ranges(starts, starts + anchors.sizes[is_duplicate])
            matched = places(texts, block, starts, ends - starts)
            yield pa.record_batch(
                {**matched, "prefix": pa.nulls(len(starts), pa.binary())}
            )


def places(
    texts: pa.RecordBatch, block: Block, starts: np.ndarray, sizes: np.ndarray
) -> dict[str, pa.Array]:
    """Convert block-relative spans to document-relative :data:`LOCATION_COLUMNS`."""
    row_indices = block.texts_at(starts)
    spans = {"start": starts - block.offsets[row_indices], "size": sizes}
    keys = {column: texts[column].take(row_indices) for column in DOCUMENT_KEY}
    return keys | {name: pa.array(values, pa.int32()) for name, values in spans.items()}
