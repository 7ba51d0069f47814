"""Allow and block rules for URLs, looked up in a memory-mapped array of sorted digests.

Spark sorts the rules by their 64-bit xxhash and writes them as flat files. Each executor fetches
the files once and its Python workers memory-map them, so they share one copy and read only the
memory pages they access. Input rows are never shuffled: each generates a few candidate rules, a
vectorised binary search finds their digests, and comparing the strings rules out hash collisions.
"""

import math
import os
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    expr,
    lit,
    regexp_extract,
    transform,
    translate,
    xxhash64,
)

from alicerce.errors import DataQualityError
from alicerce.functions.expressions import aliased_columns, unique_column_name
from alicerce.llm.arrays import Block, ranges
from alicerce.sources.files import Location
from alicerce.sources.scratch import materialize_with_metrics, create_scratch_folder

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_BYTES_PER_RULE = 17


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: Column) -> Column:
    """Extract the host: the text after the first ``://``, up to ``/``, ``?`` or ``#``.

    ASCII letters are lowercased. Returns an empty string if there is no host.
    """
    return _lower_ascii(regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 1))


def url_path(url: Column) -> Column:
    """Extract the path after the host, up to ``?`` or ``#``. Empty if there is no host."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 2)


def _digest(rule: Column) -> Column:
    return xxhash64(rule)


@dataclass(frozen=True)
class UrlRules:
    """A rule index that the executors of one Spark application can memory-map.

    ``shapes`` holds the distinct (host label count, path length) pairs found in the rules.
    """

    files: Sequence[str]
    shapes: Sequence[tuple[int, int]]

    @classmethod
    def build(
        cls, rules: DataFrame, file_bytes: int = 64 << 20, max_bytes: int = 16 << 30
    ) -> "UrlRules":
        """Build an index from rows of ``host``, ``path`` and ``verdict`` (``allow`` or ``block``).

        A null or empty path matches every path, and a missing leading slash is added. Rows without
        a host or a valid verdict are ignored. If a rule has both verdicts, ``block`` takes
        precedence. The index is copied to every executor's disk, so exceeding ``max_bytes`` raises
        :class:`DataQualityError`.
        """
        spark = rules.sparkSession
        entries, metrics = materialize_with_metrics(
            rules.where(
                "host <> '' AND NOT contains(host, '/') AND verdict IN ('allow', 'block')"
            )
            .groupBy(
                _lower_ascii(col("host")).alias("host"),
                *aliased_columns(
                    path="regexp_replace(coalesce(path, ''), '^(?=[^/])', '/')"
                ),
            )
            .agg(*aliased_columns(blocks="bool_or(verdict = 'block')")),
            size=f"coalesce(sum(octet_length(host || path) + {_BYTES_PER_RULE}), 0)",
            shapes="collect_set(array(size(split(host, '[.]')), length(path)))",
        )
        if metrics["size"] > max_bytes:
            raise DataQualityError(
                f"the URL rules take {metrics['size']} bytes, over {max_bytes}"
            )

        folder = create_scratch_folder(spark, "url-rules")
        (
            entries.select(*aliased_columns(rule="host || path"), "blocks")
            .withColumn("digest", _digest(col("rule")))
            .repartitionByRange(
                max(1, math.ceil(metrics["size"] / file_bytes)), "digest"
            )
            .sortWithinPartitions("digest")
            .mapInArrow(_DigestFile.encode, "content BINARY")
            # The text writer writes a string's bytes unchanged.
            .select(col("content").cast("string"))
            .write.mode("append")
            .text(folder, compression="none")
        )
        paths = Location(spark, f"{folder}/part-*").matches()
        for path in paths:
            spark.sparkContext.addFile(path)
        return cls(
            [path.rpartition("/")[2] for path in paths], sorted(metrics["shapes"])
        )

    def _candidates(self) -> Column:
        """Return the candidate rule strings for ``host`` and ``path``, most specific first."""
        shapes_sql = ", ".join(
            f"array({num_labels}, {path_length})"
            for num_labels, path_length in self.shapes
        )
        return expr(f"""transform(
            sort_array(transform(
                filter(CAST(array({shapes_sql}) AS ARRAY<ARRAY<INT>>), s -> s[1] <= length(path)),
                s -> named_struct(
                    'size', length(substring_index(host, '.', -s[0])) + s[1],
                    'short_path', -s[1],
                    'rule', substring_index(host, '.', -s[0]) || left(path, s[1]))
            ), false),
            candidate -> candidate.rule)""")


def filter_urls(pages: DataFrame, rules: UrlRules, default: str = "allow") -> DataFrame:
    """Add the ``host``, ``path``, best matching ``rule`` and ``verdict`` for each row's ``url``.

    A rule matches its host and all subdomains when its path is a prefix of the URL path. The longest
    rule takes precedence, with ties broken by the longer host. If no rule matches, ``rule`` is null
    and the verdict is ``default``. This includes null URLs and URLs without ``://``, whose host and
    path are empty. Rows are evaluated independently, regardless of length or duplicates, and empty
    input gives empty output.
    """
    files = rules.files

    @arrow_udf("rule STRING, verdict STRING")
    def find_best_rule(candidates: pa.Array, digests: pa.Array) -> pa.Array:
        strings = candidates.flatten()
        keys = digests.flatten().to_numpy()
        verdict_codes = np.full(len(keys) + 1, -1, np.int8)
        for path in filter(os.path.getsize, map(SparkFiles.get, files)):
            indices, verdicts = _DigestFile(path).probe(keys, strings)
            verdict_codes[indices] = verdicts
        matches = np.flatnonzero(verdict_codes >= 0)
        best_match = np.full(len(candidates), len(keys))
        np.minimum.at(
            best_match, pc.list_parent_indices(candidates).to_numpy()[matches], matches
        )
        is_unmatched = best_match == len(keys)
        verdict = np.where(
            is_unmatched,
            default,
            np.where(verdict_codes[best_match] == 1, "block", "allow"),
        )
        rule = strings.take(pa.array(best_match, mask=is_unmatched))
        return pa.StructArray.from_arrays(
            [rule, pa.array(verdict)], ["rule", "verdict"]
        )

    parsed_df = pages.withColumns(
        {"host": url_host(col("url")), "path": url_path(col("url"))}
    )
    temp_column = unique_column_name(parsed_df, "_lookup")
    return (
        parsed_df.withColumn(temp_column, rules._candidates())
        .withColumn(
            temp_column,
            find_best_rule(
                temp_column, transform(temp_column, lambda rule: _digest(rule))
            ),
        )
        .withColumns(
            {"rule": col(temp_column).rule, "verdict": col(temp_column).verdict}
        )
        .drop(temp_column)
    )


class _DigestFile:
    """A memory-mapped index file: rule count, sorted digests, string offsets, verdicts, strings."""

    def __init__(self, path: str):
        data = np.memmap(path, np.uint8, "r")
        num_rules = int(data[:8].view("<i8")[0])
        digests, offsets, self.blocks, strings = np.split(
            data[8:], np.cumsum([8 * num_rules, 8 * num_rules + 8, num_rules])
        )
        self.digests = digests.view("<i8")
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(strings)]
        self.rules = pa.Array.from_buffers(pa.large_string(), num_rules, buffers)

    @staticmethod
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Serialize one partition of rules, already sorted by digest, as the content of one file."""
        if batches := list(batches):
            rows = pa.concat_batches(batches)
            rules = Block.of(rows["rule"])
            header = np.concatenate(
                [[len(rows)], rows["digest"].to_numpy(), rules.offsets]
            )
            parts = (
                header.astype("<i8"),
                rows["blocks"].to_numpy(zero_copy_only=False),
                rules.data,
            )
            yield pa.record_batch(
                {"content": [b"".join(part.tobytes() for part in parts)]}
            )

    def probe(
        self, digests: np.ndarray, strings: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the strings found in this file, and whether each is a block rule."""
        query_indices = np.flatnonzero(
            (self.digests[0] <= digests) & (digests <= self.digests[-1])
        )
        starts = np.searchsorted(self.digests, digests[query_indices], "left")
        counts = np.searchsorted(self.digests, digests[query_indices], "right") - starts
        query_indices = np.repeat(query_indices, counts)
        rule_indices = ranges(starts, counts)
        is_match = pc.equal(
            strings.take(query_indices), self.rules.take(rule_indices)
        ).to_numpy(zero_copy_only=False)
        return query_indices[is_match], self.blocks[rule_indices[is_match]]
