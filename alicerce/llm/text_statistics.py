"""Language-agnostic statistics per text: character classes, word shapes, repetition and lines."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from alicerce.llm.arrays import (
    Block,
    byte_class,
    sizes_to_parent_indices,
    run_start_mask,
)
from alicerce.llm.corpus import make_block_udf

_SENTENCE_MARKS = ".,;:?'\"()-"
_SYMBOLS = "".join(char for char in string.punctuation if char not in _SENTENCE_MARKS)
_BYTE_RATIO_CLASSES = {
    "capital_share": byte_class(string.ascii_uppercase),
    "digit_share": byte_class(string.digits),
    "punctuation_share": byte_class(_SENTENCE_MARKS),
    "symbol_share": byte_class(_SYMBOLS),
}
_LETTER = byte_class(string.ascii_letters, beyond_ascii=True)
_SENTENCE_END = byte_class('.?!"')

STATISTICS = (
    *_BYTE_RATIO_CLASSES,
    "words",
    "mean_word_bytes",
    "short_word_share",
    "long_word_share",
    "non_letter_word_share",
    "stutter_share",
    "repeated_word_share",
    "repeated_trigram_share",
    "mean_line_bytes",
    "finished_line_share",
    "repeated_line_share",
)


def text_statistics(text: Column) -> Column:
    """Return a struct column of :data:`STATISTICS`. All fields are 0 for a null or empty text."""
    return make_block_udf(measure, ", ".join(f"{name} DOUBLE" for name in STATISTICS))(
        text
    )


def measure(texts: pa.Array) -> pa.StructArray:
    """Compute :data:`STATISTICS` for each text in a block."""
    block = Block.of(texts)
    stats = _byte_statistics(block) | _word_statistics(block) | _line_statistics(block)
    return pa.StructArray.from_arrays([stats[name] for name in STATISTICS], STATISTICS)


def _byte_statistics(block: Block) -> dict[str, np.ndarray]:
    def compute_ratio(class_mask: np.ndarray) -> np.ndarray:
        cumulative_counts = np.searchsorted(
            np.flatnonzero(class_mask.take(block.data)), block.offsets
        )
        return np.diff(cumulative_counts) / np.maximum(block.sizes, 1)

    return {
        name: compute_ratio(class_mask)
        for name, class_mask in _BYTE_RATIO_CLASSES.items()
    }


def _word_statistics(block: Block) -> dict[str, np.ndarray]:
    words = block.spaced_words()
    sizes = words.ends - words.starts
    counts = words.counts
    repeats_previous = ~run_start_mask(words.hashes) & ~run_start_mask(
        sizes_to_parent_indices(counts)
    )
    return {
        "words": counts.astype(float),
        "mean_word_bytes": _mean_per_text(sizes, counts),
        "short_word_share": _mean_per_text(sizes <= 3, counts),
        "long_word_share": _mean_per_text(sizes > 20, counts),
        "non_letter_word_share": _mean_per_text(
            ~_LETTER[block.data[words.starts]], counts
        ),
        "stutter_share": _mean_per_text(repeats_previous, counts),
        "repeated_word_share": _duplicate_ratio(words.hashes, counts),
        "repeated_trigram_share": _duplicate_ratio(*words.sequences(3)),
    }


def _line_statistics(block: Block) -> dict[str, np.ndarray]:
    lines = block.runs((block.data != ord("\n")) & (block.data != ord("\r")))
    return {
        "mean_line_bytes": _mean_per_text(lines.ends - lines.starts, lines.counts),
        "finished_line_share": _mean_per_text(
            _SENTENCE_END[block.data[lines.ends - 1]], lines.counts
        ),
        "repeated_line_share": _duplicate_ratio(lines.hashes, lines.counts),
    }


def _mean_per_text(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.bincount(
        sizes_to_parent_indices(counts), values, len(counts)
    ) / np.maximum(counts, 1)


def _duplicate_ratio(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the fraction of each text's hashes that duplicate an earlier hash in the same text."""
    sorted_keys = np.sort(
        sizes_to_parent_indices(counts).view(np.uint64) << 44 | hashes >> 20
    )
    return _mean_per_text(~run_start_mask(sorted_keys), counts)
