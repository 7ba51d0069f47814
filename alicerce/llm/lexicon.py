"""Word and character n-gram features for a text classifier.

Each word is represented both as a token and as a bag of character n-grams, so the model can
generalise to unseen forms of a known stem. A lexicon lists the words and n-grams with embeddings.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from alicerce.llm.arrays import (
    Block,
    iter_block_slices,
    factorize,
    sizes_to_offsets,
    sizes_to_parent_indices,
    lookup_indices,
    ranges,
    run_start_mask,
)

_GRAM_BYTES = (4, 6, 8)
_MAX_COMMON_FEATURES = 256
_MAX_DISCRIMINATIVE_FEATURES = 8192


@dataclass(frozen=True)
class WordTable:
    """Tokenized texts, stored as a flat array of word ids.

    ``tokens`` indexes the distinct words in ``spellings``, and text ``i`` has ``counts[i]`` tokens.
    Words are lowercased and wrapped in spaces. Id 0 is the empty word, used as padding.
    """

    tokens: np.ndarray
    counts: np.ndarray
    spellings: Block

    @classmethod
    def of(cls, texts: pa.Array) -> "WordTable":
        tokens = [np.empty(0, np.int32)]
        counts = [np.empty(0, int)]
        vocab_chunks = [pa.array([b"  "])]
        for block_slice in iter_block_slices(texts):
            block = Block.of(pc.utf8_lower(texts[block_slice]))
            words = block.plain_words()
            codes, unique_idx = factorize(words.hashes)
            tokens.append(codes + sum(map(len, vocab_chunks)))
            counts.append(words.counts)
            unique_words = block.excerpts(
                words.starts[unique_idx], (words.ends - words.starts)[unique_idx]
            ).to_arrow()
            vocab_chunks.append(
                pc.binary_join_element_wise(b"", unique_words, b"", b" ")
            )
        encoded = pa.concat_arrays(vocab_chunks).dictionary_encode()
        token_ids = encoded.indices.to_numpy()[np.concatenate(tokens)]
        return cls(token_ids, np.concatenate(counts), Block.of(encoded.dictionary))

    def word_codes(self) -> np.ndarray:
        return self.spellings.hashes(
            self.spellings.offsets[:-1], self.spellings.offsets[1:]
        )

    def gram_codes(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n-gram length, yield the n-grams packed as integers and their count per word."""
        byte_windows = self.spellings.windows("<u8")
        for length in _GRAM_BYTES:
            counts = np.maximum(self.spellings.sizes - length + 1, 0)
            codes = byte_windows[ranges(self.spellings.offsets[:-1], counts)]
            yield codes & np.uint64((1 << 8 * length) - 1), counts

    def windows(self, width: int, stride: int) -> tuple[np.ndarray, np.ndarray]:
        """Return sliding token windows, one per column, and the window count for each text.

        The last window is aligned with the end of its text. A text shorter than ``width``,
        including an empty one, gets a single padded window.
        """
        max_starts = np.maximum(self.counts - width, 0)
        window_counts = -(-max_starts // stride) + 1
        text_idx = sizes_to_parent_indices(window_counts)
        relative_starts = np.minimum(
            ranges(0, window_counts) * stride, max_starts[text_idx]
        )
        starts = sizes_to_offsets(self.counts)[text_idx] + relative_starts
        padded = np.append(self.tokens, np.zeros(width, np.int32))
        lengths = self.counts[text_idx]
        return (
            np.stack([padded[starts + i] * (i < lengths) for i in range(width)]),
            window_counts,
        )

    def holders(self, text_mask: np.ndarray) -> np.ndarray:
        """Return each word's document frequency among the texts selected by ``text_mask``."""
        doc_freqs = np.zeros(len(self.spellings.sizes))
        offsets = sizes_to_offsets(self.counts)
        for text_idx in np.flatnonzero(text_mask):
            doc_freqs[self.tokens[offsets[text_idx] : offsets[text_idx + 1]]] += 1
        return doc_freqs


@dataclass(frozen=True)
class WordInputs:
    """Each word's embedding index (0 if out of vocabulary) and its n-gram embedding indices."""

    word_rows: np.ndarray
    gram_rows: np.ndarray
    gram_offsets: np.ndarray

    def take(self, word_ids: np.ndarray) -> "WordInputs":
        starts = self.gram_offsets[word_ids]
        counts = self.gram_offsets[word_ids + 1] - starts
        gram_rows = self.gram_rows[ranges(starts, counts)]
        return WordInputs(self.word_rows[word_ids], gram_rows, sizes_to_offsets(counts))


@dataclass(frozen=True)
class Lexicon:
    words: np.ndarray
    grams: np.ndarray

    @classmethod
    def learn(
        cls, table: WordTable, labels: np.ndarray
    ) -> tuple["Lexicon", np.ndarray, np.ndarray]:
        """Build a lexicon of the most frequent and most discriminative features.

        Returns the lexicon and the log-count ratios of its words and n-grams.
        """
        doc_freqs = np.stack([table.holders(labels == label) for label in (0, 1)])
        words, word_log_ratios = _select_features(table.word_codes(), doc_freqs)
        selected = []
        for codes, counts in table.gram_codes():
            gram_ids, unique_idx = factorize(codes)
            totals = [
                np.bincount(gram_ids, np.repeat(class_freqs, counts))
                for class_freqs in doc_freqs
            ]
            selected.append(_select_features(codes[unique_idx], np.stack(totals)))
        grams, gram_log_ratios = map(np.concatenate, zip(*selected))
        return cls(words, grams), np.r_[0, word_log_ratios], gram_log_ratios

    def inputs(self, table: WordTable) -> WordInputs:
        packed_pairs = []
        for codes, counts in table.gram_codes():
            rows = lookup_indices(codes, self.grams)
            packed_pairs.append(
                sizes_to_parent_indices(counts)[rows >= 0] << 32 | rows[rows >= 0]
            )
        word_ids, gram_rows = np.divmod(np.sort(np.concatenate(packed_pairs)), 1 << 32)
        word_rows = lookup_indices(table.word_codes(), self.words) + 1
        return WordInputs(
            word_rows,
            gram_rows,
            np.searchsorted(word_ids, np.arange(len(word_rows) + 1)),
        )


def _select_features(
    codes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Select features by their counts in the two classes and return their codes and log-count ratios.

    A feature is discriminative if its likelihood ratio exceeds the maximum expected by chance for
    this number of features. All other features get a log-count ratio of 0.
    """
    class_priors = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
    totals = counts.sum(axis=0)
    llr_scores = (
        counts * np.log((counts + 1e-9) / (class_priors * totals + 1e-9))
    ).sum(axis=0)
    is_discriminative = llr_scores > np.log(len(codes) + 1)
    top_idx = np.argsort(-llr_scores, kind="stable")[
        : min(is_discriminative.sum(), _MAX_DISCRIMINATIVE_FEATURES)
    ]
    selected_idx = np.sort(
        np.r_[top_idx, np.argsort(-totals, kind="stable")[:_MAX_COMMON_FEATURES]]
    )
    selected_idx = selected_idx[run_start_mask(selected_idx)]
    log_rates = np.log(counts[:, selected_idx] / class_priors + 1)
    return (
        codes[selected_idx],
        (log_rates[1] - log_rates[0]) * is_discriminative[selected_idx],
    )
