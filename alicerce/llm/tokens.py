"""Encode Arrow batches of text as token ids using a ``tokenizers`` vocabulary."""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from alicerce.llm.arrays import (
    Block,
    iter_block_slices,
    byte_class,
    sizes_to_offsets,
    ranges,
    release_memory,
)

TOKEN_ID = np.dtype("<u4")

_WORDS_PER_CALL = 1 << 10
_BLOCK_BYTES = 1 << 20
_PREFETCH_BYTES = 40 << 20
_PUNCTUATION = byte_class(".,;:!?")
# Latin-1 letters, whose normalisation and lowercasing do not depend on adjacent characters.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_ENDS_LETTER = np.zeros((256, 256), bool)
_ENDS_LETTER[:, list(string.ascii_letters.encode())] = True
_ENDS_LETTER[0xC3, [letter.encode()[-1] for letter in _LETTERS]] = True
# A control character, inserted as a separate word to mark word boundaries in the token ids.
_WORD_SEPARATOR = " \x01 "


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON definition, serialized with each task and sent to the executors.

    Set ``by_word`` only if the tokenizer is case-insensitive, drops whitespace, and splits words on
    whitespace and punctuation. Each distinct word in a batch is then tokenized once, which produces
    the same ids several times faster.
    """

    definition: str
    by_word: bool = False

    @classmethod
    def from_file(cls, path: str | Path, by_word: bool = False) -> "Vocabulary":
        return cls(Path(path).read_text(encoding="utf-8"), by_word)


class Encoder:
    """A loaded tokenizer that never truncates, pads or adds special tokens."""

    def __init__(self, vocabulary: Vocabulary):
        self._by_word = vocabulary.by_word
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._divider = self._encode_whole(_WORD_SEPARATOR)

    def encode(self, batches: Iterable[pa.Array]) -> Iterator[np.ndarray]:
        """Yield the token ids of each text in order. In ``by_word`` mode, batches are prefetched."""
        if not self._by_word:
            yield from (
                self._encode_whole(text.as_py()) for texts in batches for text in texts
            )
            return
        blocks, buffered_bytes = [], 0
        for texts in batches:
            blocks += [
                _split_words(texts[block_slice])
                for block_slice in iter_block_slices(texts, _BLOCK_BYTES)
            ]
            if (buffered_bytes := buffered_bytes + texts.nbytes) >= _PREFETCH_BYTES:
                yield from self._encode_blocks(blocks)
                blocks, buffered_bytes = [], 0
        if blocks:
            yield from self._encode_blocks(blocks)

    @cached_property
    def _spelling(self) -> dict[int, str]:
        """Translation table from each Latin-1 letter to its normalised, pre-tokenized form."""
        normalised = self._tokenizer.normalizer.normalize_str(" ".join(_LETTERS))
        pieces = self._tokenizer.pre_tokenizer.pre_tokenize_str(normalised)
        return {
            ord(letter): piece
            for letter, (piece, _) in zip(_LETTERS, pieces, strict=True)
        }

    def _encode_whole(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, TOKEN_ID)

    def _encode_blocks(
        self, blocks: list[tuple[pa.Array, np.ndarray]]
    ) -> Iterator[np.ndarray]:
        release_memory()
        words = pa.chunked_array(
            [block_words.dictionary for block_words, _ in blocks]
        ).dictionary_encode()
        release_memory()
        ids, starts, sizes = self._encode_words(words.chunk(0).dictionary)
        for (block_words, counts), chunk in zip(blocks, words.chunks, strict=True):
            word_indices = chunk.indices.to_numpy()[block_words.indices.to_numpy()]
            split_points = sizes_to_offsets(sizes[word_indices])[
                sizes_to_offsets(counts)[1:-1]
            ]
            yield from np.split(
                ids[ranges(starts[word_indices], sizes[word_indices])], split_points
            )

    def _encode_words(
        self, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the concatenated token ids, plus each word's start offset and token count."""
        is_plain = pc.match_substring_regex(words, f"^[{_LETTERS}]+$").to_numpy(
            zero_copy_only=False
        )
        encoded = []
        for mask, encode in (~is_plain, self._encode_divided), (
            is_plain,
            self._encode_plain,
        ):
            subset = words.filter(mask)
            offsets = range(0, len(subset), _WORDS_PER_CALL)
            encoded += [
                encode(subset.slice(offset, _WORDS_PER_CALL).to_pylist())
                for offset in offsets
            ]
        ids, sizes = map(np.concatenate, zip(*encoded))
        inverse_order = np.argsort(np.argsort(is_plain, kind="stable"))
        return ids, sizes_to_offsets(sizes)[inverse_order], sizes[inverse_order]

    def _encode_plain(self, words: list[str]) -> tuple[np.ndarray, list[int]]:
        """Encode words of Latin-1 letters directly with the model, since they need no splitting."""
        normalised_words = " ".join(words).translate(self._spelling).split(" ")
        ids, sizes = [], []
        for tokens in map(self._tokenizer.model.tokenize, normalised_words):
            ids += [token.id for token in tokens]
            sizes.append(len(tokens))
        return np.array(ids, TOKEN_ID), sizes

    def _encode_divided(self, words: list[str]) -> tuple[np.ndarray, list[int]]:
        """Encode words as one delimited string, or individually if any yields the separator's id."""
        ids = self._encode_whole(_WORD_SEPARATOR.join([*words, ""]))
        ends = np.flatnonzero(np.isin(ids, self._divider))
        if len(ends) == len(words):
            return np.delete(ids, ends), (np.diff(ends, prepend=-1) - 1).tolist()
        ids_per_word = list(map(self._encode_whole, words))
        return np.concatenate(ids_per_word), list(map(len, ids_per_word))


def _split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts on whitespace and before punctuation that follows a letter.

    Returns the dictionary-encoded words and the word count of each text.
    """
    block = Block.of(texts)
    positions = np.flatnonzero(_PUNCTUATION.take(block.data[2:])) + 2
    split_points = positions[
        _ENDS_LETTER[block.data[positions - 2], block.data[positions - 1]]
    ]
    offsets = block.offsets + np.searchsorted(split_points, block.offsets)
    spaced_block = Block(np.insert(block.data, split_points, ord(" ")), offsets)
    words = pc.ascii_split_whitespace(spaced_block.to_arrow().view(pa.string()))
    return words.flatten().dictionary_encode(), words.value_lengths().to_numpy()
