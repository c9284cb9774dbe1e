"""Vectorised word tokenization and n-gram hashing for batches of texts."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from weirline.llm.batches import offsets_to_parent_indices
from weirline.session import ship_with_tasks

ship_with_tasks(__name__)

ASCII_WHITESPACE = string.whitespace.encode()
_NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
_NON_ASCII_PUNCTUATION = r"[^\x00-\x7f\pL\pN\pM]"

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class Bytes:
    """A buffer of concatenated UTF-8 texts. Text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Bytes":
        """Build a buffer from an array of texts, which must not contain nulls."""
        texts = texts.cast(pa.large_binary())
        _, offset_buffer, data = texts.buffers()
        offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset :][
            : len(texts) + 1
        ]
        return cls(data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0])

    def among(self, byte_values: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that are in ``byte_values``."""
        table = bytearray(256)
        for code in byte_values:
            table[code] = True
        return np.frombuffer(self.data.translate(table), bool)

    def cut(self, split_mask: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        """Split after each text and between adjacent bytes where ``split_mask`` is true.

        Returns the segments and their byte offsets.
        """
        is_boundary = np.zeros(len(self.data) + 1, bool)
        is_boundary[1:-1] = split_mask
        is_boundary[self.bounds] = True
        offsets = np.flatnonzero(is_boundary)
        buffers = pa.py_buffer(offsets), pa.py_buffer(self.data)
        return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers), offsets


@dataclass(frozen=True)
class TokenizedTexts:
    """The dictionary-encoded words of a batch of texts, in order.

    Word ``i`` is ``vocabulary[codes[i]]`` and begins at byte ``starts[i]`` of the concatenated
    texts. Text ``t`` has the words from ``bounds[t]`` up to ``bounds[t + 1]``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return offsets_to_parent_indices(self.bounds)

    def begin_runs(self, n: int) -> np.ndarray:
        """Return the start indices of the word n-grams that do not cross a text boundary."""
        last_start = np.repeat(self.bounds[1:] - n, np.diff(self.bounds))
        return np.flatnonzero(np.arange(len(self.codes)) <= last_start)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is deterministic across tasks."""
        unique_words = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(map(xxhash.xxh3_64_intdigest, unique_words), np.uint64)[
            self.codes
        ]


def split_words(
    texts: pa.Array, separators: bytes = ASCII_WHITESPACE
) -> TokenizedTexts:
    """Split texts into words on ASCII ``separators``."""
    raw = Bytes.of(texts)
    is_separator = raw.among(separators)
    segments, byte_offsets = raw.cut(is_separator[1:] != is_separator[:-1])
    word_indices = np.flatnonzero(~is_separator[byte_offsets[:-1]])
    words = segments.take(word_indices).dictionary_encode()
    starts = byte_offsets[word_indices]
    text_offsets = np.searchsorted(starts, raw.bounds)
    return TokenizedTexts(
        words.dictionary, words.indices.to_numpy(), starts, text_offsets
    )


def split_normalised_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase alphanumeric words."""
    cleaned = pc.replace_substring_regex(texts, _NON_ASCII_PUNCTUATION, " ")
    return split_words(pc.utf8_lower(cleaned), _NOT_ALPHANUMERIC)


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Combine every ``n`` consecutive ``hashes`` into an n-gram hash, indexed by start position."""
    combined = np.zeros(max(len(hashes) - n + 1, 0), np.uint64)
    for offset in range(n):
        combined *= GOLDEN_GAMMA
        combined += hashes[offset : offset + len(combined)]
    return mix64(combined)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Several times faster than np.unique on integers."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
