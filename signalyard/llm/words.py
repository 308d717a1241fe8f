"""Vectorized word tokenization of text batches into arrays of offsets and 64-bit hashes."""

import unicodedata
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import array_remove, coalesce, lit, lower, split

# Maps a character to its normalized code, or to 0 if it is a word separator.
CharNormalizer = Callable[[str], int]

_UNICODE_CODE_POINT_LIMIT = 0x110000


def letters(char: str) -> int:
    """Lowercase letters and combining marks, and treat all other characters as separators."""
    return ord(char.lower()[0]) if unicodedata.category(char)[0] in "LM" else 0


def letters_and_digits(char: str) -> int:
    """Lowercase letters, marks and digits, and treat all other characters as separators."""
    return ord(char.lower()[0]) if unicodedata.category(char)[0] in "LMN" else 0


def non_blanks(char: str) -> int:
    """Treat ASCII whitespace as separators, and lowercase only A to Z."""
    if char in " \t\n\v\f\r":
        return 0
    return ord(char.lower() if char.isascii() else char) or _UNICODE_CODE_POINT_LIMIT


def tokenize_column(text: Column) -> Column:
    """Split text into lowercase tokens of letters, marks and digits. Null gives an empty array."""
    lowered = lower(coalesce(text.cast("string"), lit("")))
    return array_remove(split(lowered, r"[^a-z0-9\p{L}\p{M}\p{N}]+"), "")


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 output function, a bijective mix of 64-bit integers."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def concat_ranges(lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(n)` for each n in `lengths`."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def hash_spans(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a multilinear hash of each span of `values`. Spans must be non-empty."""
    if not len(starts):
        return np.empty(0, np.uint64)
    indices = concat_ranges(lengths)
    terms = (splitmix64_mix(np.arange(lengths.max())) | np.uint64(1))[indices]
    indices += np.repeat(starts, lengths)
    terms *= values[indices]
    return splitmix64_mix(np.add.reduceat(terms, np.cumsum(lengths) - lengths))


def search_sorted_keys(
    sorted_keys: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the `keys` found in `sorted_keys`, and their positions in it."""
    if not len(sorted_keys):
        return np.empty(0, np.intp), np.empty(0, np.intp)
    positions = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    matched_indices = np.flatnonzero(sorted_keys[positions] == keys)
    return matched_indices, positions[matched_indices]


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts concatenated in `codes`, with a separator before and after each text."""

    codes: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray
    # The words of text i have indices in the range [bounds[i], bounds[i + 1]).
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.text_starts)), self.counts)

    def offsets(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end code point offsets of word ranges, relative to their text."""
        text_start = self.text_starts[np.searchsorted(self.bounds, first, "right") - 1]
        return (
            self.starts[first] - text_start,
            self.starts[last] + self.lengths[last] - text_start,
        )

    def vocabulary(self) -> tuple[np.ndarray, np.ndarray]:
        """Return one occurrence index per distinct word, and the vocabulary id of every word."""
        unique_hashes, vocab_ids = np.unique(self.hashes, return_inverse=True)
        unique_indices = np.empty(len(unique_hashes), np.intp)
        unique_indices[vocab_ids] = np.arange(len(vocab_ids))
        return unique_indices, vocab_ids

    def shingles(
        self, size: int, keep_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and the hash of every `size`-word shingle within each text.

        With `keep_short`, a non-empty text with fewer than `size` words yields a single shingle.
        """
        counts = self.counts
        shingle_counts = np.maximum(
            counts - size + 1, np.minimum(counts, 1) if keep_short else 0
        )
        shingle_starts = np.repeat(self.bounds[:-1], shingle_counts) + concat_ranges(
            shingle_counts
        )
        return shingle_starts, hash_spans(
            self.hashes,
            shingle_starts,
            np.repeat(np.minimum(counts, size), shingle_counts),
        )


def tokenize_texts(texts: Sequence[str], normalizer: CharNormalizer) -> TokenizedTexts:
    code_points = np.frombuffer(
        "\n".join(["", *texts, ""]).encode("utf-32-le"), np.uint32
    )
    lookup_table = np.bincount(code_points).astype(bool).astype(np.uint32)
    unique_code_points = np.flatnonzero(lookup_table)
    lookup_table[unique_code_points] = [
        normalizer(chr(code_point)) for code_point in unique_code_points
    ]
    codes = lookup_table.take(code_points)
    word_boundaries = np.flatnonzero(np.diff(codes != 0)) + 1
    starts = word_boundaries[::2]
    lengths = word_boundaries[1::2] - word_boundaries[::2]
    text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
    bounds = np.searchsorted(starts, text_starts)
    return TokenizedTexts(
        codes,
        text_starts[:-1],
        starts,
        lengths,
        hash_spans(codes, starts, lengths),
        bounds,
    )
