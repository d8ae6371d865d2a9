"""Vectorized tokenization of text batches, using flat arrays to avoid per-word Python overhead."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Matches a sequence of letters, a number with separators, or a currency, percent or degree sign.
TOKEN_PATTERN = r"[\pL\pM]+|\pN+(?:[.,]\pN+)*|[\p{Sc}%°]"
COMMON_PUNCTUATION = ".,;:!?\"'()[]*#&|"

# Multipliers from the SplitMix64 generator.
GOLDEN, MIX_FIRST, MIX_SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length numeric lists, one per text. List `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def from_arrow(list_array: pa.ListArray) -> RaggedArray:
        return RaggedArray(
            np.asarray(list_array.flatten()),
            sizes_to_offsets(np.asarray(list_array.value_lengths())),
        )

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)

    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the parent list index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes())

    def room(self) -> np.ndarray:
        """Return the number of values remaining in the list at each position, including the current one."""
        return np.repeat(self.offsets[1:], self.sizes()) - np.arange(len(self.values))

    def holding(self, values: np.ndarray) -> RaggedArray:
        """Return an array with the same offsets and the given values."""
        return RaggedArray(values, self.offsets)

    def where(self, mask: np.ndarray) -> RaggedArray:
        return RaggedArray(self.values[mask], sizes_to_offsets(mask)[self.offsets])

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Return the lists at `indices`, in the given order."""
        return RaggedArray.from_arrow(self.to_arrow().take(indices))

    def expand(self, lookup: RaggedArray) -> RaggedArray:
        """Replace each value `i` with all elements of list `i` in `lookup`."""
        gathered = lookup.take(self.values)
        return RaggedArray(gathered.values, gathered.offsets[self.offsets])

    def sums(self) -> np.ndarray:
        """Sum each list using a 64-bit accumulator."""
        is_non_empty = self.sizes() > 0
        sums = np.zeros(
            len(is_non_empty),
            {"f": np.float64, "u": np.uint64}.get(self.values.dtype.kind, np.int64),
        )
        sums[is_non_empty] = np.add.reduceat(
            self.values, self.offsets[:-1][is_non_empty], dtype=sums.dtype
        )
        return sums

    def windows(self, width: int) -> RaggedArray:
        """Combine each sliding window of `width` hashes into one hash, truncating windows at the end of a list."""
        remaining = self.room()
        padded = np.pad(self.values, (0, width))
        hashes = self.values.copy()
        for shift in range(1, width):
            hashes *= GOLDEN
            hashes += padded[shift : shift + len(remaining)] * (remaining > shift)
        return self.holding(mix_hashes(hashes))

    def classes(self) -> np.ndarray:
        """Dictionary-encode (list, value) pairs, assigning codes in order of first appearance."""
        keys = self.values.astype(np.uint64) + self.owners().astype(np.uint64) * GOLDEN
        return np.asarray(pa.array(keys).dictionary_encode().indices)

    def distinct(self) -> RaggedArray:
        """Return the sorted distinct values of each list."""
        values = self.values.copy()
        for start, end in pairwise(self.offsets.tolist()):
            values[start:end].sort()
        is_first_occurrence = np.append(values != np.roll(values, 1), True)
        is_first_occurrence[self.offsets] = True
        return self.holding(values).where(is_first_occurrence[:-1])


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded texts. Each text is a list of `codes` that index into the batch's `vocabulary`."""

    vocabulary: pa.Array
    codes: RaggedArray

    @staticmethod
    def from_arrow(list_array: pa.ListArray) -> TokenizedTexts:
        """Dictionary-encode lists of strings, dropping empty strings."""
        encoded = list_array.flatten().dictionary_encode()
        codes = RaggedArray(
            np.asarray(encoded.indices),
            sizes_to_offsets(np.asarray(list_array.value_lengths())),
        )
        is_non_empty = np.asarray(pc.binary_length(encoded.dictionary)) > 0
        return TokenizedTexts(
            encoded.dictionary, codes.where(is_non_empty[codes.values])
        )

    def spread(self, vocabulary_values: pa.Array | np.ndarray) -> RaggedArray:
        """Map each token to the value computed for its vocabulary entry."""
        return self.codes.holding(np.asarray(vocabulary_values)[self.codes.values])

    def hashes(self) -> RaggedArray:
        return self.spread(hash_strings(self.vocabulary))


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace."""
    return TokenizedTexts.from_arrow(pc.ascii_split_whitespace(texts))


def split_tokens(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts with `TOKEN_PATTERN`, preserving case and dropping unmatched characters."""
    words = split_words(texts)
    trimmed = pc.ascii_trim(words.vocabulary, COMMON_PUNCTUATION)
    # Most words are purely alphabetic after trimming, so run the much slower regex only on the rest.
    needs_regex = pc.invert(pc.utf8_is_alpha(trimmed))
    space_delimited = pc.replace_substring_regex(
        trimmed.filter(needs_regex), f"({TOKEN_PATTERN})|.", r"\1 "
    )
    word_tokens = split_words(
        pc.replace_with_mask(trimmed, needs_regex, space_delimited)
    )
    return TokenizedTexts(word_tokens.vocabulary, words.codes.expand(word_tokens.codes))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across machines."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, np.asarray(strings.cast(pa.binary()))),
        np.uint64,
        len(strings),
    )


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer so that each output bit depends on every input bit."""
    hashes = (hashes ^ (hashes >> 30)) * MIX_FIRST
    hashes = (hashes ^ (hashes >> 27)) * MIX_SECOND
    return hashes ^ (hashes >> 31)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
