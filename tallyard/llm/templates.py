"""Text templates: lowercased words, with numbers, units and names replaced by typed placeholders.

Names are detected by capitalization, which can differ between copies of a text. Each text therefore has
two variants, one with names masked and one with names as plain words, and a window can match in either.
A multi-word number, such as `two hundred forty-five` or `3 million`, becomes a single placeholder, like `245`.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyard.llm.words import (
    RaggedArray,
    TokenizedTexts,
    hash_strings,
    sizes_to_offsets,
    split_tokens,
)

WORD, NUMBER, UNIT, NAME = range(4)
PLACEHOLDERS = ("", "<number>", "<unit>", "<name>")

# English number words.
SMALL_NUMBERS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen""".split()
TENS = "twenty thirty forty fifty sixty seventy eighty ninety".split()
MULTIPLIERS = "dozen hundred thousand million billion".split()
NUMBER_WORDS = [*SMALL_NUMBERS, *TENS, *MULTIPLIERS]
# Units of length, mass, volume, time, currency and proportion. They are treated as units only next to a number.
UNIT_NAMES = """millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile milligram gram
    kilogram ton tonne ounce pound milliliter millilitre liter litre cup pint gallon second minute hour day week
    month year cent dollar euro rupee degree""".split()
UNIT_SYMBOLS = """mm cm m km inch inches foot feet ft mg g kg oz lb lbs ml l sec min h mph kph usd eur yen $ € £ ¥
    percent % °""".split()
UNITS = [*UNIT_NAMES, *(f"{name}s" for name in UNIT_NAMES), *UNIT_SYMBOLS]
# Common sentence-initial words, which are not treated as names even when capitalized.
SENTENCE_OPENERS = """a after all an and as at before but by calculate each every find for from given he her his how if
    in is it its of on she so suppose that the their then there these they this to we what when where which while
    who why with you""".split()


@dataclass(frozen=True)
class TemplateBatch:
    """The lowercased `words` of a batch of texts, and the type of each: `WORD` or a placeholder type."""

    words: TokenizedTexts
    types: np.ndarray

    @staticmethod
    def of(texts: pa.Array) -> TemplateBatch:
        tokens = _merge_number_tokens(split_tokens(texts))
        words = TokenizedTexts(pc.utf8_lower(tokens.vocabulary), tokens.codes)
        is_title = np.asarray(pc.utf8_is_title(tokens.vocabulary)) & (
            np.asarray(pc.utf8_length(words.vocabulary)) > 1
        )
        is_name = is_title & ~_is_in(words.vocabulary, SENTENCE_OPENERS)
        vocab_types = np.select(
            [_is_number(words.vocabulary), is_name], [NUMBER, NAME], WORD
        )
        types = words.spread(vocab_types.astype(np.int8)).values

        is_number = types == NUMBER
        has_next = words.codes.room() > 1
        adjacent_to_number = np.roll(is_number & has_next, 1) | (
            np.roll(is_number, -1) & has_next
        )
        types[
            words.spread(_is_in(words.vocabulary, UNITS)).values & adjacent_to_number
        ] = UNIT
        return TemplateBatch(words, types)

    def readings(self) -> Iterator[tuple[RaggedArray, np.ndarray]]:
        """For each variant, yield the hash of every word or its placeholder, and a mask of the placeholders."""
        hashes = self.words.hashes()
        placeholder_hashes = hash_strings(pa.array(PLACEHOLDERS))[self.types]
        for is_placeholder in (
            self.types != WORD,
            (self.types == NUMBER) | (self.types == UNIT),
        ):
            yield hashes.holding(
                np.where(is_placeholder, placeholder_hashes, hashes.values)
            ), is_placeholder

    def windows(self, width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each variant, yield the start position and hash of every sliding window of `width` words.

        A window that is mostly placeholders would match any numeric table, so its literal words
        are hashed instead.
        """
        starts = np.flatnonzero(self.words.codes.room() >= width)
        literal_hashes = self.words.hashes().windows(width).values[starts]
        for hashes, is_placeholder in self.readings():
            prefix_sums = sizes_to_offsets(is_placeholder)
            mostly_placeholders = (
                2 * (prefix_sums[starts + width] - prefix_sums[starts]) > width
            )
            yield starts, np.where(
                mostly_placeholders,
                literal_hashes,
                hashes.windows(width).values[starts],
            )

    def contents(self, starts: np.ndarray, width: int) -> pa.ListArray:
        """Return the window at each start as a list of (`word`, `slot`) structs, where `slot` flags placeholders."""
        positions = (starts[:, None] + np.arange(width)).ravel()
        words = self.words.vocabulary.take(self.words.codes.values[positions])
        pairs = pa.StructArray.from_arrays(
            [words, self.types[positions] != WORD], ["word", "slot"]
        )
        return pa.ListArray.from_arrays(np.arange(len(starts) + 1) * width, pairs)


def _is_in(words: pa.Array, values: list[str]) -> np.ndarray:
    return np.asarray(pc.is_in(words, pa.array(values)))


def _is_number(words: pa.Array) -> np.ndarray:
    """Return whether each lowercased word is a number. Only `_merge_number_tokens` produces words with spaces."""
    starts_with_digit = pc.utf8_is_numeric(pc.utf8_slice_codeunits(words, 0, 1))
    return np.asarray(
        pc.or_(starts_with_digit, pc.match_substring(words, " "))
    ) | _is_in(words, NUMBER_WORDS)


def _merge_number_tokens(tokens: TokenizedTexts) -> TokenizedTexts:
    """Merge each multi-word number into one token. Lists of numbers, such as `one two three`, are not merged."""
    codes = tokens.codes
    lower_vocab = pc.ascii_lower(tokens.vocabulary)
    positions = np.setdiff1d(
        np.flatnonzero(tokens.spread(_is_in(lower_vocab, NUMBER_WORDS)).values),
        codes.offsets,
    )
    previous = lower_vocab.take(codes.values[positions - 1])
    current = lower_vocab.take(codes.values[positions])
    is_continuation = np.zeros(len(codes.values), bool)
    is_continuation[positions] = (
        (_is_in(previous, TENS) & _is_in(current, SMALL_NUMBERS[1:10]))
        | (_is_number(previous) & _is_in(current, MULTIPLIERS))
        | _is_in(previous, MULTIPLIERS)
    )
    if not is_continuation.any():
        return tokens
    span_positions = np.flatnonzero(is_continuation | np.roll(is_continuation, -1))
    span_starts = np.flatnonzero(~is_continuation[span_positions])
    spans = pa.ListArray.from_arrays(
        np.append(span_starts, len(span_positions)),
        tokens.vocabulary.take(codes.values[span_positions]),
    )
    numbers = pc.binary_join(spans, pa.scalar(" ", tokens.vocabulary.type))
    new_codes = codes.values.copy()
    new_codes[span_positions[span_starts]] = len(tokens.vocabulary) + np.arange(
        len(numbers)
    )
    return TokenizedTexts(
        pa.concat_arrays([tokens.vocabulary, numbers]),
        codes.holding(new_codes).where(~is_continuation),
    )
