"""The labelers. Each votes 1 if it takes a candidate for personal data, -1 if not, and 0 to abstain."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyard.llm.pii.candidates import dispatch_by_kind
from tallyard.llm.pii.kinds import PiiKind, any_of

# Matches a single repeated digit, or the same word twice in a row.
DUMMY_VALUE_PATTERN = r"^\D?(\d)(?:\D{0,2}+\1)++$|(?:^| )(\p{L}++) \2(?: |$)"


def strict_check() -> Column:
    """Regex: vote 1 if the value passes the validation check for its kind."""
    return F.col("certain").cast("int")


def usual_layout() -> Column:
    """Regex: vote on whether the value matches the usual format for its kind."""
    return _vote(
        _matches_kind_pattern("value", lambda kind: kind.layout),
        ~_matches_kind_pattern("value", lambda kind: kind.layout),
    )


def filler() -> Column:
    """Regex: vote -1 for dummy values made of a repeated digit or word."""
    return -F.col("value").rlike(DUMMY_VALUE_PATTERN).cast("int")


def listed_part() -> Column:
    """Gazetteer: vote 1 for a known given name, card issuer, calling code, etc., or -1 if a required one is missing."""
    in_gazetteer = _matches_kind_pattern("value", lambda kind: kind.listed)
    return _vote(
        in_gazetteer,
        ~in_gazetteer & dispatch_by_kind(lambda kind: F.lit(kind.must_be_listed)),
    )


def impersonal_part() -> Column:
    """Gazetteer: vote -1 for a place, organisation, role mailbox or reserved network."""
    return _vote(
        F.lit(False), _matches_kind_pattern("value", lambda kind: kind.impersonal)
    )


def nearby_words() -> Column:
    """Context: vote on cue words anywhere in the preceding context."""
    return _cue_vote(r"(?!\p{L})")


def field_label() -> Column:
    """Context: vote on a cue word immediately before the value, as in `token = ` or `name is`."""
    return _cue_vote(r"(?: (?:is|no|number|on))*[^\p{L}\p{N}]{1,5}\z")


def embedded() -> Column:
    """Context: vote -1 if the value is part of a longer word or a path."""
    return -(
        F.col("before").rlike(r"[\p{L}\p{N}/]\z")
        | F.col("after").rlike(r"^[\p{L}\p{N}/]")
    ).cast("int")


LABELERS = (
    strict_check,
    usual_layout,
    filler,
    listed_part,
    impersonal_part,
    nearby_words,
    field_label,
    embedded,
)


def _matches_kind_pattern(
    column: str, get_pattern: Callable[[PiiKind], str | None]
) -> Column:
    """Return whether the column matches the pattern for the candidate's kind, or null if the kind has none."""
    return dispatch_by_kind(
        lambda kind: get_pattern(kind) and F.col(column).rlike(get_pattern(kind))
    )


def _vote(positive: Column, negative: Column) -> Column:
    return F.zeroifnull(positive.cast("int")) - F.zeroifnull(negative.cast("int"))


def _cue_vote(suffix_pattern: str) -> Column:
    def build_pattern(words: str) -> str:
        return rf"(?iu)(?<!\p{{L}}){any_of(words)}{suffix_pattern}"

    has_cue = _matches_kind_pattern("before", lambda kind: build_pattern(kind.cues))
    return _vote(
        has_cue,
        _matches_kind_pattern("before", lambda kind: build_pattern(kind.counter_cues)),
    )
