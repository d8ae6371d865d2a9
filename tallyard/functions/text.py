"""Word tokenization, text normalization and URL canonicalization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyard.functions import ColumnOrName

WORD_PATTERN = r"[\p{L}\p{N}]+"


def words(text: ColumnOrName) -> Column:
    """Split text into lowercase tokens of Unicode letters and numbers. Null text yields an empty array."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD_PATTERN), 0
    )


def normalize_text(text: ColumnOrName) -> Column:
    """Join the lowercase words with single spaces, removing differences in case, whitespace and punctuation."""
    return F.array_join(words(text), " ")


def canonicalize_url(url: ColumnOrName) -> Column:
    """Lowercase a URL and strip its scheme, `www.` or `m.` prefix, query, fragment and trailing slashes.

    Return null if the URL is not http(s) or the result is empty.
    """
    canonical_url = F.regexp_extract(
        F.lower(url), r"\Ahttps?://(?:www\.|m\.)?+([^?#]*[^?#/])", 1
    )
    return F.nullif(canonical_url, F.lit(""))
