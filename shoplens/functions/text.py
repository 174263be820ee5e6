"""Text tokens for search: one token per Han character, one per run of other letters and digits.

Text is lower-cased first, so matching ignores case; punctuation and white
space only separate tokens.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A Han character alone, or a maximal run of letters and digits that are not Han.
TOKEN_PATTERN = r"(\p{IsHan}|[\p{L}\p{N}&&[^\p{IsHan}]]+)"


def tokens(col: Column | str) -> Column:
    """Array of the tokens of a text, in order; null text gives an empty array."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.regexp_extract_all(F.lower(c), F.lit(TOKEN_PATTERN), 1),
                      F.array().cast("array<string>"))


def match_any(field_tokens: Column, query_tokens: Column) -> Column:
    """True when at least one query token occurs among the field's tokens."""
    return F.coalesce(F.arrays_overlap(field_tokens, query_tokens), F.lit(False))


def match_all(field_tokens: Column, query_tokens: Column) -> Column:
    """True when every query token occurs among the field's tokens."""
    return F.size(F.array_except(query_tokens, field_tokens)) == 0
