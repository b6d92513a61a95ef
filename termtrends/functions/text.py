"""Column expressions for headline text. All run inside Spark's generated code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The twelve full lower-case English month names, left out of trend rankings.
MONTH_NAMES = (
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
)

BYLINE_MARKER = "By "
CURLY_POSSESSIVE = "’s"


def split_tokens(headline: Column) -> Column:
    """Split on the single space character only; empty tokens are kept."""
    return F.split(headline, " ", -1)


def has_digit(token: Column) -> Column:
    return token.rlike("[0-9]")


def strip_possessives(token: Column) -> Column:
    """Remove every curly apostrophe followed by a lower-case s, anywhere in the token."""
    return F.replace(token, F.lit(CURLY_POSSESSIVE), F.lit(""))


def strip_specials(token: Column) -> Column:
    """Delete every character that is not an ASCII letter or digit (nothing is split)."""
    return F.regexp_replace(token, "[^A-Za-z0-9]", "")


def lowercase_terms(token: Column) -> Column:
    return F.lower(token)


def clean_term(token: Column) -> Column:
    """Remove curly possessives, then every non-alphanumeric ASCII character, then lower-case."""
    return lowercase_terms(strip_specials(strip_possessives(token)))


def strip_byline(byline: Column, prefix_only: bool = False) -> Column:
    """Remove the case-sensitive marker 'By ' everywhere, or only at the start."""
    if prefix_only:
        return F.regexp_replace(byline, "^By ", "")
    return F.replace(byline, F.lit(BYLINE_MARKER), F.lit(""))


def null_if_empty(c: Column) -> Column:
    return F.nullif(c, F.lit(""))


def trimmed(c: Column) -> Column:
    """Strip leading and trailing spaces, tabs and line breaks."""
    return F.regexp_replace(c, r"^[ \t\r\n\f\x0B]+|[ \t\r\n\f\x0B]+$", "")
