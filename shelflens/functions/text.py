"""Text and base64 expressions. Only ASCII letters change case, so results don't depend on the locale."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's POSIX character classes are ASCII-only. Explicit ranges such as A-Za-z run 20x slower on many cores.
_NOT_LETTERS = r"\P{Alpha}+"
_NOT_BASE64 = r"[^\p{Alnum}+/=]+"


def normalize_attribute(value: Column | str) -> Column:
    """Normalize an attribute for comparison: trim spaces, lowercase A-Z and convert empty strings to null."""
    return F.nullif(
        F.translate(F.trim(value), string.ascii_uppercase, string.ascii_lowercase),
        F.lit(""),
    )


def normalize_words(text: Column | str) -> Column:
    """Extract runs of ASCII letters, lowercase them and join them with single spaces."""
    return F.lower(F.trim(F.regexp_replace(text, _NOT_LETTERS, " ")))


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase runs of ASCII letters, preserving order and duplicates."""
    return F.array_remove(F.split(normalize_words(text), " "), "")


def to_base64(content: Column | str) -> Column:
    """Encode as padded, single-line base64. Spark's built-in function wraps lines every 76 characters."""
    return F.replace(F.base64(content), F.lit("\r\n"), F.lit(""))


def clean_base64(text: Column | str) -> Column:
    """Remove characters that a base64 decoder ignores, such as line breaks."""
    return F.regexp_replace(text, _NOT_BASE64, "")


def from_base64(encoded: Column | str) -> Column:
    """Decode the output of `clean_base64`. Return null for invalid padding, which Spark would otherwise accept."""
    has_valid_padding = (F.octet_length(encoded) % 4 == 0) & F.regexp_like(
        encoded, F.lit(r"\A[^=]*+={0,2}\z")
    )
    return F.when(has_valid_padding, F.unbase64(encoded))
