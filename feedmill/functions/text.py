"""Case conversion, trimming, and hashtag and word extraction."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    btrim,
    collate,
    concat,
    lit,
    lower,
    regexp_extract_all,
    sha2,
    split,
    try_element_at,
    upper,
    when,
)

# Words and hashtags are sequences of Unicode letters, decimal digits and underscores.
TOKEN_PATTERN = r"[\p{javaLetterOrDigit}_]++"

# Padding is every character up to U+0020: the space and the control characters.
PADDING_CHARS = "".join(map(chr, range(0x21)))

# Collation for locale-independent case mapping. The default collation uses the JVM's locale.
ROOT_LOCALE = "UNICODE"


def uppercase(text: Column | str) -> Column:
    """Uppercase with full, locale-independent Unicode case mapping: ``ß`` becomes ``SS``."""
    return upper(collate(text, ROOT_LOCALE)).cast("string")


def lowercase(text: Column | str) -> Column:
    """Lowercase with full, locale-independent Unicode case mapping."""
    return lower(collate(text, ROOT_LOCALE)).cast("string")


def strip_padding(text: Column | str) -> Column:
    """Trim spaces and control characters from both ends, preserving other whitespace."""
    return btrim(text, lit(PADDING_CHARS))


def with_hashtag(sentence: Column | str, subject: Column | str) -> Column:
    """Build tweet text by appending a space, ``#`` and the subject to the trimmed sentence."""
    return concat(strip_padding(sentence), lit(" #"), subject)


def _extract_matches(text: Column | str, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 1)


def _lowercase_tokens(tokens: Column) -> Column:
    """Lowercase tokens and drop empty ones. Using a lambda would disable whole-stage codegen."""
    return array_remove(split(lowercase(array_join(tokens, " ")), " "), "")


def hashtags(text: Column | str) -> Column:
    """Extract distinct hashtags, lowercased and without the leading ``#``."""
    return array_distinct(
        _lowercase_tokens(_extract_matches(text, f"#({TOKEN_PATTERN})"))
    )


def extract_last_hashtag(text: Column | str) -> Column:
    """Extract the last hashtag in lowercase, or null if there is none."""
    return lowercase(
        try_element_at(_extract_matches(text, f"#({TOKEN_PATTERN})"), lit(-1))
    )


def words(text: Column | str) -> Column:
    """Extract lowercased words, excluding hashtags and keeping duplicates."""
    # Hashtags match the first alternative, which leaves the capture group empty.
    return _lowercase_tokens(
        _extract_matches(text, f"#{TOKEN_PATTERN}|({TOKEN_PATTERN})")
    )


def encode_folder_name(name: Column) -> Column:
    """Encode ``name`` as a unique directory name that is safe on any file system."""
    return when(name.rlike(r"\A[a-z0-9][a-z0-9_-]{0,99}\z"), name).otherwise(
        concat(lit("sha."), sha2(name, 256))
    )
