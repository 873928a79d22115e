"""Column expressions for free text and identifiers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    conv,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract_all,
    substring,
    trim,
    unhex,
)

from tallyhouse.functions import ColumnOrName

# A session ID is 24 hexadecimal digits; the first 8 encode the sign-in time.
SESSION_ID_DIGITS, SESSION_TIME_DIGITS = 24, 8

# Matches a word in any script, with internal hyphens and apostrophes, or one symbol (e.g. emoji).
WORD_PATTERN = r"[\p{L}\p{N}](?:[\p{L}\p{M}\p{N}'-]*[\p{L}\p{M}\p{N}])?|\p{So}"


def blank_to_null(text: ColumnOrName) -> Column:
    """Trim surrounding spaces (U+0020 only) and return null if the result is empty."""
    return nullif(trim(text), lit(""))


def has_sign_in_time(session_id: ColumnOrName) -> Column:
    """Return whether a session ID matches the format that encodes a sign-in time."""
    # `unhex` returns null for non-hexadecimal input and is much faster than a regex.
    return (octet_length(session_id) == SESSION_ID_DIGITS) & unhex(
        session_id
    ).isNotNull()


def extract_sign_in_seconds(session_id: ColumnOrName) -> Column:
    """Extract the sign-in time as epoch seconds. The ID must satisfy `has_sign_in_time`."""
    return conv(substring(session_id, 1, SESSION_TIME_DIGITS), 16, 10).try_cast(
        "bigint"
    )


def words(text: ColumnOrName) -> Column:
    """Tokenize the full text into lowercase words and emoji, preserving order."""
    return regexp_extract_all(lower(text), lit(WORD_PATTERN), 0)
