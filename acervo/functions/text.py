"""Unicode-aware text expressions. Spark's `trim` only removes the ASCII space character."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from acervo.functions.columns import ColumnOrName, column

_WHITE_SPACE = r"\p{Z}\t-\r\x85"
TOKEN_PATTERN = r"[\p{L}\p{N}]+"


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the text is null, empty or whitespace-only."""
    return F.isnull(text) | ~column(text).rlike(f"[^{_WHITE_SPACE}]")


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing whitespace."""
    space = f"[{_WHITE_SPACE}]"
    return F.regexp_replace(text, rf"\A{space}+|(?<!{space}){space}++\z", "")


def decode_utf8(content: ColumnOrName) -> Column:
    """Decode bytes as UTF-8, preserving any byte order mark; null for invalid input."""
    return F.try_validate_utf8(column(content).cast("string"))


def decode_utf8_or_empty(content: ColumnOrName) -> Column:
    """Decode bytes as UTF-8, returning an empty string for null or invalid input."""
    return F.coalesce(decode_utf8(content), F.lit(""))


def tokens(text: ColumnOrName) -> Column:
    """Split the text into lowercase alphanumeric tokens."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def has_token(text: ColumnOrName) -> Column:
    return column(text).rlike(TOKEN_PATTERN)


def md5_digit(text: ColumnOrName) -> Column:
    """Return a deterministic hash bucket (0-15) from the first hex digit of the text's MD5."""
    return F.conv(F.substring(F.md5(text), 1, 1), 16, 10).cast("int")
