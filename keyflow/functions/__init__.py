"""Column expressions shared by the parsers and jobs."""

from keyflow.functions.text import (
    JAVA_WHITESPACE,
    is_integer_text,
    split_like_java,
    strip_chars,
    tokens_on_space,
    tokens_on_whitespace,
)
from keyflow.functions.times import epoch_millis_utc, parse_datetime_text

__all__ = [
    "JAVA_WHITESPACE",
    "epoch_millis_utc",
    "is_integer_text",
    "parse_datetime_text",
    "split_like_java",
    "strip_chars",
    "tokens_on_space",
    "tokens_on_whitespace",
]
