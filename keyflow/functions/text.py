"""Text expressions: tokenizing with JVM split semantics and strict integer checks.

Feeds are split the way a JVM ``String.split(regex)`` splits them: a leading
separator gives a leading empty token, trailing empty pieces are dropped, a
line made only of separators gives no token at all and an empty line gives one
empty token. Spark's ``split`` keeps trailing empty pieces, so trailing
separators are stripped first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters the JVM regex class \s matches: space, TAB, LF, VT, FF and CR.
JAVA_WHITESPACE = " \t\n\x0b\f\r"
_WHITESPACE_RUN = "[ \\t\\n\\x0B\\f\\r]+"


def strip_chars(col: Column | str, chars: str) -> Column:
    """Remove any of ``chars`` from both ends of a string column."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(chars))


def split_like_java(col: Column | str, separator_regex: str, separators: str) -> Column:
    """Split a string column the way ``String.split(separator_regex)`` does.

    ``separator_regex`` matches one separator (``" "`` or ``"[ \\t]+"``) and
    ``separators`` holds the characters that separators are made of.
    Returns ``array<string>``; null stays null.
    """
    c = F.col(col) if isinstance(col, str) else col
    stripped = F.rtrim(c, F.lit(separators))
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, separator_regex, -1))
    )


def tokens_on_whitespace(col: Column | str) -> Column:
    """Tokens separated by runs of JVM whitespace (space, TAB, LF, VT, FF, CR).

    No-break and ideographic spaces are ordinary characters. Case, punctuation
    and Unicode form are kept.
    """
    return split_like_java(col, _WHITESPACE_RUN, JAVA_WHITESPACE)


def tokens_on_space(col: Column | str) -> Column:
    """Tokens separated by the single space character only.

    Two spaces give an empty token between them; TAB and CR stay inside tokens.
    """
    return split_like_java(col, " ", " ")


def is_integer_text(col: Column | str, *, allow_plus: bool = False, bits: int = 64) -> Column:
    """True when the text is an optional sign and ASCII digits that fit the integer type.

    Nothing is trimmed: callers strip what their feed allows first. Full-width
    digits, decimals, exponents, hex and overflow are all false.
    """
    c = F.col(col) if isinstance(col, str) else col
    sign = "[+-]?" if allow_plus else "-?"
    target = "bigint" if bits == 64 else "int"
    return F.coalesce(c.rlike(f"\\A{sign}[0-9]+\\z") & c.try_cast(target).isNotNull(), F.lit(False))
