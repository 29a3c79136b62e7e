"""Text tokenization and translation of title queries into Spark-compatible regular expressions."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A term is two or more Unicode letters, numbers or underscores.
TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"

# Match case-insensitively, make classes such as \w Unicode-aware, and treat only LF as a line terminator.
_TITLE_FLAGS = "(?iUd)"

_REGEX_TOKEN = re.compile(
    r"""(?P<same>\\Q.*?(?:\\E|\Z) | \\[pPxN]\{[^}]*\} | \\. | \{\d+(?:,\d*)?\})
      | \[(?P<negated>\^?+)(?P<members>\]?+(?:\\.|\[:\^?[a-z]+:\]|[^\]\\])*)\]
      | \{,(?P<at_most>\d*)\}
      | (?P<brace>\{)
      | (?P<named>\(\?P<)""",
    re.VERBOSE | re.DOTALL,
)


def terms(text: Column | str) -> Column:
    """Tokenize text into lowercase terms, preserving order and duplicates."""
    return F.regexp_extract_all(F.lower(text), F.lit(TERM_PATTERN), 0)


def title_regex(pattern: str, is_literal: bool = False) -> str:
    """Build a case-insensitive Java regex from a literal string or a Perl-style pattern."""
    if is_literal:
        return _TITLE_FLAGS + re.escape(pattern)
    return _TITLE_FLAGS + _REGEX_TOKEN.sub(_translate_regex_token, pattern)


def _translate_regex_token(piece: re.Match) -> str:
    """Translate a Perl-style regex token to Java syntax.

    Users paste full titles as patterns, and Java parses their braces and brackets differently from Perl.
    """
    if piece["members"] is not None:
        members = re.sub(
            r"(?s)(\\.)|\[:(\^?)([a-z]+):\]|[\[\]&]",
            _translate_char_class_member,
            piece["members"],
        )
        return f"[{piece['negated']}{members}]"
    if piece["at_most"] is not None:
        return "{0," + piece["at_most"] + "}"
    if piece["brace"]:
        return r"\{"
    return "(?<" if piece["named"] else piece["same"]


def _translate_char_class_member(member: re.Match) -> str:
    """Convert a POSIX class such as ``[:digit:]`` to a Java property, or escape a literal bracket or ``&``."""
    escape, negation, posix_name = member.groups()
    if posix_name:
        property_name = "ASCII" if posix_name == "ascii" else f"Is{posix_name}"
        return rf"\{'P' if negation else 'p'}{{{property_name}}}"
    return escape or "\\" + member[0]
