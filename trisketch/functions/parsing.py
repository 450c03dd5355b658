"""Strict integer parsing of text fields as native Spark expressions.

A field is an integer when, after stripping padding characters from both
ends, it is an optional ``+`` or ``-`` followed by ASCII digits and fits in a
signed 64-bit integer. Leading zeros and a leading ``+`` do not change the
value. Full-width or other non-ASCII digits, decimals, hexadecimal and values
beyond 64 bits are not integers.

Values are taken with one anchored ``regexp_extract`` per field followed by
``try_cast`` (NULL beyond 64 bits). A single regular expression is cheap to
re-evaluate, which matters because Catalyst inlines the parsed columns into
every later filter and projection that uses them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Padding stripped around edge-list fields: space, tab, carriage return.
EDGE_PAD = " \t\r"
# Padding stripped around stream lines: space, tab, carriage return, line feed.
STREAM_PAD = " \t\r\n"

_REGEX_ESCAPES = {" ": " ", "\t": r"\t", "\r": r"\r", "\n": r"\n"}


def _col(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def pad_class(pad: str) -> str:
    """A regex character class matching the padding characters."""
    return "[" + "".join(_REGEX_ESCAPES[c] for c in pad) + "]"


def integer_field(pad: str) -> str:
    """Regex of one padded integer field, capturing the sign and ASCII digits ([0-9] is ASCII-only in Java)."""
    cls = pad_class(pad)
    return f"{cls}*([+-]?[0-9]+){cls}*"


def edge_line_pattern(pad: str = EDGE_PAD, fields: int = 2) -> str:
    """A line whose first ``fields`` comma fields are padded integers; later fields are ignored."""
    return rf"(?s)^{','.join([integer_field(pad)] * fields)}(?:,.*)?\z"


def single_integer_pattern(pad: str = STREAM_PAD) -> str:
    """A whole line that is one padded integer."""
    return rf"(?s)^{integer_field(pad)}\z"


def extract_int64(x, pattern: str, group: int = 1) -> Column:
    """The signed 64-bit integer captured by ``group`` of ``pattern``, NULL when absent or out of range."""
    return F.regexp_extract(_col(x), pattern, group).try_cast("bigint")


def stripped(x, pad: str) -> Column:
    """``x`` with the characters of ``pad`` removed from both ends."""
    return F.btrim(_col(x), F.lit(pad))


def strict_int64_text(x) -> Column:
    """True when the (already stripped) text is a sign and ASCII digits."""
    return _col(x).rlike(r"^[+-]?[0-9]+\z")


def parse_int64(x, pad: str = EDGE_PAD) -> Column:
    """The signed 64-bit value of one padded integer field, else NULL."""
    return extract_int64(x, single_integer_pattern(pad))
