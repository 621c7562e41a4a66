"""Parsing and formatting of money and number text.

Two parsers exist because the raw profiling path and the typed path read
numbers differently:

* ``parse_currency`` drops every ``$`` and ``,``, trims white space and accepts
  a plain decimal number (sign, fraction and exponent allowed).
* ``parse_digits`` deletes every character other than digits, ``.`` and ``^``
  and accepts what is left if it is a plain unsigned decimal number; it loses
  the sign and glues digits together ("1e3" becomes 13).

Both give NULL for text they do not accept, including NaN and infinity; the
profiling path turns NULL into 0 with ``zero_filled``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction
# (or a bare fraction), optional exponent.
SIGNED_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# The same without sign or exponent.
UNSIGNED_DECIMAL = r"^([0-9]+\.?[0-9]*|\.[0-9]+)\z"
# Leading or trailing white space, Unicode-aware.
EDGE_SPACE = r"(?U)^\s+|\s+$"

_INF = float("inf")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space (all kinds, not only spaces)."""
    return F.regexp_replace(_col(c), EDGE_SPACE, "")


def _accepted_double(text: Column, pattern: str) -> Column:
    value = F.when(text.rlike(pattern), text.cast("double"))
    # An exponent such as 1e999 matches but overflows; infinity is not a number here.
    return F.when(F.abs(value) < F.lit(_INF), value)


def parse_decimal(text: Column) -> Column:
    """A plain decimal number with nothing around it; NULL for anything else."""
    return _accepted_double(text, SIGNED_DECIMAL)


def parse_currency(c: Column | str) -> Column:
    """'$1,250.00' -> 1250.0, '-$5.50' -> -5.5; NULL for anything else."""
    return parse_decimal(strip_space(F.translate(_col(c), "$,", "")))


def parse_digits(c: Column | str) -> Column:
    """Keep digits, '.' and '^' and parse the rest: '$85.00 USD' -> 85.0, '1.2.3' -> NULL."""
    return _accepted_double(F.regexp_replace(_col(c), r"[^0-9.^]", ""), UNSIGNED_DECIMAL)


def zero_filled(parsed: Column) -> Column:
    """The profiling rule: a value that does not parse counts as 0."""
    return F.coalesce(parsed, F.lit(0.0))


def two_decimals(c: Column | str, prefix: str = "") -> Column:
    """Text with exactly two decimals, no grouping.

    The exact value of the double is rounded to the nearest, and a tie to the even digit, so
    1.005 (a little less in binary) gives '1.00' and 0.125 gives '0.12'.

    ``prefix`` goes before the whole text, so a negative price reads '$-5.00'.
    """
    value = _col(c).cast("double")
    text = F.call_function("format_number", value, F.lit("0.00"))
    return F.concat(F.lit(prefix), text) if prefix else text
