"""Text helpers for delimited lines and display labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from staylens.functions.money import strip_space

TAB = "\t"


def split_fields(line: Column | str) -> Column:
    """Split a line on every tab, keeping empty and trailing empty fields; no quoting."""
    line = F.col(line) if isinstance(line, str) else line
    return F.split(line, TAB, -1)


def field_at(fields: Column, position: int) -> Column:
    """Field ``position`` (0-based) of a split line; a missing field is ''."""
    return F.coalesce(F.get(fields, F.lit(position)), F.lit(""))


def fold_case(c: Column | str) -> Column:
    """Unicode lower case."""
    return F.lower(F.col(c) if isinstance(c, str) else c)


def display_label(c: Column | str) -> Column:
    """The value with leading and trailing white space removed; inner spaces stay."""
    return strip_space(c)
