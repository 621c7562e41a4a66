"""The raw tab-separated listing export, stored as one row per physical line.

The table has ``line_id``, ``file_name``, ``line_no`` (1-based within the file)
and ``value`` (the line without its break).  Line 1 of every file is its header;
a header line is any line equal to line 1 of its own file, and every other line
is a data line.  Reports that use column names need one header shared by all
files, which ``RawExport`` reads on the driver like Spark's own CSV reader: one
line, whatever the size of the export.  Splitting here is naive (every tab
separates, quotes are ordinary characters), as the profiling reports expect;
``records`` assembles quoted multi-line records.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.text import TAB, field_at, split_fields


class ExportHeaderError(ValueError):
    """The export has no header, files disagree on it, or it repeats a name."""


def header_names(header: str) -> list[str]:
    """Column names of a header; a name given twice is an error."""
    names = header.split(TAB)
    seen: set[str] = set()
    repeated = sorted({n for n in names if n in seen or seen.add(n)})
    if repeated:
        raise ExportHeaderError(f"header names columns more than once: {repeated}")
    return names


class RawExport:
    """An export whose header is read when a report first needs it."""

    def __init__(self, lines: DataFrame):
        self.lines = lines

    def _first_lines(self) -> DataFrame:
        return self.lines.where(F.col("line_no") == 1)

    @cached_property
    def _headers(self) -> list[str]:
        """Up to two different headers; none for an empty export."""
        found = self._first_lines().select("value").distinct().limit(2).collect()
        if not found and not self.lines.isEmpty():
            raise ExportHeaderError("the export has lines but no header line")
        return [r["value"] for r in found]

    @property
    def header(self) -> str | None:
        """The header shared by every file; None for an empty export."""
        if len(self._headers) > 1:
            raise ExportHeaderError("export files disagree on their header line")
        return self._headers[0] if self._headers else None

    @cached_property
    def names(self) -> list[str]:
        return [] if self.header is None else header_names(self.header)

    @property
    def width(self) -> int:
        return len(self.names)

    def position(self, name: str) -> int:
        return self.names.index(name)

    @property
    def empty(self) -> bool:
        return not self._headers

    def data_lines(self) -> DataFrame:
        """Every line that is not a header line, columns unchanged."""
        if self.empty:
            return self.lines
        if len(self._headers) == 1:
            return self.lines.where(F.col("value") != F.lit(self.header))
        headers = self._first_lines().select("file_name", "value")
        return (self.lines.join(headers, ["file_name", "value"], "left_anti")
                .select(*self.lines.columns))

    def field(self, name: str, fields: Column | None = None) -> Column:
        """The named field of a data line ('' when the line is short)."""
        if self.empty:
            return F.lit("")
        fields = split_fields("value") if fields is None else fields
        return field_at(fields, self.position(name))

    def catalog(self) -> DataFrame:
        """(position, column_name) for each header field."""
        return self.lines.sparkSession.createDataFrame(
            list(enumerate(self.names)), "position int, column_name string")
