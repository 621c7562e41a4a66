"""Quote-aware records of the raw export, typed rows and quarantined records.

A field that starts with a double quote runs to the next double quote followed
by a tab or the end of the record, spanning tabs and line breaks; its outer
quotes are removed.  Other quotes are ordinary text.  A record therefore spans
several physical lines whenever a quoted field holds a line break.

Whether a line starts a new record depends on every earlier line of its file,
which is a prefix scan.  A window over a whole file would put a file into one
task, and one file may hold a large share of an export.  The scan here is
split instead:

1. Per line, regular expressions give the state at the line's end (inside a
   quoted field or not) for each possible state at its start, and the number
   of field separators on it.  Each line is one of four maps of {0, 1}: keep,
   flip, always 0, always 1.
2. Lines are cut into chunks of ``chunk_lines`` consecutive line numbers.  A
   window per (file, chunk) composes the maps, giving each line's start state
   under both possible chunk start states, and each chunk's own map.
3. A window per file over the chunk rows (one per chunk, few and small)
   resolves each chunk's real start state and carries the last record start
   across chunks.
4. Lines are joined back to their state.  Single-line records need no
   grouping; lines of multi-line records are grouped by the line where their
   record starts and joined with newlines.

A record with as many fields as the header that is not the header itself
becomes a typed row; every other record is quarantined with the reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.money import parse_decimal
from staylens.session import shared_root
from staylens.sources.raw_export import RawExport
from staylens.sources.tables import LISTING_COLUMNS

# A complete quoted field at a field start: opening quote, then text up to the
# first quote that is followed by a tab or the end.
QUOTED_FIELD = r'(?s)(^|\t)".*?"(?=\t|\z)'
# A quote at a field start (after complete quoted fields are masked: an open one).
FIELD_START_QUOTE = r'(^|\t)"'
# Text before the first open quote, including the tab that precedes it.
BEFORE_OPEN_QUOTE = r'(?s)^(.*?(?:^|\t))"'
# Text after the first quote-and-tab.
AFTER_QUOTE_TAB = r'(?s)^.*?"\t(.*)\z'
# One field of a record after a tab: closed quoted, open quoted (runs to the
# end), or plain.  The record is prefixed with a tab so that every match
# starts with one and is never empty (after an empty match the next search
# would skip a character).
RECORD_FIELD = r'(?s)\t("(?:.*?)"(?=\t|\z)|".*\z|[^\t]*)'

DEFAULT_CHUNK_LINES = 100_000


def _tabs(text: Column) -> Column:
    return F.length(text) - F.length(F.translate(text, "\t", ""))


def _has_field_start_quote(text: Column) -> Column:
    """Same as matching FIELD_START_QUOTE, with plain substring tests."""
    return text.startswith('"') | text.contains('\t"')


def _mask(text: Column) -> Column:
    """The text with every complete quoted field replaced by a placeholder.

    Most lines have no quote at a field start; they skip the regular expression.
    """
    return F.when(_has_field_start_quote(text),
                  F.regexp_replace(text, QUOTED_FIELD, "$1Q")).otherwise(text)


def _from_masked(masked: Column) -> tuple[Column, Column]:
    """(ends inside quotes 0/1, separators) for masked text that starts at a field start."""
    opens = _has_field_start_quote(masked)
    head = F.regexp_extract(masked, BEFORE_OPEN_QUOTE, 1)
    return opens.cast("int"), _tabs(F.when(opens, head).otherwise(masked))


def line_transitions(lines: DataFrame) -> DataFrame:
    """Adds e0, n0 (start outside quotes) and e1, n1 (start inside a quoted field).

    The masked texts are computed in their own projection so that each regular
    expression runs once per line; later expressions only read those columns.
    """
    value = F.col("value")
    closes_with_tab = value.contains('"\t')
    staged = lines.select(
        "file_name", "line_no",
        _mask(value).alias("_masked"),
        F.when(closes_with_tab, _mask(F.regexp_extract(value, AFTER_QUOTE_TAB, 1))).alias("_rest"),
        F.when(closes_with_tab, F.lit(2)).when(value.endswith('"'), F.lit(0))
        .otherwise(F.lit(1)).alias("_close"))
    e0, n0 = _from_masked(F.col("_masked"))
    rest_end, rest_seps = _from_masked(F.col("_rest"))
    e1 = F.when(F.col("_close") == 2, rest_end).when(F.col("_close") == 0, F.lit(0)).otherwise(F.lit(1))
    n1 = F.when(F.col("_close") == 2, rest_seps + 1).otherwise(F.lit(0))
    return staged.select("file_name", "line_no", e0.alias("e0"), n0.alias("n0"),
                         e1.alias("e1"), n1.alias("n1"))


def _compose(df: DataFrame, partition: list[str], order: str, out0: str, out1: str,
             in0: str, in1: str) -> DataFrame:
    """State before each row under start states 0 and 1, composing earlier rows' maps."""
    incl = Window.partitionBy(*partition).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    prev = Window.partitionBy(*partition).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    is_flip = ((F.col(in0) == 1) & (F.col(in1) == 0)).cast("int")
    is_const = F.col(in0) == F.col(in1)
    staged = df.withColumn("_flip", is_flip).withColumn("_const", is_const) \
               .withColumn("_flips_incl", F.sum("_flip").over(incl))
    flips_before = F.coalesce(F.sum("_flip").over(prev), F.lit(0))
    last_const = F.last(F.when(F.col("_const"), F.col(in0)), ignorenulls=True).over(prev)
    flips_at_const = F.last(F.when(F.col("_const"), F.col("_flips_incl")), ignorenulls=True).over(prev)
    parity = (flips_before - F.coalesce(flips_at_const, F.lit(0))) % 2
    return (staged
            .withColumn(out0, (F.coalesce(last_const, F.lit(0)) + parity) % 2)
            .withColumn(out1, (F.coalesce(last_const, F.lit(1)) + parity) % 2)
            .drop("_flip", "_const", "_flips_incl"))


def _pick(state: Column, if0: Column, if1: Column) -> Column:
    return F.when(state == 0, if0).otherwise(if1)


def line_states(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Per body line (line_no >= 2): start and end state, separators and record start line."""
    body = lines.where(F.col("line_no") >= 2)
    meta = line_transitions(body).withColumn(
        "chunk", F.floor((F.col("line_no") - 2) / F.lit(chunk_lines)).cast("bigint"))
    within = _compose(meta, ["file_name", "chunk"], "line_no", "s0", "s1", "e0", "e1")
    incl = (Window.partitionBy("file_name", "chunk").orderBy("line_no")
            .rowsBetween(Window.unboundedPreceding, 0))
    within = (within
              .withColumn("end0", _pick(F.col("s0"), F.col("e0"), F.col("e1")))
              .withColumn("end1", _pick(F.col("s1"), F.col("e0"), F.col("e1")))
              .withColumn("rs0", F.max(F.when(F.col("s0") == 0, F.col("line_no"))).over(incl))
              .withColumn("rs1", F.max(F.when(F.col("s1") == 0, F.col("line_no"))).over(incl)))

    chunks = within.groupBy("file_name", "chunk").agg(
        F.max_by("end0", "line_no").alias("c0"), F.max_by("end1", "line_no").alias("c1"),
        F.max("rs0").alias("last0"), F.max("rs1").alias("last1"))
    chunks = _compose(chunks, ["file_name"], "chunk", "start_if0", "_start_if1", "c0", "c1")
    prev_chunks = (Window.partitionBy("file_name").orderBy("chunk")
                   .rowsBetween(Window.unboundedPreceding, -1))
    chunks = (chunks.withColumn("chunk_start", F.col("start_if0"))
              .withColumn("chunk_last", _pick(F.col("chunk_start"), F.col("last0"), F.col("last1")))
              .withColumn("carried_start",
                          F.last("chunk_last", ignorenulls=True).over(prev_chunks))
              .select("file_name", "chunk", "chunk_start", "carried_start"))

    start = _pick(F.col("chunk_start"), F.col("s0"), F.col("s1"))
    states = within.join(chunks, ["file_name", "chunk"])
    return states.select(
        "file_name", "line_no",
        start.alias("start"),
        _pick(start, F.col("e0"), F.col("e1")).alias("end"),
        _pick(start, F.col("n0"), F.col("n1")).alias("separators"),
        F.coalesce(_pick(F.col("chunk_start"), F.col("rs0"), F.col("rs1")),
                   F.col("carried_start")).alias("record_start"),
    )


def assemble_records(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES,
                     width: int | None = None) -> DataFrame:
    """(file_name, line_no of the first line, text, fields) per record after line 1.

    The compact per-line states are computed once and pinned with a reliable
    checkpoint; field counts of multi-line records come from those states
    alone.  Full lines are joined once, and only the lines whose text is
    needed take part.  With ``width`` (the header's field count), a multi-line
    record whose field count differs keeps a NULL text: its lines are counted,
    never collected, so an unclosed quote that runs to the end of a file
    cannot pull the rest of the file into one task.
    """
    shared_root(lines.sparkSession)
    states = line_states(lines, chunk_lines).checkpoint(eager=True)
    one_line = (F.col("start") == 0) & (F.col("end") == 0)
    counted = (states.where(~one_line).groupBy("file_name", "record_start")
               .agg((F.sum("separators") + 1).cast("int").alias("fields")))
    wanted = counted if width is None else counted.where(F.col("fields") == width)
    line_info = (states.select("file_name", "line_no", "record_start",
                               one_line.alias("single"),
                               (F.col("separators") + 1).cast("int").alias("single_fields"))
                 .join(wanted.select("file_name", "record_start", F.lit(True).alias("wanted")),
                       ["file_name", "record_start"], "left")
                 .where(F.col("single") | F.col("wanted").isNotNull()))
    joined = lines.select("file_name", "line_no", "value").join(line_info, ["file_name", "line_no"])
    single = joined.where("single").select(
        "file_name", "line_no", F.col("value").alias("text"),
        F.col("single_fields").alias("fields"))
    texts = (joined.where(~F.col("single")).groupBy("file_name", "record_start")
             .agg(F.array_sort(F.collect_list(F.struct("line_no", "value"))).alias("parts"))
             .select("file_name", "record_start",
                     F.concat_ws("\n", F.transform("parts", lambda p: p["value"])).alias("text")))
    multi = (counted.join(texts, ["file_name", "record_start"], "left")
             .select("file_name", F.col("record_start").alias("line_no"), "text", "fields"))
    return single.unionByName(multi)


def classify_records(records: DataFrame, export: RawExport) -> DataFrame:
    """Adds ``reason``: NULL for an acceptable record, else 'header' or 'field_count'."""
    is_header = F.col("text") == F.lit(export.header)
    reason = (F.when(is_header, F.lit("header"))
              .when(F.col("fields") != export.width, F.lit("field_count")))
    return records.withColumn("reason", reason)


def record_fields(text: Column) -> Column:
    """The record split into fields, outer quotes removed.

    A record with no quote at a field start is split on every tab directly.
    """
    quoted = F.regexp_extract_all(F.concat(F.lit("\t"), text), F.lit(RECORD_FIELD), 1)

    def unquote(f: Column) -> Column:
        quoted = f.startswith('"')
        closed = quoted & (F.length(f) >= 2) & f.endswith('"')
        inner = F.substring(f, 2, F.length(f) - 2)
        rest = F.substring(f, 2, F.length(f))
        return F.when(closed, inner).when(quoted, rest).otherwise(f)

    return F.when(_has_field_start_quote(text), F.transform(quoted, unquote)) \
        .otherwise(F.split(text, "\t", -1))


def typed_value(text: Column, kind: str) -> Column:
    """A field's text as ``kind``; NULL when empty or when it does not convert."""
    value = F.nullif(text, F.lit(""))
    if kind in ("bigint", "int"):
        return F.when(value.rlike(r"^[+-]?[0-9]+\z"), value.try_cast(kind))
    if kind == "double":
        return parse_decimal(value)
    if kind == "date":
        return F.when(value.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
                      F.try_to_date(value, "yyyy-MM-dd"))
    return value


def typed_rows(accepted: DataFrame, export: RawExport,
               types: list[tuple[str, str]] = LISTING_COLUMNS) -> DataFrame:
    """Convert accepted records to rows named by the header, typed by ``types``.

    The record is split once, in its own projection; the typed columns then
    read that array.
    """
    kinds = dict(types)
    names = export.names or [name for name, _ in types]  # an empty export keeps the declared columns
    split = accepted.select(record_fields(F.col("text")).alias("_fields"))
    return split.select(*[
        typed_value(F.get(F.col("_fields"), F.lit(i)), kinds.get(name, "string")).alias(name)
        for i, name in enumerate(names)])


def quarantined(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select(
        "file_name", F.col("line_no").cast("int"), "reason", "fields")


def accepted(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull())
