"""Records of quoted, tab-separated text files, read by many tasks at once.

A quoted field may hold line breaks, so whether a line begins a record depends on every
quote before it in the file.  Readers therefore usually take such a file in one task.  Here a
first scan only counts the quotes in each block of a file, which tells which blocks start inside
a quoted field.  Then each task cuts its own blocks into records, and only the records
that run over the end of a block are put together afterwards.  The text itself isn't shuffled.

Fields with a tab, a line break or a quote must be quoted, with inner quotes doubled.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

RECORD = "file_name string, fields array<string>"
PIECE = f"{RECORD}, block bigint, part int, starts boolean, text string"
SCHEMA = pa.schema([("file_name", pa.string()), ("fields", pa.list_(pa.string())),
                    ("block", pa.int64()), ("part", pa.int32()), ("starts", pa.bool_()),
                    ("text", pa.string())])


def split_records(records: list[str]) -> list[list[str | None]]:
    """Fields of each record; an empty field is None, a quoted empty one ''."""
    csv.field_size_limit(2 ** 31 - 1)
    options = {"delimiter": "\t", "quoting": csv.QUOTE_NOTNULL}

    def parse(lines: list[str]) -> list[list[str | None]]:
        return [fields or [None] for fields in csv.reader(lines, **options)]

    try:
        found = parse(records)
    except csv.Error:
        found = []
    if len(found) == len(records):
        return found
    found = []  # a stray quote may have joined records
    for record in records:
        try:
            found.append(parse([record])[0])
        except csv.Error:
            found.append([record])
    return found


def _split_plain(lines: pa.Array) -> pa.Array:
    """Fields of lines without quotes, as ``split_records`` gives them."""
    fields = pc.split_pattern(lines, "\t")
    texts = fields.values
    return pa.ListArray.from_arrays(fields.offsets, pc.if_else(
        pc.equal(pc.binary_length(texts), 0), pa.scalar(None, texts.type), texts))


def _lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path, lineSep="\n").select(
        "value", F.xxhash64("_metadata.file_path").alias("file"),
        F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_block_start").alias("block"))


def _count_quotes(lines: DataFrame) -> DataFrame:
    """Number of ``quotes`` in each block of each file."""
    quotes = F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"'), F.lit("")))
    # The name is a key, as an aggregate of texts would sort all lines.
    return lines.groupBy("file", "file_name", "block").agg(F.sum(quotes).alias("quotes"))


def _blocks_inside_quotes(lines: DataFrame) -> tuple[dict[tuple[int, int], tuple[bool, str]], bool]:
    """For each block of each file, whether it starts inside a quoted field, and the file's name.

    The second result is whether any block ends inside one.

    The driver holds one entry for each block, as it does to schedule the scan.
    """
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    odd = _count_quotes(lines).withColumn(
        "before", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2 == 1)
    rows = odd.collect()
    return ({(row["file"], row["block"]): (row["before"], row["file_name"]) for row in rows},
            any((row["before"] + row["quotes"]) % 2 for row in rows))


def read_records(spark: SparkSession, path: str, header: list[str]) -> DataFrame:
    """``file_name`` and ``fields`` of every record below ``path``, without the header records.

    Each file must start with the given header.  A quote that is never closed makes the rest of its file
    one record.
    """
    lines = _lines(spark, path)
    starts_inside, any_cut = _blocks_inside_quotes(lines)
    inside = spark.sparkContext.broadcast(starts_inside)

    def cut(batches: Iterator[pa.RecordBatch], whole: bool) -> Iterator[pa.RecordBatch]:
        """Fields of the ``whole`` records of each block, or else the pieces at its ends."""
        current, file_name, open_lines, head = None, "", [], False

        def piece(text: list[str], part: int, starts: bool) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{
                "file_name": file_name, "block": current[1], "part": part, "starts": starts,
                "text": "\n".join(text), "fields": None}], schema=SCHEMA)

        for batch in batches:
            files, blocks = batch.column(1).to_numpy(), batch.column(2).to_numpy()
            cuts = np.flatnonzero((np.diff(files) != 0) | (np.diff(blocks) != 0)) + 1
            cuts = [0, *cuts.tolist(), len(blocks)]
            for begin, end in zip(cuts, cuts[1:]):
                if begin == end:
                    continue
                place = (int(files[begin]), int(blocks[begin]))
                if place != current:
                    if open_lines and not whole:  # goes on in the next block
                        yield piece(open_lines, 0 if head else 1, not head)
                    if place not in inside.value:
                        raise RuntimeError(f"{path} was cut differently by the second scan")
                    current, open_lines, (head, file_name) = place, [], inside.value[place]
                    expects_header, is_open = current[1] == 0, head
                value = batch.column(0).slice(begin, end - begin)
                quotes = pc.count_substring(value, '"').to_numpy(zero_copy_only=False)
                closed = (np.cumsum(quotes) + is_open) % 2 == 0
                # Most lines are records without quotes; they need no parser.
                plain = (quotes == 0) & closed & ~pc.match_substring(value, "\r").to_numpy(
                    zero_copy_only=False)
                plain[0] &= not expects_header
                simple, value = value.filter(pa.array(plain)), value.filter(pa.array(~plain))
                closed = closed[~plain]
                texts, start, records = value.to_pylist(), 0, []
                for stop in np.flatnonzero(closed).tolist():
                    if open_lines or head:
                        record = "\n".join([*open_lines, *texts[start:stop + 1]])
                        if not head:
                            records.append(record)
                        elif not whole:  # began in an earlier block
                            yield piece([record], 0, False)
                        open_lines, head = [], False
                    else:
                        records.append(texts[stop] if stop == start
                                       else "\n".join(texts[start:stop + 1]))
                    start = stop + 1
                open_lines += texts[start:]
                is_open = bool(open_lines) or head
                if not whole:
                    continue
                fields = split_records(records)
                if expects_header and fields:
                    if fields[0] != header:
                        raise ValueError(f"{file_name} has another header than {header}")
                    fields, expects_header = fields[1:], False
                for found in (pa.array(fields, SCHEMA.field(1).type), _split_plain(simple)):
                    yield pa.record_batch([pa.repeat(file_name, len(found)), found],
                                          names=["file_name", "fields"])
        if open_lines and not whole:
            yield piece(open_lines, 0 if head else 1, not head)

    lines = lines.drop("file_name")
    records = lines.mapInArrow(lambda batches: cut(batches, True), RECORD)
    if not any_cut:
        return records

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch.column(0), pa.array(
                split_records(batch.column(1).to_pylist()), SCHEMA.field(1).type)],
                names=["file_name", "fields"])

    # At most two pieces for each block.
    order = Window.partitionBy("file_name").orderBy("block", "part")
    pieces = lines.mapInArrow(lambda batches: cut(batches, False), PIECE).withColumn(
        "record", F.sum(F.col("starts").cast("int")).over(order))
    joined = pieces.groupBy("file_name", "record").agg(F.array_join(F.transform(F.sort_array(
        F.collect_list(F.struct("block", "part", "text"))), lambda p: p["text"]), "\n").alias("text"))
    return records.unionByName(joined.select("file_name", "text").mapInArrow(parse, RECORD))
