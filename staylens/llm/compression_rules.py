"""Quality rules from compression ratios and word statistics.

Repetitive text compresses far better than prose, and encoded or random text
hardly at all.  Each document is compressed with zstandard as a whole and in
fixed chunks, the last of which ends with the text, so that one bad stretch
inside a long document is seen too.  The
accepted band of ratios depends on the length, because short texts carry the
fixed cost of a compressed frame.

Documents that fail the plain word rules (too few words, too many words inside
repeated windows of eight words) are rejected before the bands apply.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from staylens.llm import text as tx
from staylens.sources.tables import load

CHUNK_BYTES = 4096
# (longest text in bytes, lowest and highest accepted ratio of compressed to raw size)
# The upper limits lie between the ratios of prose and of base64 at each length; up to
# 120 bytes the two overlap, so there is none that counts.
BANDS = [(120, 0.30, 4.0), (160, 0.30, 0.96), (200, 0.30, 0.92), (300, 0.25, 0.87),
         (400, 0.25, 0.84), (500, 0.25, 0.81), (800, 0.25, 0.77), (1600, 0.22, 0.74),
         (3200, 0.22, 0.72), (12800, 0.20, 0.72), (float("inf"), 0.15, 0.72)]
CHUNK_BAND = (0.10, 0.74)

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW_WORDS = 8


def repeated_window_words(hashes: np.ndarray, words: tx.Words) -> np.ndarray:
    """Per text, the words that lie in an eight-word window occurring twice or more in it."""
    windows = tx.hash_runs(hashes, WINDOW_WORDS)
    starts = np.flatnonzero(words.text[:len(windows)] == words.text[WINDOW_WORDS - 1:])
    keys = windows[starts] ^ tx.mix(words.text[starts].astype(np.uint64))
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    repeated = starts[np.union1d(order[1:][same], order[:-1][same])]
    steps = np.zeros(len(hashes) + 1, np.int64)
    steps[repeated] += 1
    steps[repeated + WINDOW_WORDS] -= 1
    covered = np.concatenate([[0], np.cumsum(np.cumsum(steps)[:-1] > 0)])
    return covered[words.first[1:]] - covered[words.first[:-1]]


def duplicate_lines(texts: tx.Texts) -> np.ndarray:
    """Per text, the lines holding a word that equal an earlier line."""
    lines = tx.find_words(texts, tx.NOT_LINE_BREAK)
    running = np.concatenate([[0], np.cumsum(tx.NOT_SPACE[texts.data], dtype=np.int64)])
    filled = running[lines.ends] > running[lines.starts]
    owner = lines.text[filled]
    keys = tx.hash_words(texts, lines)[filled] ^ tx.mix(owner.astype(np.uint64))
    _, kept = np.unique(keys, return_index=True)
    total = np.bincount(owner, minlength=len(texts.offsets) - 1)
    return total - np.bincount(owner[kept], minlength=len(total))


def in_band(raw: bytes, compressor: zstandard.ZstdCompressor) -> tuple[float, bool]:
    """Whole-text ratio, and whether it and every chunk lie in their bands.

    A text longer than a chunk is covered to its end: its last bytes form a chunk as well,
    which overlaps the one before.
    """
    if not raw:
        return 1.0, False
    ratio = len(compressor.compress(raw)) / len(raw)
    low, high = next((low, high) for longest, low, high in BANDS if len(raw) <= longest)
    if not low <= ratio <= high:
        return ratio, False
    low, high = CHUNK_BAND
    last = len(raw) - CHUNK_BYTES
    starts = [*range(0, last, CHUNK_BYTES), last] if last >= 0 else []
    return ratio, all(
        low <= len(compressor.compress(raw[k:k + CHUNK_BYTES])) / CHUNK_BYTES <= high
        for k in starts)


def compression_rules(documents: DataFrame, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """Judge every whole text; one output row for each input row.

    Returns the id, ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (the word rules), ``ratio``
    and ``kept``.  A null or empty text has no words, ratio 1 and is not kept.  Rows
    with equal ids are judged one by one; columns other than the two named are ignored.
    """
    symbols = np.isin(tx.BYTES, list(b"#*$%&|<>"))
    source = documents.select(id_column, text_column)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=3)
        for batch in tx.slices(batches, text_column):
            texts = tx.texts_of(batch.column(1))
            words = tx.find_words(texts)
            n_words = words.per_text
            repeated = repeated_window_words(tx.hash_words(texts, words), words)
            failed = (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n_words)
            raw = memoryview(texts.data)
            bands = [in_band(bytes(raw[a:b]), compressor)
                     for a, b in zip(texts.offsets[:-1], texts.offsets[1:])]
            ratio, good = np.array(bands, dtype=float).T
            yield pa.record_batch([
                batch.column(0), n_words.astype(np.int64),
                texts.count((tx.NOT_SPACE & tx.CHARACTER_STARTS)[texts.data]),
                texts.count(symbols[texts.data]), duplicate_lines(texts).astype(np.int64),
                repeated, failed, ~failed & (good > 0), ratio], names=names)

    kind = source.schema[0].dataType.simpleString()
    schema = (f"`{id_column}` {kind}, n_words bigint, word_chars bigint, n_symbols bigint, "
              "n_dup_lines bigint, n_repeat_words bigint, base_failed boolean, kept boolean, "
              "ratio double")
    names = [id_column, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
             "base_failed", "kept", "ratio"]
    return source.mapInArrow(judge, schema)


def document_compression_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word statistics and the quality verdict of every stored document."""
    return compression_rules(load(spark, base_dir, "documents"))
