"""Words and hashes of whole Arrow text columns, computed with numpy.

Texts of a batch are seen as one flat byte array with the offset of each text.
A word is a run of bytes of a given class; separators are always ASCII, so byte
runs never cut a UTF-8 character.  Word hashes are 64-bit and the same in every
process, so they can be compared across tasks.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20  # texts handled at once; bounds the size of numpy's temporary arrays

BYTES = np.arange(256)
SPACES = np.isin(BYTES, [32, 9, 10, 11, 12, 13])
NOT_SPACE = ~SPACES
NOT_LINE_BREAK = BYTES != 10
LETTERS_AND_DIGITS = ((BYTES >= 0x30) & (BYTES <= 0x39)) | ((BYTES >= 0x61) & (BYTES <= 0x7A)) \
    | ((BYTES >= 0x41) & (BYTES <= 0x5A)) | (BYTES >= 0x80)
LOWER = np.where((BYTES >= 65) & (BYTES <= 90), BYTES + 32, BYTES).astype(np.uint8)
CHARACTER_STARTS = (BYTES & 0xC0) != 0x80

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (a bijection), so that similar inputs give unrelated outputs."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix((BYTES + 1).astype(np.uint64) * np.uint64(_BASE))


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < size:
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"][:size], _powers["down"][:size]


class Texts(NamedTuple):
    """Flat bytes of several texts; text i is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    def count(self, per_byte: np.ndarray) -> np.ndarray:
        """For each text, how many of its bytes are marked in ``per_byte``."""
        running = np.concatenate([[0], np.cumsum(per_byte, dtype=np.int64)])
        return running[self.offsets[1:]] - running[self.offsets[:-1]]


class Words(NamedTuple):
    """Runs of bytes in order; text i has the runs ``first[i]`` to ``first[i + 1] - 1``."""

    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    first: np.ndarray

    @property
    def per_text(self) -> np.ndarray:
        return np.diff(self.first)


def texts_of(column: pa.Array) -> Texts:
    """View a string column as flat bytes; a null counts as an empty text."""
    column = pc.fill_null(column, "") if column.null_count else column
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64 if wide else np.int32)
    ends = ends[column.offset:column.offset + len(column) + 1].astype(np.int64)
    if not len(column) or data is None:
        return Texts(np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64))
    return Texts(np.frombuffer(data, np.uint8)[ends[0]:ends[-1]], ends - ends[0])


def slices(batches: Iterator[pa.RecordBatch], text: str,
           size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``size`` bytes of text, or one longer text."""
    for batch in batches:
        column = batch.column(batch.schema.get_field_index(text))
        sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for begin, end in zip(cuts[:-1], cuts[1:]):
            if end > begin:
                yield batch.slice(begin, end - begin)


def find_words(texts: Texts, member: np.ndarray = NOT_SPACE) -> Words:
    """Find the longest runs of bytes whose class is set in ``member`` (256 booleans)."""
    inside = member[texts.data]
    padded = np.concatenate([[False], inside, [False]])
    begins, stops = inside & ~padded[:-2], inside & ~padded[2:]
    edges = texts.offsets[(texts.offsets > 0) & (texts.offsets < len(texts.data))]
    begins[edges] |= inside[edges]
    stops[edges - 1] |= inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    first = np.searchsorted(starts, texts.offsets)
    return Words(starts, ends, np.repeat(np.arange(len(first) - 1), np.diff(first)), first)


def hash_words(texts: Texts, words: Words, fold: np.ndarray | None = None) -> np.ndarray:
    """64-bit hash of each run; ``fold`` maps bytes first (``LOWER`` to ignore A-Z case)."""
    up, down = _power_tables(len(texts.data) + 1)
    values = _BYTE_VALUES if fold is None else _BYTE_VALUES[fold]
    running = np.zeros(len(texts.data) + 1, np.uint64)
    np.cumsum(values[texts.data] * up[:-1], out=running[1:])
    return mix((running[words.ends] - running[words.starts]) * down[words.starts])


def hash_runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of each ``length`` consecutive word hashes; crosses texts, so mask before use."""
    total = np.zeros(max(0, len(hashes) - length + 1), np.uint64)
    for k in range(length):
        total = total * np.uint64(_BASE) + hashes[k:k + len(total)]
    return mix(total)


def unused_names(columns: list[str], *names: str) -> list[str]:
    """``names`` with as many underscores before them as set them apart from all columns."""
    taken, mark = {c.lower() for c in columns}, "_"
    while not taken.isdisjoint((mark + name).lower() for name in names):
        mark += "_"
    return [mark + name for name in names]


def tokenizer_folder() -> str:
    """The folder of tokenizer files that the environment variable TOKENIZER_DIR names."""
    if not os.environ.get("TOKENIZER_DIR"):
        raise RuntimeError("set the environment variable TOKENIZER_DIR to the folder that holds "
                           "the tokenizer files, or pass their path")
    return os.environ["TOKENIZER_DIR"]
