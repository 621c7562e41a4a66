"""Which tokens of two tokenizers stand for the same text, counted over a whole corpus.

Both tokenizers cut a text at byte offsets.  Where both cut, the tokens between two such
offsets form a group, and the two tokens that end there are linked.  How often two ids are
linked in the corpus tells how well they correspond.

The links don't fit in memory, so they are counted externally:

1. Documents are encoded in blocks.  The links of a block are sorted by the second tokenizer's
   id, then by the first's, dealt into runs by the leading bits of the second's id, and
   compressed with zstandard.  A run holds its distinct pairs with their counts apart from
   the documents that each pair occurs in.
2. Runs of the same id range meet in one task, a bounded number at once, and a k-way heap
   merge adds up each pair.  Partial sums of the same pair are then added.
3. Two linked tokens end at the same byte, so the shorter is the end of the longer.  A vocabulary
   has few such pairs, whatever the size of the corpus, and so the counts can be broadcast.
4. As pairs are sorted by the second id, the highest count of each is one pass over them.
   Each block's runs are then read again in that order, beside the counts, and what each
   pair contributes goes back to the documents of the block.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
from collections.abc import Iterator
from functools import cache
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from staylens.llm import text as tx
from staylens.session import new_work_dir
from staylens.sources.tables import load

BLOCK_BYTES = 1 << 21  # text of the documents encoded as one block, about
RANGES = 16  # id ranges that links are dealt into
RUNS_AT_ONCE = 512  # runs merged by one task
SHIFT = 1 << 32  # a pair is the second id times this, plus the first id

# How byte-level vocabularies cut a text into words, and the most white space that
# the pattern can take in one run.
WORD_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
LONG_SPACE = 200_000
LARGEST_ID = (1 << 17) - 1  # ids of both vocabularies are at most this
MARKER = "▁"  # stands for a space in pieces

def _byte_letters() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class Vocabulary(NamedTuple):
    """Bytes of all tokens, by id."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, tokens: list[bytes]) -> "Vocabulary":
        return cls(np.frombuffer(b"".join(tokens), np.uint8),
                   np.concatenate([[0], np.cumsum([len(t) for t in tokens])]))

    def spell(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The joined bytes of tokens, and where each of them ends."""
        sizes = np.diff(self.offsets)[ids]
        ends = np.cumsum(sizes)
        place = np.arange(int(sizes.sum())) + np.repeat(self.offsets[ids] - ends + sizes, sizes)
        return self.data[place], ends


class Tokenizers:
    """A byte-level tokenizer (A) and a SentencePiece model with byte pieces (B)."""

    def __init__(self, a_path: str, b_path: str):
        self.slow = Tokenizer.from_file(a_path)
        self.slow.encode_special_tokens = True  # their strings in a text are plain text
        with open(a_path, encoding="utf-8") as file:
            model = json.load(file)["model"]["vocab"]
        letters = _byte_letters()
        tokens = {number: bytes(letters[c] for c in token) for token, number in model.items()
                  if all(c in letters for c in token)}
        special = self.slow.get_added_tokens_decoder()
        # Merges are numbered in the order in which they apply, so ids serve as ranks.
        self.fast = tiktoken.Encoding("a", pat_str=WORD_PATTERN, special_tokens={}, mergeable_ranks={
            token: number for number, token in tokens.items() if number not in special})
        self.a = Vocabulary.of([tokens.get(k, b"") for k in range(max(tokens) + 1)])
        self.pieces = SentencePieceProcessor(model_file=b_path)
        self.b = Vocabulary.of([
            bytes([int(piece[3:5], 16)]) if self.pieces.is_byte(k)
            else piece.replace(MARKER, " ").encode()
            for k, piece in enumerate(self.pieces.id_to_piece(list(range(len(self.pieces)))))])

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids by A of a space and the text, and by B, which puts the space there itself."""
        spaced = " " + text
        if len(text) > LONG_SPACE and re.search(r"\s{%d}" % LONG_SPACE, text):
            first = self.slow.encode(spaced, add_special_tokens=False).ids
        else:
            first = self.fast.encode_ordinary(spaced)
        return np.array(first, np.int64), np.array(self.pieces.encode(text), np.int64)


@cache
def load_tokenizers(a_path: str, b_path: str) -> Tokenizers:
    """The two tokenizers, read once in each Python worker."""
    return Tokenizers(a_path, b_path)


class Aligned(NamedTuple):
    """Tokens of one text: ids, the group of each, and the linked ids."""

    a: np.ndarray
    b: np.ndarray
    group_a: np.ndarray
    group_b: np.ndarray
    linked_a: np.ndarray
    linked_b: np.ndarray


NOTHING = Aligned(*[np.zeros(0, np.int64)] * 6)


def align(text: str | None, tokenizers: Tokenizers) -> Aligned:
    """Groups and links of a text; none if a tokenizer doesn't give the whole text back."""
    if not text:
        return NOTHING
    a, b = tokenizers.encode(text)
    whole = np.frombuffer(b" " + text.encode(), np.uint8)
    (data_a, ends_a), (data_b, ends_b) = tokenizers.a.spell(a), tokenizers.b.spell(b)
    if not (np.array_equal(data_a, whole) and np.array_equal(data_b, whole)):
        return NOTHING
    cuts, at_a, at_b = np.intersect1d(ends_a, ends_b, assume_unique=True, return_indices=True)
    return Aligned(a, b, np.searchsorted(cuts, ends_a), np.searchsorted(cuts, ends_b),
                   a[at_a], b[at_b])


def groups_text(found: Aligned) -> str:
    """``a1,a2|b1;a3|b2,b3``: the ids of each group in order."""
    names = _spelled_ids()
    texts = np.empty(len(found.a) + len(found.b), object)
    for ids, groups, others, side, mark in (
            (found.a, found.group_a, found.group_b, "left", 1),
            (found.b, found.group_b, found.group_a, "right", 2)):
        ends_group = np.append(np.diff(groups) > 0, True)
        place = np.arange(len(ids)) + np.searchsorted(others, groups, side)
        texts[place] = names[np.where(ends_group, mark, 0), ids]
    return "".join(texts.tolist())[:-1]


@cache
def _spelled_ids() -> np.ndarray:
    """Each id as text, followed by each of the three separators."""
    return np.array([[f"{k}{mark}" for k in range(LARGEST_ID + 1)] for mark in ",|;"], object)


def _packed(numbers: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(level=3).compress(numbers.astype("<i8").tobytes())


def _unpacked(run: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(run), "<i8")


def _make_runs(pair: np.ndarray, document: np.ndarray, last_id: int) -> list[dict]:
    """Runs of one block: sorted distinct pairs with counts, and the documents of each."""
    order = np.lexsort([document, pair])
    pair, document = pair[order], document[order]
    width = (last_id // RANGES + 1) * SHIFT
    runs = []
    for k, (begin, end) in enumerate(zip(cuts := np.searchsorted(
            pair, np.arange(RANGES + 1) * width), cuts[1:])):
        if end > begin:
            pairs, counts = np.unique(pair[begin:end], return_counts=True)
            steps = np.diff(pairs, prepend=0)  # small numbers compress well
            runs.append({"range": k, "pairs": _packed(np.concatenate([steps, counts])),
                         "documents": _packed(document[begin:end])})
    return runs


def _read_pairs(run: bytes) -> tuple[np.ndarray, np.ndarray]:
    steps, counts = _unpacked(run).reshape(2, -1)
    return np.cumsum(steps), counts


def _merge(runs: pa.Table) -> pa.Table:
    """Add up the counts of each pair over many sorted runs."""
    def stream(run: bytes) -> Iterator[tuple[int, int]]:
        pairs, counts = _read_pairs(run)
        return zip(pairs.tolist(), counts.tolist())

    merged = heapq.merge(*(stream(run) for run in runs["pairs"].to_pylist()))
    sums = [(pair, sum(n for _, n in same)) for pair, same in groupby(merged, itemgetter(0))]
    return pa.table({"pair": pa.array([s[0] for s in sums], pa.int64()),
                     "links": pa.array([s[1] for s in sums], pa.int64())})


BLOCK = ("documents array<struct<id:{kind},n_a:bigint,n_b:bigint,n_groups:bigint,n_links:bigint,"
         "groups_sha256:string>>, runs array<struct<range:int,pairs:binary,documents:binary>>")
RESULT = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, " \
         "count_sum bigint, groups_sha256 string"


def align_documents(documents: DataFrame, a_path: str, b_path: str, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Compare how two tokenizers cut every whole text; one output row for each input row.

    ``a_path`` is the JSON file of a byte-level tokenizer, ``b_path`` a SentencePiece model with
    byte pieces; every worker must be able to read both.  Returns the id, the numbers of
    tokens (``n_a``, ``n_b``), groups and links, ``n_best`` (links that are as frequent in the
    corpus as any of their B id), ``count_sum`` (sum of the corpus-wide counts of the links) and
    ``groups_sha256``, the digest of all groups (see ``groups_text``).

    Null and empty texts, and texts that a tokenizer doesn't give back unchanged, have no
    tokens: all numbers are 0 and the digest is empty.  Rows with equal ids count one by one,
    null ids are kept, and other columns are ignored.
    """
    spark = documents.sparkSession
    source = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = source.schema["id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = load_tokenizers(a_path, b_path)
        last_id = len(tokenizers.b.offsets)
        for batch in tx.slices(batches, "text", BLOCK_BYTES):
            rows, pairs, sizes = [], [], []
            for number, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = align(text.as_py(), tokenizers)
                digest = hashlib.sha256(groups_text(found).encode()).hexdigest() if len(found.a) else ""
                rows.append({"id": number, "n_a": len(found.a), "n_b": len(found.b),
                             "n_groups": len(found.linked_a), "n_links": len(found.linked_a),
                             "groups_sha256": digest})
                pairs.append(found.linked_b * SHIFT + found.linked_a)
                sizes.append(len(found.linked_a))
            runs = _make_runs(np.concatenate(pairs), np.repeat(np.arange(len(rows)), sizes), last_id)
            yield pa.RecordBatch.from_pylist([{"documents": rows, "runs": runs}], schema=pa.schema([
                ("documents", pa.list_(pa.struct([
                    ("id", batch.schema.field(0).type),
                    *((name, pa.int64()) for name in ("n_a", "n_b", "n_groups", "n_links")),
                    ("groups_sha256", pa.string())]))),
                ("runs", pa.list_(pa.struct([("range", pa.int32()), ("pairs", pa.binary()),
                                             ("documents", pa.binary())])))]))

    path = os.path.join(new_work_dir(spark, "alignment"), "blocks")
    source.mapInArrow(encode, BLOCK.format(kind=kind)).write.parquet(path)
    blocks = spark.read.schema(BLOCK.format(kind=kind)).parquet(path)

    runs = blocks.select(F.explode("runs").alias("run")).select("run.range", "run.pairs")
    per_range = runs.groupBy("range").count().agg(F.max("count")).first()[0] or 0
    part = F.pmod(F.xxhash64("pairs"), F.lit(per_range // RUNS_AT_ONCE + 1))
    counts = (runs.groupBy("range", part.alias("part"))
              .applyInArrow(_merge, "pair bigint, links bigint")
              .groupBy("pair").agg(F.sum("links").alias("links")).orderBy("pair").toArrow())
    pair, links = counts["pair"].to_numpy(), counts["links"].to_numpy()
    firsts = np.flatnonzero(np.diff(pair // SHIFT, prepend=-1))
    highest = np.repeat(np.maximum.reduceat(links, firsts) if len(pair) else links,
                        np.diff(np.append(firsts, len(pair))))
    shared = spark.sparkContext.broadcast((pair, links, links == highest))

    def contribute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, links, best = shared.value
        for batch in batches:
            for documents, runs in zip(batch.column(0), batch.column(1)):
                rows = pa.RecordBatch.from_struct_array(documents.values)
                n_best, count_sum = np.zeros((2, rows.num_rows), np.int64)
                for run in runs.as_py():
                    found, counts = _read_pairs(run["pairs"])
                    at = np.repeat(np.searchsorted(pair, found), counts)
                    document = _unpacked(run["documents"])
                    np.add.at(n_best, document, best[at])
                    np.add.at(count_sum, document, links[at])
                yield pa.record_batch(
                    [*rows.columns[:5], n_best, count_sum, rows.column(5)],
                    names=[id_column, "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                           "groups_sha256"])

    return blocks.mapInArrow(contribute, f"`{id_column}` {kind}, {RESULT}")


def document_alignment(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """A byte-level and a SentencePiece tokenizer compared on every stored document.

    ``folder`` holds ``byte_bpe_50k.json`` and ``piece_bpe_32k.model``; by default the folder
    that the environment variable TOKENIZER_DIR names.
    """
    folder = folder or tx.tokenizer_folder()
    return align_documents(load(spark, base_dir, "documents"),
                           os.path.join(folder, "byte_bpe_50k.json"),
                           os.path.join(folder, "piece_bpe_32k.model"))
