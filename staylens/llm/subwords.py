"""SentencePiece encoding and decoding with a unigram model.

A text becomes the sequence of pieces with the highest total log score (Viterbi).
Pieces are found with a double-array trie over UTF-8 bytes.  White space is part
of the pieces: in a vocabulary file a marker stands for a space, and one space is put
before the text.  Characters that no piece covers become byte pieces, so
decoding gives back every text exactly.

No piece continues over the start of a space run, so the best sequence of a text is
that of its words put together.  Each batch encodes its distinct words at once,
with numpy stepping through all of them in parallel.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from staylens.llm import text as tx
from staylens.sources.tables import load

MARKER = "▁"
SPACE = 32
FALLBACK_PENALTY = 10.0  # below the lowest piece, for each character written as bytes


class Trie(NamedTuple):
    """Child of state s by byte b is ``base[s] + b`` if ``check`` there is s; 0 is the root."""

    base: np.ndarray
    check: np.ndarray
    piece: np.ndarray  # id of the piece that ends in a state, or -1


class Vocabulary(NamedTuple):
    trie: Trie
    scores: np.ndarray
    byte_ids: np.ndarray  # piece of each byte value
    data: np.ndarray  # bytes of all pieces
    offsets: np.ndarray


def build_trie(pieces: dict[bytes, int]) -> Trie:
    """Lay a trie out in two arrays; states are placed breadth first into the first gap."""
    children: list[dict[int, int]] = [{}]
    ids = [-1]
    for piece, number in pieces.items():
        node = 0
        for byte in piece:
            if byte not in children[node]:
                children[node][byte] = len(children)
                children.append({})
                ids.append(-1)
            node = children[node][byte]
        ids[node] = number
    size = 2 * len(children) + 1024
    base, check, piece = (np.full(size, -1, np.int32) for _ in range(3))
    state = np.zeros(len(children), np.int64)
    free, queue = 257, [0]
    check[0] = 0
    for node in queue:
        at = state[node]
        piece[at] = ids[node]
        if not children[node]:
            continue
        keys = np.fromiter(children[node], np.int64)
        while check[free] >= 0:
            free += 1
        look = free
        while True:  # the first gaps that fit all children, a stretch at a time
            if look + 2048 >= len(check):
                base, check, piece = (np.concatenate([a, np.full(len(a), -1, np.int32)])
                                      for a in (base, check, piece))
            starts = look + np.flatnonzero(check[look:look + 1024] < 0) - keys[0]
            fits = (check[starts[:, None] + keys] < 0).all(axis=1)
            if fits.any():
                start = int(starts[fits.argmax()])
                break
            look += 1024
        base[at] = start
        check[start + keys] = at
        for byte, child in children[node].items():
            state[child] = start + byte
            queue.append(child)
    used = int(np.flatnonzero(check >= 0).max()) + 257
    padded = [np.concatenate([a, np.full(257, -1, np.int32)])[:used] for a in (base, check, piece)]
    padded[0][padded[0] < 0] = used - 257  # a leaf leads to the empty end of the arrays
    return Trie(*padded)


def make_vocabulary(pieces: list[tuple[bytes, float]], byte_ids: np.ndarray,
                    hidden: set[int] = frozenset()) -> Vocabulary:
    """``pieces`` by id, with plain spaces; ``byte_ids`` and ``hidden`` never match text."""
    usable = {p: k for k, (p, _) in enumerate(pieces)
              if p and k not in hidden and k not in set(byte_ids.tolist())}
    for piece in usable:
        if b" " in piece.lstrip(b" "):
            raise ValueError(f"piece {piece!r} has a space after another character")
    texts = [p for p, _ in pieces]
    return Vocabulary(build_trie(usable), np.array([s for _, s in pieces]), byte_ids,
                      np.frombuffer(b"".join(texts), np.uint8),
                      np.concatenate([[0], np.cumsum([len(t) for t in texts])]))


def read_vocabulary(path: str, merge_order: bool = True) -> Vocabulary:
    """Read a SentencePiece model with byte pieces.

    A model trained by merging pairs has no log scores, but its pieces come in the order of
    their frequency.  With ``merge_order`` a piece of rank r then scores -log r, as
    frequencies follow Zipf's law.  Without it, the scores of the file are used.
    """
    model = SentencePieceProcessor(model_file=path)
    pieces, byte_ids, hidden = [], np.zeros(256, np.int64), set()
    rank = 0
    for k in range(len(model)):
        piece = model.id_to_piece(k)
        score = model.get_score(k)
        if model.is_byte(k):
            byte_ids[int(piece[1:-1], 16)] = k
            pieces.append((bytes([int(piece[1:-1], 16)]), 0.0))
            continue
        if model.is_unknown(k) or model.is_control(k) or model.is_unused(k):
            hidden.add(k)
            pieces.append((b"", 0.0))
            continue
        rank += 1
        pieces.append((piece.replace(MARKER, " ").encode(),
                       -float(np.log(rank + 1)) if merge_order else score))
    return make_vocabulary(pieces, byte_ids, hidden)


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of each range, put together."""
    before = np.cumsum(lengths) - lengths
    return np.arange(int(lengths.sum())) + np.repeat(starts - before, lengths)


def _best_pieces(data: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary
                 ) -> tuple[np.ndarray, np.ndarray]:
    """Viterbi over many words at once: all pieces, and the number for each word."""
    trie, scores = vocabulary.trie, vocabulary.scores
    lengths = np.diff(offsets)
    word = np.repeat(np.arange(len(lengths)), lengths)
    end_of = offsets[1:][word]
    lowest = float(scores.min()) - FALLBACK_PENALTY

    # Every piece that starts at any byte; the trie is followed for all bytes in step.
    at, state = np.arange(len(data)), np.zeros(len(data), np.int64)
    found = []
    for length in range(1, int(lengths.max(initial=0)) + 1):
        byte = data[at + length - 1]
        reached = trie.base[state] + byte
        alive = trie.check[reached] == state
        ends = np.where(alive, trie.piece[reached], -1)
        if length == 1:  # bytes without a piece of their own fall back to byte pieces
            found.append((at, 1, np.where(ends >= 0, ends, vocabulary.byte_ids[byte]), np.where(
                ends >= 0, scores[ends], np.where(tx.CHARACTER_STARTS[byte], lowest, 0.0))))
        else:
            hit = ends >= 0
            found.append((at[hit], length, ends[hit], scores[ends[hit]]))
        alive &= at + length < end_of[at]
        at, state = at[alive], reached[alive]
        if not len(at):
            break
    if not found:
        return np.zeros(0, np.int32), np.zeros(len(lengths), np.int64)
    start = np.concatenate([f[0] for f in found])
    size = np.concatenate([np.full(len(f[0]), f[1]) for f in found])
    piece = np.concatenate([f[2] for f in found])
    gain = np.concatenate([f[3] for f in found])

    # Words advance together, by distance from their first byte.  A word of n bytes has n + 1 nodes.
    distance = start - offsets[word[start]]
    order = np.argsort(distance, kind="stable")
    cuts = np.searchsorted(distance[order], np.arange(int(lengths.max()) + 1))
    origin = (start + word[start])[order]
    target, gain, size, piece = origin + size[order], gain[order], size[order], piece[order]
    best = np.full(len(data) + len(lengths), -np.inf)
    best[offsets[:-1] + np.arange(len(lengths))] = 0.0
    last = np.zeros(len(best), np.int64)
    for a, b in zip(cuts[:-1], cuts[1:]):
        total = best[origin[a:b]] + gain[a:b]
        better = np.flatnonzero(total > best[target[a:b]])
        best[target[a:b][better]] = total[better]
        last[target[a:b][better]] = a + better

    # Walk back from the ends of all words in step.
    node = offsets[1:] + np.arange(len(lengths))
    active, steps = np.arange(len(lengths)), []
    first = offsets[:-1] + active
    while len(active := active[node[active] > first[active]]):
        edge = last[node[active]]
        steps.append((active, piece[edge]))
        node[active] = origin[edge]
    owner = np.concatenate([s[0] for s in reversed(steps)])
    chosen = np.concatenate([s[1] for s in reversed(steps)])
    return (chosen[np.argsort(owner, kind="stable")].astype(np.int32),
            np.bincount(owner, minlength=len(lengths)))


def encode(texts: tx.Texts, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """All pieces of several texts, and the offset of each text; empty texts have none."""
    filled = np.diff(texts.offsets) > 0
    data = np.insert(texts.data, texts.offsets[:-1][filled], SPACE)
    offsets = texts.offsets + np.concatenate([[0], np.cumsum(filled)])
    if not len(data):
        return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
    space = data == SPACE
    begins = space & np.concatenate([[True], ~space[:-1]])
    begins[offsets[:-1][filled]] = True
    starts = np.flatnonzero(begins)
    words = tx.Words(starts, np.append(starts[1:], len(data)), starts, starts)
    hashes = tx.hash_words(tx.Texts(data, offsets), words)
    _, sample, which = np.unique(hashes, return_index=True, return_inverse=True)
    lengths = (words.ends - words.starts)[sample]
    pieces, counts = _best_pieces(data[_ranges(starts[sample], lengths)],
                                  np.concatenate([[0], np.cumsum(lengths)]), vocabulary)
    firsts = np.cumsum(counts) - counts
    running = np.concatenate([[0], np.cumsum(counts[which])])
    return (pieces[_ranges(firsts[which], counts[which])],
            running[np.searchsorted(starts, offsets)])


def decode(pieces: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary) -> tx.Texts:
    """Texts of piece sequences, without the space put before each."""
    lengths = np.diff(vocabulary.offsets)[pieces]
    data = vocabulary.data[_ranges(vocabulary.offsets[pieces], lengths)]
    ends = np.concatenate([[0], np.cumsum(lengths)])[offsets]
    filled = np.diff(ends) > 0
    return tx.Texts(np.delete(data, ends[:-1][filled]),
                    ends - np.concatenate([[0], np.cumsum(filled)]))


def encode_documents(documents: DataFrame, vocabulary: Vocabulary, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """Encode every whole text and decode it again; one output row for each input row.

    Returns the id, ``pieces`` (ids), ``n_pieces`` and ``restored`` (decoding gave the same
    text).  A null or empty text has no pieces.  Rows with equal ids are encoded one by one;
    columns other than the two named are ignored.
    """
    source = documents.select(id_column, text_column)
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)
    names = [id_column, "pieces", "n_pieces", "restored"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tx.slices(batches, text_column):
            texts = tx.texts_of(batch.column(1))
            pieces, offsets = encode(texts, shared.value)
            back = decode(pieces, offsets, shared.value)
            if np.array_equal(back.offsets, texts.offsets):
                wrong = texts.count(back.data != texts.data) > 0
            else:
                wrong = np.array([
                    not np.array_equal(back.data[a:b], texts.data[c:d]) for a, b, c, d in zip(
                        back.offsets, back.offsets[1:], texts.offsets, texts.offsets[1:])])
            yield pa.record_batch([
                batch.column(0), pa.ListArray.from_arrays(offsets.astype(np.int32), pieces),
                np.diff(offsets), ~wrong], names=names)

    kind = source.schema[0].dataType.simpleString()
    return source.mapInArrow(
        run, f"`{id_column}` {kind}, pieces array<int>, n_pieces bigint, restored boolean")


def document_pieces(spark: SparkSession, base_dir: str, model: str | None = None) -> DataFrame:
    """Pieces of every stored document.

    ``model`` is the path of a SentencePiece model, by default ``piece_bpe_32k.model`` in the
    folder that the environment variable TOKENIZER_DIR names.
    """
    path = model or os.path.join(tx.tokenizer_folder(), "piece_bpe_32k.model")
    return encode_documents(load(spark, base_dir, "documents"), read_vocabulary(path))
