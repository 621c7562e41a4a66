"""Aligned tokens against a plain version that looks at single tokens."""

import collections
import hashlib
import os

import pytest
import sentencepiece
from tokenizers import Tokenizer

from staylens.llm import alignment

TEXTS = ["The tide turned; the harbour lights went out.", "the the the", None, "", " ",
         "Ünïcode, 漢字 and \U0001F600!", "line\nbreaks\tand  double  spaces ", "a▁b is not given back",
         "<s>plain</s><|endoftext|>", "x" * 3000, "The tide turned; the harbour lights went out."]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def plain(texts, files):
    """Tokens with their bytes by the tokenizers' own functions, and links by comparing all ends."""
    first = Tokenizer.from_file(files[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=files[1])
    letters = alignment._byte_letters()
    found = []
    for text in texts:
        whole = (" " + (text or "")).encode()
        a = [(k, bytes(letters[c] for c in first.id_to_token(k)))
             for k in first.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(k, bytes([int(p[3:5], 16)]) if second.is_byte(k) else p.replace("▁", " ").encode())
             for k, p in ((k, second.id_to_piece(k)) for k in second.encode(text or ""))]
        if not text or b"".join(t for _, t in a) != whole or b"".join(t for _, t in b) != whole:
            found.append(([], [], []))
            continue
        ends = [[], []]
        for side, tokens in enumerate((a, b)):
            at = 0
            for _, token in tokens:
                at += len(token)
                ends[side].append(at)
        links = [(k, i) for k, x in enumerate(ends[0]) for i, y in enumerate(ends[1]) if x == y]
        groups, last = [], (0, 0)
        for k, i in links:
            groups.append(",".join(str(t[0]) for t in a[last[0]:k + 1]) + "|"
                          + ",".join(str(t[0]) for t in b[last[1]:i + 1]))
            last = k + 1, i + 1
        found.append((a, b, [(a[k][0], b[i][0]) for k, i in links], ";".join(groups)))
    counts = collections.Counter(pair for f in found for pair in f[2])
    best = collections.Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return [(len(f[0]), len(f[1]), len(f[2]), len(f[2]), sum(counts[p] == best[p[1]] for p in f[2]),
             sum(counts[p] for p in f[2]),
             hashlib.sha256(f[3].encode()).hexdigest() if f[0] else "") for f in found]


@pytest.mark.parametrize("limits", [(1 << 21, 512), (40, 1)])
def test_alignment_matches_a_plain_version(spark, files, monkeypatch, limits):
    monkeypatch.setattr(alignment, "BLOCK_BYTES", limits[0])
    monkeypatch.setattr(alignment, "RUNS_AT_ONCE", limits[1])
    rows = [(k, text, 0) for k, text in enumerate(TEXTS)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, runs int").repartition(3)
    got = sorted(tuple(r) for r in alignment.align_documents(documents, *files).collect())
    assert [r[1:] for r in got] == plain(TEXTS, files)


def test_no_documents(spark, files):
    documents = spark.createDataFrame([], "doc_id string, text string")
    assert alignment.align_documents(documents, *files).collect() == []


def test_very_long_white_space(files):
    found = alignment.align(" " * 1_000_000 + "end", alignment.load_tokenizers(*files))
    assert len(found.a) > 0 and found.group_a[-1] == found.group_b[-1]


def test_missing_folder_is_named(spark, monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(RuntimeError, match="TOKENIZER_DIR"):
        alignment.document_alignment(spark, "nowhere")
