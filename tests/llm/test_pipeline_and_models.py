"""The classifiers on held-out rows, exact copies by brute force, and the whole pipeline."""

import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from staylens.llm import quality, toxicity
from staylens.llm.exact_copies import find_copies, track_texts

# Names that the operators also use inside.
CLASHING = ["id", "label", "weight", "node", "component_id", "size", "taken", "target", "epochs",
            "file", "row", "keep", "text_sha256", "score", "copies", "source_size"]
TEXTS = ["Same text", "same TEXT", "", None, "É alone", "é alone", "same text", "x" * 50_000]


def _ascii_lower(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


def test_exact_copies_match_brute_force(spark, scratch):
    rows = [(k, t) for k, t in enumerate(TEXTS)] + [(2, ""), (None, "é alone")]
    path = os.path.join(scratch, "copies")
    spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3).write.parquet(path)
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(_ascii_lower(text), []).append(doc_id)
    expected = []
    for text, ids in groups.items():
        keep = max(-1 if k is None else k for k in ids)
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected += [(-1 if k is None else k, keep, len(ids), digest) for k in ids]
    got = find_copies(spark, path).collect()
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.keep_id, r.group_size, r.text_sha256)
                  for r in got) == sorted(expected)
    assert sum(r.kept for r in got) == len(groups)


def test_resumed_run_takes_files_with_an_old_time(spark, scratch):
    path, state, updates = (os.path.join(scratch, "late", name) for name in ("in", "state", "out"))
    for text in ("first", "second"):
        known = set(os.listdir(path)) if os.path.isdir(path) else set()
        spark.createDataFrame([(1, text)], "doc_id bigint, text string").coalesce(1).write.mode(
            "append").parquet(path)
        if known:
            for name in set(os.listdir(path)) - known:
                os.utime(os.path.join(path, name), (10 ** 9, 10 ** 9))
        found = track_texts(spark, path, state, updates)
    assert found.count() == 2


def _labelled(good, bad, count=300):
    """Made-up documents of words from one of two lists, with label 1 for ``bad``."""
    rng = random.Random(3)
    shared = "the a house river walked under morning with".split()
    rows = []
    for k in range(count):
        own = bad if k % 2 else good
        words = [rng.choice(own if rng.random() < 0.3 else shared) for _ in range(40)]
        rows.append((k, " ".join(words) + ".", k % 2))
    return rows


@pytest.mark.parametrize("model, label", [(quality, "quality"), (toxicity, "toxic")])
def test_classifiers_on_held_out_rows(spark, model, label):
    rows = _labelled(["lamp", "garden", "letter"], ["grumblewort", "snagfoot", "blightling"])
    documents = spark.createDataFrame([r[:2] for r in rows], "doc_id bigint, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows], f"doc_id bigint, {label} int")
    # Columns of the documents never mix with those of the labels.
    documents = documents.withColumns({"label": F.lit("z"), "weight": F.lit(None).cast("string")})
    trained = model.train(documents, labels, F.col("doc_id") % 3 != 0)
    scored = {r.doc_id: r.score for r in model.score_documents(documents, trained).collect()}
    held_out = [r for r in rows if r[0] % 3 == 0]
    assert sum((scored[k] >= 0.5) == bool(y) for k, _, y in held_out) >= 0.95 * len(held_out)
    odd = spark.createDataFrame([(1, None), (None, ""), (1, "\n"), (1, "a" * 100_000)], "doc_id bigint, text string")
    assert all(0 <= r.score <= 1 for r in model.score_documents(odd, trained).collect())


def test_pipeline_on_odd_rows(spark, scratch):
    rng = random.Random(9)
    words = [f"w{k}" for k in range(400)]
    prose = [" ".join(rng.choices(words, k=60)) for _ in range(30)]
    texts = prose + [prose[0].upper(), prose[1] + " end", prose[2], None, ""]
    rows = [(k, t, "en", None if k % 7 == 0 else f"s{k % 3}", None) for k, t in enumerate(texts)]
    rows += [rows[3], (None, prose[4] + " last", None, None, None)]
    documents = spark.createDataFrame(
        rows, "doc_id bigint, text string, lang string, source string, n_chars int")
    base = os.path.join(scratch, "pipeline")
    documents.withColumns({c: F.lit("extra") for c in CLASHING}).write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(f"{base}/labels.parquet")
    current = spark.read.parquet(f"{base}/documents.parquet")
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        result = stage(spark, current, base)
        if number < len(corpus_pipeline.STAGES) - 1:
            assert result.columns == current.columns
        result.write.parquet(f"{base}/stage-{number}")
        current = spark.read.parquet(f"{base}/stage-{number}")
        if number == 2:  # one document of each group of equal or similar texts is left
            assert current.where("text != ''").count() == len(prose)
    assert current.count() > 0 and current.where("not restored").isEmpty()
    assert stage(spark, documents.limit(0), base).isEmpty()
