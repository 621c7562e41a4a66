"""Language-model scores against exact counts in plain dictionaries."""

import collections
import math
import random

import numpy as np
import pytest

from staylens.llm import language_model as lm

SCHEMA = "doc_id bigint, text string, score string"


def made_up_texts(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    names = [f"Word{k}" for k in range(60)]
    return [" ".join(names[min(59, int(rng.expovariate(0.1)))] + rng.choice(["", "", "s"])
                     for _ in range(rng.randrange(1, 80))) for _ in range(count)]


def tokens_of(text):
    return ["<s>"] * lm.WORDS + (text or "").lower().split() + ["</s>"]


def sequences(texts, length):
    """Sequences ending at a token or at the last start mark."""
    return collections.Counter(
        tuple(t[k - length + 1:k + 1]) for t in map(tokens_of, texts)
        for k in range(lm.WORDS - 1, len(t)))


def plain_scores(texts, training, least):
    counts = [sequences(training, n) for n in range(1, lm.WORDS + 1)]
    words = {w: n for w, n in counts[0].items() if w != ("<s>",)}
    total, distinct = sum(words.values()), len(words)
    rare = [n for n in words.values() if n < least]
    unlisted = sum(rare) / len(rare) if rare else 0.0

    def rounded(sequence):
        n = counts[len(sequence) - 1][sequence]
        return least * 1.5 * 2 ** math.floor(math.log2(n / least) + 1e-9) - 0.5 if n >= least else 0

    def share(n):
        return (n + 0.5) / (total + 0.5 * (distinct + 1))

    for text in texts:
        t = tokens_of(text)
        base = score = known = 0
        for k in range(lm.WORDS, len(t)):
            chance = share(rounded((t[k],)) or unlisted)
            for n in range(2, lm.WORDS + 1):
                before = rounded(tuple(t[k - n + 1:k]))
                seen = min(before, rounded(tuple(t[k - n + 1:k + 1])))
                chance = (seen + lm.CONTEXT_WEIGHT * chance) / (before + lm.CONTEXT_WEIGHT)
            score += math.log10(chance)
            base += math.log10(share(words.get((t[k],), 0)))
            known += (t[k],) in words
        yield len(t) - lm.WORDS, known, total, base, score


@pytest.mark.parametrize("least_share, common_share", [(2e-8, 1e-6), (2e-8, 0.02), (4e-4, 0.02)])
def test_scores_match_exact_counts(spark, monkeypatch, least_share, common_share):
    monkeypatch.setattr(lm, "PART_LEVELS", 1000)
    monkeypatch.setattr(lm, "PART_TOKENS", 5000)
    training = [*made_up_texts(300, 1), None, ""]
    texts = [*made_up_texts(60, 2), None, "", "unseen words", *training[:20]]
    source = spark.createDataFrame([(k, t, "") for k, t in enumerate(training)], SCHEMA)
    # With 24 probes no unseen sequence looks seen.
    model, words = lm.train(source, "text", least_share, common_share, probes=24)
    rows = spark.createDataFrame([(k or None, t, "") for k, t in enumerate(texts)], SCHEMA)
    got = sorted(lm.score_documents(rows, model, words).collect(), key=lambda r: r["doc_id"] or 0)
    for row, expected in zip(got, plain_scores(texts, training, least=1), strict=True):
        assert tuple(row)[1:4] == expected[:3]
        assert tuple(row)[4:] == pytest.approx(expected[3:])


def test_unseen_sequences_rarely_look_seen(spark):
    counts = spark.range(200_000).selectExpr("xxhash64(id) AS key", "1 + pmod(id, 9) AS n")
    filled = lm.build_filter(counts, 1)
    rows = counts.toPandas()
    levels = filled.levels(rows["key"].to_numpy().view(np.uint64))
    expected = np.floor(np.log2(rows["n"])) + 1
    assert (levels >= expected).all() and (levels == expected).mean() > 0.97
    others = np.random.default_rng(1).integers(0, 2 ** 63, 100_000).astype(np.uint64)
    assert (filled.levels(others) > 0).mean() < 0.025


def test_no_training_texts(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    model, words = lm.train(nothing)
    rows = spark.createDataFrame([(1, "a word", ""), (2, None, "")], SCHEMA)
    got = lm.score_documents(rows, model, words).orderBy("doc_id").collect()
    assert [(r["n_tokens"], r["n_known"], r["base_score"]) for r in got] == [(3, 0, 0), (1, 0, 0)]
    assert lm.score_documents(nothing, model, words).collect() == []
