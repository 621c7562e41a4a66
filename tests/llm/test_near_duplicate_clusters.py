"""Components of many copies of one text, each changed more or less, against all pairs."""

import random

import pytest

from staylens.llm.near_duplicates import Similarity, near_duplicates


def changed_copies(rng, copies):
    """Made-up copies: words replaced, left out or put in at random places."""
    template = [f"word{k}" for k in range(150)]
    for copy in range(copies):
        words = list(template)
        for edit in range(rng.choice([0, 1, 2, 3, 4, 5, 5, 6, 6])):
            at = rng.randrange(len(words))
            words[at:at + rng.choice([0, 1, 1])] = rng.choice(
                [[], [f"new{copy}-{edit}"], [f"shared{rng.randrange(5)}"]])
        yield " ".join(words)


def components(texts, like):
    sets = [{tuple(w[k:k + like.words]) for k in range(max(1, len(w) - like.words + 1))}
            for w in map(str.split, texts)]
    label = list(range(len(sets)))

    def top(k):
        while label[k] != k:
            k = label[k]
        return k

    for a in range(len(sets)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= like.percent * len(sets[a] | sets[b]):
                first, second = sorted((top(a), top(b)))
                label[second] = first
    return [top(k) for k in range(len(sets))]


@pytest.mark.parametrize("like, seed", [(Similarity(), 1), (Similarity(3, 90), 2)])
def test_components_of_changed_copies_match_all_pairs(spark, like, seed):
    rng = random.Random(seed)
    texts = [*changed_copies(rng, 260), *(f"alone {k} in the harbour" for k in range(20))]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = near_duplicates(rows, like).orderBy("doc_id").collect()
    expected = components(texts, like)
    assert [r["component_id"] for r in got] == expected
    assert 40 < len(set(expected)) < 240
