"""Stages of the corpus pipeline keep columns whose names are like those of their own helpers."""

from staylens.llm.exact_copies import drop_copies
from staylens.llm.mixture import mixed_documents
from staylens.llm.near_duplicates import drop_near_duplicates

HELPERS = ["_set", "_node", "_id", "_file", "_row", "_source", "_epochs", "_end", "_times", "_copy"]


def test_helper_names_may_be_columns(spark):
    rows = [(k, f"text number {k} of the made up rows", "a", *range(len(HELPERS))) for k in range(4)]
    documents = spark.createDataFrame(
        rows, "doc_id bigint, text string, source string, " + ", ".join(f"{c} bigint" for c in HELPERS))
    for stage in (drop_copies, drop_near_duplicates, mixed_documents):
        kept = stage(documents)
        assert kept.columns == documents.columns
        assert {tuple(r) for r in kept.collect()} <= set(rows) and not kept.isEmpty()
