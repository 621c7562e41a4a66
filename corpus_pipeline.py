"""From raw documents to token ids for training, in five stages.

Every stage is a function of (spark, documents, base_dir) returning the documents that
go on; ``base_dir`` holds the stored tables, of which only ``labels`` is read.  ``run``
writes each stage's result as Parquet and reads it again, so a stage never repeats the
work of an earlier one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm import exact_copies, mixture, near_duplicates, quality, subwords
from staylens.llm.text import tokenizer_folder
from staylens.session import new_work_dir
from staylens.sources.tables import load


def keep_good_quality(spark: SparkSession, documents: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, trained on the labels, rejects."""
    model = quality.train(documents, load(spark, base_dir, "labels"), F.lit(True))
    return quality.drop_poor_documents(documents, model)


def keep_one_of_equal_texts(spark: SparkSession, documents: DataFrame, base_dir: str) -> DataFrame:
    """Of texts that are equal but for the case of A-Z, the largest id stays."""
    return exact_copies.drop_copies(documents)


def keep_one_of_similar_texts(spark: SparkSession, documents: DataFrame,
                              base_dir: str) -> DataFrame:
    """Of texts whose five-word shingles are 80 % alike, the smallest id stays."""
    return near_duplicates.drop_near_duplicates(documents)


def mix_sources(spark: SparkSession, documents: DataFrame, base_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source fills its share of the words."""
    return mixture.mixed_documents(documents)


def encode(spark: SparkSession, documents: DataFrame, base_dir: str) -> DataFrame:
    """Piece ids of each text, with the model in the folder TOKENIZER_DIR."""
    vocabulary = subwords.read_vocabulary(
        os.path.join(tokenizer_folder(), "piece_bpe_32k.model"))
    return subwords.encode_documents(documents, vocabulary)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact deduplication", keep_one_of_equal_texts),
    ("near-duplicate join", keep_one_of_similar_texts),
    ("source mixture", mix_sources),
    ("subword encoding", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    documents = load(spark, base_dir, "documents")
    work = new_work_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(work, f"stage-{number}")
        result = stage(spark, documents, base_dir)
        result.write.parquet(path)
        documents = spark.read.schema(result.schema).parquet(path)
    return documents
