"""From crawled documents to training sequences.

Each stage takes ``(spark, docs, folder)``, works on all documents that the stage before
it kept, and returns the documents it keeps; the last returns packed pieces. ``folder``
holds the table ``labels``, from which the two classifiers learn.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.llm import jaccard_join, line_dedup, packing, quality, toxicity
from tierflow.llm.queries import read
from tierflow.llm.scratch import Scratch

TOXIC, GOOD = 0.5, 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity classifier scores below one half."""
    model = toxicity.train_toxicity(docs, read(spark, folder, "labels"))
    return toxicity.score_toxicity(docs, model).where(f"score < {TOXIC}").select(docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier scores at one half or more."""
    model = quality.train_quality(docs, read(spark, folder, "labels"))
    return quality.score_quality(docs, model).where(f"score >= {GOOD}").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without the lines that an earlier document holds.

    A document that loses all its words is a copy and goes; one that never had words stays.
    """
    wordless = ~F.coalesce(F.col("text"), F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    mark = max(docs.columns, key=len) + "_wordless"  # longer than any column, so no column has this name
    rest = line_dedup.drop_repeated_lines(docs.withColumn(mark, wordless))
    return rest.where(F.col(mark) | ~wordless).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose five-word shingles are similar to 0.8 or more."""
    return jaccard_join.keep_one_of_each(docs, n=5, percent=80)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of training sequences; the tokenizer lies in the folder that ``TOKENIZER_DIR`` names."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``folder``; each result is stored and read again."""
    scratch = Scratch(spark, "corpus")
    docs = read(spark, folder, "documents")
    for _, stage in STAGES:
        docs = scratch.store(stage(spark, docs, folder))
    return docs
