"""Named jobs of this package: each takes a session and the folder that holds the tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.llm import (
    bpe,
    exact_dedup,
    filter_audit,
    jaccard_join,
    language_model,
    line_dedup,
    packing,
    quality,
    repeated_spans,
    token_alignment,
    topk,
    toxicity,
    url_filter,
)

URL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def in_fold(folds: int, fold: int) -> Column:
    """Whether a document belongs to the held-out fold, by the checksum of its id."""
    fold_of = F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds
    return F.coalesce(fold_of == fold, F.lit(False))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score the quality of every document; labels of the held-out fold are never learnt."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    model = quality.train_quality(documents, read(spark, folder, "labels").where(~in_fold(4, 2)))
    return quality.score_quality(documents, model).select(
        "doc_id", in_fold(4, 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score the toxicity of every document; labels of the held-out fold are never learnt."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.train_toxicity(documents, read(spark, folder, "labels").where(~in_fold(5, 0)))
    return toxicity.score_toxicity(documents, model).select(
        "doc_id", in_fold(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def token_round_trip(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Encode every document as byte-level BPE ids and decode them again, as checksums.

    ``tokenizers`` is the folder of the vocabulary files (default: ``TOKENIZER_DIR``).
    """
    columns = bpe.BpeColumns(spark, os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoded = read(spark, folder, "documents").select("doc_id", columns.encode(F.col("text")).alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(columns.decode(F.col("ids")), 256).alias("decoded_sha256"),
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Mark the documents whose whole text occurs again under a larger id."""
    marked = exact_dedup.mark_exact_copies(read(spark, folder, "documents").select("doc_id", "text"))
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others, by exact inner product."""
    rows = read(spark, folder, "embeddings").where(topk.usable(F.col("embedding")))
    vectors = rows.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 64).cast("double")).alias("vector"))
    return topk.top_k(vectors.where(F.col("vec_id") % 20 == 0), vectors, 20)


def packed_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Pack every document into sequences of at most 2048 tokens; one row for each piece."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack(read(spark, folder, "documents"), path)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the lines taken out that stand, up to one word, in an earlier place."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(documents).select("doc_id", "lines_dropped", "text")


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose sets of three-word shingles have a Jaccard similarity of at least 0.9."""
    return jaccard_join.near_duplicates(read(spark, folder, "documents"), n=3, percent=90)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document by a language model that never learns the held-out fold."""
    documents = read(spark, folder, "documents").select("doc_id", "text", (~in_fold(7, 2)).alias("learn"))
    return language_model.score_texts(documents).select(
        "doc_id", in_fold(7, 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL: by the longest fitting rule, else by its path template."""
    pages = read(spark, folder, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "template")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove at each step of all their orders, by language of the documents."""
    masks = filter_audit.failure_masks(read(spark, folder, "documents"), "lang")
    labels = read(spark, folder, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    return filter_audit.audit_orders(masks.join(labels, "doc_id", "left"))


def token_alignment_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Link the tokens of two vocabularies in every document and count the links over all documents."""
    aligned = token_alignment.align_tokens(read(spark, folder, "documents"), *token_alignment.default_files(tokenizers))
    digest = F.when(F.col("groups") == "", F.lit("")).otherwise(F.sha2("groups", 256))
    return aligned.select(*token_alignment.LONGS, digest.alias("groups_sha256"))


def documents_without_repeated_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the bytes that lie in 100 bytes which stand in an earlier place too."""
    cut = repeated_spans.drop_repeated_spans(read(spark, folder, "documents"), 100)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
