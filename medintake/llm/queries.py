"""The operators of this package run over a table folder.

Each function takes the session and the folder with ``documents.parquet``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medintake.llm import (
    byte_bpe,
    centroid_clustering,
    exact_dedup,
    importance_sampling,
    language_id,
    language_model,
    license_scan,
    mixing,
    ngram_join,
    quality_rules,
    token_counts,
)
from medintake.session import checkpoint_dir
from medintake.sources.tables import read_table


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, the document that stays for its text."""
    return exact_dedup.mark_duplicates(read_table(spark, tables_dir, "documents"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, its rule counts and whether it is kept."""
    return quality_rules.judge(read_table(spark, tables_dir, "documents").select("doc_id", "text", "source")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )


def token_totals(
    spark: SparkSession, tables_dir: str, model: str | None = None, longest: int = 4096
) -> DataFrame:
    """For each document, its tokens under a sentencepiece model and whether they exceed a context."""
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, model).withColumn("over_limit", F.col("n_tokens") > longest)


def encoded_documents(spark: SparkSession, tables_dir: str, ranks: str | None = None) -> DataFrame:
    """For each document, digests of its token ids and of the bytes they decode to."""
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, the group of texts that share nine tenths of their three-word shingles."""
    return ngram_join.near_duplicates(read_table(spark, tables_dir, "documents"), width=3, percent=90)


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, the license notices in its text."""
    return license_scan.scan(read_table(spark, tables_dir, "documents").select("doc_id", "text"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, the words that the training mix takes of it, and when in each pass; in order of first use."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    rows = mixing.mix(docs).select("doc_id", "size", "source_size", "target", "taken", "position", "positions")
    return rows.orderBy(F.col("position").asc_nulls_last(), "doc_id")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, its probability under a model of six sevenths of all documents."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    docs = docs.withColumn("held_out", language_model.held_out(F.col("doc_id")))
    folder = f"{checkpoint_dir(spark)}/language-model-{uuid.uuid4().hex}"
    model = language_model.train(docs.filter(~F.col("held_out")), folder)
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)  # made for this result only, so it goes with the session
    path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(path)
    return language_model.score(docs, folder, model).withColumn("train_tokens", F.lit(model.tokens).cast("long"))


def importance_sample(spark: SparkSession, tables_dir: str, examples: int = 50_000) -> DataFrame:
    """For each document, whether it is drawn to resemble documents labelled good and not toxic.

    The target model is counted on at most ``examples`` of these, picked by a
    hash of their ids, so their texts need not be shuffled to be found.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").filter("quality = 1 AND toxic = 0").select("doc_id")
    picked = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples)
    return importance_sampling.resample(docs, docs.join(F.broadcast(picked), "doc_id", "left_semi"))


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each embedding, its cluster, its squared distance from the centre, and how compact the clusters are."""
    embeddings = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    order = F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")), 256)
    assigned, centroids = centroid_clustering.cluster(embeddings, order)
    inertia = centroids.agg(F.sum("cluster_inertia")).first()[0]
    centroids = centroids.select(
        "cluster",
        "cluster_inertia",
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"),
    )
    return assigned.join(F.broadcast(centroids), "cluster").select(
        "vec_id",
        "cluster",
        "distance",
        "cluster_inertia",
        F.lit(inertia).cast("long").alias("inertia"),
        "centroid_sha256",
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, its language as learned from four fifths of the labelled documents."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))
    model = language_id.train(docs.filter(~held_out))
    return language_id.label(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


EXACT_DUPLICATES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS t FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id IS NOT DISTINCT FROM min(doc_id) OVER same AS kept, sha256(t) AS text_sha256
FROM texts WINDOW same AS (PARTITION BY t)
"""
