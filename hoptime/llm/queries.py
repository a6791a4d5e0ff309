"""Jobs that run each corpus operator on a directory of tables with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoptime.llm import (
    bpe,
    decontamination,
    embeddings,
    jaccard,
    language,
    lines,
    packing,
    quality,
    suffixes,
    toxicity,
)
from hoptime.llm.corpus import read_table
from hoptime.sources.folders import resolve_work_dir


def bpe_round_trip(
    spark: SparkSession, data_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning SHA-256 digests to verify both steps."""
    docs = read_table(spark, data_dir, "documents")
    return bpe.round_trip(docs, bpe.load_tokenizer(ranks_path)).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality from its text and source, and flag whether to keep it."""
    docs = read_table(spark, data_dir, "documents")
    return quality.score_quality(
        docs, quality.fit_classifier(docs, read_table(spark, data_dir, "labels"))
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingle sets have a Jaccard similarity of at least 0.75."""
    return jaccard.find_similar_documents(read_table(spark, data_dir, "documents"))


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans of 50+ bytes that occur in an earlier document and return per-document stats."""
    return suffixes.remove_duplicate_spans(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("starts").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on 75% of the documents and predict for all of them."""
    docs = read_table(spark, data_dir, "documents")
    is_holdout = _in_fold(2, of=4)
    predictions_df = language.identify_languages(
        docs, language.fit_language_model(docs.filter(~is_holdout))
    )
    return predictions_df.select(
        "doc_id", is_holdout.alias("held_out"), "lang_pred", "score"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that occur in ten or more documents and return per-document stats."""
    deduped_df = lines.dedup_lines(read_table(spark, data_dir, "documents"))
    return deduped_df.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item, in any order."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_leaks(docs, benchmark)


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each label's vectors at cosine similarity >= 0.93 and keep one per cluster."""
    return embeddings.find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity classifier on 80% of the labels and score every document."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_holdout = _in_fold(0, of=5)
    model = toxicity.fit_toxicity(docs.filter(~is_holdout), labels.filter(~is_holdout))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    scores_df = toxicity.score_toxicity(docs, model)
    return scores_df.select("doc_id", is_holdout.alias("held_out"), "score", predicted)


def packed_sequences(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Tokenize all documents and write them as training sequences of 2,048 tokens."""
    docs = read_table(spark, data_dir, "documents")
    tokenizer = bpe.load_tokenizer()
    sequences_df = packing.pack_documents(
        docs, tokenizer, packing.PackingConfig(tokenizer.get_vocab_size())
    )
    return packing.write_packed(
        sequences_df, f"{resolve_work_dir(spark, out_dir)}/sequences"
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether `crc32(doc_id) % of` equals `fold`. A null id belongs to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
