"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize documents.

Each stage takes a Spark session, the previous stage's output, and the input table directory. All
stages except tokenization preserve their input columns, including any extra ones. Empty input
produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoptime.llm import bpe, decontamination, jaccard, lines, quality
from hoptime.llm.corpus import read_table
from hoptime.sources.folders import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects, or whose text is null or has no words."""
    classifier = quality.fit_classifier(docs, read_table(spark, sf_dir, "labels"))
    return quality.drop_low_quality(docs, classifier)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents, and update `n_chars`.

    A document is dropped only if its remaining text is null, empty or all whitespace.
    """
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    deduped_df = lines.drop_common_lines(docs).withColumn("n_chars", length)
    return deduped_df.filter(F.col("text").rlike(r"\S"))


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per cluster of exact or near duplicates. Texts without words are all kept."""
    return jaccard.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that leak a benchmark item. Null and empty texts are kept."""
    return decontamination.drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token count, token `ids` and the SHA-256 of the decoded bytes.

    A null text produces no tokens.
    """
    return bpe.round_trip(docs, bpe.load_tokenizer()).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        "ids",
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality", filter_quality),
    ("line_dedup", dedup_lines),
    ("near_duplicates", dedup_documents),
    ("decontamination", decontaminate),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
