"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All stages except the last preserve their
input columns. Run it with ``python corpus_pipeline.py DATA_DIR OUTPUT``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, crc32, length

from moodline.llm import jobs, mixing, packing, pii, quality_rules, simhash
from moodline.session import build_session, stage


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return quality_rules.filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop duplicate rows and keep the first document in each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` if present. No rows are dropped."""
    redacted = pii.redact(docs)
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars", coalesce(length("text").cast("long"), "n_chars")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights. Upsampled copies keep their ``doc_id``."""
    return mixing.plan_mix(docs, jobs.SOURCE_WEIGHTS).apply(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all rows, including copies, and return chunks with their token ids and positions."""
    return packing.pack(docs, jobs.tokenizer_file()).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", drop_near_duplicates),
    ("pii", redact_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the archive's documents, writing each result to the shared directory."""
    docs = jobs.read_table(spark, sf_dir)
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the padded sequences")
    args = parser.parse_args()
    packing.assemble_sequences(run(build_session(), args.data_dir)).write.parquet(
        args.output
    )
