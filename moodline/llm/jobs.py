"""Jobs that run the corpus operators on an archive's documents with production settings."""

from __future__ import annotations

import os
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from moodline.llm import (
    class_lm,
    mixing,
    packing,
    pii,
    quality_rules,
    resampling,
    sharding,
    simhash,
)
from moodline.llm.frames import text_bytes
from moodline.operators.tuning import broadcast_if_small
from moodline.sources import files
from moodline.sources.archive import Archive

TOKENIZER = "byte_bpe_50k.json"
SOURCE_WEIGHTS = (1, 2, 3)

QUALITY_VERDICTS_SQL = (
    resources.files(__package__) / "sql" / "quality_verdicts.sql"
).read_text()


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read all columns of an archive table, partitioned to use all cores."""
    path = Archive(spark, data_dir).path(name)
    return files.spread(spark.read.parquet(files.escape_glob(path)), path)


def tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """Return the production tokenizer's path. The directory defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)


def pack_documents(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1024-token sequences and return each piece's position and checksum."""
    pieces = packing.pack(read_table(spark, data_dir), tokenizer_file(tokenizer_dir))
    checksum = crc32("ids").alias("ids_crc32")
    position_cols = ["sequence_id", "offset"]
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", *position_cols
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a corpus-sized mix."""
    return mixing.plan_mix(read_table(spark, data_dir), SOURCE_WEIGHTS).report()


def score_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a class bigram model trained on six sevenths of the corpus."""
    held_out = crc32(col("doc_id").cast("string")) % 7 == 2
    return class_lm.score_corpus(read_table(spark, data_dir), held_out)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts and whether it passes the quality rules."""
    metrics = (
        quality_rules.N_WORDS,
        quality_rules.WORD_CHARS,
        quality_rules.N_SYMBOLS,
        quality_rules.N_DUP_LINES,
        quality_rules.N_REPEAT_WORDS,
    )
    checked = quality_rules.check_quality(read_table(spark, data_dir), report=metrics)
    base_failed = quality_rules.TOO_SHORT.verdict() | quality_rules.REPETITIVE.verdict()
    metric_cols = [metric.name for metric in metrics]
    return checked.select(
        "doc_id", *metric_cols, base_failed.alias("base_failed"), "kept"
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards balanced by byte size, co-locating identical texts."""
    checksum = crc32(text_bytes()).alias("text_crc32")
    return sharding.assign_shards(read_table(spark, data_dir), carry=[checksum]).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def find_pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus per-kind counts and a digest of recogniser matches."""

    def serialize_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    def count_spans(kind: str) -> Column:
        return size(F.filter(recognised, lambda s: s["kind"] == kind)).cast("long")

    recognised = F.filter("spans", lambda span: ~span["learned"])
    return pii.find_personal_data(read_table(spark, data_dir)).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in pii.RECOGNISERS),
        sha2(serialize_spans(recognised), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the first document in its near-duplicate group."""
    groups = simhash.near_duplicates(read_table(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def resample_by_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance-resample toward good, non-toxic documents, sampling the fraction labelled good."""
    docs = read_table(spark, data_dir)
    labels = read_table(spark, data_dir, "labels")
    is_good = col("quality") == 1
    target_ids = labels.filter(is_good & ~col("toxic").eqNullSafe(1)).select("doc_id")
    target_docs = docs.join(broadcast_if_small(target_ids), "doc_id", "semi")
    good_fraction = labels.agg(coalesce(avg(is_good.cast("int")), lit(1.0))).first()[0]
    model = resampling.ImportanceModel.fit(docs, target_docs)
    return resampling.resample(docs, model, k=round(good_fraction * docs.count()))
