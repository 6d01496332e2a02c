"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the data directory, and processes the previous stage's full
output. All but the last preserve the input columns. Null text is treated as empty, and empty input gives empty output.
From the second stage on, rows with a null `doc_id` are dropped and the rest are deduplicated by `doc_id`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyflow.llm.decontamination import drop_contaminated
from tallyflow.llm.language import keep_known_languages, learn_profiles
from tallyflow.llm.near_duplicates import drop_near_duplicates
from tallyflow.llm.packing import pack_documents
from tallyflow.llm.queries import read_table, tokenizer_file
from tallyflow.llm.repeats import drop_repeated_passages
from tallyflow.storage import RollingCheckpoint


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages in the `lang` column."""
    return keep_known_languages(docs, learn_profiles(docs))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of near-duplicates."""
    return drop_near_duplicates(docs, similarity=0.8, shingle_words=5)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 bytes or more that appear in an earlier document."""
    return drop_repeated_passages(docs, min_length=50)


def without_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return tokenized document chunks, each with its token IDs and position in a 2048-token sequence."""
    return pack_documents(
        docs, tokenizer_file("byte_bpe_50k.json"), end_id=1, capacity=2048
    )


STAGES = [
    ("language_id", known_languages),
    ("near_dedup", without_near_duplicates),
    ("suffix_dedup", without_repeated_passages),
    ("decontamination", without_benchmark_leaks),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, checkpointing each result as Parquet on shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    checkpoint = RollingCheckpoint("corpus")
    for _, stage in STAGES:
        docs = checkpoint.store(stage(spark, docs, sf_dir))
    return docs
