"""Jobs that run the operators on a data directory with `documents`, `labels` and `benchmark` Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, octet_length, sha2, size

from tallyflow.llm.decontamination import flag_contaminated
from tallyflow.llm.language import identify_languages, learn_profiles
from tallyflow.llm.licenses import scan_licenses
from tallyflow.llm.near_duplicates import group_near_duplicates
from tallyflow.llm.packing import pack_documents
from tallyflow.llm.quality import score_quality, train_quality_network
from tallyflow.llm.repeats import remove_repeats
from tallyflow.llm.token_files import read_token_files, write_token_files
from tallyflow.llm.toxicity import score_toxicity, train_toxicity_model
from tallyflow.storage import new_checkpoint_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer in `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a similarity threshold of 0.85."""
    return group_near_duplicates(
        read_table(spark, data_dir, "documents"), similarity=0.85, shingle_words=5
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses declared in each document and how restrictive they are."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def token_stream(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write compressed token files, read them back, and return each document's position and checksum."""
    output_path = new_checkpoint_path(spark, "tokens")
    docs = read_table(spark, data_dir, "documents")
    write_token_files(
        docs, output_path, tokenizer_file("word_bpe_49k.json", tokenizer_dir), end_id=2
    )
    return read_token_files(spark, output_path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens, and return each piece's position and checksum."""
    docs = read_table(spark, data_dir, "documents")
    pieces = pack_documents(
        docs,
        tokenizer_file("byte_bpe_50k.json", tokenizer_dir),
        end_id=1,
        capacity=2048,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document toxicity with a model trained on 75% of the labels. Scores >= 0.3 are predicted toxic."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _with_prediction(score_toxicity(docs, model), held_out, threshold=0.3)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50+ bytes found in an earlier document; return removal counts and a hash of the remainder."""
    return remove_repeats(
        read_table(spark, data_dir, "documents"), min_length=50
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language using profiles trained on 80% of the documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    languages = identify_languages(docs, learn_profiles(docs.filter(~held_out)))
    return languages.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a model trained on 75% of the labels. Scores >= 0.7 are predicted high quality."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    network = train_quality_network(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _with_prediction(score_quality(docs, network), held_out, threshold=0.7)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents contaminated by the benchmark and report the matching items."""
    return flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def _in_fold(fold: int, of: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % of == fold


def _with_prediction(
    scores: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
