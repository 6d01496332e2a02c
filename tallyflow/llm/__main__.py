"""Profile a corpus, clean it, or convert it to training data. Each job writes its output to a new directory."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser
from collections.abc import Callable, Sequence
from typing import get_type_hints

from pyspark.sql import DataFrame, SparkSession

from tallyflow.llm import queries
from tallyflow.llm.decontamination import drop_contaminated
from tallyflow.llm.near_duplicates import drop_near_duplicates
from tallyflow.llm.packing import assemble_sequences, pack_documents
from tallyflow.llm.repeats import drop_repeated_passages
from tallyflow.llm.token_files import write_token_files
from tallyflow.llm.versions import compare_corpora


def without_near_duplicates(
    spark: SparkSession, documents: str, similarity: float = 0.8
) -> DataFrame:
    """Drop near-duplicates, keeping the first document in each cluster."""
    return drop_near_duplicates(spark.read.parquet(documents), similarity)


def without_repeats(
    spark: SparkSession, documents: str, min_length: int = 50
) -> DataFrame:
    """Remove passages that already appear in an earlier document."""
    return drop_repeated_passages(spark.read.parquet(documents), min_length)


def without_leaks(spark: SparkSession, documents: str, benchmark: str) -> DataFrame:
    """Decontaminate the corpus by dropping documents that contain a benchmark item."""
    return drop_contaminated(
        spark.read.parquet(documents), spark.read.parquet(benchmark)
    )


def document_changes(spark: SparkSession, documents: str, earlier: str) -> DataFrame:
    """Report the documents and paragraphs added or removed since an earlier version of the corpus."""
    return compare_corpora(spark.read.parquet(earlier), spark.read.parquet(documents))


def training_sequences(
    spark: SparkSession,
    documents: str,
    tokenizer: str,
    end_id: int,
    pad_id: int,
    capacity: int = 2048,
) -> DataFrame:
    """Tokenize the documents and pack them into padded sequences of token ids."""
    pieces_df = pack_documents(
        spark.read.parquet(documents), tokenizer, end_id, capacity
    )
    return assemble_sequences(pieces_df, pad_id, capacity)


def token_files(
    spark: SparkSession, documents: str, tokenizer: str, end_id: int, result: str
) -> None:
    """Tokenize the documents and write them as a single compressed stream of token ids."""
    write_token_files(spark.read.parquet(documents), result, tokenizer, end_id)


JOBS = (
    queries.document_languages,
    queries.document_licenses,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.near_duplicate_groups,
    queries.repeated_passages,
    queries.benchmark_leaks,
    queries.token_stream,
    queries.packed_pieces,
    document_changes,
    without_near_duplicates,
    without_repeats,
    without_leaks,
    training_sequences,
    token_files,
)
_HELP = {
    "benchmark": "a Parquet table of item_id, text and perhaps answer",
    "capacity": "the tokens in a sequence (default: %(default)s)",
    "data_dir": "the folder with the Parquet tables",
    "documents": "a Parquet table of doc_id and text",
    "earlier": "an earlier version of that table",
    "end_id": "the id that ends each document",
    "min_length": "the bytes from which a repeat is removed (default: %(default)s)",
    "pad_id": "the id that fills up a sequence",
    "similarity": "the Jaccard similarity from which documents are near copies (default: %(default)s)",
    "tokenizer": "a JSON file of the tokenizers library",
    "tokenizer_dir": "the folder with the tokenizer files (default: the environment variable TOKENIZER_DIR)",
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="python -m tallyflow.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        _add_job_arguments(
            subparsers.add_parser(
                job.__name__, help=job.__doc__, description=job.__doc__
            ),
            job,
        )
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    output_dir = options.pop("result")
    spark = (
        SparkSession.getActiveSession()
        or SparkSession.builder.config("spark.ui.enabled", "false").getOrCreate()
    )
    if job is token_files:
        token_files(spark, result=output_dir, **options)
    else:
        job(spark, **options).write.parquet(output_dir)


def _add_job_arguments(
    subparser: ArgumentParser, job: Callable[..., DataFrame | None]
) -> None:
    """Add CLI options to the subparser based on the job's signature."""
    type_hints = get_type_hints(job)
    for name, parameter in inspect.signature(job).parameters.items():
        if name not in ("spark", "result"):
            subparser.add_argument(
                f"--{name.replace('_', '-')}",
                type=type_hints[name] if type_hints[name] in (int, float) else str,
                default=parameter.default,
                required=parameter.default is parameter.empty,
                help=_HELP[name],
            )
    subparser.add_argument(
        "--result", required=True, help="a new folder for the result"
    )
    subparser.set_defaults(job=job)


if __name__ == "__main__":
    main()
