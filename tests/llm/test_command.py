"""Test the CLI for the LLM training data jobs using synthetic texts."""

import pytest

from tallyflow.llm.__main__ import main
from tallyflow.llm.queries import tokenizer_file
from tallyflow.llm.token_files import read_token_files
from tests.comparing import to_multiset
from tests.llm.texts import documents, make_prose


def test_job_reads_data_dir_and_writes_result(spark, tmp_path):
    documents(spark, ["All rights reserved.", "None of that."]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    main(
        [
            "document_licenses",
            "--data-dir",
            str(tmp_path),
            "--result",
            f"{tmp_path}/found",
        ]
    )
    result_df = spark.read.parquet(f"{tmp_path}/found").select("doc_id", "category")
    assert to_multiset(result_df) == to_multiset([(0, "reserved"), (1, "none")])


def test_commands_can_be_chained(spark, tmp_path):
    passage = make_prose("passage", 40)
    item = make_prose("item", 30)
    clean_text = make_prose(2, 100)
    texts = [f"{make_prose(0, 100)}\n{passage}"] * 2 + [
        f"{clean_text}.{passage}",
        f"{make_prose(3, 100)} {item}",
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/raw")
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark"
    )

    def run_job(job, source, *options):
        main(
            [
                job,
                "--documents",
                f"{tmp_path}/{source}",
                "--result",
                f"{tmp_path}/{job}",
                *options,
            ]
        )
        return spark.read.parquet(f"{tmp_path}/{job}")

    run_job("without_near_duplicates", "raw", "--similarity", "0.9")
    run_job("without_repeats", "without_near_duplicates")
    cleaned_df = run_job(
        "without_leaks", "without_repeats", "--benchmark", f"{tmp_path}/benchmark"
    )
    assert to_multiset(cleaned_df) == to_multiset(
        [(0, texts[0]), (2, f"{clean_text}.")]
    )

    changes_df = run_job(
        "document_changes", "without_leaks", "--earlier", f"{tmp_path}/raw"
    ).select("doc_id", "change")
    assert to_multiset(changes_df) == to_multiset(
        enumerate(["same", "removed", "edited", "removed"])
    )

    tokenizer_args = [
        "--tokenizer",
        tokenizer_file("byte_bpe_50k.json"),
        "--end-id",
        "1",
    ]
    sequences_df = run_job(
        "training_sequences",
        "without_leaks",
        *tokenizer_args,
        "--pad-id",
        "0",
        "--capacity",
        "256",
    )
    run_job("token_files", "without_leaks", *tokenizer_args)
    tokens_df = read_token_files(spark, f"{tmp_path}/token_files")
    assert (
        sequences_df.groupBy().sum("n_tokens").first()
        == tokens_df.groupBy().sum("n_tokens").first()
    )


def test_option_without_default_is_required(capsys):
    with pytest.raises(SystemExit):
        main(["without_leaks", "--documents", "documents", "--result", "result"])
    assert "required: --benchmark" in capsys.readouterr().err
