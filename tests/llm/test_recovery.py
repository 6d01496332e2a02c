"""Test that results are independent of task retries and partition count, using synthetic texts."""

import re

import pytest
from pyspark import TaskContext

from tallyflow.llm import corpus
from tallyflow.llm.packing import pack_documents
from tallyflow.llm.queries import tokenizer_file
from tallyflow.llm.repeats import remove_repeats
from tallyflow.llm.token_files import read_token_files, write_token_files
from tallyflow.storage import materialize
from tests.comparing import get_query_plan
from tests.llm.test_odd_tables import PER_DOCUMENT
from tests.llm.texts import documents, make_prose


@pytest.fixture(scope="module")
def docs(spark):
    texts = [f"{make_prose(i % 25, 90)} {make_prose(-i, i % 4 * 3)}" for i in range(60)]
    return materialize(documents(spark, texts).coalesce(1), "docs")


def rows_of(df):
    return sorted(map(repr, df.collect()))


def fail_on_first_attempt(docs):
    """Return the same rows, but fail each task's first attempt after it emits half a batch."""

    def inject_failure(batches):
        for batch in batches:
            if TaskContext.get().attemptNumber() == 0:
                yield batch[: len(batch) // 2]
                raise OSError("this task is lost on purpose")
            yield batch

    return docs.mapInArrow(inject_failure, docs.schema)


@pytest.mark.parametrize("name", ["near_duplicates", "repeats", "tokens", "packing"])
def test_task_retries_do_not_lose_or_duplicate_data(docs, name):
    assert rows_of(PER_DOCUMENT[name](fail_on_first_attempt(docs))) == rows_of(
        PER_DOCUMENT[name](docs)
    )


@pytest.mark.parametrize(
    "operator",
    [
        remove_repeats,
        lambda docs: pack_documents(
            docs, tokenizer_file("byte_bpe_50k.json"), 1, 256, group_size=8
        ),
    ],
    ids=["repeats", "packing"],
)
def test_partition_count_scales_with_corpus_size_without_changing_result(
    docs, monkeypatch, operator
):
    expected = rows_of(operator(docs))
    monkeypatch.setattr(corpus, "TASK_BYTES", 4000)
    result_df = operator(docs)
    partition_counts = re.findall(
        r"hashpartitioning\(.*, (\d+)\)", get_query_plan(result_df)
    )
    assert min(map(int, partition_counts)) > corpus.get_shuffle_partitions(docs)
    assert rows_of(result_df) == expected
    assert get_query_plan(result_df).partition("Initial Plan")[0].count("FileScan") == 1


def test_shard_count_scales_with_documents_without_changing_token_stream(
    spark, docs, tmp_path
):
    output_dir = tmp_path / "tokens"
    write_token_files(
        docs,
        str(output_dir),
        tokenizer_file("word_bpe_49k.json"),
        end_id=2,
        shard_documents=5,
    )
    assert len(list(output_dir.glob("part-*"))) == 12
    assert rows_of(read_token_files(spark, str(output_dir))) == rows_of(
        PER_DOCUMENT["tokens"](docs)
    )
