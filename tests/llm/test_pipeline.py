"""Test the corpus pipeline on synthetic documents that each target a specific stage."""

import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from tallyflow.llm.queries import tokenizer_file
from tallyflow.storage import materialize
from tests.llm.test_tokens import unpack_token_ids
from tests.llm.texts import CLASHING_NAMES, make_prose

PASSAGE = make_prose("passage", 60)
ITEM = make_prose("item", 30)
CLEAN = {
    1: make_prose(1, 200),
    2: f"{make_prose(2, 150)}\n{PASSAGE}",
    3: "kamito",
    4: make_prose(4, 30_000),
}
ROWS = [
    *CLEAN.items(),
    (1, CLEAN[1]),
    (None, make_prose(5, 50)),
    (10, None),
    (11, "1234 5678"),
    (20, CLEAN[1]),
    (21, f"{CLEAN[1]} nawa"),
    (30, f"{make_prose(30, 150)} {PASSAGE}"),
    (40, f"{make_prose(40, 150)} {ITEM}"),
]


@pytest.fixture
def data_folder(spark, tmp_path):
    def write_inputs(rows):
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        docs = docs.selectExpr(
            "*", "if(doc_id = 3, NULL, 'ka') AS lang", "length(text) AS n_chars"
        )
        docs.withColumns({name: lit("x") for name in CLASHING_NAMES}).write.parquet(
            f"{tmp_path}/documents.parquet"
        )
        spark.createDataFrame([(0, ITEM)], "item_id long, text string").write.parquet(
            f"{tmp_path}/benchmark.parquet"
        )
        return str(tmp_path)

    return write_inputs


def test_each_stage_takes_effect_and_preserves_clean_documents(spark, data_folder):
    input_dir = data_folder(ROWS)
    stage_dfs = [spark.read.parquet(f"{input_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        assert stage_dfs[-1].dtypes == stage_dfs[0].dtypes
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], input_dir), "stage"))
    ids = [{doc_id for (doc_id,) in df.select("doc_id").collect()} for df in stage_dfs]
    assert [before - after for before, after in zip(ids, ids[1:])] == [
        {10, 11},
        {None, 20, 21},
        set(),
        {40},
        set(),
    ]

    tokens_by_doc = {}
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    for chunk in sorted(stage_dfs[-1].collect()):
        tokens_by_doc.setdefault(chunk.doc_id, []).extend(unpack_token_ids(chunk.ids))
    assert {
        doc_id: tokenizer.decode(tokens[:-1])
        for doc_id, tokens in tokens_by_doc.items()
    } == CLEAN | {30: f"{make_prose(30, 150)} "}


def test_empty_input_produces_empty_output(spark, data_folder):
    assert corpus_pipeline.run(spark, data_folder([])).isEmpty()
