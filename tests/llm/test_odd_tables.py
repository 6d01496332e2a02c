"""Test every operator on an empty table and on synthetic data with nulls, duplicates and column name collisions."""

import pytest
from pyspark.sql.functions import col, lit

from tallyflow.llm.decontamination import flag_contaminated
from tallyflow.llm.fingerprints import fingerprint, sketch
from tallyflow.llm.language import identify_languages, learn_profiles
from tallyflow.llm.licenses import scan_licenses
from tallyflow.llm.near_duplicates import group_near_duplicates
from tallyflow.llm.packing import pack_documents
from tallyflow.llm.quality import score_quality, train_quality_network
from tallyflow.llm.queries import tokenizer_file
from tallyflow.llm.repeats import remove_repeats
from tallyflow.llm.token_files import read_token_files, write_token_files
from tallyflow.llm.toxicity import score_toxicity, train_toxicity_model
from tallyflow.storage import materialize, new_checkpoint_path
from tests.comparing import to_multiset
from tests.llm.texts import CLASHING_NAMES, make_prose

ROWS = [
    (1, make_prose(1, 30), "ka", 1),
    (1, make_prose(1, 30), "ka", 1),
    (2, None, None, None),
    (2, make_prose(2, 30), None, 0),
    (3, None, "ka", 0),
    (4, "", "", None),
    (None, make_prose(1, 30), "ka", 1),
]


def token_round_trip(docs):
    output_dir = new_checkpoint_path(docs.sparkSession, "tokens")
    write_token_files(docs, output_dir, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return read_token_files(docs.sparkSession, output_dir)


PER_ROW = {
    "licenses": scan_licenses,
    "fingerprints": lambda docs: docs.select(
        "doc_id", fingerprint(sketch(col("text")))
    ),
    "language": lambda docs: identify_languages(docs, learn_profiles(docs)),
    "quality": lambda docs: score_quality(
        docs, train_quality_network(docs, docs, "mark", steps=5)
    ),
    "toxicity": lambda docs: score_toxicity(
        docs, train_toxicity_model(docs, docs, "mark")
    ),
}
PER_DOCUMENT = {
    "near_duplicates": group_near_duplicates,
    "repeats": lambda docs: remove_repeats(docs).drop("carried"),
    "leaks": lambda docs: flag_contaminated(
        docs, docs.selectExpr("doc_id AS item_id", "text")
    ),
    "tokens": token_round_trip,
    "packing": lambda docs: pack_documents(
        docs, tokenizer_file("byte_bpe_50k.json"), end_id=1
    ),
}


@pytest.fixture(scope="module", params=[ROWS, []], ids=["odd", "empty"])
def docs(spark, request):
    df = spark.createDataFrame(
        request.param, "doc_id long, text string, lang string, mark int"
    )
    return materialize(
        df.withColumns({name: lit("x") for name in CLASHING_NAMES}).coalesce(1), "docs"
    )


@pytest.mark.parametrize("name", [*PER_ROW, *PER_DOCUMENT])
def test_operator_returns_one_non_null_row_per_input_row_or_document(docs, name):
    ids_df = docs.select("doc_id")
    rows = (PER_ROW | PER_DOCUMENT)[name](docs).collect()
    assert to_multiset(row[:1] for row in rows) == to_multiset(
        ids_df if name in PER_ROW else ids_df.dropna().distinct()
    )
    assert all(
        None not in row[1:] and 0 <= row.asDict().get("score", 0) <= 1 for row in rows
    )
