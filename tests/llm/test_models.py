"""Test saving and loading models using synthetic texts and labels."""

import pytest
from pyspark.errors import AnalysisException

from tallyflow.errors import SchemaError
from tallyflow.llm.language import LanguageProfiles, identify_languages, learn_profiles
from tallyflow.llm.models import load_model, save_model
from tallyflow.llm.quality import ByteNetwork, score_quality, train_quality_network
from tallyflow.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.texts import EDGE_CASE_TEXTS, documents, make_prose

SCORERS = {
    "language": (learn_profiles, identify_languages),
    "quality": (
        lambda docs: train_quality_network(docs, docs, "marked", steps=20),
        score_quality,
    ),
    "toxicity": (
        lambda docs: train_toxicity_model(docs, docs, "marked"),
        score_toxicity,
    ),
}


def make_labelled_docs(spark, count):
    rows = [
        (n, make_prose(n, 40, language), language, n % 2)
        for n, language in enumerate(("ka", "ru") * count)
    ]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, marked int"
    )


@pytest.mark.parametrize("count", [0, 30])
@pytest.mark.parametrize("name", SCORERS)
def test_loaded_model_matches_fitted_model_on_unseen_texts(
    spark, tmp_path, name, count
):
    fit, score = SCORERS[name]
    model = fit(make_labelled_docs(spark, count))
    path = str(tmp_path / "model")
    save_model(spark, model, path)
    unseen_df = documents(
        spark,
        [*EDGE_CASE_TEXTS[:-1], make_prose("new", 50), make_prose("new", 50, "ru")],
    )
    assert (
        score(unseen_df, load_model(spark, type(model), path)).collect()
        == score(unseen_df, model).collect()
    )


def test_rejects_overwrite_and_wrong_model_type(spark, tmp_path):
    profiles = learn_profiles(make_labelled_docs(spark, 1))
    path = str(tmp_path / "model")
    save_model(spark, profiles, path)
    with pytest.raises(AnalysisException, match="already exists"):
        save_model(spark, profiles, path)
    with pytest.raises(SchemaError, match="holds no ByteNetwork"):
        load_model(spark, ByteNetwork, path)
    assert load_model(spark, LanguageProfiles, path).languages == ["ka", "ru"]
