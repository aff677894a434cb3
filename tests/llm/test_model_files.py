import random

import pytest

from lakeferry.llm import model_files
from lakeferry.llm.gru import NetworkShape
from lakeferry.llm.language_id import identify_languages, train_language_id
from lakeferry.llm.lm_scoring import score_documents, train_language_model
from tests.llm import corpus
from tests.support import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(21)
    languages = enumerate([*corpus.SYLLABLES] * 10)
    return corpus.documents(
        spark,
        [(i, corpus.generate_text(rng, i, lang), lang, None) for i, lang in languages],
    )


@pytest.mark.parametrize("training", ["doc_id < 20", "false"])
def test_classifier_round_trip_preserves_predictions(spark, docs, tmp_path, training):
    model = train_language_id(docs.filter(training), steps=50)
    path = str(tmp_path / "model.npz")
    model_files.save_language_id(spark, model, path)
    loaded = model_files.load_language_id(spark, path)
    assert_same_rows(
        identify_languages(docs, loaded), collect_rows(identify_languages(docs, model))
    )
    with pytest.raises(FileExistsError):
        model_files.save_language_id(spark, model, path)


@pytest.mark.parametrize("training", ["doc_id < 20", "false"])
def test_language_model_round_trip_preserves_scores(spark, docs, tmp_path, training):
    model = train_language_model(
        docs.filter(training), NetworkShape(4, 5, 3), common_words=30
    )
    model_files.save_language_model(spark, model, str(tmp_path / "model"))
    loaded = model_files.load_language_model(spark, str(tmp_path / "model"))
    assert_same_rows(
        score_documents(docs, loaded), collect_rows(score_documents(docs, model)), 1e-9
    )
