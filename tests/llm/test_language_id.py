import random

import numpy as np
import pyarrow as pa
import pytest

from lakeferry.llm import jobs, language_id
from tests.llm import corpus
from tests.support import read_rows, collect_rows


@pytest.fixture(scope="module")
def training(spark):
    rng = random.Random(3)
    languages = ["north"] * 200 + ["south"] * 40 + ["east"] * 12
    rows = [
        (i, corpus.generate_text(rng, 60, lang), lang, None)
        for i, lang in enumerate(languages)
    ]
    return corpus.documents(
        spark, [*rows, *rows[:1] * 100, *corpus.edge_case_documents()]
    )


@pytest.fixture(scope="module")
def model(training):
    return language_id.train_language_id(training, steps=300)


def test_classifies_unseen_documents_using_full_text(model):
    rng = random.Random(4)
    labels = list(corpus.SYLLABLES) * 50
    texts = [
        corpus.generate_text(rng, rng.randint(3, 30), language).title()
        for language in labels
    ]
    texts.append(
        f"{corpus.generate_text(rng, 3000, 'north')} {corpus.generate_text(rng, 30_000, 'south')}"
    )
    predictions = model.predict(pa.array(texts)).to_pylist()
    assert [p["lang_pred"] for p in predictions] == [*labels, "south"]
    assert all(0.5 < p["score"] <= 1 and not p["rejected"] for p in predictions)


def test_non_alphabetic_texts_are_undetermined_and_unknown_scripts_rejected(
    spark, model
):
    texts = [
        None,
        "",
        "12 ?! \u0301",
        "αβγ δεζη θικλμ νξοπ ρστυ φχψω " * 5,
        "skorvik fjården heim",
    ]
    docs = corpus.texts_as_documents(spark, texts).withColumnRenamed("source", "score")
    predictions_df = language_id.identify_languages(docs, model)
    result = sorted(
        collect_rows(predictions_df.select("doc_id", "lang_pred", "score", "rejected"))
    )
    assert [row[1:] for row in result[:3]] == [("und", 0.0, True)] * 3
    assert result[3].rejected and result[3].lang_pred in corpus.SYLLABLES
    corpus.assert_conflicting_columns_preserved(predictions_df)
    assert (
        collect_rows(language_id.drop_rejected(docs, model)) == collect_rows(docs)[4:]
    )


def test_rejection_meets_target_precision_on_similar_languages(spark):
    rng = random.Random(5)

    def generate_mixed_text(language):
        other_language = "south" if language == "north" else "north"
        word_languages = rng.choices(
            [language, other_language], [0.75, 0.25], k=int(32 ** rng.random())
        )
        return " ".join(corpus.generate_text(rng, 1, lang) for lang in word_languages)

    labels = np.array(["north", "south"] * 1000)
    rows = [
        (i, generate_mixed_text(language), str(language), None)
        for i, language in enumerate(labels)
    ]
    model = language_id.train_language_id(
        corpus.documents(spark, rows), precision=0.95, steps=300
    )
    predictions = model.predict(
        pa.array([generate_mixed_text(language) for language in labels])
    )
    correct = np.array(predictions.field("lang_pred")) == labels
    accepted = ~np.array(predictions.field("rejected"))
    assert (
        correct.mean() < 0.9
        and accepted.mean() > 0.2
        and correct[accepted].mean() > 0.93
    )
    assert np.mean(predictions.field("score")) == pytest.approx(
        correct.mean(), abs=0.05
    )


def test_quotations_and_label_noise_do_not_cause_false_rejections(spark):
    rng = random.Random(17)
    languages = list(corpus.SYLLABLES)

    def generate_text_with_quotation(language):
        return f"{corpus.generate_text(rng, 90, language)} {corpus.generate_text(rng, 10, rng.choice(languages))}"

    texts = [generate_text_with_quotation(language) for language in languages * 200]
    labels = [
        rng.choice(languages) if rng.random() < 0.08 else lang
        for lang in languages * 200
    ]
    docs = corpus.documents(spark, [(0, *pair, None) for pair in zip(texts, labels)])
    model = language_id.train_language_id(docs, steps=300)
    assert language_id.drop_rejected(docs, model).count() == len(texts)


def test_classifies_more_languages_than_embedding_dimensions(spark):
    rng = random.Random(20)
    syllable_pool = [
        consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiou"
    ]
    syllables = {f"tongue{i}": rng.sample(syllable_pool, 8) for i in range(40)}

    def generate_text(language):
        return " ".join(
            "".join(rng.choices(syllables[language], k=3)) for _ in range(40)
        )

    labels = list(syllables) * 10
    docs = corpus.documents(
        spark, [(0, generate_text(language), language, None) for language in labels]
    )
    model = language_id.train_language_id(docs, steps=600)
    predictions = model.predict(pa.array(map(generate_text, labels))).to_pylist()
    assert len(model.bucket_table()) == 2 + 16
    assert [(p["lang_pred"], p["rejected"]) for p in predictions] == [
        (label, False) for label in labels
    ]


def test_sample_is_bounded_and_covers_every_language(training):
    sample = language_id._sample_by_language(
        training.filter("length(text) < 1000"), 9000, seed=0
    )
    assert set(sample["lang"].to_pylist()) == set(corpus.SYLLABLES)
    assert (
        sum(len(text.encode()) for text in sample["text"].to_pylist()) < 9000 + 3 * 1000
    )


def test_model_trained_on_empty_corpus_rejects_all_texts(spark):
    model = language_id.train_language_id(corpus.documents(spark, []))
    assert model.predict(pa.array(["word"])).to_pylist()[0]["rejected"]
    assert (
        language_id.identify_languages(corpus.documents(spark, []), model).count() == 0
    )


def test_job_is_accurate_on_held_out_samples(spark, samples):
    labels = {
        row.doc_id: row.lang for row in read_rows(samples / "sf0.01", "documents")
    }
    result = collect_rows(jobs.language_id(spark, str(samples / "sf0.01")))
    held_out_correct = [
        row.lang_pred == labels[row.doc_id] for row in result if row.held_out
    ]
    assert (
        len(result) == len(labels)
        and len(held_out_correct) > 200
        and np.mean(held_out_correct) > 0.98
    )
